"""Model persistence. Fitted models have few parameters, and are saved as JSON and applied as column expressions."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.sources.folders import Folder


class Saved:
    """Persistence for JSON-serializable dataclasses. ``save`` writes a new version and ``load`` reads the latest."""

    def save(self, spark: SparkSession, location: str) -> None:
        folder = Folder(spark, location)
        class_name = type(self).__name__
        folder.write_note(
            f"{class_name}-{len(folder.find(f'{class_name}-*.json')) + 1:06d}.json",
            asdict(self),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        folder = Folder(spark, location)
        versions = folder.find(f"{cls.__name__}-*.json")
        if not versions:
            raise FileNotFoundError(f"no {cls.__name__} has been saved at {location}")
        return cls(**folder.read_note(versions[-1]))


@dataclass(frozen=True)
class LinearModel(Saved):
    """An intercept and one weight per feature column. ``converged`` is false if training hit the iteration limit."""

    intercept: float
    weights: Mapping[str, float]
    converged: bool = True

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Evaluation(Saved):
    """A model's evaluation metrics on held-out data."""

    figures: Mapping[str, float | None]

    def report(self, spark: SparkSession, location: str) -> None:
        """Save the metrics alongside the model and print them."""
        self.save(spark, location)
        print(
            ", ".join(
                f"{name} {value:.6g}"
                for name, value in self.figures.items()
                if value is not None
            )
        )
