"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import INPUT_TABLES
from tickloom.sources.registry import Registry


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the schema registry from the ``wire_schemas`` table in ``data_dir``."""
    return Registry.load(read_table(spark, data_dir, "wire_schemas"))
