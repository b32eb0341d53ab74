"""Validated job settings."""

import math
from dataclasses import astuple, dataclass

from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC, TRADES_TOPIC

WINDOW_SECONDS = 30
THRESHOLD_PCT = 2.0


def window_millis(window_seconds: int) -> int:
    """Convert a window duration to milliseconds. Raise ``ValueError`` unless it is a positive integer."""
    if (
        isinstance(window_seconds, bool)
        or not isinstance(window_seconds, int)
        or window_seconds <= 0
    ):
        raise ValueError(
            f"a window must last a positive whole number of seconds, got {window_seconds!r}"
        )
    return window_seconds * 1000


@dataclass(frozen=True)
class SpikeSettings:
    """Window duration and the percent change in average price that triggers an alert."""

    window_seconds: int = WINDOW_SECONDS
    threshold_pct: float = THRESHOLD_PCT

    def __post_init__(self) -> None:
        window_millis(self.window_seconds)
        if not math.isfinite(self.threshold_pct) or self.threshold_pct < 0:
            raise ValueError(
                f"the threshold must be a finite percentage of at least 0, got {self.threshold_pct!r}"
            )

    @property
    def window_ms(self) -> int:
        return window_millis(self.window_seconds)


@dataclass(frozen=True)
class SchemaIds:
    """Schema registry IDs for the standard schemas in ``schemas.py``."""

    trade: int = 1
    trade_key: int = 2
    aggregate: int = 3
    alert: int = 4

    def __post_init__(self) -> None:
        if not all(0 <= schema_id < 2**32 for schema_id in astuple(self)):
            raise ValueError(f"a schema id must fit four unsigned bytes, got {self}")

    def of_topic(self, topic: str) -> int:
        return {
            TRADES_TOPIC: self.trade,
            AGGREGATES_TOPIC: self.aggregate,
            ALERTS_TOPIC: self.alert,
        }[topic]


DEFAULT_SPIKES = SpikeSettings()
DEFAULT_SCHEMA_IDS = SchemaIds()
