"""Force large-scale code paths on small data by splitting series into segments and disabling broadcast joins."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tickloom.operators import series
from tickloom.operators.reuse import BROADCAST_BYTES_CONF

_LARGE_SCALE_CONFIG = {
    series.SEGMENT_ROWS: "16",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def huge_data_paths(spark: SparkSession) -> Iterator[None]:
    for key, value in _LARGE_SCALE_CONFIG.items():
        spark.conf.set(key, value)
    try:
        with patch.object(series, "shuffle_partitions", return_value=10_000):
            yield
    finally:
        for key in _LARGE_SCALE_CONFIG:
            spark.conf.unset(key)
