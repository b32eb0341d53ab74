"""State store configuration and helpers for stateful streaming queries."""

import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.session import is_local

StateUpdateFunc = Callable[
    [tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]

STATE_PARTITIONS_CONF = "spark.tickloom.statePartitions"
# A query's partition count is fixed on its first start, when executors may still be registering.
_MIN_CORES = 32
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Keep state on disk so a large backlog cannot exhaust the heap. Tracking row counts would cost a lookup per write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def get_num_state_partitions(spark: SparkSession) -> int:
    """Return a new query's state partition count: by default the shuffle partition count, with a core-based cap.

    Spark never coalesces state partitions. Every batch runs a task for each, and each task reports a metric for all of
    them, so result size is quadratic in their count. It must therefore not follow a setting that scales with the data.
    """
    if configured_partitions := spark.conf.get(STATE_PARTITIONS_CONF, None):
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
        return num_cores
    return min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), max(num_cores, _MIN_CORES)
    )


@contextmanager
def state_defaults(spark: SparkSession, short_lived: bool = False) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts.

    Shuffle partitions are also set to :func:`get_num_state_partitions`, since queries partition state by that setting.

    A ``short_lived`` query checkpoints its state as a snapshot, which also frees its write buffers. A changelog is
    faster to commit, but every restart would have to replay it, including keys that were evicted long ago.
    """
    num_partitions = str(get_num_state_partitions(spark))
    defaults = _STATE_STORE_SETTINGS | {
        _CHANGELOG_CHECKPOINTING_CONF: str(not short_lived).lower(),
        _SHUFFLE_PARTITIONS_CONF: num_partitions,
    }
    original_conf = {key: None for key in defaults if spark.conf.get(key, None) is None}
    if (
        session_partitions := spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
    ) != num_partitions:
        original_conf[_SHUFFLE_PARTITIONS_CONF] = session_partitions
    try:
        for key in original_conf:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_with_state(
    groups: GroupedData,
    func: StateUpdateFunc,
    output: str,
    state: str,
    timeout: str = GroupStateTimeout.NoTimeout,
) -> DataFrame:
    """Apply ``func`` to each group's new rows and state in append mode, using the ``output`` and ``state`` schemas."""

    def wrapper(
        key: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # PySpark pads the output with empty rows, which would trigger a pandas warning in every task.
        warnings.filterwarnings(
            "ignore",
            "The behavior of DataFrame concatenation",
            FutureWarning,
            "pyspark",
        )
        return func(key, batches, group_state)

    return groups.applyInPandasWithState(wrapper, output, state, "append", timeout)
