"""Materialize intermediate results and choose a join strategy based on their size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from tickloom.sources.folders import get_shared_folder

BROADCAST_BYTES_CONF = "spark.tickloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of primitive columns fits within ``spark.tickloom.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = df.agg(
        F.sum(sum(lengths, lit(8 * (len(df.columns) + 1))))
    ).first()[0]
    return (estimated_bytes or 0) <= max_bytes


def prepare_lookup_join(df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join to a much larger table.

    Small lookups are broadcast to avoid shuffling the large table. Otherwise both sides feed a sort-merge join
    directly from a shuffle, which is the plan shape adaptive query execution needs to split skewed partitions.
    """
    lookup = materialize(df)
    return broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    Adaptive query execution coalesces partitions by size, which limits parallelism for CPU-heavy stages on small data.
    """
    return df.repartition(shuffle_partitions(df), *keys)
