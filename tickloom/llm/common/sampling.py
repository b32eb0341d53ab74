"""Draw bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1."""
    int_labels = labels.select("doc_id", col(column).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def stratified_sample(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` document ids per label, returning ``text``, ``label`` and ``draw``.

    ``draw`` is a deterministic pseudorandom sort key. The ids are sampled first and broadcast to avoid shuffling text.
    """
    candidates = labels.join(documents.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    negatives, positives = (
        candidates.filter(col("label") == label).orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return texts.join(broadcast(negatives.union(positives)), "doc_id").drop("doc_id")
