"""Score full texts for toxicity with a convolutional network and classify them using per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from tickloom.llm.common.chunks import WorkerSingleton, map_column, rebatch_by_bytes
from tickloom.llm.common.sampling import binary_labels, stratified_sample
from tickloom.llm.common.scratch import ScratchDir
from tickloom.llm.convolution import TextCNN, fit_network, embedding_indices
from tickloom.operators.reuse import prepare_lookup_join

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 128
# Moving a threshold from the default to 0 or 1 must prevent more than this many misclassifications.
_ERRORS_FOR_FULL_ADJUSTMENT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size (32 MiB) network and a ``lang`` to ``threshold`` lookup for languages with labelled documents."""

    network: WorkerSingleton
    thresholds: DataFrame

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_per_class: int = 6000,
        sample_bytes: int = 48 << 20,
        steps: int = 600,
    ) -> "ToxicityModel":
        """Train on ``documents`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``toxic``).

        The network is fitted on a reproducible random sample of full texts: at most ``sample_per_class`` per label and
        ``sample_bytes`` in total, with duplicates counted once. Thresholds are calibrated on all labelled documents.
        Null labels and ids are ignored. Without labelled documents the model classifies everything as non-toxic.
        """
        labels = binary_labels(labels, "toxic")
        texts, targets = _collect_training_texts(
            stratified_sample(documents, labels, sample_per_class), sample_bytes
        )
        network = WorkerSingleton(
            documents.sparkSession, TextCNN, *fit_network(texts, targets, steps)
        )
        labelled_df = documents.select("doc_id", "lang", "text").join(
            prepare_lookup_join(labels), "doc_id"
        )
        return cls(
            network,
            prepare_lookup_join(
                calibrate_thresholds(
                    _with_scores(labelled_df, network, keep_text=False)
                )
            ),
        )

    def judge(self, documents: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add a ``score`` based only on ``text``, the ``threshold`` for the row's ``lang``, and a ``toxic`` flag.

        Texts are never truncated, and null, empty and wordless texts all get the same score. A null or unseen language
        defaults to a threshold of 0.5, and a score equal to the threshold is toxic. Each input row yields one output
        row, including duplicates. Existing columns with the output names are overwritten; the others pass through.
        """
        scored_df = _with_scores(
            documents.drop("threshold", "toxic"), self.network, keep_text
        )
        joined_df = scored_df.select(struct("*").alias("row"), "lang").join(
            self.thresholds, "lang", "left"
        )
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return joined_df.select(
            "row.*",
            threshold.alias("threshold"),
            (col("row.score") >= threshold).alias("toxic"),
        )


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the threshold that minimizes errors for each language, given ``lang``, ``score`` and ``label``.

    Scores are first aggregated into a fixed number of bins, which bounds the rows per language. A penalty for
    deviating from 0.5 breaks ties and keeps languages with few labels near the default.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    # Raising the threshold past a document adds a false negative if it is toxic, and removes a false positive if not.
    error_delta = F.sum(2 * col("label") - 1).alias("net")
    bins_df = (
        scored_df.filter(col("lang").isNotNull())
        .groupBy("lang", score_bin)
        .agg(error_delta)
    )
    candidates_df = bins_df.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors_df = candidates_df.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(when(col("step") < col("cut"), col("net")).otherwise(0)).alias("errors")
    )
    cost = col("errors") + 2 * _ERRORS_FOR_FULL_ADJUSTMENT * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    return errors_df.groupBy("lang").agg(
        min_by("threshold", struct(cost, "threshold")).alias("threshold")
    )


def _collect_training_texts(
    sample_df: DataFrame, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    with ScratchDir(sample_df.sparkSession) as scratch:
        deduped_df = scratch.store(
            sample_df.groupBy("text").agg(
                F.max("label").alias("label"), F.min("draw").alias("draw")
            )
        )
        selected_df = deduped_df.filter(_within_byte_budget(deduped_df, max_bytes // 2))
        table = selected_df.withColumn("text", make_valid_utf8("text")).toArrow()
    encoded_texts = []
    for chunk in rebatch_by_bytes(table.to_batches(), "text", 1 << 20):
        indices, lengths = embedding_indices(chunk["text"])
        encoded_texts += np.split(indices, np.cumsum(lengths)[:-1])
    order = np.asarray(
        pc.sort_indices(
            table, [(name, "ascending") for name in ("label", "draw", "text")]
        )
    )
    return [encoded_texts[i] for i in order], np.asarray(table["label"])[order]


def _within_byte_budget(sample_df: DataFrame, bytes_per_label: int) -> Column:
    """Build a filter that selects texts in ``draw`` order up to each label's byte budget.

    A text that exceeds the budget on its own is skipped. Only one size per draw of the bounded sample is collected,
    which avoids shuffling all texts of a label into a single task.
    """
    size_table = (
        sample_df.groupBy("label", "draw")
        .agg(F.sum(octet_length("text")).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    labels, draws, sizes = map(np.asarray, size_table.columns)
    fits_budget = sizes <= bytes_per_label
    is_selected = lit(False)
    for label in (0, 1):
        is_eligible = fits_budget & (labels == label)
        if len(
            selected_draws := draws[is_eligible][
                np.cumsum(sizes[is_eligible]) <= bytes_per_label
            ]
        ):
            is_oversized = col("draw").isin(
                draws[~fits_budget & (labels == label)].tolist()
            )
            is_selected |= (
                (col("label") == label)
                & (col("draw") <= int(selected_draws[-1]))
                & ~is_oversized
            )
    return is_selected


def _with_scores(df: DataFrame, network: WorkerSingleton, keep_text: bool) -> DataFrame:
    return map_column(
        df,
        "text",
        lambda texts: [network.get().scores(texts)],
        "score double",
        keep=keep_text,
    )
