"""An n-gram language model with Katz backoff (Katz 1987), trained on the full corpus without pruning.

An n-gram seen ``r`` times has probability ``d(r) * r / total(context)``, where ``d`` is the Good-Turing discount for
small counts. An unseen n-gram gets ``weight(context)`` times its lower-order probability, where the backoff weight
makes the probabilities for that context sum to exactly one. The mass discounted from unigrams goes to the unknown
token. A context with no discounted mass gets a pseudocount of one for unseen events, so no text has zero probability.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. N-grams are keyed by 61-bit
hashes. Counts and backoff weights are stored in sharded tables, so no machine ever holds the whole model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.common.runs import run_length_encode, run_starts, run_sums
from tickloom.llm.common.sharded import (
    SHARD_CHUNK_SCHEMA,
    Blocks,
    KeyExtractor,
    LookupResult,
    ShardedTable,
    pack_shard_chunks,
    unpack_shard_chunks,
    sum_by_key,
    write_sums,
)
from tickloom.llm.common.words import split_on_whitespace, extend_hashes
from tickloom.sources.folders import Folder

_METADATA_FILE = "model.json"
_ORDER_BITS = 3
_MAX_ORDER = 1 << _ORDER_BITS
_MAX_DISCOUNTED_COUNT = 5
_START = np.uint64(1 << 62)
_END = np.uint64(1 << 63)
_COUNT = "i8"
_CONTEXT_SUMS = "3f8"
_TOTAL_AND_WEIGHT = "2f8"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ModelEstimates:
    """Global model parameters. ``discounts[n - 1][r]`` is the discount for n-grams seen ``r`` times."""

    train_tokens: int
    vocabulary: int
    unigram_total: float
    unknown_chance: float
    discounts: list[list[float]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def probabilities(
        self, counts: Sequence[np.ndarray], contexts: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's probability from the counts and context statistics of the n-grams ending at it."""
        discounted_counts = self.discounted(len(counts), counts[-1])
        if not contexts:
            return np.where(
                discounted_counts > 0,
                discounted_counts / self.unigram_total,
                self.unknown_chance,
            )
        total, weight = contexts[-1].T
        lower_probs = self.probabilities(counts[:-1], contexts[:-1])
        return np.where(
            discounted_counts > 0,
            discounted_counts / np.maximum(total, 1),
            np.where(total > 0, weight, 1) * lower_probs,
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in sharded tables.

    ``counts`` holds the n-gram counts of all orders, and ``contexts[n - 2]`` the context totals and backoff weights
    for order ``n``.
    """

    estimates: ModelEstimates
    counts: ShardedTable
    contexts: list[ShardedTable]

    @classmethod
    def train(cls, corpus: Blocks, location: str, order: int = 2) -> "KatzModel":
        """Train on all documents, including duplicates, and save the model to ``location``, which must be unused.

        A null or empty text contributes only the end token. With an empty corpus, every token is unknown and has
        probability one.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(
                f"the order must lie between 1 and {_MAX_ORDER}, got {order}"
            )
        num_shards = corpus.shards * max(order - 1, 1)
        extract_keys = _ngram_keys(1, order)
        chunks = corpus.map(
            lambda documents: pack_shard_chunks(
                *run_length_encode(np.sort(extract_keys(documents))), num_shards
            ),
            SHARD_CHUNK_SCHEMA,
        )
        counts = ShardedTable(
            write_sums(chunks, num_shards, _COUNT, f"{location}/counts"),
            num_shards,
            _COUNT,
        )
        model = cls(_estimate_parameters(counts, order), counts, [])
        for next_order in range(2, order + 1):
            model.contexts.append(
                model._weigh_contexts(
                    corpus, next_order, f"{location}/contexts-{next_order}"
                )
            )
        metadata = {"shards": num_shards, "estimates": vars(model.estimates)}
        Folder(corpus.rows.sparkSession, location).write_note(_METADATA_FILE, metadata)
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KatzModel":
        metadata = Folder(spark, location).read_note(_METADATA_FILE)
        estimates = ModelEstimates(**metadata["estimates"])

        def read_table(name: str, dtype: str) -> ShardedTable:
            return ShardedTable(
                spark.read.schema(SHARD_CHUNK_SCHEMA).parquet(f"{location}/{name}"),
                metadata["shards"],
                dtype,
            )

        contexts = [
            read_table(f"contexts-{order}", _TOTAL_AND_WEIGHT)
            for order in range(2, len(estimates.discounts) + 1)
        ]
        return cls(estimates, read_table("counts", _COUNT), contexts)

    def score(self, corpus: Blocks) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

        ``score`` comes from this model. ``base_score`` is a unigram baseline with add-0.5 smoothing. Texts are never
        truncated, and a null or empty text is scored on its end token. Each input row produces one output row. Other
        columns pass through unless their names collide with the output columns.
        """
        estimates = self.estimates
        order = len(self.contexts) + 1
        score_schema = StructType.fromDDL(_SCORES_SCHEMA)
        passthrough_schema = StructType(
            [
                field
                for field in corpus.schema
                if field.name.lower() not in ("text", *score_schema.names)
            ]
        )

        def score_block(
            documents: pa.RecordBatch, lookup_results: list[LookupResult]
        ) -> pa.RecordBatch:
            ngrams = _Ngrams(documents, order)
            counts = (
                lookup_results[0].at(ngrams.keys.ravel()).reshape(ngrams.keys.shape)
            )
            contexts = [
                result.at(ngrams.contexts(n))
                for n, result in enumerate(lookup_results[1:], start=2)
            ]
            baseline_probs = (counts[0] + 0.5) / (
                estimates.train_tokens + 0.5 * (estimates.vocabulary + 1)
            )
            sums = [
                run_sums(np.sign(counts[0]), ngrams.per_text),
                run_sums(np.log10(baseline_probs), ngrams.per_text),
                run_sums(
                    np.log10(estimates.probabilities(counts, contexts)), ngrams.per_text
                ),
            ]
            columns = [
                *documents.select(passthrough_schema.names).columns,
                ngrams.per_text,
                *sums,
            ]
            return pa.record_batch(
                columns, passthrough_schema.names + score_schema.names
            )

        lookups = [(self.counts, _ngram_keys(1, order))]
        lookups += [
            (table, _context_keys(n)) for n, table in enumerate(self.contexts, start=2)
        ]
        return corpus.consult(
            lookups,
            score_block,
            StructType(passthrough_schema.fields + score_schema.fields),
        )

    def _weigh_contexts(
        self, corpus: Blocks, order: int, location: str
    ) -> ShardedTable:
        """Compute each context's total and backoff weight for ``order``. Lower orders must already be computed.

        A weight requires sums over the distinct n-grams of its context. Each occurrence is weighted by one over its
        n-gram's count, so the n-grams of a frequent context never have to be shuffled to a single task.
        """
        estimates = self.estimates
        num_shards = self.counts.shards

        def compute_partial_sums(
            documents: pa.RecordBatch, lookup_results: list[LookupResult]
        ) -> pa.RecordBatch:
            ngrams = _Ngrams(documents, order)
            lower_counts, counts = (
                lookup_results[0].at(ngrams.keys[-2:].ravel()).reshape(2, -1)
            )
            lower_total = (
                lookup_results[1].at(ngrams.contexts(order - 1))[:, 0]
                if order > 2
                else estimates.unigram_total
            )
            contributions = np.ones((len(counts), 3))
            contributions[:, 1] = 1 - estimates.discounted(order, counts) / counts
            contributions[:, 2] = (
                estimates.discounted(order - 1, lower_counts) / lower_total / counts
            )
            return pack_shard_chunks(
                *sum_by_key(ngrams.contexts(order), contributions), num_shards
            )

        def compute_weights(
            keys: np.ndarray, sums: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            occurrences, discounted_mass, lower_seen_mass = sums.T
            total, unseen_prob = _reserve_backoff_mass(occurrences, discounted_mass)
            return keys, np.column_stack([total, unseen_prob / (1 - lower_seen_mass)])

        lookups = [(self.counts, _ngram_keys(order - 1, order))]
        lookups += [(table, _context_keys(order - 1)) for table in self.contexts[-1:]]
        chunks = corpus.consult(lookups, compute_partial_sums, SHARD_CHUNK_SCHEMA)
        return ShardedTable(
            write_sums(chunks, num_shards, _CONTEXT_SUMS, location, compute_weights),
            num_shards,
            _TOTAL_AND_WEIGHT,
        )


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz discount factors for counts 0 to 6, given the number of distinct n-grams with each count.

    Counts above five are not discounted, nor is any count whose estimated discount falls outside (0, 1).
    """
    discounts = [1.0] * (_MAX_DISCOUNTED_COUNT + 2)
    cutoff_mass = (_MAX_DISCOUNTED_COUNT + 1) * count_of_counts[
        _MAX_DISCOUNTED_COUNT + 1
    ]
    for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
        if count_of_counts[count] and count_of_counts[1] > cutoff_mass:
            ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            discount = (ratio * count_of_counts[1] - cutoff_mass) / (
                count_of_counts[1] - cutoff_mass
            )
            discounts[count] = discount if 0 < discount < 1 else 1.0
    return discounts


class _Ngrams:
    """``keys[n - 1]`` holds the key of the n-gram ending at each token. A key's lowest bits encode ``n - 1``."""

    def __init__(self, documents: pa.RecordBatch, order: int) -> None:
        words = split_on_whitespace(documents["text"])
        tokens = np.insert(words.hashes(), np.cumsum(words.per_text), _END)
        self.per_text = words.per_text + 1
        self.keys = np.empty((order, len(tokens)), np.uint64)
        for n in range(1, order + 1):
            hashes = extend_hashes(self.contexts(n), tokens) if n > 1 else tokens
            self.keys[n - 1] = hashes >> _ORDER_BITS << _ORDER_BITS | n - 1

    def contexts(self, order: int) -> np.ndarray:
        """Return the key of the ``order - 1`` tokens preceding each token."""
        keys = np.roll(self.keys[order - 2], 1)
        keys[run_starts(self.per_text)] = _START
        return keys


def _ngram_keys(min_order: int, max_order: int) -> KeyExtractor:
    return lambda documents: _Ngrams(documents, max_order).keys[min_order - 1 :].ravel()


def _context_keys(order: int) -> KeyExtractor:
    return lambda documents: _Ngrams(documents, order - 1).contexts(order)


def _reserve_backoff_mass(
    occurrences: np.ndarray | int, discounted_mass: np.ndarray | float
) -> tuple:
    """Return a context's denominator and the probability mass reserved for tokens never seen after it."""
    total = occurrences + (discounted_mass == 0)
    return total, (discounted_mass + (discounted_mass == 0)) / total


def _estimate_parameters(counts: ShardedTable, order: int) -> ModelEstimates:
    num_bins = _MAX_DISCOUNTED_COUNT + 3

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, ngram_counts = unpack_shard_chunks(batch.slice(row, 1), _COUNT)
                bin_ids = (keys % _MAX_ORDER).astype(np.int64) * num_bins + np.minimum(
                    ngram_counts, num_bins - 1
                )
                count_of_counts = np.bincount(bin_ids)
                token_counts = np.bincount(bin_ids, ngram_counts).astype(np.int64)
                yield pa.record_batch(
                    {
                        "cell": np.arange(len(count_of_counts)),
                        "kinds": count_of_counts,
                        "tokens": token_counts,
                    }
                )

    histograms = counts.rows.mapInArrow(
        build_histograms, "cell bigint, kinds bigint, tokens bigint"
    )
    count_of_counts, token_counts = np.zeros((2, order, num_bins), np.int64)
    for bin_id, *sums in (
        histograms.groupBy("cell").agg(F.sum("kinds"), F.sum("tokens")).collect()
    ):
        count_of_counts.flat[bin_id], token_counts.flat[bin_id] = sums
    discounts = [good_turing_discounts(row) for row in count_of_counts.tolist()]
    discounted_mass = sum(
        (1 - discount) * count
        for discount, count in zip(discounts[0], token_counts[0].tolist())
    )
    train_tokens = int(token_counts[0].sum())
    return ModelEstimates(
        train_tokens,
        int(count_of_counts[0].sum()),
        *_reserve_backoff_mass(train_tokens, discounted_mass),
        discounts,
    )
