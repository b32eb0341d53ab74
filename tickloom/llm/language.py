"""Identify languages by Bayesian fusion of a document's text, declared language and host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor is naive Bayes over byte trigrams. Each text's posterior is then used as a soft vote, and the votes
are summed by group to estimate the other factors: the reliability of a declared language, and each host's language
distribution. Sparse groups are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD),
and TLD towards the whole corpus.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from tickloom.functions.vectors import to_list_array
from tickloom.llm.common.chunks import map_column, rebatch_by_bytes
from tickloom.llm.common.runs import run_sums
from tickloom.llm.common.scratch import materialize
from tickloom.llm.common.words import SPACE, letter_bytes
from tickloom.operators.reuse import prepare_lookup_join

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
_UNSEEN_TRIGRAM_SHARE = 0.01
# Prior strength: the pseudocount given to the parent level when smoothing a group towards it.
_PRIOR_VOTES = 10.0
# Uniform probability mass added to each prior, so no host or declared language can override an unambiguous text.
_UNCERTAINTY = 0.01
# Prior probability that a declared language or country-code TLD indicates the correct language.
_HINT_WEIGHT = 0.8

# Country-code TLDs, grouped by the main language of their sites.
_COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams per language. The first language is ``und``, with a uniform distribution."""

    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame) -> "TextModel":
        """Train on the full ``text`` of every row with a ``lang``. Raises ``ValueError`` for over 256 languages."""
        labelled = documents.select(
            col("lang").cast("string"), make_valid_utf8("text").alias("text")
        )
        labelled = labelled.filter(col("lang") != UNDETERMINED)
        labels = sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        )
        if len(labels) > _MAX_LANGUAGES:
            raise ValueError(f"the documents name more than {_MAX_LANGUAGES} languages")
        languages = [UNDETERMINED, *labels]

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
            for chunk in rebatch_by_bytes(batches, "text", 1 << 20):
                for language in chunk["lang"].unique().to_pylist():
                    trigrams = _hash_trigrams(
                        chunk["text"].filter(pc.equal(chunk["lang"], language))
                    )[0]
                    counts[languages.index(language)] += np.bincount(
                        trigrams, minlength=_NUM_BUCKETS
                    )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = labelled.mapInArrow(
            count_trigrams, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        counts.flat[np.asarray(totals["cell"])] = np.asarray(totals["count"])
        counts[~counts.any(axis=1)] = 1
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        probs = (
            1 - _UNSEEN_TRIGRAM_SHARE
        ) * frequencies + _UNSEEN_TRIGRAM_SHARE / _NUM_BUCKETS
        return cls(languages, np.log(probs).astype(np.float32))


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Replace ``html`` and ``url`` with the visible ``text``, the ``declared`` language and the ``address``."""
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
    lang_pattern = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    )
    signals = {
        "text": regexp_replace("html", markup_pattern, " "),
        "declared": _regexp_extract_or_null(col("html"), lang_pattern),
        "address": col("url"),
    }
    return pages.withColumns(signals).drop("html", "url")


def extract_document_signals(documents: DataFrame) -> DataFrame:
    """Add a null ``declared`` language, since plain documents have no markup, and use ``source`` as the ``address``."""
    return documents.withColumns(
        {"declared": lit(None).cast("string"), "address": col("source").cast("string")}
    )


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    min_confidence: float = 0.9,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Replace ``text`` with the predicted ``language``, its ``confidence`` and a ``kept`` flag.

    ``declared`` and ``address`` (a URL or host) may be null. ``kept`` is true if the text has letters and its language
    is known, meets ``min_confidence`` and is in ``wanted``, if given. A text that fits no language is ``und``. A null,
    empty or letterless text is classified from the other signals and is not kept. Texts are never truncated. Ties
    resolve to ``und``, then alphabetically. Every input row, including duplicates, contributes a vote and produces one
    output row; its own vote is excluded from its priors. Columns whose names collide with the output columns are
    replaced; the others pass through.
    """
    languages = model.languages
    output_cols = ("language", "confidence", "kept")
    votes = materialize(
        _compute_votes(signals.drop(*output_cols), model), "language-votes"
    )
    uniform_prior = array_repeat(lit(1 / len(languages)), len(languages))

    def add_smoothed_prior(
        df: DataFrame, level: str, parent_prior: Column
    ) -> DataFrame:
        """Add ``by_LEVEL``: the Dirichlet-smoothed, leave-one-out vote distribution of the row's ``level`` group."""
        sums = array(*(F.sum(col("vote")[i]) for i in range(len(languages)))).alias(
            "votes"
        )
        totals = prepare_lookup_join(
            votes.filter(col(level).isNotNull()).groupBy(level).agg(sums)
        )
        leave_one_out = zip_with(
            "votes",
            "vote",
            lambda total, own_vote: greatest(total - own_vote, lit(0.0)),
        )
        smoothed_counts = zip_with(
            leave_one_out, parent_prior, lambda count, prob: count + _PRIOR_VOTES * prob
        )
        joined = df.join(totals, level, "left").withColumn(
            "votes", coalesce(smoothed_counts, parent_prior)
        )
        return joined.withColumn(f"by_{level}", _normalise_array(col("votes"))).drop(
            "votes"
        )

    tld_languages = {
        tld: language
        for language, tlds in _COUNTRY_SUFFIXES.items()
        for tld in tlds.split()
    }
    tld_hint = try_element_at(
        map_from_arrays(lit(list(tld_languages)), lit(list(tld_languages.values()))),
        "suffix",
    )
    df = add_smoothed_prior(votes, "corpus", uniform_prior)
    df = add_smoothed_prior(
        df, "declared", _boost_language(col("declared"), col("by_corpus"), languages)
    )
    df = add_smoothed_prior(
        df, "suffix", _boost_language(tld_hint, col("by_corpus"), languages)
    )
    df = add_smoothed_prior(
        add_smoothed_prior(df, "domain", col("by_suffix")), "host", col("by_domain")
    )

    def compute_joint_score(entry: Column) -> Column:
        host, declared, corpus = (
            entry[name] + _UNCERTAINTY / len(languages) for name in prior_cols
        )
        return (
            when(col("has_letters"), entry["vote"]).otherwise(1.0)
            * host
            * declared
            / corpus
        )

    prior_cols = ("by_host", "by_declared", "by_corpus")
    df = df.withColumn(
        "joint", transform(arrays_zip("vote", *prior_cols), compute_joint_score)
    )
    best_score = array_max("joint")
    language = element_at(
        lit(languages), array_position("joint", best_score).cast("int")
    )
    confidence = best_score / _array_sum(col("joint"))
    allowed_languages = [
        name for name in languages[1:] if wanted is None or name in wanted
    ]
    is_kept = (
        col("has_letters")
        & language.isin(allowed_languages)
        & (confidence >= min_confidence)
    )
    return df.select(
        "row.*", *map(Column.alias, (language, confidence, is_kept), output_cols)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the byte trigram centred on each letter byte, and the trigram count per text."""
    data, sizes = letter_bytes(texts)
    is_letter = data[1 : sizes.sum() + 1] != SPACE
    trigrams = (
        np.ndarray(len(is_letter), "<u4", data, strides=(1,))[is_letter] & 0xFFFFFF
    )
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), run_sums(is_letter.astype(np.int32), sizes)


def _compute_votes(signals: DataFrame, model: TextModel) -> DataFrame:
    """Return each ``row`` without its text, along with its grouping keys and ``vote``.

    The vote is the text's posterior over languages, or all zeros if the text has no letters.
    """
    broadcast_log_probs = signals.sparkSession.sparkContext.broadcast(model.log_chances)

    def compute_posteriors(texts: pa.Array) -> list:
        trigrams, lengths = _hash_trigrams(texts)
        # Each byte is in three trigrams, so the plain sum would count its evidence three times.
        log_likelihoods = (
            np.column_stack(
                [
                    run_sums(row.take(trigrams), lengths)
                    for row in broadcast_log_probs.value
                ]
            ).astype(np.float64)
            / 3
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        posteriors = (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * (lengths > 0)[:, None]
        )
        return [
            lengths > 0,
            to_list_array(posteriors, np.full(len(texts), posteriors.shape[1])),
        ]

    host = _regexp_extract_or_null(
        lower(trim("address")),
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)",
    )
    df = signals.select(
        struct("*").dropFields("text").alias("row"),
        lit(0).alias("corpus"),
        _regexp_extract_or_null(
            lower(trim("declared")), r"^([a-z]{2,3})(?![a-z])"
        ).alias("declared"),
        _regexp_extract_or_null(host, r"\.([a-z][^.]*)$").alias("suffix"),
        _regexp_extract_or_null(
            host,
            r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$",
        ).alias("domain"),
        host.alias("host"),
        "text",
    )
    return map_column(
        df,
        "text",
        compute_posteriors,
        "has_letters boolean, vote array<double>",
        1 << 20,
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalise_array(values: Column) -> Column:
    return zip_with(
        values,
        array_repeat(_array_sum(values), size(values)),
        lambda value, total: value / total,
    )


def _boost_language(language: Column, prior: Column, languages: list[str]) -> Column:
    """Shift most of the prior's probability mass to ``language``, if the model supports that language."""
    boosted = zip_with(
        lit(languages),
        prior,
        lambda name, prob: _HINT_WEIGHT * (name == language).cast("int")
        + (1 - _HINT_WEIGHT) * prob,
    )
    return when(language.isin(languages), boosted).otherwise(prior)
