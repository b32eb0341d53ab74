"""Filter documents with interpretable rules over text statistics, learned from labelled documents.

Statistics and rules are row-level built-in Spark expressions, so applying them needs no shuffle or Python UDF.
Words are delimited by ASCII whitespace, and characters are counted as code points.
"""

import functools
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tickloom.llm.common.sampling import binary_labels, stratified_sample
from tickloom.llm.decision_lists import DecisionList

MIN_WORDS = 50
MAX_REPEATED_PCT = 50

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")
_RULE_FEATURES = (
    "symbol_share",
    "capital_share",
    "non_letter_share",
    "repeat_share",
    "dup_line_share",
    "distinct_word_share",
    "mean_word_length",
    "words_per_line",
    "n_words",
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the full ``text``, the ratios used as rule features, and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once. ``base_failed`` flags texts with fewer than 50 words or with more than half
    their words in repeated trigrams. All statistics are 0 for null or empty text. Existing columns with the same names
    are overwritten; other columns pass through.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = documents.select(
        struct("*").alias("row"), coalesce(text.cast("string"), lit("")).alias("text")
    )
    df = df.withColumn(
        "words", regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    )
    df = df.withColumn("windows", _sorted_trigrams(words))
    df = df.withColumn(
        "lines",
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)),
    )
    count_cols = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s]")),
    }
    # Unlike a projection, a generator is not inlined into downstream filters, so the counts are evaluated only once.
    counts_generator = inline(
        array(
            struct(
                *(expr.cast("bigint").alias(name) for name, expr in count_cols.items())
            )
        )
    )
    n_words = col("n_words")
    derived_cols = {
        "symbol_share": _safe_ratio("n_symbols", "word_chars"),
        "capital_share": _safe_ratio("n_capitals", "word_chars"),
        "non_letter_share": _safe_ratio("n_non_letters", "word_chars"),
        "repeat_share": _safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": _safe_ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": _safe_ratio("n_distinct_words", "n_words"),
        "mean_word_length": _safe_ratio("word_chars", "n_words"),
        "words_per_line": _safe_ratio("n_words", "n_lines"),
        "base_failed": (n_words < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEATED_PCT * n_words),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in documents.drop(*count_cols, *derived_cols).columns
    ]
    return (
        df.select("row", counts_generator)
        .withColumns(derived_cols)
        .select(*passthrough_cols, *count_cols, *derived_cols)
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_per_class: int = 10_000
) -> DecisionList:
    """Learn rules that match documents whose ``labels.quality`` is 0, among those that pass the base check.

    Training uses the statistics of a deterministic stratified sample of at most ``sample_per_class`` documents per
    class. Null labels and ids are ignored, and rows are deduplicated. No rules are learned if either class is missing.
    """
    sample_df = with_statistics(
        stratified_sample(documents, binary_labels(labels, "quality"), sample_per_class)
    )
    train_df = (
        sample_df.filter(~col("base_failed"))
        .select("draw", "label", *_RULE_FEATURES)
        .distinct()
    )
    rows = np.array(
        train_df.orderBy(train_df.columns).take(2 * sample_per_class), float
    ).reshape(-1, len(train_df.columns))
    return DecisionList.learn(dict(zip(_RULE_FEATURES, rows.T[2:])), rows[:, 1] == 0)


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, the first ``rule`` that rejects the text (null if none), and the ``kept`` flag.

    A document is kept if it passes the base check and matches no rule, so null and empty texts are rejected. A value
    equal to a threshold does not exceed it. Each input row yields one output row, including duplicates.
    """
    evaluated_df = with_statistics(documents.drop("rule", "kept")).withColumn(
        "rule", rules.first_match()
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so duplicates are adjacent. Incomplete ones are null-padded."""
    n_words = size(words)
    shifted = (
        F.slice(words, start, n_words).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, start=1)
    )
    return sort_array(arrays_zip(*shifted, sequence(lit(0), n_words).alias("position")))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_repeated_positions(trigram: Column, next_trigram: Column) -> Column:
        is_duplicate = functools.reduce(
            operator.and_,
            (trigram[name] == next_trigram[name] for name in _TRIGRAM_FIELDS),
        )
        positions = (
            ngram["position"] + offset
            for ngram in (trigram, next_trigram)
            for offset in range(len(_TRIGRAM_FIELDS))
        )
        return when(is_duplicate, array(*positions)).otherwise(array())

    return size(
        array_distinct(
            flatten(
                zip_with(
                    trigrams,
                    F.slice(trigrams, 2, size(trigrams)),
                    get_repeated_positions,
                )
            )
        )
    )


def _safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    return col(numerator_col) / greatest(denominator_col, lit(1))
