import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpora import make_edge_case_rows, generate_text, create_texts_df
from tickloom.llm.decision_lists import Condition, DecisionList
from tickloom.llm.quality import apply_quality_rules, learn_quality_rules

LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices("ab#🙂   \n\r", k=4 * n))) for n in range(150)
    ]
    rows.append((0, " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))))
    documents = create_texts_df(
        spark, rows, "words", "row", "n_words", "kept", "rule", "base_failed"
    )
    result_df = apply_quality_rules(documents, DecisionList(()))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = Counter(
        map(
            tuple, result_df.select("doc_id", "words", "row", *metric_columns).collect()
        )
    )
    assert actual == Counter(
        (doc_id, "clash", "clash", *reference_counts(text)) for doc_id, text in rows
    )


def test_recovers_underlying_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    a, b, c = rng.random((3, 6000))
    is_target = ((a > 0.7) & (b <= 0.4) | (c > 0.9)) ^ (rng.random(6000) < 0.02)
    rules = DecisionList.learn({"a": a, "b": b, "c": c}, is_target).rules
    rounded = [
        {(cond.statistic, cond.above, round(cond.threshold, 1)) for cond in rule}
        for rule in rules[:2]
    ]
    assert sorted(rounded, key=len) == [
        {("c", True, 0.9)},
        {("a", True, 0.7), ("b", False, 0.4)},
    ]
    assert len(rules) <= 4


def test_reports_first_matching_rule_with_exclusive_lower_bound(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 2.0),),
            (Condition("id", True, 0.0), Condition("id", False, 9.0)),
        )
    )
    actual = [row[0] for row in spark.range(4).select(rules.first_match()).collect()]
    assert actual == [
        None,
        "id > 0.0 AND id <= 9.0",
        "id > 0.0 AND id <= 9.0",
        "id > 2.0",
    ]


def test_learned_rules_classify_held_out_documents_without_python_udf_or_shuffle(spark):
    # Synthetic corruptions that simulate low-quality text.
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: text.replace(" ", "77 "),
    }
    documents = create_texts_df(
        spark,
        [
            (n, corruptions.get(n % 9, str)(generate_text(n, 60 + n % 90)))
            for n in range(600)
        ],
    )
    labels = [(n, int(n % 9 > 2)) for n in range(400)] + [
        (None, 0),
        (450, None),
        (3, 1),
    ]
    result_df = apply_quality_rules(
        documents,
        learn_quality_rules(documents, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    assert (
        np.mean(
            [
                row.kept == (row.doc_id % 9 > 2)
                for row in result_df.where("doc_id >= 400").collect()
            ]
        )
        >= 0.98
    )
    plan = result_df.where("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("sort_array") == 1


def test_empty_input_produces_no_rules_or_rows(spark):
    rules = learn_quality_rules(
        create_texts_df(spark, []), spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert rules == DecisionList(())
    assert apply_quality_rules(create_texts_df(spark, []), rules).isEmpty()
