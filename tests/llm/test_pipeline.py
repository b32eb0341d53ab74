import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, with_insults
from tickloom.llm.common.scratch import materialize
from tickloom.llm.queries import PSEUDONYM_SECRET

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# Synthetic phone number for testing.
PHONE = "+1 (414) 555-0134"


@pytest.fixture(autouse=True)
def secret(spark):
    spark.conf.set(PSEUDONYM_SECRET, "made up for the tests only")
    yield
    spark.conf.unset(PSEUDONYM_SECRET)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        n: (
            generate_text(n, 80)
            if n % 5
            else with_insults(generate_text(n, 80), n, "en")
        )
        for n in range(200)
    }
    unidentified = {
        300: None,
        301: "",
        302: "12 34",
        303: "это совсем другой язык и другой алфавит",
    }
    near_duplicates = {400: texts[1].upper(), 401: texts[2] + " he"}
    texts |= {
        500: f"{generate_text(500, 50)} {PHONE}",
        501: generate_text(501, 30_000),
        None: generate_text(502, 50),
    }
    rows = [
        (n, text, "en", "site", len(text))
        for n, text in (texts | near_duplicates).items()
    ]
    rows += [(n, text, None, None, None) for n, text in unidentified.items()] + [
        rows[3]
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(200)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    results = {}
    conflicting_columns = {
        name: lit("clash")
        for name in ("toxic", "score", "kept", "row_key", "is_first", "length", "ids")
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), str(tmp_path)), name
        )
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 200, 5)
    )
    assert id_counts["toxicity"] - id_counts["language_id"] == Counter(
        list(unidentified)
    )
    assert id_counts["language_id"] - id_counts["near_duplicates"] == Counter(
        [*near_duplicates, 3]
    )
    (changed_row,) = set(results["pii"]) - set(results["near_duplicates"])
    assert (
        changed_row.doc_id == 500
        and changed_row.n_chars == len(changed_row.text)
        and PHONE not in changed_row.text
    )
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", changed_row.text)
    packed_id_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert packed_id_counts == id_counts["pii"] == id_counts["near_duplicates"]


def test_keeps_one_copy_of_heavily_duplicated_rows(spark, as_if_huge, tmp_path):
    unique_rows = [(n, generate_text(n, 40), "en", "site", 0) for n in range(20)] + [
        (None, generate_text(77, 40), None, None, None)
    ]
    rows = (
        unique_rows + [unique_rows[3], unique_rows[-1], (90, *unique_rows[4][1:])] * 200
    )
    deduped_docs = corpus_pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert Counter(map(tuple, deduped_docs.collect())) == Counter(unique_rows)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
