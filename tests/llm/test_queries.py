"""Test the built-in corpus queries against the sample tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import reference_words
from tests.support.comparing import assert_rows_equal
from tickloom.llm import queries
from tickloom.sources.tables import table_path


@pytest.fixture(scope="module")
def documents(sample_dir) -> pd.DataFrame:
    labels = pd.read_parquet(table_path(sample_dir, "labels"))
    return (
        pd.read_parquet(table_path(sample_dir, "documents"))
        .merge(labels, how="left")
        .sort_values("doc_id")
    )


def join_with_documents(documents: pd.DataFrame, result_df) -> pd.DataFrame:
    joined = documents.merge(
        result_df.toPandas(),
        on="doc_id",
        suffixes=("", "_after"),
        validate="one_to_one",
    )
    assert len(joined) == len(documents)
    return joined


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                digits[1::2] + "".join(str(2 * int(digit)) for digit in digits[::2]),
            )
        )
        % 10
        == 0
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = join_with_documents(documents, queries.toxicity_scores(spark, sample_dir))
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out & rows.toxic.notna()]
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95


def test_token_files_contain_every_document(spark, sample_dir, documents, library_ids):
    encoded = [
        np.array([*library_ids("byte_bpe_50k.json", text), 0], "<u4")
        for text in documents.text
    ]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = zip(
        documents.doc_id, offsets, map(len, encoded), map(zlib.crc32, encoded)
    )
    assert_rows_equal(queries.token_file_contents(spark, sample_dir), expected)


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            queries.NEAR_DUPLICATE_COMPONENTS_SQL
        ).to_arrow_table()
    assert_rows_equal(queries.near_duplicate_components(spark, sample_dir), expected)


def test_bpe_round_trips_every_document(spark, sample_dir, documents):
    rows = join_with_documents(documents, queries.byte_pair_digests(spark, sample_dir))
    assert rows.decoded_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in rows.text
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, documents
):
    rows = join_with_documents(
        documents, queries.language_model_scores(spark, sample_dir)
    )
    assert rows.n_tokens.tolist() == [
        len(reference_words(text)) + 1 for text in rows.text
    ]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


def test_nearest_embeddings_recall_against_exact_search(spark, sample_dir):
    embeddings = pd.read_parquet(table_path(sample_dir, "embeddings"))
    vectors, ids = (
        np.stack(embeddings.embedding).astype(float),
        embeddings.vec_id.to_numpy(),
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = {
        ids[i]: ids[np.argsort(-vectors @ vectors[i])[1:6]]
        for i in np.flatnonzero(ids % 50 == 0)
    }
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert sum(
        row.vec_id in exact_neighbours[row.query_id] for row in actual
    ) >= 0.95 * 5 * len(exact_neighbours)


def test_packed_pieces_cover_every_document(spark, sample_dir, documents, library_ids):
    encoded = {
        row.doc_id: [*library_ids("word_bpe_49k.json", row.text), 1]
        for row in documents.itertuples()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(encoded[piece.doc_id][piece.start :][: piece.length], "<u4")
        )


def test_quality_predictions_match_labels(spark, sample_dir, documents):
    rows = join_with_documents(documents, queries.quality_verdicts(spark, sample_dir))
    eval_rows = rows[rows.quality.notna() & ~rows.base_failed]
    assert (eval_rows.kept == eval_rows.quality).mean() >= 0.97
    assert not rows.kept[rows.base_failed].any()


def test_language_identification_accuracy_on_held_out_documents_and_pages(
    spark, sample_dir, documents
):
    predictions_df = queries.identified_languages(spark, sample_dir)
    rows = join_with_documents(documents, predictions_df.where("page_id IS NULL"))
    assert (rows.language == rows.lang)[rows.held_out].mean() >= 0.97
    pages = predictions_df.where("doc_id IS NULL").toPandas()
    assert (pages.language == pages.declared).mean() >= 0.95


def test_replaces_pii_and_leaves_other_documents_unchanged(
    spark, sample_dir, documents
):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        rows = join_with_documents(
            documents, queries.pseudonymised_documents(spark, sample_dir)
        )
    for row in rows.itertuples():
        pii_values = re.findall(r"\S+@\S+|\d{3}-\d{4}|\d+(?:\.\d+){3}", row.text)
        pii_values += filter(passes_luhn, re.findall(r"\b[2-6]\d{15}\b", row.text))
        assert len(pii_values) == row.n_replaced and not any(
            value in row.text_after for value in pii_values
        )
        assert pii_values or row.text_after == row.text
    assert rows.n_replaced.any()
