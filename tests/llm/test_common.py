import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_words,
    generate_text,
    create_texts_df,
)
from tickloom.llm.common import tokenizing
from tickloom.llm.common.chunks import map_column, rebatch_by_bytes, slice_by_bytes
from tickloom.llm.common.ordering import with_token_positions
from tickloom.llm.common.scratch import ScratchDir
from tickloom.llm.common.tokenizing import (
    DocumentEncoder,
    WordEncodingCache,
    tokenizer_file,
)
from tickloom.llm.common.words import split_on_whitespace
from tickloom.sources.folders import Folder, get_shared_folder

EDGE_CASE_CHARS = "aBs'.,!1é\u0301Σ世 \n\t\x1c\u0085\u00a0\u2003\u3000\x00"
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=30), max_size=6
)


@given(EDGE_CASE_TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in reference_words(text)]
    assert words.per_text.tolist() == [len(reference_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, library_ids, name):
    encoder = DocumentEncoder(spark, tokenizer_file(name), end_id=7)

    @settings(deadline=None, max_examples=300)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        expected = [[*library_ids(name, text), 7] for text in texts]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


def test_word_cache_stays_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    cache = WordEncodingCache(
        lambda words: (
            list("".join(words).encode()),
            [len(word.encode()) for word in words],
        ),
        "u1",
    )
    for seed in range(5):
        assert cache.encode(pa.array([generate_text(seed, 200)]))[
            0
        ].tobytes().decode() == generate_text(seed, 200)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_file("byte_bpe_50k.json")).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="does not split"):
        DocumentEncoder(spark, str(tmp_path / "other.json"), end_id=0)


def test_rebatch_bounds_chunk_size_and_preserves_rows():
    texts = [generate_text(seed, 10) for seed in range(200)] + [None] * 100
    chunks = list(
        rebatch_by_bytes(pa.table({"text": texts}).to_batches(7), "text", 1000)
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(chunk["text"].nbytes < 1200 and len(chunk) < 40 for chunk in chunks)


@given(st.lists(st.none() | st.text("ab", max_size=300)), st.integers(1, 500))
def test_slices_preserve_all_texts_in_order(texts, slice_bytes):
    slices = [
        part.to_pylist()
        for part in slice_by_bytes(pa.array(texts, pa.string()), slice_bytes)
    ]
    assert slices and sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in part[1:]) <= slice_bytes for part in slices
    )


def test_scratch_write_uses_small_arrow_batches_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    df = spark.range(0, 2000, 1, 1).select(rpad("id", 10_000, "x"))
    with ScratchDir(spark) as scratch:
        max_bytes, total_bytes = (
            scratch.store(df.mapInArrow(get_batch_sizes, "size bigint"))
            .agg(F.max("size"), F.sum("size"))
            .first()
        )
    assert max_bytes < 3_000_000 and total_bytes > 20_000_000
    assert spark.conf.get(config_key) == original_value


def test_map_column_passes_through_other_columns_regardless_of_name(spark):
    df = create_texts_df(spark, [(1, "abc")], "0", "a.b", "SIZE")
    result_df = map_column(df, "text", lambda texts: [np.array([3])], "size bigint")
    assert result_df.first().asDict() == {
        "doc_id": 1,
        "0": "clash",
        "a.b": "clash",
        "size": 3,
    }


def test_token_positions_are_contiguous_across_partitions_with_one_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    df = session.range(500).select(
        "id", (col("id") * 7919 % 97).alias("key"), (col("id") % 5).alias("n_tokens")
    )
    ordered_df = with_token_positions(df, "key", "id")
    assert (
        ordered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    actual = ordered_df.collect()
    assert actual == sorted(actual, key=lambda row: (row.key, row.id))
    assert [row.position + row.n_tokens for row in actual] == np.cumsum(
        [row.n_tokens for row in actual]
    ).tolist()


def test_scratch_dir_cleans_up_only_its_own_files(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    with ScratchDir(spark) as outer:
        outer_df = outer.store(spark.range(3))
        dirs_before = shared_folder.find("scratch-*")
        with ScratchDir(spark) as inner:
            inner.store(spark.range(3))
        assert shared_folder.find("scratch-*") == dirs_before
        assert outer_df.count() == 3
