import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_edge_case_rows, create_texts_df
from tickloom.llm.common.tokenizing import tokenizer_file
from tickloom.llm.rans import RansCoder, CorruptBlockError, normalize_frequencies
from tickloom.llm.token_files import read_token_files, write_token_files

VOCABULARY = "byte_bpe_50k.json"


def build_coder(ids: np.ndarray) -> RansCoder:
    return RansCoder(normalize_frequencies(np.bincount(ids)).tolist())


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=200))
def test_block_round_trips(ids):
    coder = build_coder(np.array(ids))
    assert coder.decode(coder.encode(np.array(ids))).tolist() == ids


def test_multi_lane_block_size_is_near_entropy_bound():
    ids = np.random.default_rng(1).zipf(1.2, 300_001) % 50_000
    coder = build_coder(ids)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    assert 8 * (len(block.stream) + len(block.checkpoints)) < 1.03 * len(ids) * -(
        probs @ np.log2(probs)
    )


def test_detects_corruption_and_mismatched_frequency_table():
    ids = np.arange(5000) % 37
    coder = build_coder(ids)
    block = coder.encode(ids)
    # Simulate corruption by truncating the stream or reversing the checkpoints.
    for corrupted in (
        block._replace(stream=block.stream[:-4]),
        block._replace(checkpoints=block.checkpoints[::-1]),
    ):
        with pytest.raises(CorruptBlockError, match="stored bytes"):
            coder.decode(corrupted)
    with pytest.raises(CorruptBlockError, match="other ids"):
        build_coder(ids % 30).decode(block)
    with pytest.raises(ValueError, match="table lacks"):
        build_coder(ids * 2).encode(ids)


def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, library_ids):
    documents = create_texts_df(
        spark, make_edge_case_rows(), "ids", "key", "position", "start", "n_tokens"
    )
    write_token_files(
        documents, str(tmp_path), tokenizer_file(VOCABULARY), end_id=0, block_tokens=300
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        (doc_id, [*library_ids(VOCABULARY, text), 0])
        for doc_id, text in make_edge_case_rows()
    ]
    expected.sort(
        key=lambda row: (row[0] is not None, row[0], np.array(row[1], "<u2").tobytes())
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for _, ids in expected]
    ).tolist()
    assert spark.read.parquet(f"{tmp_path}/blocks").count() > 5


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        create_texts_df(spark, []), str(tmp_path), tokenizer_file(VOCABULARY), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
