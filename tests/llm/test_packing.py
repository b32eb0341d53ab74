import itertools
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, create_texts_df
from tickloom.llm.common.tokenizing import tokenizer_file
from tickloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents

VOCABULARY = "word_bpe_49k.json"


def pack(documents, sequence_tokens=64):
    return pack_documents(
        documents, tokenizer_file(VOCABULARY), end_id=1, sequence_tokens=sequence_tokens
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_of_edge_case_rows_once_without_gaps(spark, library_ids):
    packed_df = pack(
        create_texts_df(
            spark, make_edge_case_rows(), "key", "vector", "position", "ids", "offset"
        )
    )
    pieces = packed_df.collect()
    position = 0
    documents = []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 64)
        assert 0 < piece.length == len(piece.ids) // 4 <= 64 - piece.offset
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    expected = [
        (doc_id, (*library_ids(VOCABULARY, text), 1))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, size, ids in documents if size == len(ids)
    ) == Counter(expected)

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(
        piece.ids for piece in pieces
    )
    assert {len(row.ids) for row in sequences[:-1]} == {4 * 64}


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    documents = create_texts_df(
        spark,
        [
            (seed, generate_text(seed, 150, ("en", "de", "fr")[seed % 3]))
            for seed in range(300)
        ],
    )
    pieces = pack(documents, 2048).collect()
    languages = np.array([piece.doc_id % 3 for piece in pieces if piece.start == 0])
    assert (np.diff(languages) == 0).mean() > 0.85
    assert pack(documents.repartition(3), 2048).collect() == pieces


def test_duplicate_texts_are_spread_across_partitions(spark):
    packed_df = pack(
        create_texts_df(spark, [(doc_id, "the same text") for doc_id in range(400)])
    )
    partition_sizes = Counter(
        row[0] for row in packed_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 300


def test_empty_input_returns_no_pieces(spark):
    assert pack(create_texts_df(spark, [])).isEmpty()
