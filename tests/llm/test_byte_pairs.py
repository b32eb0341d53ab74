import base64
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import make_edge_case_rows, create_texts_df
from tickloom.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_ranks
from tickloom.llm.common.tokenizing import tokenizer_file


def tiktoken_rows(path: str, rows: list[tuple]) -> Counter:
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    encode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    encoded = (
        (doc_id, np.array(encode(text or ""), "<u4"), (text or "").encode())
        for doc_id, text in rows
    )
    return Counter(
        (doc_id, len(ids), ids.tobytes(), text) for doc_id, ids, text in encoded
    )


def write_ranks(path, tokens: list[bytes]) -> str:
    path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng, path = random.Random(3), tokenizer_file(name)
    tokens = [token.decode(errors="ignore") for token in read_ranks(path)]
    characters = [
        chr(code) for code in range(1, 0x34000, 7) if not 0xD800 <= code < 0xE000
    ]
    rows = make_edge_case_rows() + [
        (0, "".join(rng.choices(parts, k=60))) for parts in (tokens, characters) * 150
    ]
    result_df = BytePairCodec(spark, path).round_trip(
        create_texts_df(spark, rows, "ids", "decoded", "n_tokens")
    )
    assert Counter(map(tuple, result_df.collect())) == tiktoken_rows(path, rows)


def test_token_unreachable_by_merges_is_encoded_as_single_token(spark, tmp_path):
    path = write_ranks(
        tmp_path / "ranks", [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    )
    codec = BytePairCodec(spark, path)
    rows = [(1, "xyz"), (2, "xyzz"), (3, "aaaaa"), (4, None)]
    encoded_df = codec.encode(create_texts_df(spark, rows))
    decoded_df = codec.decode(
        encoded_df.select("doc_id", "n_tokens", encoded_df.ids.alias("kept_ids"), "ids")
    )
    assert Counter(map(tuple, decoded_df.collect())) == tiktoken_rows(path, rows)
    assert codec.round_trip(create_texts_df(spark, [])).isEmpty()


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(write_ranks(tmp_path / "ranks", [b"a", b"b"]))
