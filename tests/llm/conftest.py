from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.common.sharded import BLOCK_BYTES
from tickloom.llm.common.tokenizing import tokenizer_file


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Reduce the block size so that even a small corpus spans many blocks and shards."""
    spark.conf.set(BLOCK_BYTES, "20000")
    yield
    spark.conf.unset(BLOCK_BYTES)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a function that encodes a full text to reference token ids using the ``tokenizers`` library."""
    tokenizers = {
        name: Tokenizer.from_file(tokenizer_file(name))
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    }
    for tokenizer in tokenizers.values():
        tokenizer.encode_special_tokens = True
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
