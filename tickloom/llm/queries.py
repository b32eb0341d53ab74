"""Queries that run each corpus operator over its full input table, read from a corpus data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tickloom.llm.byte_pairs import BytePairCodec
from tickloom.llm.common.sharded import Blocks
from tickloom.llm.common.tokenizing import tokenizer_file
from tickloom.llm.jaccard import SimilaritySettings, find_near_duplicate_groups
from tickloom.llm.katz import KatzModel
from tickloom.llm.language import (
    TextModel,
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from tickloom.llm.neighbours import GraphIndex
from tickloom.llm.packing import pack_documents
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.quality import apply_quality_rules, learn_quality_rules
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import table_path

PSEUDONYM_SECRET = "spark.tickloom.pseudonymSecret"
_DEMO_SECRET = "public demonstration key"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form, modulo 5). Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from ``spark.tickloom.pseudonymSecret``. If unset, warn and fall back to the public demo key."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if secret is None:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return (_DEMO_SECRET if secret is None else secret).encode()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold.

    ``predicted`` thresholds the score at 0.5; ``rejected`` uses the calibrated per-language ``threshold``.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    model = ToxicityModel.train(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    return model.judge(documents, keep_text=False).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        col("toxic").alias("rejected"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, read them back, and summarize each document's tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        documents, output_dir, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilaritySettings(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the multilingual byte-level BPE codec and hash the ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return codec.round_trip(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model trained on all but the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1).alias("held_out"), "text"
    )
    corpus = Blocks.write(documents, new_work_folder(spark, "text-blocks"))
    model = KatzModel.train(
        corpus.without("held_out"), new_work_folder(spark, "katz-model")
    )
    train_tokens = (
        lit(model.estimates.train_tokens).cast("bigint").alias("train_tokens")
    )
    return model.score(corpus).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = GraphIndex.build(vectors, new_work_folder(spark, "graph-index"))
    return index.search(vectors.filter(col("vec_id") % 50 == 0), count=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_file("word_bpe_49k.json"), end_id=1, sequence_tokens=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, its ``kept`` flag, and the learned rule that rejects it, if any."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page; each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the ``lang`` of all documents outside the held-out fold. Pages are unlabelled, so they
    are all held out.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html", lit(True).alias("held_out")
    )
    document_signals = extract_document_signals(
        documents.select("doc_id", "text", "source", in_fold(0).alias("held_out"))
    )
    signals = document_signals.drop("source").unionByName(
        extract_page_signals(pages), allowMissingColumns=True
    )
    predictions = identify_languages(
        signals, TextModel.train(documents.filter(~in_fold(0)))
    )
    return predictions.select(
        "doc_id", "page_id", "held_out", "declared", "language", "confidence", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms."""
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )
