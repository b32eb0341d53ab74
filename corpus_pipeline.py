"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All but the last
return the ``documents`` schema and ignore extra columns. Each result is materialized as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    xxhash64,
)

from tickloom.llm.common.scratch import materialize
from tickloom.llm.common.tokenizing import tokenizer_file
from tickloom.llm.jaccard import find_near_duplicate_groups
from tickloom.llm.language import (
    UNDETERMINED,
    TextModel,
    extract_document_signals,
    identify_languages,
)
from tickloom.llm.packing import pack_documents
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.queries import in_fold, get_pseudonym_key, read_corpus_table
from tickloom.llm.toxicity import ToxicityModel
from tickloom.operators.reuse import prepare_lookup_join
from tickloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The model is trained on these documents and their ``labels``, with 20% held out for evaluation. Without labels,
    all documents are kept. Null and empty texts are scored normally, and duplicate rows are kept or dropped together.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(0))
    )
    return model.judge(docs).filter(~col("toxic")).select(DOCUMENT_COLUMNS)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as any language found in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped, and duplicate rows are kept or dropped together.
    If no document has a ``lang``, there are no training labels and all documents are kept.
    """
    model = TextModel.train(docs)
    if model.languages == [UNDETERMINED]:
        return docs.select(DOCUMENT_COLUMNS)
    keyed_docs = _with_row_key(docs)
    predictions = identify_languages(
        extract_document_signals(keyed_docs.select("row_key", "text", "source")), model
    )
    rejected_keys = prepare_lookup_join(
        predictions.filter(~col("kept")).select("row_key").distinct()
    )
    return keyed_docs.join(rejected_keys, "row_key", "anti").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words never match and are kept. Duplicate rows are reduced to one. They are deduplicated map-side
    before the shuffle on their key, so a heavily duplicated row cannot cause skew in a single task.
    """
    keyed_docs = _with_row_key(docs)
    groups = find_near_duplicate_groups(keyed_docs, carry=("row_key",))
    counts = groups.groupBy("row_key").agg(
        count("*").alias("present"), count_if("is_first").alias("staying")
    )
    duplicate_counts = materialize(
        counts.filter(col("present") > col("staying")), "surplus-rows"
    )
    deduped_docs = keyed_docs.join(
        prepare_lookup_join(duplicate_counts.select("row_key")), "row_key", "anti"
    )
    keys_to_dedupe = duplicate_counts.filter(col("staying") > 0).select("row_key")
    if not keys_to_dedupe.isEmpty():
        duplicates = materialize(
            keyed_docs.join(prepare_lookup_join(keys_to_dedupe), "row_key", "semi"),
            "repeated-rows",
        )
        deduped_docs = deduped_docs.unionByName(duplicates.dropDuplicates(["row_key"]))
    return deduped_docs.select(DOCUMENT_COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and adjust ``n_chars`` for any length change. All rows are kept; null text stays null."""
    docs_with_length = docs.select(*DOCUMENT_COLUMNS, length("text").alias("length"))
    length_delta = coalesce(length("text") - col("length"), lit(0))
    pseudonymised_docs = pseudonymise(docs_with_length, get_pseudonym_key(spark))
    return pseudonymised_docs.withColumn(
        "n_chars", col("n_chars") + length_delta
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with its token ids and their CRC32."""
    pieces = pack_documents(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=1, sequence_tokens=2048
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a join key for matching results back to their rows, even when ``doc_id`` is null or not unique."""
    key_parts = [
        col("doc_id").cast("string"),
        *(F.hex(xxhash64(name)) for name in ("text", "source")),
    ]
    return docs.select(*DOCUMENT_COLUMNS, concat_ws(":", *key_parts).alias("row_key"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
