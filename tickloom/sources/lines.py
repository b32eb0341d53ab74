"""Number the lines of text files across input splits, so a file never has to fit in a single row or task."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64


def with_line_positions(text_df: DataFrame) -> DataFrame:
    """Return each line's ``value``, ``file_name``, ``modified_at`` and ``place``, its increasing position in the file.

    In batch reads, ``place`` is the line number regardless of how the file is split. Streaming reads cannot count the
    lines in earlier splits, so ``place`` jumps to the starting byte offset of each subsequent split.
    """
    lines = text_df.select(
        "value",
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("modified_at"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
    )
    numbered = _number_lines_in_split(lines)
    if text_df.isStreaming:
        # A line that begins exactly at a split's first byte belongs to the previous split.
        numbered = numbered.withColumn("before", col("start") + least("start", lit(1)))
    else:
        running_count = F.sum("count").over(Window.partitionBy("file").orderBy("start"))
        splits = (
            lines.groupBy("file", "start")
            .count()
            .withColumn("before", running_count - col("count"))
        )
        numbered = numbered.join(splits, ["file", "start"])
    return numbered.select(
        "value",
        "file_name",
        "modified_at",
        (col("before") + col("line")).alias("place"),
    )


def _number_lines_in_split(lines: DataFrame) -> DataFrame:
    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = Counter()
        for batch in filter(len, batches):
            split_keys = np.column_stack([batch["file"], batch["start"]])
            line_numbers = []
            for group in np.split(
                split_keys,
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1,
            ):
                line_numbers.append(
                    line_counts[tuple(group[0])] + np.arange(len(group))
                )
                line_counts[tuple(group[0])] += len(group)
            yield batch.append_column("line", pa.array(np.concatenate(line_numbers)))

    return lines.mapInArrow(
        add_line_numbers, f"{lines.schema.toNullable().toDDL()}, line bigint"
    )
