"""Tests for table storage, the shared storage folder and streaming sources."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import arrow_schema, create_df
from tickloom.sources.folders import Folder, get_shared_folder
from tickloom.sources.store import Table
from tickloom.sources.streams import TextCapture, from_kafka, to_kafka


def create_numbers_df(spark, *rows):
    return create_df(spark, "part bigint, value bigint", rows)


def test_replace_partitions_overwrites_even_without_replacement_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"]).replace(
        create_numbers_df(spark, (1, 1), (2, 2), (3, 3))
    )
    unchanged_partition = table.folders[0]
    table.replace_partitions(
        table.read().filter("part = 2").withColumn("value", col("value") * 10), [2, 3]
    )
    reopened_table = Table(spark, str(tmp_path))
    assert_rows_equal(reopened_table.read(), [(1, 1), (2, 20)])
    assert (
        unchanged_partition in reopened_table.folders
        and len(reopened_table.unused_folders) == 2
    )


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"]).replace(
        create_numbers_df(spark, (1, 1)), progress=1
    )
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("long")),
            progress=2,
        )
    reopened_table = Table(spark, str(tmp_path))
    assert_rows_equal(reopened_table.read(), [(1, 1)])
    assert reopened_table.marks == {"progress": 1}


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(create_numbers_df(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(create_numbers_df(spark, (2, 2)))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(1, 1)])


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(create_numbers_df(spark)).read().dtypes == [
        ("part", "bigint"),
        ("value", "bigint"),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        " padded ",
        '"',
        'a,"b"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "#note",
        "null",
        "\U0001d54f",
    ]
    rows = [(text, number) for text in texts for number in (None, 0.1 + 0.2, -1e-300)]
    input_df = create_df(spark, "text string, number double", rows).withColumn(
        "day", lit("0001-01-01").cast("date")
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), file_format="csv").replace(input_df).read()
    ) == collect_sorted_rows(input_df)


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("note.json", {"first": True})
    with pytest.raises(FileExistsError):
        folder.write_note("note.json", {"first": False})
    assert folder.read_note("note.json") == {"first": True}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_captured_lines_become_messages_with_stable_ids(spark, tmp_path):
    (tmp_path / "first.txt").write_bytes(b'{"type":"ping"}\r\n\n{"type":"ping"}\n')
    capture = TextCapture(str(tmp_path), connection_id=4)
    before = collect_sorted_rows(capture.snapshot(spark))
    (tmp_path / "second.txt").write_text("{}")
    after = collect_sorted_rows(capture.snapshot(spark))
    assert sorted(row.raw_text for row in after) == [
        "",
        '{"type":"ping"}',
        '{"type":"ping"}',
        "{}",
    ]
    assert set(before) < set(after) and len({row.message_id for row in after}) == 4


def test_large_capture_preserves_line_order_across_input_splits(spark, tmp_path):
    lines = ["" if i < 300 or i % 7 == 0 else f'{{"n":{i}}}' for i in range(600)]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/large.txt").write_text("\n".join(lines))
    capture = TextCapture(f"{tmp_path}/lines")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    small_split_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    assert (
        small_split_session.read.text(capture.location)
        .select("_metadata.file_block_start")
        .distinct()
        .count()
        > 10
    )
    assert set(collect_sorted_rows(capture.snapshot(small_split_session))) == set(
        collect_sorted_rows(capture.snapshot(spark))
    )

    writer = capture.stream(small_split_session).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    for messages_df in (
        capture.snapshot(small_split_session),
        spark.read.parquet(f"{tmp_path}/out"),
    ):
        text_by_id = {
            row.message_id: row.raw_text for row in collect_sorted_rows(messages_df)
        }
        assert [text_by_id[message_id] for message_id in sorted(text_by_id)] == lines


@pytest.mark.parametrize(
    "table, expected",
    [
        ("trade_log", (1, 7, b"key", b"{}", 99)),
        ("output_log", ("name", 1, 7, b"{}", 99)),
        ("feed_messages", (2**48 + 7, 1, 99, "{}")),
    ],
)
def test_from_kafka_maps_records_to_table_schema(spark, table, expected):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    result = from_kafka(
        create_df(spark, kafka_schema, [(b"key", b"{}", "name", 1, 7, 99)]), table
    ).toArrow()
    assert result.schema == arrow_schema(table)
    assert_rows_equal(result, [expected])


def test_to_kafka_includes_key_only_for_trades(spark):
    assert to_kafka(create_df(spark, "trade_log", [])).columns == ["key", "value"]
    assert to_kafka(create_df(spark, "output_log", [])).columns == ["value"]
