"""Tests that the CLI passes its options through to jobs."""

import shlex

import pytest

from tests.support import plain
from tests.support.comparing import assert_rows_equal
from tests.support.tables import read_table_rows
from tests.support.wire import make_frame
from tickloom import cli
from tickloom.sources.store import Table
from tickloom.sources.streams import KafkaTopic
from tickloom.streaming.feed import LiveSystem
from tickloom.streaming.job import StreamJob


def run(command_line):
    cli.main(shlex.split(command_line))


def build_input_args(data_dir, tables):
    return " ".join(
        f"--{table.replace('_', '-')} {data_dir}/{table}.parquet"
        for table in tables.split()
    )


def parse_call(command_line):
    return cli.Call(cli.build_parser().parse_args(shlex.split(command_line)))


def test_queries_command_lists_descriptions(capsys):
    run("queries")
    assert "One-minute candles." in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, tables",
    [
        ("ingest-feed", "feed_messages"),
        ("land-trades", "trade_log wire_schemas"),
        ("migrate-trades --version-no 2", "trade_log wire_schemas"),
        ("filter-ticks", "trades"),
        ("replay-feed", "feed_messages"),
        ("merge-load --load-id first", "trades"),
        ("sketch-load --load-id first", "trades"),
        ("compact-archive --cutoff 2025-03-01", "window_archive"),
        ("daily-report", "window_archive"),
        ("refresh-report", "window_archive"),
        ("export-trades --partitions 3", "trades"),
        ("export-outputs", "window_archive"),
    ],
)
def test_batch_commands_write_output_tables(spark, odd_dir, tmp_path, command, tables):
    run(f"{command} {build_input_args(odd_dir, tables)} --output {tmp_path}")
    output_tables = [
        Table(spark, str(versions_dir.parent))
        for versions_dir in tmp_path.glob("**/versions")
    ]
    assert output_tables and not any(table.read().isEmpty() for table in output_tables)


def test_backfill_applies_day_and_threshold_options(spark, odd_dir, tmp_path, capsys):
    run(f"build-alerts {build_input_args(odd_dir, 'trades')} --output {tmp_path}")
    run(f"backfill-alerts --output {tmp_path} --day 2025-03-08 --threshold-pct 3")
    backfilled = Table(spark, f"{tmp_path}/alerts").read().filter("threshold_pct <> 2")
    assert_rows_equal(
        backfilled.selectExpr("string(day)", "threshold_pct").distinct(),
        [("2025-03-08", 3.0)],
    )
    run(f"describe-table --output {tmp_path}/alerts")
    (unused_line,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("unused")
    )
    assert unused_line.endswith("day=2025-03-08")


@pytest.mark.parametrize(
    "command, tables",
    [
        ("detect-topic --start 2025-03-09T00:00:10", "trade_log wire_schemas"),
        ("detect-warm", "trades window_archive"),
        ("detect-on-clock", "trades"),
        ("live-system", "feed_messages instruments"),
        ("land-outputs", "output_log wire_schemas"),
        ("notify", "trades instruments"),
        ("watch-reactions", "trades instruments"),
        ("watch-silence", "trades"),
        ("event-windows", "trades"),
        ("sliding-windows --slide-seconds 5", "trades"),
        ("dedup-trades", "trades"),
        ("ticker-board", "trades"),
    ],
)
def test_stream_commands_build_jobs(spark, odd_dir, tmp_path, command, tables):
    call = parse_call(
        f"{command} {build_input_args(odd_dir, tables)} --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    assert isinstance(call.options.function(call), StreamJob | LiveSystem)


def test_publish_feed_uses_given_schema_ids(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/first.txt").write_text(
        '{"type":"ping"}\n{"type":"trade","data":[{"s":"A","p":1,"v":2,"t":3}]}'
    )
    run(
        f"publish-feed --feed-messages text:{tmp_path}/lines --schema-ids 11 12 13 14 --mode catch-up"
        f" --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    records = spark.read.parquet(f"{tmp_path}/out/trades").select(
        "record_key", "record_value"
    )
    assert_rows_equal(
        records, [(make_frame(12, "A"), make_frame(11, "A", 1.0, 2.0, 3))]
    )


def test_publish_feed_assigns_offsets_in_line_order(spark, tmp_path):
    lines = [
        f'{{"type":"trade","data":[{{"s":"A","p":1,"v":2,"t":{i}}}]}}'
        for i in range(20)
    ]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/first.txt").write_text("\n".join(lines))
    run(
        f"publish-feed --feed-messages text:{tmp_path}/lines --schema-ids 11 12 13 14 --mode catch-up"
        f" --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    records = spark.read.parquet(f"{tmp_path}/out/trades").select(
        "log_offset", "record_value"
    )
    assert_rows_equal(
        records, [(i, make_frame(11, "A", 1.0, 2.0, i)) for i in range(20)]
    )


def test_kafka_uri_is_parsed_into_servers_and_topic():
    call = parse_call(
        "publish-feed --feed-messages kafka://a:1,b:2/raw --batch-limit 500 --output out --checkpoint state"
    )
    assert call.source("feed_messages") == KafkaTopic(
        "a:1,b:2", "raw", "feed_messages", batch_limit=500
    )


def test_kafka_servers_default_to_env_var_and_options_are_forwarded(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "c:3")
    call = parse_call(
        "publish-feed --feed-messages kafka:///in --kafka-option a=b --publish-to --output o --checkpoint s"
    )
    assert call.source("feed_messages") == KafkaTopic(
        "c:3", "in", "feed_messages", options={"a": "b"}
    )
    assert call.kafka_target == KafkaTopic("c:3", "trades", options={"a": "b"})


def test_query_command_saves_result_to_table(spark, odd_dir, tmp_path):
    run(f"query --name price_aggregates --data-dir {odd_dir} --save-to {tmp_path}")
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(),
        plain.arrival_windows(read_table_rows(odd_dir, "trades")),
    )


def test_settings_are_read_from_options_or_env_vars(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("WINDOW_SECONDS", "10")
    run(
        f"detect-trades --trades {odd_dir}/trades.parquet --threshold-pct 4 --mode finish"
        f" --output {tmp_path}/tables --checkpoint {tmp_path}/checkpoint"
    )
    expected = plain.alerts(
        plain.arrival_windows(read_table_rows(odd_dir, "trades"), 10_000), 4.0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/tables/alerts").drop("day"), expected
    )


@pytest.mark.parametrize(
    "option", ["--window-seconds 0", "--threshold-pct nan", "--threshold-pct -1"]
)
def test_invalid_settings_raise_before_writing_output(spark, tmp_path, option):
    with pytest.raises(ValueError):
        run(
            f"detect-trades --trades {tmp_path} --output {tmp_path}/out --checkpoint {tmp_path}/state {option}"
        )
    assert not list(tmp_path.iterdir())
