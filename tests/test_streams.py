"""Tests that streaming results match batch results regardless of input batching, ordering, restarts and replays."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strandwatch.functions.topic_patterns import TopicPattern
from strandwatch.jobs.typed_log import TypedLog
from strandwatch.operators.logs.alerts import decode_alerts
from strandwatch.plans import inputs
from strandwatch.plans.catalog import discover_queries
from strandwatch.plans.cross_checks import cross_check_sql
from strandwatch.plans.inputs import MAIN_ALERT_CONFIG
from strandwatch.sources.tables import stream_table, table_path
from strandwatch.sources.topics import FolderBroker, KafkaBroker, as_capture
from strandwatch.streaming import monitors
from strandwatch.streaming.alerting import (
    fan_out_alerts,
    count_malformed_messages,
    resume_consumer_group,
    syslog_alert_job,
)
from strandwatch.streaming.log_files import ingest_log_files, log_files_to_alerts
from strandwatch.streaming.redelivery import OFFSETS_PER_BLOCK
from strandwatch.streaming.runs import STATE_SETTINGS, StreamRun
from strandwatch.streaming.throttling import AlertThrottle
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    fetch_sql_rows,
)
from tests.made_up_tables import (
    START_TIME,
    create_arrow_table,
    create_dataframe,
    awkward_tables,
    format_log_line,
)

STREAMING_QUERIES = [
    name for name in discover_queries() if name.startswith(("stream_", "syslog_alert_"))
]


class IncrementalDataFolder:
    """A data folder in which one table starts empty and is populated one file at a time."""

    def __init__(self, folder: Path, source_dir: str, table: str = "syslog_records"):
        shutil.copytree(source_dir, folder, ignore=shutil.ignore_patterns(f"{table}.*"))
        self.data_dir = str(folder)
        self.table = table
        self.files = Path(table_path(str(folder), table))
        self.files.mkdir()

    def add(self, rows: list[tuple]) -> None:
        pq.write_table(
            create_arrow_table(self.table, rows),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )


def delete_last_commit(run_folder: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = run_folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def alert_record(
    offset: int, seconds: int, severity: int = 3, partition: int = 0
) -> tuple:
    timestamp = START_TIME + timedelta(seconds=seconds)
    return (
        "input",
        partition,
        offset,
        timestamp,
        None,
        format_log_line(severity, timestamp, "web-1", message=f"m{offset}"),
    )


def test_alert_job_runs_on_trigger_interval_and_counts_malformed_messages(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    broker = FolderBroker(str(tmp_path / "topics"))
    run = StreamRun(str(tmp_path / "run"), interval_ms=50)
    query = syslog_alert_job(
        spark, inputs.input_topics(folder.data_dir), broker, MAIN_ALERT_CONFIG, run
    )
    try:
        for n_alerts, value in enumerate(["3,first", "0,second"], 1):
            folder.add(
                [
                    ("input", 0, 0, START_TIME, None, text)
                    for text in (value, "4,mild", "", None, "<34>")
                ]
            )
            query.processAllAvailable()
            assert query.isActive and broker.read(spark, "output").count() == n_alerts
    finally:
        query.stop()
    assert count_malformed_messages(query) == {0: 3, 1: 3}
    assert not query.lastProgress.stateOperators


def test_alert_job_can_fail_on_malformed_messages_and_rejects_feedback_loop(
    spark, tmp_path, awkward_dir
):
    source = inputs.input_topics(awkward_dir)
    broker = FolderBroker(str(tmp_path / "topics"))
    run = StreamRun(str(tmp_path / "run"))
    with pytest.raises(ValueError, match="its own alerts"):
        syslog_alert_job(
            spark, source, broker, replace(MAIN_ALERT_CONFIG, in_pattern=".*PUT"), run
        )
    with pytest.raises(StreamingQueryException, match="malformed log message"):
        syslog_alert_job(
            spark, source, broker, MAIN_ALERT_CONFIG, run, fail_on_malformed=True
        ).awaitTermination()
    assert broker.read_all(spark).isEmpty()


def test_fan_out_logs_rejected_configs(spark, tmp_path, empty_dir, caplog):
    configs = create_dataframe(
        spark,
        "alert_configs",
        [(1, "g", "input", "output", 1, 3), (2, "g", "input", "output", 0, 3)],
    )
    broker = FolderBroker(str(tmp_path / "topics"))
    run = StreamRun(str(tmp_path / "run"))
    fan_out_alerts(
        inputs.input_topics(empty_dir), broker, configs, run
    ).awaitTermination()
    assert caplog.messages == [
        "alert configuration 2 is not served: the interval must be positive"
    ]


def test_log_file_alerts_are_published_exactly_once_when_either_stage_restarts(
    spark, tmp_path
):
    landing_dir = tmp_path / "landed"
    state_dir = tmp_path / "state"
    broker = FolderBroker(str(tmp_path / "topics"))
    (landing_dir / "host").mkdir(parents=True)
    special_chars_line = '2,"quoted" \\ \t\r é𝛑 '
    (landing_dir / "a.log").write_bytes(
        f"3,twice\n\n6,mild\r\n{special_chars_line}".encode()
    )
    log_files_to_alerts(
        spark, str(landing_dir), broker, "input", MAIN_ALERT_CONFIG, str(state_dir)
    )

    (landing_dir / "host" / "b.log").write_text("3,twice\n")
    delete_last_commit(state_dir / "ingest")
    ingest_log_files(
        spark, str(landing_dir), broker, "input", StreamRun(str(state_dir / "ingest"))
    ).awaitTermination()
    delete_last_commit(state_dir / "alert")
    result = log_files_to_alerts(
        spark, str(landing_dir), broker, "input", MAIN_ALERT_CONFIG, str(state_dir)
    )

    assert_rows_equal(result, [("3,twice", "err", 2), (special_chars_line, "crit", 1)])
    ingested = as_capture(broker.read(spark, "input"))
    assert_rows_equal(
        ingested.select("msg_value"),
        [("3,twice",), ("3,twice",), ("",), ("6,mild",), (special_chars_line,)],
    )
    assert ingested.select("partition_no", "msg_offset").distinct().count() == 5


def test_throttle_cooldown_survives_restarts_and_suppressed_alerts_are_never_published(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    broker = FolderBroker(str(tmp_path / "topics"))
    for batch in ([(0, 0), (1, 10)], [(1, 10), (2, 599), (3, 600)], [(4, 1199)]):
        folder.add([alert_record(*record_args) for record_args in batch])
        job = AlertThrottle(broker, "output", StreamRun(str(tmp_path / "run")))
        job.finish(spark, job.start(inputs.entry_stream(spark, folder.data_dir)))
    assert_rows_equal(
        job.sent_alerts(spark).select("msg_offset", "n_held"), [(0, 2), (3, 1)]
    )
    published = decode_alerts(broker.read(spark, "output")).select("line")
    assert_rows_equal(published, [alert_record(0, 0)[-1:], alert_record(3, 600)[-1:]])


def test_throttled_topic_matches_sql_for_out_of_order_backlog(
    spark, tmp_path, awkward_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", awkward_dir)
    rows = awkward_tables()["syslog_records"]
    job = AlertThrottle(
        FolderBroker(str(tmp_path / "topics")),
        "output",
        StreamRun(str(tmp_path / "run")),
    )
    for batch_index in range(2):
        folder.add(rows[batch_index::2])
        (
            query := job.start(inputs.entry_stream(spark, folder.data_dir))
        ).awaitTermination()
    job.finish(spark, query)
    job.finish(spark, query)
    lines_by_key = {row[:3]: row[-1:] for row in rows}
    expected = [
        lines_by_key[row[:3]]
        for row in fetch_sql_rows(cross_check_sql("stream_alert_throttle"), awkward_dir)
    ]
    assert_rows_equal(
        decode_alerts(job.sink.read(spark, "output")).select("line"), expected
    )


def test_alert_is_buffered_until_all_partitions_pass_its_event_time(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    broker = FolderBroker(str(tmp_path / "topics"))
    job = AlertThrottle(
        broker, "output", StreamRun(str(tmp_path / "run"), interval_ms=50)
    )
    first_batch = [
        alert_record(0, 11),
        alert_record(1, 50, severity=6),
        alert_record(0, 0, severity=6, partition=1),
    ]
    lagging_batch = [
        alert_record(5, 10, partition=1),
        alert_record(6, 40, severity=6, partition=1),
    ]
    query = job.start(inputs.entry_stream(spark, folder.data_dir))
    try:
        for records, expected in (
            (first_batch, []),
            (lagging_batch, [lagging_batch[0][-1:]]),
        ):
            folder.add(records)
            query.processAllAvailable()
            assert_rows_equal(
                decode_alerts(broker.read(spark, "output")).select("line"), expected
            )
    finally:
        query.stop()
    job.finish(spark, query)
    assert broker.read(spark, "output").count() == 1
    assert_rows_equal(job.sent_alerts(spark).select("partition_no", "n_held"), [(1, 1)])


def test_partition_without_committed_offset_starts_at_latest_and_consumes_new_records(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    broker = FolderBroker(str(tmp_path / "topics"))
    commits = create_dataframe(spark, "offset_commits", [])
    run = StreamRun(str(tmp_path / "run"))
    source = inputs.input_topics(folder.data_dir)
    new_records = [alert_record(8, 1), alert_record(0, 2, partition=1)]
    for records in ([alert_record(7, 0)], new_records):
        folder.add(records)
        resume_consumer_group(
            source, broker, commits, MAIN_ALERT_CONFIG, run
        ).awaitTermination()
    assert_rows_equal(
        decode_alerts(broker.read(spark, "output")).select("line"),
        [record[-1:] for record in new_records],
    )


def test_resumed_consumer_group_and_file_pipeline_subscribe_from_earliest_kafka_offsets(
    spark, tmp_path, monkeypatch
):
    fake_broker = FolderBroker(str(tmp_path / "topics"))
    starting_offsets = []

    def subscribe(kafka, _, pattern, group=None):
        starting_offsets.append(
            kafka.subscribe_options(TopicPattern(spark, pattern), group)[
                "startingOffsets"
            ]
        )
        return fake_broker.subscribe(spark, pattern)

    monkeypatch.setattr(KafkaBroker, "subscribe", subscribe)
    for method in ("read", "read_matching", "stream_writer"):
        monkeypatch.setattr(
            KafkaBroker, method, staticmethod(getattr(fake_broker, method))
        )
    kafka = KafkaBroker("a:9092")
    commits = create_dataframe(spark, "offset_commits", [])
    (tmp_path / "landed").mkdir()
    resume_consumer_group(
        kafka, kafka, commits, MAIN_ALERT_CONFIG, StreamRun(str(tmp_path / "run"))
    ).awaitTermination()
    log_files_to_alerts(
        spark,
        str(tmp_path / "landed"),
        kafka,
        "input",
        MAIN_ALERT_CONFIG,
        str(tmp_path / "chain"),
    )
    assert starting_offsets == ["earliest", "earliest"]


def test_new_alert_extends_long_running_incident(spark, tmp_path, empty_dir):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    run = StreamRun(str(tmp_path / "run"))
    for offsets in (range(60), [60]):
        folder.add([alert_record(offset, 290 * offset) for offset in offsets])
        incidents = monitors.maintain_incidents(
            inputs.entry_stream(spark, folder.data_dir), run
        ).final(spark)
    assert_rows_equal(incidents.select("first_ts", "n_alerts"), [(START_TIME, 61)])


def test_escalations_match_warnings_to_critical_entries_across_midnight(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    midnight = 2 * 3600
    for record in (
        alert_record(0, midnight + 1, 2),
        alert_record(1, midnight - 599, 4),
        alert_record(2, midnight, 1),
    ):
        folder.add([record])
        entries = inputs.entry_stream(spark, folder.data_dir)
        escalations = monitors.keep_escalations(
            entries, StreamRun(str(tmp_path / "run"))
        ).final(spark)
    assert_rows_equal(
        escalations.select("msg_offset", "n_warnings", "lead_seconds"),
        [(0, 1, 600), (2, 1, 599)],
    )


def test_deduplication_state_scales_with_offset_blocks_not_records(
    spark, tmp_path, empty_dir
):
    folder = IncrementalDataFolder(tmp_path / "data", empty_dir)
    run = StreamRun(str(tmp_path / "run"))
    records = [
        alert_record(2**40 + offset, 0)
        for offset in range(0, 3 * OFFSETS_PER_BLOCK, 16)
    ]
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        for batch in (records[::2] * 2, records):
            folder.add(batch)
            monitor = monitors.maintain_incidents(
                inputs.entry_stream(spark, folder.data_dir), run
            )
            assert_rows_equal(
                monitor.final(spark).select("n_alerts"), [(len(set(batch)),)]
            )
    state_metrics = monitor.query.recentProgress[0].stateOperators[0]
    assert (
        state_metrics.numRowsTotal == 3
        and "rocksdbGetCount" in state_metrics.customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_streaming_typed_log_quarantines_malformed_lines(spark, tmp_path, awkward_dir):
    typed_log = TypedLog(str(tmp_path / "typed"), 2024)
    records = stream_table(spark, awkward_dir, "syslog_records")
    typed_log.write_stream(records, StreamRun(str(tmp_path / "run"))).awaitTermination()
    assert_matches_sql(
        typed_log.all_rows(spark), cross_check_sql("parse_syslog"), awkward_dir
    )
    malformed_rows_sql = """-- with: parsed_lines
        SELECT topic, partition_no, msg_offset, msg_value, error
        FROM syslog_records JOIN parsed_lines ON line IS NOT DISTINCT FROM msg_value WHERE error IS NOT NULL"""
    assert_rows_equal(
        typed_log.quarantine(spark), fetch_sql_rows(malformed_rows_sql, awkward_dir)
    )
    assert_rows_equal(
        typed_log.entries(spark),
        typed_log.all_rows(spark).filter("error IS NULL").drop("error"),
    )
