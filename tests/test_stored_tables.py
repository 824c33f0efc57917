"""Tests for tables and topics on shared storage, and for job idempotency across interruptions and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from strandwatch.functions.clock import from_seconds
from strandwatch.functions.topic_patterns import TopicPattern
from strandwatch.jobs.alert_history import AlertRegistry, backfill_alerts
from strandwatch.jobs.sequence_tables import (
    FileCountStore,
    count_registered_files,
    load_codon_dictionaries,
)
from strandwatch.operators.logs.alerts import decode_alerts
from strandwatch.operators.sequences.proteins import translate_records
from strandwatch.plans import inputs
from strandwatch.plans.cross_checks import cross_check_sql
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.sources.period_table import PeriodTable
from strandwatch.sources.reports import write_protein_fasta
from strandwatch.sources.storage import (
    CHECKPOINT_SETTING,
    claim_sequence_number,
    get_shared_folder,
)
from strandwatch.sources.tables import read_table
from strandwatch.sources.topics import (
    Capture,
    FolderBroker,
    KafkaBroker,
    as_messages,
    open_topics,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    session_settings,
    read_text_output,
)
from tests.made_up_tables import STANDARD_CODE, create_dataframe, number_lines


def test_keyed_table_matches_reference_dict_across_snapshots_and_replays(
    spark, tmp_path
):
    table = KeyedTable(
        str(tmp_path), "id bigint, version int", ["id"], snapshot_every=2
    )
    expected = {}
    assert table.read(spark).isEmpty()
    for version in range(6):
        previous, upserted, deleted = (
            dict(expected),
            range(version, version + 3),
            range(version - 2, version + 1, 2),
        )
        for value in (version, -1):
            df = spark.range(upserted.start, upserted.stop, numPartitions=1).withColumn(
                "version", lit(value)
            )
            table.upsert(
                df,
                version,
                delete=spark.range(deleted.start, deleted.stop, 2, numPartitions=1),
            )
        expected = {
            key: n for key, n in expected.items() if key not in deleted
        } | dict.fromkeys(upserted, version)
        assert_rows_equal(table.read(spark), list(expected.items()))
    assert_rows_equal(table.read(spark, before=5), list(previous.items()))
    assert table.next_version(spark) == 6
    superseded = [Path(folder).name for folder in table.superseded_folders(spark)]
    assert superseded == ["changes-0000000001", "snapshot-0000000000"]


def test_period_table_reads_stay_bounded_and_late_rows_are_applied(spark, tmp_path):
    table = PeriodTable(
        str(tmp_path),
        "id bigint, ts timestamp_ntz, version int",
        ["id"],
        "ts",
        100,
        snapshot_every=8,
    )

    def make_batch(ids: range, version: int):
        df = spark.range(ids.start, ids.stop, numPartitions=1)
        return df.withColumns({"ts": from_seconds(col("id")), "version": lit(version)})

    scan_sizes = []
    for version in range(50):
        table.upsert(
            make_batch(range(10 * version, 10 * version + 10), version), version
        )
        files = table.read(spark, version + 1, [version // 10]).inputFiles()
        scan_sizes.append(
            (len(files), sum(pq.read_metadata(file).num_rows for file in files))
        )
    assert scan_sizes == scan_sizes[:10] * 5 and max(scan_sizes) == (8, 80)

    for version in (50, -1):
        table.upsert(
            make_batch(range(3, 4), version),
            50,
            delete=make_batch(range(3, 5), version),
        )
    expected = [(key, 50 if key == 3 else key // 10) for key in range(500) if key != 4]
    assert_rows_equal(table.read(spark).drop("ts"), expected)


def test_sequence_numbers_are_claimed_in_order(spark, tmp_path):
    assert [claim_sequence_number(spark, str(tmp_path)) for _ in range(20)] == list(
        range(20)
    )


def test_failed_write_leaves_tables_and_topics_unchanged(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "id bigint", ["id"])
    broker = FolderBroker(str(tmp_path / "topics"))
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    table.upsert(spark.range(1), 0)
    with pytest.raises(PySparkException):
        table.upsert(failing_df, 1)
    with pytest.raises(PySparkException):
        broker.publish(as_messages(failing_df, lit("input"), lit("text")), "first")
    assert_rows_equal(table.read(spark), [(0,)])
    assert broker.read_all(spark).isEmpty()


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_cluster_session({}))


def test_kafka_options(spark):
    broker = KafkaBroker("a:9092", {"kafka.security.protocol": "SSL"})
    common = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
        "includeHeaders": "true",
    }
    subscription = {
        "subscribePattern": "(?i)input",
        "startingOffsets": "latest",
        "kafka.group.id": "main",
    }
    assert (
        broker.subscribe_options(TopicPattern(spark, "input"), "main")
        == common | subscription
    )
    assert broker.read_options("output") == common | {
        "subscribe": "output",
        "startingOffsets": "earliest",
    }


def test_open_topics_selects_backend_from_address():
    assert open_topics("a:9092,b.example:9093") == KafkaBroker("a:9092,b.example:9093")
    assert open_topics("hdfs://name:8020/topics") == FolderBroker(
        "hdfs://name:8020/topics"
    )
    assert open_topics("data/syslog_records.parquet") == Capture(
        "data/syslog_records.parquet"
    )


def test_revisions_are_idempotent_and_order_independent(spark, tmp_path, awkward_dir):
    store = FileCountStore(str(tmp_path), STANDARD_CODE)
    revisions = read_table(spark, awkward_dir, "fasta_revisions")
    for condition in ("revision >= 2", "revision < 2", "true"):
        store.load(inputs.fasta_lines(spark, awkward_dir))
        store.revise(revisions.filter(condition))
    assert_matches_sql(
        store.counts(spark), cross_check_sql("amino_acid_counts_upsert"), awkward_dir
    )
    updates = [
        spark.read.parquet(str(folder)) for folder in sorted(tmp_path.glob("changes-*"))
    ]
    assert [{row.file_id for row in update.collect()} for update in updates] == [
        {1, 2, 3},
        {6, 50},
        set(),
    ]


def test_retrying_interrupted_registry_merge_does_not_double_count(
    spark, tmp_path, awkward_dir, monkeypatch
):
    registry = AlertRegistry(str(tmp_path), 2024)
    new_lines = inputs.syslog_records(spark, awkward_dir).withColumnRenamed(
        "msg_value", "line"
    )
    registry.merge(
        decode_alerts(inputs.alert_archive(awkward_dir).read(spark, "output"))
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt)
        registry.merge(new_lines.filter("topic = 'input'"))
    registry.merge(new_lines)
    registry.merge(new_lines)
    assert_matches_sql(
        registry.problems(spark), cross_check_sql("alert_register_merge"), awkward_dir
    )


def test_backfill_preserves_existing_alerts_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    broker = FolderBroker(str(tmp_path))
    file_lines = read_table(spark, awkward_dir, "log_file_lines")
    existing = inputs.alert_archive(awkward_dir).read(spark, "output")
    broker.publish(as_messages(existing, col("topic"), col("value")), "earlier")
    added = backfill_alerts(file_lines, broker, "output")
    assert_matches_sql(added, cross_check_sql("alert_backfill"), awkward_dir)
    assert backfill_alerts(file_lines, broker, "output").isEmpty()
    expected = (
        decode_alerts(existing)
        .select("label", "line")
        .union(added.select("label", "line"))
    )
    assert_rows_equal(
        decode_alerts(broker.read(spark, "output")).select("label", "line"), expected
    )


def test_reports_invalid_code_files_and_dependent_fasta_files(
    spark, tmp_path, awkward_dir
):
    lines = inputs.fasta_lines(spark, awkward_dir)
    code_lines = inputs.code_lines(spark, awkward_dir)
    load_codon_dictionaries(code_lines, str(tmp_path))
    count_registered_files(
        lines, inputs.fasta_files(spark, awkward_dir), code_lines, str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad_lines")).drop("line"),
        [("broken.txt", 2), ("broken.txt", 3)],
    )
    skipped_files = [(3, "broken.txt", "unusable"), (-4, "Standard.txt", "unknown")]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "set_aside")), skipped_files)


def test_protein_fasta_preserves_order_across_part_files(spark, tmp_path):
    lines = create_dataframe(
        spark,
        "fasta_lines",
        number_lines(7, [">a", "ATG" + "A" * 360, "TAA", ">b", "ATGn"]),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_protein_fasta(
            translate_records(lines, STANDARD_CODE), str(tmp_path / "out")
        )
    assert read_text_output(tmp_path / "out").splitlines() == [
        *(">file7_line1 frame=1", "M" + "K" * 59, "K" * 60, "K*"),
        *(">file7_line1 frame=2", "*" + "K" * 59, "K" * 60, "N"),
        *(">file7_line1 frame=3", "E" + "K" * 59, "K" * 60, "I"),
        *(">file7_line4 frame=1", "M", ">file7_line4 frame=2", "X"),
    ]
