"""Queries that run the alert job, its individual steps and its variants over the complete topic captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandwatch.jobs.alert_history import AlertRegistry, backfill_alerts
from strandwatch.operators.logs import alerts
from strandwatch.plans import inputs
from strandwatch.plans.inputs import (
    LOG_YEAR,
    MAIN_ALERT_CONFIG,
    alert_archive,
    input_topics,
)
from strandwatch.sources.storage import new_work_path
from strandwatch.sources.tables import CAPTURE_SCHEMA, read_table
from strandwatch.sources.topics import (
    ALL_TOPICS,
    FolderBroker,
    as_capture,
    as_records,
    header,
)
from strandwatch.streaming import alerting
from strandwatch.streaming.runs import StreamRun
from strandwatch.streaming.throttling import AlertThrottle


def _create_run(spark: SparkSession, purpose: str) -> tuple[FolderBroker, StreamRun]:
    run = StreamRun.once(spark, purpose)
    return FolderBroker(run.path("topics")), run


def _read_published(spark: SparkSession, broker: FolderBroker) -> DataFrame:
    return as_capture(broker.read_all(spark)).select("topic", "msg_key", "msg_value")


def subscribe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the main alert job's topic pattern and return all records received."""
    run = StreamRun.once(spark, "subscription")
    records = as_capture(
        input_topics(data_dir).subscribe(spark, MAIN_ALERT_CONFIG.in_pattern)
    )
    run.start(
        spark, records.writeStream.format("parquet").option("path", run.path("records"))
    ).awaitTermination()
    return spark.read.schema(CAPTURE_SCHEMA).parquet(run.path("records"))


def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's value as a string."""
    return alerts.select_message_lines(
        as_records(inputs.syslog_records(spark, data_dir))
    )


def with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the severity parsed from each message's first character."""
    return alerts.with_severity(message_values(spark, data_dir))


def filter_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that meet the main alert job's severity threshold."""
    return alerts.filter_by_severity(
        with_severity(spark, data_dir), MAIN_ALERT_CONFIG.threshold
    )


def label_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the severity label to each message."""
    return alerts.label_severity(with_severity(spark, data_dir))


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severe messages with their JSON-encoded alerts."""
    return alerts.encode_alerts(
        alerts.label_severity(filter_by_severity(spark, data_dir))
    )


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream severe messages from all topics to the output topic and return the published records."""
    broker, run = _create_run(spark, "publish")
    lines = alerts.select_message_lines(
        input_topics(data_dir).subscribe(spark, ALL_TOPICS)
    )
    alerting.publish_alerts(
        alerts.build_alerts(lines), broker, MAIN_ALERT_CONFIG.out_topic, run
    ).awaitTermination()
    return _read_published(spark, broker)


def syslog_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main alert job on the input topics and return the published records."""
    broker, run = _create_run(spark, "alerts")
    alerting.syslog_alert_job(
        spark, input_topics(data_dir), broker, MAIN_ALERT_CONFIG, run
    ).awaitTermination()
    return _read_published(spark, broker)


def syslog_alert_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the main consumer group from its commits and return the published alerts with their source offsets."""
    broker, run = _create_run(spark, "resume")
    commits = read_table(spark, data_dir, "offset_commits")
    alerting.resume_consumer_group(
        input_topics(data_dir), broker, commits, MAIN_ALERT_CONFIG, run
    ).awaitTermination()
    return alerts.decode_alerts(broker.read(spark, MAIN_ALERT_CONFIG.out_topic)).select(
        header("source_topic").alias("topic"),
        header("source_partition_no").cast("long").alias("partition_no"),
        header("source_msg_offset").cast("long").alias("msg_offset"),
        "label",
        "line",
    )


def stream_alert_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate severe lines, publish each exactly once and return the decoded alerts."""
    broker, run = _create_run(spark, "alert-once")
    alerting.publish_deduplicated_alerts(
        spark, input_topics(data_dir), broker, MAIN_ALERT_CONFIG, run
    ).awaitTermination()
    return alerts.decode_alerts(broker.read(spark, MAIN_ALERT_CONFIG.out_topic)).select(
        "line", "label"
    )


def stream_alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to every valid alert configuration and return the decoded alerts from all output topics."""
    broker, run = _create_run(spark, "fan-out")
    configs = read_table(spark, data_dir, "alert_configs")
    alerting.fan_out_alerts(
        input_topics(data_dir), broker, configs, run
    ).awaitTermination()
    return alerts.decode_alerts(broker.read_all(spark)).select(
        header("config_id").cast("long").alias("config_id"),
        col("topic").alias("out_topic"),
        "label",
        "line",
    )


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one per host and program every ten minutes and return those sent, with suppressed counts."""
    broker, run = _create_run(spark, "throttle")
    job = AlertThrottle(broker, MAIN_ALERT_CONFIG.out_topic, run)
    job.finish(spark, job.start(inputs.entry_stream(spark, data_dir)))
    return job.sent_alerts(spark)


def replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record in the archived output topic into its label and log line."""
    return alerts.replay_alerts(
        as_capture(alert_archive(data_dir).read(spark, MAIN_ALERT_CONFIG.out_topic))
    )


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the output topic's missing alerts from the log files and return them."""
    broker = FolderBroker(new_work_path(spark, "backfill"))
    file_lines = read_table(spark, data_dir, "log_file_lines")
    return backfill_alerts(
        file_lines, broker, MAIN_ALERT_CONFIG.out_topic, alert_archive(data_dir)
    )


def alert_register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert registry from archived alerts, merge in the input topics and return the tracked problems."""
    registry = AlertRegistry(new_work_path(spark, "register"), LOG_YEAR)
    registry.merge(
        alerts.decode_alerts(
            alert_archive(data_dir).read(spark, MAIN_ALERT_CONFIG.out_topic)
        )
    )
    registry.merge(message_values(spark, data_dir))
    return registry.problems(spark)
