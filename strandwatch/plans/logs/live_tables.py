"""Final state of the live tables after their streams have fully consumed the captured topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from strandwatch.operators.logs.alerts import filter_by_severity
from strandwatch.plans.inputs import entry_stream
from strandwatch.streaming import monitors
from strandwatch.streaming.runs import StreamRun


def stream_severity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and hosts per severity in five-minute event-time windows."""
    run = StreamRun.once(spark, "severity-windows")
    return monitors.keep_severity_windows(entry_stream(spark, data_dir), run).final(
        spark
    )


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute sliding windows in which a host logged at least ten alerts."""
    alerts = filter_by_severity(entry_stream(spark, data_dir))
    return monitors.maintain_alert_bursts(
        alerts, StreamRun.once(spark, "bursts")
    ).final(spark)


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's alerts into incidents using a five-minute inactivity gap."""
    alerts = filter_by_severity(entry_stream(spark, data_dir))
    incidents = monitors.maintain_incidents(
        alerts, StreamRun.once(spark, "incidents")
    ).final(spark)
    n_programs = size("programs").cast("long").alias("n_programs")
    return incidents.select(
        "host", "first_ts", "last_ts", "n_alerts", n_programs, "worst_severity"
    )


def stream_host_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message and latest alert for each host."""
    run = StreamRun.once(spark, "host-status")
    return monitors.keep_host_status(entry_stream(spark, data_dir), run).final(spark)


def stream_alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find critical messages logged within ten minutes after a warning on the same host."""
    run = StreamRun.once(spark, "escalations")
    return monitors.keep_escalations(entry_stream(spark, data_dir), run).final(spark)
