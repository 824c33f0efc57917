"""Analysis of hosts, programs and failures in the captured logs."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.operators.logs import propagation, sketches, timelines, volumes
from strandwatch.operators.logs.alerts import filter_by_severity
from strandwatch.plans.inputs import entries


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_severity(entries(spark, data_dir))


def severity_counts_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per host and day, with one column per severity."""
    return volumes.severity_counts_by_host(entries(spark, data_dir))


def log_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume by day, facility and severity, with subtotals and a grand total."""
    return volumes.volume_rollup(entries(spark, data_dir))


def top_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten host and program pairs by alert count."""
    return volumes.top_alert_sources(_alerts(spark, data_dir))


def alert_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts by message template and flag templates first seen in the last day."""
    return volumes.alert_templates(_alerts(spark, data_dir))


def alert_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs whose alerts tend to co-occur on the same host."""
    return volumes.alert_cooccurrence(_alerts(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical message with the immediately preceding entries from the same host."""
    return timelines.alert_context(entries(spark, data_dir))


def alert_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in each host's alert rate relative to the preceding day."""
    return timelines.alert_rate_spikes(_alerts(spark, data_dir))


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that stopped logging for over six hours, a failure that severity alerts cannot detect."""
    return timelines.host_silences(entries(spark, data_dir))


def alert_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each program's recovery time, from an initial alert until it logs normally again."""
    return timelines.recovery_times(entries(spark, data_dir))


def alert_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failures that cascade across hosts, and the originating host of each."""
    return propagation.alert_cascades(_alerts(spark, data_dir))


def failure_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts as likely root causes based on links from other hosts' alerts."""
    return propagation.failure_source_rank(_alerts(spark, data_dir))


def approx_alerting_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct alerting hosts per program, daily and over the trailing week."""
    return sketches.estimate_alerting_hosts(_alerts(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that account for at least 0.1% of the logs, with approximate counts."""
    return sketches.find_frequent_messages(entries(spark, data_dir))
