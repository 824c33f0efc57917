"""Audits of the pipeline from log file to alert: parsing, configuration, offsets, lag and data loss."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.jobs.typed_log import TypedLog
from strandwatch.operators.logs import configs, delivery, offsets, sketches, volumes
from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.plans.inputs import LOG_YEAR, entries, syslog_records
from strandwatch.sources.storage import new_work_path
from strandwatch.sources.tables import read_table


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured rows into a typed table, quarantine invalid rows with a reason and return both."""
    typed_log = TypedLog(new_work_path(spark, "typed-log"), LOG_YEAR)
    typed_log.write(repartition_if_needed(syslog_records(spark, data_dir)))
    return typed_log.all_rows(spark)


def alert_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each alert configuration, reporting its errors or the traffic volume it would subscribe to."""
    alert_configs = read_table(spark, data_dir, "alert_configs")
    return configs.validate_alert_configs(
        alert_configs, syslog_records(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each topic would raise at every severity threshold."""
    return volumes.threshold_sweep(syslog_records(spark, data_dir))


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find severe messages that raise no alert because their hosts use a different severity format."""
    return delivery.find_missed_alerts(syslog_records(spark, data_dir))


def malformed_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines by topic and error type, including how many still raise an alert."""
    return delivery.profile_malformed_lines(syslog_records(spark, data_dir), LOG_YEAR)


def host_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's daily clock offset, which skews its event times in every time-based job."""
    return delivery.estimate_host_clock_offsets(entries(spark, data_dir))


def alert_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labels used in each alert topic, along with duplicate, mislabelled and undecodable alerts."""
    return delivery.audit_alert_topics(read_table(spark, data_dir, "alert_records"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate records in each topic partition."""
    return offsets.audit_offsets(syslog_records(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag and its backlog of severe messages."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_group_lag(commits, syslog_records(spark, data_dir))


def late_entry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order entries, to choose a watermark delay for time-based alerting."""
    return offsets.late_entry_profile(entries(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between logging a message and its arrival in the topic."""
    return sketches.estimate_delivery_lag(entries(spark, data_dir))


def log_shipping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines lost or duplicated between each host's log files and the input topics."""
    file_lines = read_table(spark, data_dir, "log_file_lines")
    return delivery.audit_log_delivery(
        file_lines, syslog_records(spark, data_dir), LOG_YEAR
    )
