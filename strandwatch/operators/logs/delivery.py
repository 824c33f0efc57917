"""Audit data loss and corruption between host log files, the input topics and the alert topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    percentile,
    regexp_extract,
    substring_index,
    when,
    zeroifnull,
)

from strandwatch.functions.clock import to_seconds
from strandwatch.functions.general import collection_literal, sum_if
from strandwatch.functions.syslog import (
    ERROR,
    SEVERITY_ALIASES,
    SEVERITY_NAMES,
    is_well_formed,
    leading_severity,
    line_error,
    severity_name,
)
from strandwatch.operators.logs.alerts import (
    LABEL_STYLES,
    decode_alerts,
    filter_by_severity,
    label_severity,
    with_severity,
)
from strandwatch.operators.logs.entries import log_entries, deduplicate_records

# A syslog priority is 8 times the facility (0 to 23) plus the severity.
MAX_PRIORITY = 191


def find_missed_alerts(records: DataFrame, threshold: int = ERROR) -> DataFrame:
    """Return severe records that the alert job drops because they have a prefix like ``<34>`` or ``error,``."""
    levels = {
        name: level for level, name in enumerate(SEVERITY_NAMES)
    } | SEVERITY_ALIASES
    line = col("msg_value")
    has_priority = line.startswith("<")
    priority = regexp_extract(line, r"\A<([0-9]{1,3})>", 1).try_cast("int")
    severity_from_name = collection_literal(levels, "map<string, int>")[
        lower(substring_index(line, ",", 1))
    ]
    parsed = records.filter(
        line.rlike(rf"\A(?:<[0-9]{{1,3}}>|(?i:{'|'.join(levels)}),)")
    ).withColumns(
        {
            "notation": when(has_priority, "priority").otherwise("name"),
            "severity": when(~has_priority, severity_from_name).when(
                priority <= MAX_PRIORITY, priority % 8
            ),
        }
    )
    return deduplicate_records(
        filter_by_severity(parsed, threshold),
        "notation",
        "severity",
        line.alias("line"),
    )


def profile_malformed_lines(
    records: DataFrame, year: int, threshold: int = ERROR
) -> DataFrame:
    """Count malformed records per topic and error type, including how many still trigger an alert.

    The alert job reads only the first character, so a line such as ``10,...`` is treated as severity 1.
    """
    line = col("msg_value")
    malformed = records.filter(line.isNull() | ~is_well_formed(line, year))
    is_alert = (leading_severity(line) <= threshold).alias("alerting")
    return (
        deduplicate_records(
            malformed, line_error(line, year).alias("error"), is_alert, "msg_key"
        )
        .groupBy("topic", "error")
        .agg(
            count("*").alias("n_records"),
            count_if("alerting").alias("n_alerting"),
            count_distinct("msg_key").alias("n_senders"),
        )
    )


def estimate_host_clock_offsets(
    entries: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Estimate how many seconds each host's clock is ahead of the broker's, per arrival date.

    Uses the exact median over the host's entries, which is robust to a few late deliveries. Identical
    offsets are pre-aggregated into counts, so the median is no more expensive for high-volume hosts.
    """
    clock_offset = (col("second") - to_seconds(col("msg_time"))).alias("ahead")
    return (
        deduplicate_records(
            entries,
            "host",
            col("msg_time").cast("date").alias("arrival_date"),
            clock_offset,
        )
        .groupBy("host", "arrival_date", "ahead")
        .agg(count("*").alias("n"))
        .groupBy("host", "arrival_date")
        .agg(
            F.sum("n").alias("n_entries"),
            percentile("ahead", 0.5, col("n")).alias("seconds_ahead"),
        )
        .withColumn("is_off", F.abs("seconds_ahead") > tolerance_seconds)
    )


def audit_alert_topics(capture: DataFrame) -> DataFrame:
    """Count total, duplicate and mislabelled records per alert topic and label.

    Values that can't be decoded as alerts are counted under a null label.
    """
    valid_labels = array(
        *(severity_name(col("severity"), names) for names in LABEL_STYLES.values())
    )
    is_mislabelled = col("decoded") & ~coalesce(
        array_contains(valid_labels, col("label")), lit(False)
    )
    return (
        decode_alerts(deduplicate_records(capture, "msg_value"), "msg_value")
        .groupBy("topic", "label", "line")
        .agg(count("*").alias("n"), count_if(is_mislabelled).alias("n_mislabelled"))
        .groupBy("topic", "label")
        .agg(
            F.sum("n").alias("n_records"),
            sum_if(col("line").isNotNull(), col("n") - 1).alias("n_repeats"),
            F.sum("n_mislabelled").alias("n_mislabelled"),
        )
    )


def audit_log_delivery(
    file_lines: DataFrame, records: DataFrame, year: int
) -> DataFrame:
    """Reconcile log files with topic records, counting lost and duplicated lines per host and day.

    A line's expected count is its maximum count in any one file, so copied files are not double-counted.
    """
    logged = (
        file_lines.groupBy("line", "file_path")
        .count()
        .groupBy("line")
        .agg(F.max("count").alias("logged"))
    )
    shipped = (
        deduplicate_records(records, col("msg_value").alias("line"))
        .groupBy("line")
        .count()
    )
    count_diff = zeroifnull("count") - col("logged")
    return (
        log_entries(logged.join(shipped, "line", "left"), year, "line")
        .groupBy("host", "log_date")
        .agg(
            F.sum("logged").alias("n_logged"),
            F.sum(zeroifnull("count")).alias("n_shipped"),
            F.sum(greatest(-count_diff, lit(0))).alias("n_lost"),
            F.sum(greatest(count_diff, lit(0))).alias("n_extra"),
        )
    )


def undelivered_alerts(
    file_lines: DataFrame, published_alerts: DataFrame, threshold: int = ERROR
) -> DataFrame:
    """Return ``line, label, file_path`` for each distinct severe line with no matching published alert."""
    expected_alerts = filter_by_severity(with_severity(file_lines), threshold)
    missing_alerts = (
        expected_alerts.groupBy("line")
        .agg(F.min("file_path").alias("file_path"))
        .join(
            decode_alerts(published_alerts).select("line").distinct(),
            "line",
            "left_anti",
        )
    )
    return label_severity(with_severity(missing_alerts)).select(
        "line", "label", "file_path"
    )
