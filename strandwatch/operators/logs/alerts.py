"""Build JSON alerts from topic records and decode them. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer

from strandwatch.functions.alert_json import decode_alert, encode_alert
from strandwatch.functions.syslog import (
    COMPAT_SEVERITY_NAMES,
    ERROR,
    SEVERITY_NAMES,
    leading_severity,
    severity_name,
)
from strandwatch.operators.logs.entries import deduplicate_records

# Naming styles for an alert's JSON key. Each lists the labels for severities 0 to 7.
LABEL_STYLES = {
    "compat": COMPAT_SEVERITY_NAMES,
    "corrected": SEVERITY_NAMES,
    "constant": ("alert:",) * len(SEVERITY_NAMES),
}


def select_message_lines(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns, followed by the record value as the string column ``line``."""
    return records.select(*columns, col("value").cast("string").alias("line"))


def with_severity(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``severity``, parsed from the first character only. Null indicates a malformed message."""
    return lines.withColumn("severity", leading_severity(col(column)))


def filter_by_severity(lines: DataFrame, threshold: int = ERROR) -> DataFrame:
    """Keep rows at least as severe as the threshold. Lower numbers are more severe."""
    return lines.filter(col("severity") <= threshold)


def label_severity(lines: DataFrame, style: str = "corrected") -> DataFrame:
    """Add ``label``, the severity's name in one of the `LABEL_STYLES`."""
    if style not in LABEL_STYLES:
        raise ValueError(
            f"label style must be one of {sorted(LABEL_STYLES)}, not {style!r}"
        )
    return lines.withColumn(
        "label", severity_name(col("severity"), LABEL_STYLES[style])
    )


def encode_alerts(labelled_lines: DataFrame) -> DataFrame:
    """Add ``alert``, the JSON string ``{"<label>":"<line>"}``."""
    return labelled_lines.withColumn("alert", encode_alert(col("label"), col("line")))


def build_alerts(
    lines: DataFrame, threshold: int = ERROR, style: str = "corrected"
) -> DataFrame:
    """Filter lines by the severity threshold and add ``severity``, ``label`` and ``alert``."""
    return encode_alerts(
        label_severity(filter_by_severity(with_severity(lines), threshold), style)
    )


def decode_alerts(records: DataFrame, column: str = "value") -> DataFrame:
    """Add ``decoded, label, line, severity``. For invalid alerts, ``decoded`` is false and the rest are null."""
    # Wrapping the expression in a generator stops downstream filters from re-parsing the JSON on each reference.
    fields = inline_outer(array(decode_alert(col(column).cast("string"))))
    return with_severity(
        records.select("*", fields).withColumn("decoded", col("line").isNotNull())
    )


def replay_alerts(capture: DataFrame) -> DataFrame:
    """Deduplicate and decode the records of one alert topic, keeping their partition, offset and timestamp."""
    decoded = decode_alerts(
        deduplicate_records(capture, "msg_time", "msg_value"), "msg_value"
    )
    return decoded.select(
        "partition_no", "msg_offset", "msg_time", "decoded", "label", "line", "severity"
    )
