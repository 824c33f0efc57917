"""Parse raw lines from a topic capture or log file table into typed log entries, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from strandwatch.functions import syslog
from strandwatch.functions.clock import from_seconds

# Uniquely identifies a record. Rows with the same key are duplicates caused by redelivery.
RECORD_KEY = ("topic", "partition_no", "msg_offset")
FIELDS = ("severity", "facility", "ts", "host", "tag", "message")


def _entry_columns(line: Column, year: int) -> dict[str, Column]:
    epoch_seconds = syslog.parse_epoch_seconds(syslog.field(line, 3), year)
    tag = syslog.field(line, 5)
    ts = from_seconds(epoch_seconds)
    return {
        "severity": syslog.leading_severity(line),
        "facility": syslog.field(line, 2).try_cast("int"),
        "ts": ts,
        "host": syslog.field(line, 4),
        "tag": tag,
        "message": syslog.message(line),
        "line": line,
        "program": syslog.program(tag),
        "second": epoch_seconds,
        "log_date": ts.cast("date"),
    }


def parse_syslog(df: DataFrame, year: int, column: str = "msg_value") -> DataFrame:
    """Add the six `FIELDS` and ``error``. Malformed lines get null fields and an error reason instead of raising.

    Log timestamps have no year, so the caller must supply it.
    """
    line = col(column)
    validated = df.withColumn("error", syslog.line_error(line, year))
    is_valid = col("error").isNull()
    columns = _entry_columns(line, year)
    fields = [when(is_valid, columns[name]).alias(name) for name in FIELDS]
    return validated.select(*df.columns, *fields, "error")


def log_entries(df: DataFrame, year: int, column: str = "msg_value") -> DataFrame:
    """Keep well-formed lines and add their `FIELDS` and ``line, program, second, log_date``.

    ``second`` is ``ts`` in epoch seconds. Each field is extracted independently, so unused columns
    can be pruned. Redelivered rows are not removed; see `deduplicate_records`.
    """
    line = col(column)
    return df.filter(syslog.is_well_formed(line, year)).withColumns(
        _entry_columns(line, year)
    )


def log_messages(df: DataFrame, year: int, column: str = "msg_value") -> DataFrame:
    """Keep non-empty lines and add ``program, message``, falling back to null and the raw line if malformed."""
    line = col(column)
    is_valid = syslog.is_well_formed(line, year)
    columns = _entry_columns(line, year)
    program = when(is_valid, columns["program"])
    message = when(is_valid, columns["message"]).otherwise(line)
    return df.filter(line != "").withColumns({"program": program, "message": message})


def deduplicate_records(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the record key and the given columns, then drop duplicates. Only these columns are shuffled."""
    return df.select(*RECORD_KEY, *columns).distinct()
