"""Sorting and line formatting for the amino acid reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    repeat,
)

from strandwatch.functions.dna import FRAME_COLUMNS

NAME_BYTES = 8


def order_report(counts: DataFrame) -> DataFrame:
    """Sort wide-format counts (one row per amino acid) into a single partition, by name in ascending byte order."""
    return counts.repartition(1).sortWithinPartitions("amino_acid")


def format_wide_report(counts: DataFrame) -> DataFrame:
    """Add ``report_line``: the name padded with spaces to 8 bytes, then the counts, all tab-separated."""
    padding = repeat(lit(" "), NAME_BYTES - octet_length("amino_acid"))
    line = concat_ws("\t", concat("amino_acid", padding), *FRAME_COLUMNS)
    return counts.withColumn("report_line", line)


def format_frame_counts(counts: DataFrame) -> DataFrame:
    """Add ``report_line`` of the form ``(name,count)``."""
    return counts.withColumn("report_line", format_string("(%s,%d)", "amino_acid", "n"))
