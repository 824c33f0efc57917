"""Log volume metrics by source.

Most of these operators first deduplicate redelivered records, which shuffles one narrow row per record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from strandwatch.functions.clock import DAY, from_seconds
from strandwatch.functions.general import floor_div, sum_if
from strandwatch.functions.syslog import (
    ERROR,
    SEVERITY_NAMES,
    leading_severity,
    mask_numbers,
)
from strandwatch.operators.logs.entries import deduplicate_records
from strandwatch.sources.storage import materialize


def threshold_sweep(records: DataFrame) -> DataFrame:
    """Count the alerts the alert job would raise per topic and threshold. Like that job, this does not deduplicate."""
    severity = col("severity")

    def build_threshold_metrics(threshold: int, label: str) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            lit(label).alias("label"),
            sum_if(severity == threshold, "n").alias("n_at_level"),
            sum_if(severity <= threshold, "n").alias("n_alerts"),
            sum_if(severity.isNull(), "n").alias("n_malformed"),
            (sum_if(severity <= threshold, "n") / F.sum("n")).alias("alert_share"),
        )

    return (
        records.groupBy("topic", leading_severity(col("msg_value")).alias("severity"))
        .agg(count("*").alias("n"))
        .groupBy("topic")
        .agg(
            array(
                *(
                    build_threshold_metrics(*level)
                    for level in enumerate(SEVERITY_NAMES)
                )
            ).alias("outcomes")
        )
        .select("topic", inline("outcomes"))
    )


def severity_counts_by_host(entries: DataFrame, threshold: int = ERROR) -> DataFrame:
    """Count entries of each severity per host and day, with the share at least as severe as ``threshold``."""
    severity = col("severity")
    counts = [
        count_if(severity == level).alias(f"n_{name}")
        for level, name in enumerate(SEVERITY_NAMES)
    ]
    return (
        deduplicate_records(entries, "host", "log_date", "severity")
        .groupBy("host", "log_date")
        .agg(
            *counts,
            (count_if(severity <= threshold) / count("*")).alias("severe_share"),
        )
    )


def volume_rollup(entries: DataFrame) -> DataFrame:
    """Roll up entry, host and byte counts from day, facility and severity (``depth`` 3) to the grand total (0)."""
    dimensions = ["log_date", "facility", "severity"]
    sums = [F.sum(name).alias(name) for name in ("n_entries", "n_bytes")]
    return (
        deduplicate_records(
            entries, *dimensions, "host", octet_length("line").alias("n_bytes")
        )
        .groupBy(*dimensions, "host")
        .agg(count("*").alias("n_entries"), F.sum("n_bytes").alias("n_bytes"))
        .rollup(*dimensions)
        .agg(
            *sums,
            count_distinct("host").alias("n_hosts"),
            (3 - bit_count(grouping_id())).alias("depth"),
        )
        .select("depth", *dimensions, "n_entries", "n_hosts", "n_bytes")
    )


def top_alert_sources(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` host and program pairs by alert count.

    Spark keeps only the ``top_n`` rows per day in each task before the shuffle, so no task sorts a whole day.
    """
    sources = (
        deduplicate_records(alerts, "log_date", "host", "program", "severity")
        .groupBy("log_date", "host", "program")
        .agg(count("*").alias("n_alerts"), F.min("severity").alias("worst_severity"))
    )
    sources = materialize(sources)
    rank_window = Window.partitionBy("log_date").orderBy(
        desc("n_alerts"), "host", "program"
    )
    day_share = col("n_alerts") / col("day_total")
    return (
        sources.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(
            sources.groupBy("log_date").agg(F.sum("n_alerts").alias("day_total")),
            "log_date",
        )
        .select(
            "log_date",
            "place",
            "host",
            "program",
            "n_alerts",
            "worst_severity",
            day_share.alias("day_share"),
        )
    )


def alert_templates(alerts: DataFrame, new_within_seconds: int = DAY) -> DataFrame:
    """Group alerts by program and message template (numbers masked). ``is_new`` flags those first seen recently."""
    template = mask_numbers(col("message")).alias("template")
    templates = materialize(
        deduplicate_records(alerts, "program", template, "host", "second", "severity")
        .groupBy("program", "template")
        .agg(
            count("*").alias("n_alerts"),
            count_distinct("host").alias("n_hosts"),
            F.min("severity").alias("worst_severity"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )
    return templates.withColumns(
        {
            "first_ts": from_seconds(col("first")),
            "last_ts": from_seconds(col("last")),
            "is_new": templates.agg(F.max("last")).scalar() - col("first")
            < new_within_seconds,
        }
    ).drop("first", "last")


def alert_cooccurrence(alerts: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Find pairs of programs that alert on the same host in the same time bucket, with their lift.

    Generating pairs is unavoidable, as they are the output. To limit the fan-out, programs are deduplicated
    per host and bucket, and buckets with identical program sets are aggregated before exploding into pairs.
    """
    program_sets = materialize(
        alerts.groupBy("host", floor_div("second", bucket_seconds))
        .agg(sort_array(collect_set("program")).alias("programs"))
        .groupBy("programs")
        .agg(count("*").alias("n"))
    )
    exploded = program_sets.select(
        "*", posexplode("programs").alias("place", "program_a")
    )
    totals = exploded.groupBy("program_a").agg(F.sum("n").alias("n_a"))
    remaining_programs = F.slice("programs", col("place") + 2, size("programs"))
    n_buckets = program_sets.agg(F.sum("n")).scalar()
    lift = col("n_both") / col("n_a") * (n_buckets / col("n_b"))
    return (
        exploded.withColumn("program_b", explode(remaining_programs))
        .groupBy("program_a", "program_b")
        .agg(F.sum("n").alias("n_both"))
        .join(totals, "program_a")
        .join(totals.toDF("program_b", "n_b"), "program_b")
        .select("program_a", "program_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )
