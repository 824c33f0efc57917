"""Time-series analysis of log entries per host.

The data is skewed: one host may write a third of all lines, so no window runs over all of a host's entries.
Entries are first aggregated into buckets of one second or longer, which bounds the rows per host by the
time range, and windows over per-second rows are also partitioned by period.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    max_by,
    percentile,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from strandwatch.functions.clock import DAY, HOUR, from_seconds, to_seconds
from strandwatch.functions.general import floor_div, sum_if
from strandwatch.functions.syslog import CRITICAL, DEBUG, WARNING
from strandwatch.operators.logs.entries import RECORD_KEY, deduplicate_records
from strandwatch.operators.scaling import (
    join_skewed,
    assign_overlapping_periods,
    with_running_extreme,
)
from strandwatch.sources.storage import materialize

LOOKBACK_SECONDS = 600
INCIDENT_GAP_SECONDS = 300


def alert_rate_spikes(
    alerts: DataFrame, min_alerts: int = 5, factor: int = 10, hours: int = 24
) -> DataFrame:
    """Find hours in which a host's alert count is at least ``factor`` times its mean over the preceding ``hours``."""
    trailing_window = (
        Window.partitionBy("host").orderBy("hour").rangeBetween(-hours, -1)
    )
    n_alerts = col("n_alerts")
    return (
        deduplicate_records(
            alerts, "host", floor_div("second", HOUR).alias("hour"), "severity"
        )
        .groupBy("host", "hour")
        .agg(count("*").alias("n_alerts"), F.min("severity").alias("worst_severity"))
        .withColumn("n_previous", zeroifnull(F.sum(n_alerts).over(trailing_window)))
        .filter(
            (n_alerts >= min_alerts) & (hours * n_alerts >= factor * col("n_previous"))
        )
        .withColumn("hour_start", from_seconds(col("hour") * HOUR))
        .select("host", "hour_start", "n_alerts", "n_previous", "worst_severity")
    )


def host_silences(entries: DataFrame, threshold_seconds: int = 6 * HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each host's log, including gaps still open when the logs end.

    Such a gap cannot fit inside a bucket of ``threshold_seconds``, so only each bucket's first and last times are kept.
    """
    # Ordering key whose maximum is the latest entry, with ties going to the most severe one.
    ordering_key = col("second") * (DEBUG + 1) - col("severity")
    buckets = materialize(
        entries.groupBy(
            "host", floor_div("second", threshold_seconds).alias("slot")
        ).agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            max_by("severity", ordering_key).alias("last_severity"),
        )
    )
    end_of_logs = buckets.agg(F.max("last")).scalar()
    return (
        buckets.withColumn(
            "next", lead("first").over(Window.partitionBy("host").orderBy("slot"))
        )
        .select(
            "host",
            from_seconds(col("last")).alias("silent_from"),
            from_seconds(col("next")).alias("silent_until"),
            (coalesce("next", end_of_logs) - col("last")).alias("n_seconds"),
            "last_severity",
        )
        .filter(col("n_seconds") > threshold_seconds)
    )


def recovery_times(entries: DataFrame, *, block_seconds: int = DAY) -> DataFrame:
    """Summarize recovery time per program, from a first alert to its next normal entry on the same host.

    Warnings are ignored. Alerts resolved by the same normal entry form one episode.
    """
    source_keys = ["host", "program"]
    severity = col("severity")
    alert_flag, normal_flag = 0b01, 0b10
    flags_per_second = (
        entries.filter(severity != WARNING)
        .groupBy(*source_keys, "second")
        .agg(
            bit_or(when(severity < WARNING, alert_flag).otherwise(normal_flag)).alias(
                "kinds"
            )
        )
    )
    normal_at = when(col("kinds") != alert_flag, col("second"))
    flags_per_second = with_running_extreme(
        flags_per_second,
        "recovered",
        normal_at,
        keys=source_keys,
        order="second",
        block_size=block_seconds,
        ahead=True,
    )
    return (
        flags_per_second.filter(col("kinds") != normal_flag)
        .groupBy(*source_keys, "recovered")
        .agg((col("recovered") - F.min("second")).alias("duration"))
        # Pre-aggregate by duration so that the exact median buffers only one entry per distinct duration.
        .groupBy("program", "duration")
        .agg(count("*").alias("n"))
        .groupBy("program")
        .agg(
            F.sum("n").alias("n_episodes"),
            sum_if(col("duration").isNull(), "n").alias("n_open"),
            percentile("duration", 0.5, col("n")).alias("median_seconds"),
            F.max("duration").alias("max_seconds"),
        )
    )


def alert_context(
    entries: DataFrame,
    n_lines: int = 5,
    lookback: int = LOOKBACK_SECONDS,
    *,
    block_size: int = 2**16
) -> DataFrame:
    """Return each critical entry with ``earlier_lines``: its host's previous ``n_lines`` within ``lookback`` seconds.

    A host may log heavily within one second, so entries are first sorted within *bursts*: groups with the
    same host, second, partition and offset block. Entries after the first ``n_lines`` of a burst get their
    context from that burst. Only the first and last ``n_lines`` of each burst are then sorted across bursts.
    """
    is_critical = col("severity") <= CRITICAL
    bucket = floor_div("second", lookback)
    context_buckets = entries.filter(is_critical).select(
        "host", explode(array(bucket - 1, bucket)).alias("slot")
    )
    candidates = join_skewed(
        entries.withColumn("slot", bucket),
        context_buckets.distinct(),
        ["host", "slot"],
        "left_semi",
    )

    def get_earlier_lines(window: WindowSpec) -> Column:
        def get_lagged_line(offset: int) -> Column:
            is_recent = lag("second", offset).over(window) >= col("second") - lookback
            return when(is_recent, lag("line", offset).over(window))

        return when(
            is_critical,
            array_compact(array(*map(get_lagged_line, range(n_lines, 0, -1)))),
        )

    burst_keys = ["host", "second", "topic", "partition_no", "block"]
    burst_window = Window.partitionBy(*burst_keys).orderBy("msg_offset")
    flagged = (
        deduplicate_records(candidates, "host", "second", "severity", "line")
        .withColumn("block", floor_div("msg_offset", block_size))
        .withColumn("opens", row_number().over(burst_window) <= n_lines)
    )
    within_burst = flagged.withColumn(
        "earlier_lines", get_earlier_lines(burst_window)
    ).filter(~col("opens"))
    boundaries = flagged.withColumn(
        "closes", lead("msg_offset", n_lines).over(burst_window).isNull()
    )
    boundaries = assign_overlapping_periods(
        boundaries.filter("opens OR closes"),
        "second",
        length=6 * lookback,
        before=lookback,
    )
    period_window = Window.partitionBy("host", "period").orderBy("second", *RECORD_KEY)
    cross_burst = boundaries.withColumn(
        "earlier_lines", get_earlier_lines(period_window)
    ).filter("opens AND in_period")

    columns = [
        *RECORD_KEY,
        "host",
        from_seconds(col("second")).alias("ts"),
        "line",
        "earlier_lines",
    ]
    return (
        within_burst.filter(is_critical)
        .select(*columns)
        .union(cross_burst.filter(is_critical).select(*columns))
    )


def escalations(entries: DataFrame, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Find critical entries preceded by warnings on the same host, with the warning count and lead time.

    Warnings are counted per second and summed over a window, which avoids joining each warning to the entries.
    """
    is_critical = col("severity") <= CRITICAL
    is_warning = col("severity") == WARNING
    candidates = deduplicate_records(
        entries.filter(is_critical | is_warning), "host", "second", "severity"
    )
    counts_per_second = candidates.groupBy("host", "second").agg(
        count_if(is_warning).alias("n"), bool_or(is_critical).alias("critical")
    )
    trailing_window = (
        Window.partitionBy("host", "period")
        .orderBy("second")
        .rangeBetween(-lookback, -1)
    )
    first_warning = F.min(when(col("n") > 0, col("second"))).over(trailing_window)
    warning_stats = (
        assign_overlapping_periods(
            counts_per_second, "second", length=36 * lookback, before=lookback
        )
        .withColumns(
            {
                "n_warnings": F.sum("n").over(trailing_window),
                "lead_seconds": col("second") - first_warning,
            }
        )
        .filter("in_period AND critical AND n_warnings > 0")
    )
    return (
        join_skewed(candidates.filter(is_critical), warning_stats, ["host", "second"])
        .withColumn("ts", from_seconds(col("second")))
        .select(*RECORD_KEY, "host", "ts", "severity", "n_warnings", "lead_seconds")
    )


def alert_spans(alerts: DataFrame, gap: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Aggregate already deduplicated alerts per host into ``gap``-second buckets, so each lies within one incident."""
    buckets = alerts.groupBy("host", floor_div("second", gap).alias("slot")).agg(
        from_seconds(F.min("second")).alias("first_ts"),
        from_seconds(F.max("second")).alias("last_ts"),
        count("*").alias("n_alerts"),
        collect_set("program").alias("programs"),
        F.min("severity").alias("worst_severity"),
    )
    return buckets.drop("slot")


def merge_incidents(spans: DataFrame, gap: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Merge a host's `alert_spans`, or existing incidents, that overlap or are at most ``gap`` seconds apart."""
    host_window = Window.partitionBy("host").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = to_seconds(col("first_ts")) - to_seconds(previous_end) <= gap
    return (
        spans.withColumn(
            "opens", when(is_continuation, None).otherwise(col("first_ts"))
        )
        .withColumn("opened", F.max("opens").over(host_window))
        .groupBy("host", col("opened").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("n_alerts").alias("n_alerts"),
            sort_array(array_distinct(flatten(collect_set("programs")))).alias(
                "programs"
            ),
            F.min("worst_severity").alias("worst_severity"),
        )
    )
