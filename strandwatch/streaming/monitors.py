"""Live tables over a stream of log entries. They incorporate late data and persist across restarts.

Mergeable results (counts, latest values) are streaming aggregates whose changed rows are upserted.
Results that depend on neighbouring events are recomputed for the time range around each batch's entries.
Tables that grow over time are partitioned by time, so a batch reads only the periods it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from strandwatch.functions.clock import from_seconds, to_seconds
from strandwatch.functions.general import floor_div
from strandwatch.functions.syslog import CRITICAL, ERROR, WARNING
from strandwatch.operators.logs.alerts import label_severity
from strandwatch.operators.logs.entries import RECORD_KEY
from strandwatch.operators.logs.timelines import (
    INCIDENT_GAP_SECONDS,
    LOOKBACK_SECONDS,
    alert_spans,
    escalations,
    merge_incidents,
)
from strandwatch.operators.scaling import cached, join_skewed
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.streaming.redelivery import deduplicate_deliveries
from strandwatch.streaming.runs import (
    LiveTable,
    StreamRun,
    is_new_group,
    with_batch_time,
)

RECORD_KEY_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def keep_severity_windows(
    entries: DataFrame, run: StreamRun, window_seconds: int = 300
) -> LiveTable:
    """Maintain ``window_start, severity, label, n_entries, n_hosts`` over tumbling event-time windows.

    Streaming aggregations don't support distinct counts. Instead, each entry is counted both per window and
    per window and host, and the stored host count is incremented in the batch where a host first appears.
    """
    window_key = ["window_start", "severity"]
    host = col("host")
    schema = "window_start timestamp_ntz, severity int, label string, n_entries bigint, n_hosts bigint"
    table = run.table("windows", schema, window_key, "window_start")
    start_seconds = col("slot") * window_seconds

    def upsert_window_counts(batch: DataFrame, batch_id: int) -> None:
        n_new_hosts = count(when(col("is_new"), host)).alias("n_new_hosts")
        with cached(
            batch.groupBy("slot", "severity").agg(
                F.max("n").alias("n_entries"), n_new_hosts
            )
        ) as counts:
            stored_counts = table.read(
                batch.sparkSession,
                batch_id,
                table.periods_between(counts, start_seconds, start_seconds),
            )
            updated_counts = (
                counts.withColumn("window_start", from_seconds(start_seconds))
                .join(stored_counts.select(*window_key, "n_hosts"), window_key, "left")
                .withColumn("n_hosts", zeroifnull("n_hosts") + col("n_new_hosts"))
            )
            table.upsert(label_severity(updated_counts), batch_id)

    changed_counts = (
        with_batch_time(
            deduplicate_deliveries(
                entries, "second", "severity", "host", aggregated=True
            )
        )
        .withColumn("host", explode(array(host, lit(None))))
        .groupBy(floor_div("second", window_seconds).alias("slot"), "severity", host)
        .agg(count("*").alias("n"), is_new_group().alias("is_new"))
    )
    return LiveTable(run.for_each_batch(changed_counts, upsert_window_counts), table)


def maintain_alert_bursts(
    alerts: DataFrame,
    run: StreamRun,
    min_alerts: int = 10,
    window: str = "10 minutes",
    slide: str = "2 minutes",
) -> LiveTable:
    """Maintain ``host, window_start, n_alerts, worst_severity`` for sliding windows with at least ``min_alerts``."""
    bursts = (
        deduplicate_deliveries(alerts, "host", "second", "severity", aggregated=True)
        .withColumn("ts", from_seconds(col("second")))
        .groupBy("host", F.window("ts", window, slide)["start"].alias("window_start"))
        .agg(count("*").alias("n_alerts"), F.min("severity").alias("worst_severity"))
        .filter(col("n_alerts") >= min_alerts)
    )
    table = run.table(
        "bursts", _schema_ddl(bursts), ["host", "window_start"], "window_start"
    )
    return LiveTable(run.for_each_batch(bursts, table.upsert), table)


def keep_host_status(
    entries: DataFrame, run: StreamRun, threshold: int = ERROR
) -> LiveTable:
    """Maintain each host's latest entry and latest alert. State is one row per host; duplicates don't affect it."""
    entry = struct("ts", *RECORD_KEY, "severity", "message")
    latest = entries.groupBy("host").agg(
        F.max(entry).alias("last"),
        F.max(when(col("severity") <= threshold, entry)).alias("last_alert"),
    )
    fields = (
        "last.ts",
        "last.severity",
        "last.message",
        "last_alert.ts",
        "last_alert.message",
    )
    status = latest.select(
        "host", *(col(name).alias(name.replace(".", "_")) for name in fields)
    )
    table = KeyedTable(run.path("status"), _schema_ddl(status), ["host"])
    return LiveTable(run.for_each_batch(status, table.upsert), table)


def maintain_incidents(
    alerts: DataFrame, run: StreamRun, gap: int = INCIDENT_GAP_SECONDS
) -> LiveTable:
    """Sessionize each host's alerts into incidents, which end after more than ``gap`` seconds of inactivity.

    The output table also serves as the state: each batch is merged with nearby stored incidents, so a late
    alert can still merge two of them. An incident is stored in the period where it starts, with a pointer
    in each later period that it spans.
    """
    schema = (
        "host string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_alerts bigint, "
        "programs array<string>, worst_severity int"
    )
    table = run.table("incidents", schema, ["host", "first_ts"], "first_ts")
    pointers = run.table(
        "pointers",
        "reaches timestamp_ntz, origin bigint",
        ["reaches", "origin"],
        "reaches",
    )
    start_seconds = to_seconds(col("first_ts"))
    end_seconds = to_seconds(col("last_ts"))

    def build_pointers(incidents: DataFrame) -> DataFrame:
        start_period, end_period = (
            floor_div(seconds, run.period_seconds)
            for seconds in (start_seconds, end_seconds)
        )
        spanned = incidents.filter(end_period > start_period).select(
            start_period.alias("origin"),
            explode(sequence(start_period + 1, end_period)),
        )
        return spanned.select(
            from_seconds(col("col") * run.period_seconds).alias("reaches"), "origin"
        ).distinct()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(alert_spans(batch, gap)) as spans:
            periods = table.periods_between(
                spans, start_seconds - gap, end_seconds + gap
            )
            start_periods = (
                pointers.read(spark, batch_id, periods).select("origin").distinct()
            )
            periods |= {row.origin for row in start_periods.collect()}
            host_bounds = spans.groupBy("host").agg(
                F.min(start_seconds - gap).alias("since"),
                F.max(end_seconds + gap).alias("until"),
            )
            overlapping = (
                table.read(spark, batch_id, periods)
                .join(host_bounds, "host")
                .filter((end_seconds >= col("since")) & (start_seconds <= col("until")))
                .select(*spans.columns)
            )
            with cached(overlapping), cached(
                merge_incidents(spans.union(overlapping), gap)
            ) as merged:
                pointers.upsert(build_pointers(merged), batch_id)
                table.upsert(merged, batch_id, delete=overlapping)

    new_alerts = deduplicate_deliveries(alerts, "host", "program", "second", "severity")
    return LiveTable(run.for_each_batch(new_alerts, merge_batch), table)


def keep_escalations(
    entries: DataFrame, run: StreamRun, look_back: int = LOOKBACK_SECONDS
) -> LiveTable:
    """Maintain a table of `escalations`. A late warning upserts the rows of the critical entries that follow it."""
    schema = f"{RECORD_KEY_SCHEMA}, host string, ts timestamp_ntz, severity int, n_warnings bigint, lead_seconds bigint"
    table = run.table("escalations", schema, RECORD_KEY, "ts")
    is_critical = col("severity") <= CRITICAL
    is_warning = col("severity") == WARNING
    relevant_entries = entries.filter(is_critical | is_warning).select(
        *RECORD_KEY, "host", "ts", "second", "severity"
    )
    archive = run.table("seen", _schema_ddl(relevant_entries), RECORD_KEY, "ts")
    event_seconds = col("second")
    time_bucket = floor_div("second", look_back)

    def upsert_escalations(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # An entry affects its own time bucket and the next; the previous bucket is read only for warnings.
            required_buckets = (
                batch.withColumn("shift", explode(lit([-1, 0, 1])))
                .groupBy("host", (time_bucket + col("shift")).alias("slot"))
                .agg((F.max("shift") >= 0).alias("is_affected"))
            )
            archive.upsert(batch, batch_id)
            periods = archive.periods_between(
                batch, event_seconds - 2 * look_back, event_seconds + 2 * look_back
            )
            history = archive.read(batch.sparkSession, batch_id + 1, periods)
            nearby_entries = join_skewed(
                history.withColumn("slot", time_bucket),
                required_buckets,
                ["host", "slot"],
            )
            table.upsert(
                escalations(
                    nearby_entries.filter(col("is_affected") | is_warning), look_back
                ),
                batch_id,
            )

    return LiveTable(run.for_each_batch(relevant_entries, upsert_escalations), table)
