"""Topic volume forecasting and host anomaly detection based on daily and weekly log seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    hypot,
    inline,
    lag,
    least,
    lit,
    log,
    median,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    weekday,
    when,
    zeroifnull,
)

from strandwatch.functions.clock import (
    HOUR,
    from_seconds,
    datetime_to_seconds,
    to_seconds,
)
from strandwatch.functions.general import floor_div
from strandwatch.functions.syslog import ERROR, mask_numbers
from strandwatch.operators.logs.entries import deduplicate_records
from strandwatch.operators.logs.offsets import count_records
from strandwatch.operators.scaling import join_skewed
from strandwatch.sources.storage import materialize

# A day below this fraction of the typical volume is treated as partially captured.
SPARSE_DAY_RATIO = 0.2
# A longer gap across all hosts is treated as a capture outage rather than a per-host anomaly.
CAPTURE_GAP_HOURS = 24
SPIKE_FACTOR = 3
# Prior weights for shrinking a single topic's or host's history towards the pooled estimate.
SHAPE_PRIOR_ENTRIES = 3000
MIX_PRIOR_ENTRIES = 50
SEASONALITY_PRIOR_HOURS = 12


def _hour_start() -> Column:
    return from_seconds(col("hour") * HOUR)


def _is_weekend() -> Column:
    return weekday(_hour_start()) >= 5


def _hour_of_day() -> Column:
    return pmod("hour", 24).cast("int")


def _past_day_coverage(hourly: DataFrame, cutoff_hour: int) -> DataFrame:
    """Return ``day, coverage`` for the last week and every earlier day with entries; day -1 ends at ``cutoff_hour``.

    Clock errors can create sparse days far in the past, which must not count as fully captured low-volume days.
    """
    daily = hourly.filter(col("hour") < cutoff_hour).groupBy(
        floor_div(col("hour") - cutoff_hour, 24).alias("day")
    )
    daily = daily.agg(F.sum("n_records").cast("double").alias("n"))
    baseline = daily.agg(F.sum(col("n") ** 2) / F.sum("n")).scalar()
    earlier = daily.filter(col("day") < -7).select(
        "day", least(col("n") / (SPARSE_DAY_RATIO * baseline), lit(1.0))
    )
    return (
        hourly.sparkSession.range(-7, 0)
        .select("id", lit(1.0))
        .union(earlier)
        .toDF("day", "coverage")
    )


def forecast_volume(
    entries: DataFrame, cutoff: datetime, hours: int = 48, half_life_days: float = 14
) -> DataFrame:
    """Return ``topic, hour_start, n_entries, forecast`` for the hours from ``cutoff``, fitted on all earlier data.

    The forecast is the topic's recency-weighted mean volume for the day type (weekday or weekend), multiplied
    by the hour's share of daily volume. For low-volume topics, that share shrinks towards the all-topic share.
    Spikes are capped at a multiple of the median for that hour of day, because they are not seasonal.
    """
    cutoff_hour = datetime_to_seconds(cutoff) // HOUR
    hour = col("hour")
    n = zeroifnull("n_records")
    hourly = materialize(
        count_records(entries.withColumn("hour", floor_div("second", HOUR)), "hour")
    )
    start = cutoff_hour + 24 * col("day")
    past = _past_day_coverage(hourly, cutoff_hour).select(
        explode(sequence(start, start + 23)).alias("hour"), "coverage"
    )
    future = entries.sparkSession.range(cutoff_hour, cutoff_hour + hours).select(
        "id", lit(None)
    )
    # Log timestamps fall within one year, so the size of this list is bounded.
    all_hours = (
        past.union(future).agg(collect_list(struct("hour", "coverage"))).scalar()
    )
    topic_window, hour_window, day_type_window = (
        Window.partitionBy("topic", *keys)
        for keys in ([], ["hour_of_day"], ["is_weekend"])
    )
    spike_cap = SPIKE_FACTOR * (
        median(when(col("coverage") == 1, n)).over(hour_window) + 1
    )
    recency_weight = when(
        hour < cutoff_hour, 2 ** (floor_div(hour - cutoff_hour, 24) / half_life_days)
    )
    grid = materialize(
        hourly.filter(hour < cutoff_hour)
        .select("topic")
        .distinct()
        .withColumn("hours", all_hours)
        .select("topic", inline("hours"))
        .join(hourly, ["topic", "hour"], "left")
        .withColumns({"hour_of_day": _hour_of_day(), "is_weekend": _is_weekend()})
        .withColumns(
            {
                "past": recency_weight * least(n, spike_cap),
                "weight": recency_weight * col("coverage"),
            }
        )
        .withColumn("topic_total", F.sum("past").over(topic_window))
    )

    # One row per hour of day, so this is safe to broadcast.
    pooled = grid.groupBy("hour_of_day").agg(F.sum("past").alias("past"))
    pooled = pooled.select(
        "hour_of_day", (col("past") / grid.agg(F.sum("past")).scalar()).alias("pooled")
    )
    hourly_share = (
        F.sum("past").over(hour_window) + SHAPE_PRIOR_ENTRIES * col("pooled")
    ) / (col("topic_total") + SHAPE_PRIOR_ENTRIES)
    level = F.sum("past").over(day_type_window) / F.sum("weight").over(day_type_window)
    return (
        grid.join(broadcast(pooled), "hour_of_day")
        .withColumn("forecast", 24 * level * hourly_share)
        .filter(hour >= cutoff_hour)
        .select(
            "topic", _hour_start().alias("hour_start"), n.alias("n_entries"), "forecast"
        )
    )


def _poisson_deviance_residual(observed: Column, expected: Column) -> Column:
    """Compute the deviance residual: how many standard deviations a Poisson count lies above its expected value."""
    log_term = when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
    return signum(observed - expected) * sqrt(
        F.abs(2 * (log_term - observed + expected))
    )


def _score_message_mix(counts: DataFrame) -> DataFrame:
    """Find the most overrepresented message type per host and hour, relative to the host's other hours."""

    def sum_counts(output_col: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n").alias(output_col))

    n, hour_total = col("n"), col("in_hour")
    # Add-one smoothing keeps the expected count positive for messages that are new to the whole fleet.
    fleet_share = (col("of_kind") - n + 1) / (sum_counts("n").scalar() - hour_total + 1)
    baseline_share = (col("of_host_and_kind") - n + MIX_PRIOR_ENTRIES * fleet_share) / (
        col("of_host") - hour_total + MIX_PRIOR_ENTRIES
    )
    top_anomaly = F.max(
        struct(
            _poisson_deviance_residual(n, hour_total * col("usual_share")).alias(
                "score"
            ),
            "kind",
        )
    )
    with_totals = join_skewed(counts, sum_counts("of_kind", "kind"), ["kind"])
    with_totals = join_skewed(with_totals, sum_counts("of_host", "host"), ["host"])
    with_totals = join_skewed(
        with_totals, sum_counts("in_hour", "host", "hour"), ["host", "hour"]
    )
    return (
        with_totals.withColumn(
            "of_host_and_kind", F.sum(n).over(Window.partitionBy("host", "kind"))
        )
        .withColumn("usual_share", baseline_share)
        .groupBy("host", "hour")
        .agg(
            F.sum("n").alias("n_entries"),
            F.sum("n_alerts").alias("n_alerts"),
            top_anomaly.alias("oddest"),
        )
    )


def _captured_hours(counts: DataFrame) -> Column:
    """Return the hours during which the fleet's logs were being captured, ignoring isolated arrivals."""
    arrival = col("arrival")
    arrivals = (
        counts.select(arrival)
        .distinct()
        .withColumn("previous", lag(arrival).over(Window.orderBy(arrival)))
    )
    intervals = arrivals.filter(arrival - col("previous") <= CAPTURE_GAP_HOURS)
    return (
        intervals.select(explode(sequence("previous", arrival)))
        .agg(collect_set("col"))
        .scalar()
    )


def score_host_hours(entries: DataFrame) -> DataFrame:
    """Score each host-hour against the host's baseline, including hours with no entries.

    ``volume_score`` compares ``n_entries`` with ``expected_entries`` for that time of day and week; it is
    negative when volume is below expected. ``mix_score`` measures how overrepresented ``oddest_message`` is.
    Both are in standard deviations, and ``anomaly_score`` is their Euclidean norm. Severity does not affect
    the scores; ``n_alerts`` helps find anomalies that alerting missed. Each hour is excluded from its own
    baseline, and baselines of hosts with little history shrink towards the fleet's.
    """
    message_type = concat_ws(": ", "program", mask_numbers(col("message"))).alias(
        "kind"
    )
    arrival = floor_div(to_seconds(col("msg_time")), HOUR).alias("arrival")
    counts = materialize(
        deduplicate_records(
            entries,
            "host",
            floor_div("second", HOUR).alias("hour"),
            message_type,
            "severity",
            arrival,
        )
        .groupBy("host", "hour", "kind")
        .agg(
            count("*").alias("n"),
            count_if(col("severity") <= ERROR).alias("n_alerts"),
            F.min("arrival").alias("arrival"),
        )
    )
    # Use arrival time to determine when monitoring began, since the host's own clock may be wrong.
    monitored_hours = (
        counts.groupBy("host")
        .agg(F.min("arrival").alias("since"))
        .withColumn("hours", _captured_hours(counts))
        .select(
            "host",
            explode(F.filter("hours", lambda hour: hour >= col("since"))).alias("hour"),
        )
    )
    host_hours = monitored_hours.join(
        _score_message_mix(counts), ["host", "hour"], "full"
    ).fillna(0)
    host_hours = materialize(
        host_hours.withColumn(
            "phase", when(_is_weekend(), 24).otherwise(0) + _hour_of_day()
        )
    )

    def leave_one_out(
        aggregate: Column, current_value: Column | int, *keys: str
    ) -> Column:
        return aggregate.over(Window.partitionBy(*keys)) - current_value

    n = col("n_entries")
    # Safe to broadcast: there are only 48 phases (24 weekday hours and 24 weekend hours).
    fleet = host_hours.groupBy("phase").agg(
        ((F.sum(n) + 1) / count("*")).alias("fleet_rate")
    )
    fleet = fleet.select(
        "phase",
        (col("fleet_rate") / host_hours.agg(avg(n)).scalar()).alias("fleet_factor"),
    )
    host_rate = (leave_one_out(F.sum(n), n, "host") + 1) / count("*").over(
        Window.partitionBy("host")
    )
    expected = (
        leave_one_out(F.sum(n), n, "host", "phase")
        + SEASONALITY_PRIOR_HOURS * host_rate * col("fleet_factor")
    ) / (leave_one_out(count("*"), 1, "host", "phase") + SEASONALITY_PRIOR_HOURS)
    return (
        host_hours.join(broadcast(fleet), "phase")
        .withColumn("expected_entries", expected)
        .select(
            "host",
            _hour_start().alias("hour_start"),
            "n_entries",
            "n_alerts",
            "expected_entries",
            _poisson_deviance_residual(n, col("expected_entries")).alias(
                "volume_score"
            ),
            greatest("oddest.score", lit(0.0)).alias("mix_score"),
            col("oddest.kind").alias("oddest_message"),
        )
        .withColumn("anomaly_score", hypot("volume_score", "mix_score"))
    )
