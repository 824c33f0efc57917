"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of entries."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from strandwatch.functions.clock import to_micros
from strandwatch.functions.general import floor_div
from strandwatch.operators.logs.entries import deduplicate_records
from strandwatch.operators.scaling import SKETCH_BITS, merge_group_key

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_alerting_hosts(alerts: DataFrame, window_days: int = 7) -> DataFrame:
    """Count alerts per program and day, and estimate distinct alerting hosts for the day and the trailing window."""
    rolling_window = (
        Window.partitionBy("program")
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        deduplicate_records(alerts, "program", "log_date", "host")
        .groupBy("program", "log_date")
        .agg(
            count("*").alias("n_alerts"),
            theta_sketch_agg("host", SKETCH_BITS).alias("hosts"),
        )
        .withColumn("hosts_day", theta_sketch_estimate("hosts"))
        .withColumn(
            "hosts_week",
            theta_sketch_estimate(
                theta_union_agg("hosts", SKETCH_BITS).over(rolling_window)
            ),
        )
        .drop("hosts")
    )


def estimate_delivery_lag(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delivery lag quantiles per topic and arrival date, with a rank error of 1 / ``accuracy``."""
    lag_ms = floor_div(to_micros(col("msg_time")), 1000) - col("second") * 1000
    quantiles = percentile_approx("lag", list(QUANTILES.values()), accuracy)
    return (
        deduplicate_records(
            entries,
            col("msg_time").cast("date").alias("arrival_date"),
            lag_ms.alias("lag"),
        )
        .groupBy("topic", "arrival_date")
        .agg(
            count("*").alias("n_entries"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
    )


def find_frequent_messages(entries: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return ``program, message, estimate, n_entries`` for messages with relative frequency >= ``min_support``.

    A Misra-Gries sketch avoids shuffling by message. It overestimates by less than
    ``min_support * n_entries / 4``, so some messages slightly below the threshold may also be returned.
    Only hashes are shuffled and sketched; a second scan looks up the text of the heavy hitters.
    """
    max_tracked = lit(math.ceil(12 / min_support))
    k = lit(math.ceil(2 / min_support))
    message_hash = xxhash64("program", "message").alias("item")
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    heavy_hitters = (
        deduplicate_records(entries, message_hash)
        .groupBy(merge_group_key())
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", "item", max_tracked).alias(
                "sketch"
            ),
        )
        # Merging zero sketches fails, so group by a constant to skip the merge on empty input.
        .groupBy(lit(True))
        .agg(
            F.sum("n").alias("n_entries"),
            call_function("approx_top_k_estimate", merged_sketch, k).alias("top"),
        )
        .select(inline("top"), "n_entries")
        .filter(col("count") >= floor(min_support * col("n_entries")))
    )
    # Safe to broadcast: the sketch returns at most 2 / min_support heavy hitters.
    matches = entries.select("program", "message", message_hash).join(
        broadcast(heavy_hitters), "item"
    )
    return matches.select(
        "program", "message", col("count").alias("estimate"), "n_entries"
    ).distinct()
