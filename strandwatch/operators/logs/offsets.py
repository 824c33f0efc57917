"""Offset analysis for topic captures: gaps, redelivery, consumer lag and out-of-order records.

Offsets are nearly consecutive, so they are packed into bitmaps of 64-bit words. Setting a bit is
idempotent, which deduplicates redelivered rows while shuffling only one row per 64 records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from strandwatch.functions.general import floor_div
from strandwatch.functions.syslog import ERROR, leading_severity
from strandwatch.operators.logs.entries import deduplicate_records
from strandwatch.operators.scaling import join_skewed, with_running_extreme

PARTITION_KEY = ("topic", "partition_no")
WORD_BITS = 64
WATERMARK_DELAYS = (0, 60, 600, 3600, 86400)


def _word_start(offset_col: str) -> Column:
    return floor_div(offset_col, WORD_BITS) * WORD_BITS


def _offset_bitmap(condition: Column | None = None) -> Column:
    """Aggregate one word's offsets into a bitmap, optionally including only rows that match ``condition``."""
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("msg_offset", WORD_BITS).cast("int")
    )
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def count_records(records: DataFrame, *keys: str) -> DataFrame:
    """Count distinct records as ``topic, *keys, n_records``. Most efficient when keys rarely change between offsets."""
    bitmaps = records.groupBy(*PARTITION_KEY, *keys, _word_start("msg_offset")).agg(
        _offset_bitmap().alias("bits")
    )
    return bitmaps.groupBy("topic", *keys).agg(
        F.sum(bit_count("bits")).alias("n_records")
    )


def _merge_offset_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge offset span statistics into one row per key, including the gaps between spans."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        spans.withColumn("gap", zeroifnull(col("first_offset") - previous_end - 1))
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_records", "n_null_values")
            ),
            (F.sum("n_gaps") + count_if(col("gap") > 0)).alias("n_gaps"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def audit_offsets(records: DataFrame, *, block_size: int = 2**24) -> DataFrame:
    """Report the offset range and the counts of missing, duplicate and null records per topic partition."""
    bitmaps = records.groupBy(
        *PARTITION_KEY, _word_start("msg_offset").alias("word")
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("n_rows"),
        _offset_bitmap().alias("bits"),
        bit_count(_offset_bitmap(col("msg_value").isNull())).alias("n_null_values"),
    )
    inner_gaps = regexp_extract_all(F.bin("bits"), lit("0++(?=1)"), 0)
    spans = bitmaps.withColumns(
        {
            "block": floor_div("word", block_size),
            "n_records": bit_count("bits"),
            "n_gaps": size(inner_gaps),
            "longest_gap": length(array_max(inner_gaps)),
        }
    )
    return _merge_offset_spans(
        _merge_offset_spans(spans, [*PARTITION_KEY, "block"]), PARTITION_KEY
    ).select(
        *PARTITION_KEY,
        "first_offset",
        "last_offset",
        "n_records",
        (col("n_rows") - col("n_records")).alias("n_repeats"),
        (col("last_offset") - col("first_offset") - col("n_records") + 1).alias(
            "n_missing"
        ),
        "n_gaps",
        "longest_gap",
        "n_null_values",
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if it is a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("consumer_group", *PARTITION_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def starting_positions(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return one consumer group's ``next_offset`` per partition, defaulting to the current end offset."""
    end_offsets = records.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end")
    )
    joined = positions.join(end_offsets, list(PARTITION_KEY), "full")
    return joined.select(
        *PARTITION_KEY, coalesce("next_offset", "end").alias("next_offset")
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after the `starting_positions`. New partitions without a position are read in full."""
    joined = records.join(positions, list(PARTITION_KEY), "left")
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
        "next_offset"
    )


def consumer_group_lag(
    commits: DataFrame, records: DataFrame, threshold: int = ERROR
) -> DataFrame:
    """Return pending record and alert counts and the oldest pending timestamp per consumer group and partition."""
    positions = committed_positions(commits)
    # Split words that contain a committed position by offset; all others are fully pending or fully consumed.
    split_words = positions.select(
        *PARTITION_KEY, _word_start("next_offset").alias("word")
    ).distinct()
    is_alert = leading_severity(col("msg_value")) <= threshold
    spans = (
        records.select(
            *PARTITION_KEY, "msg_offset", "msg_time", is_alert.alias("is_alert")
        )
        .withColumn("word", _word_start("msg_offset"))
        .join(
            split_words.withColumn("is_split", lit(True)),
            [*PARTITION_KEY, "word"],
            "left",
        )
        .withColumn(
            "span_start",
            when(col("is_split"), col("msg_offset")).otherwise(col("word")),
        )
        .groupBy(*PARTITION_KEY, "span_start")
        .agg(
            bit_count(_offset_bitmap()).alias("n_records"),
            bit_count(_offset_bitmap(col("is_alert"))).alias("n_alerts"),
            F.min("msg_time").alias("oldest"),
        )
    )
    backlog = (
        join_skewed(spans, positions, PARTITION_KEY)
        .filter(col("span_start") >= col("next_offset"))
        .groupBy(*positions.columns)
        .agg(
            F.sum("n_records").alias("n_waiting"),
            F.sum("n_alerts").alias("n_waiting_alerts"),
            F.min("oldest").alias("oldest_waiting"),
        )
    )
    return positions.join(backlog, positions.columns, "left").fillna(0)


def late_entry_profile(
    entries: DataFrame,
    delays: Sequence[int] = WATERMARK_DELAYS,
    threshold: int = ERROR,
    *,
    block_size: int = 2**18
) -> DataFrame:
    """Count the entries per topic that would be late under each watermark delay, given in seconds.

    Lateness is how far an entry's event time trails the maximum event time at lower offsets in its partition.
    """
    with_running_max = with_running_extreme(
        deduplicate_records(entries, "second", "severity"),
        "latest",
        col("second"),
        keys=PARTITION_KEY,
        order="msg_offset",
        block_size=block_size,
    )

    def count_late_entries(delay: int) -> Column:
        is_late = col("latest") - col("second") > delay
        return struct(
            lit(delay).alias("wait_seconds"),
            count("*").alias("n_entries"),
            count_if(is_late).alias("n_late"),
            count_if(is_late & (col("severity") <= threshold)).alias("n_late_alerts"),
        )

    profile = with_running_max.groupBy("topic").agg(
        array(*map(count_late_entries, delays)).alias("waits")
    )
    return profile.select("topic", inline("waits"))
