"""Helpers for maintaining parallelism and handling data skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from strandwatch.functions.general import floor_div

# A theta sketch of 2^14 entries has a standard error of 0.8%, and is exact for smaller sets.
SKETCH_BITS = 14
MERGE_GROUPS = 256


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a small or unsplittable input across all cores. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    # Partitioning by row position keeps adjacent rows together and is deterministic without a sort.
    return df.repartition(parallelism, shiftright(monotonically_increasing_id(), 8))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def merge_group_key() -> Column:
    """Return a grouping key for merging sketches in two stages, so that no single task merges them all."""
    return spark_partition_id() % MERGE_GROUPS


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size that has few rows per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits a hot key across tasks.
    It skips this skew optimization if an adjacent step shares the join's partitioning, such as an aggregation
    on the same key. Passing the join key through a generator before and after the join prevents that.

    An inner join runs as a left join whose unmatched rows the generator drops. Otherwise Spark might
    broadcast ``rows`` instead, because many identical rows compress to a very small size on disk.
    """
    join_key = keys[0]
    lookup = lookup.withColumn(join_key, explode(array(join_key)))
    key_array = array(join_key)
    if how == "inner":
        lookup = lookup.withColumn("_found", lit(True))
        key_array = when(col("_found"), key_array)
        how = "left"
    return (
        rows.join(lookup, list(keys), how)
        .withColumn(join_key, explode(key_array))
        .drop("_found")
    )


def with_running_extreme(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block_size: int,
    ahead: bool = False,
    exclusive: bool = False,
) -> DataFrame:
    """Add the running maximum of ``value`` per key or, with ``ahead``, the minimum from the current row onward.

    Keys must not be null, and ``order`` must be unique per key. With ``exclusive``, the current row is excluded.
    A plain window would sort all of a key's rows in one task. Instead, rows are sorted within blocks of
    ``block_size`` values of the integer column ``order``, and the per-key window processes one row per block.
    """
    agg_fn: Callable[..., Column] = F.min if ahead else F.max
    combine_fn, sort_order = (least, desc) if ahead else (greatest, asc)
    block_keys = [*keys, "_block"]
    # An explicit not-null filter keeps the plans of both branches below identical, so they reuse any upstream shuffle.
    block_rows = rows.filter(
        reduce(and_, (col(column).isNotNull() for column in (*keys, order)))
    )
    block_rows = block_rows.withColumns(
        {"_block": floor_div(order, block_size), output_col: value}
    )

    cross_block_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_block_extremes = (
        block_rows.groupBy(*block_keys)
        .agg(agg_fn(output_col).alias(output_col))
        .select(
            *block_keys, agg_fn(output_col).over(cross_block_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    block_window = Window.partitionBy(*block_keys).orderBy(sort_order(order))
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
    return (
        block_rows.withColumn(output_col, agg_fn(output_col).over(block_window))
        .join(cross_block_extremes, block_keys, "left")
        .withColumn(output_col, combine_fn(output_col, "_carried"))
        .drop("_block", "_carried")
    )


def assign_overlapping_periods(
    rows: DataFrame, time_col: str, *, length: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to overlapping periods, so that a window can be partitioned by its key and ``period``.

    Each period also gets copies of the rows up to ``before`` earlier and ``after`` later, which window
    frames at its boundaries need. ``in_period`` is false for those copies; drop them after applying the window.
    """
    event_time = col(time_col)
    periods = sequence(
        floor_div(event_time - after, length), floor_div(event_time + before, length)
    )
    exploded = rows.withColumn("period", explode(periods))
    return exploded.withColumn(
        "in_period", col("period") == floor_div(event_time, length)
    )
