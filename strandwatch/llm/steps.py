"""Materialization and other DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, xxhash64, zeroifnull

from strandwatch.sources.storage import scratch_folder, new_work_path, write_table

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session's configuration, restoring it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_intermediate(df: DataFrame, folder: str) -> DataFrame:
    """Write a table and have Spark clean up its shuffle files immediately, since they will not be read again."""
    with settings(df.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}):
        return write_table(df, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, for results that are read after their operator returns."""
    return _write_intermediate(df, new_work_path(df.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        table_ids = count()
        yield lambda df: _write_intermediate(df, f"{folder}/{next(table_ids)}")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def document_key() -> Column:
    """Return a document's composite key. It is a struct, so joins on it match even when ``doc_id`` is null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def wrap_rows_in_struct(documents: DataFrame) -> DataFrame:
    """Return ``document, row``, nesting each row in a struct so input columns cannot collide with internal ones."""
    return documents.select(document_key(), struct("*").alias("row"))


def with_offsets(
    df: DataFrame, value_col: str, keys: Sequence[str], part: str, order: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` per key, ordered by ``part`` and then ``order``.

    Each ``part`` is sorted separately, and the per-key window sees only one row per part. ``df`` is read twice.
    """

    def prefix_sum(window) -> Column:
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    parts = df.groupBy(*keys, part).agg(F.sum(value_col).alias(value_col))
    parts = parts.select(
        *keys,
        part,
        prefix_sum(Window.partitionBy(*keys).orderBy(part)).alias("part_offset"),
    )
    return (
        df.withColumn(
            "offset", prefix_sum(Window.partitionBy(*keys, part).orderBy(*order))
        )
        .join(parts, [*keys, part])
        .withColumn("offset", col("offset") + col("part_offset"))
        .drop("part_offset")
    )
