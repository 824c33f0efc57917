"""A keyed table partitioned by time period, so upsert cost does not grow with the length of its history.

Each partition has the layout of a `KeyedTable`. An upsert reads, writes and compacts only the affected
partitions. Commits are atomic per partition; an upsert interrupted between partitions is completed on
replay, which reads the state prior to its own version.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strandwatch.functions.clock import to_seconds
from strandwatch.functions.general import floor_div
from strandwatch.sources.keyed_table import (
    CHANGE_COLUMNS,
    CHANGES,
    SNAPSHOT,
    KeyedTable,
    apply_changes,
    as_changes,
    conform_to_schema,
    current_folders,
    folder_name,
)
from strandwatch.sources.storage import commit_partitions, list_names, empty_dataframe

PERIOD = "period"


@dataclass(frozen=True)
class PeriodTable:
    """A keyed table partitioned on ``time``, a non-null ``timestamp_ntz`` column that must never change for a key."""

    path: str
    schema: str
    key: Sequence[str]
    time: str
    period_seconds: int
    snapshot_every: int = 16

    def _folder(self, period: int) -> str:
        return f"{self.path}/{PERIOD}_{period}"

    def periods(self, spark: SparkSession) -> list[int]:
        names = list_names(spark, self.path)
        return [
            int(name.removeprefix(f"{PERIOD}_"))
            for name in names
            if name.startswith(PERIOD)
        ]

    def periods_between(self, df: DataFrame, start: Column, end: Column) -> set[int]:
        """Return the periods overlapping any row's time range, in seconds. Collects at most one row per period."""
        ranges_df = df.groupBy(floor_div(start, self.period_seconds)).agg(
            F.max(floor_div(end, self.period_seconds))
        )
        return {
            period
            for first, last in ranges_df.collect()
            for period in range(first, last + 1)
        }

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current state, or the state prior to version ``before``, scanning only ``periods`` if given."""
        if periods is None or len(periods) > self.snapshot_every:
            periods = [
                period
                for period in self.periods(spark)
                if periods is None or period in periods
            ]
        snapshot_paths, change_paths = [], []
        for folder in map(self._folder, periods):
            current_paths = [
                f"{folder}/{name}"
                for name in current_folders(list_names(spark, folder), before)
            ]
            snapshot_paths += current_paths[:1]
            change_paths += current_paths[1:]
        if not snapshot_paths:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(f"{self.schema}, {CHANGE_COLUMNS}")
        df = (
            reader.parquet(*snapshot_paths)
            .filter(~col("_deleted"))
            .drop("_deleted", "_version")
        )
        return (
            apply_changes(df, reader.parquet(*change_paths), self.key)
            if change_paths
            else df
        )

    def upsert(
        self, df: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``delete``. A key present in both is upserted."""
        spark, periods_to_compact = df.sparkSession, []
        snapshot_name = folder_name(SNAPSHOT, version)
        changes_name = folder_name(CHANGES, version)

        def resolve_target(period: int) -> str | None:
            names = list_names(spark, self._folder(period))
            prior_folders = current_folders(names, version)
            if len(prior_folders) >= self.snapshot_every and snapshot_name not in names:
                periods_to_compact.append(period)
            name = changes_name if prior_folders else snapshot_name
            return None if name in names else f"{self._folder(period)}/{name}"

        commit_partitions(
            self._filed(df, version, delete), self.path, PERIOD, resolve_target
        )
        if periods_to_compact:
            compacted_df = self._filed(
                self.read(spark, version + 1, periods_to_compact), version, None
            )
            commit_partitions(
                compacted_df,
                self.path,
                PERIOD,
                lambda period: f"{self._folder(period)}/{snapshot_name}",
            )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List folders no longer needed by readers or replayed updates, which a retention job can expire."""
        tables = (
            KeyedTable(self._folder(period), self.schema, self.key)
            for period in self.periods(spark)
        )
        return [
            folder for table in tables for folder in table.superseded_folders(spark)
        ]

    def _filed(
        self, df: DataFrame, version: int, delete: DataFrame | None
    ) -> DataFrame:
        tombstones_df = (
            None if delete is None else delete.select(*{*self.key, self.time})
        )
        period = floor_div(to_seconds(col(self.time)), self.period_seconds)
        return as_changes(
            conform_to_schema(df, self.schema), version, tombstones_df
        ).withColumn(PERIOD, period)
