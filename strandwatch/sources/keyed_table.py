"""A merge-on-read table that supports upserts by key on plain Parquet.

Each upsert writes only the changed keys to ``changes-<version>``, and the full table is periodically
compacted into ``snapshot-<version>``. Nothing is overwritten or deleted, so an interrupted upsert
leaves the previous state intact and replays are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strandwatch.sources.storage import (
    commit_folder,
    exists,
    list_names,
    empty_dataframe,
)

CHANGES, SNAPSHOT = "changes", "snapshot"
CHANGE_COLUMNS = "_deleted boolean, _version bigint"


def folder_name(kind: str, version: int) -> str:
    return f"{kind}-{version:010d}"


def list_versions(
    names: Sequence[str], kind: str, before: int | None = None
) -> list[int]:
    """Parse the versions of the given kind from a table's folder names, in ascending order."""
    versions = (
        int(name.removeprefix(f"{kind}-"))
        for name in names
        if name.startswith(f"{kind}-")
    )
    return sorted(version for version in versions if before is None or version < before)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.to(empty_dataframe(df.sparkSession, schema).schema)


def as_changes(df: DataFrame, version: int, delete: DataFrame | None) -> DataFrame:
    """Add `CHANGE_COLUMNS` to the rows and append tombstones for the keys in ``delete``."""
    changes_df = df.withColumn("_deleted", lit(False))
    if delete is not None:
        changes_df = changes_df.unionByName(
            delete.withColumn("_deleted", lit(True)), allowMissingColumns=True
        )
    return changes_df.withColumn("_version", lit(version).cast("long"))


def apply_changes(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    is_latest = col("_version") == F.max("_version").over(Window.partitionBy(*key_cols))
    upserts_df = changes_df.withColumn("_keep", is_latest & ~col("_deleted")).filter(
        "_keep"
    )
    return (
        df.join(changes_df, list(key_cols), "left_anti")
        .select(*df.columns)
        .union(upserts_df.select(*df.columns))
    )


def current_folders(names: Sequence[str], before: int | None) -> list[str]:
    """Return the folder names of the latest snapshot and subsequent changes, for versions below ``before``."""
    snapshots = list_versions(names, SNAPSHOT, before)[-1:]
    changes = [
        version
        for version in list_versions(names, CHANGES, before)
        if snapshots and version > snapshots[0]
    ]
    return [folder_name(SNAPSHOT, latest) for latest in snapshots] + [
        folder_name(CHANGES, version) for version in changes
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer table. A key may have several rows, which are replaced together."""

    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 16

    def next_version(self, spark: SparkSession) -> int:
        names = list_names(spark, self.path)
        return (
            max([-1, *list_versions(names, CHANGES), *list_versions(names, SNAPSHOT)])
            + 1
        )

    def _current_folders(self, spark: SparkSession, before: int | None) -> list[str]:
        """Find the latest snapshot and later changes, probing backward from ``before`` to avoid a full listing."""
        names = []
        for version in reversed(range(before or 0)[-self.snapshot_every - 1 :]):
            for name in (folder_name(SNAPSHOT, version), folder_name(CHANGES, version)):
                if exists(spark, f"{self.path}/{name}"):
                    names.insert(0, name)
                    if name.startswith(SNAPSHOT):
                        return names
        return current_folders(list_names(spark, self.path), before)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``."""
        folders = [
            f"{self.path}/{name}" for name in self._current_folders(spark, before)
        ]
        df = (
            spark.read.schema(self.schema).parquet(folders[0])
            if folders
            else empty_dataframe(spark, self.schema)
        )
        if len(folders) < 2:
            return df
        changes_df = spark.read.schema(f"{self.schema}, {CHANGE_COLUMNS}").parquet(
            *folders[1:]
        )
        return apply_changes(df, changes_df, self.key)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents by committing ``df`` as a snapshot."""
        commit_folder(
            conform_to_schema(df, self.schema),
            self.path,
            folder_name(SNAPSHOT, version),
        )

    def upsert(
        self, df: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``delete``. A key present in both is upserted."""
        prior_folders = self._current_folders(df.sparkSession, version)
        if not prior_folders:
            self.replace(df, version)
            return
        tombstones_df = None if delete is None else delete.select(*self.key)
        commit_folder(
            as_changes(conform_to_schema(df, self.schema), version, tombstones_df),
            self.path,
            folder_name(CHANGES, version),
        )
        if len(prior_folders) >= self.snapshot_every:
            self.replace(self.read(df.sparkSession, before=version + 1), version)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List folders no longer needed by readers or replayed updates, which a retention job can expire."""
        names = list_names(spark, self.path)
        min_retained_version = min(list_versions(names, SNAPSHOT)[-2:], default=0)
        return [
            f"{self.path}/{folder_name(kind, version)}"
            for kind in (CHANGES, SNAPSHOT)
            for version in list_versions(names, kind, min_retained_version)
        ]
