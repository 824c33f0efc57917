"""An append-only, versioned log stored as Parquet."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strandwatch.sources.keyed_table import CHANGES, folder_name, list_versions
from strandwatch.sources.storage import commit_folder, list_names, empty_dataframe


@dataclass(frozen=True)
class VersionedLog:
    """An append-only log in which each numbered version is committed atomically and at most once."""

    path: str
    schema: str

    def next_version(self, spark: SparkSession) -> int:
        return max(list_versions(list_names(spark, self.path), CHANGES), default=-1) + 1

    def append(self, df: DataFrame, version: int) -> None:
        commit_folder(df, self.path, folder_name(CHANGES, version))

    def read(self, spark: SparkSession, versions: Iterable[int]) -> DataFrame:
        folders = [
            f"{self.path}/{folder_name(CHANGES, version)}" for version in versions
        ]
        return (
            spark.read.schema(self.schema).parquet(*folders)
            if folders
            else empty_dataframe(spark, self.schema)
        )
