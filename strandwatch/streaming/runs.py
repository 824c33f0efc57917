"""Trigger, checkpoint and state store configuration for starting and resuming streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strandwatch.functions.clock import DAY, HOUR
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.sources.period_table import PeriodTable
from strandwatch.sources.storage import is_local_mode, new_work_path

# State grows with the input, so store it on disk rather than on the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_SETTINGS` not set on the session. A stream copies its settings at startup."""
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition opens its own state store and is never coalesced, so 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add each row's micro-batch timestamp, which Spark records and reuses when it replays the batch."""
    return df.withColumn("batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that is true only in the batch where a group first appears. Requires `with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


@dataclass(frozen=True)
class StreamRun:
    """A job's folder on shared storage and its trigger. Restarting with the same folder resumes the job.

    If ``interval_ms`` is set, the job triggers a micro-batch at that interval until stopped. Otherwise it
    processes the available data and terminates.

    Its tables are partitioned into periods of ``period_seconds``, which must not change across restarts.
    """

    folder: str
    interval_ms: int | None = None
    period_seconds: int = HOUR

    @classmethod
    def once(cls, spark: SparkSession, purpose: str) -> "StreamRun":
        """Create a one-off run, in a new folder, that processes all currently available input.

        It has few batches and each spans days, so long periods avoid writing many small files.
        """
        return cls(new_work_path(spark, purpose), period_seconds=7 * DAY)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def stage(self, name: str) -> "StreamRun":
        """Return the run for one pipeline stage, which stops and resumes independently."""
        return replace(self, folder=self.path(name))

    def table(
        self, name: str, schema: str, key_columns: Sequence[str], time_column: str
    ) -> PeriodTable:
        return PeriodTable(
            self.path(name), schema, key_columns, time_column, self.period_seconds
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_ms is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_ms} milliseconds")
        with _state_defaults(spark):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch's new rows or updated aggregates."""
        return self.start(
            df.sparkSession,
            df.writeStream.outputMode("update").foreachBatch(process_batch),
        )


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it."""

    query: StreamingQuery
    table: KeyedTable | PeriodTable

    def final(self, spark: SparkSession) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read(spark)
