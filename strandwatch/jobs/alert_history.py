"""Batch jobs that backfill the alert topic and maintain the alert registry."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from strandwatch.functions.syslog import ERROR
from strandwatch.operators.logs.alerts import encode_alerts, filter_by_severity
from strandwatch.operators.logs.delivery import undelivered_alerts
from strandwatch.operators.logs.entries import log_entries
from strandwatch.sources.history import VersionedLog
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.sources.storage import materialize
from strandwatch.sources.topics import (
    FolderBroker,
    KafkaBroker,
    TopicSource,
    as_messages,
)


def backfill_alerts(
    file_lines: DataFrame,
    broker: FolderBroker | KafkaBroker,
    topic: str,
    archive: TopicSource | None = None,
    threshold: int = ERROR,
) -> DataFrame:
    """Publish and return the alerts from log files that are missing from the topic.

    ``archive`` holds older topic records that the broker no longer retains. Published alerts count as
    delivered in later runs, so the backfill is idempotent.
    """
    spark = file_lines.sparkSession
    published = broker.read(spark, topic).select("value")
    if archive is not None:
        published = published.union(archive.read(spark, topic).select("value"))
    missing_alerts = materialize(undelivered_alerts(file_lines, published, threshold))
    messages = as_messages(encode_alerts(missing_alerts), lit(topic), col("alert"))
    broker.publish(messages, f"backfill-{uuid.uuid4().hex}")
    return missing_alerts


@dataclass(frozen=True)
class AlertRegistry:
    """A persisted alert summary with one row per host, program and severity.

    A merge appends unseen lines to a ledger, then applies that ledger version to the summary table.
    Each step is atomic and applied exactly once, so a merge can safely be interrupted or retried.
    The first merge is the baseline for computing ``change_kind``.
    """

    folder: str
    year: int
    threshold: int = ERROR

    KEY = ("host", "program", "severity")

    @property
    def ledger(self) -> VersionedLog:
        return VersionedLog(f"{self.folder}/lines", "line string")

    @property
    def table(self) -> KeyedTable:
        schema = (
            "host string, program string, severity int, n_alerts bigint, first_ts timestamp_ntz, "
            "last_ts timestamp_ntz, last_message string, n_history bigint"
        )
        return KeyedTable(f"{self.folder}/problems", schema, self.KEY)

    def merge(self, lines: DataFrame) -> None:
        """Merge well-formed lines that meet the severity threshold, deduplicating on ``line`` across all merges."""
        spark = lines.sparkSession
        version = self.ledger.next_version(spark)
        alerts = filter_by_severity(
            log_entries(lines, self.year, "line"), self.threshold
        )
        new_lines = (
            alerts.select("line")
            .distinct()
            .join(self.ledger.read(spark, range(version)), "line", "left_anti")
        )
        self.ledger.append(new_lines, version)
        for pending_version in range(self.table.next_version(spark), version + 1):
            self._apply(spark, pending_version)

    def _apply(self, spark: SparkSession, version: int) -> None:
        new_alerts = log_entries(
            self.ledger.read(spark, [version]), self.year, "line"
        ).select(
            *self.KEY,
            lit(1).alias("n_alerts"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            col("message").alias("last_message"),
            lit(int(version == 0)).alias("n_history"),
        )
        affected_keys = new_alerts.select(*self.KEY).distinct()
        existing_rows = self.table.read(spark, before=version).join(
            affected_keys, list(self.KEY), "left_semi"
        )
        updates = (
            new_alerts.unionByName(existing_rows)
            .groupBy(*self.KEY)
            .agg(
                F.sum("n_alerts").alias("n_alerts"),
                F.min("first_ts").alias("first_ts"),
                F.max(struct("last_ts", "last_message")).alias("last"),
                F.sum("n_history").alias("n_history"),
            )
        )
        self.table.upsert(updates.select("*", "last.*"), version)

    def problems(self, spark: SparkSession) -> DataFrame:
        """Return the registry, marking each row ``kept``, ``updated`` or ``inserted`` relative to the baseline."""
        n_history = col("n_history")
        change_kind = when(n_history == 0, "inserted").when(
            n_history == col("n_alerts"), "kept"
        )
        return (
            self.table.read(spark)
            .withColumn("change_kind", change_kind.otherwise("updated"))
            .drop("n_history")
        )
