"""An alert stream throttled to at most one notification per cooldown for each host and program.

A published alert can't be retracted, but a lagging partition may still deliver an earlier one that supersedes
it. Notifications are therefore buffered in an outbox until every partition has passed their arrival time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from strandwatch.functions.clock import to_seconds
from strandwatch.functions.syslog import ERROR
from strandwatch.operators.logs.alerts import (
    encode_alerts,
    filter_by_severity,
    label_severity,
)
from strandwatch.operators.logs.entries import RECORD_KEY
from strandwatch.operators.logs.offsets import PARTITION_KEY
from strandwatch.operators.logs.throttle import COOLDOWN_SECONDS, SOURCE_KEY, throttle
from strandwatch.operators.scaling import cached, join_skewed
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.sources.period_table import PeriodTable
from strandwatch.sources.storage import passing_steps
from strandwatch.sources.topics import TopicSink, as_messages, batch_delivery_id
from strandwatch.streaming.runs import StreamRun

ALERT_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, host string, "
    "program string, severity int"
)
PROGRESS_SCHEMA = (
    "topic string, partition_no bigint, msg_time timestamp_ntz, batch_id bigint"
)


@dataclass(frozen=True)
class AlertThrottle:
    """Publishes the alerts that pass `throttle`, and maintains a table of them with their suppressed counts.

    A run with a trigger interval assumes each partition is ordered by arrival time, and stops waiting for one
    that has been idle for ``idle_batches``. A run without one assumes no ordering and publishes nothing until
    `finish`. If a late alert predates a published notification, the table is still corrected.
    """

    sink: TopicSink
    topic: str
    run: StreamRun
    threshold: int = ERROR
    pause_seconds: int = COOLDOWN_SECONDS
    labels: str = "corrected"
    idle_batches: int = 12

    @property
    def _notices(self) -> PeriodTable:
        """The notifications table. Rows that were published and then superseded are kept with a null ``n_held``."""
        return self.run.table(
            "notices", f"{ALERT_SCHEMA}, n_held bigint", RECORD_KEY, "msg_time"
        )

    @property
    def _outbox(self) -> KeyedTable:
        """The pending notifications. Batch n writes version 2n, and a subsequent `finish` writes version 2n + 1."""
        return KeyedTable(
            self.run.path("outbox"), f"{ALERT_SCHEMA}, line string", RECORD_KEY
        )

    def start(self, entries: DataFrame) -> StreamingQuery:
        """Start the query on entries of all severities; non-alert entries help track each partition's progress."""
        alert_line = when(col("severity") <= self.threshold, col("line")).alias("line")
        records = entries.select(
            *RECORD_KEY, "msg_time", *SOURCE_KEY, "severity", alert_line
        )
        return self.run.for_each_batch(records, self._advance)

    def finish(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Wait for the query to terminate, then treat its input as complete and flush the outbox."""
        query.awaitTermination()
        if (version := self._outbox.next_version(spark)) % 2:
            pending = self._outbox.read(spark, version)
            self._publish(pending, f"{query.id}-after-{version // 2}")
            self._outbox.replace(pending.limit(0), version)

    def sent_alerts(self, spark: SparkSession) -> DataFrame:
        """Return the notifications that the throttling rule selects from all alerts received so far."""
        return self._notices.read(spark).dropna(subset="n_held")

    def _publish(self, notifications: DataFrame, delivery_id: str) -> None:
        alerts = encode_alerts(label_severity(notifications, self.labels))
        self.sink.publish(
            as_messages(alerts, lit(self.topic), col("alert")), delivery_id
        )

    def _progress(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return each partition's latest arrival time and the last batch in which it had records."""
        table = KeyedTable(self.run.path("progress"), PROGRESS_SCHEMA, PARTITION_KEY)
        combined = table.read(batch.sparkSession, batch_id).union(
            batch.select(*PARTITION_KEY, "msg_time", lit(batch_id))
        )
        max_exprs = (F.max(name).alias(name) for name in ("msg_time", "batch_id"))
        table.replace(combined.groupBy(*PARTITION_KEY).agg(*max_exprs), batch_id)
        return table.read(batch.sparkSession, batch_id + 1)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute throttling for each source, from the cooldown that was active at its earliest new alert."""
        spark = batch.sparkSession
        source_key = list(SOURCE_KEY)
        record_key = list(RECORD_KEY)
        arrival_time = col("msg_time")
        archive = self.run.table("seen", self._outbox.schema, RECORD_KEY, "msg_time")

        def get_earliest_arrivals(df: DataFrame) -> DataFrame:
            return df.groupBy(*source_key).agg(F.min(arrival_time).alias("since"))

        with cached(batch), passing_steps(spark) as materialize:
            alerts = filter_by_severity(batch, self.threshold)
            progress = self._progress(batch, batch_id)
            archive.upsert(alerts, batch_id)
            max_arrival_seconds = lit(
                progress.agg(F.max(to_seconds(arrival_time))).first()[0]
            ).cast("long")
            periods = archive.periods_between(
                alerts,
                to_seconds(arrival_time) - self.pause_seconds,
                max_arrival_seconds,
            )

            existing = self._notices.read(spark, batch_id, periods)
            affected = materialize(
                existing.dropna(subset="n_held")
                .join(get_earliest_arrivals(alerts), source_key)
                .filter(
                    arrival_time + make_dt_interval(secs=lit(self.pause_seconds))
                    > col("since")
                )
                .drop("since", "n_held")
            )
            replay_starts = get_earliest_arrivals(
                alerts.select(*source_key, arrival_time).union(
                    affected.select(*source_key, arrival_time)
                )
            )
            replay_alerts = join_skewed(
                archive.read(spark, batch_id + 1, periods), replay_starts, source_key
            )
            replay_alerts = materialize(
                replay_alerts.filter(arrival_time >= col("since"))
            )
            notifications = materialize(
                throttle(
                    replay_alerts, "severity", "line", pause_seconds=self.pause_seconds
                )
            )

            pending = self._outbox.read(spark, 2 * batch_id)
            superseded = affected.join(notifications, record_key, "left_anti")
            already_published = superseded.join(pending, record_key, "left_anti")
            self._notices.upsert(
                notifications.unionByName(already_published, allowMissingColumns=True),
                batch_id,
                delete=superseded,
            )
            new_notifications = notifications.join(
                existing, record_key, "left_anti"
            ).drop("n_held")
            self._release(
                pending.join(superseded, record_key, "left_anti").unionByName(
                    new_notifications
                ),
                progress,
                batch_id,
            )

    def _release(self, pending: DataFrame, progress: DataFrame, batch_id: int) -> None:
        if self.run.interval_ms is not None:
            watermark = (
                progress.filter(col("batch_id") > batch_id - self.idle_batches)
                .agg(F.min("msg_time"))
                .scalar()
            )
            is_due = coalesce(col("msg_time") < watermark, lit(False))
            self._publish(pending.filter(is_due), batch_delivery_id(pending, batch_id))
            pending = pending.filter(~is_due)
        self._outbox.replace(pending, 2 * batch_id)
