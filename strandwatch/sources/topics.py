"""Topic sources and sinks backed by Kafka, a folder on shared storage or a read-only capture table.

Sources return *records* with the schema of Spark's Kafka source. Sinks accept *messages* with columns
``topic, key, value, headers``, as built by `as_messages`. The same job code works with all three backends.
"""

import re
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from strandwatch.functions.clock import from_micros, to_micros
from strandwatch.functions.topic_patterns import TopicPattern
from strandwatch.sources.storage import (
    claim_sequence_number,
    commit_folder,
    make_folder,
)
from strandwatch.sources.tables import CAPTURE_SCHEMA, stream_parquet

ALL_TOPICS = "(?s).*"
HEADERS_TYPE = "array<struct<key: string, value: binary>>"
RECORD_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "headers",
)
# Kafka's LogAppendTime timestamp type: the broker sets the timestamp on arrival.
APPEND_TIME = 1


class TopicSource(Protocol):
    def subscribe(
        self, spark: SparkSession, pattern: str, group: str | None = None
    ) -> DataFrame:
        """Stream records from all topics that match a `TopicPattern`."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read all records in a topic, starting from the earliest offset."""

    def read_matching(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Batch-read all records currently in the topics that match ``pattern``."""

    def from_earliest(self) -> "TopicSource":
        """Return a source for the same topics whose new subscribers start from the earliest offset."""


class TopicSink(Protocol):
    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Append messages. Sinks that support idempotent writes skip a previously seen ``delivery_id``."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


def as_messages(
    df: DataFrame, topic: Column, value: Column, **headers: Column
) -> DataFrame:
    """Convert rows to messages with a null key. Header values are encoded as UTF-8."""
    header_entries = [
        struct(lit(name), text.cast("string").cast("binary"))
        for name, text in headers.items()
    ]
    return df.select(
        topic.alias("topic"),
        lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        (array(*header_entries) if header_entries else lit(None))
        .cast(HEADERS_TYPE)
        .alias("headers"),
    )


def header(name: str) -> Column:
    """Extract the named record header as a string."""
    return map_from_entries("headers")[name].cast("string")


def as_capture(records_df: DataFrame) -> DataFrame:
    """Convert records to the capture table schema used by the log operators."""
    return records_df.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        from_micros(unix_micros("timestamp")).alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def as_records(capture_df: DataFrame) -> DataFrame:
    """Convert capture table rows to the Kafka source schema."""
    return capture_df.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        "topic",
        col("partition_no").cast("int").alias("partition"),
        col("msg_offset").alias("offset"),
        timestamp_micros(to_micros(col("msg_time"))).alias("timestamp"),
        lit(APPEND_TIME).alias("timestampType"),
        lit(None).cast(HEADERS_TYPE).alias("headers"),
    )


def batch_delivery_id(batch_df: DataFrame, batch_id: int) -> str:
    """Build an idempotency key that is stable across micro-batch replays and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("a batch delivery can only be named inside foreachBatch")
    return f"{query_id}-{batch_id}"


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka source and sink with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, for example security settings or ``startingOffsets``.
    """

    servers: str
    options: dict[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscribe_options(
        self, pattern: TopicPattern, group: str | None
    ) -> dict[str, str]:
        defaults = {
            "subscribePattern": pattern.regex,
            "startingOffsets": "latest",
            "includeHeaders": "true",
        }
        return (
            defaults
            | ({"kafka.group.id": group} if group else {})
            | self.connection_options()
        )

    def read_options(self, topic: str) -> dict[str, str]:
        batch_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self.connection_options() | batch_options

    def from_earliest(self) -> "KafkaBroker":
        return replace(self, options={"startingOffsets": "earliest"} | self.options)

    def read_matching(self, spark: SparkSession, pattern: str) -> DataFrame:
        options = self.subscribe_options(TopicPattern(spark, pattern), None) | {
            "startingOffsets": "earliest"
        }
        return spark.read.format("kafka").options(**options).load()

    def subscribe(
        self, spark: SparkSession, pattern: str, group: str | None = None
    ) -> DataFrame:
        options = self.subscribe_options(TopicPattern(spark, pattern), group)
        return spark.readStream.format("kafka").options(**options).load()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.format("kafka").options(**self.read_options(topic)).load()

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        messages_df.write.format("kafka").options(**self.connection_options()).save()

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.format("kafka").options(
            **self.connection_options()
        )


@dataclass(frozen=True)
class FolderBroker:
    """Topics stored as Parquet under ``root/delivery=<id>/topic=<name>``, with exactly-once publishing.

    Each delivery is committed atomically, so any number of jobs can publish and subscribe concurrently.
    Subscribers read only the files for their topics. New subscribers start at the earliest record.
    """

    root: str

    STORED_SCHEMA = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int, "
        f"headers {HEADERS_TYPE}, delivery string, topic string"
    )
    # monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
    OFFSETS_PER_DELIVERY = 2**33

    def subscribe(
        self, spark: SparkSession, pattern: str, group: str | None = None
    ) -> DataFrame:
        make_folder(spark, self.root)
        records_df = stream_parquet(spark, self.root, self.STORED_SCHEMA)
        return records_df.filter(
            TopicPattern(spark, pattern).matches(col("topic"))
        ).select(*RECORD_COLUMNS)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records from all topics."""
        make_folder(spark, self.root)
        return (
            spark.read.schema(self.STORED_SCHEMA)
            .parquet(self.root)
            .select(*RECORD_COLUMNS)
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return self.read_all(spark).filter(col("topic") == topic)

    def read_matching(self, spark: SparkSession, pattern: str) -> DataFrame:
        return self.read_all(spark).filter(
            TopicPattern(spark, pattern).matches(col("topic"))
        )

    def from_earliest(self) -> "FolderBroker":
        return self

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Append messages, writing one partition per task. Offsets are unique and increase across deliveries."""
        base_offset = (
            claim_sequence_number(messages_df.sparkSession, f"{self.root}/_sequence")
            * self.OFFSETS_PER_DELIVERY
        )
        metadata_cols = {
            "partition": spark_partition_id(),
            "offset": base_offset
            + monotonically_increasing_id() % self.OFFSETS_PER_DELIVERY,
            "timestamp": current_timestamp(),
            "timestampType": lit(APPEND_TIME),
        }
        commit_folder(
            messages_df.withColumns(metadata_cols),
            self.root,
            f"delivery={delivery_id}",
            ["topic"],
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.publish(
                batch_df, batch_delivery_id(batch_df, batch_id)
            )
        )


@dataclass(frozen=True)
class Capture:
    """A read-only topic source backed by a table of captured records, such as ``syslog_records``."""

    path: str

    def subscribe(
        self, spark: SparkSession, pattern: str, group: str | None = None
    ) -> DataFrame:
        capture_df = stream_parquet(spark, self.path, CAPTURE_SCHEMA)
        return as_records(
            capture_df.filter(TopicPattern(spark, pattern).matches(col("topic")))
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return as_records(
            spark.read.schema(CAPTURE_SCHEMA)
            .parquet(self.path)
            .filter(col("topic") == topic)
        )

    def read_matching(self, spark: SparkSession, pattern: str) -> DataFrame:
        capture_df = spark.read.schema(CAPTURE_SCHEMA).parquet(self.path)
        return as_records(
            capture_df.filter(TopicPattern(spark, pattern).matches(col("topic")))
        )

    def from_earliest(self) -> "Capture":
        return self


def open_topics(address: str) -> KafkaBroker | FolderBroker | Capture:
    """Return a `KafkaBroker` for ``host:port[,host:port]``, a `Capture` for ``*.parquet``, else a `FolderBroker`."""
    if re.fullmatch(r"[\w.-]+:\d+(,[\w.-]+:\d+)*", address):
        return KafkaBroker(address)
    return (
        Capture(address)
        if address.rstrip("/").endswith(".parquet")
        else FolderBroker(address)
    )
