"""Parse raw log lines into a typed table, writing malformed lines to a quarantine partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from strandwatch.operators.logs.entries import FIELDS, RECORD_KEY, parse_syslog
from strandwatch.streaming.runs import StreamRun

SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, severity int, facility int, ts timestamp_ntz, "
    "host string, tag string, message string, error string, raw_value string, shelf string"
)


@dataclass(frozen=True)
class TypedLog:
    """Parsed log table that writes ``folder/shelf=entries`` and ``folder/shelf=quarantine`` in a single pass."""

    folder: str
    year: int

    def _shelved(self, records: DataFrame) -> DataFrame:
        is_malformed = col("error").isNotNull()
        return parse_syslog(records, self.year).select(
            *RECORD_KEY,
            *FIELDS,
            "error",
            when(is_malformed, col("msg_value")).alias("raw_value"),
            when(is_malformed, "quarantine").otherwise("entries").alias("shelf"),
        )

    def write(self, records: DataFrame) -> None:
        self._shelved(records).write.partitionBy("shelf").parquet(self.folder)

    def write_stream(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        writer = (
            self._shelved(records).writeStream.partitionBy("shelf").format("parquet")
        )
        return run.start(records.sparkSession, writer.option("path", self.folder))

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(self.folder)

    def all_rows(self, spark: SparkSession) -> DataFrame:
        """Return every input row with its parsed fields or its ``error``."""
        return self._read(spark).select(*RECORD_KEY, *FIELDS, "error")

    def entries(self, spark: SparkSession) -> DataFrame:
        return (
            self._read(spark)
            .filter(col("shelf") == "entries")
            .select(*RECORD_KEY, *FIELDS)
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (
            self._read(spark)
            .filter(col("shelf") == "quarantine")
            .select(*RECORD_KEY, "raw_value", "error")
        )
