"""Validate alert job configurations and route records to their subscribers."""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from strandwatch.functions.syslog import DEBUG
from strandwatch.functions.topic_patterns import TopicPattern, try_match
from strandwatch.operators.logs.offsets import count_records
from strandwatch.operators.scaling import join_skewed
from strandwatch.sources.storage import materialize

PATTERNS_PER_BLOCK = 256

VALIDATION_MESSAGES = {
    "missing": "a setting is missing or empty",
    "pattern": "the input pattern is not a valid regular expression",
    "interval": "the interval must be positive",
    "threshold": "the threshold must be a severity from 0 to 7",
    "loop": "the input pattern matches the output topic, so the job would read its own alerts",
}


@dataclass(frozen=True)
class AlertConfig:
    """Configuration for one alert job. ``interval_ms`` is passed to its `StreamRun` as the trigger interval."""

    consumer_group: str
    in_pattern: str
    out_topic: str
    interval_ms: int
    threshold: int

    def problem(self, spark: SparkSession) -> str | None:
        """Return the `VALIDATION_MESSAGES` key of the first failed check, or None if the configuration is valid."""
        if any(value is None or value == "" for value in astuple(self)):
            return "missing"
        try:
            pattern = TopicPattern(spark, self.in_pattern)
        except ValueError:
            return "pattern"
        if self.interval_ms <= 0:
            return "interval"
        if not 0 <= self.threshold <= DEBUG:
            return "threshold"
        return "loop" if pattern.matches_name(self.out_topic) else None

    def check(self, spark: SparkSession) -> None:
        if error_code := self.problem(spark):
            raise ValueError(VALIDATION_MESSAGES[error_code])


def with_validation_error(configs: DataFrame) -> DataFrame:
    """Add ``problem`` using the same checks as `AlertConfig.problem`. Patterns are compiled on the executors."""
    config_values = array(
        *(col(field.name).cast("string") for field in fields(AlertConfig))
    )
    error_code = (
        when(
            exists(config_values, lambda value: value.isNull() | (value == "")),
            "missing",
        )
        .when(col("loops").isNull(), "pattern")
        .when(col("interval_ms") <= 0, "interval")
        .when(~col("threshold").between(0, DEBUG), "threshold")
        .when(col("loops"), "loop")
    )
    with_loop_flag = configs.withColumn(
        "loops", try_match(col("in_pattern"), col("out_topic"))
    )
    return with_loop_flag.withColumn("problem", error_code).drop("loops")


class ConfigTable:
    """A table of alert configurations, validated once and materialized."""

    def __init__(self, configs: DataFrame):
        self.checked = materialize(with_validation_error(configs))
        self.valid = self.checked.filter(col("problem").isNull())
        stats = self.valid.agg(
            count_distinct("in_pattern"), zeroifnull(F.max("threshold"))
        ).first()
        self._n_blocks = stats[0] // PATTERNS_PER_BLOCK + 1
        self.loosest_threshold = stats[1]

    def subscriptions(self, topics: DataFrame) -> DataFrame:
        """Join rows with unique ``topic`` values to each valid subscriber's ``config_id, out_topic, threshold``.

        A regex can't be an equi-join key, so each topic is replicated to every block of distinct patterns.
        """
        block = pmod(F.hash("in_pattern"), self._n_blocks).alias("block")
        patterns = self.valid.select("in_pattern", block).distinct()
        replicated_topics = topics.withColumn(
            "block", explode(sequence(lit(0), lit(self._n_blocks - 1)))
        )
        matches = replicated_topics.join(patterns, "block").filter(
            try_match(col("in_pattern"), col("topic"))
        )
        return matches.join(self.valid, "in_pattern").select(
            *topics.columns, "config_id", "out_topic", "threshold"
        )

    def route(self, records: DataFrame) -> DataFrame:
        """Fan out each record to every valid configuration that subscribes to its topic."""
        return join_skewed(
            records, self.subscriptions(records.select("topic").distinct()), ["topic"]
        )


def validate_alert_configs(configs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each configuration's validation error (``problem``) or, if valid, its topic and record counts."""
    config_table = ConfigTable(configs)
    traffic = (
        config_table.subscriptions(count_records(records))
        .groupBy("config_id")
        .agg(count("*").alias("n_topics"), F.sum("n_records").alias("n_records"))
    )
    is_valid = col("problem").isNull()
    counts = {
        name: when(is_valid, zeroifnull(name)) for name in ("n_topics", "n_records")
    }
    return (
        config_table.checked.select("config_id", "problem")
        .join(traffic, "config_id", "left")
        .withColumns(counts)
    )
