"""Streaming jobs that publish alerts: the main syslog alert job and its variants."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    raise_error,
)
from pyspark.sql.streaming import StreamingQuery

from strandwatch.operators.logs.alerts import (
    encode_alerts,
    filter_by_severity,
    label_severity,
    select_message_lines,
    build_alerts,
    with_severity,
)
from strandwatch.operators.logs.configs import (
    VALIDATION_MESSAGES,
    AlertConfig,
    ConfigTable,
)
from strandwatch.operators.logs.entries import RECORD_KEY
from strandwatch.operators.logs.offsets import (
    committed_positions,
    filter_from_positions,
    starting_positions,
)
from strandwatch.operators.scaling import cached
from strandwatch.sources.storage import commit_folder, exists
from strandwatch.sources.topics import (
    ALL_TOPICS,
    TopicSink,
    TopicSource,
    as_capture,
    as_messages,
    batch_delivery_id,
)
from strandwatch.streaming.redelivery import deduplicate_deliveries, deduplicate_lines
from strandwatch.streaming.runs import StreamRun

log = logging.getLogger(__name__)

# Name of the observation that reports ``n_messages`` and ``n_malformed`` in each batch's progress.
MESSAGE_METRICS = "messages"
POSITIONS_SCHEMA = "topic string, partition_no bigint, next_offset bigint"


def publish_alerts(
    alerts: DataFrame,
    sink: TopicSink,
    topic: Column | str,
    run: StreamRun,
    **headers: Column,
) -> StreamingQuery:
    """Publish each row's ``alert`` to a topic, without a record key."""
    messages = as_messages(alerts, lit(topic), col("alert"), **headers)
    return run.start(
        alerts.sparkSession, sink.stream_writer(messages).outputMode("update")
    )


def syslog_alert_job(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    config: AlertConfig,
    run: StreamRun,
    *,
    labels: str = "compat",
    fail_on_malformed: bool = False,
) -> StreamingQuery:
    """Publish a JSON alert for every subscribed message that is at least as severe as the threshold.

    The stream is stateless and has no shuffle. Messages that don't start with a severity are counted in
    the query's progress (see `count_malformed_messages`), or fail the job if ``fail_on_malformed`` is set.
    """
    config.check(spark)
    lines = with_severity(
        select_message_lines(
            source.subscribe(spark, config.in_pattern, config.consumer_group)
        )
    )
    if fail_on_malformed:
        malformed_error = raise_error(
            concat_ws(" ", lit("malformed log message:"), "line")
        )
        lines = lines.withColumn("severity", coalesce("severity", malformed_error))
    lines = lines.observe(
        MESSAGE_METRICS,
        count("*").alias("n_messages"),
        count_if(col("severity").isNull()).alias("n_malformed"),
    )
    alerts = encode_alerts(
        label_severity(filter_by_severity(lines, config.threshold), labels)
    )
    return publish_alerts(alerts, sink, config.out_topic, run)


def count_malformed_messages(query: StreamingQuery) -> dict[int, int]:
    """Return the number of malformed messages `syslog_alert_job` dropped in each recent batch, by batch ID."""
    batch_metrics = (
        (progress.batchId, progress.observedMetrics.get(MESSAGE_METRICS))
        for progress in query.recentProgress
    )
    return {
        batch_id: metrics["n_malformed"]
        for batch_id, metrics in batch_metrics
        if metrics
    }


def resume_consumer_group(
    source: TopicSource,
    sink: TopicSink,
    commits: DataFrame,
    config: AlertConfig,
    run: StreamRun,
    *,
    labels: str = "compat",
) -> StreamingQuery:
    """Resume from a stopped consumer group's committed offsets and publish each outstanding alert once.

    Starting offsets are read from the commit log on the first run and persisted, so later commits don't
    affect them. A partition without a commit starts at its end offset at that time, and one added later
    starts at its earliest offset. The ``source_<column>`` headers identify each alert's source record.
    """
    spark = commits.sparkSession
    config.check(spark)
    if not exists(spark, run.path("positions")):
        committed_offsets = committed_positions(
            commits.filter(col("consumer_group") == config.consumer_group)
        )
        backlog = as_capture(source.read_matching(spark, config.in_pattern))
        commit_folder(
            starting_positions(committed_offsets, backlog), run.folder, "positions"
        )
    starting_offsets = spark.read.schema(POSITIONS_SCHEMA).parquet(
        run.path("positions")
    )

    records = as_capture(
        source.from_earliest().subscribe(
            spark, config.in_pattern, config.consumer_group
        )
    )
    lines = filter_from_positions(records, starting_offsets).withColumnRenamed(
        "msg_value", "line"
    )
    pending_alerts = deduplicate_deliveries(
        build_alerts(lines, config.threshold, labels), "alert"
    )
    source_headers = {f"source_{name}": col(name) for name in RECORD_KEY}
    return publish_alerts(pending_alerts, sink, config.out_topic, run, **source_headers)


def publish_deduplicated_alerts(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    config: AlertConfig,
    run: StreamRun,
    *,
    labels: str = "corrected",
) -> StreamingQuery:
    """Publish an alert only for the first occurrence of a line, however late its duplicates arrive."""
    config.check(spark)
    lines = select_message_lines(
        source.subscribe(spark, config.in_pattern, config.consumer_group)
    )
    unique_lines = with_severity(
        deduplicate_lines(filter_by_severity(with_severity(lines), config.threshold))
    )
    return publish_alerts(
        encode_alerts(label_severity(unique_lines, labels)), sink, config.out_topic, run
    )


def fan_out_alerts(
    source: TopicSource, sink: TopicSink, configs: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Publish alerts for a table of configs in one pass over the topics. Invalid configs are logged and skipped.

    Patterns are matched only against each batch's distinct topics, which are then joined to its messages.
    The ``config_id`` header identifies the config that produced each alert.
    """
    config_table = ConfigTable(configs)
    for invalid_config in config_table.checked.dropna(
        subset="problem"
    ).toLocalIterator():
        log.warning(
            "alert configuration %s is not served: %s",
            invalid_config.config_id,
            VALIDATION_MESSAGES[invalid_config.problem],
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            alerts = encode_alerts(
                label_severity(
                    config_table.route(batch).filter("severity <= threshold")
                )
            )
            messages = as_messages(
                alerts, col("out_topic"), col("alert"), config_id=col("config_id")
            )
            sink.publish(messages, batch_delivery_id(batch, batch_id))

    lines = with_severity(
        select_message_lines(
            source.subscribe(configs.sparkSession, ALL_TOPICS), "topic"
        )
    )
    return run.for_each_batch(
        filter_by_severity(lines, config_table.loosest_threshold), publish_batch
    )
