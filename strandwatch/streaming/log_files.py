"""Ingest log files from a landing folder into the input topic and generate alerts from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from strandwatch.operators.logs.alerts import decode_alerts
from strandwatch.operators.logs.configs import AlertConfig
from strandwatch.sources.text_files import watch_text_files
from strandwatch.sources.topics import FolderBroker, KafkaBroker, TopicSink, as_messages
from strandwatch.streaming.alerting import syslog_alert_job
from strandwatch.streaming.runs import StreamRun


def ingest_log_files(
    spark: SparkSession, input_dir: str, sink: TopicSink, topic: str, run: StreamRun
) -> StreamingQuery:
    """Publish every line of each file that lands in ``input_dir``, unchanged and without a record key."""
    messages = as_messages(watch_text_files(spark, input_dir), lit(topic), col("line"))
    return run.start(spark, sink.stream_writer(messages))


def log_files_to_alerts(
    spark: SparkSession,
    input_dir: str,
    broker: FolderBroker | KafkaBroker,
    in_topic: str,
    config: AlertConfig,
    state_dir: str,
) -> DataFrame:
    """Run the ingest and alert stages on the available files, and count the output topic's alerts by line.

    Each stage has its own checkpoint, so calling this again resumes each one where it stopped.
    The alert stage subscribes only after the first files are ingested, so it starts at the earliest offset.
    """
    run = StreamRun(state_dir)
    ingest_log_files(
        spark, input_dir, broker, in_topic, run.stage("ingest")
    ).awaitTermination()
    source = broker.from_earliest()
    syslog_alert_job(
        spark, source, broker, config, run.stage("alert"), labels="corrected"
    ).awaitTermination()
    alerts = decode_alerts(broker.read(spark, config.out_topic)).filter("decoded")
    return alerts.groupBy("line", "label").agg(count("*").alias("n_alerts"))
