"""CLI commands that read log files and topics."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strandwatch.cli.options import add_command, add_stream_options, build_stream_run
from strandwatch.operators.logs.alerts import (
    LABEL_STYLES,
    filter_by_severity,
    replay_alerts,
)
from strandwatch.operators.logs.configs import AlertConfig
from strandwatch.operators.logs.entries import log_entries
from strandwatch.sources.topics import (
    ALL_TOPICS,
    Capture,
    TopicSink,
    as_capture,
    open_topics,
)
from strandwatch.streaming import alerting, monitors
from strandwatch.streaming.log_files import ingest_log_files
from strandwatch.streaming.throttling import AlertThrottle

log = logging.getLogger(__name__)

SOURCE_HELP = (
    "Kafka servers (host:port), a topic folder, or a capture table (*.parquet)"
)
SINK_HELP = "where the output topics are, if not at the source"
PATTERN_HELP = "regular expression for whole topic names; case is ignored"
POLL_SECONDS = 1
MONITORS = {
    "severity-windows": monitors.keep_severity_windows,
    "bursts": lambda entries, run: monitors.maintain_alert_bursts(
        filter_by_severity(entries), run
    ),
    "incidents": lambda entries, run: monitors.maintain_incidents(
        filter_by_severity(entries), run
    ),
    "host-status": monitors.keep_host_status,
    "escalations": monitors.keep_escalations,
}


def _open_sink(address: str) -> TopicSink:
    sink = open_topics(address)
    if isinstance(sink, Capture):
        raise ValueError(f"{address} is a capture, which can't be published to")
    return sink


def _read_log_entries(
    spark: SparkSession, address: str, pattern: str, year: int
) -> DataFrame:
    return log_entries(as_capture(open_topics(address).subscribe(spark, pattern)), year)


def _start_alert_job(spark: SparkSession, args: Namespace) -> StreamingQuery:
    config = AlertConfig(
        args.group, args.in_pattern, args.out_topic, args.interval, args.threshold
    )
    config.check(spark)
    source = open_topics(args.source)
    sink = _open_sink(args.sink or args.source)
    run = build_stream_run(spark, args, args.group)
    if args.distinct:
        return alerting.publish_deduplicated_alerts(
            spark, source, sink, config, run, labels=args.labels
        )
    if args.take_over:
        commits = spark.read.parquet(args.take_over)
        return alerting.resume_consumer_group(
            source, sink, commits, config, run, labels=args.labels
        )
    if args.throttle:
        job = AlertThrottle(
            sink, args.out_topic, run, args.threshold, labels=args.labels
        )
        query = job.start(
            _read_log_entries(spark, args.source, args.in_pattern, args.throttle)
        )
        if args.once:
            job.finish(spark, query)
        return query
    return alerting.syslog_alert_job(
        spark,
        source,
        sink,
        config,
        run,
        labels=args.labels,
        fail_on_malformed=args.fail_on_malformed,
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Republish severe log messages as JSON alerts."""
    if args.surplus:
        log.warning(
            "ignoring the arguments after the threshold: %s", " ".join(args.surplus)
        )
    query = _start_alert_job(spark, args)
    last_reported_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(POLL_SECONDS)
        for batch_id, n_malformed in alerting.count_malformed_messages(query).items():
            if batch_id > last_reported_batch_id and n_malformed:
                log.warning(
                    "batch %s: dropped %s malformed messages", batch_id, n_malformed
                )
                last_reported_batch_id = batch_id


def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Run a table of alert configurations in a single streaming query."""
    source = open_topics(args.source)
    sink = _open_sink(args.sink or args.source)
    run = build_stream_run(spark, args, args.configs)
    alerting.fan_out_alerts(
        source, sink, spark.read.parquet(args.configs), run
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of log files as they land in a folder."""
    run = build_stream_run(spark, args, f"{args.topic}-{args.folder}")
    ingest_log_files(
        spark, args.folder, _open_sink(args.sink), args.topic, run
    ).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Decode an alert topic into a table, starting from the earliest offset."""
    replay_alerts(
        as_capture(open_topics(args.source).read(spark, args.topic))
    ).write.parquet(args.output)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table over the log topics."""
    run = build_stream_run(spark, args, f"{args.table}-{args.source}")
    live_table = MONITORS[args.table](
        _read_log_entries(spark, args.source, args.topics, args.year), run
    )
    log.info("keeping %s current", live_table.table.path)
    live_table.final(spark).show(truncate=80)


def register_commands(subparsers) -> None:
    parser = add_command(subparsers, alert)
    parser.add_argument("source", help=SOURCE_HELP)
    parser.add_argument("master", help="Spark master, such as local[4] or yarn")
    parser.add_argument("in_pattern", help=PATTERN_HELP)
    parser.add_argument("out_topic")
    parser.add_argument(
        "group", help="consumer group; starting the same group again resumes it"
    )
    parser.add_argument("interval", type=int, help="milliseconds between batches")
    parser.add_argument(
        "threshold",
        type=int,
        help="mildest severity that alerts, from 0 (emerg) to 7 (debug)",
    )
    parser.add_argument(
        "surplus",
        nargs="*",
        default=[],
        help="ignored, so that established launch scripts work",
    )
    parser.add_argument("--sink", help=SINK_HELP)
    parser.add_argument(
        "--labels",
        choices=LABEL_STYLES,
        default="compat",
        help="how the JSON field is named",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--fail-on-malformed",
        action="store_true",
        help="stop instead of counting such messages",
    )
    mode_group.add_argument(
        "--distinct",
        action="store_true",
        help="publish each line only the first time it comes",
    )
    mode_group.add_argument(
        "--take-over",
        metavar="COMMITS",
        help="start where the group stands in this commit table",
    )
    mode_group.add_argument(
        "--throttle",
        metavar="YEAR",
        type=int,
        help="notify once in ten minutes per host and program, for logs of YEAR",
    )
    add_stream_options(parser, interval_ms=None)

    parser = add_command(subparsers, fan_out)
    parser.add_argument("source", help=SOURCE_HELP)
    parser.add_argument("configs", help="Parquet table of alert configurations")
    parser.add_argument("--sink", help=SINK_HELP)
    add_stream_options(parser)

    parser = add_command(subparsers, ingest)
    parser.add_argument("folder")
    parser.add_argument("sink", help="Kafka servers (host:port) or a topic folder")
    parser.add_argument("topic")
    add_stream_options(parser)

    parser = add_command(subparsers, replay)
    parser.add_argument("source", help=SOURCE_HELP)
    parser.add_argument("topic")
    parser.add_argument("output", help="new folder for the Parquet table")

    parser = add_command(subparsers, monitor)
    parser.add_argument("table", choices=MONITORS)
    parser.add_argument("source", help=SOURCE_HELP)
    parser.add_argument(
        "year", type=int, help="the year of the log lines, which don't carry one"
    )
    parser.add_argument("--topics", default=ALL_TOPICS, help=PATTERN_HELP)
    add_stream_options(parser, interval_ms=60_000)
