"""Options and helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession

from strandwatch.sources.storage import CHECKPOINT_SETTING, get_persistent_folder
from strandwatch.streaming.runs import StreamRun


def add_command(
    subparsers, func: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, taking its name and help text from the handler function."""
    parser = subparsers.add_parser(
        func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
    )
    parser.set_defaults(run=func)
    return parser


def add_stream_options(parser: ArgumentParser, interval_ms: int | None = 5000) -> None:
    parser.add_argument(
        "--state", help="folder on shared storage for the job's checkpoint and tables"
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )
    if interval_ms is not None:
        parser.add_argument(
            "--interval",
            type=int,
            default=interval_ms,
            help="milliseconds between batches",
        )


def build_stream_run(spark: SparkSession, args: Namespace, job_name: str) -> StreamRun:
    """Build a ``StreamRun``, raising ``ValueError`` if there is no persistent location to resume from.

    Without ``--state``, the location is derived from the job name, so the job resumes like a consumer group.
    """
    if not args.state and not get_persistent_folder(spark):
        raise ValueError(
            f"give --state or set {CHECKPOINT_SETTING}, or a restart would repeat everything"
        )
    state_dir = (
        args.state
        or f"{get_persistent_folder(spark)}/strandwatch/{args.command}-{quote(job_name, safe='')}"
    )
    return StreamRun(state_dir, None if args.once else args.interval)
