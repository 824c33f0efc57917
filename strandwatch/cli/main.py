"""Reading-frame analytics for DNA and alerting for logs. Exits with 0 on success, 1 on a usage error or failure."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from strandwatch.cli import log_commands, sequence_commands
from strandwatch.cli.options import add_command
from strandwatch.plans.catalog import discover_queries


class _Parser(ArgumentParser):
    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a data folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _build_parser() -> ArgumentParser:
    parser = _Parser(prog="strandwatch", description=__doc__)
    parser.set_defaults(master=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    sequence_commands.add_to(subparsers)
    log_commands.register_commands(subparsers)

    query_parser = add_command(subparsers, query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "output",
        nargs="?",
        help="new folder for the result; without it, some rows are shown",
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in discover_queries().items():
            print(f"{name:32}{query_fn.__doc__}")
        return 0

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("strandwatch").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"strandwatch {args.command}").config(
        "spark.ui.enabled", "false"
    )
    try:
        args.run(
            (builder.master(args.master) if args.master else builder).getOrCreate(),
            args,
        )
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"strandwatch {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
