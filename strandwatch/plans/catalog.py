"""Catalog of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandwatch.plans.logs import alerting, analysis, audits, live_tables
from strandwatch.plans.logs import learning as log_learning
from strandwatch.plans.sequences import counts, records, report_steps
from strandwatch.plans.sequences import learning as sequence_learning

MODULES = (
    report_steps,
    counts,
    records,
    sequence_learning,
    alerting,
    audits,
    analysis,
    live_tables,
    log_learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
