"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from strandwatch.plans.cross_checks import assemble_sql
from strandwatch.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BLOB": "binary",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    actual, expected = (
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the statement's result over the tables in ``data_dir``."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(statement)
        assert df.dtypes == [
            (n, SPARK_TYPES[str(t)]) for n, t in zip(expected.columns, expected.types)
        ]
        if "double" in dict(df.dtypes).values():
            assert_rows_equal(df, expected.fetchall())
            return
        expected.create("expected")
        connection.register("actual", df.toArrow())
        missing = (
            connection.sql("FROM expected EXCEPT ALL FROM actual").limit(3).fetchall()
        )
        unexpected = (
            connection.sql("FROM actual EXCEPT ALL FROM expected").limit(3).fetchall()
        )
        assert (
            not missing and not unexpected
        ), f"missing {missing}, surplus {unexpected}"


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement, which may reference the library's statements, over the tables in ``data_dir``."""
    with open_tables(data_dir) as connection:
        return connection.sql(assemble_sql(statement)).fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_text_output(output_dir: Path) -> str:
    """Concatenate the text part files that Spark wrote to ``output_dir``, in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings. They are unset on exit, so use only those the test session leaves at defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
