"""DuckDB statements that state a query's result a second, independent way. The tests compare the two.

Each lies in the ``sql`` folder beside its query and is named like it. A first line ``-- with: a, b``
makes the statements ``a.sql`` and ``b.sql`` available as tables of those names.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"-- with: (.*)\n")


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """The statements that one builds on, each after those that it needs itself."""
    listed = _DEPENDENCY_PATTERN.match(statement)
    names = listed.group(1).split(", ") if listed else []
    return list(
        dict.fromkeys(
            step
            for name in names
            for step in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def assemble_sql(statement: str) -> str:
    """Make a statement self-contained by putting the statements that it builds on before it."""
    steps = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {steps}\nSELECT * FROM (\n{statement}\n)" if steps else statement


def cross_check_sql(name: str) -> str:
    return assemble_sql(_read_sql(name))
