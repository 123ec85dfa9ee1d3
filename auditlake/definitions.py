"""The queries' results, stated a second time in plain SQL.

A query's definition is ``sql/<its name>.sql`` in the query's own package. The SQL is written for
DuckDB, over views named after the tables of a register folder, and for the queries' default
arguments. It favours the obvious way over the scalable one, so that the tests can hold the Spark
jobs to it. A line ``-- uses: a, b as c`` names other definitions that it reads like tables; there,
``b`` takes the place of ``c`` in all that follow.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: as (\w+))?")


def get_sql_definition(query: Callable) -> str | None:
    """One self-contained statement for a query's result, or None if SQL can't state it."""
    folder = Path(inspect.getfile(query)).parent / "sql"
    if not (folder / f"{query.__name__}.sql").exists():
        return None
    files = {
        path.stem: path
        for path in [*_PACKAGE_DIR.glob("*/sql/*.sql"), *folder.glob("*.sql")]
    }
    statements: dict[str, str] = {}

    def include(definition: str, name: str) -> None:
        if name not in statements:
            text = files[definition].read_text(encoding="utf-8")
            for used, alias in _DEPENDENCY_PATTERN.findall(
                ",".join(_USES_DIRECTIVE_PATTERN.findall(text))
            ):
                include(used, alias or used)
            statements[name] = text

    include(query.__name__, "result")
    tables = ",\n".join(f"{name} AS (\n{text})" for name, text in statements.items())
    return f"WITH {tables}\nSELECT * FROM result"
