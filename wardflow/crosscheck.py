"""Reference SQL queries for validating job output against DuckDB.

Each package stores its queries in `sql/`, one file per result. A query can reference other results
as tables by declaring them as dependencies on a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_reference_sql(name: str) -> str:
    """Return the named reference query, ready to run against views of the raw tables."""
    return inline_dependencies(_load_statement(name))


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _load_statement(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement is named {name}")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _load_statement(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
