"""Reference SQL that defines each job's expected output, for validation with DuckDB.

Each statement is stored in the `sql` directory of its job's package and reads the extracts by name. It can depend
on other statements in two ways. Those declared in a `-- uses: name, name` line are available as common table
expressions (CTEs). A `{{name}}` placeholder inlines a statement as a subquery, so it can run against different
input by shadowing an extract with a CTE of the same name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)}}")


def load_expected_sql(name: str) -> str:
    """Load the named statement as executable SQL with its dependencies resolved."""
    return resolve_dependencies(_read_statement(name))


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including job queries and their shared dependencies."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def resolve_dependencies(statement: str) -> str:
    """Return `statement` with its dependencies prepended as CTEs and its placeholders expanded."""
    ctes = ",\n".join(
        f"{name} AS (\n{_expand_placeholders(sql)})"
        for name, sql in _used(statement).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_placeholders(statement)})"
        if ctes
        else _expand_placeholders(statement)
    )


def _expand_placeholders(statement: str) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )


def _used(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_statement(name)
            dependencies |= _used(sql) | {name: sql}
    return dependencies


def _read_statement(name: str) -> str:
    path = next(_PACKAGE.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name!r}")
    return path.read_text(encoding="utf-8")
