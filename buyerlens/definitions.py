"""Reference SQL definitions of the query results.

Each package keeps them in its ``sql`` folder, one file per result, in DuckDB's dialect. They express
the same logic as the Spark code as simply as possible, without optimizing for scale, and the tests
compare the two. A statement may reference another by its file name, like a table. Amounts are
cast to decimal via string, because DuckDB's direct cast adds spurious digits to large values.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> set[str]:
    return set(_load_sql_statements())


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single query that reads only the raw exports."""
    return inline_dependencies(_load_sql_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Return the statement with its direct and transitive dependencies inlined as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REF_PATTERN.findall(sql):
            if name in _load_sql_statements() and name not in dependencies:
                collect_dependencies(_load_sql_statements()[name])
                dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in (dependencies | {"result": statement}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
