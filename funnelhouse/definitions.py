"""Reference SQL definitions of the queries, in DuckDB's dialect.

The ``sql`` directory next to a query's code defines its expected result in straightforward SQL that is not
optimised for scale. The tests validate the Spark jobs against these definitions. A file declares dependencies
on other files with a line such as ``-- uses: ga_events_backfill, order_ledger``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: sql}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    return name in _SQL_FILES
