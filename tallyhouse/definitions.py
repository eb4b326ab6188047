"""Reference SQL definitions of job results, written for DuckDB.

Each job with an exact result has a `<job name>.sql` file next to its code. The SQL favors
simplicity over scalability, which makes it an independent check on the job.
A definition can select from another definition by name, as it would from a source table.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the deduplicated transitive dependencies in topological order, followed by `name`."""
    direct_deps = [
        table
        for table in _TABLE_NAME_PATTERN.findall(_load_definitions()[name])
        if table in _load_definitions()
    ]
    transitive_deps = [
        dep for table in direct_deps for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*transitive_deps, name]))


def has_sql_definition(name: str) -> bool:
    return name in _load_definitions()


def build_sql_definition(name: str) -> str:
    """Build a standalone query over the source tables for job `name`, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
