"""Load the reference SQL definitions stored alongside the jobs.

Each definition is a straightforward DuckDB query over views of the source tables that gives a job's expected result
for the default run. Jobs never execute them; the tests compare each job's output against its definition.
A `-- uses: a, b` directive includes other definitions as named CTEs, and a `-- swaps: a for b` directive
replaces definition `a` with `b` throughout the statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
SWAPS_PATTERN = re.compile(r"^-- swaps: (\w+) for (\w+)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return build_sql_statement(_load_definitions()[name])


def build_sql_statement(sql: str) -> str:
    """Build a self-contained statement from `sql`, including the definitions it depends on as CTEs."""
    queries = {**_load_definitions(), "result": sql}
    swaps = [
        swap
        for name in _resolve_dependencies("result", queries)
        for swap in SWAPS_PATTERN.findall(queries[name])
    ]
    queries |= {old: queries[new] for old, new in swaps}
    ctes = ",\n".join(
        f"{name} AS (\n{queries[name]})"
        for name in _resolve_dependencies("result", queries)
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def has_sql_definition(name: str) -> bool:
    return name in _load_definitions()


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    direct_deps = [
        dep for line in USES_PATTERN.findall(queries[name]) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in direct_deps
                    for cte in _resolve_dependencies(dep, queries)
                ),
                name,
            ]
        )
    )
