"""Reference SQL definitions, stored alongside the queries.

Each file is a straightforward DuckDB implementation of the query of the same name, reading the tables as views.
They are used only in tests, to validate the query results.
"""

from __future__ import annotations

from pathlib import Path


def sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }
