"""Report plans: compositions of operators that produce one report each.

``sql/`` holds independent SQL statements of what several reports compute,
written for DuckDB over the same raw tables; the test suite compares the
Spark result with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``: an independent statement of a report's result."""
    return resources.files("salesloom.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have an independent SQL statement."""
    folder = resources.files("salesloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
