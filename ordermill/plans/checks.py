"""Reference SQL of the reports that plain SQL can state.

Each ``<report>.sql`` file beside the report code gives the expected result
of a report over views named after the tables.  The test suite runs it on
DuckDB and compares the report's rows with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the reports that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("ordermill.plans").iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return resources.files("ordermill.plans").joinpath(f"{name}.sql").read_text()
