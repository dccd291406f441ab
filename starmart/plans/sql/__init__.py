"""Reference SQL (DuckDB dialect) stating what each report returns.

One file per report, named after it, over the landed tables registered as
views under their own names. The test suite runs each file in DuckDB and
compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of report ``name``, or None if it has none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None
