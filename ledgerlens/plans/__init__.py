"""Loan-default recipes and ready-to-run jobs.

Some jobs have a reference SQL statement beside them (``<job>.sql``), written
for DuckDB over the same tables registered as views under their names.  The
tests run both and compare; ``reference_sql`` returns the text.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The reference SQL for a job, or None when its result cannot be stated in SQL."""
    path = _HERE / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
