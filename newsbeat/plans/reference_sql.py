"""Reference SQL (DuckDB dialect) stating the exact result of some jobs.

Tests run each statement over the same Parquet tables, registered as views
under their names, and compare it with the Spark job.  Each statement lives
in ``sql/<job>.sql`` next to this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
