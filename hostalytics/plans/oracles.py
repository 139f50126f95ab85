"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs as .sql files.

Each file reads the raw tables under their own names and gives the job's
result independently of Spark; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
