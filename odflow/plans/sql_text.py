"""Reference SQL that states what a stored-dataset query returns.

Each file in the ``sql`` folder beside this module is named after the query it describes and
reads the tables by their names (``migration_records``, ``district_crosswalk`` and so on). The
tests run it in DuckDB over the same Parquet files and compare it with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
