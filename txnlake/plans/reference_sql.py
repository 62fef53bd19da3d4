"""Reference SQL for jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file computes the same result as the job of that name,
over views named after the export's tables (``txns``, ``accounts``,
``payments``, ``fraud_flags``, ``cdc_messages``). They are written for DuckDB
and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
