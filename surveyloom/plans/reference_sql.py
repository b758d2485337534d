"""Reference SQL for the reports, used to test them against an independent engine.

Each ``sql/<report>.sql`` file states in plain SQL (DuckDB dialect, tables
registered as views under their names) what a report returns. A file may
use another report's SQL as a subquery by writing ``{{name}}``; shared
fragments that are not reports themselves live in ``sql/parts/``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{([a-z0-9_/]+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL of one report with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def report_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in report_names()}
