"""Reference SQL for DuckDB, one file per query in ``sql/``, used to test the Spark jobs.

Each file states what its query returns over the input tables registered as
views under their own names (daily_sales, stores, products, stock_requests,
demand_forecasts).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
