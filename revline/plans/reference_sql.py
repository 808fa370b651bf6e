"""Reference SQL (DuckDB dialect) stating what each report returns, for testing the Spark jobs.

Each ``revline/operators/sql/<report>.sql`` reads the stored tables as views named
sales_orders, salespersons, products, report_cache and order_intake.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"

REFERENCE_SQL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
