"""revline: revenue reporting over a sales star schema, built on Spark DataFrames.

The package turns a fact table of sales orders, two dimensions (salespersons and
products) and a stored month-end summary into the reports a sales team reads:
monthly KPIs, running totals, rankings, period-over-period and to-date measures,
dashboard tables and month-end closes.  Every operator is a plain function from
DataFrames to a DataFrame, expressed with Spark's own functions so that Catalyst
plans it and the work runs distributed.

Layout:

* ``revline.sources``    -- reading the tables (declared schemas, CSV, JDBC)
* ``revline.functions``  -- Column helpers: labels, exact revenue, rounding, calendar, formats
* ``revline.operators``  -- the reports and measures
* ``revline.plans``      -- ready-made jobs that read a tables folder and run a report
* ``revline.streaming``  -- Structured Streaming loads and live aggregates
"""

from revline.sources.tables import Model, load_model, table_scan

__all__ = ["Model", "load_model", "table_scan"]
