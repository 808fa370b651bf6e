"""SQL access: the detail, monthly KPI and leaderboard reports as named temporary views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from revline.operators.detail import sales_detail
from revline.operators.monthly import monthly_kpi
from revline.operators.rankings import salesperson_leaderboard
from revline.sources.tables import Model

VIEWS = ("v_sales_detail", "v_monthly_kpi", "v_salesperson_rank")


def register_views(m: Model, as_of: dt.date = dt.date(2024, 12, 15)) -> DataFrame:
    """Registers v_sales_detail, v_monthly_kpi and v_salesperson_rank and returns the
    leaderboard view read back through SQL."""
    sales_detail(m).createOrReplaceTempView("v_sales_detail")
    monthly_kpi(m).createOrReplaceTempView("v_monthly_kpi")
    salesperson_leaderboard(m, as_of).createOrReplaceTempView("v_salesperson_rank")
    return m.spark.sql("SELECT * FROM v_salesperson_rank")
