"""Ready-made report jobs.

Each job reads the star schema stored as ``<tables_dir>/<table>.parquet`` and
runs one report with its standard parameters (the 2024 reporting year, the
2024-12-15 reporting date, the December 2024 month-end).  Jobs that write
datasets put them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revline.operators import activity, detail, ledger, measures, monthly, outlook, quality, rankings, reconcile, repair, reports, rolling
from revline.plans import export, views
from revline.session import work_dir
from revline.sources.tables import load_model, table_path, table_scan

YEAR = 2024
AS_OF = dt.date(2024, 12, 15)
MONTH = "2024-12"
FIRST, LAST = "2023-01", "2024-12"


def table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan(spark, table_path(tables_dir, "sales_orders"), "sales_orders")


def derive_revenue_job(spark, tables_dir):
    return detail.derive_revenue(load_model(spark, tables_dir))


def sales_detail_job(spark, tables_dir):
    return detail.sales_detail(load_model(spark, tables_dir))


def completed_sales_job(spark, tables_dir):
    return detail.completed_sales(load_model(spark, tables_dir).sales, year=2024, month=11)


def date_dimension_job(spark, tables_dir):
    return detail.date_dimension(load_model(spark, tables_dir))


def region_row_filter_job(spark, tables_dir):
    return detail.region_row_filter(load_model(spark, tables_dir), " MIRA.SOLVANG1042@corp.example")


def monthly_kpi_job(spark, tables_dir):
    return monthly.monthly_kpi(load_model(spark, tables_dir))


def kpi_summary_job(spark, tables_dir):
    return monthly.kpi_summary(load_model(spark, tables_dir), YEAR)


def executive_feed_job(spark, tables_dir):
    return monthly.executive_feed(load_model(spark, tables_dir), AS_OF)


def month_totals_job(spark, tables_dir):
    return monthly.month_totals(load_model(spark, tables_dir), FIRST, LAST)


def month_top_salesperson_job(spark, tables_dir):
    return monthly.month_top_salesperson(load_model(spark, tables_dir), FIRST, LAST)


def month_top_product_job(spark, tables_dir):
    return monthly.month_top_product(load_model(spark, tables_dir), FIRST, LAST)


def month_calendar_growth_job(spark, tables_dir):
    return monthly.month_calendar_growth(load_model(spark, tables_dir), FIRST, LAST)


def monthly_report_job(spark, tables_dir):
    return monthly.monthly_report(load_model(spark, tables_dir), FIRST, LAST)


def mom_growth_job(spark, tables_dir):
    return monthly.mom_growth(load_model(spark, tables_dir))


def moving_average_job(spark, tables_dir):
    return monthly.moving_average(load_model(spark, tables_dir))


def next_month_growth_job(spark, tables_dir):
    return monthly.next_month_growth(load_model(spark, tables_dir))


def running_revenue_job(spark, tables_dir):
    return ledger.running_revenue(load_model(spark, tables_dir))


def approx_top_decile_flag_job(spark, tables_dir):
    return ledger.approx_top_decile_flag(load_model(spark, tables_dir))


def salesperson_ranking_job(spark, tables_dir):
    return rankings.salesperson_ranking(load_model(spark, tables_dir), YEAR)


def salesperson_leaderboard_job(spark, tables_dir):
    return rankings.salesperson_leaderboard(load_model(spark, tables_dir), AS_OF)


def regional_leader_job(spark, tables_dir):
    return rankings.regional_leader(load_model(spark, tables_dir), YEAR)


def regional_summary_job(spark, tables_dir):
    return rankings.regional_summary(load_model(spark, tables_dir), AS_OF)


def category_performance_job(spark, tables_dir):
    return rankings.category_performance(load_model(spark, tables_dir))


def top_products_per_category_job(spark, tables_dir):
    return rankings.top_products_per_category(load_model(spark, tables_dir), 3)


def top_orders_job(spark, tables_dir):
    return rankings.top_orders(load_model(spark, tables_dir), AS_OF, 10)


def total_revenue_job(spark, tables_dir):
    return measures.total_revenue(load_model(spark, tables_dir))


def total_orders_job(spark, tables_dir):
    return measures.total_orders(load_model(spark, tables_dir))


def avg_order_value_job(spark, tables_dir):
    return measures.avg_order_value(load_model(spark, tables_dir), YEAR)


def revenue_prior_year_job(spark, tables_dir):
    return measures.revenue_prior_year(load_model(spark, tables_dir), YEAR)


def yoy_growth_job(spark, tables_dir):
    return measures.yoy_growth(load_model(spark, tables_dir), YEAR)


def yoy_growth_label_job(spark, tables_dir):
    return measures.yoy_growth_label(load_model(spark, tables_dir), YEAR)


def revenue_ytd_job(spark, tables_dir):
    return measures.revenue_ytd(load_model(spark, tables_dir), FIRST, LAST)


def revenue_mtd_job(spark, tables_dir):
    return measures.revenue_mtd(load_model(spark, tables_dir), dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def revenue_qtd_job(spark, tables_dir):
    return measures.revenue_qtd(load_model(spark, tables_dir), FIRST, LAST)


def revenue_prior_month_job(spark, tables_dir):
    return measures.revenue_prior_month(load_model(spark, tables_dir), FIRST, LAST)


def mom_growth_ratio_job(spark, tables_dir):
    return measures.mom_growth_ratio(load_model(spark, tables_dir), FIRST, LAST)


def mom_trend_label_job(spark, tables_dir):
    return measures.mom_trend_label(load_model(spark, tables_dir), FIRST, LAST)


def salesperson_dense_rank_job(spark, tables_dir):
    return measures.salesperson_dense_rank(load_model(spark, tables_dir), YEAR)


def is_top_salesperson_job(spark, tables_dir):
    return measures.is_top_salesperson(load_model(spark, tables_dir), YEAR, 5)


def region_revenue_share_job(spark, tables_dir):
    return measures.region_revenue_share(load_model(spark, tables_dir), YEAR, ("North", "South"))


def region_dense_rank_job(spark, tables_dir):
    return measures.region_dense_rank(load_model(spark, tables_dir), YEAR, ("North", "South", "Central"))


def measures_in_context_job(spark, tables_dir):
    slicers = {"category": ["Software", "Hardware"], "region": ["North", "South", "West"]}
    return measures.measures_in_context(load_model(spark, tables_dir), "region", "quarter", slicers, "2024-01", "2024-12")


def executive_cards_job(spark, tables_dir):
    return reports.executive_cards(load_model(spark, tables_dir), YEAR)


def monthly_trend_job(spark, tables_dir):
    return reports.monthly_trend(load_model(spark, tables_dir), YEAR)


def revenue_by_dimension_job(spark, tables_dir):
    return reports.revenue_by_dimension(load_model(spark, tables_dir), "category")


def top_salespeople_table_job(spark, tables_dir):
    return reports.top_salespeople_table(load_model(spark, tables_dir), MONTH, 10)


def mom_waterfall_job(spark, tables_dir):
    return reports.mom_waterfall(load_model(spark, tables_dir), YEAR)


def category_product_tree_job(spark, tables_dir):
    return reports.category_product_tree(load_model(spark, tables_dir))


def top_products_table_job(spark, tables_dir):
    return reports.top_products_table(load_model(spark, tables_dir))


def product_revenue_vs_orders_job(spark, tables_dir):
    return reports.product_revenue_vs_orders(load_model(spark, tables_dir))


def region_scorecard_job(spark, tables_dir):
    return reports.region_scorecard(load_model(spark, tables_dir), "Software")


def regional_trend_job(spark, tables_dir):
    return reports.regional_trend(load_model(spark, tables_dir))


def region_vs_target_job(spark, tables_dir):
    return reports.region_vs_target(load_model(spark, tables_dir), "2024-11")


def kpi_comparison_job(spark, tables_dir):
    return reports.kpi_comparison(load_model(spark, tables_dir), MONTH)


def regional_breakdown_job(spark, tables_dir):
    return reports.regional_breakdown(load_model(spark, tables_dir), YEAR)


def revenue_forecast_job(spark, tables_dir):
    return outlook.revenue_forecast(load_model(spark, tables_dir), "2024-07", ahead=6)


def growth_drivers_job(spark, tables_dir):
    return outlook.growth_drivers(load_model(spark, tables_dir), "2023-02", LAST)


def last_price_charged_job(spark, tables_dir):
    return outlook.last_price_charged(load_model(spark, tables_dir))


def late_revenue_estimate_job(spark, tables_dir):
    return outlook.late_revenue_estimate(load_model(spark, tables_dir), dt.datetime(2025, 1, 1), FIRST, LAST)


def seller_ramp_up_job(spark, tables_dir):
    return outlook.seller_ramp_up(load_model(spark, tables_dir), FIRST, LAST)


def seller_streaks_job(spark, tables_dir):
    return activity.seller_streaks(load_model(spark, tables_dir), FIRST, LAST)


def active_by_period_job(spark, tables_dir):
    m, stored = load_model(spark, tables_dir), work_dir(spark, "activity")
    activity.store_activity(m, stored, FIRST, LAST)
    return activity.active_by_period(m, stored, FIRST, LAST)


def report_with_waiting_orders_job(spark, tables_dir):
    return rolling.report_with_waiting_orders(load_model(spark, tables_dir), work_dir(spark, "month-totals"), FIRST, LAST)


def order_corrections_job(spark, tables_dir):
    return reconcile.order_corrections(load_model(spark, tables_dir))


def data_quality_audit_job(spark, tables_dir):
    return quality.data_quality_audit(load_model(spark, tables_dir))


def repair_sales_fact_job(spark, tables_dir):
    out = work_dir(spark, "repaired-sales")
    return repair.repair_sales_fact(load_model(spark, tables_dir), f"{out}/sales", f"{out}/quarantine")


def register_views_job(spark, tables_dir):
    return views.register_views(load_model(spark, tables_dir), AS_OF)


def monthly_workbook_export_job(spark, tables_dir):
    return export.monthly_workbook_export(load_model(spark, tables_dir), work_dir(spark, "workbook"), MONTH)


def dashboard_refresh_job(spark, tables_dir):
    return export.dashboard_refresh(load_model(spark, tables_dir), work_dir(spark, "dashboard"))


def assign_ids_job(spark, tables_dir):
    from revline.operators.ingest import assign_ids

    m = load_model(spark, tables_dir)
    return assign_ids(m.order_intake, m.sales)
