"""Declared schemas of the stored tables.

Ids and counts are 64-bit; money keeps the declared decimal precision; audit
timestamps are UTC instants.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
REVENUE = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
GROWTH = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDERS = _struct(
    ("id", LongType()),
    ("order_id", StringType()),
    ("salesperson_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", PERCENT),
    ("order_date", DateType()),
    ("region", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)

ORDER_INTAKE = _struct(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("order_id", StringType()),
    ("salesperson_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", PERCENT),
    ("order_date", DateType()),
    ("region", StringType()),
    ("status", StringType()),
    ("received_at", TimestampType()),
)

SALESPERSONS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("hire_date", DateType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)

PRODUCTS = _struct(
    ("id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)

REPORT_CACHE = _struct(
    ("id", LongType()),
    ("report_month", StringType()),
    ("total_revenue", TOTAL),
    ("total_orders", LongType()),
    ("avg_order_value", DecimalType(10, 2)),
    ("top_salesperson", StringType()),
    ("top_product", StringType()),
    ("mom_growth_pct", GROWTH),
    ("generated_at", TimestampType()),
)

TABLES = {
    "sales_orders": SALES_ORDERS,
    "order_intake": ORDER_INTAKE,
    "salespersons": SALESPERSONS,
    "products": PRODUCTS,
    "report_cache": REPORT_CACHE,
}
