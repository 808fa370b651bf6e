"""Small hand-built tables for tests.  All names, emails and figures are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from revline.schemas import PRODUCTS, SALES_ORDERS, SALESPERSONS
from revline.sources.tables import model_of

TS = dt.datetime(2024, 1, 1)


def people_rows(spark, rows):
    """rows: (id, name, region[, email])"""
    full = [(r[0], r[1], r[3] if len(r) > 3 else f"p{r[0]}@example.test", r[2], dt.date(2020, 1, 1), True, TS)
            for r in rows]
    return spark.createDataFrame(full, SALESPERSONS)


def product_rows(spark, rows):
    """rows: (id, product_name, category)"""
    return spark.createDataFrame([(r[0], r[1], r[2], D("10.00"), True, TS) for r in rows], PRODUCTS)


def sales_rows(spark, rows):
    """rows: (id, salesperson_id, product_id, quantity, unit_price, discount_pct, order_date, region, status[, created_at])"""
    full = []
    for r in rows:
        created = r[9] if len(r) > 9 else TS
        full.append((r[0], f"ORD-{r[0]:04d}", r[1], r[2], r[3], None if r[4] is None else D(r[4]),
                     None if r[5] is None else D(r[5]), r[6], r[7], r[8], created))
    return spark.createDataFrame(full, SALES_ORDERS)


def model(spark, sales, people=None, products=None):
    people = people or [(1, "Ann Example", "North"), (2, "Bo Example", "South"), (3, "Cy Example", "East")]
    products = products or [(1, "Widget", "Software"), (2, "Gadget", "Hardware")]
    return model_of(spark, sales=sales_rows(spark, sales), salespersons=people_rows(spark, people),
                    products=product_rows(spark, products))
