"""Calendar helpers: month keys, half-open date ranges and dense calendars.

Reports group by the first day of the month (a date) and format it as
'yyyy-MM' only at the end.  Period filters are written as half-open date
ranges so that they push down to the Parquet scan.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c="order_date") -> Column:
    return F.trunc(_col(c), "month")


def month_key(c) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label(c) -> Column:
    """'MMM yyyy' with English month abbreviations, e.g. 'Dec 2024'."""
    return F.date_format(_col(c), "MMM yyyy")


def parse_month(month: str) -> dt.date:
    """'yyyy-MM' to the first day of that month."""
    y, m = month.split("-")
    return dt.date(int(y), int(m), 1)


def add_months(d: dt.date, k: int) -> dt.date:
    """First day of the month ``k`` months after the month of ``d``."""
    idx = d.year * 12 + (d.month - 1) + k
    return dt.date(idx // 12, idx % 12 + 1, 1)


def month_range(first: str, last: str) -> tuple[dt.date, dt.date]:
    """Half-open date range [first day of ``first``, first day after ``last``)."""
    return parse_month(first), add_months(parse_month(last), 1)


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_range(c, lo: dt.date, hi: dt.date) -> Column:
    """lo <= c < hi, a predicate Parquet can prune on."""
    return (_col(c) >= F.lit(lo)) & (_col(c) < F.lit(hi))


def months_frame(spark: SparkSession, first: str, last: str, name="month") -> DataFrame:
    """One row per month from ``first`` to ``last`` ('yyyy-MM'), as first-of-month dates."""
    lo, hi = month_range(first, last)
    n = (hi.year - lo.year) * 12 + hi.month - lo.month
    return spark.range(n).select(F.add_months(F.lit(lo), F.col("id").cast("int")).alias(name))


def utc(moment: dt.datetime | None = None) -> dt.datetime:
    """``moment`` (default now) as an instant; without a time zone it is read as UTC, not as local time."""
    moment = moment or dt.datetime.now(dt.timezone.utc)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
