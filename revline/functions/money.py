"""Exact decimal revenue and exact rounding of ratios.

Revenue is computed per row, in decimal arithmetic, and rounded half away from
zero to the cent before anything is summed.  Averages, percentages and shares
are rounded from the exact quotient with integer arithmetic, so that a value
whose exact quotient lies just below a half is never rounded up by an
intermediate rounding step.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from revline.schemas import GROWTH, REVENUE, TOTAL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: int, precision: int = 20) -> Column:
    return F.lit(value).cast(f"decimal({precision},0)")


def revenue_of(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """quantity x unit_price x (100 - discount_pct) / 100, rounded half away from zero to 2 places.

    NULL when any input is NULL.  The division by 100 is written as an exact
    multiplication by 0.01, so every intermediate value is an exact decimal.
    """
    q = _col(quantity).cast("decimal(10,0)")
    keep = _dec(100, 3) - _col(discount_pct)
    exact = q * _col(unit_price) * keep * F.lit(Decimal("0.01"))
    return F.round(exact, 2).cast(REVENUE)


def with_revenue(df, name="revenue"):
    """Adds the derived revenue column to a sales-shaped DataFrame."""
    return df.withColumn(name, revenue_of())


def _units(c, scale: int) -> Column:
    """Exact integer number of 10**-scale units in ``c`` (``c`` has at most ``scale`` places)."""
    return (_col(c) * _dec(10**scale, 3)).cast("decimal(38,0)")


def round_ratio(num, den, places: int = 2, times: int = 1, scale: int = 2, dtype: str | None = None) -> Column:
    """round(times x num / den, places), half away from zero, computed exactly.

    ``num`` and ``den`` are decimals or integers with at most ``scale`` places.
    NULL when either is NULL or ``den`` is 0.  The quotient is formed as
    (2|N| + |D|) div 2|D| on exact integers, then given its sign.
    """
    n = _units(num, scale)
    d = _units(den, scale)
    a = (F.abs(n) * _dec(times * 10**places)).cast("decimal(38,0)")
    two = _dec(2, 1)
    top = (two * a + F.abs(d)).cast("decimal(38,0)")
    bottom = (two * F.abs(d)).cast("decimal(38,0)")
    quotient = F.call_function("div", top, bottom)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = signed.cast("decimal(38,0)") / _dec(10**places)
    return F.when(d != 0, value).cast(dtype or f"decimal(18,{places})")


def average(values, places: int = 2, dtype: str | None = None) -> Column:
    """Average of the non-null values, rounded exactly to ``places`` (an aggregate)."""
    return round_ratio(F.sum(values), F.count(values), places=places, dtype=dtype or f"decimal(16,{places})")


def growth_pct(cur, prev, dtype=GROWTH) -> Column:
    """round(100 x (cur - prev) / prev, 2); NULL when either is NULL or prev is 0."""
    return round_ratio(_col(cur) - _col(prev), prev, places=2, times=100, dtype=dtype.simpleString())


def share_pct(part, whole, dtype=GROWTH) -> Column:
    """round(100 x part / whole, 2); NULL when either is NULL or whole is 0."""
    return round_ratio(part, whole, places=2, times=100, dtype=dtype.simpleString())


def fraction(num, den) -> Column:
    """Unrounded num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(_col(den) != 0, _col(num) / _col(den)).cast("double")


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(TOTAL)).cast(TOTAL)


def sum_or_zero(c) -> Column:
    """Aggregate sum that counts NULL as 0 and gives 0.00 when there are no rows."""
    return zero_if_null(F.sum(_col(c)))


def total(c) -> Column:
    """Aggregate sum as a (22,2) total; NULL when every value is NULL."""
    return F.sum(_col(c)).cast(TOTAL)


def cents(c) -> Column:
    """Money as an exact long count of cents."""
    return (_col(c) * _dec(100, 3)).cast("long")


def from_cents(c, dtype=TOTAL) -> Column:
    """A long count of cents back to money."""
    return (_col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(dtype)


__all__ = [
    "revenue_of", "with_revenue", "round_ratio", "average", "growth_pct",
    "share_pct", "fraction", "zero_if_null", "sum_or_zero", "total", "cents", "from_cents",
]
