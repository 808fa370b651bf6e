"""Display strings for dashboard and workbook cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c, places: int) -> Column:
    """A non-negative decimal written with exactly ``places`` decimals and no grouping.

    The value must already be rounded to ``places``; casting to a decimal of that
    scale and then to a string writes it in plain notation.
    """
    return _col(c).cast(f"decimal(38,{places})").cast("string")


def signed_percent_label(g, places: int = 2, na: str = "N/A") -> Column:
    """'+12.34%', '-12.34%', '0.00%' from a growth fraction ``g``; ``na`` when it is NULL."""
    v = fixed(F.round(F.abs(_col(g) * F.lit(100)).cast("decimal(38,10)"), places), places)
    return (F.when(_col(g).isNull(), F.lit(na))
            .when(_col(g) > 0, F.concat(F.lit("+"), v, F.lit("%")))
            .when(_col(g) < 0, F.concat(F.lit("-"), v, F.lit("%")))
            .otherwise(F.concat(v, F.lit("%"))))


def grouped_integer(c) -> Column:
    """An integer with comma thousands separators, e.g. '1,234,567' or '-1,234'."""
    x = _col(c).cast("decimal(38,0)")
    return F.when(x < 0, F.concat(F.lit("-"), F.format_number(F.abs(x), 0))).otherwise(F.format_number(x, 0))


def dollars(c) -> Column:
    """Money rounded half away from zero to whole dollars: '$1,234' or '-$1,234'."""
    whole = F.round(_col(c), 0).cast("decimal(38,0)")
    body = F.format_number(F.abs(whole), 0)
    return F.when(whole < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))
