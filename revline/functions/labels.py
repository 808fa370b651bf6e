"""Canonical labels for the free-text region, category and status columns.

A label's canonical form is the value with leading and trailing white space
removed, matched case-insensitively to its list and written as in the list.
Anything else (misspellings, other words, NULL) has no canonical form: NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regions, in the declared list order.
REGIONS = ("North", "South", "East", "West", "Central")
# Product categories, in the declared list order.
CATEGORIES = ("Software", "Hardware", "Services", "Accessories")
# Order statuses, in the declared list order.
STATUSES = ("Completed", "Pending", "Cancelled")

# Characters removed from both ends of a label before matching.
WHITESPACE = " \t\n\r\f\v"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """The value with leading and trailing white space removed."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def canonical(c, values) -> Column:
    """Canonical label of ``c`` among ``values``, or NULL."""
    key = F.lower(stripped(c))
    expr = None
    for v in values:
        expr = (F.when if expr is None else expr.when)(key == v.lower(), F.lit(v))
    return expr


def canonical_region(c="region") -> Column:
    return canonical(c, REGIONS)


def canonical_category(c="category") -> Column:
    return canonical(c, CATEGORIES)


def canonical_status(c="status") -> Column:
    return canonical(c, STATUSES)


def is_completed(c="status") -> Column:
    """True for a status that is 'Completed' once trimmed, ignoring case; NULL-safe false."""
    return F.coalesce(F.lower(stripped(c)) == F.lit("completed"), F.lit(False))
