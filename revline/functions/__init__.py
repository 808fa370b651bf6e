"""Column helpers shared by every report."""

from revline.functions.labels import (
    CATEGORIES,
    REGIONS,
    STATUSES,
    canonical,
    canonical_category,
    canonical_region,
    canonical_status,
    is_completed,
    stripped,
)
from revline.functions.money import (
    average,
    fraction,
    growth_pct,
    revenue_of,
    round_ratio,
    share_pct,
    sum_or_zero,
    total,
    with_revenue,
)

__all__ = [
    "CATEGORIES", "REGIONS", "STATUSES", "canonical", "canonical_category", "canonical_region",
    "canonical_status", "is_completed", "stripped", "average", "fraction", "growth_pct", "revenue_of",
    "round_ratio", "share_pct", "sum_or_zero", "total", "with_revenue",
]
