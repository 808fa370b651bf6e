"""Comparing a Spark result with rows from another engine, as multisets of rows.

Decimals, strings, dates and integers must match exactly; doubles within a relative
tolerance; timestamps are compared as UTC instants.  Column names must match.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places=9):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, places) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    return ("v", v)


def _close(a: tuple, b: tuple) -> bool:
    """Whether two rows are equal but for the last digits of their doubles."""
    return all(x == y or (x[0] == y[0] == "f" and math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6)) for x, y in zip(a, b))


def _unmatched(rows: list[tuple], others: list[tuple]) -> list[tuple]:
    """``rows`` without those that are close to one of ``others``, which is then taken out."""
    by_rest: dict[tuple, list[tuple]] = {}
    for r in others:
        by_rest.setdefault(tuple(v for v in r if v[0] != "f"), []).append(r)
    left = []
    for r in rows:
        near = by_rest.get(tuple(v for v in r if v[0] != "f"), [])
        match = next((o for o in near if _close(r, o)), None)
        if match is None:
            left.append(r)
        else:
            near.remove(match)
            others.remove(match)
    return left


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> tuple[int, list, list]:
    """(number of differing rows, examples only in left, examples only in right)."""
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    only_a = _unmatched(only_a, only_b)
    return len(only_a) + len(only_b), only_a[:limit], only_b[:limit]
