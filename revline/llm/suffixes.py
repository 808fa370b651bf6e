"""Suffix arrays of token sequences, shared by the operators that search text within a task."""

import numpy as np


def suffix_order(tokens: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of ``tokens`` in order; with ``depth``, by that many tokens at least.

    Every round doubles how many tokens count, and only suffixes that still tie are sorted again.
    """
    n = len(tokens)
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    places, suffixes, key, counted = np.arange(n), np.arange(n), tokens, 1
    while len(places):
        by = np.argsort(key)
        suffixes, key = suffixes[by], key[by]
        order[places] = suffixes
        first = np.append(True, key[1:] != key[:-1])
        rank[suffixes] = places[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        if counted >= (depth or n):
            break
        tied = ~(first & np.append(first[1:], True))
        places, suffixes = places[tied], suffixes[tied]
        after = suffixes + counted
        key = rank[suffixes] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        counted *= 2
    return order
