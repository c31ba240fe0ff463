"""A brute-force model of the mining definitions, for small baskets only."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations


def baskets_from_pairs(pairs):
    out = {}
    for b, i in pairs:
        out.setdefault(b, set()).add(i)
    return {b: tuple(sorted(items)) for b, items in out.items()}


def supports(baskets, k):
    c = Counter()
    for items in baskets:
        for sub in combinations(sorted(items), k):
            c[sub] += 1
    return c


def gate_passes(itemset, prev_frequent, gate):
    k = len(itemset)
    if k == 1 or gate == "none":
        return True
    if gate == "items":
        live = {x for f in prev_frequent for x in f}
        return all(x in live for x in itemset)
    hits = sum(1 for sub in combinations(itemset, k - 1) if sub in prev_frequent)
    if gate == "two_subsets":
        return hits >= 2
    return hits >= k - 1


def candidates(baskets, s, chunks=2, gate="none", max_size=None):
    """{itemset: support} of every C_k, and the set of frequent itemsets."""
    t = math.ceil(s / chunks)
    out, frequent = {}, set()
    prev_f = set()
    k = 0
    while max_size is None or k < max_size:
        k += 1
        level = {
            x: n for x, n in supports(baskets, k).items() if n >= t and gate_passes(x, prev_f, gate)
        }
        if not level:
            break
        out.update(level)
        prev_f = {x for x, n in level.items() if n >= s}
        frequent |= prev_f
    return out, frequent
