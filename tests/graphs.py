"""Small hand-built graphs and a plain-Python ranking used as the brute-force check."""

from __future__ import annotations

import re
from fractions import Fraction

# Float 0.85 widened to double, as a fraction for exact arithmetic.
DAMPING = 0.8500000238418579

# A graph with red links (x, y), a repeated link, a self-link, a page with only
# red links (d), a page with no links (e) and a page declared on two lines (f).
SMALL_LINES = ["a b c x", "b c c a", "c c a", "d x y", "e", "f a", "f e"]


def parse(lines):
    rows = []
    for line in lines:
        toks = [t for t in re.split(r"[ \t\n\r\f]+", line) if t]
        if toks:
            rows.append((toks[0], toks[1:]))
    return rows


def brute_force_ranks(lines, rounds, damping=DAMPING, exact=False):
    """Ranks after ``rounds`` rounds, computed by following the definition literally."""
    rows = parse(lines)
    pages = {p for p, _ in rows}
    links = {p: [] for p in pages}
    for p, ls in rows:
        links[p].extend(t for t in ls if t in pages)
    d = Fraction(damping) if exact else damping
    one = Fraction(1) if exact else 1.0
    rank = {p: one for p in pages}
    for _ in range(rounds):
        inc = {p: 0 * one for p in pages}
        for p in pages:
            for t in links[p]:
                inc[t] += rank[p] / len(links[p])
        rank = {p: d * inc[p] + (one - d) for p in pages}
    return rank, len(rows)
