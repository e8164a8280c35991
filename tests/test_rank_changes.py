"""Ranks as sums of changes: the same rounds with few writes."""

from __future__ import annotations

from glob import glob

import numpy as np
import pytest

from linkgraph.plans.common import crawl_graph
from linkgraph.plans.dump import converge
from linkgraph.settings import DAMPING, checkpoint_root

# A ring with a hub that all its pages link to, so that changes go round for long.
PAGES = 12
LINKS = [(i, (i + 1) % PAGES) for i in range(PAGES)] + [(i, 0) for i in range(PAGES)] + [(3, 3), (3, 5), (3, 5)]


def tables_written(spark) -> int:
    root = checkpoint_root(spark)
    return len(glob(f"{root}/linkgraph-jobs/*") + glob(f"{root}/*/rdd-*"))


def shares():
    share = np.zeros((PAGES, PAGES))
    for src, dst in LINKS:
        share[dst, src] += 1
    return DAMPING * share / share.sum(axis=0)


@pytest.mark.parametrize("tolerance, max_rounds", [(1e-6, 200), (1e-5, 200), (0.0, 9), (0.0, 1), (100.0, 200)])
def test_converged_ranks_after_the_same_rounds(spark, tolerance, max_rounds):
    titles = spark.createDataFrame([(i, str(i)) for i in range(PAGES)], "page_id long, title string")
    links = spark.createDataFrame([(n, str(a), str(b)) for n, (a, b) in enumerate(LINKS)], "link_id long, src string, dst string")
    ranks, rounds = np.ones(PAGES), 0
    while rounds < max_rounds:
        before, ranks, rounds = ranks, shares() @ ranks + 1 - DAMPING, rounds + 1
        if abs(ranks - before).max() < tolerance:
            break
    written = tables_written(spark)
    found = {int(r["page"]): r for r in converge(crawl_graph(titles, links), tolerance, max_rounds).collect()}
    assert {r["rounds"] for r in found.values()} == {rounds}
    for page, rank in enumerate(ranks):
        assert (found[page]["rank"], found[page]["score"]) == pytest.approx((rank, rank / PAGES), rel=1e-12)
    assert tables_written(spark) - written < 20
