"""Rank rounds against exact arithmetic and a plain-Python ranking."""

from __future__ import annotations

import random

import pytest
from conftest import lines_df
from graphs import SMALL_LINES, brute_force_ranks

from linkgraph.operators.rank import iterate_ranks, pagerank_step
from linkgraph.plans.common import dump_graph

EXPECTED_ROUND_1 = {
    "a": 1.283333341281, "b": 0.574999988079, "c": 1.566666682561,
    "d": 0.149999976158, "e": 0.574999988079, "f": 0.149999976158,
}
EXPECTED_ROUND_8 = {
    "a": 1.109707469071, "b": 0.621603324139, "c": 1.693689218711,
    "d": 0.149999976158, "e": 0.213749967813, "f": 0.149999976158,
}


def run(spark, lines, rounds, **kw):
    g = dump_graph(lines_df(spark, lines))
    return {k: {r.page: r.rank for r in df.collect()} for k, df in iterate_ranks(g.rank_graph(), rounds=rounds, **kw)}


def test_small_graph_rounds_1_and_8(spark):
    ranks = run(spark, SMALL_LINES, 8)
    for page, value in EXPECTED_ROUND_1.items():
        assert ranks[1][page] == pytest.approx(value, abs=1e-12)
    for page, value in EXPECTED_ROUND_8.items():
        assert ranks[8][page] == pytest.approx(value, abs=1e-12)
    assert sum(ranks[1].values()) == pytest.approx(4.299999952316, abs=1e-11)
    assert sum(ranks[8].values()) == pytest.approx(3.938749932051, abs=1e-11)


def test_total_rank_follows_leak_identity(spark):
    ranks = run(spark, SMALL_LINES, 3)
    dangling = {"d", "e"}
    d = 0.8500000238418579
    for k in range(3):
        nxt = (1 - d) * 6 + d * sum(v for p, v in ranks[k].items() if p not in dangling)
        assert sum(ranks[k + 1].values()) == pytest.approx(nxt, rel=1e-12)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(25)] + ["P1", "p x"]
    lines = []
    for _ in range(40):
        page = rng.choice(names)
        links = [rng.choice(names + ["red1", "red2"]) for _ in range(rng.randint(0, 6))]
        sep = rng.choice(["\t", " ", "\t\t", "\f"])
        lines.append(sep.join([page] + links) + rng.choice(["", "\t", "\r"]))
    lines += ["", " \t"]
    expected, n = brute_force_ranks(lines, 8)
    got = run(spark, lines, 8)[8]
    assert set(got) == set(expected)
    for page, value in expected.items():
        assert got[page] == pytest.approx(value, rel=1e-12)


def test_three_then_five_rounds_equal_eight(spark):
    g = dump_graph(lines_df(spark, SMALL_LINES))
    rg = g.rank_graph()
    three = dict(iterate_ranks(rg, rounds=3))[3]
    resumed = dict(iterate_ranks(rg, ranks=three, rounds=5))[5]
    got = {r.page: r.rank for r in resumed.collect()}
    for page, value in EXPECTED_ROUND_8.items():
        assert got[page] == pytest.approx(value, abs=1e-12)


def test_step_on_uncleaned_state_creates_linked_pages(spark):
    state = spark.createDataFrame([("a", 2.0, ["z"])], "page string, rank double, links array<string>")
    got = {r.page: (r.rank, list(r.links)) for r in pagerank_step(state, damping=0.5).collect()}
    assert got == {"a": (0.5, ["z"]), "z": (1.5, [])}


def test_step_sends_from_each_saved_line(spark):
    state = spark.createDataFrame(
        [("a", 2.0, ["b"]), ("a", 1.0, ["b", "c"])], "page string, rank double, links array<string>"
    )
    got = {r.page: r.rank for r in pagerank_step(state, damping=0.5).collect()}
    assert got == {"a": 0.5, "b": 0.5 * 2.5 + 0.5, "c": 0.5 * 0.5 + 0.5}


def test_convergence_stops_at_the_first_quiet_round(spark):
    from linkgraph.plans.dump import converge

    lines = SMALL_LINES + ["g a b", "h g"]
    got = {r.page: (r.rank, r.rounds) for r in converge(dump_graph(lines_df(spark, lines)), tolerance=1e-6).collect()}
    k, prev = 0, None
    while True:
        k += 1
        cur, _ = brute_force_ranks(lines, k)
        if prev is not None and max(abs(cur[p] - prev[p]) for p in cur) < 1e-6:
            break
        prev = cur
    assert {r for _, r in got.values()} == {k}
    for page, value in cur.items():
        assert got[page][0] == pytest.approx(value, rel=1e-12)
