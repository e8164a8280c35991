"""Properties over generated graphs: idempotent cleaning, order independence, split runs."""

from __future__ import annotations

import pytest
from conftest import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkgraph.operators.graph import clean_graph, parse_adjacency
from linkgraph.operators.rank import iterate_ranks, pagerank_state
from linkgraph.plans.common import dump_graph

TITLES = st.sampled_from(["a", "b", "c", "A", "a\xa0b", "!@#$", "Æon", "Ω", "red"])
LINE = st.tuples(TITLES, st.lists(TITLES, max_size=5), st.sampled_from(["\t", " ", "\t\t", "\f"])).map(
    lambda t: t[2].join([t[0], *t[1]])
)
GRAPH = st.lists(LINE, min_size=1, max_size=12)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ranks(spark, lines, rounds):
    g = dump_graph(lines_df(spark, lines))
    return {k: {r.page: r.rank for r in df.collect()} for k, df in iterate_ranks(g.rank_graph(), rounds=rounds)}


@SLOW
@given(GRAPH)
def test_cleaning_twice_changes_nothing(spark, lines):
    once = clean_graph(parse_adjacency(lines_df(spark, lines)))
    assert sorted(map(tuple, clean_graph(once).collect())) == sorted(map(tuple, once.collect()))


@SLOW
@given(GRAPH, st.randoms(use_true_random=False))
def test_row_order_and_partitioning_do_not_matter(spark, lines, rnd):
    shuffled = list(lines)
    rnd.shuffle(shuffled)
    a = _ranks(spark, lines, 3)[3]
    df = lines_df(spark, shuffled).repartition(3)
    b = {r.page: r.rank for r in dict(iterate_ranks(dump_graph(df).rank_graph(), rounds=3))[3].collect()}
    assert a.keys() == b.keys()
    for p in a:
        assert a[p] == pytest.approx(b[p], rel=1e-12)


@SLOW
@given(GRAPH)
def test_two_then_three_rounds_equal_five(spark, lines):
    g = dump_graph(lines_df(spark, lines))
    rg = g.rank_graph()
    two = dict(iterate_ranks(rg, rounds=2))[2]
    state = two.join(clean_graph(g.adjacency), on="page")
    resumed = {r.page: r.rank for r in pagerank_state(state, 3).collect()}
    five = _ranks(spark, lines, 5)[5]
    assert resumed.keys() == five.keys()
    for p in five:
        assert resumed[p] == pytest.approx(five[p], rel=1e-12)
