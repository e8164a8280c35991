"""Tokenising, cleaning, backlinks and N on hand-built lines."""

from __future__ import annotations

from conftest import lines_df
from graphs import SMALL_LINES

from linkgraph.operators.graph import (
    backlinks,
    clean_graph,
    declared_pages,
    drop_red_links,
    explode_links,
    parse_adjacency,
)
from linkgraph.plans.common import dump_graph


def parsed(spark, lines):
    return {r.line_id: (r.page, list(r.links)) for r in parse_adjacency(lines_df(spark, lines)).collect()}


def test_tokens_split_on_space_tab_cr_lf_ff_only(spark):
    got = parsed(spark, ["a\tb  c\t", "  a\t\tb\fc", "a\t", "", " \t", "a\x0bb\xa0c d", "Go\tGO", "!@#$\ta", "x\r"])
    assert got == {
        0: ("a", ["b", "c"]),
        1: ("a", ["b", "c"]),
        2: ("a", []),
        5: ("a\x0bb\xa0c", ["d"]),
        6: ("Go", ["GO"]),
        7: ("!@#$", ["a"]),
        8: ("x", []),
    }


def test_quotes_commas_and_accents_are_title_text(spark):
    got = parsed(spark, ['Say_"hi"\tParis,_Texas\tÆon'])
    assert got == {0: ('Say_"hi"', ["Paris,_Texas", "Æon"])}


def test_clean_graph_drops_red_links_and_merges_lines(spark):
    clean = {r.page: list(r.links) for r in clean_graph(parse_adjacency(lines_df(spark, SMALL_LINES))).collect()}
    assert clean == {
        "a": ["b", "c"],
        "b": ["a", "c", "c"],
        "c": ["a", "c"],
        "d": [],
        "e": [],
        "f": ["a", "e"],
    }


def test_cleaning_is_idempotent(spark):
    once = clean_graph(parse_adjacency(lines_df(spark, SMALL_LINES)))
    twice = clean_graph(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_n_counts_lines_not_pages(spark):
    g = dump_graph(lines_df(spark, SMALL_LINES + ["", "  \t "]))
    assert g.count.first().num_nodes == 7
    assert g.pages.count() == 6
    assert g.kept.count() == 9


def test_repeated_delivery_of_a_line_counts_once(spark):
    df = spark.createDataFrame([(0, "a b"), (0, "a b"), (1, "b a")], "line_id long, value string")
    g = dump_graph(df)
    assert g.count.first().num_nodes == 2
    assert g.kept.count() == 2


def test_backlinks_list_every_occurrence(spark):
    adj = parse_adjacency(lines_df(spark, SMALL_LINES))
    pages = declared_pages(adj)
    kept = drop_red_links(explode_links(adj), pages)
    got = {r.page: list(r.sources) for r in backlinks(kept, pages).collect()}
    assert got == {"a": ["b", "c", "f"], "b": ["a"], "c": ["a", "b", "b", "c"], "d": [], "e": ["f"], "f": []}
