"""Distances, regions, cores, triangles and related pages against plain counts on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.operators import reach
from linkgraph.operators.numbered import numbered_graph


def random_links(seed: int) -> tuple[list[str], list[tuple]]:
    """Pages and links with a hub, a listing page, a chain, a ring, self-links, copies and undeclared ends."""
    draw = random.Random(seed)
    pages = [f"{'Portal:' if i % 17 == 3 else ''}{draw.choice('aÄzé')}{i}" for i in range(60)]
    links = [(draw.choice(pages[:45]), draw.choice(pages[:45])) for _ in range(90)]
    links += [(p, pages[0]) for p in pages[:30]] + [(pages[1], p) for p in pages[10:40]]
    links += list(zip(pages[44:52], pages[45:53])) + list(zip(pages[53:57], [*pages[54:57], pages[53]]))
    return pages, links + links[:20] + [(pages[2], pages[2]), (pages[3], None), (pages[4], "nowhere"), ("nowhere", pages[5])]


class Plain:
    """The same graph as sets in memory."""

    def __init__(self, pages, links):
        self.pages = set(pages)
        self.links = [(a, b) for a, b in links if a in self.pages and b in self.pages]
        self.out, self.into, self.near = defaultdict(set), defaultdict(set), defaultdict(set)
        for a, b in self.links:
            self.out[a].add(b)
            self.into[b].add(a)
            if a != b:
                self.near[a].add(b)
                self.near[b].add(a)

    def steps(self, starts, links=None):
        links = self.out if links is None else links
        found, frontier, step = dict.fromkeys(starts, 0), list(starts), 0
        while frontier:
            step += 1
            frontier = [b for b in {b for a in frontier for b in links[a]} if b not in found]
            found |= dict.fromkeys(frontier, step)
        return found


@pytest.fixture(scope="module", params=[1, 2, 3])
def graphs(spark, request):
    pages, links = random_links(request.param)
    table = spark.createDataFrame(links, "src string, dst string").repartition(3)
    return numbered_graph(table, spark.createDataFrame([(p,) for p in pages], "page string")), Plain(pages, links)


def rows(graph, found, *columns):
    return {row["page"]: tuple(row[c] for c in columns) for row in graph.titled(found).collect()}


def test_clicks(graphs):
    graph, plain = graphs
    steps = plain.steps([p for p in plain.pages if p.startswith("Portal:")])
    found = rows(graph, reach.clicks_from(graph, F.col("page").startswith("Portal:")), "value")
    assert found == {p: (steps.get(p),) for p in plain.pages}
    assert set(rows(graph, reach.clicks_from(graph, F.lit(False)), "value").values()) == {(None,)}


def test_bow_tie(graphs):
    graph, plain = graphs
    reached = {p: set(plain.steps([p])) for p in plain.pages}
    component = {p: frozenset(q for q in reached[p] if p in reached[q]) for p in plain.pages}
    core = min(set(component.values()), key=lambda c: (-len(c), min(c)))
    some = next(iter(core))
    near = set(plain.steps([some], plain.near))

    def region(p):
        if p in core:
            return "core"
        return "in" if some in reached[p] else "out" if p in reached[some] else "tendril" if p in near else "island"

    found = graph.titled(reach.bow_tie(graph))
    found = rows_by_name(graph.titled(found, "component", "name"))
    assert found == {p: (min(component[p]), len(component[p]), region(p)) for p in plain.pages}
    assert len({region for _, _, region in found.values()}) > 2


def rows_by_name(found):
    return {row["page"]: (row["name"], row["component_pages"], row["region"]) for row in found.collect()}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(reach, "written_table", lambda df, name, write=reach.written_table: written.append(name) or write(df, name))
    pages = spark.range(300).select(F.format_string("%03d", "id").alias("page"), "id")
    links = pages.select("page", F.format_string("%03d", F.col("id") + 1).alias("next"))
    graph = numbered_graph(links.toDF("src", "dst"), pages)
    found = rows(graph, reach.clicks_from(graph, F.col("page") == "000"), "value")
    assert found == {f"{i:03}": (i,) for i in range(300)}
    assert written.count("least-values") < 15
