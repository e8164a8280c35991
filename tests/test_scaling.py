"""What moves between tasks, and how much one task gets, as tables grow."""

from __future__ import annotations

import pytest

from linkgraph import settings
from linkgraph.operators.crawl import from_declared, link_occurrences
from linkgraph.operators.graph import in_degree
from linkgraph.operators.numbered import kept_by
from linkgraph.operators.rank import init_ranks, prepare_rank_graph, rank_round
from linkgraph.plans import crawl


@pytest.fixture()
def tables(spark):
    """Links and pages, planned as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = spark.range(3000).selectExpr("id link_id", "'p' || id % 50 src", "'p' || id % 70 dst")
    yield links.union(links.where("link_id < 100")), spark.range(60).selectExpr("'p' || id page")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanged(df):
    """The columns of every exchange of a plan, as ``name: type``."""

    def walk(node):
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        if node.nodeName() == "Exchange":
            output = node.output()
            yield {output.apply(i).name(): output.apply(i).dataType().simpleString() for i in range(output.size())}
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_in_degrees_move_links_once(tables):
    links, pages = tables
    degrees = in_degree(from_declared(link_occurrences(links), pages), pages)
    assert sum("src" in columns and "dst" in columns for columns in exchanged(degrees)) == 1
    assert degrees.where("in_degree > 0").count() == 60


def test_more_links_take_more_tasks(tables, monkeypatch):
    monkeypatch.setattr(settings, "ROWS_PER_TASK", 100)
    found = link_occurrences(tables[0])
    assert found.rdd.getNumPartitions() == 31
    assert found.count() == 3000


def test_a_task_gets_a_quarter_of_a_million_rows_at_most(spark):
    rows = 250_000 * (settings.shuffle_partitions(spark) + 4)
    assert settings.partitions_for(spark.range(rows)) == settings.shuffle_partitions(spark) + 4


def test_rank_rounds_move_numbers_only(tables):
    links, pages = tables
    with prepare_rank_graph(links, pages) as graph:
        moved = exchanged(rank_round(graph, rank_round(graph, init_ranks(graph.vertices))))
        assert moved and all("string" not in columns.values() for columns in moved)


def test_kept_links_stay_where_they_are(spark, tables):
    links = kept_by(spark.range(100).selectExpr("id % 7 src", "id dst", "1L times"), "src")
    moved = exchanged(links.join(spark.range(7).selectExpr("id src", "1.0D value"), on="src"))
    links.unpersist()
    assert moved and all("times" not in columns for columns in moved)


def test_exported_lines_are_those_written(spark, data_dir, out_dir):
    lines = crawl.export_lines(spark, f"{data_dir}/sf0.001", out_dir)
    assert lines.inputFiles() and exchanged(lines) == []
