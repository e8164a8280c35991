"""Malformed saved states, hub targets, bounded backlink pieces and late links."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkgraph.operators.crawl import late_pages
from linkgraph.operators.graph import backlink_pieces, drop_red_links, in_degree
from linkgraph.plans import state
from linkgraph.plans.common import crawl_graph
from linkgraph.settings import written_table
from linkgraph.sources.text import read_adjacency


@pytest.mark.parametrize("line", ["a", "a\tnope", "a\tNaN"])
def test_malformed_state_line_fails_before_any_write(spark, tmp_path, line):
    lines = [(0, "f", "b\t1.0\ta\t"), (1, "f", line)]
    spark.createDataFrame(lines, "line_id long, file string, value string").write.parquet(f"{tmp_path}/rank_lines.parquet")
    with pytest.raises(Exception, match="rank state line"):
        state.step_state(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="rank state line"):
        state.resume_state(spark, str(tmp_path), output_path=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_hub_target_is_split_in_the_red_link_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        # A part is split between the tasks that wrote it; merged into one, so few rows can't be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        name = F.concat(F.lit("page number "), F.col("id").cast("string"))
        pages = written_table(spark.range(3000).select(name.alias("page")).distinct(), "pages")
        hub = F.when(F.col("id") % 2 == 0, F.lit("page number 7")).otherwise(name)
        edges = spark.range(0, 40000, 1, 8).select(name.alias("src"), hub.alias("dst"))
        kept = drop_red_links(edges, pages).repartition(8, "src")
        assert kept.count() == 20000 + 1500
        kept.collect()
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
        numbered = edges.withColumn("link_id", F.monotonically_increasing_id())
        graph = crawl_graph(spark.range(40000).select(name.alias("title")), numbered)
        joined = graph.between_pages
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        # What follows reads the written links, so it can't take over the join's partitions.
        assert "Join" not in graph.kept._jdf.queryExecution().optimizedPlan().toString()
        assert graph.kept.count() == 40000
        degrees = in_degree(edges, pages)
        # The pages come in after both counts.
        text = degrees._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("Join") == 1 and text.index("Join") < text.index("Aggregate")
        assert degrees.where("page = 'page number 7'").first().in_degree == 20001
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_backlinks_in_pieces(spark):
    edges = spark.createDataFrame([(s, "hub") for s in "edcbaab"] + [("hub", "a")], "src string, dst string")
    pages = spark.createDataFrame([("hub",), ("a",), ("b",)], "page string")
    got = {(r.page, r.piece): r.sources for r in backlink_pieces(edges, pages, 3).collect()}
    assert got == {
        ("hub", 0): ["a", "a", "b"], ("hub", 1): ["b", "c", "d"], ("hub", 2): ["e"], ("a", 0): ["hub"], ("b", 0): [],
    }


def test_late_pages(spark):
    def at(minutes):
        return dt.datetime(2026, 2, 1) + dt.timedelta(minutes=minutes)

    # (id, page, seen, arrived): p is 50 minutes behind, then 170; q and the pair that came together are on time.
    rows = [(1, "q", 60, 61), (2, "p", 10, 62), (3, "q", 200, 201), (4, "p", 30, 300), (5, "r", 201, 301), (6, "r", 250, 301)]
    links = spark.createDataFrame([(i, p, at(s)) for i, p, s, _ in rows + rows[:2]], "link_id long, src string, seen_at timestamp")
    arrivals = spark.createDataFrame([(i, at(a)) for i, _, _, a in rows] + [(9, at(0))], "link_id long, arrived_at timestamp")
    assert [tuple(r) for r in late_pages(links, arrivals).collect()] == [("p", 170 * 60_000_000)]


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"a\rb c\r\nd\n")
    assert sorted((r.page, r.links) for r in read_adjacency(spark, str(tmp_path)).collect()) == [("a", ["b", "c"]), ("d", [])]
