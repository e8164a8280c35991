"""Physical-plan properties of the rank loop."""

from __future__ import annotations

from conftest import lines_df
from graphs import SMALL_LINES

from linkgraph.operators.rank import init_ranks, rank_round
from linkgraph.plans.common import dump_graph


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_has_no_python_udf_and_keeps_edges_in_place(spark):
    rg = dump_graph(lines_df(spark, SMALL_LINES * 20)).rank_graph()
    ranks = init_ranks(rg.vertices)
    plan = plan_text(rank_round(rg, rank_round(rg, ranks)))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The only shuffles of a round carry ranks or partial sums; cached edges are scanned in place.
    top = plan.split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in top


def test_parquet_scan_prunes_columns(spark, data_dir):
    from linkgraph.plans import dump

    plan = plan_text(dump.parsed_lines(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def _walk(node, path, found):
    name = node.nodeName()
    here = path + [name]
    if name == "InMemoryTableScan" and "deg" in [a.name() for a in _seq(node.output())]:
        found.append(here)
    for child in _seq(node.children()):
        _walk(child, here, found)


def _seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def test_edges_are_never_shuffled_by_a_round(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rg = dump_graph(lines_df(spark, SMALL_LINES * 20)).rank_graph()
        two = rank_round(rg, rank_round(rg, init_ranks(rg.vertices)))
        plan = two._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plan = plan.initialPlan()
        paths = []
        _walk(plan, [], paths)
        assert len(paths) == 2  # one scan of the cached edges per round
        for path in paths:
            nearest = max(i for i, name in enumerate(path) if name == "Exchange")
            between = path[nearest + 1 :]
            # Only partial sums of shares cross a shuffle; the edges are neither moved nor re-sorted.
            assert between[0] == "HashAggregate"
            assert "Exchange" not in between and "Sort" not in between
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        rg.unpersist()
