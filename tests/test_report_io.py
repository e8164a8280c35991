"""Reports, text sinks and sources: formats, order, round trips and refusals."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkgraph.functions.text import _java_text
from linkgraph.operators.report import full_ranking, rank_report
from linkgraph.plans import compare, crawl, dump
from linkgraph.sources.text import read_rank_state, write_numbered_ranking, write_rank_state, write_ranking


def text_of(folder):
    parts = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


@pytest.mark.parametrize(
    "value, text",
    [(0.1499999761581421, "0.1499999761581421"), (7.5e-4, "7.5E-4"), (1.2345678e7, "1.2345678E7"), (1.0, "1.0"),
     (0.002, "0.002"), (1e-3, "0.001"), (9999999.0, "9999999.0"), (1e7, "1.0E7"), (2e23, "2.0E23"), (100.0, "100.0")],
)
def test_java_double_text(value, text):
    assert _java_text(value) == text


def test_report_cut_off_scores_and_ties(spark, out_dir):
    state = spark.createDataFrame(
        [("top", 20.0), ("tie_b", 7.5), ("tie_a", 7.5), ("edge", 5.0), ("under", 4.999999)], "page string, rank double"
    )
    count = spark.createDataFrame([(10000,)], "num_nodes long")
    expected = "top\t0.002\ntie_a\t7.5E-4\ntie_b\t7.5E-4\nedge\t5.0E-4\n"
    write_ranking(rank_report(state, count), out_dir)
    assert text_of(out_dir) == expected
    assert len(glob.glob(os.path.join(out_dir, "part-*"))) == 1
    numbered_dir = out_dir + "-numbered"
    written = write_numbered_ranking(rank_report(state, count), numbered_dir)
    assert text_of(numbered_dir) == expected
    assert [(r.line_no, r.value) for r in written.orderBy("line_no").collect()] == list(
        enumerate(expected.splitlines(), start=1)
    )


def test_one_report_file_is_copied_from_formatted_lines(spark, out_dir):
    ranking = spark.range(2000).selectExpr("'p' || id as page", "id / 7.0D as score").repartition(8)
    lines = write_numbered_ranking(ranking, out_dir)
    assert len(glob.glob(f"{out_dir}/part-*")) == 1
    assert text_of(out_dir).splitlines() == [row.value for row in lines.orderBy("line_no").collect()]
    # Formatting happened once, before the single writer: nothing is left of it in the plan.
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Sort" not in plan


def test_ranking_parts_concatenate_to_total_order(spark, out_dir):
    scores = spark.range(0, 500).select(
        F.format_string("p%03d", "id").alias("page"), ((F.col("id") % 37) / 1000.0).alias("score")
    ).repartition(7)
    write_ranking(scores, out_dir, single_file=False)
    assert len(glob.glob(os.path.join(out_dir, "part-*"))) > 1
    lines = text_of(out_dir).splitlines()
    expected = sorted(((r.score, r.page) for r in scores.collect()), key=lambda t: (-t[0], t[1]))
    assert [ln.split("\t")[0] for ln in lines] == [p for _, p in expected]


def test_full_ranking_positions_are_1_to_n(spark):
    scores = spark.range(0, 300).select(
        F.col("id").cast("string").alias("page"), (F.col("id") % 11).cast("double").alias("score")
    )
    rows = full_ranking(scores.repartition(5)).collect()
    assert sorted(r.position for r in rows) == list(range(1, 301))
    ordered = [r.page for r in sorted(rows, key=lambda r: r.position)]
    expected = sorted(((int(p) % 11, p) for p in map(str, range(300))), key=lambda t: (-t[0], t[1]))
    assert ordered == [p for _, p in expected]


def test_rank_state_round_trip_is_exact(spark, out_dir):
    state = spark.createDataFrame(
        [("a", 0.1499999761581421, ["c", "b"]), ("b", 1.2345678e7, []), ("c", 7.5e-4, ["a", "a"]), ("d", 1 / 3, ["x"])],
        "page string, rank double, links array<string>",
    )
    write_rank_state(state, out_dir)
    assert all(line.endswith("\t") for line in text_of(out_dir).splitlines())
    back = {r.page: (r.rank, list(r.links)) for r in read_rank_state(spark, out_dir).collect()}
    assert back == {"a": (0.1499999761581421, ["b", "c"]), "b": (1.2345678e7, []), "c": (7.5e-4, ["a", "a"]),
                    "d": (1 / 3, ["x"])}


# Deliberately broken state lines, made up for this test.
@pytest.mark.parametrize("line", ["a", "a\tnope", "a\tNaN\tb", "a\tInfinity"])
def test_malformed_state_lines_fail(spark, tmp_path, line):
    folder = tmp_path / "state"
    folder.mkdir()
    (folder / "part-00000").write_text(f"b\t1.0\ta\t\n{line}\n", encoding="utf-8")
    with pytest.raises(PySparkException):
        read_rank_state(spark, str(folder)).collect()


def test_sinks_refuse_existing_paths(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    state = spark.createDataFrame([("a", 1.0, [])], "page string, rank double, links array<string>")
    with pytest.raises(PySparkException):
        write_rank_state(state, str(tmp_path / "taken"))


def test_command_line_runs_the_whole_job(spark, tmp_path):
    from linkgraph.__main__ import main

    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "part-0000").write_text("a\tb\nb\ta\n", encoding="utf-8")
    out = str(tmp_path / "out")
    assert main([str(folder), out]) == 0
    assert text_of(os.path.join(out, "num_nodes")) == "2\n"
    assert main([str(folder)]) == 2


def test_rank_changes_join_both_rankings(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    ours, theirs = ({r["page"]: r["score"] for r in job(spark, tables).collect()} for job in (dump.scores, crawl.scores))
    found = compare.rank_changes(spark, tables).collect()
    assert len(found) == len(ours.keys() | theirs.keys())
    for page, before, after, ratio in found:
        assert before == pytest.approx(ours.get(page)) and after == pytest.approx(theirs.get(page))
        assert ratio == (after / before if page in ours and page in theirs else None)
