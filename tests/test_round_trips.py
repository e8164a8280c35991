"""Exact round trips of the text writers over the test tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from linkgraph.operators.graph import parse_adjacency
from linkgraph.plans import crawl, dump, state
from linkgraph.sources.text import read_adjacency, read_rank_state


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_exported_crawl_lines_parse_back_to_the_clean_graph(spark, data_dir, tmp_path):
    tables = _folder(data_dir)
    out = str(tmp_path / "export")
    crawl.export_lines(spark, tables, out)
    back = {r.page: sorted(r.links) for r in read_adjacency(spark, f"{out}/lines").collect()}
    clean = {r.page: list(r.links) for r in crawl.clean_adjacency(spark, tables, str(tmp_path / "clean")).collect()}
    left_out = {r.page for r in spark.read.parquet(f"{out}/left_out").collect()}
    expected = {p: [t for t in links if t not in left_out] for p, links in clean.items() if p not in left_out}
    assert back == expected


def test_saved_state_text_reads_back_exactly(spark, data_dir, tmp_path):
    tables = _folder(data_dir)
    out = str(tmp_path / "state")
    state.write_state(spark, tables, out)
    original = sorted((r.page, r.rank, tuple(sorted(r.links))) for r in state.saved_state(spark, tables).collect())
    back = sorted((r.page, r.rank, tuple(r.links)) for r in read_rank_state(spark, out).collect())
    assert back == original


def test_ranking_parts_concatenate_to_the_full_ranking(spark, data_dir, tmp_path):
    tables = _folder(data_dir)
    out = str(tmp_path / "parts")
    written = dump.ranking_parts(spark, tables, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    lines = [ln.rstrip("\n") for p in parts for ln in open(p, encoding="utf-8")]
    assert [r.value for r in written.orderBy("global_line").collect()] == lines
    ranking = dump.full_ranking_of(spark, tables).orderBy("position").select("page").collect()
    assert [ln.split("\t")[0] for ln in lines] == [r.page for r in ranking]


def test_parsed_lines_keep_every_token(spark, data_dir):
    lines = spark.read.parquet(os.path.join(_folder(data_dir), "adj_lines.parquet")).dropDuplicates(["line_id"])
    parsed = parse_adjacency(lines)
    tokens = lines.select(F.size(F.split(F.trim(F.regexp_replace("value", r"[ \t\n\r\f]+", " ")), " ")).alias("n"),
                          "line_id", "value")
    nonblank = tokens.where(F.col("value").rlike(r"[^ \t\n\r\f]"))
    joined = nonblank.join(parsed, on="line_id")
    assert joined.count() == parsed.count() == nonblank.count()
    assert joined.where(F.col("n") != F.size("links") + 1).count() == 0


def test_validated_lines_split_into_accepted_and_quarantine(spark, data_dir, tmp_path):
    tables = _folder(data_dir)
    out = str(tmp_path / "lines")
    quarantine = dump.validate_lines(spark, tables, out)
    accepted = spark.read.parquet(f"{out}/accepted")
    raw = spark.read.parquet(os.path.join(tables, "adj_lines.parquet"))
    nonblank_ids = raw.where(F.col("value").rlike(r"[^ \t\n\r\f]")).select("line_id").distinct()
    assert accepted.count() == accepted.select("line_id").distinct().count() == nonblank_ids.count()
    assert accepted.join(quarantine.where("reason = 'no_token'"), on="line_id").count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantine.count()


def test_validated_links_accept_exactly_the_kept_occurrences(spark, data_dir, tmp_path):
    tables = _folder(data_dir)
    out = str(tmp_path / "links")
    crawl.validate_links(spark, tables, out)
    accepted = {r.link_id for r in spark.read.parquet(f"{out}/accepted").collect()}
    kept = {r.link_id for r in crawl.kept_occurrences(spark, tables).collect()}
    assert accepted == kept
