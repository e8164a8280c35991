"""Jobs over the structured crawl (``page_titles`` and ``page_links`` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.audit import approx_quantiles, fixable_targets, histogram, target_tally
from linkgraph.operators.crawl import (
    LINK_COLUMNS,
    classify_links,
    counted_occurrences,
    from_declared,
    late_pages,
    link_occurrences,
    red_links,
    utc_hour,
)
from linkgraph.operators.graph import backlink_pieces, backlinks, build_adjacency, in_degree
from linkgraph.operators.rank import iterate_ranks
from linkgraph.operators.report import full_ranking, top_pages
from linkgraph.plans.common import LinkGraph, crawl_graph
from linkgraph.plans.dump import _union_rounds, converge, final_scores, top_in_degree
from linkgraph.plans.runs import run_graph
from linkgraph.settings import ROUNDS, scratch_path, written_table
from linkgraph.sources.tables import link_arrivals, page_links, page_titles
from linkgraph.sources.text import adjacency_lines, read_lines

# What separates titles in adjacency text.
SEPARATOR = "[ \\t\\r\\n\\f]"


def graph_of(spark: SparkSession, tables: str) -> LinkGraph:
    return crawl_graph(page_titles(spark, tables), page_links(spark, tables))


def clean_adjacency(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """``page, links``: one row per declared page with its sorted kept links, written as parquet."""
    g = graph_of(spark, tables)
    adj = build_adjacency(g.kept, g.pages)
    adj.write.mode("errorifexists").parquet(output_path or scratch_path(spark, "crawl-adjacency"))
    return adj


def backlink_index(spark: SparkSession, tables: str) -> DataFrame:
    """``page, sources``: the source of every kept occurrence per declared page."""
    g = graph_of(spark, tables)
    return backlinks(g.kept, g.pages)


def kept_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """``link_id, src, dst`` of every occurrence between declared pages."""
    return graph_of(spark, tables).kept.select("link_id", "src", "dst")


def in_degrees(spark: SparkSession, tables: str) -> DataFrame:
    g = graph_of(spark, tables)
    return in_degree(from_declared(g.edges, g.pages), g.pages)


def in_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """``in_degree, pages`` over every declared page (0 included)."""
    return histogram(in_degrees(spark, tables), "in_degree")


def in_degree_top(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """``position, page, in_degree, linking_pages`` for the ``k`` most linked pages."""
    return top_in_degree(in_degrees(spark, tables), k)


def in_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """``q, in_degree``: approximate in-degree quantiles over declared pages."""
    return approx_quantiles(in_degrees(spark, tables), "in_degree", cast="long")


def wanted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Undeclared link targets from declared pages: ``target, occurrences, linking_pages``."""
    g = graph_of(spark, tables)
    # Counted before the join, which then sees one row per target.
    tally = target_tally(from_declared(g.edges, g.pages))
    return tally.join(g.pages.select(F.col("page").alias("target")), on="target", how="left_anti")


def fixable_red_links(spark: SparkSession, tables: str) -> DataFrame:
    """Red targets that NFC, trimming or a capital first letter would fix."""
    g = graph_of(spark, tables)
    return fixable_targets(red_links(g.edges, g.pages), g.pages, ("nfc", "trim", "case"))


def heavy_targets(spark: SparkSession, tables: str, threshold: float = 0.001) -> DataFrame:
    """``dst, share`` for targets receiving at least ``threshold`` of all non-null occurrences.

    Counted exactly with map-side partial aggregation: the hot hub collapses to
    one partial count per partition before the shuffle.
    """
    occ = link_occurrences(page_links(spark, tables).select("link_id", "dst")).where(F.col("dst").isNotNull())
    counts = occ.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    total = occ.agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("dst", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= F.lit(threshold))
    )


def distinct_targets(spark: SparkSession, tables: str, rsd: float = 0.004) -> DataFrame:
    """``distinct_targets``: HyperLogLog++ estimate of distinct non-null link targets."""
    return page_links(spark, tables).agg(
        F.approx_count_distinct("dst", rsd).cast("double").alias("distinct_targets")
    )


def hourly_links(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour of crawl time: ``hour, links, null_targets, sources``."""
    occ = link_occurrences(page_links(spark, tables).select("link_id", "src", "dst", "seen_at"))
    return hourly_counts(occ)


def hourly_counts(occurrences: DataFrame) -> DataFrame:
    per_src = occurrences.groupBy(utc_hour().alias("hour"), "src").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("dst").isNull(), 1).otherwise(0)).alias("nulls")
    )
    return per_src.groupBy("hour").agg(
        F.sum("n").cast("long").alias("links"),
        F.sum("nulls").cast("long").alias("null_targets"),
        F.count(F.lit(1)).cast("long").alias("sources"),
    )


def dedupe_links(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """One row per ``link_id``, all columns unchanged, written as parquet."""
    clean = link_occurrences(page_links(spark, tables)).select(*LINK_COLUMNS)
    clean.write.mode("errorifexists").parquet(output_path or scratch_path(spark, "dedupe-links"))
    return clean


def validate_links(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Quarantine ``link_id, reason``; accepted links go to ``<output>/accepted``."""
    g = graph_of(spark, tables)
    occurrences = counted_occurrences(page_links(spark, tables).select(*LINK_COLUMNS))
    # Written once, as both outputs read it.
    classified = written_table(classify_links(occurrences, g.pages), "classified-links")
    repeated = classified.where(F.col("copies") > 1).select("link_id", F.lit("repeated_delivery").alias("reason"))
    rejected = classified.where(F.col("status") != "kept").select("link_id", F.col("status").alias("reason"))
    quarantine = repeated.unionByName(rejected)
    out = output_path or scratch_path(spark, "validated-links")
    classified.where(F.col("status") == "kept").select(*LINK_COLUMNS).write.mode("errorifexists").parquet(
        f"{out}/accepted"
    )
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return quarantine


def late_link_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``page, max_lateness_us``: pages whose links arrived after links seen later, to size a watermark."""
    return late_pages(page_links(spark, tables), link_arrivals(spark, tables))


def backlink_index_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """``page, piece, sources``: the reverse index in pieces of at most 1,000 sources, written as a table."""
    g = graph_of(spark, tables)
    return written_table(backlink_pieces(g.kept, g.pages), "backlink-pieces")


def validate_titles(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Flag ``page_id, reason``: null, empty, padded or repeated titles, first rule wins."""
    titles = page_titles(spark, tables)
    first_id = titles.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("page_id").alias("_first"))
    t = titles.join(first_id, on="title", how="left")
    pad = "[ \\t\\r\\n\\f]"
    reason = (
        F.when(F.col("title").isNull(), F.lit("null_title"))
        .when(F.col("title") == "", F.lit("empty_title"))
        .when(F.col("title").rlike(f"^{pad}|{pad}\\z"), F.lit("padded_title"))
        .when(F.col("page_id") > F.col("_first"), F.lit("repeated_title"))
    )
    flagged = t.select("page_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    flagged.write.mode("errorifexists").parquet(output_path or scratch_path(spark, "flagged-titles"))
    return flagged


def export_lines(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The cleaned crawl as adjacency text lines (``value``) that the text job can rank.

    Titles holding a separator cannot be written in this format; such pages and
    their occurrences are left out and listed in ``<output>/left_out``.
    """
    g = graph_of(spark, tables)
    bad = F.col("page").rlike(SEPARATOR)
    # Both ends of a kept link are declared, so only their text is left to check.
    kept = g.between_pages.where(~F.col("src").rlike(SEPARATOR) & ~F.col("dst").rlike(SEPARATOR))
    lines = adjacency_lines(build_adjacency(kept, g.pages.where(~bad)))
    out = output_path or scratch_path(spark, "crawl-lines")
    lines.write.mode("errorifexists").text(f"{out}/lines")
    g.pages.where(bad).write.mode("errorifexists").parquet(f"{out}/left_out")
    return read_lines(spark, f"{out}/lines")


def summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of size, dirt and shape figures for the crawl and its cleaned graph."""
    g = graph_of(spark, tables)
    occurrences = counted_occurrences(page_links(spark, tables).select("link_id", "src", "dst"))
    folded = occurrences.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("copies") - 1).alias("repeated")
    )
    # One row per source and target, from which every figure on links follows.
    pairs = written_table(classify_links(folded, g.pages), "classified-pairs")

    def n(status):
        return F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(0)).cast("long")

    kept = F.col("status") == "kept"
    zero = F.lit(0).cast("long")
    link_stats = pairs.agg(
        F.coalesce(F.sum("repeated"), zero).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("n"), zero).cast("long").alias("raw_links"),
        n("null_target").alias("null_targets"),
        n("undeclared_source").alias("undeclared_sources"),
        n("red_target").alias("red_links"),
        n("kept").alias("clean_links"),
        F.count(F.when(kept, 1)).cast("long").alias("distinct_clean_links"),
        F.coalesce(F.sum(F.when(kept & (F.col("src") == F.col("dst")), F.col("n"))), zero).cast("long").alias("self_links"),
    )
    degrees = g.pages
    for end, name in (("dst", "in_degree"), ("src", "out_degree")):
        degree = pairs.where(kept).groupBy(F.col(end).alias("page")).agg(F.sum("n").alias(name))
        degrees = degrees.join(degree, on="page", how="left")
    degrees = degrees.fillna(0, ["in_degree", "out_degree"])
    page_stats = degrees.agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).cast("long").alias("dangling_pages"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).cast("long").alias("pages_without_inlinks"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("long").alias("max_in_degree"),
    )
    row = g.count.crossJoin(page_stats).crossJoin(link_stats)
    return row.select(
        "num_nodes",
        F.coalesce("pages", zero).alias("pages"),
        "repeated_rows", "raw_links",
        F.coalesce("null_targets", zero).alias("null_targets"),
        F.coalesce("undeclared_sources", zero).alias("undeclared_sources"),
        F.coalesce("red_links", zero).alias("red_links"),
        F.coalesce("clean_links", zero).alias("clean_links"),
        "distinct_clean_links", "self_links",
        F.coalesce("dangling_pages", zero).alias("dangling_pages"),
        F.coalesce("pages_without_inlinks", zero).alias("pages_without_inlinks"),
        "max_in_degree",
    )


def rank_run(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The whole run on the crawl: N, 8 rounds, reports of rounds 1 and 8."""
    reports, _ = run_graph(graph_of(spark, tables), output_path or scratch_path(spark, "crawl-run"))
    return reports


def rank_stages(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Every declared page's rank after each round 0..8, each round also written as parquet.

    A restart can read ``<output>/round=<k>`` and continue with ``iterate_ranks``.
    """
    g = graph_of(spark, tables)
    out = output_path or scratch_path(spark, "crawl-stages")
    ranks = {}
    with g.rank_graph() as rg:
        for k, r in iterate_ranks(rg, rounds=ROUNDS, checkpoint_every=1):
            r.write.mode("errorifexists").parquet(f"{out}/round={k}")
            ranks[k] = spark.read.parquet(f"{out}/round={k}")
    return _union_rounds(ranks)


def scores(spark: SparkSession, tables: str) -> DataFrame:
    return final_scores(graph_of(spark, tables))


def full_ranking_of(spark: SparkSession, tables: str) -> DataFrame:
    return full_ranking(scores(spark, tables))


def top_pages_of(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    return top_pages(scores(spark, tables), k)


def rank_until_converged(spark: SparkSession, tables: str, tolerance: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """Crawl ranks after rounds run until the largest change is below ``tolerance``: ``page, rank, score, rounds``."""
    return converge(graph_of(spark, tables), tolerance, max_rounds)
