"""Jobs over the adjacency dump (the ``adj_lines`` table of a data folder).

Every job reads the whole table. Rows sharing a ``line_id`` are one line
delivered more than once; lines without a token are skipped and not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from linkgraph.functions.text import has_token, namespace, score_key
from linkgraph.operators.audit import (
    approx_quantiles,
    case_collisions,
    fixable_targets,
    histogram,
    target_tally,
)
from linkgraph.operators.changes import ROUNDS_TOGETHER, following_changes, kept_steps, link_parts
from linkgraph.operators.graph import (
    backlinks,
    build_adjacency,
    in_degree,
    kept_out_degree,
    mark_red_links,
    page_line_stats,
)
from linkgraph.operators.numbered import numbered_graph
from linkgraph.operators.rank import iterate_ranks
from linkgraph.operators.report import full_ranking, normalize_ranks, top_pages, top_per_group
from linkgraph.plans.common import LinkGraph, dump_graph
from linkgraph.plans.runs import run_graph, resume_from_state, state_with_links
from linkgraph.settings import DAMPING, INITIAL_RANK, ROUNDS, reliable_checkpoint, scratch_path, written_table
from linkgraph.sources.tables import adj_lines
from linkgraph.sources.text import write_backlinks, write_numbered_ranking, write_page_count, write_rank_state


def graph_of(spark: SparkSession, tables: str) -> LinkGraph:
    return dump_graph(adj_lines(spark, tables).select("line_id", "value"))


# --- structure -------------------------------------------------------------


def parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, page, links``: one row per non-blank line, links in line order."""
    return graph_of(spark, tables).adjacency


def dump_links(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, pos, src, dst, red``: every link occurrence, red when its target is undeclared."""
    g = graph_of(spark, tables)
    return mark_red_links(g.edges, g.pages).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "src", "dst", "red"
    )


def page_count(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """``num_nodes``: non-blank lines, written as one text line to ``<output>/num_nodes``."""
    g = graph_of(spark, tables)
    out = output_path or scratch_path(spark, "page-count")
    write_page_count(g.count, f"{out}/num_nodes")
    return g.count


def clean_state(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """``page, rank, links``: the closed graph at rank 1.0, also written as state text."""
    g = graph_of(spark, tables)
    state = build_adjacency(g.kept, g.pages).select("page", F.lit(1.0).alias("rank"), "links")
    write_rank_state(state, output_path or scratch_path(spark, "clean-state"))
    return state


def dump_backlink_index(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """``page, sources``: every kept occurrence's source per target, written as text."""
    g = graph_of(spark, tables)
    idx = backlinks(g.kept, g.pages)
    write_backlinks(idx, output_path or scratch_path(spark, "backlinks"))
    return idx


def degree_table(spark: SparkSession, tables: str) -> DataFrame:
    """``page, lines, raw_links, out_degree`` per declared page."""
    g = graph_of(spark, tables)
    return page_line_stats(g.adjacency).join(kept_out_degree(g.kept, g.pages), on="page").select(
        "page", "lines", "raw_links", "out_degree"
    )


def duplicate_declarations(spark: SparkSession, tables: str) -> DataFrame:
    """Pages declared on two or more lines: ``page, lines, raw_links, line_ids``."""
    adj = graph_of(spark, tables).adjacency
    return (
        adj.groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.size("links")).cast("long").alias("raw_links"),
            F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        )
        .where(F.col("lines") >= 2)
    )


def dangling_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages keeping no link once red links are dropped: ``page, lines, raw_links``."""
    return degree_table(spark, tables).where(F.col("out_degree") == 0).select("page", "lines", "raw_links")


def orphan_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages no other page links to: ``page, out_degree``."""
    g = graph_of(spark, tables)
    linked = g.kept.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("page"))
    orphans = g.pages.join(linked, on="page", how="left_anti")
    return orphans.join(kept_out_degree(g.kept, g.pages), on="page")


def self_links(spark: SparkSession, tables: str) -> DataFrame:
    """Pages linking to themselves: ``page, occurrences``."""
    g = graph_of(spark, tables)
    return (
        g.edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("page"))
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    )


def repeated_links(spark: SparkSession, tables: str) -> DataFrame:
    """Kept (src, dst) pairs occurring at least twice: ``src, dst, occurrences``."""
    g = graph_of(spark, tables)
    return (
        g.kept.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def reciprocal_links(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct page pairs linking both ways: ``page_a, page_b, links_ab, links_ba``."""
    g = graph_of(spark, tables)
    pairs = g.kept.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ab = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("n").cast("long").alias("links_ab")
    )
    ba = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("n").cast("long").alias("links_ba")
    )
    return ab.join(ba, on=["page_a", "page_b"])


def wanted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Red-link targets: ``target, occurrences, linking_pages``."""
    g = graph_of(spark, tables)
    # Counted before the join, which then sees one row per target.
    return target_tally(g.edges).join(g.pages.select(F.col("page").alias("target")), on="target", how="left_anti")


def fixable_red_links(spark: SparkSession, tables: str) -> DataFrame:
    """Red-link targets that NFC or a capital first letter would fix: ``target, suggestion, reason, occurrences``."""
    g = graph_of(spark, tables)
    red = g.edges.join(g.pages.select(F.col("page").alias("dst")), on="dst", how="left_anti")
    return fixable_targets(red, g.pages, ("nfc", "case"))


def title_case_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Declared titles equal up to letter case: ``folded, titles, n``."""
    return case_collisions(graph_of(spark, tables).pages)


def in_degree_top(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` pages with most kept in-links: ``position, page, in_degree, linking_pages``."""
    g = graph_of(spark, tables)
    return top_in_degree(in_degree(g.edges, g.pages), k)


def top_in_degree(degrees: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("in_degree").desc(), F.col("page").asc()]
    top = degrees.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "page", "in_degree", "linking_pages"
    )


def out_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """``out_degree, pages``: how many declared pages keep each number of links."""
    g = graph_of(spark, tables)
    return histogram(kept_out_degree(g.kept, g.pages), "out_degree")


def line_format_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per input file, counts of the line-format irregularities the reader tolerates."""
    lines = adj_lines(spark, tables).select("file", "line_id", "value")
    # Copies of a line are identical rows, so grouping by every column counts them (hash aggregation).
    per_line = lines.groupBy("file", "line_id", "value").agg(F.count(F.lit(1)).alias("copies"))
    v = F.col("value")
    blank = ~has_token(v)

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return per_line.groupBy("file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        flag(blank).alias("blank_lines"),
        flag(F.instr(v, " ") > 0).alias("contains_space"),
        flag(F.instr(v, "\t\t") > 0).alias("double_tabs"),
        flag(F.instr(v, "\f") > 0).alias("form_feeds"),
        flag(v.endswith("\t")).alias("trailing_tab"),
        flag(v.endswith("\r")).alias("cr_endings"),
        flag(~blank & (v.startswith(" ") | v.startswith("\t"))).alias("leading_whitespace"),
    )


def validate_lines(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Quarantine ``line_id, reason, copies`` (blank lines, repeated deliveries).

    Accepted lines (one row per non-blank ``line_id``) are written to
    ``<output>/accepted`` and the quarantine to ``<output>/quarantine``.
    """
    lines = adj_lines(spark, tables)
    # Copies of a line are identical rows, so grouping by every column counts them (hash aggregation).
    per_line = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    blank = ~has_token(F.col("value"))
    quarantine = per_line.where(blank).select("line_id", F.lit("no_token").alias("reason"), "copies").unionByName(
        per_line.where(F.col("copies") > 1).select("line_id", F.lit("repeated_delivery").alias("reason"), "copies")
    )
    out = output_path or scratch_path(spark, "validated-lines")
    per_line.where(~blank).select(*lines.columns).write.mode("errorifexists").parquet(f"{out}/accepted")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return quarantine


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of size and shape figures for the raw dump and its cleaned graph."""
    raw = adj_lines(spark, tables).select("line_id", "value")
    per_line = raw.groupBy("line_id", "value").agg(F.count(F.lit(1)).alias("copies"))
    line_stats = per_line.agg(
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        F.sum(F.when(~has_token("value"), 1).otherwise(0)).cast("long").alias("blank_lines"),
        F.sum(F.when(has_token("value"), 1).otherwise(0)).cast("long").alias("num_nodes"),
    )
    g = graph_of(spark, tables)
    edge_stats = g.edges.agg(F.count(F.lit(1)).cast("long").alias("raw_links"))
    pairs = g.kept.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    kept_stats = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("clean_links"),
        F.count(F.lit(1)).cast("long").alias("distinct_clean_links"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)), F.lit(0))
        .cast("long").alias("self_links"),
    )
    degrees = in_degree(g.edges, g.pages).join(kept_out_degree(g.kept, g.pages), on="page")
    page_stats = degrees.agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).cast("long").alias("dangling_pages"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).cast("long").alias("pages_without_inlinks"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("long").alias("max_in_degree"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("long").alias("max_out_degree"),
    )
    row = line_stats.crossJoin(page_stats).crossJoin(edge_stats).crossJoin(kept_stats)
    return row.select(
        "repeated_rows", "blank_lines", "num_nodes",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        "raw_links", "clean_links", "distinct_clean_links", "self_links",
        F.coalesce("dangling_pages", F.lit(0)).cast("long").alias("dangling_pages"),
        F.coalesce("pages_without_inlinks", F.lit(0)).cast("long").alias("pages_without_inlinks"),
        "max_in_degree", "max_out_degree",
    )


# --- ranking ---------------------------------------------------------------


def rank_run(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The whole run: N, 8 rounds, reports of rounds 1 and 8 (``iteration, page, score``)."""
    reports, _ = run_graph(graph_of(spark, tables), output_path or scratch_path(spark, "rank-run"))
    return reports


def rank_run_stages(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The whole run with every stage written; returns ``iteration, page, rank`` for rounds 0..8."""
    _, ranks = run_graph(graph_of(spark, tables), output_path or scratch_path(spark, "rank-stages"),
                         keep_stages=True)
    return _union_rounds(ranks)


def _union_rounds(ranks: dict[int, DataFrame]) -> DataFrame:
    parts = [r.select(F.lit(k).cast("int").alias("iteration"), "page", "rank") for k, r in sorted(ranks.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def final_ranks(g: LinkGraph, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``page, rank`` after ``rounds`` rounds."""
    result = None
    with g.rank_graph() as rg:
        for _, result in iterate_ranks(rg, rounds=rounds, damping=damping):
            pass
    return result


def final_scores(g: LinkGraph, rounds: int = ROUNDS) -> DataFrame:
    """``page, score`` = rank after ``rounds`` rounds / N, for every declared page."""
    return normalize_ranks(final_ranks(g, rounds), g.count)


def scores(spark: SparkSession, tables: str) -> DataFrame:
    return final_scores(graph_of(spark, tables))


def full_ranking_of(spark: SparkSession, tables: str) -> DataFrame:
    """Every declared page with its round-8 score and 1-based position."""
    return full_ranking(scores(spark, tables))


def top_pages_of(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` best pages after round 8: ``position, page, score``."""
    return top_pages(scores(spark, tables), k)


def score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """``q, score``: approximate round-8 score quantiles over all declared pages."""
    return approx_quantiles(scores(spark, tables), "score")


def namespace_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per title namespace: ``namespace, pages, total_score, top_page``."""
    s = scores(spark, tables).withColumn("namespace", namespace("page"))
    best = F.min_by("page", F.struct((-score_key("score")).alias("k"), F.col("page").alias("p")))
    return s.groupBy("namespace").agg(
        F.count(F.lit(1)).cast("long").alias("pages"), F.sum("score").alias("total_score"), best.alias("top_page")
    )


def namespace_top_pages(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` best pages of each namespace: ``namespace, position, page, score``."""
    s = scores(spark, tables).withColumn("namespace", namespace("page"))
    return top_per_group(s, "namespace", k)


def all_rounds_report(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Important pages after every round 1..8: ``iteration, page, score``."""
    snaps = tuple(range(1, ROUNDS + 1))
    reports, _ = run_graph(graph_of(spark, tables), output_path or scratch_path(spark, "all-rounds"), snapshots=snaps)
    return reports


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """``page, rank_1, rank_8, change`` for every declared page."""
    g = graph_of(spark, tables)
    with g.rank_graph() as rg:
        kept = {k: r for k, r in iterate_ranks(rg, rounds=ROUNDS, checkpoint_at=(1,)) if k in (1, ROUNDS)}
    r1 = kept[1].select("page", F.col("rank").alias("rank_1"))
    r8 = kept[ROUNDS].select("page", F.col("rank").alias("rank_8"))
    change = (F.col("rank_8") - F.col("rank_1")).alias("change")
    return r1.join(r8, on="page").select("page", "rank_1", "rank_8", change)


def rank_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Per round 0..8: ``iteration, pages, total_rank, dangling_rank``."""
    g = graph_of(spark, tables)
    with g.rank_graph() as rg:
        dangling = rg.vertices.select("page", (F.col("out_degree") == 0).alias("_dangling"))
        parts = []
        for k, ranks in iterate_ranks(rg, rounds=ROUNDS, checkpoint_every=1):
            parts.append(
                ranks.join(dangling, on="page").agg(
                    F.lit(k).cast("int").alias("iteration"),
                    F.count(F.lit(1)).cast("long").alias("pages"),
                    F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
                    F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0)), F.lit(0.0))
                    .alias("dangling_rank"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # Nine rows, written before the cached graph they were computed from is released.
        return reliable_checkpoint(out)


def round_change(prev: DataFrame, cur: DataFrame) -> DataFrame:
    """``page, diff``: |rank_k - rank_k-1| per page."""
    return cur.join(prev.withColumnRenamed("rank", "_prev"), on="page").select(
        "page", F.abs(F.col("rank") - F.col("_prev")).alias("diff")
    )


def rank_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Per round 1..8: ``iteration, l1_change, max_change, changed_pages``."""
    g = graph_of(spark, tables)
    parts, prev = [], None
    with g.rank_graph() as rg:
        rounds = list(iterate_ranks(rg, rounds=ROUNDS, checkpoint_every=1))
    for k, ranks in rounds:
        if prev is not None:
            parts.append(
                round_change(prev, ranks).agg(
                    F.lit(k).cast("int").alias("iteration"),
                    F.coalesce(F.sum("diff"), F.lit(0.0)).alias("l1_change"),
                    F.coalesce(F.max("diff"), F.lit(0.0)).alias("max_change"),
                    F.sum(F.when(F.col("diff") > 1e-9, 1).otherwise(0)).cast("long").alias("changed_pages"),
                )
            )
        prev = ranks
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_until_converged(spark: SparkSession, tables: str, tolerance: float = 1e-6, max_rounds: int = 200,
                         damping: float = DAMPING) -> DataFrame:
    """Rounds until the largest rank change falls below ``tolerance``: ``page, rank, score, rounds``."""
    return converge(graph_of(spark, tables), tolerance, max_rounds, damping)


def converge(g: LinkGraph, tolerance: float = 1e-6, max_rounds: int = 200, damping: float = DAMPING) -> DataFrame:
    """Run rounds on a graph until the largest rank change is below ``tolerance``.

    Rounds send only changes of rank. Several are run as one job, which keeps the
    changes of each beside each other, so that the run still ends with the first
    round that is below. Returns ``page, rank, score, rounds`` with ``rounds`` the
    number of rounds run.
    """
    graph = numbered_graph(g.edges.select("src", "dst"), g.declared)
    steps = kept_steps(graph.pages, link_parts(graph.links, damping))
    # The first round turns a rank of 1 into what arrives and the floor of 1 - damping.
    start = graph.pages.select("id", F.lit(0.0).alias("rank"), F.lit(INITIAL_RANK).alias("change_0"))
    first = F.col("change_1") + F.lit(1.0 - damping) - F.col("change_0")
    state = following_changes(start, steps, 1).select("id", F.col("change_0").alias("rank"), first.alias("change_0"))
    done = 1
    # ``state`` has the ranks before the last round, and what that round changed.
    while True:
        rounds = min(ROUNDS_TOGETHER, max_rounds - done)
        rows = following_changes(state, steps, rounds)
        largest = rows.agg(*(F.max(F.abs(f"change_{number}")) for number in range(rounds + 1))).first()
        ended = [number for number, change in enumerate(largest) if change is None or change < tolerance]
        last = ended[0] if ended else rounds
        rank = sum((F.col(f"change_{number}") for number in range(last)), F.col("rank"))
        state, done = rows.select("id", rank.alias("rank"), F.col(f"change_{last}").alias("change_0")), done + last
        if ended or done == max_rounds:
            break
    steps.unpersist()
    final = graph.titled(state.select("id", (F.col("rank") + F.col("change_0")).alias("rank")))
    return final.crossJoin(F.broadcast(g.count)).select(
        "page", "rank", (F.col("rank") / F.col("num_nodes")).alias("score"), F.lit(done).cast("int").alias("rounds")
    )


def damping_sweep(spark: SparkSession, tables: str, dampings=(0.5, 0.7, DAMPING, 0.95)) -> DataFrame:
    """Round-8 ranks under several damping factors: ``damping, page, rank``.

    The prepared graph is built once and shared by every run.
    """
    g = graph_of(spark, tables)
    parts = []
    with g.rank_graph() as rg:
        for d in dampings:
            final = None
            for _, final in iterate_ranks(rg, rounds=ROUNDS, damping=d):
                pass
            parts.append(final.select(F.lit(float(d)).alias("damping"), "page", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_after_stop(spark: SparkSession, tables: str, output_path: str | None = None,
                      first: int = 3, total: int = ROUNDS) -> DataFrame:
    """Run ``first`` rounds, save the state, then finish from the saved files alone: ``page, rank``."""
    out = output_path or scratch_path(spark, "resume")
    g = graph_of(spark, tables)
    clean = build_adjacency(g.kept, g.pages)
    stopped = None
    with g.rank_graph() as rg:
        for _, stopped in iterate_ranks(rg, rounds=first):
            pass
    write_rank_state(state_with_links(stopped, clean), f"{out}/stopped")
    return resume_from_state(spark, f"{out}/stopped", f"{out}/final", rounds=total - first)


def ranking_parts(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The full round-8 ranking written as ordered part files: ``global_line, value``."""
    written = write_numbered_ranking(scores(spark, tables), output_path or scratch_path(spark, "ranking-parts"),
                                     single_file=False)
    return written.select(F.col("line_no").alias("global_line"), "value")
