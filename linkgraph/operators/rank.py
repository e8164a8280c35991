"""Damped rank rounds.

    rank_0(v)   = initial rank (1.0)
    rank_k+1(v) = d * SUM over link occurrences u->v of rank_k(u) / deg(u)  +  (1 - d)

Ranks are N-scaled (they start at 1 per page); dangling pages send nothing and
nothing is renormalised, so total rank leaks away over the rounds.

Execution plan. The graph is loop-invariant, so it is prepared once:

* pages get numbers, which links and shares carry instead of titles;
* ``edges``: ``src, dst, n, deg`` with repeated occurrences folded into a
  multiplicity ``n``, hash-partitioned by ``src`` and persisted;
* ``vertices``: ``id, page, out_degree``, hash-partitioned by ``id`` into the
  same number of partitions and persisted.

Each round then joins the narrow ``(id, rank)`` table to the edges, sums the
shares per target with map-side partial aggregation (which absorbs hub
in-degree skew) and left-joins the sums onto the vertices. Because the ranks
inherit the vertices' partitioning, the edges never move after the first
materialisation; the only per-round shuffle carries partial sums. The
previous ranks are referenced once per round so the plan grows linearly, and
ranks are written with ``checkpoint()`` at chosen rounds to cut lineage and to
survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.text import empty_strings
from linkgraph.operators.numbered import numbered_links
from linkgraph.settings import (
    DAMPING,
    INITIAL_RANK,
    ROUNDS,
    enable_checkpoints,
    reliable_checkpoint,
    shuffle_partitions,
    written_table,
)


@dataclass
class RankGraph:
    """A prepared, persisted graph for repeated rank rounds."""

    vertices: DataFrame  # id, page, out_degree
    edges: DataFrame  # src, dst (ids), n, deg

    def unpersist(self) -> None:
        self.edges.unpersist()
        self.vertices.unpersist()

    def __enter__(self) -> RankGraph:
        return self

    def __exit__(self, *exc) -> None:
        # Results handed out of a ``with`` block must not depend on the cache:
        # rank states from iterate_ranks are checkpointed at their last round.
        self.unpersist()


def prepare_rank_graph(edges: DataFrame, pages: DataFrame, partitions: int | None = None) -> RankGraph:
    """Build the loop-invariant tables from link occurrences and the declared pages.

    ``edges`` holds one ``src, dst`` row per occurrence; those with an end that is
    no page are dropped. ``pages`` holds each page once, optionally with ``lines``
    (its declaring lines), which the vertices keep so N can be summed from them.
    Both tables are materialised.
    """
    spark = edges.sparkSession
    p = partitions or shuffle_partitions(spark)
    # Numbers in any order will do; the written table fixes them.
    pages = written_table(pages.withColumn("id", F.monotonically_increasing_id()), "rank-pages")
    pairs = numbered_links(edges.select("src", "dst"), pages).repartition(p, "src")
    degree = F.sum("times").over(Window.partitionBy("src"))
    edges = pairs.select(
        "src", "dst", F.col("times").cast("double").alias("n"), degree.cast("double").alias("deg")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    edges.count()
    # Degrees come from the materialised edges: one partial row per source and partition.
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.max("deg").alias("deg"))
    extra = ["lines"] if "lines" in pages.columns else []
    vertices = (
        pages.repartition(p, "id")
        .join(out_deg, on="id", how="left")
        .select("id", "page", F.coalesce("deg", F.lit(0.0)).cast("long").alias("out_degree"), *extra)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    vertices.count()
    return RankGraph(vertices=vertices, edges=edges)


def vertex_count(graph: RankGraph) -> DataFrame:
    """N summed from the vertices' ``lines`` (one row, ``num_nodes``), read from the cached vertices."""
    return graph.vertices.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("num_nodes"))


def init_ranks(pages: DataFrame, initial: float = INITIAL_RANK) -> DataFrame:
    """The pages with the same starting ``rank`` for each."""
    return pages.select(*_names(pages), F.lit(float(initial)).alias("rank"))


def rank_contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``dst, share`` by page id: each page's rank split evenly over its link occurrences."""
    src_ranks = ranks.select(F.col("id").alias("src"), "rank")
    return graph.edges.join(src_ranks, on="src").select(
        "dst", ((F.col("rank") / F.col("deg")) * F.col("n")).alias("share")
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``id, incoming``: total share each target receives (partial sums map-side)."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("incoming"))


def _names(table: DataFrame) -> list[str]:
    """The columns that name a page: its title, and its number in a prepared graph."""
    return [name for name in ("id", "page") if name in table.columns]


def attach_incoming(vertices: DataFrame, incoming: DataFrame) -> DataFrame:
    """Give every vertex its received rank, 0 for pages nobody links to."""
    names = _names(vertices)
    return vertices.join(incoming, on=names[0], how="left").select(
        *names, F.coalesce("incoming", F.lit(0.0)).alias("incoming")
    )


def damp(incoming: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Each page's ``rank`` = d * incoming + (1 - d)."""
    return incoming.select(*_names(incoming), (F.lit(damping) * F.col("incoming") + F.lit(1.0 - damping)).alias("rank"))


def rank_round(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous damped update over a prepared graph."""
    return damp(attach_incoming(graph.vertices, sum_contributions(rank_contributions(graph, ranks))), damping)


def iterate_ranks(
    graph: RankGraph,
    ranks: DataFrame | None = None,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    checkpoint_at: Iterable[int] = (),
    checkpoint_every: int = 4,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, ranks_k)`` for k = 0 .. rounds.

    ``ranks`` defaults to rank 1.0 on every vertex. Ranks are checkpointed
    (reliably, under the session's checkpoint folder) at the rounds listed in
    ``checkpoint_at``, every ``checkpoint_every`` rounds and at the last round,
    so a report of a round reuses the written state instead of recomputing it.
    """
    enable_checkpoints(graph.vertices.sparkSession)
    marks = set(checkpoint_at) | {rounds}
    if ranks is None:
        current = init_ranks(graph.vertices)
    else:
        current = graph.vertices.select("id", "page").join(ranks.select("page", "rank"), on="page")
    yield 0, current.select("page", "rank")
    for k in range(1, rounds + 1):
        current = rank_round(graph, current, damping)
        if k in marks or (checkpoint_every and k % checkpoint_every == 0):
            current = reliable_checkpoint(current)
        yield k, current.select("page", "rank")


def state_edges(state: DataFrame) -> DataFrame:
    """Occurrences of an uncleaned rank state: ``src, dst, share`` per link token.

    Each state row sends its own rank divided by its own number of links, so a
    page saved on several rows sends from each row separately.
    """
    return state.select(
        F.col("page").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("share"),
    )


def state_vertices(state: DataFrame) -> DataFrame:
    """Pages of an uncleaned state: titles with a row plus every linked title."""
    own = state.select("page")
    linked = state.select(F.explode("links").alias("page"))
    return own.union(linked).distinct()


def merge_state_links(state: DataFrame) -> DataFrame:
    """``page, links``: one row per page of the state, links of all its rows sorted."""
    vertices = state_vertices(state)
    own = state.groupBy("page").agg(F.sort_array(F.flatten(F.collect_list("links"))).alias("links"))
    return vertices.join(own, on="page", how="left").select(
        "page", F.coalesce("links", empty_strings()).alias("links")
    )


def state_ranks(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``page, rank`` after one damped update of a saved, uncleaned state."""
    incoming = state_edges(state).groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("incoming"))
    return damp(attach_incoming(state_vertices(state), incoming), damping)


def pagerank_step(state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped update of a saved, uncleaned state ``page, rank, links``.

    Linked titles without a row become pages with no links (rank 1 - d when
    nobody links to them). The result has one row per page with its merged,
    sorted links, so it can be fed back into ``pagerank_step``.
    """
    return state_ranks(state, damping).join(merge_state_links(state), on="page")


def state_rank_graph(merged: DataFrame, partitions: int | None = None) -> RankGraph:
    """A prepared graph from a merged state ``page, links`` (one row per page)."""
    edges = merged.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    return prepare_rank_graph(edges, merged.select("page"), partitions)


def pagerank_state(state: DataFrame, iterations: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``iterations`` rounds from a saved, possibly uncleaned state ``page, rank, links``.

    The first round sends from every saved row separately (``pagerank_step``)
    and yields one row per page with all of its links; the remaining rounds run
    on a prepared, persisted graph. Returns ``page, rank, links``.
    """
    first = reliable_checkpoint(pagerank_step(state, damping))
    final = first.select("page", "rank")
    if iterations > 1:
        with state_rank_graph(first.select("page", "links")) as graph:
            for _, final in iterate_ranks(graph, first.select("page", "rank"), rounds=iterations - 1, damping=damping):
                pass
    return final.join(first.select("page", "links"), on="page")
