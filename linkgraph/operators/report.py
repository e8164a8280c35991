"""Reports over rank states: cut-off, scores, total orders, positions and top-k."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.text import score_key
from linkgraph.settings import MIN_RANK, reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id(): partition index above bit 33, row below


def filter_min_rank(state: DataFrame, min_rank: float = MIN_RANK) -> DataFrame:
    """Keep pages whose N-scaled rank is at least ``min_rank`` (inclusive)."""
    return state.where(F.col("rank") >= F.lit(min_rank))


def normalize_ranks(state: DataFrame, count: DataFrame) -> DataFrame:
    """``page, score`` = rank / N, N taken from the one-row ``num_nodes`` table.

    The count table is the result of a global aggregate, so it has exactly one
    row and broadcasting it is safe at any scale.
    """
    return state.crossJoin(F.broadcast(count.select("num_nodes"))).select(
        "page", (F.col("rank") / F.col("num_nodes")).alias("score")
    )


def ranking_order(score: str = "score", page: str = "page") -> list:
    """Score (to 12 significant digits) descending, then title ascending."""
    return [score_key(F.col(score)).desc(), F.col(page).asc()]


def sort_ranking(ranking: DataFrame) -> DataFrame:
    """A total order of a ranking (range-partitioned global sort)."""
    return ranking.orderBy(*ranking_order())


def rank_report(state: DataFrame, count: DataFrame, min_rank: float = MIN_RANK) -> DataFrame:
    """Important pages, best first: cut-off on rank, then score = rank / N."""
    return sort_ranking(normalize_ranks(filter_min_rank(state, min_rank), count))


def rank_snapshots(states: Iterable[tuple[int, DataFrame]], count: DataFrame, min_rank: float = MIN_RANK) -> DataFrame:
    """``iteration, page, score`` for the given ``(round, ranks)`` pairs."""
    parts = [
        normalize_ranks(filter_min_rank(s, min_rank), count).select(
            F.lit(k).cast("int").alias("iteration"), "page", "score"
        )
        for k, s in states
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def number_rows(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following the partition and row order of ``ordered``.

    Each partition counts its rows (one small row per partition), a running sum
    over those counts gives every partition its offset, and the offsets are
    broadcast back: a distributed zipWithIndex, with no single-task window.
    The ordered input is checkpointed first so both passes see the same rows.
    """
    tagged = reliable_checkpoint(ordered.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright("_rid", _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One offset row per partition: the broadcast side is bounded by the partition count.
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), on="_part")
    pos = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return numbered.withColumn(name, pos.cast("long")).drop("_rid", "_part", "_n", "_off")


def full_ranking(scores: DataFrame) -> DataFrame:
    """``position, page, score`` for every page in ranking order, positions 1..P."""
    ordered = sort_ranking(scores.select("page", "score"))
    return number_rows(ordered).select("position", "page", "score")


def top_pages(scores: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` pages in ranking order with positions 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by one small
    merge, so no task ever holds more than ``k`` rows per partition.
    """
    top = scores.select("page", "score").orderBy(*ranking_order()).limit(k)
    w = Window.orderBy(*ranking_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "page", "score")


def top_per_group(scores: DataFrame, group: str, k: int = 10, salts: int = 1024) -> DataFrame:
    """The first ``k`` pages of each group in ranking order, ``group, position, page, score``.

    One group may hold most pages, so candidates are first cut to ``k`` per
    (group, salt) bucket, spreading a hot group over ``salts`` tasks, and only
    those candidates are ranked per group.
    """
    salted = scores.withColumn("_salt", F.pmod(F.xxhash64("page"), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*ranking_order())
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*ranking_order())
    return candidates.select(
        group, F.row_number().over(w2).cast("int").alias("position"), "page", "score"
    ).where(F.col("position") <= k)
