"""Exact top-k search by inner product that leaves out whole blocks of vectors.

Vectors are put in order of their nearest guide, one of a few vectors of the
table, and cut into blocks of neighbours. A block knows the lowest and highest
value of each component, and their products with a query sum to a bound on the
query's scores there. Each query takes the blocks from the highest bound down,
scores all vectors of a block at once, and stops when the next bound is below its
k-th best score.

Blocks lie in groups. A query first searches the group of its own neighbours; its
k-th score there then tells which other groups it has to visit at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.tables import saved
from linkgraph.llm.vector_groups import Held, ask_groups, in_groups, matrix, to_width, whole_vectors

# Vectors that set the order of all others.
GUIDES = 64
BLOCK_ROWS = 128
# Below every score, and with a negative that is still a number of 64 bits.
NO_SCORE = np.iinfo(np.int64).min + 1
# Whole numbers up to here are exact as floats, which multiply much faster.
EXACT = 1 << 53


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest score that each query can reach between each pair of component limits."""
    return products(np.maximum(queries, 0), high) + products(np.minimum(queries, 0), low)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each line: highest score, then smallest id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_blocks(held: Held, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best rows of a group with a score of ``least`` or more: ids and scores, NO_SCORE where there are fewer."""
    starts = np.arange(0, len(held.ids), BLOCK_ROWS)
    queries = to_width(queries, held.vectors.shape[1])
    bounds = _bounds(queries, np.minimum.reduceat(held.vectors, starts), np.maximum.reduceat(held.vectors, starts))
    order = np.argsort(-bounds, axis=1, kind="stable")
    found_ids, found = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), NO_SCORE)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_queries = bounds[np.arange(len(ids)), block] >= np.maximum(found[:, -1], least)
        if not open_queries.any():
            break
        for number in np.unique(block[open_queries]):
            lines = np.flatnonzero(open_queries & (block == number))
            rows = slice(starts[number], starts[number] + BLOCK_ROWS)
            scores = products(queries[lines], held.vectors[rows])
            scores[(held.ids[rows] == ids[lines][:, None]) | (scores < least[lines][:, None])] = NO_SCORE
            every = np.broadcast_to(held.ids[rows], scores.shape)
            found_ids[lines], found[lines] = _best(
                np.concatenate([found_ids[lines], every], axis=1), np.concatenate([found[lines], scores], axis=1), k
            )
    return found_ids, found


def _limits(rows: DataFrame) -> list:
    """One row per group: ``group, low, high``, the limits of its components."""

    def limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, vectors = batch.column("group").to_numpy(), matrix(batch.column("vector"))
            for one in np.unique(group):
                own = vectors[group == one]
                yield pa.RecordBatch.from_pydict(
                    {"group": pa.array([one], pa.int32()), "limits": [np.stack([own.min(axis=0), -own.max(axis=0)], axis=1).ravel()]}
                )

    parts = rows.select("group", "vector").mapInArrow(limit, "group int, limits array<long>")
    least = parts.select("group", F.posexplode("limits")).groupBy("group", "pos").agg(F.min("col").alias("least"))
    return least.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("pos", "least")))["least"].alias("limits")).collect()


def top_matches(
    rows: DataFrame, asks: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k rows with the highest inner product for each row that ``asks`` selects.

    Components are rounded down to whole multiples of 1 / ``scale``, and scores
    are exact sums of their products. Returns ``query_id, rank, vec_id, score``:
    rank counts from 1, equal scores go by smaller id, and rows with the query's
    own id are left out. Rows without an id or vector, or with a null or
    non-finite component, take no part; a shorter vector counts as zero beyond
    its end. With fewer than k other rows all are returned.
    """
    vectors = saved(whole_vectors(rows, id_column, vector_column, scale, asking=F.coalesce(asks, F.lit(False))), "vectors")
    guides = vectors.orderBy(F.xxhash64("id")).limit(GUIDES).select("vector").toArrow().column("vector").combine_chunks()
    shared = rows.sparkSession.sparkContext.broadcast(matrix(guides))
    fields = "id long, vector array<long>, asking boolean"

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = products(to_width(matrix(batch.column("vector")), shared.value.shape[1]), shared.value).argmax(axis=1)
            yield batch.drop_columns("chance").append_column("place", pa.array(nearest + batch.column("chance").to_numpy()))

    # Chance spreads the neighbours of a common guide, and copies, over several groups.
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    placed = saved(vectors.withColumn("chance", chance).mapInArrow(order, f"{fields}, place double"), "ordered-vectors")
    held, _ = in_groups(placed, "place")
    held = saved(held.repartition("group"), "vector-groups")
    queries = held.where("asking").select("group", "id", "vector")

    def near(group: Held, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids = asked.column("id").to_numpy()
        found_ids, found = search_blocks(group, ids, matrix(asked.column("vector")), np.full(len(ids), NO_SCORE), k)
        matches = [[{"id": i, "score": s} for i, s in zip(*line) if s != NO_SCORE] for line in zip(found_ids.tolist(), found.tolist())]
        kind = pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [*(asked.column(name) for name in ("group", "id", "vector")), pa.array(found[:, -1]), pa.array(matches, kind)],
            ["group", "id", "vector", "least", "matches"],
        )

    first = saved(
        ask_groups(held, queries, near, "group int, id long, vector array<long>, least long, matches array<struct<id:long,score:long>>"),
        "near-matches",
    )
    limits = _limits(held)
    width = max((len(row["limits"]) for row in limits), default=0)
    table = np.array([row["limits"] + [0] * (width - len(row["limits"])) for row in limits], np.int64).reshape(len(limits), width)
    groups = np.array([row["group"] for row in limits], np.int32)
    summary = rows.sparkSession.sparkContext.broadcast((groups, table[:, ::2], -table[:, 1::2]))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, low, high = summary.value
        for batch in batches:
            least = batch.column("least").to_numpy()
            bounds = _bounds(to_width(matrix(batch.column("vector")), low.shape[1]), low, high)
            lines, others = np.nonzero((bounds >= least[:, None]) & (groups != batch.column("group").to_numpy()[:, None]))
            # One group after another keeps the copies of a query's vector in small batches.
            for start in range(0, len(lines), 1000):
                part = batch.select(["id", "vector", "least"]).take(pa.array(lines[start : start + 1000]))
                yield part.append_column("group", pa.array(groups[others[start : start + 1000]]))

    def rest(group: Held, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids = asked.column("id").to_numpy()
        found_ids, found = search_blocks(group, ids, matrix(asked.column("vector")), asked.column("least").to_numpy(), k)
        lines, places = np.nonzero(found != NO_SCORE)
        return pa.RecordBatch.from_pydict({"query_id": ids[lines], "vec_id": found_ids[lines, places], "score": found[lines, places]})

    visits = first.select("group", "id", "vector", "least").mapInArrow(visit, "id long, vector array<long>, least long, group int")
    further = ask_groups(held, visits, rest, "query_id long, vec_id long, score long")
    own = first.select(F.col("id").alias("query_id"), F.inline("matches").alias("vec_id", "score"))
    every = saved(own.union(further), "matches")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
