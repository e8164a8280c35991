"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, computed for many candidates at
once. The candidates' values of one component, made non-negative by a bias, stand
side by side in fields of one very wide integer. Multiplying it by the anchor's
component multiplies every field, and after all components each field holds one
candidate's score plus a known share of the biases. Fields are wide enough never
to run over.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.tables import saved
from linkgraph.llm.vector_groups import Held, ask_groups, in_groups, matrix, to_width, whole_vectors

POSITIVES = 5
NEGATIVES = 5
# A hard negative has at least so many percent of the positive's score, and no more than all.
LEAST_PERCENT = 80


class Packed(NamedTuple):
    """Candidates' components in the fields of one integer per component."""

    wide: list[int]
    sums: np.ndarray  # of each candidate's biased components
    bias: int
    most: int  # largest biased component


def pack(vectors: np.ndarray, field: int) -> Packed:
    """Pack the rows of a matrix into fields of ``field`` bytes."""
    bias = -int(vectors.min(initial=0))
    fields = np.zeros((vectors.shape[1], len(vectors), field), np.uint8)
    fields[:, :, :8] = np.ascontiguousarray((vectors + bias).T).astype("<u8").view(np.uint8).reshape(*vectors.T.shape, 8)[:, :, :field]
    wide = [int.from_bytes(line.tobytes(), "little") for line in fields]
    return Packed(wide, (vectors + bias).sum(axis=1), bias, int(vectors.max(initial=0)) + bias)


def field_bytes(anchors: np.ndarray, vectors: np.ndarray) -> int:
    """The width of fields in which no sum of biased products runs over."""
    spans = [int(side.max(initial=0)) - int(side.min(initial=0)) for side in (anchors, vectors)]
    bits = (spans[0] * spans[1] * max(anchors.shape[1], 1)).bit_length()
    return 4 if bits <= 32 else 8 if bits <= 64 else 16


def packed_scores(anchor: np.ndarray, bias: int, packed: Packed, field: int) -> np.ndarray:
    """Exact inner products of one anchor with all packed candidates."""
    total = 0
    biased = (anchor + bias).tolist()
    for component, wide in zip(biased, packed.wide):
        total += component * wide
    data = np.frombuffer(total.to_bytes(field * len(packed.sums), "little"), "<u4" if field == 4 else "<u8")
    # Of 16-byte fields the low half is enough: scores are numbers of 64 bits.
    sums = data[:: 2 if field == 16 else 1].astype(np.uint64).view(np.int64)
    # (a + p)(c + q) summed is the score plus q * sum(a) plus p * sum(c + q).
    return sums - packed.bias * int(anchor.sum()) - bias * packed.sums


def _all_scores(held: Held, asked: pa.RecordBatch) -> list[np.ndarray]:
    """Each anchor's scores with all rows of a group."""
    anchors = to_width(matrix(asked.column("vector")), held.vectors.shape[1])
    field, bias = field_bytes(anchors, held.vectors), -int(anchors.min(initial=0))
    packed = pack(held.vectors, field)
    return [packed_scores(anchor, bias, packed, field) for anchor in anchors]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _rows(lines: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*lines)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The hard negatives of each anchor, one of the rows that ``anchors`` selects, and each of its positives.

    Components are rounded down to whole multiples of 1 / ``scale``. An anchor's
    positives are the POSITIVES other rows of its label with the highest scores;
    for each, the NEGATIVES rows of other labels with the highest scores between
    LEAST_PERCENT and 100 percent of the positive's are returned: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. Equal
    scores go by smaller id. Rows without an id, label or vector, or with a null
    or non-finite component, take no part. Positives without a hard negative,
    and so all of a table with one label, have no row.
    """
    label = F.col(f"`{label_column}`")
    vectors = whole_vectors(rows.where(label.isNotNull()), id_column, vector_column, scale, label=F.xxhash64(label), asking=F.coalesce(anchors, F.lit(False)))
    # Rows of one label are neighbours; chance spreads a common one over several groups.
    place = F.pmod("label", F.lit(1 << 20)) + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    held, parts = in_groups(saved(vectors.withColumn("place", place), "labelled-vectors"), "place")
    held = saved(held, "labelled-groups")
    asked = held.where("asking").select("id", "vector", "label")
    # A few rows per group.
    labels = held.select("group", "label").distinct()

    def of_label(group: Held, queries: pa.RecordBatch) -> pa.RecordBatch:
        found, own = [], group.rows.column("label").to_numpy()
        for anchor, same, scores in zip(queries.column("id").to_pylist(), queries.column("label").to_pylist(), _all_scores(group, queries)):
            others = np.flatnonzero((own == same) & (group.ids != anchor))
            best = others[_first(scores[others], group.ids[others], POSITIVES)]
            found += [(anchor, int(group.ids[i]), int(scores[i])) for i in best]
        return _rows(found, ["anchor_id", "positive_id", "positive_score"])

    positives = ask_groups(held, asked.join(labels, "label"), of_label, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    positives = saved(positives.withColumn("place", place).where(F.col("place") <= POSITIVES).drop("place"), "positives")

    def of_others(group: Held, queries: pa.RecordBatch) -> pa.RecordBatch:
        found, own = [], group.rows.column("label").to_numpy()
        for anchor, same, limits, scores in zip(
            *(queries.column(name).to_pylist() for name in ("id", "label", "limits")), _all_scores(group, queries)
        ):
            for limit in limits:
                fits = np.flatnonzero((own != same) & (scores <= limit) & (100 * scores >= LEAST_PERCENT * limit))
                best = fits[_first(scores[fits], group.ids[fits], NEGATIVES)]
                found += [(anchor, limit, int(group.ids[i]), int(scores[i])) for i in best]
        return _rows(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    # Positives with equal scores have the same negatives, and none can have them below zero.
    limits = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    everywhere = asked.join(limits, "id").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    negatives = ask_groups(held, everywhere, of_others, "anchor_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id"))
    negatives = saved(negatives.withColumn("rank", rank).where(F.col("rank") <= NEGATIVES), "negatives")
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
