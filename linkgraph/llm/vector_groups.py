"""Vectors of whole numbers in groups of bounded size that queries are sent to.

A search sends each query to the groups that may hold an answer. A task takes
the rows of one group into memory, then answers the group's queries one batch
after another, so neither all vectors nor all queries ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.ranges import range_number

# Groups of a table, until they reach GROUP_ROWS rows each; larger tables have more groups.
GROUPS = 64
GROUP_ROWS = 32_768


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int, **others: Column) -> DataFrame:
    """``id, vector`` and the columns of ``others``; each component x becomes floor(scale * x).

    Rows without an id, without a vector, or with a null, NaN or infinite
    component are left out.
    """
    vector, no_number = F.col(f"`{vector_column}`"), (float("inf"), float("-inf"), float("nan"))
    whole = F.forall(vector, lambda x: x.isNotNull() & ~x.cast("double").isin(*no_number))
    return rows.where(whole & F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")).alias("vector"),
        *(column.alias(name) for name, column in others.items()),
    )


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column as rows of a matrix; shorter vectors are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def to_width(vectors: np.ndarray, width: int) -> np.ndarray:
    """Fill rows with zeros, or cut components that have no partner on the other side."""
    vectors = vectors[:, :width]
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def in_groups(rows: DataFrame, place: str) -> tuple[DataFrame, int]:
    """Add ``group``, by ranges of a numeric column that hold about as many rows each, and count the groups."""
    parts = max(GROUPS, -(-rows.count() // GROUP_ROWS))
    group_of, parts = range_number(rows, place, parts)
    return rows.withColumn("group", group_of(F.col(place))), parts


class Held(NamedTuple):
    """The rows of one group, in the order of their ``place``."""

    ids: np.ndarray
    vectors: np.ndarray
    rows: pa.Table


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Consecutive rows of one group that all ask or all don't."""
    for batch in batches:
        group = batch.column("group").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        edges = [0, *(np.flatnonzero((np.diff(group) != 0) | (asks[1:] != asks[:-1])) + 1).tolist(), len(group)]
        for start, end in zip(edges[:-1], edges[1:]):
            if end > start:
                yield int(group[start]), bool(asks[start]), batch.slice(start, end - start)


def ask_groups(
    held: DataFrame, queries: DataFrame, answer: Callable[[Held, pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Give each group's queries, in batches, to ``answer`` together with the group's rows.

    ``held`` has ``group, place, id, vector``, ``queries`` has ``group, id,
    vector``, and both may have more columns, which the other side fills with
    nulls.
    """
    both = held.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, whole = None, [], None
        for group, asks, rows in _runs(batches):
            if group != current:
                current, parts, whole = group, [], None
            if not asks:
                parts.append(rows)
            elif parts:
                if whole is None:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    whole = Held(table.column("id").to_numpy(), matrix(table.column("vector").combine_chunks()), table)
                yield answer(whole, rows)

    return both.repartition("group").sortWithinPartitions("group", "asks", "place", "id").mapInArrow(meet, schema)
