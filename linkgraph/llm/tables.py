"""Intermediate tables in the shared folder of the session, and small helpers on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.arrays import small_batches, sum_over_tasks
from linkgraph.llm.words import mixed
from linkgraph.settings import scratch_path

# Bits of a membership map as a power of two: 8 MB, whatever the number of keys.
MAP_BITS = 26
# Bits that each key sets, so that few other keys look present by chance.
BITS_PER_KEY = 4


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    The copy survives lost executors, cuts the plan's lineage and lets Spark see
    the table's true size when it chooses joins. Rows go through Python in
    small batches meanwhile.
    """
    path = scratch_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(docs: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns under fixed names, so no other column can clash."""
    return docs.select(*(F.col(f"`{source}`").alias(name) for name, source in columns.items()))


def free_name(rows: DataFrame, name: str) -> str:
    """A name for a passing column that no column of the table has."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _places(keys: np.ndarray) -> list[np.ndarray]:
    """The bits of each unsigned 64-bit key."""
    return [(mixed(keys + np.uint64(i)) >> np.uint64(64 - MAP_BITS)).astype(np.int64) for i in range(BITS_PER_KEY)]


def membership_map(keys: DataFrame) -> np.ndarray:
    """A fixed-size bit map of the 64-bit keys in the first column: a key with an unset bit is surely absent.

    It only spares work on rows that cannot match; exact conditions must follow.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(1 << (MAP_BITS - 3), np.uint8)
        for batch in batches:
            for places in _places(batch.column(0).to_numpy().view(np.uint64)):
                np.bitwise_or.at(found, places >> 3, (128 >> (places & 7)).astype(np.uint8))
        return found

    return sum_over_tasks(keys, mark, 1 << (MAP_BITS - 3), bits=True)


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys may be in a membership map."""
    present = np.ones(len(keys), bool)
    for places in _places(keys):
        present &= (bits[places >> 3] >> (7 - (places & 7))) & 1 == 1
    return present
