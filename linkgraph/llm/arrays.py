"""Arrays and row batches that pass between Spark and Python."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Numbers that travel as one row.
ROW_VALUES = 1 << 14
# Bytes of rows that a task hands to Python at once; one longer row travels alone.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the batches of the jobs run inside by bytes, as texts differ in length a thousandfold."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def free_memory() -> None:
    """Give a worker's unused memory back to the system, where it can.

    Workers wait for further tasks, and would keep what their largest one took.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for row, values in totals.items():
        if values.any():
            # Whole numbers take the smallest type that holds them.
            packed = values if values.dtype.kind == "f" else values.astype(np.min_scalar_type(int(values.max())))
            yield pa.RecordBatch.from_pydict(
                {"row": pa.array([row], pa.int32()), "type": [packed.dtype.str], "data": pa.array([packed.tobytes()], pa.binary())}
            )


def sum_over_tasks(
    rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, bits: bool = False
) -> np.ndarray:
    """Apply ``of_task`` to the batches of each partition and add up the arrays it returns.

    Arrays hold ``size`` floats or non-negative integers. They are added in
    pieces on the executors; the driver receives one array, whatever the input.
    With ``bits`` the arrays are bytes of bits, and a bit is set if any task set it.
    """
    schema = "row int, type string, data binary"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = of_task(batches)
        yield from _rows({i: total[start : start + ROW_VALUES] for i, start in enumerate(range(0, size, ROW_VALUES))})
        del total
        free_memory()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, kind, data in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.frombuffer(data, kind)
                if bits:
                    totals[row] = totals[row] | values if row in totals else values
                else:
                    wide = np.float64 if values.dtype.kind == "f" else np.int64
                    totals[row] = totals.get(row, 0) + values.astype(wide)
        yield from _rows(totals)

    total = np.zeros(size, np.uint8 if bits else np.float64)
    with small_batches(rows.sparkSession):
        for row in rows.mapInArrow(split, schema).repartition("row").mapInArrow(add, schema).toLocalIterator():
            values = np.frombuffer(row["data"], row["type"])
            total[row["row"] * ROW_VALUES : row["row"] * ROW_VALUES + len(values)] = values
    return total
