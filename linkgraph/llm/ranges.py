"""Cut a table into ranges of a numeric column, so that rows can be numbered or chained in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.settings import shuffle_partitions


def range_number(rows: DataFrame, column: str, parts: int | None = None) -> tuple[Callable[[Column], Column], int]:
    """A function that numbers a value's range, ascending, and how many ranges there may be.

    The ranges hold about as many rows each, one per shuffle partition unless
    ``parts`` is given, by approximate quantiles of the column. Equal values share a range. Unlike
    Spark's own range partitioning the ranges are fixed once, so that totals
    taken per range stay true when the rows are read again.
    """
    parts = parts or shuffle_partitions(rows.sparkSession)
    quantiles = rows.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = sorted(set(quantiles or [0.0]))
    table = F.array(*map(F.lit, splits))
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(splits).bit_length()))))

    def number(value: Column) -> Column:
        # Binary search for how many splits are not above the value; past the end, get() is null.
        return F.aggregate(
            steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at)
        )

    return number, len(splits) + 1
