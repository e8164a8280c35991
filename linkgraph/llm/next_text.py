"""Bring each document together with the one that follows it in id order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.ranges import range_number
from linkgraph.llm.tables import rows_of

# Documents that are handled at once.
FRAME_ROWS = 500


def map_with_next(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Apply ``compute`` to runs of documents by ascending id; after the last comes the first.

    ``compute`` takes some consecutive rows ``id, text`` and returns a row for
    each but the last, which only shows what follows. Documents are cut into id
    ranges by approximate quantiles. The first one of each range also goes to
    the end of the range before, so every row is exchanged about once and no
    order over the whole table is needed. Ids must be distinct numbers without
    nulls. One document follows itself. Other columns are ignored.
    """
    rows = rows_of(docs, id=id_column, text=text_column)
    range_of, parts = range_number(rows.select("id"), "id")
    placed = rows.withColumn("part", range_of(F.col("id")))
    firsts = placed.groupBy("part").agg(F.min("id").alias("first")).orderBy("part").collect()
    before = [(row["first"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)]
    # One row per range.
    ends = F.broadcast(docs.sparkSession.createDataFrame(before, "first long, before int"))
    guests = rows.join(ends, F.col("id") == F.col("first")).select("id", "text", F.col("before").alias("part"), F.lit(True).alias("guest"))
    placed = placed.select("id", "text", "part", F.lit(False).alias("guest")).union(guests)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start in range(0, batch.num_rows, FRAME_ROWS):
                frame = batch.slice(start, FRAME_ROWS)
                if last is not None:
                    frame = pa.concat_batches([last, frame])
                last = frame.slice(frame.num_rows - 1)
                if frame.num_rows > 1:
                    # A guest only ends its range; it is reported where it is at home.
                    own = ~np.asarray(frame.column("guest").to_numpy(zero_copy_only=False)[:-1], bool)
                    yield compute(frame.select(["id", "text"])).filter(pa.array(own))

    return placed.repartition(parts, "part").sortWithinPartitions("part", "guest", "id").mapInArrow(chained, schema)
