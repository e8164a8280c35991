"""Pack tokenised documents into fixed-length sequences along a space-filling curve.

A document's distinct tokens, hashed to random directions, sum to a point in a
few dimensions. Points are sorted by their place on a Hilbert curve, so
neighbouring sequences hold documents with similar words. The documents are then
laid end to end in that order and cut every ``length`` ids: only the very end
can be short, and it is cut into lengths that are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.ranges import range_number
from linkgraph.llm.tables import rows_of, saved
from linkgraph.llm.token_ids import default_tokenizer, word_tokenizer
from linkgraph.llm.words import mixed

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
DIMENSIONS = 4
BITS = 9
# Documents whose ids a task holds at once, beside the frame it reads.
FRAME_ROWS = 1000


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of non-negative integer coordinates on a Hilbert curve.

    Coordinates have ``bits`` bits. Consecutive places are neighbouring points.
    """
    x = points.T.astype(np.int64).copy()
    dimensions = len(x)
    # From the coarsest level down, undo the turns and reflections of the sub-cubes.
    for level in range(bits - 1, 0, -1):
        half, low = 1 << level, (1 << level) - 1
        for i in range(dimensions):
            upper = (x[i] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, 0) ^ swap
            if i:
                x[i] ^= swap
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            place = (place << 1) | ((x[i] >> level) & 1)
    return place


def _directions(count: int) -> np.ndarray:
    """A fixed pseudo-random direction for each token id."""
    seeds = np.arange(count * DIMENSIONS, dtype=np.uint64) + np.uint64(1)
    return ((mixed(seeds) >> np.uint64(40)).astype(np.float32) / (1 << 23) - 1).reshape(count, DIMENSIONS) * np.sqrt(3)


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, FRAME_ROWS):
            yield batch.slice(first, FRAME_ROWS)


def _tokenised(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``id, key, count, ids``: ids as 2- or 4-byte numbers, key by the curve and then by chance."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_tokenizer(tokenizer_path) as tokenizer:
            end = np.array([end_id], tokenizer.kind).tobytes()
            directions = _directions(max(tokenizer.full.get_vocab_size(), end_id + 1))
            for batch in _frames(batches):
                ids = [tokenizer.ids(text.as_py()) + end for text in batch.column("text")]
                points = np.zeros((len(ids), DIMENSIONS))
                for row, one in enumerate(ids):
                    present = np.unique(np.frombuffer(one, tokenizer.kind))
                    points[row] = directions[present].sum(axis=0) / np.sqrt(len(present))
                cells = np.clip((points + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                spread = batch.column("chance").to_numpy().view(np.uint64) >> np.uint64(64 - 62 + DIMENSIONS * BITS)
                key = (hilbert_place(cells, BITS) << (62 - DIMENSIONS * BITS)) | spread.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(key),
                        pa.array([len(one) // tokenizer.kind.itemsize for one in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "key", "count", "ids"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    # Copies share a point; chance spreads a large group over several ranges.
    return texts.withColumn("chance", F.xxhash64("id")).mapInArrow(encode, f"id {kind}, key long, count long, ids binary")


def _cuts(total: int, length: int) -> np.ndarray:
    """Starts of the last sequences: what is left after whole ones, in powers of two."""
    starts, at = [], total - total % length
    for size in (1 << bit for bit in range(length.bit_length() - 1, -1, -1)):
        if (total - at) & size:
            starts.append(at)
            at += size
    return np.array([*starts, total], np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids, a power of two.

    One row per piece of a document: its id, ``start`` and ``length`` within
    the document's ids, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. Every document ends in
    ``end_id``, so null and empty texts are one id long. Each row is packed on
    its own, also with a repeated or null id. No documents, no pieces.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    path = tokenizer_path or default_tokenizer()
    with word_tokenizer(path) as tokenizer:
        width = tokenizer.kind
    tokens = saved(_tokenised(rows_of(docs, id=id_column, text=text_column), path, end_id), "tokens")
    range_of, parts = range_number(tokens, "key")
    totals = tokens.groupBy(range_of(F.col("key")).alias("part")).agg(F.sum("count").alias("ids")).orderBy("part").collect()
    ends = np.cumsum([row["ids"] for row in totals], dtype=np.int64)
    begins = {row["part"]: int(end) - row["ids"] for row, end in zip(totals, ends)}
    total = int(ends[-1]) if len(ends) else 0
    tail = _cuts(total, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in _frames(batches):
            rows = []
            for i, (own, count) in enumerate(zip(batch.column("part").to_pylist(), batch.column("count").to_pylist())):
                if own != part:
                    part, at = own, begins[own]
                whole = np.arange(at - at % length + length, min(at + count, tail[0]), length)
                edges = [at, *whole.tolist(), *tail[(tail > at) & (tail < at + count)].tolist(), at + count]
                edges = sorted(set(edges))
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), width).astype("<u4")
                for first, end in zip(edges[:-1], edges[1:]):
                    last = int(np.searchsorted(tail, first, "right")) - 1
                    sequence, offset = (int(tail[0]) // length + last, first - int(tail[last])) if last >= 0 else divmod(first, length)
                    rows.append((i, first - at, end - first, ids[first - at : end - at].tobytes(), count, sequence, offset))
                at += count
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0]))]
                + [pa.array(column, pa.binary() if k == 2 else pa.int64()) for k, column in enumerate(columns[1:])],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            ) if rows else batch.slice(0, 0)

    kind = tokens.schema["id"].dataType.simpleString()
    ordered = tokens.withColumn("part", range_of(F.col("key"))).repartition(parts, "part").sortWithinPartitions("part", "key", "id")
    return ordered.mapInArrow(
        cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_column)
