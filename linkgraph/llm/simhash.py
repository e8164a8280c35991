"""SimHash fingerprints of texts and an exact search within a Hamming radius.

A text's terms are its runs of three words. Every distinct term votes with the
weight ``1 + ln(count)`` for or against each of 128 bits, as the bits of its
hash say, and the majority decides. Similar texts differ in few bits.

The search cuts fingerprints into ``radius + 2`` blocks. Two fingerprints within
the radius agree on at least two whole blocks, so a table keyed by each choice
of two blocks (a permutation that puts them first) holds every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.tables import in_map, membership_map
from linkgraph.llm.words import mixed, shingle_counts, word_blocks

BITS = 128
TERM_WORDS = 3
RADIUS = 5
# Terms whose votes are laid out at once, so that a very long text needs no more memory.
VOTING_TERMS = 1 << 13


def _majority(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bits for which more than half of the weight votes, as bytes."""
    total = np.zeros(BITS)
    for start in range(0, len(terms), VOTING_TERMS):
        some = terms[start : start + VOTING_TERMS]
        hashes = np.stack([some, mixed(some ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
        total += weights[start : start + VOTING_TERMS] @ np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
    return np.packbits(total > weights.sum(dtype=np.float64) / 2)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 16 bytes per text; null, empty and blank texts give zeros."""
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    for words in word_blocks(texts):
        for row, (terms, counts) in enumerate(shingle_counts(words, TERM_WORDS), words.first_row):
            if len(terms):
                found[row] = _majority(terms, 1 + np.log(counts.astype(np.float32)))
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated cosine of the texts behind two fingerprint rows, from 0 to 1."""
    differing = np.unpackbits(left ^ right, axis=1).sum(axis=1)
    return np.clip(np.cos(np.pi * differing / BITS), 0, 1)


def as_text(found: np.ndarray) -> list[str]:
    """Fingerprint rows in hexadecimal."""
    return [row.tobytes().hex() for row in found]


def add_fingerprints(docs: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as 32 hexadecimal digits; a column of that name is replaced.

    Equal texts have equal fingerprints; null counts as an empty text.
    """

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(as_text(fingerprints(pa.array(texts, pa.string(), from_pandas=True))))

    return docs.withColumn(fingerprint_column, F.pandas_udf(of, "string")(F.col(f"`{text_column}`")))


def _halves(fingerprint: str) -> list[Column]:
    """A hexadecimal fingerprint as two longs."""
    digits = F.unhex(fingerprint)
    return [
        F.conv(F.hex(F.substring(digits, 1 + 8 * i, 8)), 16, -10).cast("long").alias(f"{name}") for i, name in enumerate(("high", "low"))
    ]


def within_radius(queries: DataFrame, documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: ``query, found, distance``.

    Both tables have a ``fingerprint`` column. Each distinct fingerprint is
    searched once, so copies add nothing; nulls match nothing. A pair that
    agrees on several choices of blocks is reported from the first one only.
    """
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = list(zip(edges[:-1], edges[1:]))

    def block(high: str, low: str, start: int, end: int) -> str:
        """Bits start (first) to end of the 128, by shifts of the two halves."""
        parts = []
        for i, half in enumerate((high, low)):
            first, last = max(start, 64 * i), min(end, 64 * (i + 1))
            if first < last:
                mask = (1 << (last - first)) - 1 if last - first < 64 else -1
                parts.append(f"shiftleft(shiftrightunsigned({half}, {64 * (i + 1) - last}) & {mask}L, {end - last})")
        return "(" + " | ".join(parts) + ")"

    choices = list(combinations(range(len(blocks)), 2))

    def tables(rows: DataFrame, name: str) -> DataFrame:
        halves = rows.where("fingerprint is not null").select("fingerprint").distinct().select(*_halves("fingerprint"))
        keys = F.array(
            *(
                F.struct(
                    F.lit(number).alias("choice"),
                    F.xxhash64(F.lit(number), F.expr(block("high", "low", *blocks[i])), F.expr(block("high", "low", *blocks[j]))).alias("key"),
                )
                for number, (i, j) in enumerate(choices)
            )
        )
        return halves.select(F.inline(keys), F.col("high").alias(f"{name}_high"), F.col("low").alias(f"{name}_low"))

    asked = tables(queries, "query")
    wanted = queries.sparkSession.sparkContext.broadcast(membership_map(asked.select("key")))

    def may_meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_map(wanted.value, batch.column("key").to_numpy().view(np.uint64))))

    # Rows of the tables that no query can meet are left out before the exchange.
    held = tables(documents, "found")
    met = asked.join(held.mapInArrow(may_meet, held.schema), ["choice", "key"])
    agree = [
        f"{block('(query_high ^ found_high)', '(query_low ^ found_low)', start, end)} = 0" for start, end in blocks
    ]
    first_choice = F.expr("case " + " ".join(f"when {agree[i]} and {agree[j]} then {n}" for n, (i, j) in enumerate(choices)) + " end")
    distance = F.expr("bit_count(query_high ^ found_high) + bit_count(query_low ^ found_low)")
    text = [
        F.lower(F.concat(*(F.lpad(F.hex(f"{name}_{half}"), 16, "0") for half in ("high", "low")))).alias(name)
        for name in ("query", "found")
    ]
    return (
        met.withColumn("distance", distance)
        .where((F.col("distance") > 0) & (F.col("distance") <= radius))
        .where(F.col("choice") == first_choice)
        .select(*text, "distance")
    )
