"""Find benchmark questions and answers inside documents with one automaton.

Both sides are normalised to lower-case words of letters, digits and non-ASCII
characters with one space between them. Every window of consecutive benchmark
words is a pattern of an Aho-Corasick automaton, so one pass over a text finds
all windows at once. Matches are mapped back to code points of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from linkgraph.llm.tables import rows_of, saved
from linkgraph.llm.words import ALPHANUMERIC

WINDOW_WORDS = 13
# Bytes of patterns in one automaton (some 40 times that in memory); more take further passes.
PATTERN_BYTES = 4_000_000

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if ALPHANUMERIC[b] else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


def _as_pattern(words: list[bytes]) -> str:
    # One character per byte keeps the automaton's alphabet and the texts small.
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _automata(benchmark: DataFrame, window: int) -> Iterator[ahocorasick.Automaton]:
    """Automata of bounded size that together hold every window of every item."""
    patterns: dict[str, tuple[int, set]] = {}
    size = 0
    for item in benchmark.toLocalIterator():
        words = normal_words(item["text"])
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            key = _as_pattern(part)
            size += 0 if key in patterns else len(key)
            patterns.setdefault(key, (len(part), set()))[1].add(item["id"])
        if size > PATTERN_BYTES:
            yield _automaton(patterns)
            patterns, size = {}, 0
    yield _automaton(patterns)


def _automaton(patterns: dict[str, tuple[int, set]]) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for pattern, (length, items) in patterns.items():
        built.add_word(pattern, (length, tuple(items)))
    built.make_automaton()
    return built


def _char_spans(text: str, ranges: np.ndarray) -> list[dict[str, int]]:
    """Word ranges of a text as code point spans."""
    found = []
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    inside = ALPHANUMERIC[data]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    for first, end in ranges.tolist():
        found.append({"start": int(chars[starts[first]]), "end": int(chars[ends[end - 1]])})
    return found


def _hit_ranges(hit: np.ndarray) -> np.ndarray:
    """Runs of hit words as (first, end) rows."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def scan_for_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    keep_text: bool = True,
) -> DataFrame:
    """Add what each text shares with the benchmark, as the column ``overlap``.

    ``overlap`` has ``n_words``, ``n_hit`` (words inside any matching window),
    ``spans`` (code points, merged) and ``items`` (sorted distinct ids). An item
    shorter than a window counts as a whole; null, empty and wordless texts
    match nothing on either side. Items without an id mark words but aren't
    listed. A column named ``overlap`` is replaced. Without ``keep_text`` the
    text is left out of the result. Benchmarks beyond PATTERN_BYTES are
    searched in several passes, each over all documents.
    """
    items = rows_of(benchmark, id=item_column, text=item_text_column)
    overlap = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
            T.StructField("items", T.ArrayType(items.schema["id"].dataType)),
        ]
    )
    sc = docs.sparkSession.sparkContext
    rows = docs.drop("overlap")
    passes = _automata(items, window)
    current = next(passes)
    while current is not None:
        following = next(passes, None)
        last = following is None
        rows = _scanned(rows, sc.broadcast(current), text_column, overlap, keep_text or not last)
        if not last:
            rows = saved(rows, "benchmark-scan")
        current = following
    return rows


def _scanned(rows: DataFrame, automaton: Broadcast, text_column: str, overlap: T.StructType, keep_text: bool) -> DataFrame:
    """One pass over all texts; findings of earlier passes in ``overlap`` are merged."""
    others = [f for f in rows.schema if f.name != "overlap" and (keep_text or f.name != text_column)]
    again = "overlap" in rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton.value
        for batch in batches:
            earlier = batch.column("overlap").to_pylist() if again else [None] * len(batch)
            found = [_overlap(text.as_py(), search, before) for text, before in zip(batch.column(text_column), earlier)]
            kind = pa.struct(
                [
                    ("n_words", pa.int64()),
                    ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(to_arrow_type(overlap["items"].dataType.elementType))),
                ]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.array(found, kind)], [f.name for f in others] + ["overlap"]
            )

    return rows.mapInArrow(scan, T.StructType([*others, T.StructField("overlap", overlap)]))


def _overlap(text: str | None, search: ahocorasick.Automaton, before: dict | None) -> dict:
    """The overlap of one text, joined with what an earlier pass found in it."""
    words = normal_words(text)
    matches = list(search.iter(_as_pattern(words))) if words and len(search) else []
    if not matches and before is not None:
        return before
    found = {"n_words": len(words), "n_hit": 0, "spans": [], "items": []}
    if matches:
        hit = np.zeros(len(words), bool)
        items = set()
        # A pattern ends on the space after its last word.
        spaces = np.cumsum([len(word) + 1 for word in words])
        for end, (length, ids) in matches:
            last = int(np.searchsorted(spaces, end))
            hit[last - length + 1 : last + 1] = True
            items.update(ids)
        if before is not None:
            items.update(before["items"])
            hit |= _hit_words(text, before["spans"], len(words))
        found["n_hit"] = int(hit.sum())
        found["spans"] = _char_spans(text, _hit_ranges(hit))
        found["items"] = sorted(item for item in items if item is not None)
    return found


def _hit_words(text: str, spans: list[dict[str, int]], count: int) -> np.ndarray:
    """Code point spans of whole words as a mask over the text's words."""
    hit = np.zeros(count, bool)
    for span in spans:
        first = len(normal_words(text[: span["start"]]))
        hit[first : first + len(normal_words(text[span["start"] : span["end"]]))] = True
    return hit
