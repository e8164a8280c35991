"""Words of whole texts as hashed numpy arrays, for use inside Spark tasks.

Texts arrive as Arrow strings. Their UTF-8 bytes are split and hashed by array
operations over blocks of rows, so no Python object is made per word and memory
stays near a few times the block size plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; small enough for the arrays to stay in cache.
BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256, dtype=np.uint8)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# Word bytes: everything but the ASCII white space characters.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Word bytes: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = (
    ((_FOLDED >= 0x30) & (_FOLDED <= 0x39)) | ((_FOLDED >= 0x61) & (_FOLDED <= 0x7A)) | (_FOLDED >= 0x80)
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a bijection, so no new collisions)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mixed(_FOLDED.astype(np.uint64) + np.uint64(1))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """The words of some consecutive rows, in order."""

    first_row: int
    hashes: np.ndarray  # uint64, one per word; case of A-Z ignored
    bounds: np.ndarray  # words of the i-th row: hashes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # byte offsets of the words within ``data``
    ends: np.ndarray
    data: np.ndarray  # the rows' UTF-8 bytes


def utf8_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of an Arrow string array; null counts as empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_blocks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Split and hash the words of every row, in blocks of rows."""
    offsets, data = utf8_rows(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), rows)
        block = data[offsets[row] : offsets[last]]
        if len(block) > 2 * BLOCK_BYTES:
            yield _long_row(row, block, word_bytes)
        else:
            yield _words(row, offsets[row : last + 1] - offsets[row], block, word_bytes)
        row = last


def _long_row(row: int, data: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of one very long text, found block by block; blocks end between words."""
    found, at = [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(~word_bytes[data[end : end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK_BYTES
        end = min(end, len(data))
        part = _words(row, np.array([0, end - at]), data[at:end], word_bytes)
        found.append((part.hashes, part.starts + at, part.ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(columns) for columns in zip(*found))
    return Words(row, hashes, np.array([0, len(hashes)]), starts, ends, data)


def _words(first_row: int, offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray) -> Words:
    size = len(data)
    inside = np.zeros(size + 1, bool)
    np.take(word_bytes, data, out=inside[:size])
    opens = inside[:size].copy()
    opens[1:] &= ~inside[: size - 1]
    closes = inside[:size] & ~inside[1:]
    # A row's end also ends a word, and the next row's first word byte opens one.
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = _powers_to(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:size], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(first_row, hashes, np.searchsorted(starts, offsets), starts, ends, data)


def _sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = (total ^ hashes[i : i + count]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(28)
    return total


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    runs = _sequence_hashes(words.hashes, length) if len(words.hashes) >= length else None
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= length:
            ordered = np.sort(runs[start : end - length + 1])
            fresh = np.empty(len(ordered), bool)
            fresh[0] = True
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            yield ordered[fresh]
        elif end > start:
            yield _sequence_hashes(words.hashes[start:end], end - start)
        else:
            yield np.zeros(0, np.uint64)


def shingle_counts(words: Words, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's distinct shingles, as in ``shingle_sets``, with how often they occur."""
    runs = _sequence_hashes(words.hashes, length) if len(words.hashes) >= length else None
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= length:
            ordered = np.sort(runs[start : end - length + 1])
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            yield ordered[first], np.diff(first, append=len(ordered))
        elif end > start:
            yield _sequence_hashes(words.hashes[start:end], end - start), np.ones(1, np.int64)
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
