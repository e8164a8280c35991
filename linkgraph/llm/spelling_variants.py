"""Group spelling variants: words that one inserted, deleted or replaced character turns into each other.

Words are compared by their bigrams, put in one order from rare to common. A
word's prefix is its three rarest bigrams (with all equals of the third), and its
pivots are two bigrams of the prefix that do not overlap, chosen by dynamic
programming so that few words share them. An edit spares one of the two. So of
two near words the one whose prefix ends earlier in the order has a pivot in the
other's prefix, at the same place from the start or from the end of the word.

A pivot's place is checked by what lies on its far side from the edit, which must
be equal, and by half of what lies on the other side: the edit is in one of the
halves, so the other one is equal too. Pairs that meet this way are verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.arrays import sum_over_tasks
from linkgraph.llm.tables import rows_of, saved
from linkgraph.llm.words import mixed

MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a near word that occurs this many times as often.
RATIO = 10
# Below this length a word has no two bigrams apart among three.
SHORTEST = 4
# Bigrams of a word's prefix: the fewest that always hold two apart.
PREFIX = 3
# How much rarer one more known character makes a start or an end of a word.
RARER = 8.0
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

# Latin-1 letters, with A-Z in lower case; all other characters end a word.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256)
)
# A character counts by the last 8 bits of its code point, a bigram by 16.
_BIGRAMS = 1 << 16


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word of Latin letters (to U+00FF) occurs in all texts.

    Only A-Z are put in lower case. Shorter and rarer words are left out; null
    and empty texts have none. Each task adds up its own words before they are
    exchanged, so a word that fills the corpus is no burden.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update([word for word in words if len(word) >= min_length])
                if len(counts) >= COUNTED_WORDS:
                    yield _counted(counts)
                    counts.clear()
        if counts:
            yield _counted(counts)

    found = rows_of(docs, text=text_column).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"word": pa.array([word.decode("latin-1") for word in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())}
    )


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, code points as one line per word) for the words of each length."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths >= SHORTEST]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, codes[starts[rows][:, None] + np.arange(length)]


def _bigrams(chars: np.ndarray) -> np.ndarray:
    return (chars[:, :-1] & 255) << 8 | chars[:, 1:] & 255


def _heads(chars: np.ndarray) -> np.ndarray:
    """A hash of the first 0, 1, 2 ... characters of each word."""
    powers = np.cumprod(np.full(chars.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    sums = np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers, axis=1)
    return np.pad(mixed(sums), ((0, 0), (1, 0)))


def _intact_parts(
    heads: np.ndarray, tails: np.ndarray, lines: np.ndarray, places: np.ndarray, other: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines, keys) of what an edit behind a bigram leaves: all up to its end, and half of the rest.

    The halves are those of the word itself, or with ``other`` those of a near
    word, whose rest is a character shorter or longer, or of equal length and
    then cut like one of these.
    """
    ends = places + 2
    rests = heads.shape[1] - 1 - ends
    for rest in (rests - 1, rests + 1) if other else (rests,):
        half = np.maximum(rest, 0) // 2
        fits = (rest >= 0) & (rest - half <= rests)
        own, end, half = lines[fits], ends[fits], half[fits]
        yield own, mixed(heads[own, end + half])
        yield own, mixed(heads[own, end] + mixed(tails[own, rest[fits] - half] + np.uint64(1)))
    if other:
        # Nothing follows the bigram, and nothing did in the near word.
        own = lines[rests == 0]
        yield own, mixed(heads[own, -1])


def _bigram_counts(words: DataFrame) -> np.ndarray:
    """In how many places of all distinct words each bigram stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(_BIGRAMS, np.int64)
        for batch in batches:
            for _, chars in _by_length(batch.column(0)):
                total += np.bincount(_bigrams(chars).ravel(), minlength=_BIGRAMS)
        return total

    return sum_over_tasks(words.select("word"), count, _BIGRAMS)


def _pivots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each line that do not overlap, so that few words share their start or end.

    ``counts`` tells how common the bigram of each place is, infinite outside the prefix.
    """
    known = RARER ** -np.minimum(np.arange(counts.shape[1]), 100)
    first, second = counts * known, counts * known[::-1]
    # The best first pivot up to each place, then the best sum with a second one two places on.
    lightest = np.minimum.accumulate(first, axis=1)
    last = np.argmin(second[:, 2:] + lightest[:, :-2], axis=1) + 2
    early = np.where(np.arange(counts.shape[1]) <= last[:, None] - 2, first, np.inf)
    return np.argmin(early, axis=1), last


def _met_words(words: DataFrame) -> DataFrame:
    """``a, b``: words where a pivot of one meets the prefix of the other; pairs may repeat."""
    counts = _bigram_counts(words)
    order = np.empty(_BIGRAMS, np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(_BIGRAMS)
    shared = words.sparkSession.sparkContext.broadcast((counts, order))

    def keys(name: str, asking: bool) -> DataFrame:
        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, order = shared.value
            for batch in batches:
                for rows, chars in _by_length(batch.column(0)):
                    bigrams = _bigrams(chars)
                    ranks = order[bigrams]
                    last = np.partition(ranks, PREFIX - 1, axis=1)[:, PREFIX - 1]
                    prefix = ranks <= last[:, None]
                    if asking:
                        first, second = _pivots(np.where(prefix, counts[bigrams], np.inf))
                        lines = [np.arange(len(rows))] * 2
                    else:
                        held, first = np.nonzero(prefix)
                        second, lines = first, [held] * 2
                    heads, tails = _heads(chars), _heads(chars[:, ::-1])
                    found = [
                        *_intact_parts(heads, tails, lines[0], first, asking),
                        *_intact_parts(tails, heads, lines[1], bigrams.shape[1] - 1 - second, asking),
                    ]
                    own, key = (np.concatenate(column) for column in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(last[own].astype(np.int32)), batch.column(0).take(pa.array(rows[own]))],
                        ["key", f"{name}_last", name],
                    )

        return words.select("word").mapInArrow(describe, f"key long, {name}_last int, {name} string")

    return keys("a", True).join(keys("b", False), "key").where("a_last <= b_last and a <> b").select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of distinct words one edit apart, in both directions.

    Words of fewer than four characters are too short to tell and have no pairs;
    null words are ignored.
    """
    met = _met_words(saved(words.where("word is not null").select("word").distinct(), "distinct-words"))
    near = met.where((F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1))
    near = saved(near.select(F.least("a", "b").alias("word"), F.greatest("a", "b").alias("near")).distinct(), "near-words")
    return near.union(near.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead; every step doubles the way."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        # A form is RATIO times as frequent as its word, so ways are short and never circular.
        following = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        if roots.join(following, F.col("root") == F.col("at"), "left_semi").isEmpty():
            return roots
        roots = saved(
            roots.join(following, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root")),
            "word-roots",
        )


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Find the usual form of each word of a table ``word, n`` of distinct words.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least ``ratio``
    times as often, with its count ``form_n``; else both are null. ``root`` is
    where forms of forms end, the word itself without one. No words, no rows.
    """
    words = saved(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    found = saved(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            usual["near"].alias("form"),
            (-usual["n"]).cast("long").alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
