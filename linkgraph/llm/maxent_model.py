"""A hashed maximum-entropy language model with class-factored softmax.

The chance of a word is that of its class after the words before it, times the
word's share of its class. Classes are the most frequent words, one each, and
the rest by their endings, so that any word has one. A softmax over the classes
sums hashed weights of the previous word, the one before it (skipping one) and
both together. A word's share of its class follows from counts over the whole
training text; one unknown word per class keeps mass for new words.

Weights are trained in rounds. In each, every task starts from the shared
weights, learns from its part of the round's documents in small batches, and
the changes are averaged over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.arrays import sum_over_tasks
from linkgraph.llm.tables import rows_of, saved
from linkgraph.llm.words import Words, mixed, word_blocks

# Classes: frequent words, then word endings.
FREQUENT = 32
ENDINGS = 32
CLASSES = FREQUENT + ENDINGS
# Weight rows of each of the three kinds of features.
FEATURES = 1 << 13
# Frequent words whose counts every task holds (12 MB); rarer ones are joined.
SHARED_WORDS = 1 << 20
ROUNDS = 2
BATCH = 4096
LEARNING_RATE = 0.5
# Added to every count, one unknown word included.
PSEUDO_COUNT = 0.1

# The token after a text's last word.
END = np.uint64(0x454E44)


class Vocabulary(NamedTuple):
    """What every task knows of the words of the training text."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    single: np.ndarray  # hashes with a class of their own, sorted
    class_share: np.ndarray  # log10 of each class's part of the base distribution
    total: int
    distinct: int

    def log_share(self, counts: np.ndarray | float) -> np.ndarray:
        """log10 of the base chance of a word with that count."""
        return np.log10((counts + PSEUDO_COUNT) / (self.total + PSEUDO_COUNT * (self.distinct + 1)))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some rows with the end tokens, each one's ending, and the rows' bounds."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.int64)
    # Letters of either case end a word alike.
    last, before = (np.where((x >= 65) & (x <= 90), x + 32, x) for x in (last, before))
    endings = (mixed((before << 8 | last).astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, np.insert(endings, words.bounds[1:], 0), words.bounds + np.arange(len(words.bounds))


def _contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The three weight rows of each token; the end token also stands before a text."""
    previous = np.concatenate([[END], tokens[:-1]])
    skipped = np.concatenate([[END, END], tokens])[: len(tokens)]
    skipped[bounds[:-1]] = END
    mask = np.uint64(FEATURES - 1)
    return np.stack(
        [
            mixed(previous) & mask,
            (mixed(skipped + np.uint64(1)) & mask) + np.uint64(FEATURES),
            (mixed(previous * np.uint64(3) ^ skipped) & mask) + np.uint64(2 * FEATURES),
        ]
    ).astype(np.int64)


def _classes(tokens: np.ndarray, endings: np.ndarray, single: np.ndarray) -> np.ndarray:
    if not len(single):
        return FREQUENT + endings
    place = np.minimum(np.searchsorted(single, tokens), len(single) - 1)
    return np.where(single[place] == tokens, place, FREQUENT + endings)


def _softmax(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    scores = weights[contexts[0]]
    scores += weights[contexts[1]]
    scores += weights[contexts[2]]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _learn(weights: np.ndarray, slopes: np.ndarray, contexts: np.ndarray, classes: np.ndarray) -> None:
    """One step down the gradient of a batch, with a rate for each weight row."""
    errors = _softmax(weights, contexts)
    errors[np.arange(len(classes)), classes] -= 1
    for rows in contexts:
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        gradient = np.add.reduceat(errors[order], first, axis=0)
        touched = ordered[first]
        slopes[touched] += (gradient**2).mean(axis=1)
        weights[touched] -= LEARNING_RATE * gradient / np.sqrt(slopes[touched] + 1)[:, None]


def _count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending``, ``count`` over all texts, end tokens included."""

    def totals(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, endings = (np.concatenate(column) for column in zip(*parts))
        words, first, counts = np.unique(tokens, return_index=True, return_counts=True)
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(words.view(np.int64)), "ending": pa.array(endings[first]), "count": pa.array(counts.astype(np.int64))}
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                parts.append(_tokens(words)[:2])
                size += len(parts[-1][0])
                if size > 2_000_000:
                    yield totals(parts)
                    parts, size = [], 0
        if parts:
            yield totals(parts)

    found = texts.mapInArrow(count, "word long, ending long, count long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The shared part of the counts, and the least count of a shared word."""
    sizes = counts.groupBy(F.least("count", F.lit(100_000)).alias("count")).agg(F.count("*").alias("words")).orderBy("count")
    at_least, least = 0, 100_001
    for row in reversed(sizes.collect()):
        at_least += row["words"]
        if at_least > SHARED_WORDS:
            break
        least = row["count"]
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    frequent = counts.where(F.col("count") >= least).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    held = frequent["count"].to_numpy()
    order = np.argsort(words)
    single = np.sort(words[np.lexsort((words, -held))[:FREQUENT]])
    alone = counts.where(F.col("word").isin(single.view(np.int64).tolist())) if len(single) else counts.limit(0)
    masses = np.full(CLASSES, PSEUDO_COUNT)
    for row in alone.collect():
        masses[int(np.searchsorted(single, np.uint64(row["word"] % (1 << 64))))] = row["count"] + PSEUDO_COUNT
    rest = counts.where(~F.col("word").isin(single.view(np.int64).tolist())) if len(single) else counts
    for row in rest.groupBy("ending").agg((F.sum("count") + PSEUDO_COUNT * F.count("*")).alias("mass")).collect():
        masses[FREQUENT + row["ending"]] += row["mass"]
    total = total or 0
    share = np.log10(masses / (total + PSEUDO_COUNT * (distinct + 1)))
    return Vocabulary(words[order], held[order], single, share, total, distinct), least


def _train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of all features, from every text once."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(vocabulary)
    size = 3 * FEATURES * CLASSES
    weights = np.zeros((3 * FEATURES, CLASSES), np.float32)
    # Start from the classes' own frequencies.
    weights += vocabulary.class_share.astype(np.float32) * np.float32(np.log(10) / 3)
    for part in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            own, slopes, learned = start.value.copy(), np.zeros(3 * FEATURES, np.float32), 0
            for batch in batches:
                for words in word_blocks(batch.column("text")):
                    tokens, endings, bounds = _tokens(words)
                    contexts, classes = _contexts(tokens, bounds), _classes(tokens, endings, known.value.single)
                    for at in range(0, len(tokens), BATCH):
                        _learn(own, slopes, contexts[:, at : at + BATCH], classes[at : at + BATCH])
                    learned += len(tokens)
            # Each task counts by its number of tokens; the last value is that number.
            change = (own - start.value).ravel() * np.float32(learned / 1e6)
            return np.append(change, np.float32(learned / 1e6))

        total = sum_over_tasks(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part), learn, size + 1)
        if total[-1] > 0:
            weights = weights + (total[:-1] / total[-1]).reshape(weights.shape).astype(np.float32)
    return weights


def score_texts(
    docs: DataFrame, held_out_column: str = "held_out", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Train on the documents that aren't held out and score all of them.

    Tokens are words split at ASCII white space, A-Z in lower case, and one end
    token per text; null and empty texts have just that. Returns a row per
    document: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens of the
    training text), ``train_tokens``, ``base_score`` (log10 chance by smoothed
    word counts alone) and ``score`` (log10 chance by the model). A null in
    ``held_out`` counts as held out. Rows are scored one by one, so repeated or
    null ids do no harm. Without training text all words are unknown.
    """
    texts = rows_of(docs, id=id_column, text=text_column, held_out=held_out_column).withColumn(
        "held_out", F.coalesce("held_out", F.lit(True))
    )
    training = texts.where("not held_out").select("text")
    counts = saved(_count_words(training), "word-counts")
    vocabulary, least = _vocabulary(counts)
    sc = docs.sparkSession.sparkContext
    known, trained = sc.broadcast(vocabulary), sc.broadcast(_train(training, vocabulary))
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weights = known.value, trained.value
        for batch in batches:
            rows = []
            for words in word_blocks(batch.column("text")):
                tokens, endings, bounds = _tokens(words)
                contexts, classes = _contexts(tokens, bounds), _classes(tokens, endings, held.single)
                gains = np.empty(len(tokens))
                for at in range(0, len(tokens), BATCH):
                    chosen = classes[at : at + BATCH]
                    chances = _softmax(weights, contexts[:, at : at + BATCH])[np.arange(len(chosen)), chosen]
                    gains[at : at + BATCH] = np.log10(np.maximum(chances, 1e-30)) - held.class_share[chosen]
                place = np.minimum(np.searchsorted(held.words, tokens), max(len(held.words) - 1, 0))
                shared = held.words[place] == tokens if len(held.words) else np.zeros(len(tokens), bool)
                base = np.where(shared, held.log_share(held.counts[place]), 0.0) if len(held.words) else np.zeros(len(tokens))
                for start, end in zip(bounds[:-1], bounds[1:]):
                    rare, times = np.unique(tokens[start:end][~shared[start:end]], return_counts=True)
                    rows.append(
                        (
                            int(end - start), int(shared[start:end].sum()), float(base[start:end].sum()), float(gains[start:end].sum()),
                            rare.view(np.int64), times,
                        )
                    )
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "held_out", "n_tokens", "n_shared", "base", "gain", "rare", "times"],
            )

    scored = saved(
        texts.mapInArrow(
            score,
            f"id {kind}, held_out boolean, n_tokens long, n_shared long, base double, gain double, rare array<long>, times array<long>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "word-scores",
    )
    # Rare words find their counts by a join; what finds none is unknown.
    size = vocabulary.total + PSEUDO_COUNT * (vocabulary.distinct + 1)
    found = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("one"))
        .select("row", F.col("one.rare").alias("word"), F.col("one.times").alias("times"))
        .join(counts.where(F.col("count") < least).select("word", "count"), "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_rare"),
            F.sum(F.col("times") * F.log10((F.col("count") + PSEUDO_COUNT) / F.lit(size))).alias("rare_base"),
        )
    )
    n_known = F.col("n_shared") + F.coalesce("n_rare", F.lit(0))
    unknown = float(vocabulary.log_share(0))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + (F.col("n_tokens") - n_known) * F.lit(unknown)
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )
