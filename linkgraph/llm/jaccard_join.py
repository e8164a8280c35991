"""Near duplicates by an exact Jaccard join on word shingles.

Two texts whose shingle sets have a Jaccard similarity of at least t share a
token among the first ``n - ceil(t * n) + 1`` tokens of both sets, whatever
order all tokens are put in. Several orders are used, each rarest first (by a
fixed-size count of every shingle in the corpus) with its own tie-breaking:

1. Texts with equal shingle sets form one class; from here on a class is one row.
2. Classes that share a prefix token under the first order become candidates.
3. A candidate pair stays only if the prefixes under every further order also
   share a token, and if sizes and token histograms allow enough overlap.
4. The pairs left are verified on the whole sets.

Candidates of one token are not paired all with all. In each round a few
members per token, the centres, are compared with the others; links found join
components, and only members of different components are compared later. Each
pair is thus either compared or already known to be connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.arrays import free_memory, sum_over_tasks
from linkgraph.llm.components import connected_components
from linkgraph.llm.tables import in_map, membership_map, rows_of, saved
from linkgraph.llm.words import mixed, shingle_sets, word_blocks

# Counters of the shingle frequency table, as a power of two: 4 million of 2 bytes.
COUNTER_BITS = 22
# Token orders that a pair must pass.
ORDERS = 3
# Cells of the histogram that bounds how far two sets can overlap.
CELLS = 256
MAX_CELL = 255
# Members per token that are compared with all others: in the first round, and times this in each next.
CENTRE_GROWTH = 16


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    for words in word_blocks(batch.column("text")):
        yield from shingle_sets(words, length)


def _filled_sets(batches: Iterator[pa.RecordBatch], length: int, wanted: Broadcast) -> Iterator[list[np.ndarray]]:
    """The shingle sets, batch by batch, of texts that may be the first of a wanted class."""
    for batch in batches:
        rows = batch.filter(pa.array(in_map(wanted.value, batch.column("key").to_numpy().view(np.uint64))))
        yield [shingles for shingles in _sets(rows, length) if len(shingles)]
    free_memory()


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit digest of a whole shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _commonness(texts: DataFrame, length: int, firsts: Broadcast) -> np.ndarray:
    """How far each counter of the fixed-size shingle count lies above the mean."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(1 << COUNTER_BITS, np.int32)
        for sets in _filled_sets(batches, length, firsts):
            for shingles in sets:
                totals[_places(shingles)] += 1
        return totals

    counts = sum_over_tasks(texts, count, 1 << COUNTER_BITS)
    mean = counts.mean()
    return np.clip(16 * (counts - mean) / np.sqrt(mean + 1) + 1024, 0, 65535).astype(np.uint16)


def _prefix(shingles: np.ndarray, common: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The tokens that a similar set must touch under one of the token orders, in that order."""
    size = len(shingles) - (percent * len(shingles) + 99) // 100 + 1
    ties = mixed(shingles + np.uint64(order)) >> np.uint64(16)
    rank = (common[_places(shingles)].astype(np.uint64) << np.uint64(48)) | ties
    return shingles[np.argsort(rank)[:size]]


def _class_members(texts: DataFrame, length: int) -> DataFrame:
    """One narrow row per document: ``id, n_shingles, class``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes = [], []
            for shingles in _sets(batch, length):
                sizes.append(len(shingles))
                classes.append(_class_of(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())], ["id", "n_shingles", "class"]
            )
        free_memory()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(describe, f"id {kind}, n_shingles long, class long")


def _shared_tokens(texts: DataFrame, length: int, percent: int, firsts: Broadcast, common: Broadcast) -> DataFrame:
    """Prefix tokens of the first order that stand in more than one class."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _filled_sets(batches, length, firsts):
            tokens = [_prefix(shingles, common.value, 0, percent) for shingles in sets]
            classes = [np.full(len(prefix), _class_of(shingles), np.int64) for prefix, shingles in zip(tokens, sets)]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(classes))], ["token", "class"]
                )

    found = texts.mapInArrow(postings, "token long, class long")
    return found.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("token")


def _candidates(
    texts: DataFrame, length: int, percent: int, firsts: Broadcast, common: Broadcast, shared: Broadcast
) -> DataFrame:
    """Classes with shared prefix tokens, and what the filters need to know of them."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _filled_sets(batches, length, firsts):
            rows = []
            for shingles in sets:
                own = _class_of(shingles)
                tokens = _prefix(shingles, common.value, 0, percent)
                places = np.flatnonzero(in_map(shared.value, tokens))
                if len(places):
                    others = [
                        np.sort(_prefix(shingles, common.value, k, percent).astype(np.uint32)) for k in range(1, ORDERS)
                    ]
                    cells = np.bincount((shingles & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
                    cells = np.minimum(cells, MAX_CELL).astype(np.uint8).tobytes()
                    rows.append((own, len(shingles), tokens[places].view(np.int64), places, [x.tobytes() for x in others], cells))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(column, kind)
                        for column, kind in zip(
                            zip(*rows),
                            [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.binary()],
                        )
                    ],
                    ["class", "n", "tokens", "places", "orders", "cells"],
                )

    return texts.mapInArrow(describe, "class long, n long, tokens array<long>, places array<int>, orders array<binary>, cells binary")


def _may_link(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Drop candidate pairs that share no prefix token under some order or can't overlap enough."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n_a, n_b, cells_a, cells_b, orders_a, orders_b in zip(
                *(batch.column(c).to_pylist() for c in ("n_a", "n_b", "cells_a", "cells_b", "orders_a", "orders_b"))
            ):
                # Enough in common: 100 * both >= percent * (n_a + n_b - both).
                cells = np.minimum(np.frombuffer(cells_a, np.uint8), np.frombuffer(cells_b, np.uint8))
                most = n_a if cells.max() == MAX_CELL else int(cells.sum(dtype=np.int64))
                keep.append(
                    (100 + percent) * most >= percent * (n_a + n_b)
                    and all(
                        len(np.intersect1d(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32))) > 0
                        for x, y in zip(orders_a, orders_b)
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [
        classes.select(*(F.col(c).alias(f"{name}_{side}" if name else side) for c, name in (("class", ""), ("n", "n"), ("cells", "cells"), ("orders", "orders"))))
        for side in ("a", "b")
    ]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(screen, "a long, b long")


def _linked(texts: DataFrame, firsts: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    asked = pairs.select(F.col("a").alias("class")).union(pairs.select("b"))
    wanted = texts.sparkSession.sparkContext.broadcast(
        membership_map(firsts.join(asked, "class", "left_semi").select("key"))
    )

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _filled_sets(batches, length, wanted):
            yield pa.RecordBatch.from_pydict(
                {
                    "class": pa.array([_class_of(shingles) for shingles in sets], pa.int64()),
                    "shingles": pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
                }
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                left, right = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                spots = np.minimum(np.searchsorted(left, right), len(left) - 1)
                both = int((left[spots] == right).sum())
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # A few classes may come from several texts; their pairs are verified more than once.
    sets = texts.mapInArrow(whole_sets, "class long, shingles binary")
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long").distinct()


def _class_links(texts: DataFrame, firsts: DataFrame, length: int, percent: int) -> DataFrame | None:
    """Components of linked classes, ``node, root``; None without any link.

    ``firsts`` has the key of one text of each ``class``: only these are read from here on.
    """
    sc = texts.sparkSession.sparkContext
    every = sc.broadcast(membership_map(firsts.select("key")))
    common = sc.broadcast(_commonness(texts, length, every))
    shared = sc.broadcast(membership_map(_shared_tokens(texts, length, percent, every, common)))
    found = _candidates(texts, length, percent, every, common, shared)
    classes = saved(found.dropDuplicates(["class"]), "jaccard-classes")
    # The more shared tokens a class has, the more typical it is of its group: centres come first.
    members = classes.select(
        F.struct((-F.size("tokens")).alias("rarity"), "class").alias("rank"), "class", "n", F.col("class").alias("root"),
        F.explode(F.arrays_zip("tokens", "places")).alias("one"),
    ).select(F.col("one.tokens").alias("token"), F.col("one.places").alias("place"), "rank", "class", "n", "root")
    edges, components, centres = None, None, 1
    while True:
        # Only tokens whose members lie in several components can still link anything, and only
        # members that might overlap enough with the smallest set there.
        groups = members.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least"))
        members = saved(
            members.join(groups.where("low < high"), "token")
            .where(f"{100 + percent} * (n - place) >= {percent} * (n + least)")
            .select("token", "place", "rank", "class", "n", "root"),
            "jaccard-members",
        )
        if members.isEmpty():
            return components
        number = F.row_number().over(Window.partitionBy("token").orderBy("rank"))
        chosen = members.withColumn("number", number).where(F.col("number") <= centres)
        chosen = chosen.groupBy("token").agg(
            F.collect_list(F.struct("rank", "place", "n", "root")).alias("centres"), F.max("rank").alias("last")
        )
        met = members.join(chosen, "token")
        # At the first token that two sets share, what follows it in the shorter rest bounds their overlap.
        apart = F.expr(
            "filter(centres, c -> c.rank < rank and c.root <> root"
            f" and 100 * least(n, c.n) >= {percent} * greatest(n, c.n)"
            f" and {100 + percent} * least(n - place, c.n - c.place) >= {percent} * (n + c.n))"
        )
        pairs = met.select(F.explode(apart).alias("centre"), "class").select(F.col("centre.rank.class").alias("a"), F.col("class").alias("b"))
        pairs = saved(_may_link(pairs.distinct(), classes, percent), "jaccard-pairs")
        if not pairs.isEmpty():
            links = saved(_linked(texts, firsts, pairs, length, percent), "jaccard-links")
            edges = links if edges is None else edges.union(links)
            if not links.isEmpty():
                components = saved(connected_components(edges), "jaccard-components")
        members = met.where("rank > last").select("token", "place", "rank", "class", "n", "root")
        if components is not None:
            members = (
                members.drop("root")
                .join(components.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("root", F.coalesce("root", "class"))
            )
        centres *= CENTRE_GROWTH


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space, A-Z in lower case. Returns one row per
    document: its id, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, itself included. Null, empty and blank texts have no shingles
    and link to nothing; a text of fewer words than a shingle is one shingle.
    Rows with a null id keep it and get the smallest known id of their
    component. Other columns are ignored. An empty table gives an empty result.
    """
    texts = rows_of(docs, id=id_column, text=text_column)
    members = saved(_class_members(texts, shingle), "jaccard-documents")
    filled = members.where("n_shingles > 0")
    classes = saved(filled.groupBy("class").agg(F.min("id").alias("first")), "jaccard-firsts")
    components = _class_links(
        texts.withColumn("key", F.xxhash64("id")), classes.select("class", F.xxhash64("first").alias("key")), shingle, percent
    )
    if components is not None:
        linked = classes.join(components.withColumnRenamed("node", "class"), "class")
        least = linked.groupBy("root").agg(F.min("first").alias("least"))
        classes = (
            classes.join(linked.join(least, "root").select("class", "least"), "class", "left")
            .select("class", F.coalesce("least", "first").alias("first"))
        )
    # Read from files, so that a class with many copies can be split between tasks.
    classes = saved(classes, "jaccard-groups")
    found = filled.join(classes, "class").select("id", "n_shingles", F.col("first").alias("component_id"))
    return found.union(members.where("n_shingles = 0").select("id", "n_shingles", "id")).withColumnRenamed("id", id_column)
