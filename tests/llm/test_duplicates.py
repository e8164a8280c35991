"""Near-duplicate groups, fingerprints and their search against brute force."""

from __future__ import annotations

import random
import re

import pytest

from linkgraph.llm.components import connected_components
from linkgraph.llm.jaccard_join import near_duplicates
from linkgraph.llm.simhash import add_fingerprints, within_radius

SCHEMA = "doc_id long, text string, class string, n long"


def corpus() -> list[tuple]:
    """Made-up texts: a large group of edited copies, exact copies, shared passages and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = draw.choices(vocabulary, k=60)
    texts = []
    for _ in range(40):
        edited = list(base)
        for _ in range(draw.randrange(4)):
            edited[draw.randrange(60)] = draw.choice(vocabulary)
        texts.append(" ".join(edited))
    passage = draw.choices(vocabulary, k=30)
    texts += [" ".join(passage + draw.choices(vocabulary, k=50)) for _ in range(15)]
    texts += [texts[0]] * 5 + [texts[0].upper(), texts[0].replace(" ", "\n\t")]
    texts += [None, "", "  \n ", "one two", "One  TWO", "one", "é É", "word " * 3000, "word " * 9]
    draw.shuffle(texts)
    return [(i * 3, text, "a", 1) for i, text in enumerate(texts)]


def expected_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """(set size, smallest reachable id) by comparing all pairs."""
    sets = {}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_match_all_pairs(spark):
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(rows)
    assert len(found) == len(rows)


def test_groups_of_nothing_and_of_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, "a b c", "x", 0), (7, "a b c", "x", 0), (None, "a b c", "x", 0), (None, None, "x", 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(7, 1, 7), (7, 1, 7), (None, 0, None), (None, 1, 7)]


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 70)] + [(80, 81), (81, 80), (90, 90)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"))
    expected = {i: 0 for i in range(21)} | {i: 50 for i in (50, *range(60, 70))} | {80: 80, 81: 80}
    rows = found.collect()
    assert {r["node"]: r["root"] for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_search_finds_every_fingerprint_within_radius(spark, radius):
    draw = random.Random(radius)
    start = draw.getrandbits(128)
    values = {start} | {draw.getrandbits(128) for _ in range(50)}
    for _ in range(150):
        near = draw.choice(sorted(values))
        for _ in range(draw.randrange(1, 4)):
            near ^= 1 << draw.randrange(128)
        values.add(near)
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(f"{start:032x}",), (None,)], "fingerprint string")
    found = within_radius(table, table, radius).collect()
    expected = {(a, b): (a ^ b).bit_count() for a in values for b in values if a != b and (a ^ b).bit_count() <= radius}
    assert {(int(r["query"], 16), int(r["found"], 16)): r["distance"] for r in found} == expected
    assert len(found) == len(expected)


def test_fingerprints_of_equal_and_odd_texts(spark):
    texts = ["a b c d e", "a b c d e", "A B  c d\ne", None, "", " ", "a", "long " * 20000]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    found = [r["fingerprint"] for r in add_fingerprints(spark.createDataFrame(rows, "id int, text string, fingerprint string")).orderBy("id").collect()]
    assert found[0] == found[1] == found[2] and found[3] == found[4] == found[5] == "0" * 32
    assert found[6] not in (found[0], found[3]) and all(len(f) == 32 for f in found)
