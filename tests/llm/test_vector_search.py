"""Exact top-k search and hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.llm import hard_negatives as mining
from linkgraph.llm import vector_groups
from linkgraph.llm.hard_negatives import hard_negatives
from linkgraph.llm.top_matches import products, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, id string, place int"


def vectors(seed: int, count: int, size: int, spread: float = 1.0) -> list[tuple]:
    """Made-up clusters with copies of one vector, and rows that take no part."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(count):
        label = draw.randrange(6)
        rows.append((i * 2, [c + draw.gauss(0, spread) for c in centres[label]], label if i % 9 else 0, "x", 1))
    rows += [(10_000 + i, rows[0][1], i % 2, "x", 1) for i in range(30)]
    broken = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    rows += [(20_000 + i * 10, vector, 1, "x", 1) for i, vector in enumerate(broken)]
    draw.shuffle(rows)
    return rows


def usable(spark, rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int]]:
    """Whole-number vectors and labels by id, with components as the table holds them."""
    fine = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return {r[0]: ([math.floor(float(np.float32(x)) * scale) for x in r[1]], r[2]) for r in fine}


def inner(left: list[int], right: list[int]) -> int:
    return sum(a * b for a, b in zip(left, right))


@pytest.fixture()
def small_groups(monkeypatch):
    monkeypatch.setattr(vector_groups, "GROUPS", 5)


@pytest.mark.parametrize("size, spread", [(3, 0.1), (16, 1.0)])
def test_top_matches(spark, small_groups, size, spread):
    rows = vectors(size, 700, size, spread)
    whole = usable(spark, rows, 1024)
    found = top_matches(spark.createDataFrame(rows, SCHEMA).repartition(3), F.expr("vec_id % 10 = 0"), 10).collect()
    expected = set()
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-inner(whole[query][0], vector), i) for i, (vector, _) in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_top_matches_of_few_rows(spark):
    rows = [(0, [1.0, 2.0], 0, "x", 1), (1, [1.0], 0, "x", 1), (2, [-3.0, 0.5, 9.0], 0, "x", 1), (None, [1.0, 1.0], 0, "x", 1)]
    found = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 10, 2).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 4), (0, 2, 2, -8)]
    assert top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("scale", [256, 1 << 24])
def test_hard_negatives(spark, small_groups, scale):
    rows = vectors(8, 500, 8, 0.7)
    whole = usable(spark, rows, scale)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.expr("vec_id % 20 = 0"), scale).collect()
    expected = set()
    for anchor in (i for i in whole if i % 20 == 0):
        scores = sorted((-inner(whole[anchor][0], vector), i, label) for i, (vector, label) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == whole[anchor][1]][:5]:
            fits = [s for s in scores if s[2] != whole[anchor][1] and 80 * -score <= 100 * -s[0] <= 100 * -score]
            expected |= {(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(fits[:5], 1)}
    assert len(expected) > 50
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_hard_negatives_of_one_label_or_none(spark):
    rows = [(i, [1.0, float(i)], None if i % 2 else 3, "x", 1) for i in range(20)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("most", [200, 1 << 20, 1 << 30])
def test_packed_products_are_exact(most):
    draw = np.random.default_rng(most)
    left, right = (draw.integers(-most, most, (n, 7)) for n in (5, 40))
    field = mining.field_bytes(left, right)
    packed, bias = mining.pack(right, field), -int(left.min())
    found = np.stack([mining.packed_scores(anchor, bias, packed, field) for anchor in left])
    expected = [[inner(a, b) for b in right.tolist()] for a in left.tolist()]
    assert found.tolist() == expected and products(left, right).tolist() == expected
