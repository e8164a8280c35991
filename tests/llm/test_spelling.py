"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from linkgraph.llm.spelling_variants import count_words, group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one insertion, deletion or replacement leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def made_up_words(seed: int, letters: str, lengths: tuple[int, int], count: int) -> list[str]:
    """Random words and edits of them."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(*lengths))) for _ in range(count)]
    for word in draw.choices(words, k=2 * count):
        i, kind = draw.randrange(len(word)), draw.randrange(3)
        words.append(word[:i] + (draw.choice(letters) if kind else "") + word[i + (kind < 2) :])
    return sorted(set(words))


@pytest.mark.parametrize("letters, lengths", [("ab", (4, 9)), ("abcdefgé", (4, 12)), ("aé日𝄞ŁÁ", (5, 8))])
def test_near_words_match_all_pairs(spark, letters, lengths):
    words = made_up_words(len(letters), letters, lengths, 150)
    expected = {(a, b) for a in words for b in words if len(a) > 3 and len(b) > 3 and one_edit(a, b)}
    found = near_words(spark.createDataFrame([(w,) for w in [*words, None, words[0]]], "word string")).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_variants_of_texts_match_a_plain_count(spark):
    draw = random.Random(3)
    words = made_up_words(7, "aeinrst", (6, 9), 60)
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(20)]
    # A variant of a variant, each a tenth as common.
    texts += ["karavane " * 200, "karavana " * 20, "karabana " * 2, "karavanes " * 20]
    texts += [None, "", "Álamedas álamedas Ålamedas日ålamedas", "x" * 3000, ("y" * 3000 + "-") * 2, "Tasting,TASTING;tasting"]
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(word) >= 7
    )
    counts = {word: n for word, n in counts.items() if n >= 2}
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "id long, text string, word long").repartition(4)
    form = {}
    expected = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        expected[word] = (n, len(near), form[word], counts.get(form[word]))
    assert any(form[f] for f in form.values() if f)
    rows = group_variants(count_words(docs)).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"]) for r in rows} == expected
    assert len(rows) == len(expected)
    for row in rows:
        root = row["word"]
        while form[root]:
            root = form[root]
        assert row["root"] == root


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([(None,)], "text string"))).collect() == []
