"""The corpus jobs on a folder of small tables, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from linkgraph.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: sentences, copies, a hot source and odd texts."""
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("ab", "kel", "mor", "ti", "sun") for b in ("a", "en", "ifo", "ul", "é", "日")]
    texts = [" ".join(draw.choices(words, k=draw.randrange(5, 90))) for _ in range(60)]
    texts += [texts[0]] * 8 + [None, "", " \n", "x", "word " * 4000, "Ünï cödé"]
    draw.shuffle(texts)
    rows = [(i * 7 + 3, text, "en", "a" if i % 3 else None, len(text or "")) for i, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_fingerprints_of_documents_and_their_edits(spark, folder):
    path, rows = folder
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, path).collect()}
    assert len(found) == len(rows)
    prints: dict[str, str] = {}
    for (i, text, *_), (after, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", found[i]
        tail = len(text) // 4
        edited = text[: len(text) - tail] + following[:tail]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        if edited == text:
            assert row["near_edited"] == pytest.approx(1) and row["edited_fingerprint"] == row["fingerprint"]
        if text == following:
            assert row["near_next"] == pytest.approx(1)
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1


def test_shards_follow_the_key_law(spark, folder):
    path, rows = folder
    found = {r["doc_id"]: r for r in queries.document_shards(spark, path).collect()}
    slots: dict[int, list[int]] = {}
    for i, text, *_ in rows:
        row, data = found[i], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert row["grown_shard"] in (row["shard"], queries.SHARDS)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(found) == len(rows)
    for taken in slots.values():
        assert sorted(taken) == list(range(len(taken)))
