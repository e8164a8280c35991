"""Packing, language models and chat repair."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from linkgraph.llm import chat_roles
from linkgraph.llm.curve_packing import hilbert_place, pack_documents
from linkgraph.llm.maxent_model import score_texts
from linkgraph.llm.token_ids import WordTokenizer, default_tokenizer


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 2), (4, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = hilbert_place(points, bits)
        steps = np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1)
        assert sorted(places) == list(range(len(points))) and (steps == 1).all()


def test_packing_is_an_exact_round_trip(spark):
    texts = ["It's A <|endoftext|> b", None, "", "é ́x ß", "a\x1cb\x85c\xa0d ...,!| 12ab", "你好 ,,.!!", "word, " * 3000]
    texts += [f"text number {i}" for i in range(30)] + ["copy of one text"] * 20
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start int"), length=64).collect()
    full = Tokenizer.from_file(default_tokenizer())
    sequences = {}
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["doc_tokens"] == len(ids) for p in own)
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == sequences.get(piece["sequence_id"], 0)
        sequences[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(size <= 64 and size & (size - 1) == 0 for size in sequences.values())
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_base_scores_and_gain_on_held_out_text(spark):
    # Invented language: each of ten words is nearly always followed by the same next one.
    draw, rows = random.Random(1), []
    for i in range(300):
        word, text = draw.randrange(10), []
        for _ in range(60):
            text.append(f"Word{word}")
            word = (word + 1) % 10 if draw.random() < 0.9 else draw.randrange(10)
        rows.append((i, " ".join(text), i % 10 == 0))
    rows += [(500, None, True), (501, "never seen", True), (502, "", False), (503, "WORD1", None)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    words = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    counts = Counter(word for i, _, held in rows if held is False for word in words[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert abs(found[i]["base_score"] - base) < 1e-6
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[i]["train_tokens"] == total
    held = [found[i] for i in range(0, 300, 10)]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).collect() == []


def cheapest(given: list[int | None]) -> float:
    """Least repair cost by trying all role sequences."""
    best = math.inf
    for roles in itertools.product(range(3), repeat=len(given)):
        state, cost = chat_roles.START, 0.0
        for own, role in zip(given, roles):
            change = 0 if own == role else chat_roles.NAME if own is None else chat_roles.RELABEL
            cost += change + chat_roles._step(state, role)[0]
            state = role
        best = min(best, cost)
    return best


def test_repaired_conversations_are_legal_and_cheapest(spark, monkeypatch):
    # Made-up chats with broken role orders, solved in blocks of three turns.
    monkeypatch.setattr(chat_roles, "BLOCK_TURNS", 3)
    draw = random.Random(4)
    rows = [
        (c, turn, draw.choice(["user", "assistant", "system", "human", None, "tool"]), f"text {c} {turn}", "x")
        for c in range(40)
        for turn in range(draw.randrange(1, 8))
    ]
    rows += [rows[0], (None, None, None, None, "x"), (None, 1, "User ", "hi", "x"), (7, 2, "user", "same turn", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = chat_roles.repair_conversations(turns).collect()
    assert len(found) == len(set(rows))
    by_chat = {}
    for row in sorted(found, key=lambda r: r["position"]):
        by_chat.setdefault(row["conv_id"], []).append(row)
    for own in by_chat.values():
        assert [r["position"] for r in own] == list(range(len(own)))
        text = "".join(r["rendered"] for r in own)
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert text.count("<|im_end|>\n") == len(roles) and "system" not in roles[1:]
        spoken = [role for role in roles if role != "system"]
        assert spoken == ["user", "assistant"] * (len(spoken) // 2) + ["user"] * (len(spoken) % 2)
        state, cost = chat_roles.START, 0.0
        for row in own:
            given, role = chat_roles._role(row["given_role"]), chat_roles.ROLES.index(row["role"])
            cost += (0 if given == role else chat_roles.NAME if given is None else chat_roles.RELABEL) + chat_roles._step(state, role)[0]
            state = role
        assert abs(cost - cheapest([chat_roles._role(r["given_role"]) for r in own])) < 1e-9
    assert chat_roles.repair_conversations(turns.limit(0)).collect() == []


def test_a_word_is_kept_once():
    tokenizer = WordTokenizer(default_tokenizer())
    for text in ("Harbour", "harbour|", "the harbour, HARBOUR", "harbour"):
        expected = tokenizer.full.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.ids(text), tokenizer.kind).tolist() == expected
    held = [tokenizer, *(value for value in vars(tokenizer).values() if isinstance(value, dict))]
    assert sum(key in ("harbour", b"harbour") for words in held for key in words) == 1
