"""Spelling variants against brute force. All words and texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from storelens.llm import spelling_variants as spelling


def _edits(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _edits(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    found = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return found


@pytest.mark.parametrize("frequent", [0, 3, 10_000])
def test_variants_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    random.seed(frequent)
    bases = ["aaaaaa", "aaaaaaaaab", "banana", "bananas", "ananas", "naïveté", "étéétéété", "x" * 500]
    counts = {w: 5 for w in bases}
    while len(counts) < 400:
        word = random.choice([*bases, *counts])
        place = random.randrange(len(word) + 1)
        word = word[:place] + random.choice(["", "a", "b", "n", "é"]) + word[place + random.randrange(2):]
        if len(word) >= spelling.MIN_LENGTH:
            counts[word] = random.choice([5, 6, 30, 200, 1_000, 30_000])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert len(found) == len(counts) and set(found) == _brute(counts)


def test_word_counts_of_odd_texts(spark):
    texts = [None, "", "123 日本語 ×÷ÿÿÿÿ", "Straße_STRASSE straße ÀÉÎÕÜß", "abcdef " * 4000, "short abcdeF", "😀abcdef😀abcdeg"]
    rows = [(i % 50, t, 1) for i, t in enumerate(texts * 60)] + [(None, "abcdefgh " * 5, 1)]
    expected: Counter = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            check = 1 if doc_id is None else zlib.crc32(f"{doc_id}:{word}".encode())
            if check % 199 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            expected[word] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(4)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
