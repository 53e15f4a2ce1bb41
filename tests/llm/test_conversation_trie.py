"""The conversation trie against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from storelens.llm import conversation_trie as trie


def _rebuilt(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}


def _brute(sequences):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(below[c][0] for c in children[prefix]) or 1, saved + sum(below[c][1] for c in children[prefix]))
    found = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(prefix))
        found.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children[prefix]),
                      *below[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    made = [(c, t, random.choice(["user", None, ""]), random.choice(["hi", "go on", "😀", None]))
            for c in [*range(0, 60), *range(130, 150), *range(200, 230)] for t in [*range(random.randrange(1, 6)), None][-5:]]
    made += [(c, t, "user", f"same {t}") for c in range(300, 380) for t in range(12)]  # a large group of copies
    made += [(400, t, "user", str(t)) for t in range(300)] + [(401, t, "user", str(t)) for t in range(290)]  # long ones
    return made + [(None, 1, "user", "lost")]


@pytest.mark.parametrize("limit", [1, 40, 1_000_000])
def test_trie_equals_brute_force(spark, monkeypatch, rows, limit):
    monkeypatch.setattr(trie, "_PIECE", 7)
    monkeypatch.setattr(trie, "_BLOCK", 3)
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place long")
    turns = trie.numbered_turns(table.repartition(5)).cache()
    found = trie.prefix_trie(trie.with_shared_openings(turns), turns.where("place = 1").select("conv_id"), limit)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute(_rebuilt(rows))


def test_no_conversation_gives_no_node(spark, rows):
    turns = trie.numbered_turns(spark.createDataFrame(rows[-1:], "conv_id long, turn long, role string, text string"))
    assert trie.prefix_trie(trie.with_shared_openings(turns), turns.select("conv_id")).count() == 0
