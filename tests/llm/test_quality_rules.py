"""The rule cascade against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from storelens.llm import quality_rules as quality

PROSE = " ".join(f"word{i} goes on," for i in range(30))
TEXTS = [None, "", " \n\t", "few words", PROSE, PROSE.upper(), "spam " * 100, "\n".join(["same old line here"] * 40),
         " ".join(f"w{i}###" for i in range(60)), " ".join(f"w{i} !" for i in range(60)), "a b \x1c c " * 30, "x" * 9000,
         "\n".join(f"- point {i} of the list" for i in range(20)), "one two three one two three\r\n\n a \n a \na", "é# " * 3, "| " * 80]


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_equal_plain_ones():
    random.seed(3)
    made = ["".join(random.choice("ab \n") for _ in range(random.randrange(80))) for _ in range(500)]
    for text in TEXTS + made:
        t = quality.TextStats(text)
        assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == _plain_counts(text), text


def test_every_row_is_judged(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, PROSE, "x"), (4, PROSE, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    found = quality.judge_texts(docs)
    assert found.columns == ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "base_failed", "kept", "rejected_by"]
    found = found.collect()
    assert len(found) == len(rows)
    assert all(r["text"] == PROSE for r in found if r["kept"]) and sum(r["kept"] for r in found) == 3
    for r in found:
        words, repeated = _plain_counts(r["text"])[0], _plain_counts(r["text"])[4]
        assert r["base_failed"] == (words < 50 or 2 * repeated > words) and (r["rejected_by"] is None) == (r["kept"] or r["base_failed"])
    assert quality.judge_texts(docs.limit(0)).count() == 0


def test_order_follows_rejection_per_cost_on_what_is_left():
    # rule 0 rejects most but costs much; rule 2 rejects only what rule 1 does
    masks = {0b001: 50, 0b111: 40, 0b011: 5, 0: 100}
    assert quality.cascade_order(masks, [10.0, 1.0, 2.0]) == [1, 0, 2]
    assert quality.cascade_order({}, [3.0, 1.0]) == [1, 0]


def test_order_changes_no_verdict(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    there = {r["doc_id"]: r["kept"] for r in quality.apply_cascade(docs, quality.RULES).collect()}
    back = {r["doc_id"]: r["kept"] for r in quality.apply_cascade(docs, quality.RULES[::-1]).collect()}
    assert there == back
