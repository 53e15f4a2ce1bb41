"""Operators on texts, pages and addresses against worked cases, brute force and the public tokenizers.

All texts, pages and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from storelens.llm import (byte_bpe, language_id, mixing, page_text, shingles, similar_documents, token_files, toxicity,
                           url_filter)

ODD_TEXTS = [None, "", " \n\t", "one", "One two  three", "don't stop\u2003now \x1c x", "日本語 naïve Ünï 😀", "a" * 5000,
             "word " * 3000, "  lead and trail  ", "<|endoftext|> here", "Tab\tand\nline"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[3:6])]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_byte_bpe_equals_the_public_library(spark, documents):
    codec = byte_bpe.ByteBpe(byte_bpe.read_rank_file())
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    random.seed(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(random.choice("aeinrst  é.'0\n日") for _ in range(30)) for _ in range(2000)]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == public.encode_ordinary(text) and codec.decode(codec.encode(text)) == text.encode()
    found = {r["doc_id"]: r for r in byte_bpe.encoding_digests(documents).collect()}
    assert len(found) == documents.count()
    for i, text in enumerate(ODD_TEXTS):
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert found[i]["n_tokens"] == len(public.encode_ordinary(text or ""))


def test_token_files_round_trip_in_document_order(spark, documents, tmp_out):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokens = token_files.tokenize_documents(documents, file.read())
    token_files.write_token_files(tokens, f"{tmp_out}/files", "<u2")
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    found = token_files.read_token_files(spark, f"{tmp_out}/files").orderBy("doc_id").collect()
    for row, text in zip(found, ODD_TEXTS + ODD_TEXTS[3:6], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(tokens.limit(0), f"{tmp_out}/none", "<u2")
    assert token_files.read_token_files(spark, f"{tmp_out}/none").count() == 0


@pytest.mark.parametrize("n,kinds", [(1, 1), (100, 1), (70_000, 3), (600_000, 30_000)])
def test_blocks_decode_whole_and_from_checkpoints(n, kinds):
    ids = np.random.default_rng(n).zipf(1.3, n) % kinds
    table = token_files.FrequencyTable.fit(dict(zip(*(x.tolist() for x in np.unique(ids, return_counts=True)))))
    block = token_files.encode_block(ids, table) | {"n_tokens": n}
    assert (token_files.decode_block(block, table) == ids).all()
    begin = token_files.CHECKPOINT_STEPS * block["lanes"]
    if len(block["positions"]) > 1:
        assert (token_files.decode_block(block, table, first=1) == ids[begin:]).all()


def test_similar_groups_equal_brute_force(spark):
    random.seed(5)
    texts: list[str | None] = [None, "", "two words", "Two  words", "In In In In In In"]
    common = [f"shared{i}" for i in range(40)]
    for base in range(12):
        words = [f"w{base}x{i}" for i in range(random.randint(20, 120))] + (common if base % 2 else [])
        for _ in range(8):
            copy = list(words)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(len(copy))] = f"edit{random.random()}"
            texts.append(" ".join(copy))
    for base in range(6):  # long texts and their first 77.5 %, similar throughout
        words = [f"long{base}x{i}" for i in range(1004)]
        for size in [1004] * 10 + [779] * 10:
            copy = words[:size]
            copy[random.randrange(size)] = f"edit{random.random()}"
            texts.append(" ".join(copy))
    sets = shingles.ShingleHasher().distinct([t.encode() if t else None for t in texts])
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = similar_documents.similar_groups(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert similar_documents.similar_groups(docs.limit(0)).count() == 0


def test_copies_that_differ_too_much_are_not_compared_pair_by_pair(spark):
    random.seed(8)
    words, texts = [f"word{i}" for i in range(150)], []
    for i in range(300):  # five changed words leave a similarity of about 0.7 to the common text, and less among each other
        copy = list(words)
        for place in random.sample(range(5, 145, 7), 5):
            copy[place] = f"edit{i}x{place}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = similar_documents._shingle_sets(docs)
    postings = similar_documents._merge_equal_lists(similar_documents._adaptive_prefixes(sets))
    single = sets.select("doc_id", F.col("doc_id").alias("g"), F.lit(1).cast("long").alias("size"))
    assert postings.count() > 0
    for commonest_only in (True, False):
        assert similar_documents._shared_with_groups(postings, single, commonest_only).count() < len(texts)
    found = similar_documents.similar_groups(docs).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found) and len(found) == len(texts)


def test_mix_reaches_its_targets_without_going_over(spark):
    random.seed(2)
    rows = [(i, " ".join(["w"] * random.randint(0, 60)) if i % 50 else None, random.choice(["a", "b", "c", "d", None, "a", "a"]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mix = mixing.mix_sources(docs)
    first = {r["doc_id"]: r for r in mix.collect()}
    assert len(first) == 3000 and {r["doc_id"]: r for r in mixing.mix_sources(docs.repartition(5)).collect()} == first
    total = sum(r["size"] for r in first.values())
    targets = {r["source"]: (r["source_size"], r["target"]) for r in first.values()}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    level = max(t / weights[s] for s, (size, t) in targets.items() if t < 2 * size - 1e-6)
    for source, (size, target) in targets.items():
        assert target == pytest.approx(min(2 * size, level * weights[source]))
        taken = sum(r["copies"] * r["size"] for r in first.values() if r["source"] == source)
        assert abs(taken - target) <= 2 and all(r["copies"] <= 2 for r in first.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_balancing_keeps_expected_totals():
    sizes, totals = [random.Random(4).randint(1, 90) for _ in range(200)], []
    for seed in range(30):
        draws = [random.Random(seed * 1000 + i).random() for i in range(200)]
        taken = mixing.balance(sizes, [0.3] * 200, draws, True)
        assert set(taken) <= {0.0, 1.0} and abs(sum(t * s for t, s in zip(taken, sizes)) - 0.3 * sum(sizes)) < 2
        totals.append(sum(taken))
    assert all(abs(t - 60) <= 5 for t in totals)


def test_toxicity_is_learned_from_labels(spark):
    random.seed(3)
    plain = [f"plain{i}" for i in range(60)]
    rows = []
    for i in range(600):
        words = random.choices(plain, k=30)
        if i % 4 == 0:
            words[random.randrange(30)] = random.choice(["Idiot,", "trash", "scum."])
        rows.append((i, " ".join(words), "mine"))
    docs = spark.createDataFrame([*rows, (600, None, ""), (601, "", "")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5000, 1), (1, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).orderBy("doc_id").collect()
    assert [r["toxic"] for r in found] == [i % 4 == 0 and i < 600 for i in range(602)]
    assert sum(r["kind_1"] + r["kind_2"] > 0.5 for r in found if r["toxic"]) >= 75  # two of the three words
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("toxic").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    random.seed(6)
    syllables = {"xx": ["ka", "to", "mi", "ren", "so"], "yy": ["sch", "ung", "ver", "ein", "ich"], "zz": ["ção", "lh", "eu", "ou", "nha"]}
    rows = [(i, " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(random.choices(list(syllables), k=300))]
    odd = [(900, None, "xx"), (901, "12 :-) 34", "xx"), (902, "", None), (903, "katomi " * 20_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where(~language_id.is_held_out("doc_id")))
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "xx"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_of_long_documents_only_are_learned(spark):
    rows = [(i, text * 2_000, lang) for i in range(8) for text, lang in [("katomi renso ", "xx"), ("schung verein ", "yy")]]
    docs = spark.createDataFrame([*rows, (20, "a verein", None)], "doc_id long, text string, lang string")
    found = language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()
    assert [r["lang_pred"] for r in found] == ["xx", "yy"] * 8 + ["yy"]


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    rows = [(1, "katomi", None), (2, "12 :-)", None), (3, None, None), (4, "12 \u00e9", None), (5, "", None), (6, "\u65e5\u672c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_languageless(spark, docs, "").collect()) == [1, 4, 6]


def test_cross_parsing_counts_longest_matches():
    model = language_id.LanguageModel({"a": "abcabd", "b": "xyz"})
    parser = language_id.CrossParser(model)

    def phrases(text: str, known: str) -> int:
        n = at = 0
        while at < len(text):
            size = next((k for k in range(len(text) - at, 0, -1) if text[at:at + k] in known), 1)
            n, at = n + 1, at + size
        return n
    for text in ("abc", "abdabca", "zzxyq", "cabdxyzab"):
        want = [phrases(text, "abcabd"), phrases(text, "xyz")]
        assert parser.score([text])[0] == ["ab"[want.index(min(want))]]
        assert parser.score([text])[1] == [pytest.approx(1 - min(want) / max(want))]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1>
<p>First <b>bold</b><br>line with&nbsp;text, long enough to count.<p>Second   paragraph
goes on.</p></article><div id="comments"><p>A reader says something long, really long, about all this.</p></div>
<aside>Side</aside><form>Name</form><footer>&copy; me</footer></body></html>"""


def test_page_text_is_the_article(spark):
    assert page_text.main_text(PAGE) == ("Head & line\nFirst bold line with text, long enough to count.\nSecond paragraph goes on.")
    plain = PAGE.replace("article", "div")
    assert page_text.main_text(plain).endswith("Second paragraph goes on.") and "reader" not in page_text.main_text(plain)
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, "<<p", 5), (5, "no tags", 5)],
                                  "page_id long, html string, text int")
    found = [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]
    assert found[0] == page_text.main_text(PAGE) and found[1:3] == ["", ""] and found[4] == "no tags"


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'id="page" class="no-header"', 'class="widget"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text_survives_names_of_layout_wrappers(wrapper, tag):
    lines = ["What the page is about, told at some length.", "And a second paragraph about it, which is as long."]
    content = f"<{tag}>" + "".join(f"<p>{line}</p>" for line in lines) + f"</{tag}>"
    beside = '<div class="site-header">Our site</div><div class="ad">Buy</div>'
    assert page_text.main_text(f"<body><div {wrapper}>{beside}{content}</div></body>") == "\n".join(lines)


@pytest.mark.parametrize("outer", ["<div>{}</div>", "{}", '<div><div>{}</div><ul><li><a href="/">Elsewhere</a></li></ul></div>'])
def test_page_text_keeps_short_blocks_beside_the_densest(outer):
    long = ["One long paragraph. " * 15, "Another long paragraph. " * 15]
    core = "<div>" + "".join(f"<p>{p}</p>" for p in long) + "</div>"
    page = ('<h1>Title</h1>By someone<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>' + core
            + "<section><h2>Part</h2><ul><li>First</li><li>Second</li></ul></section><p>The end.</p>")
    want = ["Title", "By someone", *map(str.strip, long), "Part", "First", "Second", "The end."]
    assert page_text.main_text(f"<body>{outer.format(page)}</body>") == "\n".join(want)


def test_long_replies_do_not_replace_the_article():
    replies = '<div id="comments">' + "<article><p>A reader says something long about all this.</p></article>" * 9 + "</div>"
    assert page_text.main_text(f"<main><article><p>A short post.</p></article>{replies}</main>") == "A short post."


def test_page_text_keeps_the_header_with_the_headline():
    page = ('<header><h1>Our site</h1></header><article><header class="header"><h1>Headline</h1><p>By someone</p></header>'
            '<p>What the page is about, told at some length.</p><header>Share this</header></article>')
    assert page_text.main_text(page) == "Headline\nBy someone\nWhat the page is about, told at some length."


def test_unmatched_tags_take_linear_time():
    start = time.monotonic()
    assert page_text.main_text("<b>" * 20_000 + "<div>x</div></i></table>" * 20_000).startswith("x\nx")
    assert time.monotonic() - start < 20


def test_unwanted_addresses_are_found_by_names_not_learned_from(spark):
    known = url_filter.LABELLED_HOSTS
    right = 0
    for fold in range(3):
        others = {label: [h for i, h in enumerate(hosts) if i % 3 != fold] for label, hosts in known.items()}
        held_out = url_filter.labelled_urls(spark, {k: [h for h in v if h not in others[k]] for k, v in known.items()})
        found = url_filter.judge_urls(held_out, url_filter.labelled_urls(spark, others), rules=())
        right += found.where("(verdict = 'block') = (label = 1)").count() / held_out.count() / 3
    assert right >= 0.75  # allowing every address would be right in 59 % of cases


def test_url_rules_and_model(spark):
    urls = ["https://www.Online-Casino.example.org/en/1", "http://tidings.example.com/en/2?x#y", "ftp://a.net", "https://example.NET/en/",
            "https://b.example.com/de/x/?q", "https://c.org/fr/1", "https://xnet/", None, "no scheme", "x://h?p://q/r"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit(1))
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in found] == [
        ("www.online-casino.example.org", "/en/1"), ("tidings.example.com", "/en/2"), ("a.net", ""), ("example.net", "/en/"),
        ("b.example.com", "/de/x/"), ("c.org", "/fr/1"), ("xnet", "/"), ("", ""), ("", ""), ("h", "")]
    assert [r["rule"] for r in found] == [None, None, None, "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [r["verdict"] for r in found[:2]] == ["block", "allow"] and [r["verdict"] for r in found[3:6]] == ["allow", "block", "allow"]
