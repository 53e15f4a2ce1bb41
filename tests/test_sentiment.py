"""Text cleaning, TF-IDF, Naive Bayes and evaluation against SQL; model laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import evaluation, features, logistic, naive_bayes, split, text
from storelens.plans import sentiment as st
from tests.oracle import assert_same

CASES = [
    (st.ingest_review_lines, st.INGEST_REVIEW_LINES_SQL),
    (st.ingest_review_posts, st.INGEST_REVIEW_POSTS_SQL),
    (st.sentiment_class_distribution, st.SENTIMENT_CLASS_DISTRIBUTION_SQL),
    (st.review_tokens, st.REVIEW_TOKENS_SQL),
    (st.remove_stop_words, st.REMOVE_STOP_WORDS_SQL),
    (st.lemmatize_tokens, st.LEMMATIZE_TOKENS_SQL),
    (st.clean_review_text, st.CLEAN_REVIEW_TEXT_SQL),
    (st.top_terms_by_sentiment, st.TOP_TERMS_BY_SENTIMENT_SQL),
    (st.review_ngram_counts, st.REVIEW_NGRAM_COUNTS_SQL),
    (st.tfidf_vocabulary, st.TFIDF_VOCABULARY_SQL),
    (st.tfidf_weights, st.TFIDF_WEIGHTS_SQL),
    (st.naive_bayes_term_weights, st.NAIVE_BAYES_TERM_WEIGHTS_SQL),
    (st.predict_naive_bayes, st.PREDICT_NAIVE_BAYES_SQL),
    (st.prediction_accuracy, st.PREDICTION_ACCURACY_SQL),
    (st.classification_report, st.CLASSIFICATION_REPORT_SQL),
    (st.confusion_matrix, st.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql):
    assert_same(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(query(spark, odd), odd, sql)


def test_cleaning_worked_example(spark):
    # Made-up review lines covering URLs, punctuation, a blank and unlabelled lines.
    lines = spark.createDataFrame(
        [(1, "__label__2 Great books!!! see http://x.io/a"), (2, "__label__1 Don't buy, NOT worth 20 dollars"),
         (3, ""), (4, "no prefix here"), (5, "__label__3 well-made cats"), (6, "__label__2")],
        "line_no long, raw string")
    from storelens.sources.text_files import parse_review_lines
    parsed = parse_review_lines(lines)
    words = st.WordLists(["not", "don't"], ["book", "dollar", "cat"], {})
    out = {r[0]: (r[1], r[2]) for r in st.prepare(parsed, words).select(
        "line_no", "sentiment", "clean_text").collect()}
    assert out == {1: ("positive", "great book see"), 2: ("negative", "dont buy worth dollar"),
                   5: ("negative", "wellmade cat")}


def test_lemmas(spark):
    df = spark.createDataFrame([(["batteries", "knives", "boxes", "glasses", "charges", "mice", "s"],)],
                               "t array<string>")
    lex = ["battery", "knife", "box", "glass", "mouse", "charge"]
    got = df.select(text.lemmatize("t", lex, {"mice": ["mouse"], "knives": ["knife"]})).first()[0]
    assert got == ["battery", "knife", "box", "glass", "charge", "mouse", "s"]


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "good book", "pos"), (2, "good good film", "pos"), (3, "bad book", "neg")],
                                 "doc long, clean_text string, label string")
    prepared = text.with_term_counts(docs.select("*", text.ngram_terms("clean_text").alias("terms")), "terms")
    terms = features.doc_terms(prepared, "doc", "counts", ["label"])
    vocab = features.fit_vocabulary(terms, F.lit(3))
    v = {r["term"]: r["idf"] for r in vocab.collect()}
    assert len(v) == 8
    assert v["good"] == pytest.approx(1.287682, abs=1e-6) and v["film"] == pytest.approx(1.693147, abs=1e-6)
    w = {(r[0], r[2]): r[3] for r in features.tfidf_weights(terms, vocab, "doc", ["label"]).collect()}
    assert w[(1, "good")] == pytest.approx(0.517856, abs=1e-6)
    assert w[(1, "good book")] == pytest.approx(0.680919, abs=1e-6)
    model = naive_bayes.fit(features.tfidf_weights(terms, vocab, "doc", ["label"]), docs.select("doc", "label"),
                            vocab, label="label")
    priors = {r[0]: r[1] for r in model.select("label", "log_prior").distinct().collect()}
    assert priors["pos"] == pytest.approx(math.log(2 / 3))
    empty = spark.createDataFrame([(9, "neg")], "doc long, actual string")
    weights = features.tfidf_weights(terms, vocab, "doc").filter("doc = 9")
    pred = naive_bayes.predict(weights, empty, model, "doc", "label").first()
    assert pred["predicted"] == "pos"


def test_metrics_worked_example(spark):
    preds = spark.createDataFrame([("p", "p"), ("p", "p"), ("p", "n"), ("n", "n"), ("n", "p"), ("u", "n")],
                                  "actual string, predicted string")
    s = evaluation.model_summary(preds, "m").first()
    assert s["accuracy"] == 0.5
    assert s["macro_precision"] == pytest.approx(0.333333, abs=1e-6)
    assert s["macro_recall"] == pytest.approx(0.388889, abs=1e-6)
    assert s["macro_f1"] == pytest.approx(0.355556, abs=1e-6)
    cm = evaluation.confusion_matrix(preds, ["n", "p", "u"]).collect()
    assert len(cm) == 9 and sum(r["n"] for r in cm) == 6


def test_split_laws(spark, medium_dir):
    a = st.stratified_train_test_split(spark, medium_dir)
    rows = a.collect()
    n = len(rows)
    t = math.ceil(0.2 * n)
    assert sum(r["is_test"] for r in rows) == t
    assert len({r["line_no"] for r in rows}) == n
    counts, tests = {}, {}
    for r in rows:
        counts[r["sentiment"]] = counts.get(r["sentiment"], 0) + 1
        tests[r["sentiment"]] = tests.get(r["sentiment"], 0) + r["is_test"]
    assert tests == split.largest_remainder(counts, t)
    again = {r["line_no"]: r["is_test"] for r in
             st.stratified_train_test_split(spark, medium_dir).repartition(3).collect()}
    assert again == {r["line_no"]: r["is_test"] for r in rows}


def test_split_without_stratification(spark):
    df = spark.createDataFrame([(i, "a" if i else "b") for i in range(11)], "id long, label string")
    out = split.stratified_split(df, "id", "label").collect()
    assert len(out) == 11 and sum(r["is_test"] for r in out) == 3


def test_logistic_gradient_small(spark, medium_dir):
    corpus = st.Corpus(spark, medium_dir)
    data, model = st.logistic_fit(corpus.prepared, corpus.vocabulary, corpus.labels)
    n = data.count()
    assert logistic.gradient_max(data, "label", model) <= 1e-4 * n
    coef = st.fit_logistic_regression(spark, medium_dir)
    assert coef.count() == corpus.vocabulary.count() + 1
    assert coef.filter(F.col("term").isNull()).count() == 1


def test_classification_job(spark, medium_dir, tmp_out):
    out = st.classify_review_sentiment_job(spark, medium_dir, tmp_out)
    results = out["model_results"].collect()
    assert [r["model"] for r in results] in (list(st.MODELS), list(reversed(st.MODELS)))
    assert results[0]["is_best"] and not results[1]["is_best"]
    assert results[0]["macro_f1"] >= results[1]["macro_f1"]
    for r in results:
        for k in ("accuracy", "macro_precision", "macro_recall", "macro_f1"):
            assert 0 <= r[k] <= 1
    errors = out["error_examples"].collect()
    assert len(errors) <= 5 and all(e["actual"] != e["predicted"] for e in errors)
    assert out["top_terms"].groupBy("sentiment").count().agg(F.max("count")).first()[0] <= 200
    assert out["confusion_matrix_0"].count() == 4


def test_term_counts_column_and_staged_agree(spark):
    docs = spark.createDataFrame([(1, "bb aa bb cc aa bb"), (2, ""), (3, "x")], "doc long, clean_text string")
    terms = docs.select("doc", text.ngram_terms("clean_text").alias("terms"))
    staged = {r[0]: [tuple(x) for x in r[1]] for r in text.with_term_counts(terms, "terms").select("doc", "counts").collect()}
    column = {r[0]: [tuple(x) for x in r[1]] for r in terms.select("doc", text.term_counts("terms")).collect()}
    assert staged == column
    assert dict(staged[1]) == {"aa": 2, "bb": 3, "cc": 1, "bb aa": 1, "aa bb": 2, "bb cc": 1, "cc aa": 1}
    assert staged[2] == [] and staged[3] == []


def test_naive_bayes_with_labels_that_differ_in_case(spark):
    model = spark.createDataFrame([("Pos", "good", -0.1, -0.7), ("pos", "good", -2.0, -0.7)],
                                  "label string, term string, log_prob double, log_prior double")
    weights = spark.createDataFrame([(1, "good", 1.0)], "doc long, term string, weight double")
    found = naive_bayes.predict(weights, weights.select("doc"), model, "doc")
    assert [tuple(r) for r in found.collect()] == [(1, "Pos")]


def test_three_labels_from_a_csv_file(spark, medium_dir, tmp_out):
    # made-up texts: each label has words of its own
    words = {"Good ": "lovely great", "bad": "broken awful", " SO-SO": "average usual"}
    with open(f"{tmp_out}/in.csv", "w") as file:
        file.write("body,mood\n" + "".join(f'"{w}, item {i % 4}",{label}\n' for label, w in words.items() for i in range(10)))
        file.write("lost,\n,good\n")
    out = st.classify_texts_job(spark, f"{tmp_out}/in.csv", medium_dir, f"{tmp_out}/out", "body", "mood")
    rows = out["label_scores"].collect()
    assert {(r["model"], r["sentiment"]) for r in rows} == {(m, s) for m in st.MODELS for s in ("good", "bad", "so-so")}
    assert all((r["posts"], r["support"], r["precision"], r["recall"], r["f1"]) == (10, 2, 1.0, 1.0, 1.0) for r in rows)
    with pytest.raises(ValueError):
        st.classify_texts_job(spark, f"{tmp_out}/in.csv", medium_dir, f"{tmp_out}/out", "body", "rating")


def test_softmax_gradient_and_coefficients(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(float(i % 3), Vectors.dense([float(i % 3 == 0), i % 5 / 5, float(i % 3 == 2)])) for i in range(60)]
    data = spark.createDataFrame(rows, ["label", "features"])
    model = logistic.fit(data, "label", classes=3)
    assert logistic.gradient_max(data, "label", model) <= 1e-3
    found = logistic.label_coefficients(spark, model, ["x", "y", "z"], ["a", "b", "c"]).collect()
    assert len(found) == 12 and {r["label"] for r in found if r["term"] is None} == {"a", "b", "c"}
    best = max((r for r in found if r["label"] == "a" and r["term"]), key=lambda r: r["coefficient"])
    assert best["term"] == "x"


def test_split_with_very_many_labels(spark):
    df = spark.range(8_000).selectExpr("id", "cast(id % 4000 as string) as label")
    out = split.stratified_split(df, "id", "label")
    assert out.count() == 8_000 and out.where("is_test").count() == 1_600
    assert out.where("is_test").groupBy("label").count().where("count > 1").count() == 0


def test_corpus_without_texts_keeps_the_term_counts(spark, small_dir):
    counts = st.Corpus(spark, small_dir, texts=False).prepared
    assert counts.columns == ["line_no", "sentiment", "counts"]
    whole = st.Corpus(spark, small_dir, checkpoint=False).prepared.select(counts.columns)
    assert counts.count() == whole.count() and counts.exceptAll(whole).isEmpty()
