"""Sentiment classification of labelled review lines.

Lines ``__label__<n> <text>`` are parsed (label 2 is positive, any other
negative), cleaned into lemmatised, stop-word-free text and turned into TF-IDF
weights over unigrams and bigrams. Multinomial Naive Bayes and L2 logistic
regression are trained on a stratified 80 % and compared on the other 20 %.
The word lists (stop words, lemma lexicon, irregular forms) are tables read
from the same folder as the reviews.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import evaluation, features, logistic, naive_bayes, text
from storelens.operators.profiling import value_counts
from storelens.operators.split import split_hash, stratified_split
from storelens.sources.tables import read_table, spread
from storelens.sources.text_files import parse_review_lines, read_csv, select_labeled
from storelens.sources.workspace import new_work_dir, reliable_checkpoint, save_table

LINES = "review_lines"
POSTS = "review_posts"
SEED = 42
TEST_SIZE = 0.2
TOP_TERMS = 200
ERROR_EXAMPLES = 5
MODELS = ("Naive Bayes", "Logistic Regression")


@dataclass
class WordLists:
    stop_words: list[str]
    lexicon: list[str]
    exceptions: dict[str, list[str]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordLists":
        stop = [r[0] for r in text.bounded_values(read_table(spark, folder, "stop_words"), ["word"])]
        lex = [r[0] for r in text.bounded_values(read_table(spark, folder, "lemma_lexicon"), ["lemma"])]
        exc: dict[str, list[str]] = {}
        for form, lemma in text.bounded_values(read_table(spark, folder, "lemma_exceptions"), ["form", "lemma"]):
            if form is not None and lemma is not None:
                exc.setdefault(form, []).append(lemma)
        return cls([w for w in stop if w is not None], [w for w in lex if w is not None], exc)

    def clean_tokens(self, col):
        return text.clean_tokens(col, self.stop_words, self.lexicon, self.exceptions)


def parsed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, text, sentiment`` for every labelled line."""
    return parse_review_lines(spread(read_table(spark, folder, LINES), "line_no"))


def prepare(reviews: DataFrame, words: WordLists, doc: str = "line_no", keep=("sentiment",)) -> DataFrame:
    """Cleaned text, n-gram terms and per-document term counts, computed row by row."""
    clean = F.array_join(words.clean_tokens(F.col("text")), " ")
    staged = reviews.select(doc, *keep, clean.alias("clean_text"))
    with_terms = staged.select("*", text.ngram_terms(F.col("clean_text")).alias("terms"))
    return text.with_term_counts(with_terms, "terms", "counts")


class Corpus:
    """Parsed and prepared reviews of one folder, materialised once.

    Without ``texts`` only term counts are kept of each review, which is all that Naive Bayes needs.
    """

    def __init__(self, spark: SparkSession, folder: str, checkpoint: bool = True, texts: bool = True):
        self.spark = spark
        self.folder = folder
        self.checkpoint = checkpoint
        self.texts = texts

    @cached_property
    def words(self) -> WordLists:
        return WordLists.load(self.spark, self.folder)

    @cached_property
    def reviews(self) -> DataFrame:
        return parsed_reviews(self.spark, self.folder)

    @cached_property
    def prepared(self) -> DataFrame:
        df = prepare(self.reviews, self.words)
        df = df if self.texts else df.drop("clean_text", "terms")
        return reliable_checkpoint(df) if self.checkpoint else df

    def terms(self, docs: DataFrame | None = None, keep=()) -> DataFrame:
        return features.doc_terms(self.prepared if docs is None else docs, "line_no", "counts", list(keep))

    @cached_property
    def vocabulary(self) -> DataFrame:
        n = self.prepared.select(F.count(F.lit(1))).scalar()
        return reliable_checkpoint(features.fit_vocabulary(self.terms(), n)) if self.checkpoint else \
            features.fit_vocabulary(self.terms(), n)

    @cached_property
    def weights(self) -> DataFrame:
        return features.tfidf_weights(self.terms(keep=["sentiment"]), self.vocabulary, "line_no", ["sentiment"])

    @cached_property
    def nb_model(self) -> DataFrame:
        model = naive_bayes.fit(self.weights, self.prepared.select("line_no", "sentiment"), self.vocabulary,
                                label="sentiment")
        return reliable_checkpoint(model) if self.checkpoint else model

    def nb_predictions(self) -> DataFrame:
        docs = self.prepared.select("line_no", F.col("sentiment").alias("actual"))
        return naive_bayes.predict(self.weights.drop("sentiment"), docs, self.nb_model, "line_no", "sentiment")

    @cached_property
    def labels(self) -> list[str]:
        """Sorted distinct sentiments of all parsed reviews (a handful of labels)."""
        distinct = self.reviews.select("sentiment").distinct()
        return sorted(r[0] for r in text.bounded_values(distinct, ["sentiment"], naive_bayes.MAX_CLASSES))


class LabeledTexts(Corpus):
    """A corpus over any table of texts and labels; each row counts, repeated ones included."""

    def __init__(self, spark: SparkSession, words_folder: str, rows: DataFrame, text_col: str, label_col: str):
        super().__init__(spark, words_folder)
        numbered = select_labeled(rows, text_col, label_col).select(
            F.monotonically_increasing_id().alias("line_no"), F.col(text_col).cast("string").alias("text"),
            F.col(label_col).alias("sentiment"))
        self._rows = save_table(numbered, "labeled-texts")

    @cached_property
    def reviews(self) -> DataFrame:
        return spread(self._rows, "line_no")


# ---------------------------------------------------------------- loading

def ingest_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled review line: line number, text and sentiment."""
    return save_table(parsed_reviews(spark, folder), "review-lines")


def load_review_posts(spark: SparkSession, folder: str, text_col: str = "review_text",
                      label_col: str = "sentiment") -> DataFrame:
    return select_labeled(read_table(spark, folder, POSTS), text_col, label_col, keep=["post_id"])


def ingest_review_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Review posts with text and a normalised label; rows missing either dropped."""
    return load_review_posts(spark, folder)


def sentiment_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per normalised sentiment label, most frequent first."""
    return value_counts(load_review_posts(spark, folder), "sentiment", "sentiment", "n")


# ---------------------------------------------------------------- text features

def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised tokens of every review."""
    return parsed_reviews(spark, folder).select("line_no", text.tokenize(F.col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without stop words and all-digit tokens."""
    words = WordLists.load(spark, folder)
    return parsed_reviews(spark, folder).select(
        "line_no", text.remove_stop_words(text.tokenize(F.col("text")), words.stop_words).alias("tokens"))


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens reduced to their noun lemmas."""
    words = WordLists.load(spark, folder)
    return parsed_reviews(spark, folder).select("line_no", words.clean_tokens(F.col("text")).alias("tokens"))


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's cleaned text with its sentiment."""
    return Corpus(spark, folder, checkpoint=False).prepared.select("line_no", "sentiment", "clean_text")


def top_terms_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent cleaned terms per sentiment, weighted by the top term."""
    prepared = Corpus(spark, folder, checkpoint=False).prepared
    tokens = F.filter(F.split(F.col("clean_text"), " "), lambda t: t != F.lit(""))
    return text.top_terms(prepared.select("sentiment", tokens.alias("tokens")), "sentiment", "tokens", TOP_TERMS)


def review_ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts per review."""
    return Corpus(spark, folder, checkpoint=False).terms()


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 5,000-term vocabulary with document frequency and smoothed idf."""
    return Corpus(spark, folder).vocabulary


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised TF-IDF weight of every vocabulary term in every review."""
    return Corpus(spark, folder).weights.drop("sentiment")


# ---------------------------------------------------------------- models on all reviews

def naive_bayes_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sentiment term log-probabilities and log priors of the Naive Bayes model."""
    return Corpus(spark, folder).nb_model


def predict_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's actual and Naive Bayes predicted sentiment."""
    return Corpus(spark, folder).nb_predictions()


def logistic_fit(docs: DataFrame, vocabulary: DataFrame, labels: list[str]):
    """TF-IDF vectors of ``docs`` (materialised) and the logistic model fitted on them.

    The model knows a label by its place in the sorted list ``labels``.
    """
    vectors = features.tfidf_vectors(docs.select("line_no", "sentiment", "terms"), "terms", vocabulary)
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("sentiment")) - 1
    data = reliable_checkpoint(vectors.select("line_no", "features", place.cast("double").alias("label")))
    return data, logistic.fit(data, "label", classes=len(labels))


def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient per vocabulary term, plus the intercept (null term)."""
    corpus = Corpus(spark, folder)
    if not corpus.labels:
        return logistic.no_coefficients(spark)
    _, model = logistic_fit(corpus.prepared, corpus.vocabulary, corpus.labels)
    terms, _ = features.vocabulary_lists(corpus.vocabulary)
    return logistic.coefficients(spark, model, terms)


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, correct predictions and accuracy of Naive Bayes on all reviews."""
    return evaluation.accuracy(predict_naive_bayes(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per sentiment with macro and weighted means."""
    return evaluation.classification_report(predict_naive_bayes(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled actual x predicted counts of Naive Bayes on all reviews."""
    corpus = Corpus(spark, folder)
    return evaluation.confusion_matrix(corpus.nb_predictions(), corpus.labels)


# ---------------------------------------------------------------- the classification job

def stratified_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's test flag in a stratified 80/20 split (seed 42)."""
    prepared = Corpus(spark, folder, checkpoint=False).prepared.select("line_no", "sentiment")
    return stratified_split(prepared, "line_no", "sentiment", TEST_SIZE, SEED)


class Classification:
    """Train both models on the training rows and score the test rows."""

    def __init__(self, corpus: Corpus, seed: int = SEED, test_size: float = TEST_SIZE):
        self.corpus = corpus
        self.seed = seed
        split = stratified_split(corpus.prepared, "line_no", "sentiment", test_size, seed)
        self.split = reliable_checkpoint(split)
        self.train = self.split.filter(~F.col("is_test"))
        self.test = self.split.filter(F.col("is_test"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        n = self.train.select(F.count(F.lit(1))).scalar()
        terms = features.doc_terms(self.train, "line_no", "counts")
        return reliable_checkpoint(features.fit_vocabulary(terms, n))

    def _weights(self, docs: DataFrame, keep=()) -> DataFrame:
        terms = features.doc_terms(docs, "line_no", "counts", list(keep))
        return features.tfidf_weights(terms, self.vocabulary, "line_no", list(keep))

    @cached_property
    def predictions(self) -> dict[str, DataFrame]:
        nb = reliable_checkpoint(naive_bayes.fit(
            self._weights(self.train, ["sentiment"]), self.train.select("line_no", "sentiment"),
            self.vocabulary, label="sentiment"))
        test_docs = self.test.select("line_no", F.col("sentiment").alias("actual"))
        nb_pred = naive_bayes.predict(self._weights(self.test), test_docs, nb, "line_no", "sentiment")
        labels = self.corpus.labels
        if self.train.isEmpty():  # nothing to learn from
            lr_pred = test_docs.withColumn("predicted", F.lit(None).cast("string"))
        else:
            _, lr = logistic_fit(self.train, self.vocabulary, labels)
            test_vec = features.tfidf_vectors(self.test.select("line_no", "sentiment", "terms"), "terms", self.vocabulary)
            lr_pred = lr.transform(test_vec).select(
                "line_no", F.col("sentiment").alias("actual"),
                F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1).alias("predicted"))
        return {MODELS[0]: reliable_checkpoint(nb_pred), MODELS[1]: reliable_checkpoint(lr_pred)}

    def results(self) -> DataFrame:
        """Accuracy and macro precision, recall and F1 per model on the test rows."""
        parts = [evaluation.model_summary(p, name) for name, p in self.predictions.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def comparison(self) -> DataFrame:
        from pyspark.sql import Window
        ranked = self.results().withColumn("_r", F.row_number().over(
            Window.orderBy(F.desc("macro_f1"), F.asc("model"))))
        return ranked.select("model", "accuracy", "macro_precision", "macro_recall", "macro_f1",
                             (F.col("_r") == 1).alias("is_best")).orderBy(F.desc("macro_f1"), "model")

    def best_model(self) -> str:
        return self.comparison().first()["model"]

    def errors(self, n: int = ERROR_EXAMPLES) -> DataFrame:
        """``n`` misclassified test rows of the best model, in seeded hash order."""
        preds = self.predictions[self.best_model()]
        wrong = preds.filter(F.col("actual") != F.col("predicted"))
        picked = wrong.orderBy(split_hash("line_no", self.seed), "line_no").limit(n)
        return (picked.join(self.test.select("line_no", F.col("clean_text").alias("text")), "line_no")
                .select("line_no", "text", "actual", "predicted").orderBy(split_hash("line_no", self.seed)))

    def label_scores(self) -> DataFrame:
        """Per model and label: its rows, its test rows, and precision, recall and F1 on these."""
        posts = value_counts(self.corpus.reviews, "sentiment", "sentiment", "posts")
        parts = []
        for name, preds in self.predictions.items():
            found = evaluation.per_label(preds).withColumnRenamed("label", "sentiment").drop("tp")
            parts.append(posts.join(found, "sentiment", "left").na.fill(0).select(
                F.lit(name).alias("model"), "sentiment", "posts", "support", "precision", "recall", "f1"))
        return parts[0].unionByName(parts[1])

    def confusion(self, model: str) -> DataFrame:
        return evaluation.confusion_matrix(self.predictions[model], self.corpus.labels)


def classify_review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole sentiment job; return test-set accuracy and macro scores of both models."""
    return classify_review_sentiment_job(spark, folder, new_work_dir(spark, "sentiment"))["test_scores"]


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' test metrics, best macro F1 first, with the winner flagged."""
    return Classification(Corpus(spark, folder)).comparison()


def misclassified_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Five misclassified test reviews of the best model, with cleaned text."""
    return Classification(Corpus(spark, folder)).errors()


def classify_review_sentiment_job(spark: SparkSession, folder: str, output_dir: str) -> dict[str, DataFrame]:
    """Whole sentiment job; writes every report below ``output_dir`` (replacing it)."""
    return write_classification(Corpus(spark, folder), output_dir)


def classify_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on the review posts; return both models' test scores per label."""
    posts = read_table(spark, folder, POSTS)
    return classify_texts_job(spark, posts, folder, new_work_dir(spark, "post-sentiment"))["label_scores"]


def classify_texts_job(spark: SparkSession, source: DataFrame | str, words_folder: str, output_dir: str,
                       text_col: str = "review_text", label_col: str = "sentiment") -> dict[str, DataFrame]:
    """Whole sentiment job on a table, or the CSV file of that path, with any number of labels.

    Rows without text or label are dropped; every label that occurs is a class. ``words_folder``
    holds the word lists. Raises ``ValueError`` when a named column is missing. Every report is
    written below ``output_dir``, replacing earlier ones.
    """
    rows = read_csv(spark, source, encoding_errors="ignore") if isinstance(source, str) else source
    return write_classification(LabeledTexts(spark, words_folder, rows, text_col, label_col), output_dir)


def write_classification(corpus: Corpus, output_dir: str) -> dict[str, DataFrame]:
    """Train and compare both models on a corpus; write every report and read it back."""
    job = Classification(corpus)
    prepared = corpus.prepared
    tokens = F.filter(F.split(F.col("clean_text"), " "), lambda t: t != F.lit(""))
    tables = {
        "class_distribution": value_counts(corpus.reviews, "sentiment", "sentiment", "n"),
        "top_terms": text.top_terms(prepared.select("sentiment", tokens.alias("tokens")), "sentiment", "tokens",
                                    TOP_TERMS),
        "label_scores": job.label_scores(),
        "test_scores": job.results(),
        "model_results": job.comparison(),
        "error_examples": job.errors(),
    }
    for i, name in enumerate(MODELS):
        tables[f"confusion_matrix_{i}"] = job.confusion(name).withColumn("model", F.lit(name))
    base = output_dir.rstrip("/")
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}")
    return {name: corpus.spark.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in tables.items()}


# ---------------------------------------------------------------- SQL restatements

_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"
_NON_WS = r"[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"
_PUNCT = text.PUNCTUATION.replace("'", "''")


def _suffix_sql(t: str) -> str:
    return ", ".join(f"CASE WHEN suffix({t}, '{s}') THEN left({t}, length({t}) - {len(s)}) || '{r}' END"
                     for s, r in text.SUFFIX_RULES)


_PARSED = f"""parsed AS (
  SELECT line_no, substr(l, strpos(l, ' ') + 1) AS text,
         CASE WHEN substr(l, 10, strpos(l, ' ') - 10) = '2' THEN 'positive' ELSE 'negative' END AS sentiment
  FROM (SELECT line_no, regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS l FROM review_lines)
  WHERE starts_with(l, '__label__') AND strpos(l, ' ') > 0)"""
_TOKENS = f"""tok AS (
  SELECT line_no, sentiment, regexp_extract_all(translate(regexp_replace(lower(text),
         'http{_NON_WS}+|www{_NON_WS}+', ' ', 'g'), '{_PUNCT}', ''), '{_NON_WS}+') AS tokens FROM parsed)"""
_NOSTOP = r"""nostop AS (
  SELECT line_no, sentiment, list_filter(tokens, lambda t: NOT list_contains(words, t)
         AND NOT regexp_full_match(t, '\p{Nd}+')) AS tokens
  FROM tok, (SELECT list(word) AS words FROM stop_words))"""
_LEMMA = f"""lem AS (
  SELECT line_no, sentiment, list_transform(tokens, lambda t: coalesce(list_min(list_transform(list_filter(
           CASE WHEN list_contains(forms, t) THEN [t, exc[t]]
                ELSE list_filter([t, {_suffix_sql('t')}], lambda c: c IS NOT NULL) END,
           lambda c: list_contains(lex, c)), lambda c: {{'n': length(c), 'w': c}})).w, t)) AS tokens
  FROM nostop, (SELECT list(lemma) AS lex FROM lemma_lexicon),
       (SELECT map(list(form), list(lemma)) AS exc, list(form) AS forms FROM lemma_exceptions))"""
_CLEAN = "clean AS (SELECT line_no, sentiment, array_to_string(tokens, ' ') AS clean_text FROM lem)"
_COUNTS = r"""ng AS (SELECT line_no, regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}') AS t FROM clean),
counts AS (SELECT line_no, term, count(*) AS tf FROM (
  SELECT line_no, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM ng)
  GROUP BY ALL)"""
_VOCAB = """vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS index, total, df,
         ln((1 + n) / (1 + df)) + 1 AS idf
  FROM (SELECT term, sum(tf) AS total, count(*) AS df FROM counts GROUP BY term), (SELECT count(*) AS n FROM clean)
  QUALIFY index < 5000)"""
_WEIGHTS = """weights AS (
  SELECT line_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight
  FROM (SELECT c.line_no, c.term, c.tf * v.idf AS w FROM counts c JOIN vocab v USING (term)))"""
_MODEL = """model AS (
  SELECT cls.sentiment, vocab.term,
         ln((coalesce(s.s, 0) + 1) / (coalesce(tt.total, 0) + (SELECT count(*) FROM vocab))) AS log_prob, pri.log_prior
  FROM (SELECT DISTINCT sentiment FROM clean) cls CROSS JOIN vocab
  LEFT JOIN (SELECT c.sentiment, w.term, sum(w.weight) AS s FROM weights w JOIN clean c USING (line_no)
             GROUP BY ALL) s ON s.sentiment = cls.sentiment AND s.term = vocab.term
  LEFT JOIN (SELECT c.sentiment, sum(w.weight) AS total FROM weights w JOIN clean c USING (line_no)
             GROUP BY ALL) tt ON tt.sentiment = cls.sentiment
  JOIN (SELECT sentiment, ln(count(*) / (SELECT count(*) FROM clean)) AS log_prior FROM clean GROUP BY ALL) pri
    ON pri.sentiment = cls.sentiment)"""
_PRED = """pred AS (
  SELECT line_no, actual, first(cls ORDER BY score DESC, cls) AS predicted FROM (
    SELECT c.line_no, c.sentiment AS actual, pc.cls, pc.log_prior + coalesce(ds.s, 0) AS score
    FROM clean c CROSS JOIN (SELECT DISTINCT sentiment AS cls, log_prior FROM model) pc
    LEFT JOIN (SELECT w.line_no, m.sentiment AS cls, sum(w.weight * m.log_prob) AS s
               FROM weights w JOIN model m USING (term) GROUP BY ALL) ds
      ON ds.line_no = c.line_no AND ds.cls = pc.cls)
  GROUP BY line_no, actual)"""


def _chain(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_TO_CLEAN = (_PARSED, _TOKENS, _NOSTOP, _LEMMA, _CLEAN)
_TO_PRED = _TO_CLEAN + (_COUNTS, _VOCAB, _WEIGHTS, _MODEL, _PRED)

INGEST_REVIEW_LINES_SQL = _chain(_PARSED) + "SELECT line_no, text, sentiment FROM parsed"
REVIEW_TOKENS_SQL = _chain(_PARSED, _TOKENS) + "SELECT line_no, tokens FROM tok"
REMOVE_STOP_WORDS_SQL = _chain(_PARSED, _TOKENS, _NOSTOP) + "SELECT line_no, tokens FROM nostop"
LEMMATIZE_TOKENS_SQL = _chain(_PARSED, _TOKENS, _NOSTOP, _LEMMA) + "SELECT line_no, tokens FROM lem"
CLEAN_REVIEW_TEXT_SQL = _chain(*_TO_CLEAN) + "SELECT line_no, sentiment, clean_text FROM clean"
REVIEW_NGRAM_COUNTS_SQL = _chain(*_TO_CLEAN, _COUNTS) + "SELECT line_no, term, tf FROM counts"
TFIDF_VOCABULARY_SQL = _chain(*_TO_CLEAN, _COUNTS, _VOCAB) + "SELECT term, index, total, df, idf FROM vocab"
TFIDF_WEIGHTS_SQL = _chain(*_TO_CLEAN, _COUNTS, _VOCAB, _WEIGHTS) + "SELECT line_no, term, weight FROM weights"
NAIVE_BAYES_TERM_WEIGHTS_SQL = (_chain(*_TO_CLEAN, _COUNTS, _VOCAB, _WEIGHTS, _MODEL)
                                + "SELECT sentiment, term, log_prob, log_prior FROM model")
PREDICT_NAIVE_BAYES_SQL = _chain(*_TO_PRED) + "SELECT line_no, actual, predicted FROM pred"
PREDICTION_ACCURACY_SQL = _chain(*_TO_PRED) + """
SELECT count(*) AS rows, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy FROM pred"""
CLASSIFICATION_REPORT_SQL = _chain(*_TO_PRED) + """,
lab AS (SELECT actual AS label FROM pred UNION SELECT predicted FROM pred),
per AS (
  SELECT label, coalesce(tp / nullif(npred, 0), 0.0) AS precision, coalesce(tp / nullif(nact, 0), 0.0) AS recall,
         nact AS support FROM (
    SELECT label, count(*) FILTER (WHERE actual = label AND predicted = label) AS tp,
           count(*) FILTER (WHERE predicted = label) AS npred, count(*) FILTER (WHERE actual = label) AS nact
    FROM lab, pred GROUP BY label)),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f"""
CONFUSION_MATRIX_SQL = _chain(*_TO_PRED) + """
SELECT a.label AS actual, p.label AS predicted, count(pred.line_no) AS n
FROM (SELECT DISTINCT sentiment AS label FROM parsed) a CROSS JOIN (SELECT DISTINCT sentiment AS label FROM parsed) p
LEFT JOIN pred ON pred.actual = a.label AND pred.predicted = p.label GROUP BY ALL ORDER BY 1, 2"""
TOP_TERMS_BY_SENTIMENT_SQL = _chain(*_TO_CLEAN) + """
SELECT sentiment, CAST(rank AS INTEGER) AS rank, term, n, n / max(n) OVER (PARTITION BY sentiment) AS weight
FROM (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) AS rank
      FROM (SELECT sentiment, term, count(*) AS n
            FROM (SELECT sentiment, unnest(string_split(clean_text, ' ')) AS term FROM clean)
            WHERE term <> '' GROUP BY ALL))
WHERE rank <= 200"""
INGEST_REVIEW_POSTS_SQL = f"""
SELECT post_id, review_text, lower(regexp_replace(sentiment, '^{_WS}+|{_WS}+$', '', 'g')) AS sentiment
FROM review_posts WHERE review_text IS NOT NULL AND sentiment IS NOT NULL"""
SENTIMENT_CLASS_DISTRIBUTION_SQL = f"""
SELECT sentiment, count(*) AS n FROM ({INGEST_REVIEW_POSTS_SQL}) GROUP BY sentiment ORDER BY n DESC, sentiment"""
