"""Text cleaning and term features, as column expressions over one review each.

Cleaning lower-cases, replaces URLs by a space, deletes ASCII punctuation,
splits on white space, drops stop words and all-digit tokens and reduces every
token to its noun lemma. The word lists are small, fixed tables: they are read
once and embedded as literal sets, which Spark evaluates as hash lookups
(``INSET``) inside each row, so cleaning needs no join and no shuffle.

Term counting also stays inside the row: the review's terms are sorted and
equal neighbours counted, giving ``array<struct<term, tf>>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import NON_WS

# ASCII punctuation deleted during normalisation.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
URL_PATTERN = rf"(?U)http{NON_WS}+|www{NON_WS}+"
TOKEN_PATTERN = rf"(?U){NON_WS}+"
DIGITS_PATTERN = r"^\p{Nd}+$"
# Terms for n-grams: runs of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Noun suffix rewrites tried when a token is not an irregular form: (suffix, replacement).
SUFFIX_RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]

# Largest word list embedded into expressions.
MAX_WORD_LIST = 500_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bounded_values(df: DataFrame, cols: list[str], limit: int = MAX_WORD_LIST) -> list[tuple]:
    """Collect a small lookup table, refusing tables above ``limit`` rows."""
    rows = df.select(*cols).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Lookup table has more than {limit} rows; too large to embed.")
    return [tuple(r) for r in rows]


def normalize_text(text) -> Column:
    """Lower-case, URLs replaced by a space, ASCII punctuation deleted."""
    t = F.lower(_col(text))
    t = F.regexp_replace(t, URL_PATTERN, " ")
    return F.translate(t, PUNCTUATION, "")


def tokenize(text) -> Column:
    """Normalised text split on runs of white space, without empty tokens."""
    return F.regexp_extract_all(normalize_text(text), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens, stop_words: list[str]) -> Column:
    """Drop stop words (exact match) and all-digit tokens, keeping order."""
    words = sorted(set(stop_words))
    keep = (lambda t: ~t.isin(words) & ~t.rlike(DIGITS_PATTERN)) if words else (lambda t: ~t.rlike(DIGITS_PATTERN))
    return F.filter(_col(tokens), keep)


def _candidates(token: str, lexicon: set[str], exceptions: dict[str, list[str]]) -> list[str]:
    if token in exceptions:
        return [token, *exceptions[token]]
    return [token] + [token[: len(token) - len(s)] + r for s, r in SUFFIX_RULES if token.endswith(s)]


def lemma_of(token: str, lexicon: set[str], exceptions: dict[str, list[str]]) -> str:
    """The noun lemma of one token (see ``lemmatize``)."""
    known = [c for c in _candidates(token, lexicon, exceptions) if c in lexicon]
    return min(known, key=lambda c: (len(c), c)) if known else token


def lemma_table(lexicon: list[str], exceptions: dict[str, list[str]]) -> dict[str, str]:
    """Every form whose lemma differs from itself, with that lemma.

    A token can only change if one of its candidates is in the lexicon, so the
    forms are found by running each rewrite backwards from every lexicon entry,
    plus the irregular forms; each is then resolved with the same candidate
    rule. The table is bounded by the lexicon size times the number of rules.
    """
    lex = set(lexicon)
    forms = set(exceptions)
    for lemma in lex:
        for suffix, replacement in SUFFIX_RULES:
            if lemma.endswith(replacement):
                form = lemma[: len(lemma) - len(replacement)] + suffix
                if form not in exceptions:
                    forms.add(form)
    table = {}
    for form in forms:
        lemma = lemma_of(form, lex, exceptions)
        if lemma != form:
            table[form] = lemma
    return table


def lemmatize(tokens, lexicon: list[str], exceptions: dict[str, list[str]]) -> Column:
    """Replace each token by its noun lemma.

    Candidates are the token plus its listed lemmas if it is an irregular form,
    otherwise plus every applicable suffix rewrite. Among candidates in the
    lexicon the shortest wins, alphabetically first on ties; with none the
    token stays. Tokens are tested against the set of changing forms (a hash
    lookup); only those look up their lemma.
    """
    table = lemma_table(lexicon, exceptions)
    if not table:
        return _col(tokens)
    forms = sorted(table)
    mapping = F.create_map(*[x for f in forms for x in (F.lit(f), F.lit(table[f]))])
    return F.transform(_col(tokens), lambda t: F.when(t.isin(forms), F.element_at(mapping, t)).otherwise(t))


def clean_tokens(text, stop_words: list[str], lexicon: list[str], exceptions: dict[str, list[str]]) -> Column:
    return lemmatize(remove_stop_words(tokenize(text), stop_words), lexicon, exceptions)


def clean_text(text, stop_words: list[str], lexicon: list[str], exceptions: dict[str, list[str]]) -> Column:
    """Cleaned tokens joined by single spaces (empty string when nothing is left)."""
    return F.array_join(clean_tokens(text, stop_words, lexicon, exceptions), " ")


def _using(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)``, with ``value`` computed once per row however often ``make`` refers to it."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def ngram_terms(clean) -> Column:
    """Unigrams and bigrams of the runs of 2+ word characters, with repeats."""
    def terms(toks: Column) -> Column:
        followers = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
        return F.concat(toks, F.transform(followers, lambda b, i: F.concat(F.get(toks, i), F.lit(" "), b)))
    return _using(F.regexp_extract_all(_col(clean), F.lit(TERM_PATTERN), 0), terms)


def term_counts(terms) -> Column:
    """``array<struct<term, tf>>``: each distinct term with its number of occurrences.

    Terms are sorted; a run of equal neighbours is one term, its length the count.
    """
    def counts(s: Column) -> Column:
        starts = F.array_compact(F.transform(s, lambda x, i: F.when((i == 0) | (x != F.get(s, i - 1)), i)))
        return _using(starts, lambda begin: F.transform(begin, lambda b, j: F.struct(
            F.get(s, b).alias("term"), (F.coalesce(F.get(begin, j + 1), F.size(s)) - b).cast("bigint").alias("tf"))))
    return _using(F.sort_array(F.array_compact(_col(terms))), counts)


def with_term_counts(df: DataFrame, terms: str, name: str = "counts") -> DataFrame:
    """Add ``name`` = term counts of the ``terms`` array."""
    return df.select("*", term_counts(F.col(terms)).alias(name))


def top_terms(df: DataFrame, label: str, tokens: str, k: int = 200) -> DataFrame:
    """The ``k`` most frequent tokens per label, weighted relative to the top one.

    The ``row_number() <= k`` filter lets Spark keep only each task's local top
    ``k`` per label before the shuffle, so a label's whole vocabulary never
    gathers in one task.
    """
    from pyspark.sql import Window
    counts = (df.select(label, F.explode_outer(tokens).alias("term")).filter(F.col("term").isNotNull())
              .groupBy(label, "term").agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy(label).orderBy(F.desc("n"), F.asc("term")))).filter(F.col("rank") <= k)
    top = Window.partitionBy(label)
    return ranked.select(label, F.col("rank").cast("int"), "term", "n",
                         (F.col("n") / F.max("n").over(top)).alias("weight"))
