"""Judging page addresses: host and path rules, then a model of character n-grams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

#: (verdict, host and path): applies to the host, its subdomains and all paths that start so.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Made-up names of sites to keep out (1: gambling, medicines, adult, money, fakes, link trade, adverts, malware)
#: and of ordinary ones (0), as examples to learn from.
LABELLED_HOSTS = {
    1: """online-casino royalcasino casino777 megaslots slots-bonus luckyslots pokerroom texas-poker sportsbetting bet-online
        betting-tips livebets bingo-bonus roulette-live jackpot-spins free-spins canadian-pharmacy generic-pills diet-pills
        pills-without-prescription viagra-online cialis-discount cheapmeds steroids-shop adultvideos adult-chat free-porn
        pornvideos xxx-movies sexcams livesex hot-webcams escorts-tonight nude-girls adultdating payday-loans quick-loans
        easy-money earn-money-fast free-bitcoin crypto-doubler forex-profit getrich free-giftcards claim-prize you-won
        replica-watches cheap-handbags fake-rolex cheap-sunglasses cheap-essays buy-followers buy-backlinks linkexchange
        spamlinks seo-links article-spinner adserver ad-network adclick ads-delivery popunder tracking-pixel clicktracker
        banner-ads adtracking free-cracks keygen-download warez serial-keys virus-alert verify-account-login""".split(),
    0: """citylibrary riverside-school northern-times morning-herald weatherwatch gardenclub homecooking family-recipes
        history-society artmuseum state-university physics-institute opensource opendata dictionary grammar translation
        travelguide hiking-trails railways airport citybus bicycle-repair bookstore publisher poetry theatre orchestra
        filmfestival photography football tennisclub chess marathon council parliament ministry taxoffice lawfirm hospital
        dentist nursing charity foodbank church architects carpentry plumbing electrician furniture hardware software
        developers programming database robotics astronomy geology biology chemistry mathematics economics statistics dairy
        bakery coffee restaurant hotel camping seaside mountains lakes forestry birds dogs horses knitting pottery painting
        design fashion jewellery toys parenting kindergarten teachers students careers magazine journal radio podcasts
        television forum notes diary letters maps energy water recycling climate insurance savingsbank pensions""".split(),
}
_PREFIXES = ("", "www.", "m.", "blog.")
_PATHS = ("/", "/index.html", "/en/about", "/articles/2021/05/12", "/item/3301")
_ENDINGS = ("example.com", "example.org", "example.net")
NGRAM_CHARS = (3, 4, 5)
FEATURES = 1 << 14


def labelled_urls(spark: SparkSession, hosts: dict[int, list[str]] = LABELLED_HOSTS) -> DataFrame:
    """The examples as ``url``, ``label``: each host under several subdomains, endings and paths."""
    return (spark.range(1)
            .select(F.explode(F.lit([0, 1])).alias("label"))
            .select("label", F.posexplode(F.when(F.col("label") == 1, F.lit(hosts[1]))
                                          .otherwise(F.lit(hosts[0]))).alias("i", "host"))
            .select("label", "i", "host", F.explode(F.lit(list(_PREFIXES))).alias("prefix"))
            .select("*", F.posexplode(F.lit(list(_ENDINGS))).alias("j", "ending"))
            .select(F.concat(F.lit("https://"), "prefix", "host", F.lit("."), "ending",
                             F.element_at(F.lit(list(_PATHS)), (F.col("i") + F.col("j")) % len(_PATHS) + 1)).alias("url"),
                    F.col("label").cast("double").alias("label")))


def host_of(url: str) -> Column:
    """The host, A-Z lower-cased: from the first ``://`` up to ``/``, ``?``, ``#`` or the end, else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a (rule, verdict) struct, else null."""
    found = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _ngrams() -> Column:
    """Character n-grams of host and path, with marks at both ends of each."""
    def grams(text: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                           lambda i: F.substring(text, i, F.lit(n)))

    # numbers say nothing about a site: each digit counts as 0
    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat(F.lit("|"), "path", F.lit("$"))
    path = F.regexp_replace(path, "[0-9]+", "0")
    return F.flatten(F.array(*[grams(x, n) for x in (host, path) for n in NGRAM_CHARS]))


def _featurised(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_features")
    return hashing.transform(urls.withColumn("_ngrams", _ngrams()))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``score`` and ``verdict`` to each row's ``url``.

    The longest fitting rule decides; without one, an address is blocked if a logistic
    regression fitted on ``labelled`` (``url``, ``label``) finds that likelier than not. A null
    url, or one without ``://``, has an empty host and path and is judged all the same. Columns
    with the names of results are replaced; other columns stay.
    """
    parts = {"host": host_of("url"), "path": path_of("url")}
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.001, maxIter=200,
                               probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction") \
        .fit(_featurised(labelled.withColumns(parts)))
    scored = model.transform(_featurised(pages.withColumns(parts)))
    return (scored.withColumn("_rule", matching_rule(rules))
            .withColumns({"score": vector_to_array("_probability")[1], "rule": F.col("_rule.rule")})
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")))
            .drop("_ngrams", "_features", "_raw", "_probability", "_prediction", "_rule"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "score")
