"""Customer segmentation and purchase reporting from online-shop invoice lines.

A line's amount is quantity x price (the table has no total column). Purchase
lines have a customer and a positive amount; cancellations, write-offs and
adjustments are dropped, not netted, and repeated identical lines each count.
RFM features per customer are z-scored with the population standard deviation
and clustered with k-means (k = 4, best of ten restarts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import round_half_even
from storelens.operators import calendar, clustering, transactions
from storelens.operators.roles import SEGMENTATION_ROLES, bind_roles
from storelens.sources.batch_table import BatchTable
from storelens.sources.tables import read_table
from storelens.sources.workspace import new_work_dir, reliable_checkpoint

TABLE = "invoice_lines"
FEATURES = ["recency", "frequency", "monetary"]
Z_FEATURES = [f"{c}_z" for c in FEATURES]
SEGMENTS = 4
ELBOW_KS = range(1, 11)


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def roles_of(df: DataFrame, overrides: dict | None = None) -> dict:
    roles = bind_roles(df.columns, SEGMENTATION_ROLES, overrides)
    if roles["customer"] is None:
        raise ValueError("Customer column not found; pass an override for the customer role.")
    return roles


def lines_with_amount(df: DataFrame, roles: dict | None = None) -> DataFrame:
    roles = roles or roles_of(df)
    return transactions.with_amount(df, roles["quantity"], roles["price"], roles["total"])


def purchases(df: DataFrame, roles: dict | None = None) -> DataFrame:
    roles = roles or roles_of(df)
    return transactions.valid_purchases(lines_with_amount(df, roles), roles["customer"])


def rfm_table(df: DataFrame, roles: dict | None = None, dated: bool = True) -> DataFrame:
    roles = roles or roles_of(df)
    return transactions.rfm(purchases(df, roles), roles["customer"], roles["date"] if dated else None)


# ---------------------------------------------------------------- line reports

def invoice_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line with its amount = quantity x price."""
    return lines_with_amount(load(spark, folder))


def valid_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that count as purchases: a known customer and a positive amount."""
    return purchases(load(spark, folder)).select(
        "invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id", "amount")


def distinct_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct invoice line once, with how many copies of it exist."""
    return transactions.distinct_rows_with_copies(load(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue and distinct customers per country, highest revenue first."""
    valid = purchases(load(spark, folder))
    return (valid.groupBy("country")
            .agg(transactions.money_sum("amount").alias("revenue"), F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.desc("revenue"), F.asc("country")))


def monthly_invoice_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue, lines and customers per month over a gap-free calendar."""
    valid = purchases(load(spark, folder))
    return calendar.gap_free_totals(
        valid, F.col("invoice_date"),
        {"revenue": transactions.money_sum("amount"), "lines": F.count(F.lit(1)),
         "customers": F.count_distinct("customer_id")},
        unit="month", label="month_end")


# ---------------------------------------------------------------- RFM and segments

def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, monetary value and average purchase value per customer."""
    return rfm_table(load(spark, folder))


def customer_rfm_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and monetary value per customer ignoring dates; recency is 0."""
    return rfm_table(load(spark, folder), dated=False)


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each RFM feature over customers."""
    from storelens.operators.profiling import describe_numeric
    return describe_numeric(customer_rfm(spark, folder), FEATURES + ["average_purchase_value"])


def rfm_zscores_of(rfm: DataFrame) -> DataFrame:
    return transactions.zscores(rfm, FEATURES)


def rfm_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of recency, frequency and monetary value per customer."""
    return rfm_zscores_of(customer_rfm(spark, folder)).select("customer_id", *Z_FEATURES)


class Segmentation:
    """RFM features, their z-scores and the k-means segments of one input.

    ``features`` may give the RFM table of the lines where it is not the usual one. Customers
    without a date have no recency; they take no part in scaling or clustering and get no cluster.
    """

    def __init__(self, lines: DataFrame, k: int = SEGMENTS, restarts: int = clustering.DEFAULT_RESTARTS,
                 seed: int = clustering.DEFAULT_SEED, roles: dict | None = None, features: DataFrame | None = None):
        self.roles = roles or roles_of(lines)
        self.customer = self.roles["customer"]
        rfm = reliable_checkpoint(rfm_table(lines, self.roles) if features is None else features)
        self.points = reliable_checkpoint(rfm_zscores_of(rfm.where(F.col("recency").isNotNull())))
        self.undated = rfm.where(F.col("recency").isNull())
        self.k, self.restarts, self.seed = k, restarts, seed
        self._centers = None

    @property
    def centers(self) -> list[list[float]]:
        if self._centers is None:
            self._centers = clustering.fit_clusters(self.points, Z_FEATURES, self.k, self.restarts, self.seed)
        return self._centers

    def segments(self) -> DataFrame:
        out = clustering.assign(self.points, Z_FEATURES, self.centers).unionByName(
            self.undated.withColumn("cluster", F.lit(None).cast("int")), allowMissingColumns=True)
        return out.select(self.customer, *FEATURES, "average_purchase_value", "cluster")

    def elbow(self, ks=ELBOW_KS) -> DataFrame:
        curve, centers = clustering.elbow_curve(self.points, Z_FEATURES, ks, self.restarts, self.seed)
        if self.k in centers and self._centers is None:
            self._centers = centers[self.k]
        return self.points.sparkSession.createDataFrame(curve, "k int, inertia double")


def profile_of(segments: DataFrame) -> DataFrame:
    """Mean unscaled features per cluster, rounded to 2 places (half to even)."""
    return (segments.groupBy("cluster")
            .agg(*[round_half_even(F.avg(c), 2).alias(c) for c in FEATURES + ["average_purchase_value"]])
            .orderBy("cluster"))


def sizes_of(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers")).orderBy("cluster")


def kmeans_elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest within-cluster sum of squares found for k = 1..10."""
    return Segmentation(load(spark, folder)).elbow()


def assign_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's RFM segment (0..3)."""
    return Segmentation(load(spark, folder)).segments().select("customer_id", "cluster")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per RFM segment."""
    return sizes_of(Segmentation(load(spark, folder)).segments())


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average recency, frequency, monetary and purchase value per segment."""
    return profile_of(Segmentation(load(spark, folder)).segments())


def cluster_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled RFM point and segment of every customer, for scatter charts."""
    return Segmentation(load(spark, folder)).segments().select(
        "customer_id", "recency", "frequency", "monetary", "cluster")


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole segmentation job; return each customer's RFM features and cluster."""
    return segment_customers_job(spark, load(spark, folder), new_work_dir(spark, "segmentation"))["customer_segments"]


def segment_customers_job(spark: SparkSession, lines: DataFrame, output_dir: str,
                          roles: dict | None = None) -> dict[str, DataFrame]:
    """Whole segmentation job; writes segments, profile, elbow curve and sizes.

    Every output folder is replaced on each run.
    """
    return write_segments(Segmentation(lines, roles=roles), output_dir)


def write_segments(seg: Segmentation, output_dir: str) -> dict[str, DataFrame]:
    """Write segments, profile, elbow curve and sizes, replacing earlier ones, and read them back."""
    elbow = seg.elbow()
    segments = reliable_checkpoint(seg.segments())
    tables = {"customer_segments": segments, "cluster_profile": profile_of(segments),
              "elbow_curve": elbow, "customers_per_cluster": sizes_of(segments)}
    base = output_dir.rstrip("/")
    for name, df in tables.items():
        (df if name == "customer_segments" else df.coalesce(1)).write.mode("overwrite").parquet(f"{base}/{name}")
    return {name: df.sparkSession.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in tables.items()}


# ---------------------------------------------------------------- ingestion

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def classify_lines(df: DataFrame) -> DataFrame:
    """Every line with its amount, month and rejection reason (null when accepted)."""
    with_amount = lines_with_amount(df)
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
              .when(~(F.col("amount") > 0) | F.col("amount").isNull(), F.lit("non_positive_amount")))
    return with_amount.select("*", F.trunc(F.col("invoice_date"), "MM").alias("invoice_month"),
                              reason.alias("reason"))


def ingest_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion; return the accepted purchase lines with amount and invoice month."""
    return ingest_invoice_lines_job(spark, load(spark, folder), new_work_dir(spark, "invoice-lines"))[ACCEPTED]


def ingest_invoice_lines_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write accepted lines partitioned by month and quarantined lines with a reason.

    Both folders are overwritten, so a rerun, or a run resumed after a stop,
    replaces partial output instead of appending to it; Spark's commit protocol
    publishes a folder only when its write job completes.
    """
    staged = classify_lines(lines)
    base = output_dir.rstrip("/")
    accepted = staged.filter(F.col("reason").isNull()).drop("reason")
    accepted.write.mode("overwrite").partitionBy("invoice_month").parquet(f"{base}/{ACCEPTED}")
    rejected = staged.filter(F.col("reason").isNotNull()).drop("invoice_month")
    rejected.write.mode("overwrite").parquet(f"{base}/{QUARANTINE}")
    return {ACCEPTED: spark.read.schema(accepted.schema).parquet(f"{base}/{ACCEPTED}"),
            QUARANTINE: spark.read.schema(rejected.schema).parquet(f"{base}/{QUARANTINE}")}


# ---------------------------------------------------------------- incremental state

STATE_KEYS = ["customer_id"]


def batch_totals(lines: DataFrame) -> DataFrame:
    """Per-customer totals of one batch of lines."""
    return (purchases(lines).groupBy("customer_id")
            .agg(F.max("invoice_date").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
                 F.sum(F.col("amount").cast(transactions.MONEY)).alias("monetary")))


def merge_customer_batch(state: BatchTable, lines: DataFrame, batch_id: int) -> bool:
    """Upsert one batch of lines into the customer state; False if already merged.

    Customers in the batch get their previous totals plus the batch's; others
    keep their rows. A replayed batch is skipped; a batch whose write did not
    complete is simply written again.
    """
    if state.has_batch(batch_id):
        return False
    delta = batch_totals(lines)
    previous = state.read(before_batch=batch_id)
    if previous is None:
        merged = delta
    else:
        p = previous.select(*[F.col(c).alias(f"p_{c}") if c not in STATE_KEYS else F.col(c)
                              for c in previous.columns])
        joined = delta.join(p, STATE_KEYS, "left")
        merged = joined.select(
            "customer_id",
            F.greatest("last_purchase", "p_last_purchase").alias("last_purchase"),
            (F.col("frequency") + F.coalesce("p_frequency", F.lit(0))).alias("frequency"),
            (F.col("monetary") + F.coalesce("p_monetary", F.lit(0).cast(transactions.MONEY)))
            .cast(transactions.MONEY).alias("monetary"))
    state.write_batch(merged.select("customer_id", "last_purchase", F.col("frequency").cast("bigint"),
                                    F.col("monetary").cast(transactions.MONEY)), batch_id)
    return True


def merge_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Customer state built by merging the lines quarter by quarter of arrival."""
    lines = load(spark, folder)
    quarter = F.trunc(F.col("received_at"), "quarter")
    cuts = sorted(r[0] for r in lines.select(quarter.alias("q")).distinct().collect() if r[0] is not None)
    state = BatchTable(spark, new_work_dir(spark, "customer-state"), STATE_KEYS)
    for batch_id, start in enumerate(cuts):
        merge_customer_batch(state, lines.filter(quarter == F.lit(start)), batch_id)
    current = state.read()
    if current is None:  # no line has arrived yet
        current = batch_totals(lines)
    return current.select("customer_id", "last_purchase", "frequency", F.col("monetary").cast("double"))


# ---------------------------------------------------------------- SQL restatements

_AMOUNT = "CAST(quantity AS DOUBLE) * price"
_MONEY_SUM = f"CAST(sum(CAST({_AMOUNT} AS DECIMAL(38, 4))) AS DOUBLE)"
_VALID = f"customer_id IS NOT NULL AND {_AMOUNT} > 0"

INVOICE_LINE_AMOUNTS_SQL = f"SELECT *, {_AMOUNT} AS amount FROM invoice_lines"

VALID_PURCHASE_LINES_SQL = f"""
SELECT invoice, stock_code, quantity, invoice_date, price, customer_id, {_AMOUNT} AS amount
FROM invoice_lines WHERE {_VALID}
"""

DISTINCT_INVOICE_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, received_at,
       count(*) AS copies
FROM invoice_lines GROUP BY ALL
"""

COUNTRY_REVENUE_SQL = f"""
SELECT country, {_MONEY_SUM} AS revenue, count(DISTINCT customer_id) AS customers
FROM invoice_lines WHERE {_VALID} GROUP BY country ORDER BY revenue DESC, country
"""

MONTHLY_INVOICE_REVENUE_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS p, {_MONEY_SUM} AS revenue,
                  count(*) AS lines, count(DISTINCT customer_id) AS customers
           FROM invoice_lines WHERE {_VALID} GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p FROM m)
SELECT last_day(s.p) AS month_end, coalesce(revenue, 0.0) AS revenue, coalesce(lines, 0) AS lines,
       coalesce(customers, 0) AS customers
FROM s LEFT JOIN m USING (p) ORDER BY 1
"""

_TOTALS = f"""totals AS (SELECT customer_id, max(invoice_date) AS last_purchase, count(*) AS frequency,
                   {_MONEY_SUM} AS monetary FROM invoice_lines WHERE {_VALID} GROUP BY customer_id)"""

CUSTOMER_RFM_SQL = f"""
WITH {_TOTALS},
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS s FROM totals)
SELECT customer_id, CAST(floor(epoch(s - last_purchase) / 86400) AS BIGINT) AS recency, frequency, monetary,
       monetary / frequency AS average_purchase_value
FROM totals, snap
"""

RFM_SUMMARY_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM rfm"
    for c in ["recency", "frequency", "monetary", "average_purchase_value"])

CUSTOMER_RFM_UNDATED_SQL = f"""
WITH {_TOTALS}
SELECT customer_id, frequency, monetary, CAST(0 AS BIGINT) AS recency, monetary / frequency AS average_purchase_value
FROM totals
"""

RFM_ZSCORES_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SQL}),
st AS (SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
              avg(monetary) mm, stddev_pop(monetary) sm FROM rfm)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary_z
FROM rfm, st
"""

INGEST_INVOICE_LINES_SQL = f"""
SELECT *, {_AMOUNT} AS amount, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month
FROM invoice_lines WHERE {_VALID}
"""

MERGE_CUSTOMER_RFM_SQL = f"WITH {_TOTALS} SELECT * FROM totals"
