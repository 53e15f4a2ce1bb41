"""Transaction operators: line amounts, purchase validity and RFM features.

Per-customer aggregates are plain hash aggregations with partial aggregation,
so a customer holding a large share of the lines is pre-aggregated in every task
before the shuffle. The snapshot date is a scalar subquery over the aggregated
table: one value, computed once and inlined into the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import whole_days_between
from storelens.functions.numbers import number_value


# Amounts are quantity x a price in cents; at 4 decimal places they are exact, so
# sums taken in any order (tasks, micro-batches, merges) give the same result.
MONEY = "decimal(38,4)"


def money_sum(col: str) -> Column:
    """Order-independent sum of an amount column (exact decimal, double result)."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def with_amount(df: DataFrame, quantity: str | None, price: str | None, total: str | None = None,
                name: str = "amount") -> DataFrame:
    """Add the transaction amount: the total column if bound, else quantity x price.

    Text columns count where they hold plain decimal numbers; other text gives a null amount.
    """
    if total:
        amount = number_value(df, total)
    elif quantity and price:
        amount = number_value(df, quantity) * number_value(df, price)
    else:
        raise ValueError("Need a total column, or both a quantity and a price column.")
    return df.withColumn(name, amount)


def is_purchase(customer: str, amount: str = "amount") -> Column:
    """A line counts as a purchase with a known customer and a positive amount."""
    return F.col(f"`{customer}`").isNotNull() & (F.col(amount) > 0)


def valid_purchases(df: DataFrame, customer: str, amount: str = "amount") -> DataFrame:
    """Purchase lines only; returns, write-offs and adjustments are dropped, not netted."""
    return df.filter(is_purchase(customer, amount))


def customer_totals(valid: DataFrame, customer: str, date: str | None, amount: str = "amount") -> DataFrame:
    """Latest date, dated line count and amount sum per customer."""
    aggs = [money_sum(amount).alias("monetary")]
    if date:
        aggs = [F.max(date).alias("last_purchase"), F.count(date).alias("frequency")] + aggs
    else:
        aggs = [F.count(F.lit(1)).alias("frequency")] + aggs
    return valid.groupBy(F.col(f"`{customer}`").alias(customer)).agg(*aggs)


def rfm_from_totals(totals: DataFrame, customer: str) -> DataFrame:
    """Recency, frequency, monetary and average purchase value from customer totals.

    Snapshot = latest purchase over all customers plus one day; recency is the
    whole days from a customer's latest purchase to the snapshot.
    """
    snapshot = totals.select(F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).scalar()
    return totals.select(
        customer, whole_days_between(F.col("last_purchase"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"), F.col("monetary").cast("double").alias("monetary"),
        F.try_divide(F.col("monetary"), F.col("frequency")).alias("average_purchase_value"))


def rfm(valid: DataFrame, customer: str, date: str | None, amount: str = "amount") -> DataFrame:
    """RFM features per customer; without a date, frequency is the line count and recency 0."""
    totals = customer_totals(valid, customer, date, amount)
    if date:
        return rfm_from_totals(totals, customer)
    return totals.select(customer, F.col("frequency").cast("bigint"), F.col("monetary").cast("double"),
                         F.lit(0).cast("bigint").alias("recency"),
                         F.try_divide(F.col("monetary"), F.col("frequency")).alias("average_purchase_value"))


def zscores(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Z-scores with the population standard deviation; a constant column scores 0."""
    stats = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    row = stats.first()
    out = []
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None or s is None or s == 0:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c + suffix))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c + suffix))
    return df.select("*", *out)


def distinct_rows_with_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row with its number of copies; nulls compare equal."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))
