"""Reports for planning offers and stock: seasonal peaks, and what each customer group prefers.

Null and NaN sales count as 0; repeated purchases each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import parse_date_text
from storelens.functions.numbers import nan_to_null
from storelens.functions.text import normalize_gender, normalize_label
from storelens.plans.sales_exploration import PARSE_ORDER_DATES_SQL, load
from storelens.sources.workspace import save_table


def _sales() -> Column:
    return F.coalesce(nan_to_null("sales"), F.lit(0.0))


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each category per month of the year, as a multiple of its average month.

    An index above 1 marks a peak. The calendar runs from the first to the last month with an order;
    months in which a category sold nothing count as 0. Rows without a date are left out.
    """
    month = F.trunc(parse_date_text(F.col("order_date")), "MM")
    totals = save_table(load(spark, folder).select(normalize_label("category").alias("category"), month.alias("month"), _sales().alias("sales"))
                        .where("month is not null").groupBy("category", "month").agg(F.sum("sales").alias("revenue")), "category-months")
    calendar = totals.select(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    years = calendar.groupBy(F.month("month").alias("month_of_year")).agg(F.count(F.lit(1)).alias("years"))
    # at most twelve entries, and as many per category
    seasons = years.agg(F.collect_list(F.struct("month_of_year", "years"))).scalar()
    sold = (totals.groupBy("category", F.month("month").alias("m")).agg(F.sum("revenue").alias("revenue")).groupBy("category")
            .agg(F.map_from_entries(F.collect_list(F.struct("m", "revenue"))).alias("by_month"), F.sum("revenue").alias("revenue")))
    average = F.coalesce(F.try_element_at("by_month", F.col("season.month_of_year")), F.lit(0.0)) / F.col("season.years")
    months = F.aggregate("seasons", F.lit(0).cast("long"), lambda n, s: n + s["years"])
    return (sold.withColumn("seasons", seasons).withColumn("usual", F.col("revenue") / months)
            .select("*", F.explode("seasons").alias("season"))
            .select("category", F.col("season.month_of_year").alias("month_of_year"), average.alias("average_revenue"),
                    F.try_divide(average, "usual").alias("season_index")))


def customer_group_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """What each gender and ten-year age group spends more of its money on than all customers do.

    ``preference`` is the group's share of spending on a sub-category, divided by everybody's. Rows
    without an age or a gender are left out. A share of nothing is null.
    """
    gender = normalize_gender("gender")
    spent = (load(spark, folder).where(F.col("age").isNotNull() & (gender != ""))
             .groupBy(gender.alias("gender"), (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_from"), "sub_category")
             .agg(F.sum(_sales()).alias("revenue")))
    spent = save_table(spent, "group-spending")  # one row per group and sub-category
    everything = spent.agg(F.sum("revenue")).scalar()
    of_group = F.sum("revenue").over(Window.partitionBy("gender", "age_from"))
    usual = F.try_divide(F.sum("revenue").over(Window.partitionBy("sub_category")), everything)
    return (spent.withColumns({"group_share": F.try_divide("revenue", of_group), "usual": usual})
            .select("gender", "age_from", "sub_category", "revenue", "group_share",
                    F.try_divide("group_share", "usual").alias("preference")))


# ---------------------------------------------------------------- SQL restatements

_VALUE = "CASE WHEN sales IS NULL OR isnan(sales) THEN 0 ELSE sales END"

CATEGORY_SEASONALITY_SQL = f"""
WITH sold AS (
  SELECT lower(trim(category, E' \\t\\n\\r')) AS category, CAST(date_trunc('month', d.order_date) AS DATE) AS m, {_VALUE} AS v
  FROM retail_orders JOIN ({PARSE_ORDER_DATES_SQL}) d USING (row_id) WHERE d.order_date IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM sold),
monthly AS (SELECT c.category, m, coalesce(sum(v), 0) AS revenue
            FROM (SELECT DISTINCT category FROM sold) c CROSS JOIN calendar LEFT JOIN sold USING (category, m) GROUP BY ALL)
SELECT category, CAST(month(m) AS INTEGER) AS month_of_year, avg(revenue) AS average_revenue,
       avg(revenue) / nullif(any_value(usual), 0) AS season_index
FROM monthly JOIN (SELECT category, avg(revenue) AS usual FROM monthly GROUP BY category) USING (category) GROUP BY category, month(m)
"""

CUSTOMER_GROUP_PREFERENCES_SQL = f"""
WITH kept AS (
  SELECT CASE lower(g) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE upper(g[1]) || lower(g[2:]) END AS gender,
         CAST(floor(age / 10) * 10 AS BIGINT) AS age_from, sub_category, {_VALUE} AS v
  FROM (SELECT *, trim(gender, E' \\t\\n\\r') AS g FROM retail_orders) WHERE age IS NOT NULL AND g <> ''),
spent AS (SELECT gender, age_from, sub_category, sum(v) AS revenue FROM kept GROUP BY ALL),
shares AS (SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY gender, age_from), 0) AS group_share,
                  sum(revenue) OVER (PARTITION BY sub_category) / nullif(sum(revenue) OVER (), 0) AS usual FROM spent)
SELECT gender, age_from, sub_category, revenue, group_share, group_share / nullif(usual, 0) AS preference FROM shares
"""
