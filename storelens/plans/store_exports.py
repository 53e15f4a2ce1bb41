"""Whole jobs on a CSV export of store sales: exploration, cleaning and customer segments.

An export is read once, as text in file order, and kept as a Parquet table; every report then
reads only the columns it needs. A column holds numbers when all its values are decimal numbers.
Columns play their roles by name (see ``operators.roles``), so exports need no fixed layout.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_date_text
from storelens.operators import transactions
from storelens.plans import customer_segmentation, sales_exploration
from storelens.plans.member_cleaning import MemberCleaning, write_tables
from storelens.sources.tables import data_columns
from storelens.sources.text_files import numeric_text_columns, read_csv, type_columns, write_csv
from storelens.sources.workspace import save_table

# Reports that an exploration returns as one table of items and values: the columns holding them.
CHART_DATA = {
    "monthly_sales": ("month_end", "total_sales"),
    "quarterly_sales": ("quarter_end", "total_sales"),
    "category_revenue": (None, "revenue"),
    "top_products": (None, "revenue"),
    "gender_breakdown": ("gender", "n"),
    "column_mean": ("column_name", "mean"),
    "column_median": ("column_name", "median"),
}


class Export:
    """One CSV export: ``text`` as written, in stored order, and ``typed`` with its numbers as double."""

    def __init__(self, spark: SparkSession, path: str, encoding_errors: str = "replace"):
        self.text = save_table(read_csv(spark, path, encoding_errors, ordered=True), "csv-export")

    @cached_property
    def typed(self) -> DataFrame:
        return type_columns(self.text, numeric_text_columns(self.text))


def explore_export(spark: SparkSession, csv_path: str, output_dir: str, overrides: dict | None = None) -> DataFrame:
    """Write every exploration report below ``output_dir``; return the chart data.

    The result has one row per ``report`` and ``item`` with its ``value``: months and quarters by
    their last day, categories, products, genders and column names as written. Reports whose
    columns the file lacks are skipped.
    """
    export = Export(spark, csv_path)
    reports = sales_exploration.write_reports(
        sales_exploration.explore_sales(export.typed, overrides, text=export.text), output_dir)
    parts = []
    for name, (item, value) in CHART_DATA.items():
        if name in reports:
            report = reports[name]
            item = item or next(c for c in report.columns if c not in ("rank", value))
            parts.append(report.select(F.lit(name).alias("report"), F.col(f"`{item}`").cast("string").alias("item"),
                                       F.col(value).cast("double").alias("value")))
    if not parts:
        return spark.createDataFrame([], "report string, item string, value double")
    return reduce(DataFrame.unionByName, parts)


def clean_export(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Clean an export by the rules of the member cleaning job; return its rows in file order.

    Writes the audit tables below ``output_dir`` and the cleaned table there as CSV, in
    ``cleaned_csv``, replacing any earlier output. Bytes that are no valid text are dropped.
    """
    stages = MemberCleaning(Export(spark, csv_path, encoding_errors="ignore").typed)
    write_tables(stages, output_dir)
    write_csv(stages.cleaned, f"{output_dir.rstrip('/')}/cleaned_csv")
    return stages.cleaned


def store_features(lines: DataFrame, roles: dict) -> DataFrame:
    """Recency, frequency, monetary value and average purchase value per customer.

    Dates are text. A purchase without a readable date adds to the monetary value but not to the
    frequency; a customer without any date has no recency and no average.
    """
    customer = roles["customer"]
    date = parse_date_text(F.col(f"`{roles['date']}`")) if roles["date"] else F.lit(None).cast("date")
    bought = transactions.valid_purchases(
        transactions.with_amount(lines, roles["quantity"], roles["price"], roles["total"], name="_amount"), customer, "_amount")
    totals = bought.groupBy(F.col(f"`{customer}`").alias(customer)).agg(
        F.max(date.cast("timestamp_ntz")).alias("last_purchase"), F.count(date).alias("frequency"),
        F.sum("_amount").alias("monetary"))
    return transactions.rfm_from_totals(totals, customer)


def segment_export(spark: SparkSession, csv_path: str, output_dir: str, overrides: dict | None = None) -> DataFrame:
    """Cluster the customers of an export into segments by their purchases; return one row per customer.

    The amount is the export's total column or, without one, quantity times price, both read from
    text. Rows without a customer or a positive amount are dropped. Raises ``ValueError`` when no
    customer column or no amount can be found. Segments, their profile and sizes and the elbow
    curve are written below ``output_dir``.
    """
    lines = Export(spark, csv_path).text
    lines = lines.select(*[F.col(f"`{c}`") for c in data_columns(lines)])
    roles = customer_segmentation.roles_of(lines, overrides)
    segmentation = customer_segmentation.Segmentation(lines, roles=roles, features=store_features(lines, roles))
    return customer_segmentation.write_segments(segmentation, output_dir)["customer_segments"]
