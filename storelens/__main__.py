"""Run a whole job: ``python -m storelens <job> --tables DIR --output DIR``.

Jobs: ``explore`` (store sales export), ``segment`` (invoice lines), ``clean``
(member export), ``sentiment`` (labelled review lines), ``ingest-invoices`` and
``ingest-orders``. ``--tables`` holds the input tables as ``<name>.parquet``.
With ``--csv`` instead, ``explore``, ``clean`` and ``segment`` read a CSV export of store sales.
Submit with ``spark-submit -m storelens`` or run under a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from storelens.plans import customer_segmentation, member_cleaning, sales_exploration, sentiment, store_exports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    parser.add_argument("job", choices=["explore", "segment", "clean", "sentiment", "ingest-invoices",
                                        "ingest-orders"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the input tables")
    source.add_argument("--csv", help="CSV file, or folder of them, with an export of store sales")
    parser.add_argument("--output", required=True, help="folder receiving the job's tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storelens-{args.job}").getOrCreate()
    if args.csv:
        jobs = {"explore": store_exports.explore_export, "clean": store_exports.clean_export, "segment": store_exports.segment_export}
        if args.job not in jobs:
            parser.error(f"{args.job} needs --tables")
        jobs[args.job](spark, args.csv, args.output)
        print(f"wrote the tables below {args.output}")
        return
    if args.job == "explore":
        out = sales_exploration.explore_sales_job(spark, args.tables, args.output)
    elif args.job == "segment":
        lines = customer_segmentation.load(spark, args.tables)
        out = customer_segmentation.segment_customers_job(spark, lines, args.output)
    elif args.job == "clean":
        out = member_cleaning.clean_member_records_job(spark, args.tables, args.output)
    elif args.job == "sentiment":
        out = sentiment.classify_review_sentiment_job(spark, args.tables, args.output)
    elif args.job == "ingest-invoices":
        lines = customer_segmentation.load(spark, args.tables)
        out = customer_segmentation.ingest_invoice_lines_job(spark, lines, args.output)
    else:
        bad = sales_exploration.ingest_retail_orders_job(spark, args.tables, args.output)
        print(f"rows with unparseable order_date: {bad}")
        out = {}
    for name in out:
        print(f"wrote {args.output.rstrip('/')}/{name}")


if __name__ == "__main__":
    main()
