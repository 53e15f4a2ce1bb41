"""Readers and writers: CSV and labelled-line round trips, missing tokens, stored order."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from storelens.operators.statistics import select_by_type
from storelens.sources.batch_table import BatchTable
from storelens.sources.text_files import read_review_lines
from storelens.sources.tables import read_table_in_order, spread
from storelens.sources.text_files import MISSING_TOKENS, read_csv, read_labeled, write_csv


def test_csv_round_trip_keeps_padding_and_nulls_tokens(spark, tmp_out):
    # Made-up rows: padded text, a quoted newline and missing tokens.
    df = spark.createDataFrame([(" a ", "x,y", "NA"), ("b", "line1\nline2", "7"), ("c", "", "null")],
                               "name string, note string, n string")
    path = os.path.join(tmp_out, "t.csv")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path).orderBy("n").collect()
    got = sorted((r["name"], r["note"], r["n"]) for r in back)
    assert got == [(" a ", "x,y", None), ("b", "line1\nline2", "7"), ("c", None, None)]
    assert len(MISSING_TOKENS) == 19


def test_labeled_txt_and_csv(spark, tmp_out):
    # Made-up labelled lines, with blank, unlabelled and label-only lines.
    txt = os.path.join(tmp_out, "reviews.TXT")
    with open(txt, "w", encoding="utf-8") as fh:
        fh.write("__label__2 Great\n\n  no label\n__label__1 Bad one \n__label__2\n__label__3 meh\n")
    df, text_col, label_col = read_labeled(spark, txt)
    rows = sorted((r[text_col], r[label_col]) for r in df.collect())
    assert rows == [("Bad one", "negative"), ("Great", "positive"), ("meh", "negative")]
    first_two, _, _ = read_labeled(spark, txt, limit=2)
    assert first_two.count() == 2
    csv = os.path.join(tmp_out, "posts.csv")
    spark.createDataFrame([("good", " POSITIVE "), (None, "negative"), ("bad", None)], "body string, mood string") \
        .coalesce(1).write.option("header", True).csv(csv)
    df2, _, _ = read_labeled(spark, csv, "body", "mood")
    assert [tuple(r) for r in df2.collect()] == [("good", "positive")]
    try:
        read_labeled(spark, csv, "text", "mood")
        raise AssertionError("missing column accepted")
    except ValueError:
        pass


def test_stored_order_and_spread(spark, small_dir):
    df = read_table_in_order(spark, small_dir, "member_records")
    rows = df.select("_src_row").collect()
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert spread(df, "member_id").count() == len(rows)


def test_select_by_type(spark):
    df = spark.createDataFrame([(1, "a", 2.0, True)], "i long, s string, d double, b boolean")
    assert select_by_type(df, "number").columns == ["i", "d"]
    assert select_by_type(df, "string").columns == ["s"]


def test_batch_table_latest_row_per_key(spark, tmp_out):
    t = BatchTable(spark, os.path.join(tmp_out, "bt"), ["k"])
    t.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0)
    t.write_batch(spark.createDataFrame([(2, "c")], "k long, v string"), 1)
    t.write_batch(spark.createDataFrame([(2, "c")], "k long, v string"), 1)
    assert t.merged_batches() == {0, 1}
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "c")]
    assert sorted(tuple(r) for r in t.read(before_batch=1).collect()) == [(1, "a"), (2, "b")]
    assert t.read().filter(F.col("k") == 2).count() == 1


def test_batch_table_ignores_half_written_batches_and_records_empty_ones(spark, tmp_out):
    path = os.path.join(tmp_out, "bt")
    t = BatchTable(spark, path, ["k"])
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    t.write_batch(rows, 0)
    rows.selectExpr("k + 1 as k", "v", "1L as batch_id").write.parquet(f"{path}/rows/1-stopped")  # no log entry
    t.write_batch(rows.limit(0), 2)
    assert t.merged_batches() == {0, 2}
    assert [tuple(r) for r in t.read().collect()] == [(1, "a")]


def test_line_numbers_follow_file_order(spark, tmp_out):
    # made-up reviews; the second file is the larger one
    for name, n in (("a.txt", 2), ("b.txt", 500)):
        with open(os.path.join(tmp_out, name), "w") as file:
            file.writelines(f"__label__2 {name} {i}\n" for i in range(n))
    found = [r["text"] for r in read_review_lines(spark, tmp_out).orderBy("line_no").collect()]
    assert found == [f"a.txt {i}" for i in range(2)] + [f"b.txt {i}" for i in range(500)]


def test_batch_table_reads_few_folders_after_many_batches(spark, tmp_out):
    t = BatchTable(spark, os.path.join(tmp_out, "bt"), ["k"], snapshot_after=2)
    for batch in range(7):
        rows = spark.createDataFrame([(batch % 3, 1)], "k long, n long")
        t.add_batch(rows, batch)
        t.add_batch(rows, batch)  # replayed after a stop
    assert {tuple(r) for r in t.read().collect()} == {(0, 3), (1, 2), (2, 2)}
    assert {tuple(r) for r in t.read(before_batch=3).collect()} == {(0, 1), (1, 1), (2, 1)}
    assert t.merged_batches() == set(range(7)) and t.has_batch(6) and t.has_batch(0) and not t.has_batch(7)
    assert len(t.read().inputFiles()) <= 2 * 8 and len(t._entries(f"log/{t._snapshot()[0]}")) <= 2
    with pytest.raises(ValueError):
        t.write_batch(rows, 0)
