"""Jobs on CSV exports, on files that the tests write. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from storelens.plans import store_exports
from storelens.sources.tables import ORDER_COLS
from storelens.sources.text_files import numeric_text_columns, read_csv, type_columns

HEADER = "Order Date,Customer Name,Product,Category,Gender,Age,Sales\n"


def _write(folder: str, **files: str) -> str:
    path = os.path.join(folder, "csv")
    os.makedirs(path)
    for name, rows in files.items():
        with open(os.path.join(path, f"{name}.csv"), "wb") as file:
            file.write(HEADER.encode() + rows.encode("latin-1"))
    return path


def test_columns_take_their_type_from_all_values(spark, tmp_out):
    path = _write(tmp_out, a='2024-01-05,"Ann, ""A""\nB.", 007 ,x,F,NA,1e2\n', b="2024-01-06,Bo,8,1d,M,,-.5\n")
    text = read_csv(spark, path, ordered=True).orderBy(*ORDER_COLS)
    assert [r["Customer Name"] for r in text.collect()] == ['Ann, "A"\nB.', "Bo"]
    assert text.first()["Product"] == " 007 "
    assert numeric_text_columns(text) == ["Product", "Age", "Sales"]
    typed = type_columns(text)
    assert [r["Sales"] for r in typed.collect()] == [100.0, -0.5] and typed.first()["Age"] is None


def test_exploration_keeps_labels_as_written(spark, tmp_out):
    path = _write(tmp_out, a="01/31/2024,Ann,007,x,F,20,10\n2024-03-01,Bo,7,X,,30,5.5\nbad,Cy,007,,F,,4\n")
    rows = store_exports.explore_export(spark, path, f"{tmp_out}/out").collect()
    found = {(r["report"], r["item"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    assert {k[1]: v for k, v in found.items() if k[0] == "monthly_sales"} == {
        "2024-01-31": 10.0, "2024-02-29": 0.0, "2024-03-31": 5.5}
    assert found["quarterly_sales", "2024-03-31"] == 15.5
    assert {k[1]: v for k, v in found.items() if k[0] == "top_products"} == {"007": 14.0, "7": 5.5}
    assert {k[1]: v for k, v in found.items() if k[0] == "category_revenue"} == {"x": 10.0, "X": 5.5}
    assert {k[1]: v for k, v in found.items() if k[0] == "gender_breakdown"} == {"F": 2.0}
    assert found["column_mean", "Age"] == 25.0 and found["column_median", "Sales"] == 5.5
    assert {"overview", "describe", "modes", "correlation", "age_histogram", "age_density",
            "monthly_category_revenue"} <= set(os.listdir(f"{tmp_out}/out"))


def test_exploration_skips_reports_without_columns(spark, tmp_out):
    with open(f"{tmp_out}/plain.csv", "w") as file:
        file.write("name,size\na,1\nb,2\n")
    rows = store_exports.explore_export(spark, f"{tmp_out}/plain.csv", f"{tmp_out}/out").collect()
    assert {tuple(r) for r in rows} == {("column_mean", "size", 1.5), ("column_median", "size", 1.5)}


def test_cleaning_follows_file_order_over_several_files(spark, tmp_out):
    path = _write(tmp_out, a='bad,"Ann\nB.",p,x, f ,20,10\n2024-01-05,Bo\xff,p,y,male,NA,20\n',
                  b='TBD,Cy,p,,x-y,40,1000\n2024-01-05,Bo\xff,p,y,male,NA,20\n2024-02-01,Di,p,y,M,30,30\n')
    rows = store_exports.clean_export(spark, path, f"{tmp_out}/out").collect()
    assert [r["customer_name"] for r in rows] == ["Ann\nB.", "Bo", "Cy", "Di"]
    assert [str(r["order_date"])[:10] for r in rows] == ["2024-01-05", "2024-01-05", "2024-01-05", "2024-02-01"]
    assert [r["gender"] for r in rows] == ["Female", "Male", "X-Y", "Male"]
    assert [r["age"] for r in rows] == [20.0, 30.0, 40.0, 30.0]
    assert [r["category"] for r in rows] == ["x", "y", "y", "y"]
    assert rows[2]["sales"] < 1000
    written = read_csv(spark, f"{tmp_out}/out/cleaned_csv", ordered=True).orderBy(*ORDER_COLS)
    assert [r["customer_name"] for r in written.collect()] == ["Ann\nB.", "Bo", "Cy", "Di"]


def _segments(spark, folder, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/in.csv", "w") as file:
        file.write(header + "\n" + rows)
    found = store_exports.segment_export(spark, f"{folder}/in.csv", f"{folder}/out").collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_segments_of_an_export(spark, tmp_out):
    found = _segments(spark, f"{tmp_out}/a", "customer,date,sales",
                      "007,2024-01-01,10\n007,bad,5\n8,01/11/2024,x\n8,2024-01-03,1d\n8,2024-01-04,2\n"
                      "9,,7\n,2024-05-01,7\n10,2024-05-01,-1\n")
    assert found["007"][:4] == (4, 1, 15.0, 15.0) and found["8"][:4] == (1, 1, 2.0, 2.0)
    assert found["9"] == (None, 0, 7.0, None, None)
    assert set(found) == {"007", "8", "9"} and {found["007"][4], found["8"][4]} == {0, 1}
    by_price = _segments(spark, f"{tmp_out}/b", "client,date,qty,unit price", "a,2024-01-01,2,1.5\na,2024-01-02,x,9\n")
    assert by_price == {"a": (1, 1, 3.0, 3.0, 0)}
    undated = _segments(spark, f"{tmp_out}/c", "client,sales", "a,2\n")
    assert undated == {"a": (None, 0, 2.0, None, None)}


def test_segments_need_a_customer_and_an_amount(spark, tmp_out):
    for i, header in enumerate(("shop,date,sales", "customer,date,qty")):
        with pytest.raises(ValueError):
            _segments(spark, f"{tmp_out}/{i}", header, "a,2024-01-01,1\n")
