"""Long rows from sideways period sheets, header scorers, finding checks and half-year trends, on small
tables made up for the tests."""

from __future__ import annotations

import decimal
from sheetcat.operators import portfolio as pf
from sheetcat.operators import structure as st
from tests.test_structure_rules import grid

NAMES = "workbook string, sheet string, col_idx int, base_name string, period string"
LONG = ("workbook string, sheet string, data_row bigint, period string, category string, item string, units double, "
        "revenue double, margin double, share double, status string")


def test_unpivot_periods(spark):
    names = spark.createDataFrame(
        [("wb", "s", 0, "Категория", None), ("wb", "s", 1, "Модель", None), ("wb", "s", 2, "Продажи, шт", "I кв 2025"),
         ("wb", "s", 3, "Доход", "I кв 2025"), ("wb", "s", 4, "РОСТ Доход", "I кв 2025"), ("wb", "s", 5, "Доход", "II кв 2025")], NAMES)
    cells = grid(spark, [["Печи", "A1", "1 234,5", 10.0, 0.5, "нет продаж"], ["Печи", 7.0, None, None, None, None],
                         ["Итого", "x", 1.0, 2.0, 3.0, 4.0], ["Печи", " ", 1.0, 2.0, 3.0, 4.0]])
    sliced = cells.withColumnRenamed("row_idx", "data_row")
    found = {(r["data_row"], r["period"]): r for r in st.unpivot_periods(sliced, names, st.flag_total_rows(sliced)).collect()}
    assert set(found) == {(0, "I кв 2025"), (0, "II кв 2025"), (1, "I кв 2025"), (1, "II кв 2025")}
    first, second = found[0, "I кв 2025"], found[0, "II кв 2025"]
    assert (first["item"], first["category"], first["units"], first["revenue"], first["status"]) == ("A1", "Печи", 1234.5, 10.0, None)
    assert (second["revenue"], second["status"]) == (None, "нет продаж")
    assert found[1, "I кв 2025"]["item"] == "7" and found[1, "I кв 2025"]["revenue"] is None


def test_sheets_are_classified_apart(spark):
    one = [("a", "s", i, p, "печи", item, 1.0, r, None, None, None if r else "нет продаж")
           for p, rs in (("I кв 2025", (10.0, 30.0, None)), ("II кв 2025", (60.0, 20.0, 20.0)))
           for i, (item, r) in enumerate(zip(("x", None, "z"), rs))]
    other = [("b", *row[1:]) for row in one] + [("b", "s", 9, "IV кв 2024", None, "x", 1.0, 5.0, None, None, None)]

    def classes(rows):
        frame = pf.sheet_portfolios(spark.createDataFrame(rows, LONG), lambda df: df.cache())
        return sorted((tuple(r) for r in frame.collect() if r["workbook"] == "a"), key=str)

    alone = classes(one)
    assert alone == classes(one + other) and len(alone) == 6
    first = {r[3]: r for r in alone if r[4] == 0}
    assert first["x"][7] == 0.25 and first[None][7] == 0.75 and first["z"][6] == "no_sales"
    assert all(r[9] is None for r in first.values())
    assert {r[3]: r[9] for r in alone if r[4] == 1} == {"x": "Star", None: "Dog", "z": "Dark horse"}


def test_header_agreement(spark):
    cells = grid(spark, [["Отчет", None, None], ["Модель", "12%", "Доход"], ["a", "a", "a"], ["1,5", "1 000", "x"], [1.0, 1.0, 2.0]])
    row = st.header_agreement(cells).first()
    assert (row["text_row"], row["preview_row"], row["weighted_row"], row["agree"]) == (1, 2, 1, False)
    assert st.detect_header(cells).first()["header_row"] == row["text_row"]


def test_half_year_trends(spark):
    money = decimal.Decimal
    rows = [(1, " Печи", "IV кв 2024", 2.0, money(10), None, None), (1, " Печи", "IV кв 2024", 2.0, money(10), None, None),
            (2, "печи", "02.2025", 3.0, money(15), None, " "), (3, "чайники", "I пол 2025", None, money(5), money(1), None),
            (4, "печи", "I кв 2025", 9.0, money(99), None, "нет продаж"), (5, "печи", "скоро", 9.0, money(99), None, None)]
    found = {(r["category"], r["year"], r["half"]): r for r in pf.half_year_trends(spark.createDataFrame(
        rows, "rec_id bigint, category string, period_label string, units double, revenue decimal(14,2), margin decimal(14,2), mark string")).collect()}
    assert set(found) == {("печи", 2024, 2), (None, 2024, 2), ("печи", 2025, 1), ("чайники", 2025, 1), (None, 2025, 1)}
    ovens, total = found["печи", 2025, 1], found[None, 2025, 1]
    assert (ovens["revenue"], ovens["revenue_share"], ovens["revenue_growth"], ovens["units_growth"]) == (15, 0.75, 0.5, 0.5)
    assert (total["revenue"], total["revenue_growth"], found["чайники", 2025, 1]["revenue_growth"]) == (20, 1.0, None)
