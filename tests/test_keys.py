"""Join keys found in built sheets: single columns, pairs of columns, and columns that must not be taken for keys."""

from __future__ import annotations

import random

import pytest
from sheetcat.operators import structure as st
from sheetcat.plans import catalog

SLICED = "workbook string, sheet string, data_row long, col_idx int, kind string, text string, num double"
COLUMNS = "workbook string, sheet string, col_idx int, field string, name string, sheet_idx int"
CATEGORIES, LINES, DISCOUNTS = ["Oven", "Hood", "Sink"], ["A", "B", "C", "D"], ["5%", "10%", "none"]


@pytest.fixture(scope="module")
def sheets():
    """Prices have a row for each category and line; a line alone does not tell them apart. Orders repeat these pairs."""
    rng = random.Random(4)
    prices = [(c, m, rng.choice(DISCOUNTS), float(i)) for i, (c, m) in enumerate((c, m) for c in CATEGORIES for m in LINES)]
    orders = [(*rng.choice(prices)[:2], rng.choice(DISCOUNTS), float(i % 7)) for i in range(60)]
    plan = [(c, m.lower() if m == "A" else m, d, x + (m == "B")) for c, m, d, x in prices]
    return {"Prices": prices, "Orders": orders, "Plan": plan}


def frames(spark, sheets, names=("category", "model line", "discount", "amount")):
    cells = [("wb", s, r, c, "number" if isinstance(v, float) else "text", None if isinstance(v, float) else f" {v} ", v if isinstance(v, float) else None)
             for s, rows in sheets.items() for r, row in enumerate(rows) for c, v in enumerate(row)]
    columns = [("wb", s, c, n, n, i) for i, s in enumerate(sheets) for c, n in enumerate(names)]
    return spark.createDataFrame(cells, SLICED), spark.createDataFrame(columns, COLUMNS)


def test_related_sheets_of_a_grid_are_joined_on_their_pair_of_keys(spark, scratch, sheets):
    head = ("Category", "Model line", "Discount", "Amount")
    rows = []
    for i, name in enumerate(("Prices", "Orders")):
        for r, row in enumerate([head, *sheets[name]]):
            rows += [("wb", name, i, r, c, "number" if isinstance(v, float) else "text", None if isinstance(v, float) else v,
                      v if isinstance(v, float) else None) for c, v in enumerate(row)]
    grid = "workbook string, sheet string, sheet_idx int, row_idx long, col_idx int, kind string, text string, num double"
    spark.createDataFrame(rows, grid).write.parquet(f"{scratch}/grid_cells.parquet")
    spark.createDataFrame([], "workbook string, sheet string, ref string").write.parquet(f"{scratch}/sheet_merges.parquet")
    spark.createDataFrame([], st.HINT_SCHEMA).write.parquet(f"{scratch}/nav_hints.parquet")
    joined = catalog.join_related(spark, scratch)
    price = {row[:2]: row[3] for row in sheets["Prices"]}
    assert sorted((r["Category"], r["Model line"], r["Amount"], r["r_Amount"]) for r in joined.collect()) == sorted(
        (c, m, x, price[c, m]) for c, m, _, x in sheets["Orders"])
