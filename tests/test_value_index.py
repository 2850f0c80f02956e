"""The value index gives the profiles that the cells give, grows by merging, and keeps scans of the grid few."""

from __future__ import annotations

import random
import re

import pytest

from sheetcat.operators import profile as pr
from sheetcat.operators import structure as st
from sheetcat.plans import catalog, structure

CELLS = "workbook string, sheet string, sheet_idx int, row_idx long, col_idx int, kind string, text string, num double"
SLICED = "workbook string, sheet string, data_row long, col_idx int, kind string, text string, num double"


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(2)
    values = [("text", " a", None), ("text", "a", None), ("text", "нет продаж", None), ("text", "1,5", None), ("text", None, None),
              ("number", None, 1.0), ("bool", "TRUE", 1.0), ("number", None, 2e7), ("date", "2025-01-01", None), (None, None, None)]
    out = []
    for sheet, rows in (("S", 150), ("T", 40)):
        for col in range(6):
            some = rng.sample(values, rng.randint(1, 5))
            out += [("wb", sheet, r, col, *(rng.choice(some) if rng.random() < 0.4 or col == 0 else (None, None, None))) for r in range(rows)]
    return out


def profiles(source, first, shapes):
    types = pr.infer_column_types(source, shapes)
    found = (pr.column_stats(source, shapes, None if first is source else first.sparkSession.createDataFrame(
        [("wb", "S", -1, 0), ("wb", "T", -1, 0)], "workbook string, sheet string, header_row long, data_start_row long")),
        types, pr.detect_sentinels(source, types), pr.categorical_domains(source, shapes), pr.sample_values(first, shapes))
    return [sorted(map(str, f.collect())) for f in found]


def test_profiles_from_a_merged_index_equal_those_from_cells(spark, cells):
    sliced = spark.createDataFrame(cells, SLICED)
    shapes = spark.createDataFrame([("wb", "S", 0, 150, 6), ("wb", "T", 1, 40, 6)],
                                   "workbook string, sheet string, sheet_idx int, n_rows long, n_cols int")
    parts = [pr.value_index(sliced.where(c)) for c in ("sheet = 'T'", "sheet = 'S' and data_row < 70", "sheet = 'S' and data_row >= 60")]
    index = pr.merge_value_indexes(*parts)
    assert profiles(pr.counted_values(index), pr.first_cells(index), shapes) == profiles(sliced, sliced, shapes)


def test_samples_are_written_without_exponents(spark):
    numbers = [1e7, -2.5e8, 123456789.5, 1.5e-5, -4e-4, 1.5e22, 12.0]
    sliced = spark.createDataFrame([("wb", "S", i, 0, "number", None, x) for i, x in enumerate(numbers)], SLICED)
    shown = [r[0] for r in sliced.orderBy("data_row").select(pr.shown_value(sliced["kind"])).collect()]
    assert shown == ["10000000.0", "-250000000.0", "123456789.5", "0.000015", "-0.0004", "15000000000000000000000.0", "12.0"]
    assert list(map(float, shown)) == numbers


def test_a_leaked_label_is_found_among_many_categories(spark, scratch):
    """Column 1 holds 60 labels. Column 2 holds numbers with the last label and column 3 numbers with a marker that column 1
    lists as well."""
    labels = [f"label {i:02}" for i in range(59)] + ["нет продаж", "zone 99"]
    rows = [("wb", "S", 0, 0, c, "text", t, None) for c, t in enumerate(["id", "group", "sales", "income"])]
    for r in range(1, 200):
        leaked, marked = r % 9 == 0, r % 8 == 0
        rows += [("wb", "S", 0, r, 0, "text", f"item {r}", None), ("wb", "S", 0, r, 1, "text", labels[r % len(labels)], None),
                 ("wb", "S", 0, r, 2, "text", "Zone 99 ", None) if leaked else ("wb", "S", 0, r, 2, "number", None, r + 0.5),
                 ("wb", "S", 0, r, 3, "text", "нет продаж", None) if marked else ("wb", "S", 0, r, 3, "number", None, r + 0.25)]
    spark.createDataFrame(rows, CELLS).write.parquet(f"{scratch}/grid_cells.parquet")
    spark.createDataFrame([], "workbook string, sheet string, ref string").write.parquet(f"{scratch}/sheet_merges.parquet")
    spark.createDataFrame([], st.HINT_SCHEMA).write.parquet(f"{scratch}/nav_hints.parquet")
    found = {r["field"]: r["hypothesis"] for r in catalog.classify_findings(spark, scratch).collect()}
    assert found == {"sales": "filter_artifact", "income": "no_sales_status"}


def test_profiles_read_the_whole_grid_twice(spark, data_root, monkeypatch):
    """Every other scan of the grid keeps to its first rows by a pushed filter."""
    grid = f"{data_root}/sf0.001/grid_cells.parquet"
    whole, early = [], []

    def counted(df, name="stage"):
        for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
            if "FileScan" in line and grid in line:
                (early if "LessThan" in line else whole).append(name)
        return stored(df, name)

    stored = catalog.materialize
    monkeypatch.setattr(catalog, "materialize", counted)
    monkeypatch.setattr(structure, "materialize", counted)
    assert catalog._extraction(spark, f"{data_root}/sf0.001").profiles.count() > 0
    assert (whole, early) == (["shapes", "value_index"], ["header_window", "profiles"])


def moved_by(df):
    """The columns by which each shuffle in the plan of ``df`` deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_cells_move_once_for_all_profiles(spark, cells, scratch):
    """However many sheets there are, cells meet their offsets where they are read, and values are told apart in one shuffle."""
    spark.createDataFrame([(*c[:2], 0, *c[2:]) for c in cells], CELLS).write.parquet(f"{scratch}/cells")
    spark.createDataFrame([("wb", "S", 0, 1), ("wb", "T", 0, 1)], "workbook string, sheet string, header_row long, data_start_row long").write.parquet(f"{scratch}/nav")
    spark.createDataFrame([("wb", "S", 0, 150, 6), ("wb", "T", 1, 40, 6)],
                          "workbook string, sheet string, sheet_idx int, n_rows long, n_cols int").write.parquet(f"{scratch}/shapes")
    grid, nav, shapes = (spark.read.parquet(f"{scratch}/{n}") for n in ("cells", "nav", "shapes"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sliced = st.slice_data_region(grid, nav, shapes)
        offsets = [{"workbook", "sheet"}] * 2
        column = {"workbook", "sheet", "col_idx"}
        assert moved_by(sliced) == offsets
        assert sorted(moved_by(pr.value_index(sliced)), key=len) == [*offsets, column]
        pr.value_index(sliced).write.parquet(f"{scratch}/index")
        values = pr.counted_values(spark.read.parquet(f"{scratch}/index"))
        assert all(keys <= column for keys in moved_by(pr.column_stats(values, shapes, nav)))
        assert not any("kind" in keys or "col_idx" in keys and "data_row" in keys for keys in moved_by(st.drop_empty(sliced)))
        assert sum("SortMergeJoin" in line and "data_row" in line
                   for line in st.drop_empty(sliced)._jdf.queryExecution().executedPlan().toString().splitlines()) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_larger_grids_are_indexed_by_more_tasks(spark, cells, monkeypatch):
    sliced = spark.createDataFrame(cells, SLICED)
    monkeypatch.setattr(pr, "CELLS_PER_TASK", 50)
    index = pr.value_index(sliced, len(cells))
    assert index.rdd.getNumPartitions() == len(cells) // 50 + 1
    assert sorted(map(str, index.collect())) == sorted(map(str, pr.value_index(sliced).collect()))


def test_first_cells_are_found_without_sorting_the_index(spark, cells, scratch):
    pr.value_index(spark.createDataFrame(cells, SLICED)).write.parquet(f"{scratch}/index")
    plan = pr.first_cells(spark.read.parquet(f"{scratch}/index"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [catalog.collect_findings, catalog.materialize_table])
def test_data_regions_are_not_stored_for_one_look(spark, scratch, monkeypatch, job):
    rows = [("wb", "S", 0, r, c, "text", f"{'name' if r == 0 else 'total' if r == 9 else 'item'} {c if r == 0 else r}", None)
            for r in range(10) for c in range(2)]
    spark.createDataFrame(rows, CELLS).write.parquet(f"{scratch}/grid_cells.parquet")
    spark.createDataFrame([], "workbook string, sheet string, ref string").write.parquet(f"{scratch}/sheet_merges.parquet")
    spark.createDataFrame([], st.HINT_SCHEMA).write.parquet(f"{scratch}/nav_hints.parquet")
    stored, names = catalog.materialize, []
    monkeypatch.setattr(catalog, "materialize", lambda df, name="stage": names.append(name) or stored(df, name))
    assert job(spark, scratch).count() > 0
    assert "value_index" in names and "sliced" not in names
