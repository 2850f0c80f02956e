"""Sheet structure and profiling rules on small grids built in the test, with odd cells (blank
headers, numbers written as text, sentinel text in numeric columns, totals, separator rows)."""

from __future__ import annotations

from sheetcat.operators import profile as pr
from sheetcat.operators import structure as st

CELLS = "workbook string, sheet string, sheet_idx int, row_idx bigint, col_idx int, kind string, text string, num double"
HINTS = ("workbook string, sheet string, run_id string, created_at timestamp, header_row int, data_start_row int, "
         "layout string, n_periods int, period_labels array<string>, "
         "blocks array<struct<name:string,col_start:int,col_end:int>>, confidence double, notes string")
MERGES = "workbook string, sheet string, ref string"


def grid(spark, rows, sheet="s"):
    """rows: list of lists of cell values (None blank, str text, float number); column 0 always stored."""
    out = []
    for r, values in enumerate(rows):
        for c, v in enumerate(values):
            if v is None and c > 0:
                continue
            if v is None:
                out.append(("wb", sheet, 0, r, c, None, None, None))
            elif isinstance(v, str):
                out.append(("wb", sheet, 0, r, c, "text", v, None))
            else:
                out.append(("wb", sheet, 0, r, c, "number", None, float(v)))
    return spark.createDataFrame(out, CELLS)


def no_hints(spark):
    return spark.createDataFrame([], HINTS)


def no_merges(spark):
    return spark.createDataFrame([], MERGES)


def test_numeric_text_rules(spark):
    cells = grid(spark, [["1 234,5", "1,234", "1,234.5", "1d", " 7 ", None]])
    got = {r["col_idx"]: (r["cell_type"], r["value"]) for r in st.parse_numeric_cells(cells).collect()}
    assert got[0] == ("numeric_string", 1234.5)
    assert got[1] == ("numeric_string", 1.234)
    assert got[2] == ("string", None)
    assert got[3] == ("string", None)
    assert got[4] == ("numeric_string", 7.0)


def test_header_is_earliest_best_text_row(spark):
    cells = grid(spark, [["Title", None, None], ["a", "b", "12"], ["x", "y", "z"], [1, 2, 3]])
    h = st.detect_header(cells).collect()[0]
    assert (h["header_row"], h["score"]) == (2, 3)


def test_merged_header_moves_data_start(spark):
    cells = grid(spark, [["Top", None], ["h1", "h2"], [1, 2], [3, 4]])
    merges = spark.createDataFrame([("wb", "s", "A1:B2"), ("wb", "s", "A1:B2")], MERGES)
    e = st.extend_merged_header(st.detect_header(cells), merges).collect()[0]
    assert e["header_row"] == 1 and e["multi_row_header"] and e["data_start_row"] == 2


def test_total_keywords_match_whole_words_only(spark):
    rows = [["name"], ["Итого по группе"], ["Totals"], ["Total:"], ["  total  "], ["median"], ["x"]]
    cells = grid(spark, rows)
    nav = st.navigate(cells, no_merges(spark), no_hints(spark))
    flagged = {r["first_cell"] for r in st.flag_total_rows(st.slice_data_region(cells, nav)).collect()}
    assert flagged == {"итого по группе", "total", "median"}


def test_separator_rows_need_a_filled_row_before(spark):
    wide = ["v"] * 25
    rows = [["h"] + ["h%d" % i for i in range(24)], wide, [None], [None], wide, wide]
    cells = grid(spark, rows)
    shapes = st.sheet_shapes(cells)
    nav = st.navigate(cells, no_merges(spark), no_hints(spark), shapes)
    sliced = st.slice_data_region(cells, nav, shapes)
    seps = [r["data_row"] for r in st.flag_separator_rows(sliced, st.flag_total_rows(sliced), shapes).collect()]
    assert seps == [1]


def test_column_names_blank_repeated_and_blocks(spark):
    cells = grid(spark, [["Item", "Sales", "Sales", None, "Total", "TOTAL", "Sales"], ["a", 1, 2, 3, 4, 5, 6]])
    hint = [("wb", "s", "r1", None, 0, 1, "horizontal_periods", 2, ["Q1", "Q2"],
             [("Q1", 1, 1), ("Q2", 2, 2), ("  ", 3, 3), ("bad", 5, 4)], 0.9, None)]
    hints = spark.createDataFrame(hint, HINTS)
    shapes = st.sheet_shapes(cells)
    nav = st.navigate(cells, no_merges(spark), hints, shapes)
    periods = st.map_period_blocks(hints, nav, shapes)
    names = {r["col_idx"]: (r["field"], r["is_duplicate"])
             for r in st.name_columns(cells, nav, periods, shapes).collect()}
    assert names[1] == ("Sales (Q1)", True)
    assert names[2] == ("Sales (Q2)", True)
    assert names[3] == ("_unnamed_3", False)
    assert names[4] == ("Total", False) and names[5] == ("TOTAL", False)
    assert names[6] == ("Sales", True)


def test_mixed_threshold_and_sentinel_limit(spark):
    def column(n_numbers, texts):
        return [["h"]] + [[float(i)] for i in range(n_numbers)] + [[t] for t in texts]

    # One text among 20 cells is 5%: not mixed. One among 19 is mixed.
    for n_numbers, mixed in ((19, False), (18, True)):
        cells = grid(spark, column(n_numbers, ["нет продаж"]))
        shapes = st.sheet_shapes(cells)
        nav = st.navigate(cells, no_merges(spark), no_hints(spark), shapes)
        types = pr.infer_column_types(st.slice_data_region(cells, nav, shapes), shapes).collect()[0]
        assert types["dominant_type"] == "numeric" and types["mixed"] is mixed

    def sentinels(texts):
        cells = grid(spark, column(2, texts))
        shapes = st.sheet_shapes(cells)
        nav = st.navigate(cells, no_merges(spark), no_hints(spark), shapes)
        sliced = st.slice_data_region(cells, nav, shapes)
        return pr.detect_sentinels(sliced, pr.infer_column_types(sliced, shapes)).collect()[0]["sentinels"]

    assert sentinels(["-", "нет продаж ", "n/a", "x", "y"]) == ["n/a", "x", "y", "нет продаж"]
    assert sentinels(["a", "b", "c", "d", "e", "f"]) == []


def test_unique_count_keeps_number_and_text_apart(spark):
    cells = grid(spark, [["h"], [1], ["1"], [1], [" 1"], [None]])
    shapes = st.sheet_shapes(cells)
    nav = st.navigate(cells, no_merges(spark), no_hints(spark), shapes)
    stats = pr.column_stats(st.slice_data_region(cells, nav, shapes), shapes).collect()[0]
    assert stats["unique_count"] == 3
    assert stats["null_rate"] == 0.2


def test_drop_empty_renumbers_rows_and_columns(spark):
    cells = grid(spark, [["h", None, "h3"], [None, None, None], ["a", None, "b"]])
    shapes = st.sheet_shapes(cells)
    nav = st.navigate(cells, no_merges(spark), no_hints(spark), shapes)
    got = sorted((r["new_row"], r["new_col"], r["data_row"], r["col_idx"])
                 for r in st.drop_empty(st.slice_data_region(cells, nav, shapes)).collect())
    assert got == [(0, 0, 1, 0), (0, 1, 1, 2)]


def test_approx_cardinality_is_exact_when_small_and_close_when_large(spark):
    rows = [("wb", "s", 0, r, 0, "text", f"v{r % 80}", None) for r in range(4000)]
    rows += [("wb", "s", 0, r, 1, "number", None, float(r)) for r in range(20000)]
    rows += [("wb", "s", 0, r, 2, "text", "1", None) for r in range(10)] + [("wb", "s", 0, 0, 3, "number", None, 1.0)]
    got = {r["col_idx"]: r["approx_unique"] for r in pr.approx_column_cardinality(spark.createDataFrame(rows, CELLS)).collect()}
    assert got[0] == 80 and got[2] == 1 and got[3] == 1
    assert abs(got[1] - 20000) <= 0.05 * 20000


def test_trailing_period_columns_take_the_class_name(spark):
    rows = [["Item", "Группа", None, None, "x"],
            ["a", "Звезда", "Звезда", "Звезда", 1],
            ["b", "Собака", "Собака", "Пёс", 2],
            ["c", "Звезда", "Собака", "Звезда", 3]]
    cells = grid(spark, rows)
    hint = [("wb", "s", "r1", None, 0, 1, "horizontal_periods", 3, ["Q1", "Q2", "Q3"],
             [("Q1", 4, 4), ("Q2", 4, 4), ("Q3", 4, 4)], 0.9, None)]
    hints = spark.createDataFrame(hint, HINTS)
    shapes = st.sheet_shapes(cells)
    nav = st.navigate(cells, no_merges(spark), hints, shapes)
    names = st.name_columns(cells, nav, st.map_period_blocks(hints, nav, shapes), shapes)
    domains = pr.categorical_domains(st.slice_data_region(cells, nav, shapes), shapes)
    got = {r["col_idx"]: r["new_field"] for r in st.rename_trailing_periods(names, domains, nav, hints).collect()}
    # Column 3 holds a different value set, so the run stops before it.
    assert got == {1: "Группа (Q1)", 2: "Группа (Q2)"}
