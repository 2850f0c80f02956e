"""Tables built from sheets, joins on their keys, snapshots and table texts, on small built rows."""

from __future__ import annotations

import os

from sheetcat.operators import catalog as cat
from sheetcat.operators import model_calls as mc
from sheetcat.operators import portfolio as pf
from sheetcat.operators import relations as rel
from sheetcat.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot

CELLS = "workbook string, sheet string, data_row long, col_idx int, kind string, text string, num double"


def test_text_columns_keep_numbers_and_names_stay_unique(spark):
    cells = spark.createDataFrame([
        ("w", "s", 0, 0, "text", " 1001 ", None), ("w", "s", 1, 0, "number", None, 1002.0), ("w", "s", 2, 0, "text", "A-7", None),
        ("w", "s", 0, 1, "text", "3 444,9", None), ("w", "s", 1, 1, "text", "нет продаж", None)], CELLS)
    names = spark.createDataFrame([("w", "s", i, n) for i, n in enumerate(["Total", "TOTAL", "Total_2"])],
                                  "workbook string, sheet string, col_idx int, field string")
    numeric = spark.createDataFrame([("w", "s", 1, True)], "workbook string, sheet string, col_idx int, is_numeric boolean")
    table = rel.materialize_table(cells, names, numeric, "w", "s")
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    code, amount = table.columns[3:5]
    rows = {r["data_row"]: r for r in table.collect()}
    assert [rows[i][code] for i in range(3)] == ["1001", "1002", "A-7"]
    assert rows[0][amount] == 3444.9 and rows[1][f"{amount}__status"] == "нет продаж"


def test_keys_of_different_types_join(spark):
    left = spark.createDataFrame([(1002.0, "x"), (7.5, "y")], "code double, a string")
    right = spark.createDataFrame([("1002", "z"), ("other", "u")], "id string, b string")
    assert [(r["code"], r["a"], r["r_b"]) for r in rel.join_related(left, right, ["code"], ["id"]).collect()] == [("1002", "x", "z")]


def test_relationships_reach_every_sheet(spark):
    edges = rel.build_relationships(spark.createDataFrame([("w", "key", ["a", "b", "c"])], "workbook string, name string, sheets array<string>"))
    assert sorted((r["source_table"], r["target_table"], *r["join_keys"]) for r in edges.collect()) == [("a", "b", "key"), ("a", "c", "key")]


def test_run_ids_stay_text(spark, scratch):
    path = os.path.join(scratch, "snapshots")
    write_snapshot(spark.createDataFrame([("w", 1, "0009"), ("w", 2, "0010")], "workbook string, x int, run_id string"), path)
    found = read_snapshot(spark, path)
    assert sorted(r["run_id"] for r in found.collect()) == ["0009", "0010"]
    assert [(r["x"], r["run_id"]) for r in latest_snapshot(found, ["workbook"]).collect()] == [(2, "0010")]


def test_table_text_names_every_field(spark):
    fields = [("w", "s", i, f"field{i:02}", "text", [], []) for i in range(45)]
    catalog = spark.createDataFrame(fields, "workbook string, sheet string, col_idx int, field string, data_type string, "
                                            "sentinel_values array<string>, categorical_values array<string>")
    none = spark.createDataFrame([], "workbook string, source_table string, target_table string, join_keys array<string>")
    text = cat.catalog_documents(catalog, none).where("doc_type = 'table'").first()["text"]
    assert all(f"field{i:02}" in text for i in range(45))


def test_growth_keeps_units_of_a_quarter_without_revenue(spark):
    facts = spark.createDataFrame([("c", "m", 0, None, 5.0, None), ("c", "m", 1, 10, 10.0, None)],
                                  "category string, model_line string, period_idx int, revenue int, units double, status string")
    facts = facts.withColumn("revenue", facts["revenue"].cast("decimal(18,2)"))
    row = pf.period_growth(facts).first()
    assert (row["units_growth"], row["revenue_growth"], row["prev_revenue"]) == (1.0, None, 0)


def test_each_model_gets_its_own_reply(spark):
    asked = spark.createDataFrame([("a", "p", "small", "s", "q"), ("b", "p", "large", "s", "q")],
                                  "request_id string, provider string, model string, system string, prompt string")
    call = lambda provider, model, system, prompt: {"content": model, "input_tokens": 1, "output_tokens": 1}
    assert {r["request_id"]: r["content"] for r in mc.annotate_with_model(asked, call).collect()} == {"a": "small", "b": "large"}
