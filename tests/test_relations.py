"""Scoring catalog edges by shared key tuples, on small tables built in the test."""

from __future__ import annotations

from sheetcat.operators import relations as rel

SLICED = "workbook string, sheet string, data_row bigint, col_idx int, kind string, text string, num double"
COLUMNS = "workbook string, sheet string, col_idx int, name string"
EDGES = "workbook string, source_table string, target_table string, join_keys array<string>"


def test_composite_tuples_must_match_whole(spark):
    cells = [
        # Sheet A: (cat, model) rows; the last row lacks a model, so it has no tuple.
        ("wb", "A", 0, 0, "text", "Ovens", None), ("wb", "A", 0, 1, "text", "M1", None),
        ("wb", "A", 1, 0, "text", "Ovens ", None), ("wb", "A", 1, 1, "text", "M2", None),
        ("wb", "A", 2, 0, "text", "Fridges", None), ("wb", "A", 2, 1, None, None, None),
        # Sheet B: model in column 0, category in column 3; one tuple matches A, one only by model.
        ("wb", "B", 0, 0, "text", "M1", None), ("wb", "B", 0, 3, "text", "Ovens", None),
        ("wb", "B", 1, 0, "text", "M2", None), ("wb", "B", 1, 3, "text", "Fridges", None),
        # Sheet C shares no model with A.
        ("wb", "C", 0, 0, "text", "M9", None), ("wb", "C", 0, 1, "number", None, 7.0),
    ]
    columns = [("wb", "A", 0, "категория"), ("wb", "A", 1, "модель"), ("wb", "B", 3, "категория"),
               ("wb", "B", 0, "модель"), ("wb", "C", 0, "модель")]
    edges = [("wb", "A", "B", ["категория", "модель"]), ("wb", "A", "B", ["модель"]), ("wb", "A", "C", ["модель"])]
    got = {(r["target_table"], tuple(r["join_keys"])): r["shared"] for r in rel.edge_key_overlap(
        spark.createDataFrame(edges, EDGES), spark.createDataFrame(columns, COLUMNS),
        spark.createDataFrame(cells, SLICED)).collect()}
    assert got == {("B", ("категория", "модель")): 1, ("B", ("модель",)): 2, ("C", ("модель",)): 0}
