"""Catalog assembly on profiles and findings built in the test: an artifact column is dropped unless
an auto-expanded verdict hits a metric-like name, sentinels come from the profile, the provider of
the last resolved finding is carried, and tables are counted per workbook."""

from __future__ import annotations

from sheetcat.operators import catalog as cat

PROFILES = ("workbook string, sheet string, sheet_idx int, col_idx int, field string, dominant_type string, "
            "null_rate double, unique_count long, categorical_values array<string>, sentinels array<string>")
FINDINGS = ("workbook string, sheet string, field string, queue string, response_id long, seq int, "
            "finding_type string, hypothesis string, confidence double, evidence array<string>, provider string, "
            "auto_expanded boolean")


def test_assemble_catalog(spark):
    profiles = spark.createDataFrame([
        ("wb", "BCG", 0, 0, "Доход", "number", 0.0, 10, [], []),
        ("wb", "BCG", 0, 1, "Status", "string", 0.0, 2, ["нет продаж", "ok"], ["нет продаж"]),
        ("wb", "BCG", 0, 2, "Trash", "string", 0.5, 3, [], []),
        ("wb", "BCG", 0, 3, "Доля рынка", "numeric", 0.1, 9, [], ["нет продаж"]),
        ("wb", "Other", 1, 0, "Product", "string", 0.0, 2, ["A", "B"], []),
    ], PROFILES)
    findings = spark.createDataFrame([
        ("wb", "BCG", "Status", "resolved", 1, 0, "mixed_sentinel", "data_error", 0.9, ["old"], "p1", False),
        ("wb", "BCG", "Status", "resolved", 2, 0, "mixed_sentinel", "no_sales_status", 0.95, ["нет продаж"], "p2", False),
        ("wb", "BCG", "Trash", "resolved", 2, 1, "mixed_sentinel", "filter_artifact", 0.9, [], "p2", False),
        ("wb", "BCG", "Доля рынка", "resolved", 3, 0, "mixed_sentinel", "filter_artifact", 0.9, [], "p2", True),
        ("wb", "Other", "Product", "confirm", 3, 1, "mixed_sentinel", "filter_artifact", 0.6, [], "p2", False),
    ], FINDINGS)
    got = {(r["sheet"], r["field"]): r for r in cat.assemble_catalog(profiles, findings).collect()}
    assert ("BCG", "Trash") not in got
    assert ("BCG", "Доля рынка") in got
    status = got[("BCG", "Status")]
    assert status["sentinel_values"] == ["нет продаж"] and status["evidence"] == ["нет продаж"]
    assert (status["hypothesis"], status["provider"]) == ("no_sales_status", "p2")
    assert got[("Other", "Product")]["categorical_values"] == ["A", "B"]
    assert got[("Other", "Product")]["hypothesis"] is None
    assert {r["n_tables"] for r in got.values()} == {2}
