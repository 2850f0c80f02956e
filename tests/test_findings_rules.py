"""Reply parsing, routing, provider choice and review on small tables built in the test. The model
replies and review answers below are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from sheetcat.operators import findings as fd

REPLIES = ("response_id bigint, workbook string, stage string, provider string, model string, attempt int, "
           "status string, content string, input_tokens int, output_tokens int, created_at timestamp")
FINDINGS = ("response_id bigint, seq int, workbook string, run_id string, provider string, model string, "
            "finding_type string, sheet string, field string, hypothesis string, confidence double, "
            "evidence array<string>, created_at timestamp")
RULES = ("rule_id int, finding_type string, sheet string, field string, hypothesis string, "
         "set_hypothesis string, set_confidence double")
ANSWERS = "workbook string, group_key string, item_id string, decision string, free_text string, answered_at timestamp"
T0 = dt.datetime(2025, 1, 1)

ITEM = '{"finding_type": "mixed_sentinel", "sheet": "S", "field": "F", "hypothesis": "no_sales_status", "confidence": 0.9}'


def reply(i, content, status="ok"):
    return (i, "wb", "analyze", "p", "m", 1, status, content, 1, 1, T0)


def test_reply_json_is_found_and_bad_replies_are_quarantined(spark):
    rows = [
        reply(1, 'Here you go:\n```json\n{"resolved": [' + ITEM + '], "confirm_queue": [' + ITEM + ']}\n```\nthanks'),
        reply(2, 'Sure. {"escalate_queue": [' + ITEM + ']} Done.'),
        reply(3, '{"resolved": [' + ITEM),
        reply(4, None, "timeout"),
        reply(5, "   "),
        reply(6, "no json here"),
    ]
    found, quarantine = fd.parse_model_responses(spark.createDataFrame(rows + rows[:1], REPLIES))
    got = sorted((r["response_id"], r["seq"], r["hypothesis"]) for r in found.collect())
    assert got == [(1, 0, "no_sales_status"), (1, 1, "no_sales_status"), (2, 0, "no_sales_status")]
    reasons = {r["response_id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {3, 4, 5, 6}
    assert reasons[4] == "status_timeout"


def finding(i, ftype="mixed_sentinel", hyp="no_sales_status", conf=0.9, provider="a", sheet="S", field="F",
            run="r1"):
    return (i, 0, "wb", run, provider, "m", ftype, sheet, field, hyp, conf, ["e%d" % i], T0)


def test_routing_order_and_thresholds(spark):
    rows = [finding(1, conf=0.85), finding(2, conf=0.8499), finding(3, conf=0.5), finding(4, conf=0.49),
            finding(5, conf=None), finding(6, hyp="unknown", conf=0.99),
            finding(7, ftype="sheet_role", hyp="unknown", conf=0.1, sheet="Plan", field=None)]
    rules = spark.createDataFrame([(2, "sheet_role", "Plan", None, None, "plan_data", 0.95),
                                   (1, "sheet_role", "Plan", None, "unknown", "presentation", 0.9)], RULES)
    got = {r["response_id"]: (r["queue"], r["hypothesis"], r["confidence"], r["question"] is not None)
           for r in fd.route_findings(spark.createDataFrame(rows + rows, FINDINGS), rules).collect()}
    assert got[1][0] == "resolved" and not got[1][3]
    assert got[2][0] == "confirm" and got[2][3]
    assert got[3][0] == "confirm"
    assert got[4][0] == "escalate"
    assert got[5][0] == "escalate"
    assert got[6][0] == "escalate"
    assert got[7] == ("resolved", "presentation", 0.9, False)


def test_winner_has_highest_resolved_sum_and_ties_go_by_name(spark):
    rows = [finding(1, provider="b", conf=0.9), finding(2, provider="a", conf=0.85),
            finding(3, provider="a", conf=0.05, run="r2"), finding(4, provider="c", conf=0.3, run="r2")]
    rules = spark.createDataFrame([], RULES)
    routed = fd.route_findings(spark.createDataFrame(rows, FINDINGS), rules)
    got = {r["run_id"]: (r["winner"], r["score"], r["n_providers"]) for r in fd.pick_winner(routed).collect()}
    assert got["r1"] == ("b", pytest.approx(0.9), 2)
    assert got["r2"] == ("a", 0.0, 2)


PROFILES = "workbook string, sheet string, field string, mixed boolean, sentinels array<string>"
ROUTED = ("response_id bigint, seq int, workbook string, run_id string, provider string, model string, "
          "finding_type string, sheet string, field string, hypothesis string, confidence double, queue string")


def test_sentinel_verdicts_spread_to_uncovered_mixed_columns(spark):
    profiles = spark.createDataFrame([
        ("wb", "S", "covered", True, ["нет продаж"]),
        ("wb", "S", "same_sheet", True, ["-"]),
        ("wb", "T", "other_sheet", True, ["н/д"]),
        ("wb", "S", "not_mixed", False, ["x"]),
        ("wb", "S", "no_markers", True, []),
        ("wb2", "U", "nothing_to_copy", True, ["-"]),
    ], PROFILES)
    routed = spark.createDataFrame([
        (1, 0, "wb", "r", "p", "m", "mixed_sentinel", "S", "covered", "no_sales_status", 0.9, "resolved"),
        (1, 1, "wb", "r", "p", "m", "mixed_sentinel", "S", "art", "filter_artifact", 0.99, "resolved"),
        (0, 5, "wb", "r", "p", "m", "mixed_sentinel", "S", "queued", "data_error", 0.6, "confirm"),
        (2, 0, "wb2", "r", "p", "m", "mixed_sentinel", "U", "art", "filter_artifact", 0.99, "resolved"),
    ], ROUTED)
    got = {(r["sheet"], r["field"]): (r["hypothesis"], r["queue"], r["auto_expanded"], r["evidence"])
           for r in fd.propagate_sentinel_findings(profiles, routed).collect()}
    assert got == {("S", "same_sheet"): ("no_sales_status", "resolved", True, ["-"]),
                   ("T", "other_sheet"): ("no_sales_status", "resolved", True, ["н/д"])}


def test_rule_labels_for_sentinel_columns(spark):
    cols = spark.createDataFrame([
        ("wb", "S", "sales", ["нет продаж", " - "]),
        ("wb", "S", "revenue", ["Итого", "нет продаж"]),
        ("wb", "S", "share", ["Итого"]),
        ("wb", "S", "margin", ["??"]),
    ], "workbook string, sheet string, field string, sentinels array<string>")
    header_values = spark.createDataFrame([("wb", "S", "итого"), ("wb", "S", "нет продаж"), ("wb", "T", "??")],
                                          "workbook string, sheet string, value string")
    got = {r["field"]: r["hypothesis"] for r in fd.classify_findings(cols, header_values).collect()}
    assert got == {"sales": "no_sales_status", "revenue": "no_sales_status", "share": "filter_artifact", "margin": "unknown"}
