"""Contexts under a budget, rules in large numbers, checks of extracted structure, and monthly trends."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

from sheetcat.operators import findings
from sheetcat.operators import portfolio as pf


def test_the_lowest_of_many_rules_decides(spark):
    rng = random.Random(6)
    pick = lambda: rng.choice([None, "a", "b", "c"])
    rules = [(i, rng.choice("xy"), pick(), pick(), pick(), f"h{i}", 0.5) for i in rng.sample(range(5000), 60)]
    rows = [(i, 0, "wb", rng.choice("xyz"), pick(), pick(), pick(), 0.9) for i in range(300)]
    found = findings.route_findings(
        spark.createDataFrame(rows, "response_id long, seq int, workbook string, finding_type string, sheet string, field string, hypothesis string, confidence double"),
        spark.createDataFrame(rules, "rule_id int, finding_type string, sheet string, field string, hypothesis string, set_hypothesis string, set_confidence double"))
    want = {}
    for i, _, _, kind, *values, _ in rows:
        fits = [r for r in sorted(rules) if r[1] == kind and all(a is None or a == b for a, b in zip(r[2:5], values))]
        want[i] = fits[0][5] if fits else values[2]
    assert {r["response_id"]: r["hypothesis"] for r in found.collect()} == want


def test_monthly_growth_against_the_month_and_the_year_before(spark):
    rows = [("a", datetime(2024, 1, 31), 1.0, 100.0), ("a", datetime(2024, 2, 1), 1.0, 50.0), ("a", datetime(2024, 2, 9), None, 100.0),
            ("b", datetime(2024, 2, 9), 2.0, None), ("a", datetime(2025, 1, 5), 1.0, 0.0), ("a", datetime(2025, 2, 5), 1.0, 30.0), ("a", None, 9.0, 9.0)]
    sales = spark.createDataFrame(rows, "category string, sold_on timestamp, units double, revenue double")
    found = {(r["category"], r["month"]): tuple(r)[2:] for r in pf.monthly_trends(sales).collect()}
    assert found[("a", date(2024, 2, 1))] == (1.0, 150.0, 0.5, None, 0.5)
    assert found[("b", date(2024, 2, 1))] == (2.0, None, None, None, 0.5)
    assert found[("a", date(2025, 2, 1))] == (1.0, 30.0, None, -0.8, None)
    assert found[("a", date(2025, 1, 1))][2:] == (None, -1.0, None)
    assert found[(None, date(2024, 2, 1))] == (3.0, 150.0, 0.5, None, 0.5) and len(found) == 9
