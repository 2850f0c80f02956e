"""Portfolio rules on small feeds built in the test, including odd rows (no-sales marks, repeats,
untrimmed keys and labels, a skipped quarter)."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from sheetcat.operators import portfolio as pf
from sheetcat.session import materialize

FEED = ("rec_id bigint, source string, category string, model_line string, channel string, period_label string, "
        "units double, revenue decimal(14,2), margin decimal(14,2), mark string, loaded_at timestamp")
T0 = dt.datetime(2025, 1, 1)


def feed(spark, rows):
    full = [(i, "book.xlsx", c, m, ch, lbl, u, None if r is None else Decimal(str(r)), None, mark, T0)
            for i, (c, m, ch, lbl, u, r, mark) in enumerate(rows)]
    return spark.createDataFrame(full, FEED)


def by_key(df, *cols):
    return {(r["category"], r["model_line"], r["period_idx"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_facts_sum_channels_and_mark_no_sales(spark):
    sku = feed(spark, [
        ("Tools ", "A", "web", "IV кв 2024", 1.0, 10, None),
        ("TOOLS", "A", "shop", "IV  кв. 2024", 2.0, 5, None),
        ("tools", "B", "web", "IV кв 2024", None, None, "нет продаж"),
        ("tools", "A", "web", "II кв 2025", 3.0, 7, " - "),
        ("tools", "A", "web", "bad label", 3.0, 7, None),
    ])
    got = by_key(pf.portfolio_facts(sku), "units", "revenue", "status", "period_year", "period_quarter")
    assert got[("tools", "A", 0)] == (3.0, Decimal("15.00"), None, 2024, 4)
    assert got[("tools", "B", 0)] == (None, None, "no_sales", 2024, 4)
    # The skipped first quarter of 2025 leaves no gap in the index.
    assert got[("tools", "A", 1)] == (None, None, "no_sales", 2025, 2)
    assert len(got) == 3


def test_repeated_rows_count_once(spark):
    sku = feed(spark, [("c", "A", "web", "I кв 2025", 1.0, 10, None)])
    twice = sku.unionByName(sku)
    assert by_key(pf.portfolio_facts(twice), "revenue")[("c", "A", 0)] == (Decimal("10.00"),)


def test_abc_boundaries_stay_in_better_class(spark):
    # Revenues 80, 15, 5: cumulative 80%, 95%, 100%.
    sku = feed(spark, [("c", m, "web", "I кв 2025", 1.0, r, None) for m, r in [("x", 80), ("y", 15), ("z", 5)]]
               + [("solo", "only", "web", "I кв 2025", 1.0, 3, None)])
    got = by_key(pf.abc_classify(pf.portfolio_facts(sku)), "abc_class")
    assert got[("c", "x", 0)] == ("A",)
    assert got[("c", "y", 0)] == ("B",)
    assert got[("c", "z", 0)] == ("C",)
    assert got[("solo", "only", 0)] == ("C",)


def test_abc_ties_break_on_model_line(spark):
    sku = feed(spark, [("c", m, "web", "I кв 2025", 1.0, 50, None) for m in ("b", "a")])
    got = by_key(pf.abc_classify(pf.portfolio_facts(sku)), "abc_class", "cum_share")
    assert got[("c", "a", 0)] == ("A", 0.5)
    assert got[("c", "b", 0)][1] == 1.0


def test_shares_sum_to_one_and_zero_total_is_null(spark):
    sku = feed(spark, [("c", "A", "w", "I кв 2025", 1.0, 30, None), ("d", "B", "w", "I кв 2025", 1.0, 70, None),
                       ("c", "A", "w", "II кв 2025", 1.0, 0, None)])
    shares = pf.revenue_share(pf.portfolio_facts(sku)).collect()
    q0 = [r["share"] for r in shares if r["period_idx"] == 0]
    assert sum(q0) == pytest.approx(1.0)
    assert [r["share"] for r in shares if r["period_idx"] == 1] == [None]


def test_growth_and_bcg_against_previous_quarter(spark):
    sku = feed(spark, [
        ("c", "A", "w", "I кв 2025", 1.0, 50, None), ("c", "B", "w", "I кв 2025", 1.0, 50, None),
        ("c", "A", "w", "II кв 2025", 2.0, 90, None), ("c", "B", "w", "II кв 2025", 1.0, 10, None),
        ("c", "C", "w", "II кв 2025", None, None, "нет продаж"),
    ])
    facts = pf.portfolio_facts(sku)
    shares = pf.revenue_share(facts)
    growth = by_key(pf.period_growth(facts, shares), "revenue_growth", "units_growth", "share_change")
    assert growth[("c", "A", 1)][0] == pytest.approx(0.8)
    assert growth[("c", "A", 1)][1] == pytest.approx(1.0)
    assert growth[("c", "B", 1)][2] == pytest.approx(-0.4)
    bcg = by_key(pf.bcg_classify(shares, pf.period_growth(facts, shares), pf.median_share_threshold(shares)),
                 "bcg_class", "bcg_code")
    assert bcg[("c", "A", 0)] == (None, None)
    assert bcg[("c", "A", 1)] == ("Star", 1)
    assert bcg[("c", "B", 1)] == ("Dog", 3)
    assert ("c", "C", 1) not in bcg


def test_median_is_exact_for_even_counts(spark):
    sku = feed(spark, [("c", m, "w", "I кв 2025", 1.0, r, None) for m, r in zip("abcd", (10, 20, 30, 40))])
    med = pf.median_share_threshold(pf.revenue_share(pf.portfolio_facts(sku))).collect()[0]
    assert med["n_items"] == 4
    assert med["median_share"] == pytest.approx(0.25)


def test_exclude_sentinels_keeps_null_marks(spark):
    sku = feed(spark, [("c", "A", "w", "I кв 2025", 1.0, 1, None), ("c", "B", "w", "I кв 2025", 1.0, 1, " н/д "),
                       ("c", "C", "w", "I кв 2025", 1.0, 1, "other")])
    kept = {r["model_line"] for r in pf.exclude_sentinels(sku).collect()}
    assert kept == {"A", "C"}


def test_top_items_default_to_latest_quarter(spark):
    sku = feed(spark, [("c", m, "w", "I кв 2025", 1.0, r, None) for m, r in zip("abcdefg", range(1, 8))]
               + [("c", "old", "w", "IV кв 2024", 1.0, 1000, None)])
    top = pf.top_revenue_items(pf.portfolio_facts(sku)).orderBy("rank").collect()
    assert [r["model_line"] for r in top] == ["g", "f", "e", "d", "c"]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_period_labels_grains(spark):
    sku = feed(spark, [("c", "A", "w", lbl, 1.0, 1, None) for lbl in ("III кв. 2025", "II пол 2024", "03.2025", "Q1")])
    got = {r["period_label"]: (r["grain"], r["year"], r["number"], r["period_start"])
           for r in pf.period_labels(sku).collect()}
    assert got["III кв. 2025"] == ("quarter", 2025, 3, dt.date(2025, 7, 1))
    assert got["II пол 2024"] == ("half_year", 2024, 2, dt.date(2024, 7, 1))
    assert got["03.2025"] == ("month", 2025, 3, dt.date(2025, 3, 1))
    assert got["Q1"] == ("unknown", None, None, None)


def test_approx_median_rank_is_within_one_percent(spark):
    import random

    rnd = random.Random(5)
    rows = [("c", f"m{i:05d}", "w", "I кв 2025", 1.0, round(rnd.lognormvariate(3, 1.5), 2) + 0.01, None)
            for i in range(4001)]
    shares = pf.revenue_share(pf.portfolio_facts(feed(spark, rows)))
    got = pf.approx_median_share(shares).collect()[0]
    values = sorted(r["share"] for r in shares.collect())
    assert got["n_items"] == len(values)
    rank = sum(v <= got["approx_median"] for v in values)
    assert abs(rank - len(values) / 2) <= 0.01 * len(values)


def test_row_documents_name_the_item_and_revenue(spark):
    import hashlib

    sku = feed(spark, [("c", "ML-1", "w", "I кв 2025", 3.0, 1234.5, None),
                       ("c", "ML-2", "w", "I кв 2025", None, None, "нет продаж")])
    facts = pf.portfolio_facts(sku)
    classified = pf.portfolio_classification(facts).join(
        facts.select(*pf.ITEM_PERIOD, "units", "period_year", "period_quarter"), pf.ITEM_PERIOD)
    docs = pf.row_documents(classified).collect()
    assert len(docs) == 1
    assert "ML-1" in docs[0]["text"] and "1234.50" in docs[0]["text"] and "quarter 1 of 2025" in docs[0]["text"]
    assert docs[0]["content_hash"] == hashlib.sha256(docs[0]["text"].encode()).hexdigest()
