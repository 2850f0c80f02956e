"""Properties on generated feeds: classification does not depend on how the input is partitioned,
every item-quarter of the facts appears exactly once in the classified table, and shares sum to 1."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheetcat.operators import portfolio as pf
from tests.oracle import rows_of

FEED = ("rec_id bigint, source string, category string, model_line string, channel string, period_label string, "
        "units double, revenue decimal(14,2), margin decimal(14,2), mark string, loaded_at timestamp")

row = st.tuples(
    st.sampled_from(["ovens", "OVENS ", "fridges"]),
    st.sampled_from(["M1", "M2", "M3", " M4"]),
    st.sampled_from(["web", "shop"]),
    st.sampled_from(["IV кв 2024", "I кв 2025", "II кв. 2025", "III  кв 2025", "bad"]),
    st.one_of(st.none(), st.integers(0, 50).map(float)),
    st.one_of(st.none(), st.integers(0, 10_000).map(lambda x: Decimal(x) / 100)),
    st.sampled_from([None, None, None, "нет продаж", " - ", ""]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7))
def test_classification_ignores_partitioning(spark, rows, parts):
    data = [(i, "b.xlsx", c, m, ch, lbl, u, r, None, mark, dt.datetime(2025, 1, 1))
            for i, (c, m, ch, lbl, u, r, mark) in enumerate(rows)]
    sku = spark.createDataFrame(data, FEED)
    base = pf.portfolio_classification(pf.portfolio_facts(sku.coalesce(1)))
    spread = pf.portfolio_classification(pf.portfolio_facts(sku.repartition(parts)))
    assert rows_of(base) == rows_of(spread)
    facts = pf.portfolio_facts(sku)
    keys = ["category", "model_line", "period_idx"]
    assert base.count() == facts.count() == base.select(*keys).distinct().count()
    for r in pf.revenue_share(facts).groupBy("period_idx").sum("share").collect():
        if r["sum(share)"] is not None:
            assert r["sum(share)"] == pytest.approx(1.0)
