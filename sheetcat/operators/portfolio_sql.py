"""Reference SQL for the portfolio operators, written for DuckDB over the stored tables as views.

Each constant states in plain SQL what the matching operator in ``portfolio`` returns, so tests can
compare the Spark plan with an independent engine. Text trimming spells out the no-break space
because DuckDB's ``\\s`` does not include it.
"""

from sheetcat.operators.portfolio import DEFAULT_REFRESH_CUTOFF

# Shared cleaning of the feed: repeats once, keys trimmed, quarter labels parsed, period index ranked.
_FEED = r"""
feed0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_id) AS rn FROM sku_periods) WHERE rn = 1
),
feed1 AS (
  SELECT *,
    lower(regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS cat,
    regexp_replace(model_line, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ml,
    replace(regexp_replace(regexp_replace(period_label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'),
            '[\s\x{00A0}]+', ' ', 'g'), 'кв.', 'кв') AS lbl,
    coalesce(length(regexp_replace(mark, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) > 0, false) AS no_sales
  FROM feed0
),
feed AS (
  SELECT *,
    CAST(regexp_extract(lbl, '^(I|II|III|IV) кв ([0-9]{4})$', 2) AS INTEGER) AS period_year,
    CASE regexp_extract(lbl, '^(I|II|III|IV) кв ([0-9]{4})$', 1)
      WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 END AS period_quarter
  FROM feed1 WHERE regexp_matches(lbl, '^(I|II|III|IV) кв ([0-9]{4})$')
),
periods AS (
  SELECT period_year, period_quarter,
         CAST(row_number() OVER (ORDER BY period_year, period_quarter) - 1 AS INTEGER) AS period_idx
  FROM (SELECT DISTINCT period_year, period_quarter FROM feed)
),
fp AS (SELECT feed.*, periods.period_idx FROM feed JOIN periods USING (period_year, period_quarter))
"""

PORTFOLIO_FACTS_SQL = "WITH " + _FEED + r""",
facts AS (
  SELECT cat AS category, ml AS model_line, period_year, period_quarter, period_idx,
    sum(CASE WHEN NOT no_sales THEN units END) AS units,
    CAST(sum(CASE WHEN NOT no_sales THEN revenue END) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(CASE WHEN NOT no_sales THEN margin END) AS DECIMAL(18,2)) AS margin,
    CASE WHEN count(*) FILTER (WHERE NOT no_sales) = 0 THEN 'no_sales' END AS status
  FROM fp GROUP BY ALL
)
"""

_FACTS = PORTFOLIO_FACTS_SQL.strip()

_SHARE = r""",
sel AS (SELECT * FROM facts WHERE status IS NULL AND revenue IS NOT NULL),
tot AS (SELECT period_idx, CAST(sum(revenue) AS DECIMAL(20,2)) AS period_total FROM sel GROUP BY 1),
share AS (
  SELECT category, model_line, period_idx, revenue, period_total,
    CASE WHEN period_total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(period_total AS DOUBLE) END AS share
  FROM sel JOIN tot USING (period_idx)
)
"""

_GROWTH = r""",
growth AS (
  SELECT c.category, c.model_line, c.period_idx,
    CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS prev_revenue,
    CASE WHEN coalesce(p.revenue, 0) <> 0
         THEN CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS revenue_growth,
    CASE WHEN coalesce(p.units, 0) <> 0 THEN c.units / p.units - 1 END AS units_growth,
    cs.share - coalesce(ps.share, 0) AS share_change
  FROM sel c
  LEFT JOIN share cs ON cs.category = c.category AND cs.model_line = c.model_line AND cs.period_idx = c.period_idx
  LEFT JOIN facts p ON p.category = c.category AND p.model_line = c.model_line AND p.period_idx = c.period_idx - 1
    AND p.status IS NULL
  LEFT JOIN share ps ON ps.category = c.category AND ps.model_line = c.model_line AND ps.period_idx = c.period_idx - 1
  WHERE c.period_idx >= 1
)
"""

_MEDIAN = r""",
med AS (
  SELECT period_idx, count(share) AS n_items, median(share) AS median_share
  FROM share WHERE share IS NOT NULL GROUP BY 1
)
"""

_BCG = r""",
bcg AS (
  SELECT s.category, s.model_line, s.period_idx, s.share, g.share_change,
    CASE WHEN s.period_idx = 0 THEN NULL
         WHEN s.share > m.median_share AND g.share_change > 0 THEN 'Star'
         WHEN NOT (s.share > m.median_share) AND g.share_change > 0 THEN 'Dark horse'
         WHEN s.share > m.median_share AND NOT (g.share_change > 0) THEN 'Cash cow'
         WHEN NOT (s.share > m.median_share) AND NOT (g.share_change > 0) THEN 'Dog' END AS bcg_class,
    CASE WHEN s.period_idx = 0 THEN NULL
         WHEN s.share > m.median_share AND g.share_change > 0 THEN 1
         WHEN NOT (s.share > m.median_share) AND g.share_change > 0 THEN 0
         WHEN s.share > m.median_share AND NOT (g.share_change > 0) THEN 2
         WHEN NOT (s.share > m.median_share) AND NOT (g.share_change > 0) THEN 3 END AS bcg_code
  FROM share s
  LEFT JOIN growth g USING (category, model_line, period_idx)
  LEFT JOIN med m USING (period_idx)
  WHERE s.share IS NOT NULL
)
"""

_ABC = r""",
abc0 AS (
  SELECT category, model_line, period_idx, revenue,
    sum(revenue) OVER (PARTITION BY category, period_idx ORDER BY revenue DESC, model_line
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(revenue) OVER (PARTITION BY category, period_idx) AS total
  FROM sel
),
abc AS (
  SELECT category, model_line, period_idx, revenue,
    CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
    CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
  FROM abc0
)
"""

PORTFOLIO_FACTS_QUERY_SQL = _FACTS + """
SELECT category, model_line, period_year, period_quarter, period_idx, units, revenue, margin, status FROM facts
"""

REVENUE_SHARE_SQL = _FACTS + _SHARE + """
SELECT * FROM share
"""

PERIOD_GROWTH_SQL = _FACTS + _SHARE + _GROWTH + """
SELECT * FROM growth
"""

ABC_CLASSIFY_SQL = _FACTS + _SHARE + _ABC + """
SELECT * FROM abc
"""

MEDIAN_SHARE_THRESHOLD_SQL = _FACTS + _SHARE + _MEDIAN + """
SELECT * FROM med
"""

BCG_CLASSIFY_SQL = _FACTS + _SHARE + _GROWTH + _MEDIAN + _BCG + """
SELECT * FROM bcg
"""

CLASS_TRANSITIONS_SQL = _FACTS + _SHARE + _GROWTH + _MEDIAN + _BCG + """
SELECT a.category, a.model_line, a.period_idx AS from_period_idx, b.period_idx AS to_period_idx
FROM bcg a JOIN bcg b
  ON a.category = b.category AND a.model_line = b.model_line AND b.period_idx = a.period_idx + 1
WHERE a.bcg_class = 'Dog' AND b.bcg_class = 'Cash cow'
"""

PORTFOLIO_CLASSIFICATION_SQL = _FACTS + _SHARE + _GROWTH + _MEDIAN + _BCG + _ABC + """
SELECT f.category, f.model_line, f.period_idx, f.revenue, f.status, s.share, a.abc_class, b.bcg_class, b.bcg_code
FROM facts f
LEFT JOIN share s USING (category, model_line, period_idx)
LEFT JOIN abc a USING (category, model_line, period_idx)
LEFT JOIN bcg b USING (category, model_line, period_idx)
"""

TOP_REVENUE_ITEMS_SQL = _FACTS + _SHARE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category, model_line) AS INTEGER) AS rank,
       category, model_line, revenue
FROM sel WHERE period_idx = (SELECT max(period_idx) FROM facts)
ORDER BY revenue DESC, category, model_line LIMIT 5
"""

PERIOD_TRENDS_SQL = "WITH " + _FEED + r""",
counted AS (SELECT *, regexp_replace(channel, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ch
            FROM fp WHERE NOT no_sales)
SELECT 'category' AS dim, cat AS dim_value, period_idx, sum(units) AS units,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(margin) AS DECIMAL(20,2)) AS margin
FROM counted GROUP BY cat, period_idx
UNION ALL
SELECT 'channel', ch, period_idx, sum(units), CAST(sum(revenue) AS DECIMAL(20,2)), CAST(sum(margin) AS DECIMAL(20,2))
FROM counted GROUP BY ch, period_idx
UNION ALL
SELECT 'total', NULL, period_idx, sum(units), CAST(sum(revenue) AS DECIMAL(20,2)), CAST(sum(margin) AS DECIMAL(20,2))
FROM counted GROUP BY period_idx
"""

EXCLUDE_SENTINELS_SQL = r"""
SELECT * FROM sku_periods
WHERE mark IS NULL
   OR regexp_replace(mark, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') NOT IN ('нет продаж', '-', 'н/д', 'нет данных')
"""

PERIOD_LABELS_SQL = r"""
WITH l AS (
  SELECT period_label,
    replace(regexp_replace(regexp_replace(period_label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'),
            '[\s\x{00A0}]+', ' ', 'g'), 'кв.', 'кв') AS lbl
  FROM (SELECT DISTINCT period_label FROM sku_periods)
),
p AS (
  SELECT period_label,
    CASE WHEN regexp_matches(lbl, '^(I|II|III|IV) кв ([0-9]{4})$') THEN 'quarter'
         WHEN regexp_matches(lbl, '^(I|II) пол ([0-9]{4})$') THEN 'half_year'
         WHEN regexp_matches(lbl, '^([0-9]{2})\.([0-9]{4})$')
              AND CAST(substr(lbl, 1, 2) AS INTEGER) BETWEEN 1 AND 12 THEN 'month'
         ELSE 'unknown' END AS grain, lbl
  FROM l
),
q AS (
  SELECT period_label, grain,
    CASE grain WHEN 'quarter' THEN CAST(regexp_extract(lbl, '([0-9]{4})$', 1) AS INTEGER)
               WHEN 'half_year' THEN CAST(regexp_extract(lbl, '([0-9]{4})$', 1) AS INTEGER)
               WHEN 'month' THEN CAST(regexp_extract(lbl, '([0-9]{4})$', 1) AS INTEGER) END AS year,
    CASE grain WHEN 'month' THEN CAST(substr(lbl, 1, 2) AS INTEGER)
               WHEN 'unknown' THEN NULL
               ELSE CASE split_part(lbl, ' ', 1) WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 END
    END AS number
  FROM p
)
SELECT period_label, grain, year, number,
  CASE grain WHEN 'quarter' THEN make_date(year, (number - 1) * 3 + 1, 1)
             WHEN 'half_year' THEN make_date(year, (number - 1) * 6 + 1, 1)
             WHEN 'month' THEN make_date(year, number, 1) END AS period_start
FROM q
"""


def refresh_changed_sql(cutoff: str) -> str:
    """Item-quarters whose revenue, status, ABC or BCG class differ (null equals null) between the
    classification of rows loaded up to ``cutoff`` (an ISO timestamp) and that of all rows."""
    old = PORTFOLIO_CLASSIFICATION_SQL.replace(
        "FROM sku_periods", f"FROM (SELECT * FROM sku_periods WHERE loaded_at <= TIMESTAMP '{cutoff}')")
    return f"""
WITH old AS ({old}),
new AS ({PORTFOLIO_CLASSIFICATION_SQL})
SELECT coalesce(n.category, o.category) AS category, coalesce(n.model_line, o.model_line) AS model_line,
  coalesce(n.period_idx, o.period_idx) AS period_idx,
  CASE WHEN o.category IS NULL THEN 'added' WHEN n.category IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n
  ON o.category = n.category AND o.model_line = n.model_line AND o.period_idx = n.period_idx
WHERE o.category IS NULL OR n.category IS NULL
   OR o.revenue IS DISTINCT FROM n.revenue OR o.status IS DISTINCT FROM n.status
   OR o.abc_class IS DISTINCT FROM n.abc_class OR o.bcg_class IS DISTINCT FROM n.bcg_class
"""


REFRESH_CHANGED_SQL = refresh_changed_sql(DEFAULT_REFRESH_CUTOFF)


# Monthly units and revenue by type of part and for the company, with growth against the month and the year before.
MONTHLY_TRENDS_SQL = """
WITH sales AS (
  SELECT CASE WHEN trim(p_type) <> '' THEN lower(trim(p_type)) ELSE 'unknown' END AS category,
    date_trunc('month', l_shipdate)::date AS month, l_quantity::DECIMAL(24,6) AS units, l_extendedprice::DECIMAL(24,6) AS revenue
  FROM lineitem LEFT JOIN part ON p_partkey = l_partkey WHERE l_shipdate IS NOT NULL
),
r AS (
  SELECT category, month, sum(units)::DOUBLE AS units, sum(revenue)::DOUBLE AS revenue FROM sales GROUP BY ALL
  UNION ALL SELECT NULL, month, sum(units)::DOUBLE, sum(revenue)::DOUBLE FROM sales GROUP BY month
),
g AS (
  SELECT r.*, r.revenue / nullif(m.revenue, 0) - 1 AS month_growth, r.revenue / nullif(y.revenue, 0) - 1 AS year_growth
  FROM r LEFT JOIN r m ON m.category IS NOT DISTINCT FROM r.category AND m.month = r.month - INTERVAL 1 MONTH
         LEFT JOIN r y ON y.category IS NOT DISTINCT FROM r.category AND y.month = r.month - INTERVAL 1 YEAR
)
SELECT g.category, g.month, g.units, g.revenue, g.month_growth, g.year_growth, c.month_growth AS company_growth
FROM g LEFT JOIN g c ON c.category IS NULL AND c.month = g.month
"""
