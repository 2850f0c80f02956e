"""Reference SQL for the sheet structure and column profiling operators, for DuckDB over the stored
tables registered as views.

Each constant states in plain SQL what the matching operator returns, so tests can compare the Spark
plan with an independent engine. White space is spelled out as a character class because DuckDB's
``\\s`` misses the no-break space and the other Unicode spaces that Java's ``(?U)\\s`` includes.
"""

# Unicode white space as Java's (?U)\s sees it.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Number written as text, after trimming, deleting spaces and turning commas into dots.
_NUM = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _candidate(x: str) -> str:
    return f"replace(regexp_replace({x}, '{_WS}+', '', 'g'), ',', '.')"


def _is_num(x: str) -> str:
    return f"coalesce(regexp_matches({_candidate(x)}, '{_NUM}'), false)"


_CELL_TYPE = f"""CASE WHEN kind IS NULL THEN 'empty'
       WHEN kind IN ('number', 'bool') THEN 'numeric'
       WHEN kind = 'date' THEN 'other'
       WHEN kind = 'text' AND {_is_num('text')} THEN 'numeric_string'
       ELSE 'string' END"""

_COL_NUMBER = """(CASE length({l}) WHEN 1 THEN ascii({l}) - 64
   WHEN 2 THEN (ascii(substr({l}, 1, 1)) - 64) * 26 + ascii(substr({l}, 2, 1)) - 64
   ELSE ((ascii(substr({l}, 1, 1)) - 64) * 26 + ascii(substr({l}, 2, 1)) - 64) * 26 + ascii(substr({l}, 3, 1)) - 64 END)"""

_A1 = r"^([A-Z]+)([0-9]+)(:([A-Z]+)([0-9]+))?$"

# The grid once per cell, sheet shapes and every column index of every sheet.
_GRID = """
cells AS (SELECT DISTINCT * FROM grid_cells),
shapes AS (
  SELECT workbook, sheet, min(sheet_idx) AS sheet_idx, max(row_idx) + 1 AS n_rows,
         CAST(max(col_idx) + 1 AS INTEGER) AS n_cols
  FROM cells GROUP BY workbook, sheet
),
sheet_cols AS (
  SELECT workbook, sheet, CAST(unnest(range(n_cols)) AS INTEGER) AS col_idx FROM shapes
)
"""

# Sheets, header detection, merged headers, hints, layout, navigation and the sliced data region.
_BASE = _GRID + f""",
hscore AS (
  SELECT workbook, sheet, row_idx, count(*) AS score FROM cells
  WHERE row_idx < 10 AND kind IN ('text', 'error') AND length({_trim('text')}) > 0 AND NOT {_is_num(_trim('text'))}
  GROUP BY ALL
),
hbest AS (
  SELECT * FROM hscore
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet ORDER BY score DESC, row_idx) = 1
),
header AS (
  SELECT s.workbook, s.sheet, CAST(coalesce(b.row_idx, 0) AS BIGINT) AS header_row,
         CAST(coalesce(b.score, 0) AS INTEGER) AS score
  FROM shapes s LEFT JOIN hbest b USING (workbook, sheet)
),
mref AS (
  SELECT DISTINCT workbook, sheet,
    regexp_extract(ref, '{_A1}', 1) AS c1, CAST(regexp_extract(ref, '{_A1}', 2) AS BIGINT) AS r1,
    coalesce(nullif(regexp_extract(ref, '{_A1}', 4), ''), regexp_extract(ref, '{_A1}', 1)) AS c2,
    CAST(coalesce(nullif(regexp_extract(ref, '{_A1}', 5), ''), regexp_extract(ref, '{_A1}', 2)) AS BIGINT) AS r2
  FROM sheet_merges WHERE regexp_matches(ref, '{_A1}')
),
merges AS (
  SELECT DISTINCT workbook, sheet, least(r1, r2) - 1 AS min_row, greatest(r1, r2) - 1 AS max_row,
    CAST(least({_COL_NUMBER.format(l='c1')}, {_COL_NUMBER.format(l='c2')}) - 1 AS INTEGER) AS min_col,
    CAST(greatest({_COL_NUMBER.format(l='c1')}, {_COL_NUMBER.format(l='c2')}) - 1 AS INTEGER) AS max_col
  FROM mref
),
extended AS (
  SELECT h.workbook, h.sheet, h.header_row,
    CAST(greatest(h.header_row + 1, coalesce(max(m.max_row) + 1, 0)) AS BIGINT) AS data_start_row,
    count(m.max_row) > 0 AS multi_row_header
  FROM header h LEFT JOIN merges m
    ON m.workbook = h.workbook AND m.sheet = h.sheet AND m.min_row <= h.header_row
   AND h.header_row <= m.max_row AND m.max_row > m.min_row
  GROUP BY h.workbook, h.sheet, h.header_row
),
latest_hint AS (
  SELECT * FROM nav_hints
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet ORDER BY created_at DESC, run_id DESC) = 1
),
hnames AS (
  SELECT sc.workbook, sc.sheet, sc.col_idx,
         coalesce(nullif(lower({_trim('c.text')}), ''), 'nan') AS name
  FROM sheet_cols sc JOIN header h USING (workbook, sheet)
  LEFT JOIN cells c ON c.workbook = sc.workbook AND c.sheet = sc.sheet AND c.col_idx = sc.col_idx
                   AND c.row_idx = h.header_row
),
name_counts AS (
  SELECT workbook, sheet, name, count(*) AS cnt, min(col_idx) AS first_col FROM hnames GROUP BY ALL
),
rep AS (SELECT * FROM name_counts WHERE cnt >= 2),
rep_stats AS (
  SELECT workbook, sheet, count(*) AS n_rep,
         count(*) FILTER (WHERE name IN ('nan', 'названия строк', 'категория')) AS n_marker,
         count(*) FILTER (WHERE name = 'nan') AS n_nan
  FROM rep GROUP BY ALL
),
common AS (
  SELECT workbook, sheet, cnt AS common_cnt FROM (
    SELECT workbook, sheet, cnt, count(*) AS freq, min(first_col) AS leftmost
    FROM rep WHERE name <> 'nan' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet ORDER BY freq DESC, leftmost) = 1
),
label_cells AS (
  SELECT c.workbook, c.sheet, {_trim('c.text')} AS label, min(c.col_idx) AS pos
  FROM cells c JOIN header h ON c.workbook = h.workbook AND c.sheet = h.sheet AND c.row_idx = h.header_row - 1
  WHERE c.text IS NOT NULL AND length({_trim('c.text')}) > 0 AND NOT starts_with({_trim('c.text')}, 'Unnamed')
  GROUP BY ALL
),
labels AS (
  SELECT workbook, sheet, list(label ORDER BY pos) AS labels FROM label_cells GROUP BY ALL
),
layout0 AS (
  SELECT s.workbook, s.sheet, coalesce(r.n_rep, 0) AS n_rep, coalesce(r.n_marker, 0) AS n_marker,
         coalesce(r.n_nan, 0) AS n_nan, cm.common_cnt, coalesce(l.labels, []) AS labels
  FROM shapes s LEFT JOIN rep_stats r USING (workbook, sheet) LEFT JOIN common cm USING (workbook, sheet)
  LEFT JOIN labels l USING (workbook, sheet)
),
layout1 AS (
  SELECT *, (n_rep >= 2 OR (n_rep = 1 AND n_marker = 1)) AND NOT (n_rep = n_nan AND n_nan = 1 AND len(labels) < 2)
            AS horizontal
  FROM layout0
),
layout AS (
  SELECT workbook, sheet,
    CASE WHEN horizontal THEN 'horizontal_periods' ELSE 'standard' END AS layout,
    CAST(CASE WHEN horizontal THEN CASE WHEN n_rep = n_nan THEN len(labels) ELSE common_cnt END END AS INTEGER)
      AS n_periods,
    CASE WHEN horizontal THEN labels END AS period_labels
  FROM layout1
),
navigation AS (
  SELECT e.workbook, e.sheet,
    CAST(CASE WHEN coalesce(lh.confidence >= 0.7, false) THEN lh.header_row ELSE e.header_row END AS BIGINT)
      AS header_row,
    CAST(CASE WHEN coalesce(lh.confidence >= 0.7, false) THEN lh.data_start_row ELSE e.data_start_row END AS BIGINT)
      AS data_start_row,
    CASE WHEN coalesce(lh.confidence >= 0.7, false) THEN false ELSE e.multi_row_header END AS multi_row_header,
    CASE WHEN coalesce(lh.confidence >= 0.7, false) AND lh.layout = 'horizontal_periods'
              AND coalesce(len(lh.blocks), 0) > 0 THEN lh.layout ELSE lo.layout END AS layout,
    CAST(CASE WHEN coalesce(lh.confidence >= 0.7, false) AND lh.layout = 'horizontal_periods'
              AND coalesce(len(lh.blocks), 0) > 0 THEN lh.n_periods ELSE lo.n_periods END AS INTEGER) AS n_periods,
    CASE WHEN coalesce(lh.confidence >= 0.7, false) THEN 'hint' ELSE 'detected' END AS source
  FROM extended e JOIN layout lo USING (workbook, sheet) LEFT JOIN latest_hint lh USING (workbook, sheet)
),
sliced AS (
  SELECT c.workbook, c.sheet, c.row_idx - o.off AS data_row, c.col_idx, c.kind, c.text, c.num
  FROM cells c JOIN (
    SELECT n.workbook, n.sheet, CASE WHEN n.header_row >= s.n_rows THEN 0 ELSE n.data_start_row END AS off
    FROM navigation n JOIN shapes s USING (workbook, sheet)) o USING (workbook, sheet)
  WHERE c.row_idx >= o.off
),
region AS (
  SELECT s.workbook, s.sheet, s.n_cols, coalesce(r.n, 0) AS n
  FROM shapes s LEFT JOIN (SELECT workbook, sheet, max(data_row) + 1 AS n FROM sliced GROUP BY ALL) r
  USING (workbook, sheet)
),
typed AS (
  SELECT *, {_CELL_TYPE} AS cell_type FROM sliced WHERE kind IS NOT NULL
),
blocks0 AS (
  SELECT n.workbook, n.sheet, unnest(lh.blocks) AS blk, generate_subscripts(lh.blocks, 1) AS pos
  FROM navigation n JOIN latest_hint lh USING (workbook, sheet)
  WHERE n.source = 'hint' AND lh.layout = 'horizontal_periods'
),
blocks AS (
  SELECT workbook, sheet, pos, blk.name AS name, blk.col_start AS col_start, blk.col_end AS col_end FROM blocks0
),
periods AS (
  SELECT sc.workbook, sc.sheet, sc.col_idx, b.name AS period FROM sheet_cols sc JOIN blocks b
    ON b.workbook = sc.workbook AND b.sheet = sc.sheet AND sc.col_idx BETWEEN b.col_start AND b.col_end
  WHERE length({_trim('b.name')}) > 0 AND b.col_start >= 0 AND b.col_start <= b.col_end
  QUALIFY row_number() OVER (PARTITION BY sc.workbook, sc.sheet, sc.col_idx ORDER BY b.pos DESC) = 1
),
names0 AS (
  SELECT sc.workbook, sc.sheet, sc.col_idx,
    coalesce(nullif({_trim('c.text')}, ''), '_unnamed_' || sc.col_idx) AS base_name, p.period
  FROM sheet_cols sc JOIN navigation n USING (workbook, sheet)
  LEFT JOIN cells c ON c.workbook = sc.workbook AND c.sheet = sc.sheet AND c.col_idx = sc.col_idx
                   AND c.row_idx = n.header_row
  LEFT JOIN periods p ON p.workbook = sc.workbook AND p.sheet = sc.sheet AND p.col_idx = sc.col_idx
),
names1 AS (
  SELECT *, count(*) OVER (PARTITION BY workbook, sheet, base_name) AS occ FROM names0
),
names2 AS (
  SELECT *, row_number() OVER (PARTITION BY workbook, sheet, base_name, period IS NULL ORDER BY col_idx) AS nth
  FROM names1
),
names AS (
  SELECT workbook, sheet, col_idx, base_name, period,
    CASE WHEN occ = 1 THEN base_name
         WHEN period IS NOT NULL THEN base_name || ' (' || period || ')'
         WHEN nth = 1 THEN base_name ELSE base_name || '_' || nth END AS field,
    occ > 1 AS is_duplicate
  FROM names2
),
totals AS (
  SELECT workbook, sheet, data_row, substr(v, 1, 80) AS first_cell FROM (
    SELECT workbook, sheet, data_row, lower({_trim('text')}) AS v FROM sliced WHERE col_idx = 0 AND kind = 'text')
  WHERE list_has_any([v], ['итого', 'total', 'медиана', 'median', 'среднее', 'average', 'всего', 'grand total',
                           'subtotal', 'общий итог'])
     OR starts_with(v, 'итого ') OR starts_with(v, 'total ') OR starts_with(v, 'медиана ')
     OR starts_with(v, 'median ') OR starts_with(v, 'среднее ') OR starts_with(v, 'average ')
     OR starts_with(v, 'всего ') OR starts_with(v, 'grand total ') OR starts_with(v, 'subtotal ')
     OR starts_with(v, 'общий итог ')
)
"""

_WITH = "WITH " + _BASE

PARSE_NUMERIC_CELLS_SQL = _WITH + f"""
SELECT workbook, sheet, row_idx, col_idx, {_CELL_TYPE} AS cell_type,
  CASE WHEN kind IN ('number', 'bool') THEN num
       WHEN kind = 'text' AND {_is_num('text')} THEN CAST({_candidate('text')} AS DOUBLE) END AS value
FROM cells
"""

DETECT_HEADER_SQL = _WITH + "SELECT * FROM header"

EXTEND_MERGED_HEADER_SQL = _WITH + "SELECT * FROM extended"

LATEST_NAV_HINTS_SQL = _WITH + """
SELECT workbook, sheet, run_id, created_at, header_row, data_start_row, layout, n_periods, period_labels,
       blocks, confidence, notes FROM latest_hint
"""

DETECT_PERIOD_LAYOUT_SQL = _WITH + "SELECT * FROM layout"

RESOLVE_NAVIGATION_SQL = _WITH + "SELECT * FROM navigation"

SLICE_DATA_REGION_SQL = _WITH + "SELECT * FROM sliced"

MAP_PERIOD_BLOCKS_SQL = _WITH + "SELECT * FROM periods"

NAME_COLUMNS_SQL = _WITH + "SELECT * FROM names"

FLAG_TOTAL_ROWS_SQL = _WITH + "SELECT * FROM totals"

FLAG_SEPARATOR_ROWS_SQL = _WITH + """,
fill AS (
  SELECT d.workbook, d.sheet, d.data_row, any_value(r.n) AS n,
    (any_value(r.n_cols) - count(s.kind)) / any_value(r.n_cols) AS ratio
  FROM (SELECT DISTINCT workbook, sheet, data_row FROM sliced) d
  JOIN region r USING (workbook, sheet)
  LEFT JOIN sliced s ON s.workbook = d.workbook AND s.sheet = d.sheet AND s.data_row = d.data_row
  GROUP BY d.workbook, d.sheet, d.data_row
)
SELECT f.workbook, f.sheet, f.data_row FROM fill f
JOIN fill p ON p.workbook = f.workbook AND p.sheet = f.sheet AND p.data_row = f.data_row - 1
WHERE f.ratio > 0.95 AND f.data_row > 0 AND f.data_row < f.n - 1 AND p.ratio < 0.95
  AND NOT EXISTS (SELECT 1 FROM totals t WHERE t.workbook = f.workbook AND t.sheet = f.sheet AND t.data_row = f.data_row)
"""

DROP_EMPTY_SQL = _WITH + """,
filled AS (SELECT * FROM sliced WHERE kind IS NOT NULL),
krows AS (SELECT DISTINCT workbook, sheet, data_row FROM filled),
kcols AS (SELECT DISTINCT workbook, sheet, col_idx FROM filled),
rrank AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet ORDER BY data_row) - 1 AS new_row FROM krows),
crank AS (SELECT *, CAST(row_number() OVER (PARTITION BY workbook, sheet ORDER BY col_idx) - 1 AS INTEGER) AS new_col
          FROM kcols)
SELECT f.workbook, f.sheet, r.new_row, c.new_col, f.data_row, f.col_idx, f.kind, f.text, f.num
FROM filled f JOIN rrank r USING (workbook, sheet, data_row) JOIN crank c USING (workbook, sheet, col_idx)
"""

COLUMN_STATS_SQL = _WITH + """,
per_col AS (
  SELECT workbook, sheet, col_idx, count(*) AS filled,
    count(DISTINCT CASE WHEN kind IN ('number', 'bool') THEN 'n:' || CAST(num AS VARCHAR) ELSE 't:' || text END) AS uniq
  FROM sliced WHERE kind IS NOT NULL GROUP BY ALL
)
SELECT sc.workbook, sc.sheet, sc.col_idx,
  CASE WHEN r.n = 0 THEN 1.0 ELSE round((r.n - coalesce(p.filled, 0)) / r.n, 3) END AS null_rate,
  coalesce(p.uniq, 0) AS unique_count
FROM sheet_cols sc JOIN region r USING (workbook, sheet) LEFT JOIN per_col p USING (workbook, sheet, col_idx)
"""

_TYPES = """,
per_type AS (
  SELECT workbook, sheet, col_idx, cell_type, count(*) AS cnt, min(data_row) AS first_row
  FROM typed GROUP BY ALL
),
dom AS (
  SELECT workbook, sheet, col_idx, cell_type AS dominant_type,
    cnt AS dom_cnt, sum(cnt) OVER (PARTITION BY workbook, sheet, col_idx) AS non_null
  FROM per_type
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet, col_idx ORDER BY cnt DESC, first_row) = 1
),
types AS (
  SELECT sc.workbook, sc.sheet, sc.col_idx, coalesce(d.dominant_type, 'empty') AS dominant_type,
    CAST(coalesce(d.non_null, 0) AS BIGINT) AS non_null,
    coalesce((d.non_null - d.dom_cnt) * 20 > d.non_null, false) AS mixed
  FROM sheet_cols sc LEFT JOIN dom d USING (workbook, sheet, col_idx)
)
"""

INFER_COLUMN_TYPES_SQL = _WITH + _TYPES + "SELECT * FROM types"

_STRING_VALUES = f"""
strs AS (
  SELECT DISTINCT workbook, sheet, col_idx, {_trim('text')} AS v FROM typed
  WHERE cell_type = 'string' AND text IS NOT NULL
)
"""

DETECT_SENTINELS_SQL = _WITH + _TYPES + "," + _STRING_VALUES + """,
per_col AS (SELECT workbook, sheet, col_idx, count(*) AS n FROM strs GROUP BY ALL),
sent AS (
  SELECT s.workbook, s.sheet, s.col_idx,
    list_sort(list_distinct(list(CASE WHEN s.v = '-' THEN 'нет продаж' ELSE s.v END))) AS sentinels
  FROM strs s JOIN per_col p USING (workbook, sheet, col_idx)
  JOIN types t USING (workbook, sheet, col_idx)
  WHERE t.mixed AND p.n BETWEEN 1 AND 5
  GROUP BY ALL
)
SELECT t.workbook, t.sheet, t.col_idx, coalesce(s.sentinels, []) AS sentinels
FROM types t LEFT JOIN sent s USING (workbook, sheet, col_idx)
"""

CATEGORICAL_DOMAINS_SQL = _WITH + "," + _STRING_VALUES + """,
per_col AS (SELECT workbook, sheet, col_idx, count(*) AS n, list_sort(list(v)) AS vals FROM strs GROUP BY ALL)
SELECT sc.workbook, sc.sheet, sc.col_idx, CAST(coalesce(p.n, 0) AS BIGINT) AS n_values,
  coalesce(p.n BETWEEN 1 AND 50, false) AS is_categorical,
  CASE WHEN p.n BETWEEN 1 AND 50 THEN p.vals[1:20] ELSE [] END AS categorical_values
FROM sheet_cols sc LEFT JOIN per_col p USING (workbook, sheet, col_idx)
"""

SAMPLE_VALUES_SQL = _WITH + """,
firsts AS (
  SELECT workbook, sheet, col_idx, data_row,
    CASE WHEN kind = 'number' THEN CAST(num AS VARCHAR) ELSE text END AS v
  FROM sliced WHERE kind IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY workbook, sheet, col_idx ORDER BY data_row) <= 5
),
per_col AS (SELECT workbook, sheet, col_idx, list(v ORDER BY data_row) AS samples FROM firsts GROUP BY ALL)
SELECT sc.workbook, sc.sheet, sc.col_idx, CAST(coalesce(len(p.samples), 0) AS INTEGER) AS n,
  coalesce(p.samples, []) AS samples
FROM sheet_cols sc LEFT JOIN per_col p USING (workbook, sheet, col_idx)
"""

TABLE_TO_CELLS_SQL = r"""
WITH feed AS (SELECT DISTINCT * FROM sku_periods),
ranked AS (SELECT *, row_number() OVER (ORDER BY rec_id) - 1 AS row_idx FROM feed),
cells AS (
  SELECT row_idx, 0 AS col_idx, 'number' AS kind, NULL AS text, CAST(rec_id AS DOUBLE) AS num FROM ranked
  UNION ALL SELECT row_idx, 1, 'text', source, NULL FROM ranked WHERE source IS NOT NULL
  UNION ALL SELECT row_idx, 2, 'text', category, NULL FROM ranked WHERE category IS NOT NULL
  UNION ALL SELECT row_idx, 3, 'text', model_line, NULL FROM ranked WHERE model_line IS NOT NULL
  UNION ALL SELECT row_idx, 4, 'text', channel, NULL FROM ranked WHERE channel IS NOT NULL
  UNION ALL SELECT row_idx, 5, 'text', period_label, NULL FROM ranked WHERE period_label IS NOT NULL
  UNION ALL SELECT row_idx, 6, 'number', NULL, units FROM ranked WHERE units IS NOT NULL
  UNION ALL SELECT row_idx, 7, 'number', NULL, CAST(revenue AS DOUBLE) FROM ranked WHERE revenue IS NOT NULL
  UNION ALL SELECT row_idx, 8, 'number', NULL, CAST(margin AS DOUBLE) FROM ranked WHERE margin IS NOT NULL
  UNION ALL SELECT row_idx, 9, 'text', mark, NULL FROM ranked WHERE mark IS NOT NULL
  UNION ALL SELECT row_idx, 10, 'date', strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f'), NULL FROM ranked
            WHERE loaded_at IS NOT NULL
)
SELECT 'sku_periods' AS workbook, 'sku_periods' AS sheet, CAST(row_idx AS BIGINT) AS row_idx,
       CAST(col_idx AS INTEGER) AS col_idx, kind, text, num FROM cells
"""

# Join-key discovery: column names shared between sheets of a workbook, their value overlap and edges.
_CANDIDATES = _TYPES + f""",
cstats AS (
  SELECT workbook, sheet, col_idx, count(*) AS filled FROM sliced WHERE kind IS NOT NULL GROUP BY ALL
),
columns AS (
  SELECT nm.workbook, nm.sheet, nm.col_idx, nm.field, s.sheet_idx, t.dominant_type,
    CASE WHEN r.n = 0 THEN 1.0 ELSE round((r.n - coalesce(cs.filled, 0)) / r.n, 3) END AS null_rate,
    lower(regexp_replace({_trim('nm.field')}, '{_WS}+', ' ', 'g')) AS name
  FROM names nm JOIN shapes s USING (workbook, sheet) JOIN region r USING (workbook, sheet)
  JOIN types t USING (workbook, sheet, col_idx) LEFT JOIN cstats cs USING (workbook, sheet, col_idx)
),
per_sheet AS (
  SELECT workbook, name, sheet, min(sheet_idx) AS sheet_idx, min(null_rate) AS rate,
    bool_or(dominant_type = 'string') AS has_string
  FROM columns WHERE NOT starts_with(field, '_unnamed') AND null_rate <= 0.9
  GROUP BY ALL
),
candidates AS (
  SELECT workbook, name,
    CASE WHEN count(*) FILTER (WHERE rate < 0.1) >= 3 THEN 'high'
         WHEN count(*) FILTER (WHERE rate < 0.3) >= 2 THEN 'medium' END AS confidence,
    list(sheet ORDER BY sheet_idx) AS sheets
  FROM per_sheet GROUP BY ALL
  HAVING count(*) >= 2 AND bool_or(has_string)
     AND (count(*) FILTER (WHERE rate < 0.1) >= 3 OR count(*) FILTER (WHERE rate < 0.3) >= 2)
)
"""

FIND_JOIN_CANDIDATES_SQL = _WITH + _CANDIDATES + "SELECT * FROM candidates"

VALUE_OVERLAP_SQL = _WITH + _CANDIDATES + f""",
vals AS (
  SELECT DISTINCT c.workbook, c.name, c.sheet, {_trim('s.text')} AS value
  FROM columns c JOIN candidates k USING (workbook, name)
  JOIN sliced s ON s.workbook = c.workbook AND s.sheet = c.sheet AND s.col_idx = c.col_idx
  WHERE s.text IS NOT NULL AND s.kind <> 'number' AND length({_trim('s.text')}) > 0
),
sheet_pos AS (
  SELECT workbook, name, unnest(sheets) AS sheet, generate_subscripts(sheets, 1) AS pos FROM candidates
),
pairs AS (
  SELECT a.workbook, a.name, a.sheet AS sheet_a, b.sheet AS sheet_b FROM sheet_pos a JOIN sheet_pos b
    ON a.workbook = b.workbook AND a.name = b.name AND a.pos < b.pos
)
SELECT p.workbook, p.name, p.sheet_a, p.sheet_b,
  CASE WHEN (SELECT count(*) FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name AND v.sheet = p.sheet_a) = 0
         OR (SELECT count(*) FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name AND v.sheet = p.sheet_b) = 0
       THEN 0.0
       ELSE round(
         (SELECT count(*) FROM (SELECT value FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name
                                  AND v.sheet = p.sheet_a
                                INTERSECT
                                SELECT value FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name
                                  AND v.sheet = p.sheet_b))
         / (SELECT count(*) FROM (SELECT value FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name
                                    AND v.sheet = p.sheet_a
                                  UNION
                                  SELECT value FROM vals v WHERE v.workbook = p.workbook AND v.name = p.name
                                    AND v.sheet = p.sheet_b)), 2) END AS jaccard
FROM pairs p
"""

BUILD_RELATIONSHIPS_SQL = _WITH + _CANDIDATES + """
SELECT workbook, sheets[1] AS source_table, unnest(sheets[2:]) AS target_table, [name] AS join_keys
FROM candidates
"""

# Previews of the first 15 and last 3 rows over the first 42 columns. Numbers are written as Spark
# writes a double as text, which agrees with DuckDB's text for the magnitudes found in sheets.
PREVIEW_SHEETS_SQL = "WITH " + _GRID + f""",
shown AS (
  SELECT c.workbook, c.sheet, c.row_idx, c.col_idx, s.n_rows, s.n_cols,
    {_trim("coalesce(c.text, CAST(c.num AS VARCHAR))")} AS v
  FROM cells c JOIN shapes s USING (workbook, sheet) WHERE c.col_idx < 42
),
base AS (SELECT *, CASE WHEN v IN ('nan', 'None') THEN '' ELSE coalesce(v, '') END AS sv FROM shown),
parts AS (
  SELECT *, 'head' AS part FROM base WHERE row_idx < 15
  UNION ALL SELECT *, 'tail' AS part FROM base WHERE row_idx >= n_rows - 3
),
prow AS (
  SELECT workbook, sheet, part, row_idx, n_rows, n_cols,
    coalesce(list({{'c': col_idx, 'v': sv}} ORDER BY col_idx) FILTER (WHERE sv <> ''), []) AS cs
  FROM parts GROUP BY ALL
)
SELECT workbook, sheet, part, row_idx, CAST(len(cs) AS INTEGER) AS filled,
  CASE WHEN len(cs) = 0 THEN '(empty)'
       WHEN len(cs) <= 15 THEN array_to_string(list_transform(range(0, list_max(list_transform(cs, lambda x: x.c)) + 1),
              lambda i: coalesce(list_filter(cs, lambda x: x.c = i)[1].v, '')), ' | ')
       ELSE array_to_string(list_transform(cs[1:30], lambda x: CAST(x.c AS VARCHAR) || ':' || x.v), '  ')
            || CASE WHEN len(cs) > 30 THEN '  …+' || CAST(len(cs) - 30 AS VARCHAR) || ' more' ELSE '' END
  END AS preview,
  CAST(n_rows AS BIGINT) AS total_rows, CAST(n_cols AS INTEGER) AS total_cols
FROM prow
"""
