"""Reference SQL for routing, provider choice, review and hint validation, for DuckDB over the stored
tables registered as views.

Each constant states in plain SQL what the matching operator returns, so tests can compare the Spark
plan with an independent engine.
"""

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Routing with override rules (lowest matching rule first), then 'unknown', then confidence.
_ROUTED = r"""
WITH f AS (SELECT DISTINCT * FROM finding_log),
hit AS (
  SELECT f.response_id, f.seq, o.set_hypothesis, o.set_confidence FROM f JOIN finding_overrides o
    ON o.finding_type = f.finding_type
   AND (o.sheet IS NULL OR o.sheet = f.sheet)
   AND (o.field IS NULL OR o.field = f.field)
   AND (o.hypothesis IS NULL OR o.hypothesis = f.hypothesis)
  QUALIFY row_number() OVER (PARTITION BY f.response_id, f.seq ORDER BY o.rule_id) = 1
),
r0 AS (
  SELECT f.*, h.set_hypothesis, h.set_confidence, h.response_id IS NOT NULL AS matched,
    CASE WHEN h.response_id IS NOT NULL THEN 'resolved'
         WHEN f.hypothesis = 'unknown' THEN 'escalate'
         WHEN coalesce(f.confidence, 0) >= 0.85 THEN 'resolved'
         WHEN coalesce(f.confidence, 0) >= 0.5 THEN 'confirm'
         ELSE 'escalate' END AS queue
  FROM f LEFT JOIN hit h USING (response_id, seq)
),
routed AS (
  SELECT response_id, seq, workbook, run_id, provider, model, finding_type, sheet, field,
    CASE WHEN matched THEN set_hypothesis ELSE hypothesis END AS hypothesis,
    CASE WHEN matched THEN set_confidence ELSE confidence END AS confidence,
    evidence, created_at, queue
  FROM r0
),
queued AS (
  SELECT *, finding_type || '::' || hypothesis || '::' || queue || '::' || sheet AS group_key,
         sheet || '::' || coalesce(field, '') AS item_id
  FROM routed WHERE queue IN ('confirm', 'escalate')
),
groups AS (
  SELECT workbook, group_key, finding_type, hypothesis, queue, sheet, count(*) AS size,
    list(item_id ORDER BY response_id, seq) AS item_ids,
    arg_min(confidence, (response_id, seq)) AS first_confidence,
    arg_min(evidence, (response_id, seq)) AS first_evidence
  FROM queued GROUP BY ALL
)
"""

_LATEST = r""",
answers AS (
  SELECT workbook, group_key, item_id,
    lower(regexp_replace(decision, '^{ws}+|{ws}+$', '', 'g')) AS decision, free_text, answered_at
  FROM review_answers
),
latest AS (
  SELECT * FROM answers
  QUALIFY row_number() OVER (PARTITION BY workbook, group_key, item_id ORDER BY answered_at DESC, decision DESC) = 1
)
""".replace("{ws}", _WS)

ROUTE_FINDINGS_SQL = _ROUTED + """
SELECT response_id, seq, workbook, run_id, provider, finding_type, sheet, field, hypothesis, confidence, queue,
  CASE WHEN queue = 'confirm'
       THEN printf('Is %s for %s right (%s)?', hypothesis, concat_ws(' / ', sheet, coalesce(field, '(whole sheet)')),
                   finding_type)
       WHEN queue = 'escalate'
       THEN printf('What does %s mean (%s)?', concat_ws(' / ', sheet, coalesce(field, '(whole sheet)')), finding_type)
  END AS question
FROM routed
"""

PICK_WINNER_SQL = _ROUTED + """,
per AS (
  SELECT workbook, run_id, provider,
    coalesce(sum(CAST(confidence AS DECIMAL(12, 6))) FILTER (WHERE queue = 'resolved'), 0) AS score
  FROM routed GROUP BY ALL
)
SELECT workbook, run_id, arg_min(provider, (-score, provider)) AS winner,
  CAST(max(score) AS DOUBLE) AS score, CAST(count(*) AS INTEGER) AS n_providers
FROM per GROUP BY ALL
"""

GROUP_REVIEW_QUEUE_SQL = _ROUTED + "SELECT * FROM groups"

PENDING_REVIEWS_SQL = _ROUTED + """
SELECT g.workbook, g.group_key, g.size FROM groups g
WHERE NOT EXISTS (SELECT 1 FROM review_answers a WHERE a.workbook = g.workbook AND a.group_key = g.group_key)
"""

APPLY_REVIEW_DECISIONS_SQL = _ROUTED + _LATEST + """,
keyed AS (
  SELECT *, finding_type || '::' || hypothesis || '::' || queue || '::' || sheet AS group_key,
         sheet || '::' || coalesce(field, '') AS item_id
  FROM routed
),
decided AS (
  SELECT k.*,
    CASE WHEN k.queue IN ('confirm', 'escalate') THEN coalesce(i.decision, g.decision) END AS decision,
    CASE WHEN k.queue IN ('confirm', 'escalate') THEN
      CASE WHEN i.decision IS NOT NULL THEN i.free_text ELSE g.free_text END END AS txt
  FROM keyed k
  LEFT JOIN latest i ON i.workbook = k.workbook AND i.group_key = k.group_key AND i.item_id = k.item_id
  LEFT JOIN latest g ON g.workbook = k.workbook AND g.group_key = k.group_key AND g.item_id IS NULL
)
SELECT response_id, seq, workbook, sheet, field, hypothesis,
  CASE decision WHEN 'confirmed' THEN 'resolved' WHEN 'deferred' THEN 'escalate' ELSE queue END AS queue,
  decision,
  CASE WHEN decision NOT IN ('confirmed', 'rejected', 'deferred') THEN txt END AS note
FROM decided WHERE decision IS NULL OR decision <> 'rejected'
"""

REVIEW_STATS_SQL = _ROUTED + _LATEST + """,
counted AS (
  SELECT l.workbook, l.item_id, l.decision, CASE WHEN l.item_id IS NULL THEN g.size ELSE 1 END AS w
  FROM latest l JOIN groups g USING (workbook, group_key)
),
per AS (
  SELECT workbook, count(*) FILTER (WHERE item_id IS NULL) AS groups_answered,
    coalesce(sum(w) FILTER (WHERE decision = 'confirmed'), 0) AS confirmed,
    coalesce(sum(w) FILTER (WHERE decision = 'rejected'), 0) AS rejected,
    coalesce(sum(w) FILTER (WHERE decision = 'deferred'), 0) AS deferred,
    coalesce(sum(w) FILTER (WHERE decision NOT IN ('confirmed', 'rejected', 'deferred')), 0) AS free_text
  FROM counted GROUP BY ALL
)
SELECT b.workbook, CAST(coalesce(groups_answered, 0) AS BIGINT) AS groups_answered,
  CAST(coalesce(confirmed, 0) AS BIGINT) AS confirmed, CAST(coalesce(rejected, 0) AS BIGINT) AS rejected,
  CAST(coalesce(deferred, 0) AS BIGINT) AS deferred, CAST(coalesce(free_text, 0) AS BIGINT) AS free_text
FROM (SELECT DISTINCT workbook FROM groups) b LEFT JOIN per USING (workbook)
"""

SNAPSHOT_STAGE_OUTPUTS_SQL = """
WITH f AS (SELECT DISTINCT workbook, run_id, provider, response_id, seq, finding_type, sheet, field, hypothesis,
                  confidence FROM finding_log)
SELECT * FROM f WHERE run_id = (SELECT max(run_id) FROM f g WHERE g.workbook = f.workbook)
"""

VALIDATE_NAV_HINTS_SQL = r"""
WITH h AS (SELECT DISTINCT workbook, sheet, run_id, header_row, data_start_row, layout, n_periods, blocks, confidence
           FROM nav_hints),
rules AS (
  SELECT workbook, sheet, run_id, 'header_row_negative' AS rule FROM h WHERE header_row IS NULL OR header_row < 0
  UNION ALL SELECT workbook, sheet, run_id, 'data_start_not_after_header' FROM h WHERE data_start_row <= header_row
  UNION ALL SELECT workbook, sheet, run_id, 'layout_enum' FROM h
            WHERE layout IS NULL OR layout NOT IN ('standard', 'horizontal_periods')
  UNION ALL SELECT workbook, sheet, run_id, 'confidence_range' FROM h
            WHERE confidence IS NULL OR confidence < 0 OR confidence > 1
  UNION ALL SELECT workbook, sheet, run_id, 'period_count' FROM h
            WHERE layout = 'horizontal_periods' AND n_periods IS DISTINCT FROM len(coalesce(blocks, []))
),
blk AS (
  SELECT workbook, sheet, run_id, unnest(blocks) AS b, generate_subscripts(blocks, 1) - 1 AS pos FROM h
)
SELECT workbook, sheet, run_id, rule, CAST(NULL AS INTEGER) AS block_pos FROM rules
UNION ALL
SELECT workbook, sheet, run_id, 'block_invalid', CAST(pos AS INTEGER) FROM blk
WHERE b IS NULL OR b.name IS NULL OR length(regexp_replace(b.name, '^{ws}+|{ws}+$', '', 'g')) = 0
   OR b.col_start < 0 OR b.col_start > b.col_end
""".replace("{ws}", _WS)

# Replies: the first fenced block whose trimmed body starts with '{', else first '{' to last '}'; a
# reply that is not a JSON object is quarantined; the three queues are flattened in order.
PARSE_MODEL_RESPONSES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM model_responses),
usable AS (
  SELECT *, coalesce(
      regexp_replace(list_filter(regexp_extract_all(content, '```(?:json)?([\s\S]*?)```', 1),
                                 lambda b: starts_with(regexp_replace(b, '^{ws}+|{ws}+$', '', 'g'), '{'))[1],
                     '^{ws}+|{ws}+$', '', 'g'),
      nullif(regexp_extract(content, '(?s)(\{.*\})', 1), '')) AS j
  FROM r
  WHERE status = 'ok' AND content IS NOT NULL AND length(regexp_replace(content, '^{ws}+|{ws}+$', '', 'g')) > 0
),
objects AS (SELECT * FROM usable WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'),
items AS (
  SELECT response_id, workbook, provider, model,
    list_concat(coalesce(json_extract(j, '$.resolved[*]'), []), coalesce(json_extract(j, '$.confirm_queue[*]'), []),
                coalesce(json_extract(j, '$.escalate_queue[*]'), [])) AS its
  FROM objects
),
flat AS (
  SELECT response_id, workbook, provider, model, unnest(its) AS it, generate_subscripts(its, 1) - 1 AS seq FROM items
)
SELECT response_id, CAST(seq AS INTEGER) AS seq, workbook, provider, model,
  json_extract_string(it, '$.finding_type') AS finding_type, json_extract_string(it, '$.sheet') AS sheet,
  json_extract_string(it, '$.field') AS field, json_extract_string(it, '$.hypothesis') AS hypothesis,
  TRY_CAST(json_extract(it, '$.confidence') AS DOUBLE) AS confidence,
  CAST(json_extract(it, '$.evidence') AS VARCHAR[]) AS evidence
FROM flat
""".replace("{ws}", _WS)
