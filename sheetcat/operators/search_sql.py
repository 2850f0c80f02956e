"""Reference SQL for the catalog search operators, for DuckDB over the stored tables registered as
views. The top-k reference scores every question against every document by brute force, which is
what the blocked Spark search must reproduce exactly."""

_INDEX = r"""
WITH d AS (SELECT DISTINCT * FROM doc_vectors),
latest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY embedded_at DESC) = 1),
normed AS (
  SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM latest
),
idx AS (
  SELECT doc_id, workbook, sheet, doc_type, field, text,
    list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / greatest(norm, 1e-9) AS FLOAT)) AS embedding, norm
  FROM normed
)
"""

_TOP_K = _INDEX + r""",
q AS (
  SELECT question_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE) / greatest(
    sqrt(list_sum(list_transform(embedding, lambda y: CAST(y AS DOUBLE) * CAST(y AS DOUBLE)))), 1e-9)) AS v
  FROM user_questions WHERE embedding IS NOT NULL
),
scored AS (
  SELECT q.question_id, i.doc_id,
    list_sum(list_transform(list_zip(q.v, i.embedding), lambda p: p[1] * CAST(p[2] AS DOUBLE))) AS score
  FROM q, idx i WHERE i.embedding IS NOT NULL
),
topk AS (
  SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
         doc_id, score
  FROM scored WHERE score >= 0.55
  QUALIFY rank <= 10
)
"""

SEARCH_INDEX_BUILD_SQL = _INDEX + "SELECT * FROM idx"

VECTOR_TOP_K_SQL = _TOP_K + "SELECT * FROM topk"

RETRIEVE_SUBSCHEMA_SQL = _TOP_K + r""",
h AS (SELECT t.question_id, t.rank, i.workbook, i.sheet, i.doc_type, i.field FROM topk t JOIN idx i USING (doc_id)),
tables AS (
  SELECT question_id, workbook, sheet,
    CAST(row_number() OVER (PARTITION BY question_id ORDER BY min(rank), workbook, sheet) AS INTEGER) AS table_order
  FROM h GROUP BY question_id, workbook, sheet
),
fields AS (
  SELECT question_id, workbook, sheet, list(field ORDER BY r, field) AS fields FROM (
    SELECT question_id, workbook, sheet, field, min(rank) AS r FROM h
    WHERE doc_type = 'field' AND field IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT t.question_id, t.workbook, t.sheet, t.table_order, coalesce(f.fields, []) AS fields
FROM tables t LEFT JOIN fields f USING (question_id, workbook, sheet)
"""
