"""Findings: parsing provider replies, routing by rules and confidence, choosing a winning provider,
propagating sentinel verdicts, rule-based labelling and gathering the findings to label.

A finding is a typed hypothesis about a sheet field with a confidence. Routing sends it to one of
three queues: 'resolved' (accepted), 'confirm' (a person confirms) or 'escalate' (a person answers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcat.functions.text import utrim

RESOLVE_AT = 0.85
CONFIRM_AT = 0.5

QUEUES = ("resolved", "confirm_queue", "escalate_queue")

FINDING_ITEM = T.StructType([
    T.StructField("finding_type", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("hypothesis", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("evidence", T.ArrayType(T.StringType())),
])

REPLY_SCHEMA = T.StructType([T.StructField(q, T.ArrayType(FINDING_ITEM)) for q in QUEUES])

# Finding types and the hypotheses a labeller may give each of them.
FINDING_HYPOTHESES = {
    "mixed_sentinel": ("no_sales_status", "filter_artifact", "data_error", "unknown"),
    "join_candidate": ("confirmed_join", "probable_join", "false_positive"),
    "layout_interpretation": ("quarter", "half_year", "month", "unknown"),
    "anomaly_row_intent": ("grand_total", "section_header", "metadata", "data_row"),
    "empty_column_intent": ("spacer", "placeholder", "artifact"),
    "sheet_role": ("primary_data", "detail_data", "aggregated", "source_data", "plan_data",
                   "presentation", "unknown"),
}

FENCED_BLOCK = r"```(?:json)?([\s\S]*?)```"
BRACED_SPAN = r"(?s)(\{.*\})"


def reply_json_text(content: Column) -> Column:
    """The JSON part of a reply: the first fenced block whose trimmed body starts with '{', else the
    text from the first '{' to the last '}'."""
    blocks = F.regexp_extract_all(content, F.lit(FENCED_BLOCK), 1)
    fenced = F.try_element_at(F.filter(blocks, lambda b: utrim(b).startswith("{")), F.lit(1))
    braced = F.regexp_extract(content, BRACED_SPAN, 1)
    return F.coalesce(utrim(fenced), F.when(braced != "", braced))


def _is_object(text: Column) -> Column:
    v = F.try_parse_json(text)
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_model_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(findings, quarantine). Findings: one row per item of resolved, confirm_queue and
    escalate_queue in that order, numbered by seq; the reply's own queue is dropped. Quarantine: each
    failed, empty or unparseable reply with a reason."""
    r = responses.distinct()
    txt = reply_json_text(F.col("content"))
    staged = r.withColumn("__json", txt).withColumn(
        "reason",
        F.when(F.col("status") != "ok", F.concat(F.lit("status_"), F.col("status")))
        .when(F.col("content").isNull() | (F.length(utrim("content")) == 0), F.lit("empty_content"))
        .when(F.col("__json").isNull(), F.lit("no_json_object"))
        .when(~_is_object(F.col("__json")), F.lit("unparseable")))
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "response_id", "workbook", "provider", "model", "status", "reason")
    parsed = staged.where(F.col("reason").isNull()).withColumn("__r", F.from_json("__json", REPLY_SCHEMA))
    empty = F.array().cast(T.ArrayType(FINDING_ITEM))
    items = F.concat(*[F.coalesce(F.col(f"__r.{q}"), empty) for q in QUEUES])
    findings = (parsed.select("response_id", "workbook", "provider", "model",
                              F.posexplode(items).alias("seq", "it"))
                .where(F.col("it").isNotNull())
                .select("response_id", F.col("seq").cast("int"), "workbook", "provider", "model",
                        "it.finding_type", "it.sheet", "it.field", "it.hypothesis", "it.confidence",
                        "it.evidence"))
    return findings, quarantine


def question_text(queue: Column) -> Column:
    """The question a reviewer sees for a queued finding."""
    subject = F.concat_ws(" / ", F.col("sheet"), F.coalesce(F.col("field"), F.lit("(whole sheet)")))
    return (F.when(queue == "confirm",
                   F.format_string("Is %s for %s right (%s)?", F.col("hypothesis"), subject, F.col("finding_type")))
            .when(queue == "escalate",
                  F.format_string("What does %s mean (%s)?", subject, F.col("finding_type"))))


RULE_FIELDS = ("sheet", "field", "hypothesis")


def _matching_rule(findings: DataFrame, overrides: DataFrame) -> DataFrame:
    """``findings`` with ``rule``: the override rule with the lowest id that matches, or null.

    Rules are grouped by the fields that they fill in, and each of these eight groups is one equi-join. Of rules that ask for the
    same values only the first is joined, so findings are not multiplied."""
    rule = F.struct("rule_id", "set_hypothesis", F.col("set_confidence").cast("double").alias("set_confidence"))
    found = []
    for n in range(2 ** len(RULE_FIELDS)):
        filled = [c for i, c in enumerate(RULE_FIELDS) if n >> i & 1]
        group = overrides
        for c in RULE_FIELDS:
            group = group.where(F.col(c).isNotNull() if c in filled else F.col(c).isNull())
        found.append(f"__rule{n}")
        keys = ["finding_type", *filled]
        findings = findings.join(group.groupBy(*keys).agg(F.min_by(rule, "rule_id").alias(found[-1])), keys, "left")
    return findings.withColumn("rule", F.array_min(F.array_compact(F.array(*found)))).drop(*found)


def route_findings(findings: DataFrame, overrides: DataFrame, hi: float = RESOLVE_AT,
                   lo: float = CONFIRM_AT) -> DataFrame:
    """Queue per finding, first match wins: the lowest matching override rule resolves it with the
    rule's hypothesis and confidence; hypothesis 'unknown' escalates; confidence (null as 0) >= hi
    resolves; >= lo goes to confirm; the rest escalate.

    A rule matches findings of its type whose sheet, field and hypothesis equal those that it names."""
    f = (_matching_rule(findings.distinct(), overrides).withColumn("__m", F.col("rule").isNotNull())
         .withColumn("__set_h", F.col("rule.set_hypothesis")).withColumn("__set_c", F.col("rule.set_confidence")))
    c = F.coalesce(F.col("confidence"), F.lit(0.0))
    queue = (F.when(F.col("__m"), "resolved").when(F.col("hypothesis") == "unknown", "escalate")
             .when(c >= hi, "resolved").when(c >= lo, "confirm").otherwise("escalate"))
    out = (f.withColumn("queue", queue)
           .withColumn("hypothesis", F.when(F.col("__m"), F.col("__set_h")).otherwise(F.col("hypothesis")))
           .withColumn("confidence", F.when(F.col("__m"), F.col("__set_c")).otherwise(F.col("confidence"))))
    keep = [x for x in ("response_id", "seq", "workbook", "run_id", "provider", "model", "finding_type", "sheet",
                        "field", "hypothesis", "confidence", "evidence", "created_at") if x in out.columns]
    return out.select(*keep, "queue", question_text(F.col("queue")).alias("question"))


def pick_winner(routed: DataFrame) -> DataFrame:
    """Per (workbook, run_id), the provider whose resolved findings carry the highest total
    confidence; ties go to the provider name first in code-point order. Sums are exact decimals."""
    conf = F.when(F.col("queue") == "resolved", F.col("confidence").cast("decimal(12,6)"))
    per = (routed.groupBy("workbook", "run_id", "provider")
           .agg(F.coalesce(F.sum(conf), F.lit(0).cast("decimal(22,6)")).alias("score")))
    return (per.groupBy("workbook", "run_id")
            .agg(F.min_by(F.struct("provider", "score"), F.struct((-F.col("score")).alias("s"), F.col("provider")))
                 .alias("w"), F.count("*").cast("int").alias("n_providers"))
            .select("workbook", "run_id", F.col("w.provider").alias("winner"),
                    F.col("w.score").cast("double").alias("score"), "n_providers"))


def latest_winners(winners: DataFrame) -> DataFrame:
    """The winner of every workbook's latest run."""
    return (winners.groupBy("workbook").agg(F.max_by(F.struct(*[c for c in winners.columns if c != "workbook"]), "run_id").alias("w"))
            .select("workbook", "w.*"))


def winning_findings(routed: DataFrame, winners: DataFrame) -> DataFrame:
    """Only the findings of each workbook run's winning provider."""
    w = winners.select("workbook", "run_id", F.col("winner").alias("provider"))
    return routed.join(w, ["workbook", "run_id", "provider"], "left_semi")


def propagate_sentinel_findings(profiles: DataFrame, findings: DataFrame) -> DataFrame:
    """Copies of a resolved sentinel verdict for mixed columns with sentinels that no sentinel finding
    covers (in any queue). The verdict comes from the first resolved, non-artifact sentinel finding on
    the same sheet, else in the workbook; columns with neither are skipped. Copies are marked
    auto_expanded and given queue by the same confidence rules.

    ``profiles`` holds workbook, sheet, field, mixed and sentinels; ``findings`` is routed."""
    sent = findings.where(F.col("finding_type") == "mixed_sentinel")
    covered = sent.select("workbook", "sheet", "field").distinct()
    targets = (profiles.where(F.col("mixed") & (F.size("sentinels") > 0))
               .select("workbook", "sheet", "field", "sentinels")
               .join(covered, ["workbook", "sheet", "field"], "left_anti"))
    good = sent.where((F.col("queue") == "resolved") & (F.col("hypothesis") != "filter_artifact"))
    order = F.struct("response_id", "seq")
    verdict = F.struct("hypothesis", "confidence", "provider", "model", "run_id")
    by_sheet = good.groupBy("workbook", "sheet").agg(F.min_by(verdict, order).alias("__vs"))
    by_book = good.groupBy("workbook").agg(F.min_by(verdict, order).alias("__vw"))
    j = (targets.join(by_sheet, ["workbook", "sheet"], "left").join(by_book, ["workbook"], "left")
         .withColumn("__v", F.coalesce("__vs", "__vw")).where(F.col("__v").isNotNull()))
    c = F.coalesce(F.col("__v.confidence"), F.lit(0.0))
    queue = (F.when(F.col("__v.hypothesis") == "unknown", "escalate").when(c >= RESOLVE_AT, "resolved")
             .when(c >= CONFIRM_AT, "confirm").otherwise("escalate"))
    return j.select("workbook", F.col("__v.run_id").alias("run_id"), F.col("__v.provider").alias("provider"),
                    F.col("__v.model").alias("model"), F.lit("mixed_sentinel").alias("finding_type"),
                    "sheet", "field", F.col("__v.hypothesis").alias("hypothesis"),
                    F.col("__v.confidence").alias("confidence"), F.col("sentinels").alias("evidence"),
                    queue.alias("queue"), F.lit(True).alias("auto_expanded"))


# Marker texts that mean "no sales" in a numeric column.
NO_SALES_MARKERS = ("нет продаж", "нет продажів", "no sales", "-", "н/д", "нет данных", "n/a")


def classify_findings(sentinel_cols: DataFrame, header_values: DataFrame,
                      no_sales: Sequence[str] = NO_SALES_MARKERS) -> DataFrame:
    """Rule-based hypothesis for each mixed column with sentinels, when no model is available:
    a no-sales marker is 'no_sales_status', also where another column lists it; a sentinel equal to a header name or a value
    of the same sheet (a label that leaked into numbers) is 'filter_artifact'; the rest 'unknown'.

    ``sentinel_cols``: workbook, sheet, field, sentinels. ``header_values``: workbook, sheet, value
    (header names and values of other columns, lower-cased)."""
    ex = sentinel_cols.select("workbook", "sheet", "field", F.explode("sentinels").alias("s"))
    ex = ex.withColumn("__s", F.lower(utrim("s")))
    leaked = (ex.join(header_values.select("workbook", "sheet", F.col("value").alias("__s")),
                      ["workbook", "sheet", "__s"], "left_semi")
              .select("workbook", "sheet", "field").distinct().withColumn("__leak", F.lit(True)))
    markers = F.array(*[F.lit(m) for m in no_sales])
    per = (ex.groupBy("workbook", "sheet", "field")
           .agg(F.bool_or(F.array_contains(markers, F.col("__s"))).alias("__nosale"),
                F.collect_set("s").alias("evidence")))
    hyp = (F.when(F.col("__nosale"), "no_sales_status").when(F.col("__leak"), "filter_artifact")
           .otherwise("unknown"))
    conf = F.when(F.col("__leak"), 0.9).when(F.col("__nosale"), 0.9).otherwise(0.3)
    return (per.join(leaked, ["workbook", "sheet", "field"], "left")
            .select("workbook", F.lit("mixed_sentinel").alias("finding_type"), "sheet", "field",
                    hyp.alias("hypothesis"), conf.alias("confidence"),
                    F.array_sort("evidence").alias("evidence")))


def collect_findings(sentinel_cols: DataFrame, empty_cols: DataFrame, candidates: DataFrame,
                     layouts: DataFrame, anomalies: DataFrame, sheet_fields: DataFrame,
                     max_sentinel_cols: int = 10, max_empty_cols: int = 5, max_fields: int = 20) -> DataFrame:
    """One list of the six finding types per workbook, with caps, ready to be labelled.

    - mixed_sentinel: the first ``max_sentinel_cols`` sentinel columns (all sentinels, 5 categories, the sample values);
    - empty_column_intent: the first ``max_empty_cols`` empty columns;
    - join_candidate: every candidate key; layout_interpretation: every horizontal sheet;
    - anomaly_row_intent: every total or median row;
    - sheet_role: every sheet with its first ``max_fields`` column names.
    Caps are row-number limits per workbook (planned as partial group limits)."""
    def first_n(df: DataFrame, n: int, order: list[str]) -> DataFrame:
        w = Window.partitionBy("workbook").orderBy(*order)
        return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")

    none = F.array().cast("array<string>")
    s = first_n(sentinel_cols, max_sentinel_cols, ["sheet_idx", "col_idx"]).select(
        "workbook", F.lit("mixed_sentinel").alias("finding_type"), "sheet", "field",
        F.array_distinct(F.concat("sentinels", F.slice(F.coalesce("categorical_values", none), 1, 5), F.coalesce("sample_values", none)))
        .alias("evidence"))
    e = first_n(empty_cols, max_empty_cols, ["sheet_idx", "col_idx"]).select(
        "workbook", F.lit("empty_column_intent").alias("finding_type"), "sheet", "field",
        F.array().cast("array<string>").alias("evidence"))
    j = candidates.select("workbook", F.lit("join_candidate").alias("finding_type"),
                          F.try_element_at("sheets", F.lit(1)).alias("sheet"), F.col("name").alias("field"),
                          F.concat(F.array(F.col("confidence")), F.col("sheets")).alias("evidence"))
    lay = layouts.where(F.col("layout") == "horizontal_periods").select(
        "workbook", F.lit("layout_interpretation").alias("finding_type"), "sheet",
        F.lit(None).cast("string").alias("field"),
        F.coalesce("period_labels", F.array().cast("array<string>")).alias("evidence"))
    an = anomalies.select("workbook", F.lit("anomaly_row_intent").alias("finding_type"), "sheet",
                          F.lit(None).cast("string").alias("field"),
                          F.array(F.col("data_row").cast("string"), F.col("first_cell")).alias("evidence"))
    w = Window.partitionBy("workbook", "sheet").orderBy("col_idx")
    roles = (sheet_fields.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= max_fields)
             .groupBy("workbook", "sheet")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("col_idx", "field"))), lambda x: x["field"])
                  .alias("evidence"))
             .select("workbook", F.lit("sheet_role").alias("finding_type"), "sheet",
                     F.lit(None).cast("string").alias("field"), "evidence"))
    return s.unionByName(e).unionByName(j).unionByName(lay).unionByName(an).unionByName(roles)
