"""The searchable catalog: one row per kept sheet field with its type, categories, sentinel markers
and final finding; report roles, a readable data dictionary, search documents and run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcat.operators.structure import HINT_TRUST, latest_nav_hints

# Name fragments of metric columns (sales, revenue, margin, share, growth); an auto-expanded
# artifact verdict on such a column is not trusted enough to drop it.
METRIC_KEYWORDS = ("продажи", "доход", "маржа", "доля", "рост")

# Report role keywords, matched as substrings of the lower-cased field name.
SALES_KEYWORDS = ("продажи", "доход", "маржа", "доля")
DYNAMICS_KEYWORDS = ("рост", "темп", "изменение", "delta")
BCG_KEYWORDS = ("bcg", "группа", "звезда", "лошадка", "дойная", "собака")
ABC_KEYWORDS = ("abc анализ", "abc_")
ID_TYPES = ("string",)


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return out


def profile_table(names: DataFrame, shapes: DataFrame, stats: DataFrame, types: DataFrame,
                  sentinels: DataFrame, domains: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """All column profiles of all sheets joined on (workbook, sheet, col_idx)."""
    k = ["workbook", "sheet", "col_idx"]
    p = (names.select(*k, "field", "base_name", "period")
         .join(shapes.select("workbook", "sheet", "sheet_idx"), ["workbook", "sheet"])
         .join(stats.select(*k, "null_rate", "unique_count"), k)
         .join(types.select(*k, "dominant_type", "non_null", "mixed"), k)
         .join(sentinels.select(*k, "sentinels"), k)
         .join(domains.select(*k, "n_values", "is_categorical", "categorical_values"), k))
    if samples is not None:
        p = p.join(samples.select(*k, F.col("samples").alias("sample_values")), k)
    return p


def final_findings_by_field(findings: DataFrame) -> DataFrame:
    """The last resolved finding per (workbook, sheet, field), by reply and position."""
    f = findings.where((F.col("queue") == "resolved") & F.col("field").isNotNull())
    if "auto_expanded" not in f.columns:
        f = f.withColumn("auto_expanded", F.lit(False))
    order = F.struct(F.coalesce("response_id", F.lit(-1).cast("long")).alias("r"), F.coalesce("seq", F.lit(-1)).alias("s"))
    v = F.struct("finding_type", "hypothesis", "confidence", "evidence", "provider", "auto_expanded")
    return (f.groupBy("workbook", "sheet", "field").agg(F.max_by(v, order).alias("fin"))
            .select("workbook", "sheet", "field", "fin.*"))


def assemble_catalog(profiles: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Catalog rows per sheet field. A field whose final finding is 'filter_artifact' is dropped,
    unless that verdict was auto-expanded and the name looks like a metric. Sentinel values come
    from the profile; the finding's evidence is kept apart."""
    p = profiles.withColumn("data_type", F.col("dominant_type"))
    if findings is not None:
        fin = final_findings_by_field(findings)
        p = p.join(fin, ["workbook", "sheet", "field"], "left")
    else:
        for c, t in (("finding_type", "string"), ("hypothesis", "string"), ("confidence", "double"),
                     ("evidence", "array<string>"), ("provider", "string"), ("auto_expanded", "boolean")):
            p = p.withColumn(c, F.lit(None).cast(t))
    metric_like = _contains_any(F.lower("field"), METRIC_KEYWORDS)
    artifact = F.coalesce(F.col("hypothesis") == "filter_artifact", F.lit(False))
    keep = ~artifact | (F.coalesce("auto_expanded", F.lit(False)) & metric_like)
    n_tables = p.groupBy("workbook").agg(F.count_distinct("sheet").alias("n_tables"))
    return (p.where(keep).join(n_tables, "workbook")
            .select("workbook", "sheet", "sheet_idx", "col_idx", "field", "data_type", "null_rate", "unique_count",
                    "categorical_values", F.col("sentinels").alias("sentinel_values"), "finding_type",
                    "hypothesis", "confidence", "evidence", "provider", "n_tables"))


def classify_column_roles(catalog: DataFrame) -> DataFrame:
    """Report role per field, first match: a string field without sentinels is 'ids'; then by name
    'dynamics', 'bcg', 'abc'; then sentinels or a sales word make 'metrics'; else 'extra'."""
    name = F.lower("field")
    has_sent = F.size(F.coalesce("sentinel_values", F.array())) > 0
    role = (F.when(F.col("data_type").isin(*ID_TYPES) & ~has_sent, "ids")
            .when(_contains_any(name, DYNAMICS_KEYWORDS), "dynamics")
            .when(_contains_any(name, BCG_KEYWORDS), "bcg")
            .when(_contains_any(name, ABC_KEYWORDS), "abc")
            .when(has_sent | _contains_any(name, SALES_KEYWORDS), "metrics")
            .otherwise("extra"))
    return catalog.select("workbook", "sheet", "col_idx", "field", "data_type", role.alias("role"))


def data_dictionary(catalog: DataFrame, max_values: int = 4) -> DataFrame:
    """Readable field list per table: type and a value summary (a number-or-marker note, else the
    first categories with a remainder count, else a dash), plus the table's column count."""
    cats = F.coalesce("categorical_values", F.array().cast("array<string>"))
    sent = F.coalesce("sentinel_values", F.array().cast("array<string>"))
    more = F.when(F.size(cats) > max_values, F.format_string(" (+%d)", F.size(cats) - max_values)).otherwise(F.lit(""))
    summary = (F.when(F.size(sent) > 0, F.concat(F.lit("number or marker: "), F.array_join(sent, ", ")))
               .when(F.size(cats) > 0, F.concat(F.array_join(F.slice(cats, 1, max_values), ", "), more))
               .otherwise(F.lit("—")))
    per_table = catalog.groupBy("workbook", "sheet").agg(F.count("*").alias("table_columns"))
    return (catalog.join(per_table, ["workbook", "sheet"])
            .select("workbook", "sheet", "col_idx", "field", "data_type", summary.alias("values"), "table_columns"))


def catalog_documents(catalog: DataFrame, relationships: DataFrame) -> DataFrame:
    """One search text per table ('table_{workbook}::{sheet}') and per field
    ('field_{workbook}::{sheet}_{field}') with type, markers or else categories, and related tables
    (edges in both directions whose key is the field's normalized name). Blank names are skipped."""
    from sheetcat.operators.relations import normalized_name

    c = catalog.where(F.col("field").isNotNull() & (F.trim("field") != ""))
    edges = relationships.select("workbook", F.col("source_table").alias("sheet"),
                                 F.col("target_table").alias("other"), F.explode("join_keys").alias("key")) \
        .unionByName(relationships.select("workbook", F.col("target_table").alias("sheet"),
                                          F.col("source_table").alias("other"), F.explode("join_keys").alias("key")))
    related = (c.select("workbook", "sheet", "field", normalized_name(F.col("field")).alias("key"))
               .join(edges, ["workbook", "sheet", "key"])
               .groupBy("workbook", "sheet", "field")
               .agg(F.array_join(F.array_sort(F.collect_set(F.concat(F.col("other"), F.lit(" via "), F.col("key")))),
                                 "; ").alias("related")))
    sent = F.coalesce("sentinel_values", F.array().cast("array<string>"))
    cats = F.coalesce("categorical_values", F.array().cast("array<string>"))
    values = (F.when(F.size(sent) > 0, F.concat(F.lit("; markers: "), F.array_join(sent, ", ")))
              .when(F.size(cats) > 0, F.concat(F.lit("; values: "), F.array_join(cats, ", ")))
              .otherwise(F.lit("")))
    fields = (c.join(related, ["workbook", "sheet", "field"], "left")
              .select("workbook", "sheet", F.lit("field").alias("doc_type"), "field",
                      F.concat(F.lit("field_"), F.col("workbook"), F.lit("::"), F.col("sheet"), F.lit("_"), F.col("field"))
                      .alias("doc_id"),
                      F.concat(F.lit("Field "), F.col("field"), F.lit(" in table "), F.col("sheet"), F.lit("; type "),
                               F.coalesce("data_type", F.lit("unknown")), values,
                               F.when(F.col("related").isNotNull(), F.concat(F.lit("; related: "), F.col("related")))
                               .otherwise(F.lit(""))).alias("text")))
    tables = (c.groupBy("workbook", "sheet")
              .agg(F.count("*").alias("n"),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col_idx", "field"))),
                                            lambda x: x["field"]), ", ").alias("names"))
              .select("workbook", "sheet", F.lit("table").alias("doc_type"), F.lit(None).cast("string").alias("field"),
                      F.concat(F.lit("table_"), F.col("workbook"), F.lit("::"), F.col("sheet")).alias("doc_id"),
                      F.format_string("Table %s (%s): %d fields: %s", F.col("sheet"), F.col("workbook"), F.col("n"),
                                      F.col("names")).alias("text")))
    return tables.unionByName(fields).select("doc_id", "workbook", "sheet", "doc_type", "field", "text")


def run_summary(navigation: DataFrame, profiles: DataFrame, hints: DataFrame, routed: DataFrame,
                winners: DataFrame) -> DataFrame:
    """Per workbook: sheets, columns, horizontal sheets, hints below the trust level, the given
    findings per queue, and the winning provider of the latest run."""
    nav = (navigation.groupBy("workbook")
           .agg(F.count("*").alias("sheets"),
                F.count_if(F.col("layout") == "horizontal_periods").alias("horizontal_sheets")))
    cols = profiles.groupBy("workbook").agg(F.count("*").alias("columns"))
    weak = (latest_nav_hints(hints).groupBy("workbook")
            .agg(F.count_if(F.coalesce(F.col("confidence") < HINT_TRUST, F.lit(True))).alias("weak_hints")))
    queues = (routed.groupBy("workbook")
              .agg(F.count_if(F.col("queue") == "resolved").alias("resolved"),
                   F.count_if(F.col("queue") == "confirm").alias("confirm"),
                   F.count_if(F.col("queue") == "escalate").alias("escalate")))
    win = (winners.groupBy("workbook")
           .agg(F.max_by("winner", "run_id").alias("winner"), F.max("run_id").alias("latest_run")))
    out = nav.join(cols, "workbook", "left")
    for t in (weak, queues, win):
        out = out.join(t, "workbook", "full")
    counts = ["sheets", "horizontal_sheets", "columns", "weak_hints", "resolved", "confirm", "escalate"]
    return out.select("workbook", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                      "latest_run", "winner")
