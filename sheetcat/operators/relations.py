"""Relations between sheets: key candidates by shared column names, value overlap, catalog edges,
materialized typed tables and joins on catalogued keys.

Candidates are blocked on the normalized column name before any values are compared, so value
comparison only ever joins columns that share a name within one workbook.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.functions.text import numeric_candidate, squeeze_spaces, utrim
from sheetcat.functions.text import NUMERIC_PATTERN
from sheetcat.operators.structure import SHEET, shown_value

MAX_NULL_RATE = 0.9


def normalized_name(field: Column) -> Column:
    """Field name trimmed, lower-cased, white-space runs as one space."""
    return F.lower(squeeze_spaces(field))


def column_table(names: DataFrame, stats: DataFrame, types: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per column with field, normalized name, null rate, dominant type and sheet position."""
    cols = ["workbook", "sheet", "col_idx"]
    return (names.select(*cols, "field", "base_name")
            .join(stats.select(*cols, "null_rate"), cols)
            .join(types.select(*cols, "dominant_type"), cols)
            .join(shapes.select(*SHEET, "sheet_idx"), SHEET)
            .withColumn("name", normalized_name(F.col("field"))))


def find_join_candidates(columns: DataFrame) -> DataFrame:
    """Names shared by 2+ sheets of a workbook with at least one string-dominant column, graded
    'high' when 3+ sheets have a null rate under 0.1, 'medium' when 2+ are under 0.3. Unnamed and
    mostly-empty columns are skipped. ``sheets`` lists the passing sheets by sheet position."""
    c = columns.where(~F.col("field").startswith("_unnamed") & (F.col("null_rate") <= MAX_NULL_RATE))
    per_sheet = (c.groupBy("workbook", "name", "sheet")
                 .agg(F.min("null_rate").alias("rate"), F.min("sheet_idx").alias("sheet_idx"),
                      F.bool_or(F.col("dominant_type") == "string").alias("has_string")))
    per_name = (per_sheet.groupBy("workbook", "name")
                .agg(F.count("*").alias("n_sheets"), F.bool_or("has_string").alias("has_string"),
                     F.count_if(F.col("rate") < 0.1).alias("n_clean"),
                     F.count_if(F.col("rate") < 0.3).alias("n_fair"),
                     F.transform(F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet"))), lambda s: s["sheet"])
                     .alias("sheets")))
    grade = F.when(F.col("n_clean") >= 3, "high").when(F.col("n_fair") >= 2, "medium")
    return (per_name.where((F.col("n_sheets") >= 2) & F.col("has_string"))
            .withColumn("confidence", grade).where(F.col("confidence").isNotNull())
            .select("workbook", "name", "confidence", "sheets"))


def value_overlap(candidates: DataFrame, columns: DataFrame, sliced: DataFrame) -> DataFrame:
    """Jaccard overlap (2 places) of each candidate key's value sets for every pair of its sheets,
    sheet_a before sheet_b by position. A sheet's set is the distinct trimmed non-empty texts of its
    columns with that name; numbers are left out. 0 when either set is empty.

    Values are joined on (workbook, name, value), so only equal values meet."""
    keyed = (columns.join(candidates.select("workbook", "name"), ["workbook", "name"], "left_semi")
             .select("workbook", "sheet", "col_idx", "name"))
    vals = (sliced.where(F.col("text").isNotNull() & (F.col("kind") != "number"))
            .join(keyed, ["workbook", "sheet", "col_idx"])
            .select("workbook", "name", "sheet", utrim("text").alias("value"))
            .where(F.col("value") != "").distinct())
    sizes = vals.groupBy("workbook", "name", "sheet").agg(F.count("*").alias("n"))
    a = vals.select("workbook", "name", F.col("sheet").alias("sheet_a"), "value")
    b = vals.select("workbook", "name", F.col("sheet").alias("sheet_b"), "value")
    inter = (a.join(b, ["workbook", "name", "value"]).where(F.col("sheet_a") != F.col("sheet_b"))
             .groupBy("workbook", "name", "sheet_a", "sheet_b").agg(F.count("*").alias("common")))
    pairs = (candidates.select("workbook", "name", F.posexplode("sheets").alias("pa", "sheet_a"))
             .join(candidates.select("workbook", "name", F.posexplode("sheets").alias("pb", "sheet_b")),
                   ["workbook", "name"])
             .where(F.col("pa") < F.col("pb")))
    sa = sizes.select("workbook", "name", F.col("sheet").alias("sheet_a"), F.col("n").alias("na"))
    sb = sizes.select("workbook", "name", F.col("sheet").alias("sheet_b"), F.col("n").alias("nb"))
    j = (pairs.join(sa, ["workbook", "name", "sheet_a"], "left").join(sb, ["workbook", "name", "sheet_b"], "left")
         .join(inter, ["workbook", "name", "sheet_a", "sheet_b"], "left"))
    na, nb, common = (F.coalesce(F.col(c), F.lit(0)) for c in ("na", "nb", "common"))
    jac = F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(F.round(common / (na + nb - common), 2))
    return j.select("workbook", "name", "sheet_a", "sheet_b", jac.cast("double").alias("jaccard"))


def build_relationships(candidates: DataFrame) -> DataFrame:
    """A star per candidate: an edge from its first sheet to each other sheet, keyed by the name."""
    return (candidates.select("workbook", F.col("sheets")[0].alias("source_table"),
                              F.posexplode("sheets").alias("pos", "target_table"), F.array("name").alias("join_keys"))
            .where("pos > 0").drop("pos"))


def merge_relationships(curated: DataFrame, discovered: DataFrame) -> DataFrame:
    """Curated edges first, then discovered ones; the first edge per ordered (source, target) pair
    of a workbook is kept."""
    cols = ["workbook", "source_table", "target_table", "join_keys"]
    u = (curated.select(*cols, F.lit(0).alias("__prio"))
         .unionByName(discovered.select(*cols, F.lit(1).alias("__prio"))))
    return (u.groupBy("workbook", "source_table", "target_table")
            .agg(F.min_by("join_keys", F.struct(F.col("__prio"), F.col("join_keys").cast("string"))).alias("join_keys"),
                 F.min("__prio").alias("__p"))
            .select(*cols, F.when(F.col("__p") == 0, "curated").otherwise("discovered").alias("origin")))


def composite_edges(columns: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Curated composite-key edges: within a workbook, from the first sheet (by position) holding
    every name of a key set to each other such sheet."""
    out = None
    for keys in key_sets:
        holders = (columns.where(F.col("name").isin(*keys))
                   .groupBy("workbook", "sheet").agg(F.count_distinct("name").alias("n"), F.min("sheet_idx").alias("pos"))
                   .where(F.col("n") == len(keys)))
        w = Window.partitionBy("workbook").orderBy("pos", "sheet")
        ranked = holders.withColumn("__r", F.row_number().over(w))
        first = ranked.where(F.col("__r") == 1).select("workbook", F.col("sheet").alias("source_table"))
        others = ranked.where(F.col("__r") > 1).select("workbook", F.col("sheet").alias("target_table"))
        edges = first.join(others, "workbook").withColumn("join_keys", F.array(*[F.lit(k) for k in keys]))
        out = edges if out is None else out.unionByName(edges)
    return out


def numeric_fields(types: DataFrame, sentinels: DataFrame, sliced: DataFrame) -> DataFrame:
    """Columns read as numbers: dominant type numeric or numeric_string, or holding numbers and
    sentinels (when most items have no sales the plurality says 'string')."""
    has_num = (sliced.where(F.col("kind").isin("number", "bool")).select("workbook", "sheet", "col_idx").distinct()
               .withColumn("__has_num", F.lit(True)))
    cols = ["workbook", "sheet", "col_idx"]
    return (types.select(*cols, "dominant_type").join(sentinels.select(*cols, "sentinels"), cols)
            .join(has_num, cols, "left")
            .select(*cols, (F.col("dominant_type").isin("numeric", "numeric_string")
                            | (F.coalesce("__has_num", F.lit(False)) & (F.size("sentinels") > 0))).alias("is_numeric")))


def _unique_names(fields: list[str]) -> list[str]:
    """Column names made unique ignoring case (Spark resolves names case-insensitively).

    A number is added to a repeated name; neither it nor its status column takes a name in use."""
    used = {"workbook", "sheet", "data_row"} | {f.lower() for f in fields}
    seen: set[str] = {"workbook", "sheet", "data_row"}
    out = []
    for f in fields:
        name, i = f, 1
        while name.lower() in seen or (i > 1 and name.lower() in used):
            i += 1
            name = f"{f}_{i}"
        seen |= {name.lower(), f"{name}__status".lower()}
        out.append(name)
    return out


def materialize_table(sliced: DataFrame, names: DataFrame, numeric: DataFrame, workbook: str, sheet: str) -> DataFrame:
    """One sheet's data region as a typed table: one row per data row, one column per field.
    Numeric fields hold numbers (numeric texts parsed) with leftover text in ``{field}__status``;
    other fields hold trimmed text. Only the field list (bounded by the sheet width) is collected."""
    key = (F.col("workbook") == workbook) & (F.col("sheet") == sheet)
    fields = (names.where(key).join(numeric.where(key), ["workbook", "sheet", "col_idx"], "left")
              .select("col_idx", "field", F.coalesce("is_numeric", F.lit(False)).alias("is_numeric"))
              .orderBy("col_idx").collect())
    out_names = _unique_names([r["field"] for r in fields])
    cells = sliced.where(key & F.col("kind").isNotNull())
    cand = numeric_candidate(utrim("text"))
    num = F.when(F.col("kind").isin("number", "bool"), F.col("num")).when(
        (F.col("kind") == "text") & cand.rlike(NUMERIC_PATTERN), cand.try_cast("double"))
    text = shown_value()
    aggs = []
    for r, name in zip(fields, out_names):
        this = F.col("col_idx") == r["col_idx"]
        if r["is_numeric"]:
            aggs.append(F.max(F.when(this, num)).alias(name))
            aggs.append(F.max(F.when(this & num.isNull(), text)).alias(f"{name}__status"))
        else:
            aggs.append(F.max(F.when(this, text)).alias(name))
    table = cells.groupBy("data_row").agg(*aggs) if aggs else cells.select("data_row").distinct()
    return table.select(F.lit(workbook).alias("workbook"), F.lit(sheet).alias("sheet"), "*")


def _key_text(table: DataFrame, name: str) -> Column:
    """A key column as text; whole numbers without a fraction, so that 1002.0 meets '1002'."""
    key = F.col(f"`{name}`")
    return F.regexp_replace(key.cast("string"), r"\.0$", "") if dict(table.dtypes)[name] != "string" else key


def join_related(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join two materialized tables on catalogued keys (composite keys included). Right-side key
    columns are renamed to the left names, and keys of different types meet as text; other right columns get an ``r_`` prefix. The join
    strategy is left to the optimizer (broadcast when one side is small, else sort-merge)."""
    types, others = dict(left.dtypes), dict(right.dtypes)
    for lk, rk in zip(left_keys, right_keys):
        if types[lk] != others[rk]:
            left, right = (t.withColumn(k, _key_text(t, k)) for t, k in ((left, lk), (right, rk)))
    rsel = [F.col(f"`{rk}`").alias(lk) for lk, rk in zip(left_keys, right_keys)]
    rest = [F.col(f"`{c}`").alias(f"r_{c}") for c in right.columns if c not in right_keys]
    return left.join(right.select(*rsel, *rest), list(left_keys), how)


def edge_key_overlap(edges: DataFrame, columns: DataFrame, sliced: DataFrame) -> DataFrame:
    """For every edge, the number of distinct key tuples found in both of its sheets, and how well
    they fit as a key: the part of tuples shared, of the side with fewer, times distinct tuples per row, of the side
    closer to unique (composite keys
    compare whole tuples; a row missing any key value has no tuple). All edges are scored in one job:
    the key cells of each sheet are tagged with the edges that use them, tuples are built per data
    row, and the two sides meet in an equi-join on (edge, tuple)."""
    e = edges.select("workbook", "source_table", "target_table", "join_keys",
                     F.xxhash64("workbook", "source_table", "target_table",
                                F.concat_ws("\u0001", "join_keys")).alias("__edge"))
    sides = (e.select("__edge", "workbook", F.col("source_table").alias("sheet"), F.lit(0).alias("side"), "join_keys")
             .unionByName(e.select("__edge", "workbook", F.col("target_table").alias("sheet"), F.lit(1).alias("side"),
                                   "join_keys")))
    key_cols = (sides.select("__edge", "workbook", "sheet", "side", F.size("join_keys").alias("__n"),
                             F.posexplode("join_keys").alias("pos", "name"))
                .join(columns.groupBy("workbook", "sheet", "name").agg(F.min("col_idx").alias("col_idx")),
                      ["workbook", "sheet", "name"]))
    value = F.coalesce(utrim("text"), F.col("num").cast("string"))
    cells = (sliced.where(F.col("kind").isNotNull()).select("workbook", "sheet", "col_idx", "data_row", value.alias("v"))
             .where(F.col("v").isNotNull() & (F.col("v") != ""))
             .join(key_cols, ["workbook", "sheet", "col_idx"]))
    tuples = (cells.groupBy("__edge", "side", "data_row", "__n")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("__t"))
              .where(F.size("__t") == F.col("__n"))
              .groupBy("__edge", "side", F.concat_ws("\u0001", F.transform("__t", lambda x: x["v"])).alias("__k"))
              .agg(F.count("*").alias("rows")))
    unique = (tuples.groupBy("__edge", "side").agg((F.count("*") / F.sum("rows")).alias("u"), F.count("*").alias("n"))
              .groupBy("__edge").agg(F.max("u").alias("u"), F.min("n").alias("n")))
    shared = (tuples.where(F.col("side") == 0).drop("side", "rows")
              .join(tuples.where(F.col("side") == 1).drop("side", "rows"), ["__edge", "__k"])
              .groupBy("__edge").agg(F.count("*").alias("shared")))
    return (e.join(shared, "__edge", "left").join(unique, "__edge", "left")
            .select("workbook", "source_table", "target_table", "join_keys",
                    F.coalesce("shared", F.lit(0)).cast("long").alias("shared"), F.coalesce(F.col("u") * F.col("shared") / F.col("n"), F.lit(0.0)).alias("fit")))
