"""Column profiles of sheet data regions: null rate, distinct count, dominant type, sentinel markers,
categorical domains, sample values and cardinality estimates.

All profiles of all columns of all sheets come from a few aggregations keyed on (workbook, sheet,
col_idx), never a job per column. Distinct values are counted before any set is collected, so a
free-text column never builds an unbounded array; first-n lists use a row-number limit that Spark
plans as a partial group limit before the shuffle.

A job that needs several profiles reads the data regions once into a ``value_index``. It can be stored, and grows by
``merge_value_indexes`` when sheets arrive. ``counted_values`` and ``first_cells`` turn it back into rows that every profile takes
in place of the cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.functions.text import utrim
from sheetcat.operators.structure import SHEET, cell_type, sheet_columns

COLUMN = SHEET + ["col_idx"]

# Sentinel spellings folded together before listing: a bare dash means "no sales".
DEFAULT_SENTINEL_ALIASES = {"-": "нет продаж"}


# Data rows that one entry of a value index covers: a bit for each in a long.
INDEX_ROWS = 32
# Cells that one task of a value index groups and sorts: few enough to stay in its memory.
CELLS_PER_TASK = 500_000
VALUE = ["kind", "text", "num"]


def value_index(sliced: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Where every value of every column stands: one row per column, value and ``block`` of 32 data rows, with a bit in ``rows``
    for each row that holds the value. ``new`` marks one of the rows of each value, so that distinct values can be counted
    without comparing them again, and ``place`` numbers the entries of a column from 1 by their first rows. Cells move once, to
    the other cells of their column. Given ``n_cells``, a rough number of cells, there are more tasks for more cells, so that
    none has to sort on disk."""
    bit = F.expr(f"shiftleft(1L, cast(data_row % {INDEX_ROWS} as int))")
    cells = sliced.where(F.col("kind").isNotNull()).select(
        *COLUMN, *VALUE, F.floor(F.col("data_row") / INDEX_ROWS).alias("block"), bit.alias("rows"))
    return _indexed(cells, n_cells)


def _indexed(parts: DataFrame, n_cells: int | None) -> DataFrame:
    if n_cells is None:
        dealt = parts.repartition(*COLUMN)
    else:
        dealt = parts.repartition(max(parts.sparkSession.sparkContext.defaultParallelism, n_cells // CELLS_PER_TASK + 1), *COLUMN)
    entries = dealt.groupBy(*COLUMN, *VALUE, "block").agg(F.bit_or("rows").alias("rows"))
    same = Window.partitionBy(*COLUMN, _value_key(F.col("kind"))).orderBy("block")
    return (entries.withColumn("new", F.row_number().over(same) == 1)
            .withColumn("place", F.row_number().over(Window.partitionBy(*COLUMN).orderBy(_first_row()))))


def merge_value_indexes(*indexes: DataFrame, n_cells: int | None = None) -> DataFrame:
    """One index for the sheets, or parts of sheets, of several. Cells that are in more than one count once."""
    out = indexes[0]
    for more in indexes[1:]:
        out = out.unionByName(more)
    return _indexed(out.drop("new", "place"), n_cells)


def _first_row() -> Column:
    lowest = F.col("rows").bitwiseAND(-F.col("rows"))
    return (F.col("block") * INDEX_ROWS + F.round(F.log2(lowest))).cast("long")


def counted_values(source: DataFrame) -> DataFrame:
    """Each distinct value of a column with the number ``n`` of cells that hold it and the first ``data_row``, from a value index
    or from the cells of data regions. From an index there is one such row per block that holds the value."""
    if "rows" in source.columns:
        return source.select(*COLUMN, *VALUE, F.bit_count("rows").cast("long").alias("n"), _first_row().alias("data_row"), "new")
    return (source.where(F.col("kind").isNotNull()).groupBy(*COLUMN, *VALUE)
            .agg(F.count("*").alias("n"), F.min("data_row").alias("data_row")))


def first_cells(index: DataFrame, n: int = 5) -> DataFrame:
    """At least the first ``n`` filled cells of each column, at most ``n`` blocks of rows.

    An entry that holds one of these cells has fewer than ``n`` entries before it, as each of them starts with an earlier cell.
    """
    bits = F.filter(F.sequence(F.lit(0), F.lit(INDEX_ROWS - 1)), lambda i: F.getbit("rows", i) == 1)
    return (index.where(F.col("place") <= n)
            .select(*COLUMN, *VALUE, "block", F.explode(bits).alias("bit"))
            .select(*COLUMN, (F.col("block") * INDEX_ROWS + F.col("bit")).cast("long").alias("data_row"), *VALUE))


def _cells(df: DataFrame) -> Column:
    """The number of cells that the rows of ``df`` stand for: counted values have it in ``n``."""
    return F.sum("n") if "n" in df.columns else F.count("*")


def _value_key(kind: Column) -> Column:
    """Identity of a cell value: numbers (and booleans) by value, everything else by exact text.
    A number never equals a text."""
    is_num = kind.isin("number", "bool")
    return F.struct(is_num.alias("n"), F.when(is_num, F.col("num")).alias("v"),
                    F.when(~is_num, F.col("text")).alias("t"))


def region_size(sliced: DataFrame) -> DataFrame:
    """Number of data rows per sheet: 1 + the largest data_row."""
    return sliced.groupBy(*SHEET).agg((F.max("data_row") + 1).alias("n_data"))


def region_size_of(navigation: DataFrame, shapes: DataFrame) -> DataFrame:
    """The same row counts from the per-sheet tables alone: every grid row keeps its column-0 cell,
    so a region holds the rows from its offset to the sheet's last row (all rows when the header
    lies beyond the sheet)."""
    j = navigation.select(*SHEET, "header_row", "data_start_row").join(shapes.select(*SHEET, "n_rows"), SHEET)
    offset = F.when(F.col("header_row") >= F.col("n_rows"), F.lit(0)).otherwise(F.col("data_start_row"))
    return j.select(*SHEET, F.greatest(F.col("n_rows") - offset, F.lit(0)).alias("n_data"))


def column_stats(sliced: DataFrame, shapes: DataFrame, navigation: DataFrame | None = None) -> DataFrame:
    """null_rate (3 places) and exact unique_count per column 0..W-1 of every data region.

    One pass over the region: cells are counted per (column, value), partially aggregated before the
    shuffle, so a huge column spreads over many tasks by value; the per-column totals then give both
    the filled count and the distinct count. Values from an index are marked already and are not grouped again. With ``navigation`` the region's row count comes from the
    sheet shape and data offset instead of another pass over the cells."""
    key = _value_key(F.col("kind"))
    if "new" in sliced.columns:
        per_value = sliced.select(*COLUMN, F.when(F.col("new"), key).alias("k"), F.col("n").alias("__c"))
    else:
        per_value = (sliced.where(F.col("kind").isNotNull())
                     .groupBy(*COLUMN, key.alias("k")).agg(_cells(sliced).alias("__c")))
    per_col = (per_value.groupBy(*COLUMN)
               .agg(F.sum("__c").alias("__nn"),
                    F.count_if(F.col("k.v").isNotNull() | F.col("k.t").isNotNull()).alias("unique_count")))
    sizes = region_size(sliced) if navigation is None else region_size_of(navigation, shapes)
    cols = sheet_columns(shapes).join(sizes, SHEET, "left")
    n = F.coalesce(F.col("n_data"), F.lit(0))
    rate = F.when(n == 0, F.lit(1.0)).otherwise(F.round((n - F.coalesce("__nn", F.lit(0))) / n, 3))
    return (cols.join(per_col, COLUMN, "left")
            .select(*SHEET, F.col("col_idx").cast("int"), rate.cast("double").alias("null_rate"),
                    F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count")))


def typed_cells(sliced: DataFrame, percent: bool = False) -> DataFrame:
    return sliced.withColumn("cell_type", cell_type(F.col("kind"), F.col("text"), percent))


def infer_column_types(sliced: DataFrame, shapes: DataFrame, mixed_ratio: float = 0.05) -> DataFrame:
    """Dominant reader type per column by plurality (ties: the type seen first), and whether other
    types exceed ``mixed_ratio`` of the non-null cells. A column with no value is 'empty'."""
    t = typed_cells(sliced).where(F.col("cell_type") != "empty")
    per_type = t.groupBy(*COLUMN, "cell_type").agg(_cells(sliced).alias("cnt"), F.min("data_row").alias("first"))
    dom = (per_type.groupBy(*COLUMN)
           .agg(F.max_by(F.struct("cell_type", "cnt"), F.struct(F.col("cnt"), (-F.col("first")))).alias("d"),
                F.sum("cnt").alias("non_null")))
    inv = int(round(1 / mixed_ratio))
    mixed = (F.col("non_null") - F.col("d.cnt")) * inv > F.col("non_null")
    return (sheet_columns(shapes).join(dom, COLUMN, "left")
            .select(*SHEET, F.col("col_idx").cast("int"),
                    F.coalesce(F.col("d.cell_type"), F.lit("empty")).alias("dominant_type"),
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce(mixed, F.lit(False)).alias("mixed")))


def string_values(sliced: DataFrame) -> DataFrame:
    """Distinct trimmed texts of 'string'-type cells per column (all-space text becomes ''; a cell
    without text has no value to list)."""
    return (typed_cells(sliced).where((F.col("cell_type") == "string") & F.col("text").isNotNull())
            .select(*COLUMN, utrim("text").alias("value")).distinct())


def _first_sorted(values: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` values per column in code-point order, as an array (a bounded collect)."""
    w = Window.partitionBy(*COLUMN).orderBy("value")
    return (values.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= keep)
            .groupBy(*COLUMN).agg(F.array_sort(F.collect_list("value")).alias("vals")))


def detect_sentinels(sliced: DataFrame, types: DataFrame, max_distinct: int = 5,
                     aliases: Mapping[str, str] = DEFAULT_SENTINEL_ALIASES) -> DataFrame:
    """Text markers inside mixed columns: when a mixed column has 1..max_distinct distinct trimmed
    string values, those values (aliases folded, sorted); otherwise an empty list."""
    vals = string_values(sliced)
    counts = vals.groupBy(*COLUMN).agg(F.count("*").alias("__n"))
    small = (counts.where(F.col("__n") <= max_distinct)
             .join(types.where(F.col("mixed")).select(*COLUMN), COLUMN, "left_semi"))
    folded = F.col("value")
    for k, v in aliases.items():
        folded = F.when(F.col("value") == k, F.lit(v)).otherwise(folded)
    lists = (vals.join(small, COLUMN, "left_semi")
             .groupBy(*COLUMN).agg(F.array_sort(F.collect_set(folded)).alias("sentinels")))
    return (types.select(*COLUMN).join(lists, COLUMN, "left")
            .select(*COLUMN, F.coalesce("sentinels", F.array().cast("array<string>")).alias("sentinels")))


# A column with more distinct values than this is free text, not a category.
MAX_CATEGORIES = 50


def categorical_domains(sliced: DataFrame, shapes: DataFrame, max_distinct: int = MAX_CATEGORIES, keep: int = 20) -> DataFrame:
    """Whether a column is categorical (1..max_distinct distinct trimmed string values, whatever its
    dominant type) and its first ``keep`` values in code-point order. Values are counted before any
    are collected."""
    vals = string_values(sliced)
    counts = vals.groupBy(*COLUMN).agg(F.count("*").alias("n_values"))
    firsts = _first_sorted(vals.join(counts.where(F.col("n_values") <= max_distinct), COLUMN, "left_semi"), keep)
    is_cat = (F.col("n_values") >= 1) & (F.col("n_values") <= max_distinct)
    return (sheet_columns(shapes).join(counts, COLUMN, "left").join(firsts, COLUMN, "left")
            .withColumn("n_values", F.coalesce("n_values", F.lit(0)).cast("long"))
            .select(*SHEET, F.col("col_idx").cast("int"), "n_values", is_cat.alias("is_categorical"),
                    F.when(is_cat, F.col("vals")).otherwise(F.array().cast("array<string>"))
                    .alias("categorical_values")))


def shown_value(kind: Column) -> Column:
    """A cell value as text: text cells untrimmed, numbers in shortest round-trip decimal form, never with an exponent."""
    short = F.col("num").cast("string")
    digits = F.regexp_replace(F.regexp_extract(short, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    point = F.regexp_extract(short, r"E(-?[0-9]+)$", 1).try_cast("int") + 1
    plain = F.concat(F.when(F.col("num") < 0, "-").otherwise(""),
                     F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                     .when(point >= F.length(digits), F.concat(F.rpad(digits, point, "0"), F.lit(".0")))
                     .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
    return F.when(kind == "number", F.when(short.contains("E"), plain).otherwise(short)).otherwise(F.col("text"))


def sample_values(sliced: DataFrame, shapes: DataFrame, n: int = 5) -> DataFrame:
    """The first n non-null values of each column in row order, duplicates kept."""
    w = Window.partitionBy(*COLUMN).orderBy("data_row")
    firsts = (sliced.where(F.col("kind").isNotNull())
              .select(*COLUMN, "data_row", shown_value(F.col("kind")).alias("v"))
              .withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
              .groupBy(*COLUMN)
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("data_row", "v"))), lambda s: s["v"])
                   .alias("samples")))
    samples = F.coalesce("samples", F.array().cast("array<string>"))
    return (sheet_columns(shapes).join(firsts, COLUMN, "left")
            .select(*SHEET, F.col("col_idx").cast("int"), F.size(samples).cast("int").alias("n"),
                    samples.alias("samples")))


def approx_column_cardinality(cells: DataFrame, relative_sd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Distinct values per column of the whole grid from a HyperLogLog sketch (1% standard error, so
    5% is five sigmas), one pass. Columns whose estimate is under ``exact_below`` are recounted
    exactly; their few distinct values collapse in map-side aggregation."""
    filled = cells.where(F.col("kind").isNotNull()).select(*COLUMN, _value_key(F.col("kind")).alias("k"))
    est = filled.groupBy(*COLUMN).agg(F.approx_count_distinct("k", relative_sd).alias("approx_unique"))
    small = est.where(F.col("approx_unique") < exact_below).select(*COLUMN)
    exact = (filled.join(small, COLUMN, "left_semi").distinct()
             .groupBy(*COLUMN).agg(F.count("*").alias("__exact")))
    return (est.join(exact, COLUMN, "left")
            .select(*SHEET, F.col("col_idx").cast("int"),
                    F.coalesce("__exact", "approx_unique").cast("long").alias("approx_unique")))


def table_to_cells(df: DataFrame, name: str, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Present an ordinary table by position so the sheet profiler runs on it.

    row_idx is the 0-based rank of ``order_by`` (computed with range partitioning, not a single
    window), col_idx the column's position. One cell per non-null value, plus column 0 always.
    Numeric and decimal columns become 'number', timestamps and dates 'date' (ISO text), the rest
    'text'."""
    from sheetcat.functions.scale import ordinal_rank

    cols = list(columns or df.columns)
    ranked = ordinal_rank(df.select(*cols), order_by, "row_idx")
    entries = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType.typeName()
        if dtype in ("integer", "long", "short", "byte", "float", "double", "decimal"):
            kind, text, num = F.lit("number"), F.lit(None).cast("string"), F.col(c).cast("double")
        elif dtype in ("timestamp", "timestamp_ntz", "date"):
            kind, text, num = F.lit("date"), F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(None).cast("double")
            if dtype == "date":
                text = F.date_format(F.col(c), "yyyy-MM-dd")
        else:
            kind, text, num = F.lit("text"), F.col(c).cast("string"), F.lit(None).cast("double")
        present = F.col(c).isNotNull()
        entries.append(F.when(present | F.lit(i == 0), F.struct(
            F.lit(i).alias("col_idx"), F.when(present, kind).alias("kind"),
            F.when(present, text).alias("text"), F.when(present, num).alias("num"))))
    return (ranked.select("row_idx", F.explode(F.array_compact(F.array(*entries))).alias("c"))
            .select(F.lit(name).alias("workbook"), F.lit(name).alias("sheet"),
                    F.col("row_idx").cast("long"), F.col("c.col_idx").cast("int").alias("col_idx"),
                    "c.kind", "c.text", "c.num"))
