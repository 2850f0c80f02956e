"""Recovering sheet structure from positional cell grids.

A grid holds one row per stored cell: (workbook, sheet, row_idx, col_idx, kind, text, num), with
column 0 of every row present so blank rows stay visible. Everything here is keyed on the sheet
(workbook, sheet). Per-sheet facts (size, header, navigation) are small tables with one row per sheet
that join back to the cells; Spark broadcasts them when small and otherwise shuffle-joins with
adaptive skew splitting, so one giant sheet does not pin a single task. Order-dependent rules work on
per-row or per-column summaries, never on a window over all cells of a sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.functions.text import NUMERIC_PATTERN, is_numeric_text, numeric_candidate, utrim

SHEET = ["workbook", "sheet"]

# First-cell keywords of total, median and average rows (Russian and English).
TOTAL_KEYWORDS = ("итого", "total", "медиана", "median", "среднее", "average", "всего",
                  "grand total", "subtotal", "общий итог")

# Header names that make a single repeated name enough to call a sheet horizontal:
# blank ('nan'), a pivot table's row-label caption, and 'category'.
HORIZONTAL_MARKER_NAMES = ("nan", "названия строк", "категория")

HINT_TRUST = 0.7


# ---------------------------------------------------------------- cell types and sheet shape

def cell_type(kind: Column, text: Column, percent: bool = False) -> Column:
    """Reader type of one cell: numeric, numeric_string, string, other or empty."""
    txt = F.regexp_replace(text, "%", "") if percent else text
    return (F.when(kind.isNull(), "empty")
            .when(kind.isin("number", "bool"), "numeric")
            .when(kind == "date", "other")
            .when(kind == "text", F.when(is_numeric_text(txt), "numeric_string").otherwise("string"))
            .otherwise("string"))


def shown_value() -> Column:
    """A cell as text: trimmed, null if blank; whole numbers without a fraction."""
    whole = (F.col("num") == F.floor("num")) & (F.abs("num") < 1e15)
    text = F.coalesce(utrim("text"), F.when(whole, F.col("num").cast("long").cast("string")).otherwise(F.col("num").cast("string")))
    return F.when(text != "", text)


def parse_numeric_cells(cells: DataFrame, percent: bool = False) -> DataFrame:
    """Every cell with its reader type and numeric value: numbers keep their value, text such as
    '1 234,5' becomes 1234.5 (comma is the decimal mark, spaces are dropped); '1,234.5' stays text."""
    txt = F.regexp_replace("text", "%", "") if percent else F.col("text")
    ctype = cell_type(F.col("kind"), F.col("text"), percent)
    cand = numeric_candidate(txt)
    value = (F.when(ctype == "numeric", F.col("num"))
             .when(ctype == "numeric_string", cand.try_cast("double")))
    return cells.select(*SHEET, "row_idx", "col_idx", ctype.alias("cell_type"), value.alias("value"))


def sheet_shapes(cells: DataFrame) -> DataFrame:
    """One row per sheet: position in the workbook, row count N and column count W of the grid."""
    return (cells.groupBy(*SHEET)
            .agg(F.min("sheet_idx").alias("sheet_idx"),
                 (F.max("row_idx") + 1).alias("n_rows"),
                 (F.max("col_idx") + 1).cast("int").alias("n_cols")))


def sheet_columns(shapes: DataFrame) -> DataFrame:
    """One row per column index 0..W-1 of every sheet (W is bounded by the spreadsheet width)."""
    return shapes.select(*SHEET, F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col_idx"))


# ---------------------------------------------------------------- header detection

def _header_text_cell() -> Column:
    t = utrim("text")
    return (F.col("kind").isin("text", "error") & F.col("text").isNotNull() & (F.length(t) > 0)
            & ~numeric_candidate(t).rlike(NUMERIC_PATTERN))


def header_agreement(cells: DataFrame) -> DataFrame:
    """The header row that each of three scorers picks per sheet, and whether they agree.

    ``text_row`` counts texts as ``detect_header`` does. ``preview_row`` counts shown values that are no number,
    percent signs aside, in the part of a sheet that a preview shows. ``weighted_row`` adds the number of distinct
    values to twice that of values that are no plain number, so that a row of repeated texts scores less.
    The earliest row wins ties. Only the first 15 rows of a sheet are read."""
    shown = F.when(F.col("kind") == "number", F.col("num").cast("string")).otherwise(utrim("text"))
    is_number = F.col("kind") == "number"
    filled = F.col("kind").isNotNull() & (shown != "")
    early = cells.where(F.col("row_idx") < 15)
    preview = (filled & ~is_number & (F.col("col_idx") < 42)
               & ~numeric_candidate(F.replace(shown, F.lit("%"), F.lit(""))).rlike(NUMERIC_PATTERN))
    top = filled & (F.col("row_idx") < 10)
    rows = early.groupBy(*SHEET, "row_idx").agg(
        F.count_if(_header_text_cell() & (F.col("row_idx") < 10)).alias("text"), F.count_if(preview).alias("preview"),
        (F.count_distinct(F.when(top, F.struct(is_number, shown)))
         + 2 * F.count_if(top & ~is_number & ~shown.rlike(NUMERIC_PATTERN))).alias("weighted"))
    picked = rows.groupBy(*SHEET).agg(*[
        F.coalesce(-F.max(F.when(F.col(s) > 0, F.struct(F.col(s), (-F.col("row_idx")).alias("up"))))["up"],
                   F.lit(0)).cast("long").alias(f"{s}_row") for s in ("text", "preview", "weighted")])
    return picked.withColumn("agree", (F.col("text_row") == F.col("preview_row")) & (F.col("text_row") == F.col("weighted_row")))


def detect_header(cells: DataFrame, max_rows: int = 10) -> DataFrame:
    """Header row per sheet: among rows 0..max_rows-1, the one with most non-numeric text cells;
    the earliest wins ties and absent rows score 0. The row filter is pushed to the scan."""
    sheets = cells.select(*SHEET).distinct()
    scores = (cells.where((F.col("row_idx") < max_rows) & _header_text_cell())
              .groupBy(*SHEET, "row_idx").agg(F.count("*").cast("int").alias("score")))
    best = (scores.groupBy(*SHEET)
            .agg(F.max(F.struct(F.col("score"), (-F.col("row_idx")).alias("neg"))).alias("b"))
            .select(*SHEET, (-F.col("b.neg")).alias("header_row"), F.col("b.score").alias("score")))
    return (sheets.join(best, SHEET, "left")
            .select(*SHEET, F.coalesce("header_row", F.lit(0)).cast("long").alias("header_row"),
                    F.coalesce("score", F.lit(0)).cast("int").alias("score")))


# ---------------------------------------------------------------- merged ranges

def _letters_to_number(letters: Column) -> Column:
    return F.aggregate(F.split(letters, ""), F.lit(0),
                       lambda acc, ch: acc * 26 + F.ascii(ch) - 64)


A1_RANGE = r"^\$?([A-Za-z]+)\$?([0-9]+)(?::\$?([A-Za-z]+)\$?([0-9]+))?$"


def a1_bounds(ref: Column) -> Column:
    """Struct(min_row, max_row, min_col, max_col), 0-based inclusive, of an A1 reference like 'C2:E3'
    or 'B4'; null when the text is not a reference."""
    r = utrim(ref)
    ok = r.rlike(A1_RANGE)
    c1 = _letters_to_number(F.upper(F.regexp_extract(r, A1_RANGE, 1)))
    r1 = F.regexp_extract(r, A1_RANGE, 2).cast("long")
    c2_txt = F.regexp_extract(r, A1_RANGE, 3)
    r2_txt = F.regexp_extract(r, A1_RANGE, 4)
    c2 = F.when(c2_txt == "", c1).otherwise(_letters_to_number(F.upper(c2_txt)))
    r2 = F.when(r2_txt == "", r1).otherwise(r2_txt.cast("long"))
    return F.when(ok, F.struct(
        (F.least(r1, r2) - 1).alias("min_row"), (F.greatest(r1, r2) - 1).alias("max_row"),
        (F.least(c1, c2) - 1).cast("int").alias("min_col"), (F.greatest(c1, c2) - 1).cast("int").alias("max_col")))


def parse_merges(merges: DataFrame, keys: Sequence[str] = SHEET) -> DataFrame:
    """Merged ranges as 0-based inclusive bounds; a range listed twice appears once. Ranges that already
    have bounds are taken as they are."""
    if "ref" not in merges.columns:
        return merges.select(*keys, "min_row", "max_row", "min_col", "max_col").distinct()
    b = a1_bounds(F.col("ref"))
    return (merges.select(*keys, b.alias("b")).where(F.col("b").isNotNull())
            .select(*keys, "b.min_row", "b.max_row", "b.min_col", "b.max_col").distinct())


def extend_merged_header(headers: DataFrame, merges: DataFrame) -> DataFrame:
    """A merge that covers the header row and spans several rows marks a multi-row header; data then
    starts below the lowest such merge, else right after the header. A range join: equi on the
    sheet plus a ``between`` on the header row."""
    m = parse_merges(merges)
    h = headers.select(*SHEET, "header_row")
    hit = (h.join(m, SHEET)
           .where((F.col("min_row") <= F.col("header_row")) & (F.col("header_row") <= F.col("max_row"))
                  & (F.col("max_row") > F.col("min_row")))
           .groupBy(*SHEET).agg(F.max("max_row").alias("__low")))
    return (h.join(hit, SHEET, "left")
            .select(*SHEET, "header_row",
                    F.greatest(F.col("header_row") + 1, F.coalesce(F.col("__low") + 1, F.lit(0)))
                    .cast("long").alias("data_start_row"),
                    F.col("__low").isNotNull().alias("multi_row_header")))


# ---------------------------------------------------------------- navigation hints

HINT_COLUMNS = ["workbook", "sheet", "run_id", "created_at", "header_row", "data_start_row", "layout",
                "n_periods", "period_labels", "blocks", "confidence", "notes"]


HINT_SCHEMA = ("workbook string, sheet string, run_id string, created_at timestamp, header_row int, data_start_row int, "
               "layout string, n_periods int, period_labels array<string>, "
               "blocks array<struct<name: string, col_start: int, col_end: int>>, confidence double, notes string")


def latest_nav_hints(hints: DataFrame) -> DataFrame:
    """The newest hint per (workbook, sheet): greatest created_at, then greatest run_id."""
    cols = [c for c in HINT_COLUMNS if c in hints.columns]
    return (hints.groupBy(*SHEET)
            .agg(F.max_by(F.struct(*cols), F.struct("created_at", "run_id")).alias("h"))
            .select("h.*"))


def detect_period_layout(cells: DataFrame, headers: DataFrame, shapes: DataFrame | None = None,
                         max_rows: int | None = 10) -> DataFrame:
    """'horizontal_periods' or 'standard' from repeated header names, with period count and labels.

    Header names are trimmed, lower-cased header-row texts; blank and absent cells count as 'nan'.
    Two or more repeated names, or one repeated marker name, make a sheet horizontal. The period count
    is the commonest repeat count of real names (leftmost name on ties); with only blanks repeated it
    is the number of labels from the row above the header.

    The header row and the row above it are gathered per sheet in one aggregation (a row holds at most
    a sheet's width of cells) and the rules run on those arrays, so the whole rule set costs one
    shuffle. ``max_rows`` is the header search window of ``detect_header``: header rows lie inside it,
    so only those first rows of each sheet are read. Pass None for headers found some other way."""
    shapes = shapes if shapes is not None else sheet_shapes(cells)
    h = headers.select(*SHEET, "header_row")
    if max_rows is not None:
        cells = cells.where(F.col("row_idx") < max_rows)
    rows = (cells.join(h, SHEET)
            .where((F.col("row_idx") == F.col("header_row")) | (F.col("row_idx") == F.col("header_row") - 1)))
    is_head = F.col("row_idx") == F.col("header_row")
    name = F.lower(utrim("text"))
    label = utrim("text")
    per_sheet = (rows.groupBy(*SHEET)
                 .agg(F.collect_list(F.when(is_head & F.col("text").isNotNull() & (name != "") & (name != "nan"),
                                            F.struct(F.col("col_idx").alias("c"), name.alias("n")))).alias("__hn"),
                      F.collect_list(F.when(~is_head & F.col("text").isNotNull() & (label != "")
                                            & ~label.startswith("Unnamed"),
                                            F.struct(F.col("col_idx").alias("c"), label.alias("l")))).alias("__al")))
    j = shapes.select(*SHEET, "n_cols").join(per_sheet, SHEET, "left")
    named = F.transform(F.array_sort(F.coalesce("__hn", F.array())), lambda x: x["n"])
    distinct = F.array_distinct(named)
    stats = F.transform(distinct, lambda d: F.struct(
        d.alias("n"), F.size(F.filter(named, lambda x: x == d)).alias("cnt"),
        F.array_position(named, d).alias("first")))
    rep = F.filter(stats, lambda r: r["cnt"] >= 2)
    labels = F.array_distinct(F.transform(F.array_sort(F.coalesce("__al", F.array())), lambda x: x["l"]))
    j = j.select(*SHEET, "n_cols", rep.alias("__rep"), F.size(named).alias("__filled"), labels.alias("__labels"))
    counts = F.array_distinct(F.transform("__rep", lambda r: r["cnt"]))
    common = F.array_max(F.transform(counts, lambda c: F.struct(
        F.size(F.filter("__rep", lambda r: r["cnt"] == c)).alias("freq"),
        (-F.array_min(F.transform(F.filter("__rep", lambda r: r["cnt"] == c), lambda r: r["first"]))).alias("left"),
        c.alias("cnt"))))["cnt"]
    n_rep = F.size("__rep")
    n_marker = F.size(F.filter("__rep", lambda r: r["n"].isin(*HORIZONTAL_MARKER_NAMES)))
    nan_rep = (F.col("n_cols") - F.col("__filled")) >= 2
    total_rep = n_rep + F.when(nan_rep, 1).otherwise(0)
    labels_col = F.col("__labels")
    only_nan = nan_rep & (n_rep == 0)
    horizontal = ((total_rep >= 2) | ((total_rep == 1) & (nan_rep | (n_marker == 1))))
    horizontal = horizontal & ~(only_nan & (F.size(labels_col) < 2))
    n_periods = F.when(only_nan, F.size(labels_col)).otherwise(common)
    return j.select(*SHEET,
                    F.when(horizontal, "horizontal_periods").otherwise("standard").alias("layout"),
                    F.when(horizontal, n_periods).cast("int").alias("n_periods"),
                    F.when(horizontal, labels_col).alias("period_labels"))


def resolve_navigation(extended: DataFrame, layout: DataFrame, hints: DataFrame,
                       min_conf: float = HINT_TRUST) -> DataFrame:
    """Final header row, data start and layout per sheet: a hint with confidence >= min_conf replaces
    detection; a trusted horizontal hint with blocks also sets the layout and period count."""
    hl = latest_nav_hints(hints).select(
        *SHEET, F.col("header_row").alias("h_header"), F.col("data_start_row").alias("h_start"),
        F.col("layout").alias("h_layout"), F.col("n_periods").alias("h_n"),
        F.col("blocks").alias("h_blocks"), F.col("confidence").alias("h_conf"))
    j = extended.join(layout.select(*SHEET, "layout", "n_periods"), SHEET).join(hl, SHEET, "left")
    trusted = F.coalesce(F.col("h_conf") >= min_conf, F.lit(False))
    hint_layout = trusted & (F.col("h_layout") == "horizontal_periods") & (F.coalesce(F.size("h_blocks"), F.lit(0)) > 0)
    return j.select(
        *SHEET,
        F.when(trusted, F.col("h_header")).otherwise(F.col("header_row")).cast("long").alias("header_row"),
        F.when(trusted, F.col("h_start")).otherwise(F.col("data_start_row")).cast("long").alias("data_start_row"),
        F.when(trusted, F.lit(False)).otherwise(F.col("multi_row_header")).alias("multi_row_header"),
        F.when(hint_layout, F.col("h_layout")).otherwise(F.col("layout")).alias("layout"),
        F.when(hint_layout, F.col("h_n")).otherwise(F.col("n_periods")).cast("int").alias("n_periods"),
        F.when(trusted, "hint").otherwise("detected").alias("source"))


HEADER_WINDOW = 10


def header_window(cells: DataFrame, max_rows: int = HEADER_WINDOW) -> DataFrame:
    """The first ``max_rows`` rows of every sheet: all that header and layout detection read. Every
    sheet keeps its row 0 (column 0 of each row is stored), so every sheet is still present."""
    return cells.where(F.col("row_idx") < max_rows)


def navigate(cells: DataFrame, merges: DataFrame, hints: DataFrame, shapes: DataFrame | None = None,
             window: DataFrame | None = None) -> DataFrame:
    """Detection, merged headers, layout and hints combined into one navigation row per sheet.

    ``window`` may hold ``header_window(cells)`` already stored, so the grid is read once for it
    instead of once per detection step."""
    shapes = shapes if shapes is not None else sheet_shapes(cells)
    early = window if window is not None else header_window(cells)
    headers = detect_header(early, HEADER_WINDOW)
    return resolve_navigation(extend_merged_header(headers, merges),
                              detect_period_layout(early, headers, shapes, HEADER_WINDOW), hints)


# ---------------------------------------------------------------- data region

def slice_data_region(cells: DataFrame, navigation: DataFrame, shapes: DataFrame | None = None) -> DataFrame:
    """Cells from data_start_row on, renumbered from 0 as data_row. A header beyond the sheet keeps
    every row. Blank column-0 placeholders are kept.

    The offsets, one small row per sheet, go to every task, so that no cell is moved to meet them."""
    shapes = shapes if shapes is not None else sheet_shapes(cells)
    nav = (navigation.select(*SHEET, "header_row", "data_start_row")
           .join(shapes.select(*SHEET, "n_rows"), SHEET)
           .select(*SHEET, F.when(F.col("header_row") >= F.col("n_rows"), F.lit(0))
                   .otherwise(F.col("data_start_row")).cast("long").alias("__offset")))
    return (cells.join(F.broadcast(nav), SHEET)
            .where(F.col("row_idx") >= F.col("__offset"))
            .select(*SHEET, (F.col("row_idx") - F.col("__offset")).alias("data_row"),
                    "col_idx", "kind", "text", "num"))


def map_period_blocks(hints: DataFrame, navigation: DataFrame, shapes: DataFrame) -> DataFrame:
    """Column -> period name, for sheets navigated by a trusted horizontal hint. Blocks with a blank
    name, a negative start or an inverted range are ignored; on overlap the last block wins."""
    hl = latest_nav_hints(hints).where(F.col("layout") == "horizontal_periods").select(*SHEET, "blocks")
    nav = navigation.where(F.col("source") == "hint").select(*SHEET)
    b = (hl.join(nav, SHEET).join(shapes.select(*SHEET, "n_cols"), SHEET)
         .select(*SHEET, "n_cols", F.posexplode("blocks").alias("pos", "blk"))
         .where(F.col("blk").isNotNull() & (F.length(utrim(F.col("blk.name"))) > 0)
                & (F.col("blk.col_start") >= 0) & (F.col("blk.col_start") <= F.col("blk.col_end"))
                & (F.col("blk.col_start") < F.col("n_cols"))))
    cols = b.select(*SHEET, "pos", F.col("blk.name").alias("name"),
                    F.explode(F.sequence(F.col("blk.col_start"),
                                         F.least(F.col("blk.col_end"), F.col("n_cols") - 1))).alias("col_idx"))
    return (cols.groupBy(*SHEET, "col_idx").agg(F.max_by("name", "pos").alias("period"))
            .select(*SHEET, F.col("col_idx").cast("int"), "period"))


def name_columns(cells: DataFrame, navigation: DataFrame, periods: DataFrame, shapes: DataFrame) -> DataFrame:
    """A unique field name per column from its header cell and period block.

    Blank headers become '_unnamed_{c}'. A repeated name inside a block becomes 'name (period)';
    other repeats are numbered left to right as name, name_2, name_3. Case-sensitive."""
    h = navigation.select(*SHEET, "header_row")
    header_cells = (cells.join(h, SHEET).where(F.col("row_idx") == F.col("header_row"))
                    .select(*SHEET, "col_idx", utrim("text").alias("__h")))
    cols = (sheet_columns(shapes).join(header_cells, SHEET + ["col_idx"], "left")
            .join(periods, SHEET + ["col_idx"], "left")
            .withColumn("base_name",
                        F.when(F.col("__h").isNull() | (F.col("__h") == ""),
                               F.concat(F.lit("_unnamed_"), F.col("col_idx").cast("string")))
                        .otherwise(F.col("__h"))))
    w_name = Window.partitionBy(*SHEET, "base_name")
    in_block = F.col("period").isNotNull()
    w_num = Window.partitionBy(*SHEET, "base_name", in_block).orderBy("col_idx")
    counted = (cols.withColumn("__cnt", F.count("*").over(w_name))
               .withColumn("__n", F.row_number().over(w_num)))
    field = (F.when(F.col("__cnt") == 1, F.col("base_name"))
             .when(in_block, F.format_string("%s (%s)", F.col("base_name"), F.col("period")))
             .when(F.col("__n") == 1, F.col("base_name"))
             .otherwise(F.format_string("%s_%d", F.col("base_name"), F.col("__n"))))
    return counted.select(*SHEET, F.col("col_idx").cast("int"), "base_name", "period",
                          field.alias("field"), (F.col("__cnt") > 1).alias("is_duplicate"))


# ---------------------------------------------------------------- long rows from sideways periods

# How the header of a metric column starts, by metric: sales, income, margin, share.
PERIOD_METRICS = {"units": "продажи", "revenue": "доход", "margin": "маржа", "share": "доля"}
ITEM_NAMES = ("модель", "линия модели")
CATEGORY_NAMES = ("категория",)


def unpivot_periods(sliced: DataFrame, names: DataFrame, totals: DataFrame) -> DataFrame:
    """Sheets that repeat metrics sideways per period as long rows: one per data row with an item, and period.

    Metric columns lie in a period block; item and category columns lie outside all blocks. The leftmost column
    counts where several qualify. A sheet without an item column has its categories as items' stand-ins. Texts
    in metric cells that are no number become ``status``. Total rows are left out."""
    base = F.lower("base_name")
    outside = F.when(base.isin(*ITEM_NAMES), "item").when(base.isin(*CATEGORY_NAMES), "category")
    inside = F.coalesce(*[F.when(base.startswith(word), m) for m, word in PERIOD_METRICS.items()])
    columns = (names.withColumn("role", F.when(F.col("period").isNull(), outside).otherwise(inside))
               .where(F.col("role").isNotNull())
               .groupBy(*SHEET, "period", "role").agg(F.min("col_idx").alias("col_idx")))
    sheets = columns.groupBy(*SHEET).agg(F.collect_set("period").alias("periods"),
                                         F.bool_or(F.col("role") == "item").alias("has_item"))
    number = numeric_candidate("text").try_cast("double")
    kind = cell_type(F.col("kind"), F.col("text"))
    cells = (sliced.where(F.col("kind").isNotNull()).join(columns, [*SHEET, "col_idx"])
             .withColumn("value", F.when(kind == "numeric", F.col("num")).when(kind == "numeric_string", number))
             .withColumn("shown", shown_value()))

    def of(role: str, what: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(what))).alias(role)

    keys = (cells.where(F.col("period").isNull()).groupBy(*SHEET, "data_row").agg(of("item", "shown"), of("category", "shown"))
            .join(totals.select(*SHEET, "data_row"), [*SHEET, "data_row"], "left_anti").join(sheets, SHEET)
            .where(F.when(F.col("has_item"), F.col("item")).otherwise(F.col("category")).isNotNull())
            .select(*SHEET, "data_row", "category", "item", F.explode("periods").alias("period")))
    left = F.when(F.col("value").isNull() & F.col("shown").isNotNull(), F.struct("col_idx", "shown"))
    facts = (cells.where(F.col("period").isNotNull()).groupBy(*SHEET, "data_row", "period")
             .agg(*[of(m, "value") for m in PERIOD_METRICS], F.min(left)["shown"].alias("status")))
    return keys.join(facts, [*SHEET, "data_row", "period"], "left").select(
        *SHEET, "data_row", "period", "category", "item", *PERIOD_METRICS, "status")


# ---------------------------------------------------------------- anomaly rows

def flag_total_rows(sliced: DataFrame, keywords: Sequence[str] = TOTAL_KEYWORDS) -> DataFrame:
    """Data rows whose first cell, trimmed and lower-cased, equals a keyword or starts with one
    followed by a space ('Totals' and 'Total:' do not count)."""
    v = F.lower(utrim("text"))
    kw = F.array(*[F.lit(k) for k in keywords])
    hit = F.exists(kw, lambda k: (v == k) | v.startswith(F.concat(k, F.lit(" "))))
    return (sliced.where((F.col("col_idx") == 0) & (F.col("kind") == "text") & F.col("text").isNotNull())
            .where(hit)
            .select(*SHEET, "data_row", F.substring(v, 1, 80).alias("first_cell")))


def row_fill(sliced: DataFrame) -> DataFrame:
    """Filled-cell count per data row (every row has its column-0 placeholder)."""
    return sliced.groupBy(*SHEET, "data_row").agg(F.count_if(F.col("kind").isNotNull()).alias("filled"))


def flag_separator_rows(sliced: DataFrame, totals: DataFrame, shapes: DataFrame) -> DataFrame:
    """Almost empty rows (over 95% blank) that follow a row under 95% blank, excluding the first and
    last data rows and total rows. The previous row is found by an equi-join on data_row - 1, so the
    rule spreads by row rather than by sheet."""
    fill = row_fill(sliced).join(shapes.select(*SHEET, "n_cols"), SHEET)
    ratio = (F.col("n_cols") - F.col("filled")) / F.col("n_cols")
    rows = fill.select(*SHEET, "data_row", ratio.alias("ratio"))
    last = sliced.groupBy(*SHEET).agg(F.max("data_row").alias("__last"))
    prev = rows.select(*SHEET, (F.col("data_row") + 1).alias("data_row"), F.col("ratio").alias("__prev"))
    return (rows.where(F.col("ratio") > 0.95).where(F.col("data_row") > 0)
            .join(last, SHEET).where(F.col("data_row") < F.col("__last"))
            .join(totals.select(*SHEET, "data_row"), SHEET + ["data_row"], "left_anti")
            .join(prev, SHEET + ["data_row"])
            .where(F.col("__prev") < 0.95)
            .select(*SHEET, "data_row"))


def drop_empty(sliced: DataFrame) -> DataFrame:
    """Non-empty cells renumbered after removing empty rows and then empty columns. Row ranks are
    computed in fixed-size blocks so a tall sheet is not ranked in one task. Cells move once, to the rank of their row, and
    are not sorted for it; the columns that stay are one short list per sheet, which goes to every task."""
    from sheetcat.functions.scale import dense_rank_in_blocks

    filled = sliced.where(F.col("kind").isNotNull())
    rows = dense_rank_in_blocks(filled.select(*SHEET, "data_row").distinct(), SHEET, "data_row", "new_row")
    cols = (filled.select(*SHEET, "col_idx").distinct().groupBy(*SHEET)
            .agg(F.array_sort(F.collect_list("col_idx")).alias("kept")))
    return (filled.join(rows.hint("shuffle_hash"), SHEET + ["data_row"]).join(F.broadcast(cols), SHEET)
            .withColumn("new_col", (F.array_position("kept", F.col("col_idx")) - 1).cast("int"))
            .select(*SHEET, "new_row", "new_col", "data_row", "col_idx", "kind", "text", "num"))


# ---------------------------------------------------------------- previews

def preview_sheets(cells: DataFrame, shapes: DataFrame, head: int = 15, tail: int = 3, cols: int = 42,
                   max_pipe: int = 15, max_pairs: int = 30) -> DataFrame:
    """Text previews of the first ``head`` and last ``tail`` rows of each sheet over the first
    ``cols`` columns: '(empty)', a ' | '-joined row when at most ``max_pipe`` cells are filled, or
    'index:value' pairs for the first ``max_pairs`` filled cells plus a remainder count."""
    s = shapes.select(*SHEET, "n_rows", "n_cols")
    shown_raw = utrim(F.coalesce(F.col("text"), F.col("num").cast("string")))
    shown = F.when(shown_raw.isin("nan", "None"), F.lit("")).otherwise(F.coalesce(shown_raw, F.lit("")))
    base = (cells.where(F.col("col_idx") < cols).join(s, SHEET)
            .withColumn("shown", shown))
    head_rows = base.where(F.col("row_idx") < head).withColumn("part", F.lit("head"))
    tail_rows = base.where(F.col("row_idx") >= F.col("n_rows") - tail).withColumn("part", F.lit("tail"))
    rows = (head_rows.unionByName(tail_rows)
            .groupBy(*SHEET, "part", "row_idx", "n_rows", "n_cols")
            .agg(F.array_sort(F.collect_list(F.when(F.col("shown") != "", F.struct("col_idx", "shown"))))
                 .alias("cells")))
    filled = F.size("cells")
    last_col = F.array_max(F.transform("cells", lambda c: c["col_idx"]))
    lookup = F.map_from_entries("cells")
    piped = F.array_join(F.transform(F.sequence(F.lit(0), last_col),
                                     lambda i: F.coalesce(lookup[i], F.lit(""))), " | ")
    pairs = F.array_join(F.transform(F.slice("cells", 1, max_pairs),
                                     lambda c: F.concat(c["col_idx"].cast("string"), F.lit(":"), c["shown"])), "  ")
    more = F.when(filled > max_pairs, F.concat(F.lit("  …+"), (filled - max_pairs).cast("string"), F.lit(" more")))
    preview = (F.when(filled == 0, F.lit("(empty)"))
               .when(filled <= max_pipe, piped)
               .otherwise(F.concat(pairs, F.coalesce(more, F.lit("")))))
    return rows.select(*SHEET, "part", F.col("row_idx").cast("long"), filled.cast("int").alias("filled"),
                       preview.alias("preview"), F.col("n_rows").cast("long").alias("total_rows"),
                       F.col("n_cols").cast("int").alias("total_cols"))


# ---------------------------------------------------------------- trailing period columns

def rename_trailing_periods(names: DataFrame, domains: DataFrame, navigation: DataFrame,
                            hints: DataFrame) -> DataFrame:
    """Spread a class column's name over the unnamed columns right after it that repeat its values.

    Needs a trusted horizontal hint with n >= 2 blocks. A named categorical column with 2+ values,
    directly followed by 1..n-1 unnamed columns with the identical value set, becomes
    'name (first block)' and the followers are named after the next blocks; the run stops at the first
    mismatch. ``domains`` must list all values of a categorical column. Returns only renamed columns with their old and new field."""
    hl = latest_nav_hints(hints).select(*SHEET, F.col("blocks.name").alias("period_labels"), F.size("blocks").alias("__nb"))
    nav = (navigation.where((F.col("source") == "hint") & (F.col("layout") == "horizontal_periods"))
           .select(*SHEET).join(hl, SHEET).where(F.col("__nb") >= 2))
    c = (names.join(nav, SHEET)
         .join(domains.select(*SHEET, "col_idx", "n_values", "is_categorical", "categorical_values"),
               SHEET + ["col_idx"], "left"))
    unnamed = F.col("base_name").startswith("_unnamed")
    anchor = (~unnamed) & F.coalesce(F.col("is_categorical"), F.lit(False)) & (F.col("n_values") >= 2)
    w = Window.partitionBy(*SHEET).orderBy("col_idx")
    c = (c.withColumn("__anchor_col", F.last(F.when(anchor, F.col("col_idx")), ignorenulls=True).over(w))
         .withColumn("__named_col", F.last(F.when(~unnamed, F.col("col_idx")), ignorenulls=True).over(w)))
    anchors = c.where(anchor).select(*SHEET, F.col("col_idx").alias("__anchor_col"),
                                     F.col("field").alias("__anchor_field"),
                                     F.col("base_name").alias("__anchor_name"),
                                     F.col("n_values").alias("__an"),
                                     F.col("categorical_values").alias("__av"))
    followers = (c.where(unnamed & (F.col("__anchor_col") == F.col("__named_col")))
                 .join(anchors, SHEET + ["__anchor_col"])
                 .withColumn("__k", F.col("col_idx") - F.col("__anchor_col"))
                 .withColumn("__match", (F.col("n_values") == F.col("__an"))
                             & (F.col("categorical_values") == F.col("__av")))
                 .where(F.col("__k") <= F.col("__nb") - 1))
    w_run = (Window.partitionBy(*SHEET, "__anchor_col").orderBy("__k")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = (followers.withColumn("__ok", F.min(F.coalesce(F.col("__match"), F.lit(False)).cast("int")).over(w_run))
           .where(F.col("__ok") == 1))

    def label(k: Column) -> Column:
        return F.coalesce(F.try_element_at("period_labels", (k + 1).cast("int")),
                          F.concat(F.lit("period "), k.cast("string")))

    renamed = run.select(*SHEET, "col_idx", "field",
                         F.format_string("%s (%s)", F.col("__anchor_name"), label(F.col("__k"))).alias("new_field"))
    heads = (run.select(*SHEET, "__anchor_col").distinct()
             .join(anchors, SHEET + ["__anchor_col"]).join(hl, SHEET)
             .select(*SHEET, F.col("__anchor_col").alias("col_idx"), F.col("__anchor_field").alias("field"),
                     F.format_string("%s (%s)", F.col("__anchor_name"), label(F.lit(0))).alias("new_field")))
    return heads.unionByName(renamed).select(*SHEET, F.col("col_idx").cast("int"), "field", "new_field")
