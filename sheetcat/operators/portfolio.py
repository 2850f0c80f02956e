"""Portfolio analytics over the long sales feed: clean facts, revenue share, growth, ABC and BCG classes.

The feed has one row per model line, channel and quarter as loaded from source workbooks. Every
operator here is a DataFrame-to-DataFrame function. Per-quarter totals and medians are computed as
aggregates and joined back (a quarter holds a large slice of all rows, so no window is partitioned by
quarter alone); the ABC running sum is split into ranges of revenue and item, so a dominant category does not
become one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.functions.periods import normalize_label, parse_period, quarter_of
from sheetcat.functions.scale import exact_median, ordinal_rank, running_sum_desc
from sheetcat.functions.text import utrim
from sheetcat.session import materialize

ITEM = ["category", "model_line"]
ITEM_PERIOD = ["category", "model_line", "period_idx"]

# Marker texts that stand for "no sales" or "no data" in a numeric column.
DEFAULT_SENTINELS = ("нет продаж", "-", "н/д", "нет данных")

# BCG classes: (share above the period median, share rising) -> (name, code).
BCG_CLASSES = {
    (True, True): ("Star", 1),
    (False, True): ("Dark horse", 0),
    (True, False): ("Cash cow", 2),
    (False, False): ("Dog", 3),
}


# Default moment that splits the feed into an already-processed part and newly arrived rows.
DEFAULT_REFRESH_CUTOFF = "2025-10-01 00:00:00"

FEED_COLUMNS = ["rec_id", "source", "category", "model_line", "channel", "period_label",
                "units", "revenue", "margin", "mark", "loaded_at"]


def quarter_labels(sku: DataFrame) -> DataFrame:
    """Distinct raw period labels that read as quarters, with year, quarter and period_idx (0-based
    rank of the quarter among all quarters present). Parsing runs once per distinct label."""
    year, quarter = quarter_of(normalize_label("period_label"))
    labels = (sku.select("period_label").distinct()
              .select("period_label", year.alias("period_year"), quarter.alias("period_quarter"))
              .where(F.col("period_quarter").isNotNull()))
    w = Window.orderBy("period_year", "period_quarter")
    return labels.withColumn("period_idx", (F.dense_rank().over(w) - 1).cast("int"))


def with_quarter(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach period_year, period_quarter and period_idx by raw label; rows without a quarter go."""
    return rows.join(labels, "period_label")


def clean_feed(sku: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """The feed with repeats removed, keys cleaned and quarters attached.

    Rows sharing rec_id are whole-row copies, so a hash ``distinct`` over the needed columns removes
    them (with map-side partial aggregation). Adds no_sales: the trimmed mark is non-empty."""
    cols = list(dict.fromkeys(["rec_id", *columns]))
    rows = sku.select(*cols).distinct()
    out = with_quarter(rows, quarter_labels(sku))
    if "category" in cols:
        out = out.withColumn("category", F.lower(utrim("category")))
    if "model_line" in cols:
        out = out.withColumn("model_line", utrim("model_line"))
    return out.withColumn("no_sales", F.coalesce(F.length(utrim("mark")) > 0, F.lit(False)))


def portfolio_facts(sku: DataFrame) -> DataFrame:
    """One row per (category, model_line, period_idx) with summed units, revenue and margin over rows
    that have sales, and status 'no_sales' when every row of the item-quarter is a no-sales row."""
    feed = clean_feed(sku, ["category", "model_line", "period_label", "units", "revenue", "margin", "mark"])
    sold = ~F.col("no_sales")
    return (feed.groupBy(*ITEM_PERIOD, "period_year", "period_quarter")
            .agg(F.sum(F.when(sold, F.col("units"))).alias("units"),
                 F.sum(F.when(sold, F.col("revenue"))).cast("decimal(18,2)").alias("revenue"),
                 F.sum(F.when(sold, F.col("margin"))).cast("decimal(18,2)").alias("margin"),
                 F.count_if(sold).alias("__sold"))
            .withColumn("status", F.when(F.col("__sold") == 0, F.lit("no_sales")))
            .select("category", "model_line", "period_year", "period_quarter", "period_idx",
                    "units", "revenue", "margin", "status"))


def selling(facts: DataFrame) -> DataFrame:
    """Item-quarters that count in totals: not no-sales and with a revenue value."""
    return facts.where(F.col("status").isNull() & F.col("revenue").isNotNull())


def revenue_share(facts: DataFrame) -> DataFrame:
    """Each selling item's part of its quarter's revenue over all categories; null for a zero total.

    Quarter totals are an aggregate with one row per quarter, joined back."""
    rows = selling(facts)
    totals = (rows.groupBy("period_idx")
              .agg(F.sum("revenue").cast("decimal(20,2)").alias("period_total")))
    share = F.try_divide(F.col("revenue").cast("double"), F.col("period_total").cast("double"))
    return (rows.join(totals, "period_idx")
            .select(*ITEM_PERIOD, "revenue", "period_total",
                    F.when(F.col("period_total") != 0, share).alias("share")))


def period_growth(facts: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """Growth of revenue and units, and change of share, against the same item's previous quarter.

    'Previous' is period_idx - 1. An absent or no-sales previous row counts as 0,
    and so does a null measure of another. The previous row is
    found by an equi-join on the item and the shifted index, which spreads by item, not by quarter."""
    shares = shares if shares is not None else revenue_share(facts)
    cur = (selling(facts).where(F.col("period_idx") >= 1)
           .join(shares.select(*ITEM_PERIOD, "share"), ITEM_PERIOD, "left"))
    prev = (facts.where(F.col("status").isNull())
            .join(shares.select(*ITEM_PERIOD, "share"), ITEM_PERIOD, "left")
            .select(*ITEM, (F.col("period_idx") + 1).alias("period_idx"),
                    F.col("revenue").alias("__prev_revenue"), F.col("units").alias("__prev_units"),
                    F.col("share").alias("__prev_share")))
    j = cur.join(prev, ITEM_PERIOD, "left")
    prev_rev = F.coalesce(F.col("__prev_revenue"), F.lit(0).cast("decimal(18,2)"))
    prev_units = F.coalesce(F.col("__prev_units"), F.lit(0.0))
    prev_share = F.coalesce(F.col("__prev_share"), F.lit(0.0))
    return j.select(
        *ITEM_PERIOD,
        prev_rev.cast("decimal(18,2)").alias("prev_revenue"),
        F.when(prev_rev != 0, F.col("revenue").cast("double") / prev_rev.cast("double") - 1)
        .alias("revenue_growth"),
        F.when(prev_units != 0, F.col("units") / prev_units - 1).alias("units_growth"),
        (F.col("share") - prev_share).alias("share_change"))


def abc_classify(facts: DataFrame, a: float = 0.80, b: float = 0.95,
                 keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """ABC class per (category, quarter) by cumulative revenue share, largest revenue first, ties by
    model_line. The running sum includes the current item; cut-offs compare exact decimals. ``keep`` stores the
    rows once in their order."""
    rows = selling(facts).select(*ITEM_PERIOD, "revenue")
    cum = running_sum_desc(rows, ["category", "period_idx"], "revenue", "model_line",
                           cum_col="__cum", total_col="__total", write=keep)
    a_pct = F.lit(int(round(a * 100)))
    b_pct = F.lit(int(round(b * 100)))
    cls = (F.when(F.col("__cum") * 100 <= F.col("__total") * a_pct, "A")
           .when(F.col("__cum") * 100 <= F.col("__total") * b_pct, "B")
           .otherwise("C"))
    return cum.select(*ITEM_PERIOD, "revenue",
                      F.try_divide(F.col("__cum").cast("double"), F.col("__total").cast("double"))
                      .alias("cum_share"),
                      cls.alias("abc_class"))


def median_share_threshold(shares: DataFrame) -> DataFrame:
    """Exact median share over the selling items of each quarter: the BCG split line."""
    return (exact_median(shares, ["period_idx"], "share", out_col="median_share", count_col="n_items")
            .select("period_idx", F.col("n_items").cast("long"), "median_share"))


def approx_median_share(shares: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Per-quarter median share from a quantile sketch (rank error within ``relative_error`` of the
    count); the count itself is exact. One pass, bounded memory per quarter."""
    accuracy = max(100, int(round(1.0 / relative_error)))
    return (shares.where(F.col("share").isNotNull())
            .groupBy("period_idx")
            .agg(F.count("share").alias("n_items"),
                 F.percentile_approx("share", 0.5, accuracy).alias("approx_median")))


def bcg_classify(shares: DataFrame, growth: DataFrame, medians: DataFrame) -> DataFrame:
    """Growth-share class per item and quarter. Above means share > the quarter's median; rising
    means share_change > 0. The first quarter has no class."""
    above = F.col("share") > F.col("median_share")
    rising = F.col("share_change") > 0
    name = F.lit(None).cast("string")
    code = F.lit(None).cast("int")
    for (is_above, is_rising), (cls, num) in BCG_CLASSES.items():
        cond = (above if is_above else ~above) & (rising if is_rising else ~rising)
        name = F.when(cond, F.lit(cls)).otherwise(name)
        code = F.when(cond, F.lit(num)).otherwise(code)
    first = F.col("period_idx") == 0
    return (shares.where(F.col("share").isNotNull()).select(*ITEM_PERIOD, "share")
            .join(growth.select(*ITEM_PERIOD, "share_change"), ITEM_PERIOD, "left")
            .join(medians.select("period_idx", "median_share"), "period_idx", "left")
            .select(*ITEM_PERIOD, "share", "share_change",
                    F.when(~first, name).alias("bcg_class"),
                    F.when(~first, code).cast("int").alias("bcg_code")))


def class_transitions(bcg: DataFrame, from_class: str = "Dog", to_class: str = "Cash cow") -> DataFrame:
    """Items in ``from_class`` at quarter p and ``to_class`` at p + 1."""
    a = bcg.where(F.col("bcg_class") == from_class).select(*ITEM, F.col("period_idx").alias("from_period_idx"))
    b = (bcg.where(F.col("bcg_class") == to_class)
         .select(*ITEM, (F.col("period_idx") - 1).alias("from_period_idx")))
    return (a.join(b, ITEM + ["from_period_idx"])
            .select(*ITEM, "from_period_idx", (F.col("from_period_idx") + 1).alias("to_period_idx")))


def top_revenue_items(facts: DataFrame, year: int | None = None, quarter: int | None = None,
                      n: int = 5) -> DataFrame:
    """The n selling items with the highest revenue in one quarter (default the latest present),
    ties by category then model_line. Planned as a partial top-n per task, then one small merge."""
    rows = selling(facts)
    if year is not None and quarter is not None:
        rows = rows.where((F.col("period_year") == year) & (F.col("period_quarter") == quarter))
    else:
        latest = facts.agg(F.max("period_idx").alias("period_idx"))
        rows = rows.join(F.broadcast(latest), "period_idx")
    top = rows.orderBy(F.col("revenue").desc(), "category", "model_line").limit(n)
    w = Window.orderBy(F.col("revenue").desc(), "category", "model_line")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category", "model_line", "revenue")


def period_trends(sku: DataFrame) -> DataFrame:
    """Units, revenue and margin per quarter by category, by channel and company-wide, in one
    grouping-sets aggregate (one shuffle, partial aggregation before it)."""
    feed = (clean_feed(sku, ["category", "channel", "period_label", "units", "revenue", "margin", "mark"])
            .where(~F.col("no_sales"))
            .withColumn("channel", utrim("channel")))
    agg = (feed.groupingSets([["period_idx", "category"], ["period_idx", "channel"], ["period_idx"]],
                             "period_idx", "category", "channel")
           .agg(F.sum("units").alias("units"),
                F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                F.sum("margin").cast("decimal(20,2)").alias("margin"),
                F.grouping_id().alias("__gid")))
    # grouping_id bits, left to right: period_idx, category, channel (1 = rolled up).
    dim = (F.when(F.col("__gid") == 1, "category").when(F.col("__gid") == 2, "channel").otherwise("total"))
    value = (F.when(F.col("__gid") == 1, F.col("category")).when(F.col("__gid") == 2, F.col("channel")))
    return agg.select(dim.alias("dim"), value.alias("dim_value"), F.col("period_idx").cast("int"),
                      "units", "revenue", "margin")


def half_year_trends(sku: DataFrame) -> DataFrame:
    """Units, revenue and margin per half-year, by category and for all categories together (null category),
    with each category's part of the revenue and growth against the half-year before. Quarters and months count
    for the half-year that contains them; rows with a marker and unreadable labels are left out."""
    rows = (sku.select("rec_id", "category", "period_label", "units", "revenue", "margin", "mark").distinct()
            .where(~F.coalesce(F.length(utrim("mark")) > 0, F.lit(False)))
            .select(F.lower(utrim("category")).alias("category"), "units", "revenue", "margin",
                    parse_period("period_label")["period_start"].alias("start"))
            .where("start is not null")
            .withColumn("year", F.year("start")).withColumn("half", F.when(F.month("start") <= 6, 1).otherwise(2)))
    sums = (rows.groupingSets([["year", "half", "category"], ["year", "half"]], "year", "half", "category")
            .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("margin").cast("decimal(20,2)").alias("margin"), F.grouping("category").alias("is_total"))
            .withColumn("place", F.col("year") * 2 + F.col("half")))
    before = Window.partitionBy("is_total", "category").orderBy("place").rangeBetween(-1, -1)
    revenue, total = F.col("revenue").cast("double"), F.max(F.when(F.col("is_total") == 1, F.col("revenue")))

    def growth(measure: str) -> Column:
        now, last = F.col(measure).cast("double"), F.max(measure).over(before).cast("double")
        return F.when(last != 0, now / last - 1).alias(f"{measure}_growth")

    total = total.over(Window.partitionBy("place")).cast("double")
    return sums.select("category", "year", "half", "units", "revenue", "margin",
                       F.when(total != 0, revenue / total).alias("revenue_share"), growth("revenue"), growth("units"))


def sheet_portfolios(long_rows: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classify the long rows of ``unpivot_periods``, every sheet as a portfolio of its own.

    Sheets get ranges of quarter numbers that never touch, so the rules for one feed serve for all sheets at once:
    totals, medians and previous quarters stay within a sheet. Null items and categories are values like any other.
    ``keep`` stores a table that several steps read."""
    year, quarter = quarter_of(normalize_label("period"))
    sheet, span = ["workbook", "sheet"], 1 << 16
    rows = long_rows.withColumn("place", year * 4 + quarter).where("place is not null")
    quarters = rows.select(*sheet, "place").distinct().withColumn(
        "rank", (F.row_number().over(Window.partitionBy(*sheet).orderBy("place")) - 1).cast("int"))
    sheets = ordinal_rank(quarters.select(*sheet).distinct().withColumn("name", F.struct(*sheet)), "name", "number")
    quarters = keep(quarters.join(sheets.select(*sheet, "number"), sheet)
                    .withColumn("period_idx", F.col("number") * span + F.col("rank") + 1).drop("number"))

    def value(name: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), name), F.lit(""))

    money = F.col("revenue").cast("decimal(18,2)")
    facts = keep(rows.join(quarters, [*sheet, "place"])
                 .groupBy(value("category").alias("category"), value("item").alias("model_line"), "period_idx")
                 .agg(F.sum("units").alias("units"), F.sum(money).cast("decimal(18,2)").alias("revenue"),
                      F.count("status").alias("marked"))
                 .withColumn("status", F.when(F.col("revenue").isNull() & (F.col("marked") > 0), "no_sales")))
    first = F.col("rank") == 0
    return (portfolio_classification(facts, keep=keep).join(quarters, "period_idx")
            .select(*sheet, *[F.when(F.col(c) != "", F.substr(F.col(c), F.lit(2))).alias(n)
                              for c, n in (("category", "category"), ("model_line", "item"))],
                    F.col("rank").alias("period_idx"), "revenue", "status", "share", "abc_class",
                    F.when(~first, F.col("bcg_class")).alias("bcg_class"), F.when(~first, F.col("bcg_code")).alias("bcg_code")))


def exclude_sentinels(sku: DataFrame, sentinels: Sequence[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Raw feed rows whose marker, trimmed, is null or not a sentinel. Null markers always survive
    (a plain ``!=`` would drop them)."""
    mark = utrim("mark")
    return sku.where(F.col("mark").isNull() | ~mark.isin(list(sentinels)))


def portfolio_classification(facts: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every item-quarter of the facts with revenue, status, share, ABC and BCG classes (null where a
    rule leaves no value); a left join, so it has exactly as many rows as the facts.

    ``keep`` may store the share table once (it feeds growth, medians and BCG), and the ordered rows of the ABC classes."""
    shares = revenue_share(facts)
    if keep is not None:
        shares = keep(shares)
    growth = period_growth(facts, shares)
    medians = median_share_threshold(shares)
    abc = abc_classify(facts, keep=keep or materialize)
    bcg = bcg_classify(shares, growth, medians)
    return (facts.select(*ITEM_PERIOD, "revenue", "status")
            .join(shares.select(*ITEM_PERIOD, "share"), ITEM_PERIOD, "left")
            .join(abc.select(*ITEM_PERIOD, "abc_class"), ITEM_PERIOD, "left")
            .join(bcg.select(*ITEM_PERIOD, "bcg_class", "bcg_code"), ITEM_PERIOD, "left")
            .select(*ITEM_PERIOD, "revenue", "status", "share", "abc_class", "bcg_class", "bcg_code"))


def row_documents(classified: DataFrame) -> DataFrame:
    """One search sentence per selling item-quarter, with a SHA-256 content hash for change detection.

    ``classified`` also has the columns units, period_year and period_quarter of the facts. The sentence names year and quarter, so
    it stays the same when an older quarter arrives later."""
    text = F.format_string("Category %s, model line %s, quarter %d of %d: %s units, revenue %s",
                           F.col("category"), F.col("model_line"), F.col("period_quarter"), F.col("period_year"),
                           F.coalesce(F.col("units").cast("string"), F.lit("n/a")),
                           F.col("revenue").cast("decimal(18,2)").cast("string"))
    return (classified.where(F.col("status").isNull())
            .withColumn("text", text)
            .select(*ITEM_PERIOD, "text", F.sha2("text", 256).alias("content_hash"),
                    "abc_class", "bcg_class"))


def classification_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose revenue, status, ABC or BCG class differ between two classified tables (null equals
    null): 'added', 'removed' or 'changed'. Unchanged keys never appear."""
    cols = ["revenue", "status", "abc_class", "bcg_class"]
    o = old.select(*ITEM_PERIOD, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("o_here"))
    n = new.select(*ITEM_PERIOD, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("n_here"))
    j = o.join(n, ITEM_PERIOD, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (F.when(F.col("o_here").isNull(), "added")
              .when(F.col("n_here").isNull(), "removed")
              .when(~same, "changed"))
    return j.select(*ITEM_PERIOD, change.alias("change")).where(F.col("change").isNotNull())


def period_labels(sku: DataFrame) -> DataFrame:
    """Every distinct raw period label with its grain, year, number within the year and start date."""
    p = parse_period("period_label")
    return (sku.select("period_label").distinct()
            .select("period_label", p.grain.alias("grain"), p.year.alias("year"),
                    p.number.alias("number"), p.period_start.alias("period_start")))


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Units and revenue per category and month from dated sales, and per month for the whole company (category null).

    ``sales`` has category, sold_on, units and revenue; rows without a date are left out. ``month_growth`` and ``year_growth`` compare
    revenue with the calendar month before and with the same month a year earlier. They are null if either is absent, null or the
    earlier one 0. ``company_growth`` is the company's month_growth."""
    # Decimal sums are the same in every order of the rows.
    exact = {c: F.col(c).cast("decimal(24,6)") for c in ("units", "revenue")}
    dated = sales.where(F.col("sold_on").isNotNull()).withColumn("month", F.trunc("sold_on", "month")).withColumns(exact)
    # A category's months are few, so the company's rows come from them, and earlier months are joined, not looked up by window.
    by_category = dated.groupBy("category", "month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    company = (by_category.groupBy("month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
               .select(F.lit(None).cast("string").alias("category"), "month", "units", "revenue"))
    rows = by_category.unionByName(company).withColumns({c: F.col(c).cast("double") for c in exact})

    def growth(months: int, name: str, out: DataFrame) -> DataFrame:
        earlier = rows.select(F.col("category").alias("c"), F.add_months("month", months).alias("m"), F.col("revenue").alias("before"))
        change = F.when(F.col("before") != 0, F.col("revenue") / F.col("before") - 1)
        return (out.join(earlier, F.col("category").eqNullSafe(F.col("c")) & (F.col("month") == F.col("m")), "left")
                .withColumn(name, change.cast("double")).drop("c", "m", "before"))

    grown = growth(12, "year_growth", growth(1, "month_growth", rows))
    whole = grown.where(F.col("category").isNull()).select("month", F.col("month_growth").alias("company_growth"))
    return (grown.join(whole, "month", "left")
            .select("category", "month", "units", "revenue", "month_growth", "year_growth", "company_growth"))
