"""Portfolio jobs: each reads the sales feed from a folder of tables and returns or writes its result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.functions.text import utrim
from sheetcat.operators import portfolio as pf
from sheetcat.session import materialize, new_output_dir
from sheetcat.sources.tables import load

DEFAULT_REFRESH_CUTOFF = dt.datetime.fromisoformat(pf.DEFAULT_REFRESH_CUTOFF)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts stored once per job: every later operator reads the stored copy instead of rescanning
    and re-aggregating the feed."""
    return materialize(pf.portfolio_facts(load(spark, tables_dir, "sku_periods")))


def _shares(facts: DataFrame) -> DataFrame:
    return materialize(pf.revenue_share(facts))


def portfolio_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean long portfolio table, one row per item and quarter."""
    return pf.portfolio_facts(load(spark, tables_dir, "sku_periods"))


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.revenue_share(_facts(spark, tables_dir))


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir)
    return pf.period_growth(facts, _shares(facts))


def abc_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.abc_classify(_facts(spark, tables_dir))


def median_share_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.median_share_threshold(_shares(_facts(spark, tables_dir)))


def approx_median_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_median_share(_shares(_facts(spark, tables_dir)))


def bcg_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir)
    shares = _shares(facts)
    return pf.bcg_classify(shares, pf.period_growth(facts, shares), pf.median_share_threshold(shares))


def class_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.class_transitions(bcg_classify(spark, tables_dir))


def top_revenue_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.top_revenue_items(_facts(spark, tables_dir))


def period_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.period_trends(load(spark, tables_dir, "sku_periods"))


def half_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.half_year_trends(load(spark, tables_dir, "sku_periods"))


def exclude_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.exclude_sentinels(load(spark, tables_dir, "sku_periods"))


def parse_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.period_labels(load(spark, tables_dir, "sku_periods"))


CLASSIFIED_COLUMNS = ["category", "model_line", "period_idx", "revenue", "status", "share",
                      "abc_class", "bcg_class", "bcg_code"]


def write_classified(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a classified table partitioned by quarter index. With dynamic partition overwrite, only
    the quarters present in ``df`` are replaced."""
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_idx").parquet(path))


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLASSIFIED_COLUMNS)


def portfolio_classification(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every item-quarter, write the table partitioned by quarter, and return it as written."""
    out = out_dir or new_output_dir(spark, "portfolio_classification")
    write_classified(pf.portfolio_classification(_facts(spark, tables_dir), keep=materialize), out)
    return read_classified(spark, out)


def row_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir)
    classified = pf.portfolio_classification(facts, keep=materialize).join(
        facts.select(*pf.ITEM_PERIOD, "units", "period_year", "period_quarter"), pf.ITEM_PERIOD)
    return pf.row_documents(classified)


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales by the type of the part sold; parts without a type, or not listed, are 'unknown'."""
    kind = F.lower(utrim("p_type"))
    parts = load(spark, tables_dir, "part").select(F.col("p_partkey").alias("l_partkey"), F.when(kind != "", kind).alias("category"))
    sales = load(spark, tables_dir, "lineitem").select(
        "l_partkey", F.col("l_shipdate").cast("date").alias("sold_on"), F.col("l_quantity").alias("units"), F.col("l_extendedprice").alias("revenue"))
    return pf.monthly_trends(sales.join(parts, "l_partkey", "left").withColumn("category", F.coalesce("category", F.lit("unknown"))))


def refresh_changed(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_REFRESH_CUTOFF,
                    out_dir: str | None = None) -> DataFrame:
    """Compare the classification before and after rows loaded later than ``cutoff`` and return the
    item-quarters that changed. The classified table written for the old state then gets only the
    changed quarters overwritten with their new rows."""
    sku = load(spark, tables_dir, "sku_periods")
    old = pf.portfolio_classification(
        materialize(pf.portfolio_facts(sku.where(F.col("loaded_at") <= F.lit(cutoff)))), keep=materialize)
    new = materialize(pf.portfolio_classification(materialize(pf.portfolio_facts(sku)), keep=materialize))
    out = out_dir or new_output_dir(spark, "refresh_changed")
    table = os.path.join(out, "classified")
    write_classified(old, table)
    changes_path = os.path.join(out, "changes")
    pf.classification_changes(read_classified(spark, table), new).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    changed_periods = changes.select("period_idx").distinct()
    write_classified(new.join(F.broadcast(changed_periods), "period_idx", "left_semi")
                     .select(*CLASSIFIED_COLUMNS), table)
    return changes


def quarterly_refresh_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw feed into the classified table, upserting only the quarters each micro-batch
    affects, and return the table once everything that has arrived is processed. Calling it again
    with the same ``out_dir`` resumes from the checkpoint and processes only new feed files."""
    from sheetcat.sources.tables import read_stream
    from sheetcat.streaming import portfolio_stream as ps

    out = out_dir or new_output_dir(spark, "quarterly_refresh_stream")
    ps.start_refresh(read_stream(spark, tables_dir, "sku_periods"), out).awaitTermination()
    return ps.read_classified(spark, out)


# Revenue and class mix per category and quarter: an example of the questions users ask.
CATEGORY_MIX_SQL = """
SELECT category, period_idx, count(*) AS items, sum(revenue) AS revenue,
       count_if(abc_class = 'A') AS a_items, count_if(bcg_class = 'Star') AS stars
FROM classified
GROUP BY category, period_idx
ORDER BY period_idx, revenue DESC NULLS LAST, category
"""


def query_tables(spark: SparkSession, tables_dir: str, sql: str = CATEGORY_MIX_SQL) -> DataFrame:
    """Ad hoc SQL over the cleaned portfolio tables ('facts' and 'classified') with the result cap."""
    from sheetcat.operators.adhoc import query_tables as run

    facts = _facts(spark, tables_dir)
    classified = pf.portfolio_classification(facts, keep=materialize)
    return run(spark, {"facts": facts, "classified": classified}, sql)
