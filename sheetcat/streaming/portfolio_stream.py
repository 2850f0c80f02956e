"""The classified portfolio table kept current while the raw feed arrives as a stream.

Each micro-batch of raw feed rows is stored by quarter and batch id (a batch replayed after a restart
replaces its own files instead of counting twice). The batch decides which quarters must be reclassified:

- the quarters its rows fall in, since their totals, shares, medians and ABC classes change;
- the quarter after each of them, whose growth and growth-share class look back at it;
- when the batch brings a quarter not seen before, every quarter from that one on, because the
  0-based quarter index of all later quarters shifts.

Only those quarters, and the one before each, are read from the stored feed: the others are pruned by folder.
They are written with dynamic partition overwrite, so untouched quarters are neither read nor rewritten.
After the whole feed has arrived the table equals the batch classification of the whole feed; late rows
simply make their quarter and the next one affected again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetcat.operators import portfolio as pf
from sheetcat.session import WorkTables, path_exists

CLASSIFIED_COLUMNS = ["category", "model_line", "period_idx", "revenue", "status", "share",
                      "abc_class", "bcg_class", "bcg_code"]


class PortfolioRefresher:
    """foreachBatch handler that upserts the affected quarters of the classified table."""

    def __init__(self, out_dir: str):
        self.feed_dir = os.path.join(out_dir, "feed")
        self.table_dir = os.path.join(out_dir, "classified")
        self.periods_dir = os.path.join(out_dir, "periods")

    def _known_periods(self, spark: SparkSession) -> set[tuple[int, int]]:
        if not path_exists(spark, os.path.join(self.periods_dir, "_SUCCESS")):
            return set()
        return {(r["period_year"], r["period_quarter"]) for r in spark.read.parquet(self.periods_dir).collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Quarters are bounded by the calendar, so they are few whatever the size of the feed.
        labels = pf.quarter_labels(batch).drop("period_idx").cache()
        touched = {(r["period_year"], r["period_quarter"]) for r in labels.collect()}
        (batch.join(labels, "period_label").withColumnsRenamed({"period_year": "of_year", "period_quarter": "of_quarter"})
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("of_year", "of_quarter", "batch_id").parquet(self.feed_dir))
        labels.unpersist()
        known = self._known_periods(spark)
        quarters = sorted(known | touched)
        idx_of = {q: i for i, q in enumerate(quarters)}
        affected = {i for q in touched for i in (idx_of[q], idx_of[q] + 1) if i < len(quarters)}
        if touched - known:
            affected.update(range(min(idx_of[q] for q in touched - known), len(quarters)))
        if not affected:
            return
        needed = sorted(affected | {i - 1 for i in affected if i > 0})
        feed = (spark.read.parquet(self.feed_dir)
                .where((F.col("of_year") * 4 + F.col("of_quarter")).isin([quarters[i][0] * 4 + quarters[i][1] for i in needed]))
                .select(*batch.columns))
        periods = spark.createDataFrame([(*q, i) for q, i in idx_of.items()], "period_year int, period_quarter int, period_idx int")
        tables = WorkTables(spark)
        facts = tables.write(pf.portfolio_facts(feed).drop("period_idx").join(periods, ["period_year", "period_quarter"]))
        classified = (pf.portfolio_classification(facts, keep=tables.write)
                      .where(F.col("period_idx").isin(sorted(affected))).select(*CLASSIFIED_COLUMNS))
        (classified.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period_idx").parquet(self.table_dir))
        tables.drop()
        periods.drop("period_idx").coalesce(1).write.mode("overwrite").parquet(self.periods_dir)


def start_refresh(feed_stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream writing under ``out_dir``; restarting with the same folder resumes from
    its checkpoint."""
    writer = (feed_stream.writeStream.foreachBatch(PortfolioRefresher(out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_classified(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "classified")).select(*CLASSIFIED_COLUMNS)
