"""Streaming refreshes reach the batch result after the whole input has arrived, in several files,
with late and repeated rows, and after a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sheetcat.operators import portfolio as pf
from sheetcat.streaming import portfolio_stream as ps
from tests.oracle import rows_of


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_portfolio_stream_matches_batch_with_late_rows_and_restart(spark, data_root, scratch):
    sku = spark.read.parquet(os.path.join(data_root, "sf0.001", "sku_periods.parquet"))
    feed_dir = os.path.join(scratch, "feed")
    # One file per load month, in load order: rows loaded months after their quarter arrive late.
    months = sorted(r[0] for r in sku.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    for i, m in enumerate(months[:-1]):
        sku.where(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.parquet(
            os.path.join(feed_dir, f"part={i:03d}"))
    out = os.path.join(scratch, "out")
    ps.start_refresh(_stream(spark, feed_dir + "/*", sku.schema), out).awaitTermination()
    # The last month arrives after a restart, together with a repeat of the first file.
    sku.where(F.date_format("loaded_at", "yyyy-MM") == months[-1]).coalesce(1).write.parquet(
        os.path.join(feed_dir, f"part={len(months) - 1:03d}"))
    sku.where(F.date_format("loaded_at", "yyyy-MM") == months[0]).coalesce(1).write.parquet(
        os.path.join(feed_dir, "part=999"))
    ps.start_refresh(_stream(spark, feed_dir + "/*", sku.schema), out).awaitTermination()
    want = pf.portfolio_classification(pf.portfolio_facts(sku))
    assert rows_of(ps.read_classified(spark, out), ps.CLASSIFIED_COLUMNS) == rows_of(want, ps.CLASSIFIED_COLUMNS)
