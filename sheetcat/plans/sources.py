"""Ingestion jobs over uploaded workbook files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheetcat.session import new_output_dir
from sheetcat.sources import workbooks as wb
from sheetcat.sources.tables import load


def ingest_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every uploaded file once; write the cells table, the merged ranges as a side output and
    the quarantined files with reasons; return the cells as written."""
    out = out_dir or new_output_dir(spark, "ingest_workbooks")
    decoded = wb.decode_blobs(load(spark, tables_dir, "workbook_blobs"))
    wb.quarantine_of(decoded).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    wb.merges_of(decoded).write.mode("overwrite").parquet(os.path.join(out, "merges"))
    wb.cells_of(decoded).write.mode("overwrite").parquet(os.path.join(out, "cells"))
    return spark.read.parquet(os.path.join(out, "cells"))


def workbook_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    blobs = load(spark, tables_dir, "workbook_blobs")
    return wb.manifest(blobs, wb.decode_blobs(blobs))


def read_merged_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.merges_of(wb.decode_blobs(load(spark, tables_dir, "workbook_blobs")))
