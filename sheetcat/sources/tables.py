"""Reading the stored tables of a workload folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheetcat.session import is_dir


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Filters and projections applied later are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of the folder as a file stream: every file already there, then each new file as it
    arrives. The schema is taken from the stored table, as a stream source needs it up front.

    A table stored as a folder is streamed as is. The file stream source only lists folders, so a
    table stored as a single file is addressed by a glob pattern that matches exactly that file."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if is_dir(spark, path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
