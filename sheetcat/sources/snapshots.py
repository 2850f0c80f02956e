"""Run-stamped snapshots: each stage's output is kept under its run id, and readers take the newest
run per source. Partitioning by run lets a reader prune to the runs it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_snapshot(df: DataFrame, path: str, run_col: str = "run_id", fmt: str = "parquet") -> None:
    """Append ``df`` partitioned by run. Re-writing the same run replaces only that run's folder."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).format(fmt).save(path))


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", run_col: str = "run_id") -> DataFrame:
    """All runs. Run ids are read as the text they were written as, '0009' included."""
    found = spark.read.format(fmt).load(path).schema
    schema = StructType([StructField(f.name, StringType()) if f.name == run_col else f for f in found])
    return spark.read.schema(schema).format(fmt).load(path)


def latest_snapshot(df: DataFrame, keys: Sequence[str], run_col: str = "run_id") -> DataFrame:
    """Rows of the newest run (greatest run id in code-point order) per source key, repeats once."""
    newest = df.groupBy(*keys).agg(F.max(run_col).alias(run_col))
    return df.join(newest, [*keys, run_col], "left_semi").distinct()
