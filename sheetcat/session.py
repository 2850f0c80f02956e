"""Session helpers: where shared job output goes, and the settings a job expects."""

from __future__ import annotations

import os
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Without that setting it is a folder of the warehouse, which
    all executors share as well.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sheetcat"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "sheetcat-out", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from the written copy.

    Used where several outputs derive from one intermediate table: the source is scanned and shuffled
    once, later stages read the stored columns (with pruning and pushed filters), and a lost executor
    does not force recomputation from the raw input.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


class WorkTables:
    """Tables that one job writes for itself under the shared folder and deletes once its result no longer reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def write(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Like ``materialize``, for a table that ``drop`` deletes."""
        path = new_output_dir(self._spark, name)
        df.write.mode("error").parquet(path)
        self._paths.append(path)
        return self._spark.read.parquet(path)

    def drop(self) -> None:
        """Delete the tables that ``write`` made."""
        while self._paths:
            path, fs = _hadoop_path(self._spark, self._paths.pop())
            fs.delete(path, True)


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value into Python tasks, so executors run them
    without having this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object stores)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
