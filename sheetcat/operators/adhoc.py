"""Ad hoc SQL over cleaned tables, with a cap on the rows returned.

Tables are registered as temporary views under the given names and the statement goes to Catalyst
like any other query, so filters, projections and the cap itself are pushed down. The cap is applied
as a limit on the plan, never by collecting a larger result first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MAX_ROWS = 10_000


def query_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Run ``sql`` over ``tables`` (view name -> DataFrame) and return at most ``max_rows`` rows."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql).limit(max_rows)
