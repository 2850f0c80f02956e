"""Pending review groups kept current while review answers arrive as a stream.

The only state the result needs is the set of (workbook, group_key) pairs that have any answer.
The stream de-duplicates answers on that pair and appends each new pair once to a Parquet table. The
file sink commits each micro-batch exactly once against its checkpoint, so a restarted query neither
loses nor repeats answers, and repeated answers never reach the table. Pending groups are the review
groups with no row in that table: an anti-join that also ignores answers for groups no finding forms.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheetcat.operators import review as rv

ANSWER_KEY = ["workbook", "group_key"]


def start_answered_keys(answers_stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the answered (workbook, group_key) table under ``out_dir``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps running
    and picks up new answer files as they land. Restarting with the same ``out_dir`` resumes from
    its checkpoint."""
    writer = (answers_stream.select(*ANSWER_KEY).dropDuplicates(ANSWER_KEY)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(out_dir, "answered"))


def answered_keys(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answered keys written so far (each pair once)."""
    return spark.read.parquet(os.path.join(out_dir, "answered"))


def pending_from_answered(groups: DataFrame, answered: DataFrame) -> DataFrame:
    """Review groups with no answered key: the same rows as ``pending_reviews`` over all answers."""
    return rv.pending_reviews(groups, answered)
