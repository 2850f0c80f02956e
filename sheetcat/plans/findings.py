"""Analysis and review jobs over stored provider replies, findings, override rules and answers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.operators import contracts as ct
from sheetcat.operators import findings as fd
from sheetcat.operators import review as rv
from sheetcat.session import materialize, new_output_dir
from sheetcat.sources import snapshots as snap
from sheetcat.sources.tables import load


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.route_findings(load(spark, tables_dir, "finding_log"), load(spark, tables_dir, "finding_overrides"))


def route_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(spark, tables_dir).drop("model", "evidence", "created_at")


def pick_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.pick_winner(_routed(spark, tables_dir))


def group_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.group_review_queue(_routed(spark, tables_dir))


def pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.pending_reviews(rv.group_review_queue(_routed(spark, tables_dir)),
                              load(spark, tables_dir, "review_answers"))


def apply_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.apply_review_decisions(_routed(spark, tables_dir), load(spark, tables_dir, "review_answers"))


def review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_stats(rv.group_review_queue(_routed(spark, tables_dir)),
                           load(spark, tables_dir, "review_answers"))


def parse_model_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every stored reply; write the findings and the quarantined replies (with reasons) side
    by side, and return the findings as written."""
    out = out_dir or new_output_dir(spark, "parse_model_responses")
    found, quarantine = fd.parse_model_responses(load(spark, tables_dir, "model_responses"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    found.write.mode("overwrite").parquet(os.path.join(out, "findings"))
    return spark.read.parquet(os.path.join(out, "findings"))


def validate_findings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the findings of all stored replies; write the violations beside the findings and return them."""
    out = out_dir or new_output_dir(spark, "validate_findings")
    found = parse_model_responses(spark, tables_dir, out)
    ct.validate_findings(found).write.mode("overwrite").parquet(os.path.join(out, "violations"))
    return spark.read.parquet(os.path.join(out, "violations"))


SNAPSHOT_COLUMNS = ["workbook", "run_id", "provider", "response_id", "seq", "finding_type", "sheet", "field",
                    "hypothesis", "confidence"]


def snapshot_stage_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the finding log as run-stamped snapshots, then read back the newest run per workbook."""
    out = out_dir or new_output_dir(spark, "snapshots")
    snap.write_snapshot(load(spark, tables_dir, "finding_log").select(*SNAPSHOT_COLUMNS), out)
    return snap.latest_snapshot(snap.read_snapshot(spark, out), ["workbook"]).select(*SNAPSHOT_COLUMNS)


def validate_nav_hints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every hint-contract violation and write the list beside the hints."""
    out = out_dir or new_output_dir(spark, "nav_hint_violations")
    ct.validate_nav_hints(load(spark, tables_dir, "nav_hints")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def review_round(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One review round: group the queued findings, skip groups already answered, apply the stored
    answers, and report per-workbook counts. Writes the pending groups and the updated findings;
    returns the counts joined with the number of groups still pending."""
    out = out_dir or new_output_dir(spark, "review_round")
    routed = materialize(_routed(spark, tables_dir), "routed")
    answers = load(spark, tables_dir, "review_answers")
    groups = materialize(rv.group_review_queue(routed), "groups")
    pending = rv.pending_reviews(groups, answers)
    pending.write.mode("overwrite").parquet(os.path.join(out, "pending"))
    rv.apply_review_decisions(routed, answers).write.mode("overwrite").parquet(os.path.join(out, "findings"))
    left = (spark.read.parquet(os.path.join(out, "pending")).groupBy("workbook")
            .agg(F.count("*").alias("groups_pending")))
    return (rv.review_stats(groups, answers).join(left, "workbook", "left")
            .withColumn("groups_pending", F.coalesce("groups_pending", F.lit(0)).cast("long")))


def review_answers_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored review answers into the answered-keys table and return the review groups
    still pending. Calling it again with the same ``out_dir`` resumes from the checkpoint."""
    from sheetcat.sources.tables import read_stream
    from sheetcat.streaming import review_stream as rs

    out = out_dir or new_output_dir(spark, "review_answers_stream")
    rs.start_answered_keys(read_stream(spark, tables_dir, "review_answers"), out).awaitTermination()
    groups = rv.group_review_queue(_routed(spark, tables_dir))
    return rs.pending_from_answered(groups, rs.answered_keys(spark, out))


def annotate_with_model(spark: SparkSession, tables_dir: str, call=None) -> DataFrame:
    """Ask for a labelling reply for every (workbook, stage, provider, model) seen in the stored
    replies. Requests whose hash has a stored successful reply are answered from the store; the rest
    go to ``call`` (by default there is no model client, so they come back as error rows)."""
    from sheetcat.operators import model_calls as mc

    responses = load(spark, tables_dir, "model_responses")
    system = F.concat(F.lit("You label spreadsheet findings for the "), F.col("stage"), F.lit(" stage."))
    prompt = F.concat(F.lit("Label the findings of workbook "), F.col("workbook"), F.lit("."))
    requests = (responses.select("workbook", "stage", "provider", "model").distinct()
                .select(F.sha2(F.concat_ws("|", "workbook", "stage", "provider", "model"), 256).alias("request_id"),
                        "provider", "model", system.alias("system"), prompt.alias("prompt")))
    stored = (responses.dropDuplicates(["response_id"])
              .where((F.col("status") == "ok") & F.col("content").isNotNull())
              .withColumn("system", system).withColumn("prompt", prompt)
              .withColumn("request_hash", mc.request_hash())
              .groupBy("provider", "model", "request_hash")
              .agg(F.max_by(F.struct("content", "input_tokens", "output_tokens"), "created_at").alias("r"))
              .select("provider", "model", "request_hash", "r.*"))
    return mc.annotate_with_model(requests, call or mc.no_client, stored, sleep=mc.no_wait)
