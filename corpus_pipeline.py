"""From raw documents to token ids: toxic texts go, boilerplate lines go, one document of each group of near copies
stays, sources are mixed to target weights, and the mix is encoded.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of the tables) and works on all that the step before
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.llm.lines import remove_lines, widespread_lines
from sheetcat.llm.mixture import apply_mixture, plan_mixture
from sheetcat.llm.pieces import encode_texts
from sheetcat.llm.queries import cycled_weights, model_path
from sheetcat.llm.rows import read_table
from sheetcat.llm.shingles import similar_groups
from sheetcat.llm.toxicity import fit_toxicity, score_toxicity
from sheetcat.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rest = tuple(F.col(c) for c in docs.columns if c not in ("doc_id", "text"))
    return score_toxicity(docs, model, keep=rest, keep_text=True).where("predicted = 0").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that many sources share; every document stays."""
    return remove_lines(docs, widespread_lines(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    copies = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, taken once or left out, so that sources have their target weights."""
    mixed = apply_mixture(docs, plan_mixture(docs, cycled_weights(docs)))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs, model_path(), keep=(F.col("source"),))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
