"""Each operator applied to its whole table, as a function of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetcat.llm.fingerprints import compare_with_edit
from sheetcat.llm.language import fit_languages, identify_languages
from sheetcat.llm.lines import remove_lines, widespread_lines
from sheetcat.llm.mixture import plan_mixture
from sheetcat.llm.packing import pack_documents, read_rules
from sheetcat.llm.pages import extract_text
from sheetcat.llm.pieces import encode_texts
from sheetcat.llm.repeats import remove_repeats
from sheetcat.llm.rows import read_table
from sheetcat.llm.shingles import similar_groups
from sheetcat.llm.toxicity import fit_toxicity, score_toxicity
from sheetcat.llm.vectors import near_vectors


def _remainder(id_col: str, by: int) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % by, F.lit(-1))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the rows whose id's checksum mod 4 is not 2."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    trees = fit_languages(docs.where(~held_out))
    return identify_languages(docs, trees, keep=(held_out.alias("held_out"),))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of the rows whose id's checksum mod 5 is not 0."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = _remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, keep=(held_out.alias("held_out"),))


def cycled_weights(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Every source with a weight: ``weights`` in turn, by code point order of the names, null last."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return names.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights)))])


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at most three times each."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mixture(docs, cycled_weights(docs))
    return plan.withColumn("taken", F.col("repeats") * F.col("size") + F.col("part")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_lines(docs, widespread_lines(docs)).select("doc_id", "source", "text", "n_lines_removed")


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return compare_with_edit(read_table(spark, sf_dir, "documents"))


def model_path() -> str:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    return encode_texts(read_table(spark, sf_dir, "documents"), model_path())


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(read_table(spark, sf_dir, "pages"), keep=(F.col("url"),))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def shingle_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return similar_groups(read_table(spark, sf_dir, "documents"), words=4, similarity=0.85)


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occurred earlier."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def vector_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near copies every embedding has, and the group that it belongs to."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies when the table is packed into sequences of 4096 tokens."""
    rules = read_rules(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), rules, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
