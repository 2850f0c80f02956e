"""Removal of boilerplate lines that are spread over many sites.

A line's spread is the number of distinct sites that hold it. HyperLogLog sketches, one per line hash, are
built per task and merged by aggregation; their error is bounded, so only lines whose estimate lies near
the threshold need an exact distinct count. A document whose whole text is found on many sites is a copied
article rather than a page with boilerplate; it stays whole for document deduplication. To find such texts,
every document counts as one more line that holds all of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcat.session import materialize


def line_key(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    bare = F.trim(F.regexp_replace(line, r"^\s+|\s+$", ""))
    return F.when(bare != "", F.xxhash64(bare))


def text_key(keys: Column) -> Column:
    """Hash of a whole text from the keys of its lines, blank lines left out; it equals no key of a single line."""
    return F.xxhash64(F.lit("text"), keys)


def _held_keys(docs: DataFrame, text_col: str, name: str, by: Column) -> DataFrame:
    """(``name``, line): the distinct line keys of every text, and the key of the whole text."""
    keys = docs.select(by.alias(name), F.transform(F.split(text_col, "\n"), line_key).alias("keys"))
    return (keys.where(F.col(name).isNotNull())
            .select(name, F.explode(F.concat(F.array_distinct("keys"), F.array(text_key(F.col("keys"))))).alias("line"))
            .where("line is not null"))


def widespread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 6,
                     log_registers: int = 11, band: float = 4.0) -> DataFrame:
    """(line, n_sites): hashes of the lines, and of the whole texts, that occur on ``min_sites`` distinct sites or more.

    Lines estimated within ``band`` standard errors of the threshold are counted exactly. A null site
    counts for nothing.
    """
    lines = materialize(_held_keys(docs, text_col, "site", F.col(site_col)), "site_lines")
    error = band * 1.04 / 2 ** (log_registers / 2)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(log_registers))).alias("about"))
    near = materialize(spread.where(F.col("about") >= F.lit(min_sites * (1 - error) - 1)), "spread_lines")
    sure = near.where(F.col("about") > F.lit(min_sites * (1 + error) + 1))
    close = near.where(F.col("about") <= F.lit(min_sites * (1 + error) + 1)).select("line")
    exact = (lines.join(close, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("n_sites"))
             .where(F.col("n_sites") >= min_sites))
    return sure.select("line", F.col("about").alias("n_sites")).unionByName(exact)


def remove_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of ``widespread_lines`` cut from their texts, and ``n_lines_removed``.

    Other lines keep their order and white space, however few they are. A text that is widespread as a whole
    stays as it is, and so do null texts and rows with a null id.
    """
    held = _held_keys(docs, text_col, "id", F.col(id_col))
    cut = (held.join(lines.select("line"), "line").groupBy("id").agg(F.collect_set("line").alias("__cut")))
    joined = docs.join(cut, docs[id_col] == cut["id"], "left").drop("id" if id_col != "id" else cut["id"])
    parts = F.split(F.col(text_col), "\n")
    copied = F.array_contains("__cut", text_key(F.transform(parts, line_key)))
    kept = F.filter(parts, lambda x: ~F.coalesce(F.array_contains(F.col("__cut"), line_key(x)), F.lit(False)))
    touched = F.col("__kept").isNotNull()
    return (joined.withColumn("__kept", F.when(F.col("__cut").isNotNull() & ~copied, kept))
            .withColumn("n_lines_removed", F.when(touched, F.size(parts) - F.size("__kept")).otherwise(0))
            .withColumn(text_col, F.when(touched, F.array_join("__kept", "\n")).otherwise(F.col(text_col)))
            .drop("__kept", "__cut"))
