"""Mix sources to target weights by capped water-filling.

All sources share the total size by weight, but none may be repeated more than ``max_epochs`` times. What
a capped source cannot take is shared among the others by weight, until no target is above its cap. A
source's target is then met by whole repetitions of all its documents, and one more repetition of as many
as fit, in a seeded order; the last of these is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources``: source, source_size, weight. Adds ``target``; the targets sum to the sources' total size.

    Each pass clamps the sources whose share exceeds their cap. Only three sums come to the driver. Sources
    without a positive weight get nothing unless all others are full.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    state = sources.withColumn("full", F.lit(False))
    rate = 0.0
    while True:
        total, capped, weight = state.agg(
            F.sum("source_size").cast("double"), F.sum(F.when(F.col("full"), cap).otherwise(0.0)),
            F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight").cast("double")))).first()
        if not weight:
            break
        rate = max(0.0, total - capped) / weight
        over = (~F.col("full")) & (F.col("weight") * rate > cap)
        if not state.where(over).limit(1).count():
            break
        state = materialize(state.withColumn("full", F.col("full") | over), "mixture_sources")
    return (state.withColumn("target", F.when(F.col("full"), cap).otherwise(F.col("weight") * F.lit(rate)))
            .drop("full"))


def plan_mixture(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                 text_col: str = "text", max_epochs: float = 3.0, seed: int = 7, blocks: int = 4096) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, ``repeats`` (whole copies that
    the mix takes) and ``part`` (words of one more, partial copy).

    ``weights`` (source, weight) names each source once; a null source is a source of its own. Documents
    line up within their source by a seeded hash of their id; hash blocks keep a source that holds most
    rows spread over many tasks. Null texts have size 0.
    """
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "document_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = (sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
               .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")))
    targets = source_targets(materialize(weighed, "mixture_sources"), max_epochs)
    targets = (targets.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)))
               .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))

    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    lined = sized.withColumn("place", place).withColumn("block", F.pmod(F.shiftright("place", 20), F.lit(blocks)))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (lined.groupBy("source", "block").agg(F.sum("size").alias("n"))
               .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = (Window.partitionBy("source", "block").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    lined = lined.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    room = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("offset") - F.col("ahead")))
    return (lined.alias("d").join(offsets.alias("o"), F.expr("d.source <=> o.source and d.block = o.block"))
            .join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("d.doc_id", "d.source", "size", "source_size", "target", "whole", room.alias("room"))
            .withColumn("repeats", (F.col("whole") + ((F.col("room") == F.col("size")) & (F.col("size") > 0))
                                    .cast("long")).cast("int"))
            .withColumn("part", F.when(F.col("room") < F.col("size"), F.col("room")).otherwise(0).cast("long"))
            .drop("whole", "room"))


def apply_mixture(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of the mix: each document as often as planned, a partial copy cut after its last word taken.

    Rows of ``plan`` are matched by id; rows with a null id are not taken.
    """
    copies = (plan.where("doc_id is not null").groupBy("doc_id")
              .agg(F.max("repeats").alias("__repeats"), F.max("part").alias("__part")))
    joined = docs.join(copies, docs[id_col] == copies["doc_id"]).drop(copies["doc_id"])
    taken = (joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__repeats") + 1)))
             .where("__copy <= __repeats or __part > 0"))
    # Every word comes with the white space before it, so lines and indents stay as they are.
    first = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1,
                                 F.greatest(F.col("__part"), F.lit(1)).cast("int")), "")
    return (taken.withColumn(text_col, F.when(F.expr("__copy > __repeats"), first).otherwise(F.col(text_col)))
            .select(*docs.columns))
