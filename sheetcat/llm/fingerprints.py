"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For a word of weight w, gamma and uniform
variables drawn from the word's hash give a sample: t = floor(ln w / r + b), y = exp(r (t - b)) and
a = c / (y exp r), with r and c from Gamma(2, 1) and b uniform. Every position of the signature keeps its
smallest a. A word deals its weight out one by one over positions in an order of its own, so frequent words
take part in more positions. There w is 1 up to as many occurrences as there are positions, and the sample is
then a plain min-hash; weights act within a position only above that. Two documents agree at a position with the probability of their generalised
Jaccard similarity, sum of min weights / sum of max weights.

Only DataFrame functions are used. Texts are shuffled once, into ranges of ids; all later grouping stays
within those ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.session import materialize

#: Bits of a packed sample below its position: the low bits of ln a, scaled.
_LOW_BITS = 24
_PART = ("part", "rank")


def _uniform(word: str, salt: int) -> Column:
    """A number in (0, 1) from a word's hash."""
    return (F.shiftrightunsigned(F.xxhash64(F.col(word), F.lit(salt)), 11) + 0.5) / float(1 << 53)


def in_ranges(docs: DataFrame, order_col: str, tie_col: str, ranges: int = 256) -> DataFrame:
    """Adds ``part``, a range of ``order_col`` from large to small, and ``rank``, the place within it.

    Ranges are cut at the column's quantiles. Rows with a null order come last, equal ones in the order
    of ``tie_col``.
    """
    cuts = docs.agg(F.percentile_approx(order_col, [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    bounds = sorted(set(cuts or []))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda c: c > F.col(order_col))) if bounds else F.lit(0)
    part = F.when(F.col(order_col).isNull(), len(bounds) + 1).otherwise(part)
    order = [F.desc_nulls_last(order_col), F.asc_nulls_last(tie_col)]
    return docs.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order)))


def with_next(rows: DataFrame, value_col: str, next_col: str) -> DataFrame:
    """Adds the ``value_col`` of the following row of ``in_ranges``; the last row gets that of the first.

    Only one row of each range looks beyond its range.
    """
    heads = rows.where("rank = 1").select("part", F.struct(F.col(value_col).alias("v")).alias("head"))
    around = Window.orderBy("part")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("part", F.coalesce(F.lead("head").over(around), F.first("head").over(whole)).alias("after"))
    inside = F.lead(F.struct(F.col(value_col).alias("v"))).over(Window.partitionBy("part").orderBy("rank"))
    return (rows.withColumn("inside", inside).join(F.broadcast(heads), "part")
            .withColumn(next_col, F.coalesce("inside", "after")["v"]).drop("inside", "after"))


def signatures(pieces: DataFrame, positions: int = 128) -> DataFrame:
    """part, rank and the signatures ``sig`` and ``edited_sig`` of two versions of a text.

    ``pieces`` (part, rank, own, edited, text) are runs of words; ``own`` and ``edited`` are 1 or 0 and tell which
    versions hold the piece, so that what both share is sampled once. A signature has one packed sample for
    every position that got a word. Words are lower-case runs of characters other than white space; rows
    without any word are left out. ``positions`` is a power of two, 128 at most.
    """
    words = (pieces.select(*_PART, "own", "edited", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
             .where("word != ''").select(*_PART, "own", "edited", F.xxhash64("word").alias("word"))
             .groupBy(*_PART, "word").agg(F.sum("own").alias("own"), F.sum("edited").alias("edited")))
    most = F.least(F.greatest("own", "edited"), F.lit(positions)).cast("int")
    dealt = words.select("*", F.explode(F.sequence(F.lit(0), most - 1)).alias("i"))
    stride = F.shiftrightunsigned("word", 40).bitwiseOR(F.lit(1))
    position = F.pmod(F.shiftrightunsigned("word", 8) + F.col("i") * stride, F.lit(positions))
    dealt = dealt.select(*_PART, "own", "edited", "i", position.alias("position"), F.xxhash64("word", "i").alias("seed"))
    drawn = dealt.select(*_PART, "own", "edited", "i", "position",
                         (-F.ln(_uniform("seed", 1) * _uniform("seed", 2))).alias("r"),
                         F.ln(-F.ln(_uniform("seed", 3) * _uniform("seed", 4))).alias("ln_c"), _uniform("seed", 5).alias("b"))

    def order(count: str) -> Column:
        weight = F.floor((F.col(count) - 1 - F.col("i")) / positions) + 1
        t = F.floor(F.when(weight == 1, 0.0).otherwise(F.ln(weight)) / F.col("r") + F.col("b"))
        ln_a = F.col("ln_c") - F.col("r") * (t - F.col("b")) - F.col("r")
        scaled = (F.greatest(F.lit(-99.0), F.least(F.lit(27.0), ln_a)) + 100) * float(1 << 40)
        return F.when(F.col(count) > F.col("i"), scaled.cast("long"))

    def packed(best: str) -> Column:
        return (F.shiftleft("position", _LOW_BITS) + F.pmod(best, F.lit(1 << _LOW_BITS))).cast("int")

    best = (drawn.select(*_PART, "position", order("own").alias("own"), order("edited").alias("edited"))
            .groupBy(*_PART, "position").agg(F.min("own").alias("own"), F.min("edited").alias("edited")))
    return best.groupBy(*_PART).agg(F.sort_array(F.collect_list(packed("own"))).alias("sig"),
                                    F.sort_array(F.collect_list(packed("edited"))).alias("edited_sig"))


def likeness(a: str, b: str) -> Column:
    """Estimated generalised Jaccard similarity of two signatures: equal samples / positions that either has.

    Two empty signatures are alike.
    """
    positions = [F.transform(c, lambda v: F.shiftright(v, _LOW_BITS)) for c in (a, b)]
    filled = F.size(F.array_union(*positions))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def fingerprint(sig: str) -> Column:
    """A signature as text: its samples in hexadecimal."""
    return F.array_join(F.transform(sig, F.hex), "-")


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", positions: int = 128) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited form swaps the last third of a text for the beginning of the next document, in descending
    order of ids. Null texts count as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, and near_next, the likeness to the next document.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(in_ranges(rows, "doc_id", "text"), "text", "next_text")
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    rows = rows.select("*", F.substring("text", F.lit(1), size - cut).alias("kept"),
                       F.substring("next_text", F.lit(1), cut).alias("head")).drop("next_text")
    # The last word before the edit may run on, differently in either version.
    run_on = F.substring_index("kept", " ", -1)
    pieces = [(1, 1, F.substring(F.col("kept"), F.lit(1), F.length("kept") - F.length(run_on))),
              (1, 0, F.concat(run_on, F.substring(F.col("text"), size - cut + 1, cut))), (0, 1, F.concat(run_on, "head"))]
    pieces = F.explode(F.array(*[F.struct(F.lit(o).alias("own"), F.lit(e).alias("edited"), t.alias("text"))
                                 for o, e, t in pieces]))
    signed = signatures(rows.select(*_PART, pieces.alias("t")).select(*_PART, "t.*"), positions)
    none = F.array().cast("array<int>")
    signed = (rows.select(*_PART, "doc_id", size.cast("long").alias("n_chars"), F.sha2(F.concat("kept", "head"), 256).alias("edited_sha256"))
              .join(signed, list(_PART), "left")
              .withColumns({c: F.coalesce(c, none) for c in ("sig", "edited_sig")}))
    signed = materialize(signed, "signatures")
    return with_next(signed, "sig", "next_sig").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("sig").alias("fingerprint"),
        fingerprint("edited_sig").alias("edited_fingerprint"), likeness("sig", "edited_sig").alias("near_edited"),
        likeness("sig", "next_sig").alias("near_next"))
