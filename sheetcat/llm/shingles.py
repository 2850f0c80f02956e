"""Join of documents by the Jaccard similarity of their word shingles.

Shingles are ordered: rare ones first, then frequent ones, each by hash. Two similar sets must share some of
their first elements in this order, so only a prefix of every set is indexed. Rare shingles are indexed
singly. A document without enough rare shingles extends its prefix into the frequent ones, which are dealt
into small classes and indexed as pairs within a class: to share none of them, two sets would have to differ
in more elements than their similarity allows. Candidates whose sets differ too much by a bound that never
errs are left out, and the others are verified on their whole sets.

Frequency classes come from a count sketch over all documents: a bitmap of fixed size marks the hash cells
that hold a frequent shingle. Any such bitmap gives the same links; it only steers how much is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.llm.rows import connected_components
from sheetcat.session import WorkTables, materialize

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
CELL_BITS = 22
_SLICES = 64
_LOTS = 8


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, A-Z lower-cased; words are runs of bytes other than ASCII white space."""
    b = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    space = _SPACE[b]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    power = np.full(len(b), _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((b.astype(np.uint64) + np.uint64(1)) * power)])
    # Brought to a common power, equal words at different places have equal sums.
    inverse = np.full(len(b), pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    return _mix((sums[end] - sums[start]) * np.cumprod(inverse)[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter."""
    h = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(h):
        return h
    k = min(words, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = _mix(out * np.uint64(_BASE) + h[i:len(h) - k + 1 + i])
    return np.unique(out)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of at least as many cells as there are shingles, a bit: whether it holds an odd number of them.

    The number of cells is a power of two, at least 256, so that the halves of a longer row can be laid over each other to
    meet a shorter one. Every cell in which two sets disagree holds at least one shingle that only one of them has.
    """
    cells = max(256, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(CELL_BITS)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sets with these parities have at least that are not in both."""
    n = min(len(a), len(b))
    return int(np.bitwise_count(np.bitwise_xor.reduce(a.reshape(-1, n)) ^ np.bitwise_xor.reduce(b.reshape(-1, n))).sum())


def survey(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_shingles, whole, parities) of every row, where equal sets have equal ``whole``; and the bitmap of frequent cells."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << CELL_BITS, np.uint8)
        for frame in frames:
            sets = [shingle_set(t, words) for t in frame["text"]]
            cells, n = np.unique(np.concatenate([_cells(s) for s in sets]), return_counts=True)
            counts[cells] = np.minimum(counts[cells].astype(np.int64) + n, 255)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "whole": [int(_mix(np.bitwise_xor.reduce(_mix(s)) + s.sum(dtype=np.uint64)[None]
                                                   if len(s) else np.zeros(1, np.uint64)).view(np.int64)[0]) for s in sets],
                                "parities": [parities(s).tobytes() for s in sets],
                                "slice": None, "cells": None})
        if counts.any():
            yield pd.DataFrame({"doc_id": pd.array([None] * _SLICES, "Int64"), "n_shingles": None, "whole": None, "parities": None,
                                "slice": range(_SLICES), "cells": [c.tobytes() for c in np.split(counts, _SLICES)]})

    both = materialize(docs.mapInPandas(read, "doc_id long, n_shingles long, whole long, parities binary, slice int, cells binary"), "shingles")

    def add(kind: type) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def total(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            cells = sum(np.frombuffer(c, kind).astype(np.int64) for c in frame["cells"])
            return pd.DataFrame({"slice": [key[0]], "cells": [np.minimum(cells, 2**31 - 1).astype(np.int32).tobytes()]})
        return total

    # Tasks send 4 MB of counts each, so they are added in two steps and no task gets those of all.
    lots = both.where("slice is not null").select("slice", F.pmod(F.xxhash64("cells"), F.lit(_LOTS)).alias("lot"), "cells")
    parts = (lots.groupBy("slice", "lot").applyInPandas(add(np.uint8), "slice int, cells binary")
             .groupBy("slice").applyInPandas(add(np.int32), "slice int, cells binary"))
    bits = np.zeros((_SLICES, (1 << CELL_BITS) // _SLICES), bool)
    for row in parts.collect():
        cells = np.frombuffer(row["cells"], np.int32)
        bits[row["slice"]] = cells > cells.mean() + 4 * np.sqrt(cells.mean()) + 8
    return both.where("slice is null").select("doc_id", "n_shingles", "whole", "parities"), bits.ravel()


def signatures(shingles: np.ndarray, frequent: np.ndarray, similarity: Fraction) -> np.ndarray:
    """What a set is indexed under: sets that are similar enough, but not equal, share at least one signature."""
    n = len(shingles)
    least = -(-similarity.numerator * n // similarity.denominator)
    differ = n - least
    if (n + 1) * similarity > n:
        return np.zeros(0, np.uint64)
    often = frequent[_cells(shingles)]
    rare = shingles[~often][:differ + 1]
    if len(rare) > differ:
        return rare
    out, rest = [rare], shingles[often]
    band = n.bit_length() - 1
    bands = [band, band + 1] if n >= similarity * (2 << band) else [band]
    for b in bands:
        classes = max(1, int((1 - similarity) * (1 << b)) // 2)
        of = ((rest >> np.uint64(24)) % np.uint64(classes)).astype(np.int64)
        # Elements that add to the cover: all but the first of each class.
        again = np.ones(len(rest), np.int64)
        again[np.unique(of, return_index=True)[1]] = 0
        size = int(np.searchsorted(np.cumsum(again), differ + 1 - len(rare))) + 1
        order = np.argsort(of[:size], kind="stable")
        part, of = rest[:size][order], of[:size][order]
        step = 1
        while step < len(part) and (same := of[step:] == of[:-step]).any():
            out.append(_mix(part[:-step][same] * np.uint64(_BASE) + part[step:][same] + np.uint64(b)))
            step += 1
    return np.unique(np.concatenate(out))


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the sorted 64-bit shingle hashes of the documents that ``ids`` lists."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in frame["text"]]})

    return docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInPandas(sets, "id long, shingles binary")


def plausible_pairs(pairs: DataFrame, sizes: DataFrame, similarity: Fraction) -> DataFrame:
    """The distinct pairs (a, b) without those whose parities show that their sets differ too much."""
    p, q = similarity.numerator, similarity.denominator
    known = sizes.select("doc_id", "n_shingles", "parities")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            differ = np.array([least_difference(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                               for a, b in zip(frame["of_a"], frame["of_b"])], np.int64)
            yield frame.loc[differ * (p + q) <= (frame["n_a"] + frame["n_b"]) * (q - p), ["a", "b"]]

    return (pairs.distinct().join(known.withColumnsRenamed({"doc_id": "a", "n_shingles": "n_a", "parities": "of_a"}), "a")
            .join(known.withColumnsRenamed({"doc_id": "b", "n_shingles": "n_b", "parities": "of_b"}), "b")
            .mapInPandas(compare, "a long, b long"))


def alike_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            alike = []
            for a, b in zip(frame["of_a"], frame["of_b"]):
                both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(shared * similarity.denominator >= similarity.numerator * (len(both) - shared))
            yield frame.loc[alike, ["a", "b"]]

    return (pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "of_a"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "of_b"}), "b").mapInPandas(compare, "a long, b long"))


def least_overlap(n: int, differ: int, excess: int, least_excess: int, similarity: Fraction) -> int:
    """How many elements of its difference from a common text a set shares with that of every set that it may link with.

    Let D(A) be the elements in which a set A differs from the common text, p/q the similarity, and the excess of A
    (p + q)|D(A)| - (q - p)|A|. Then A and B link if and only if 2(p + q)|D(A) & D(B)| is at least the sum of their excesses.
    """
    p, q = similarity.numerator, similarity.denominator
    largest = n * q // p
    # A partner's difference is not much smaller than this one, so its excess has a lower bound as well.
    partner = (p + q) * differ - (q - p) * (n + 2 * largest)
    if excess + least_excess > 0:
        total = excess + max(least_excess, partner)
    else:
        total = excess + max(1 - least_excess, partner)
    return max(1, -(-total // (2 * (p + q))))


def near_sizes(n: str, m: str, similarity: Fraction) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(n, m) * similarity.denominator >= F.greatest(n, m) * similarity.numerator


def refine(crowded: DataFrame, sets: DataFrame, similarity: Fraction, tables: WorkTables,
           sample: int = 16) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links, and in place of ``crowded`` entries (entry, id, n, component) new ones and pairs (a, b) to compare.

    The documents of a crowded entry have much text in common, so what they share says little. They are compared
    with that common text instead: shingles that most of about ``sample`` members hold. Documents that hardly
    differ from it link without being paired. Any others can only link if they differ from it in the same way, so
    they are indexed by their differences. A document with more such entries than there are members has little but a
    passage in common with them; it is paired with the members of its size instead, which are fewer. Whatever text is
    taken as common, no link is lost.
    """
    p, q = similarity.numerator, similarity.denominator
    firsts = crowded.groupBy("entry").agg(F.min("id").alias("common"))
    members = crowded.join(firsts, "entry").select("common", "id", "n", "component").distinct()
    members = tables.write(members, "members")
    counts = members.groupBy("common").agg(F.count("*").alias("members"))
    drawn = members.join(counts, "common").where(F.pmod(F.xxhash64("id", "common"), "members") < sample).select("common", "id")

    def majority(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found, times = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in frame["shingles"]]), return_counts=True)
        return pd.DataFrame({"common": [key[0]], "text": [found[2 * times > len(frame)].tobytes()]})

    texts = drawn.join(sets, "id").groupBy("common").applyInPandas(majority, "common long, text binary")

    def differences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.setxor1d(np.frombuffer(s, np.uint64), np.frombuffer(t or b"", np.uint64), assume_unique=True)
                     for s, t in zip(frame["shingles"], frame["text"])]
            excess = [(p + q) * len(d) - (q - p) * n for d, n in zip(found, frame["n"])]
            apart = [min(q * len(d), (q - p) * n) > q * m for d, n, m in zip(found, frame["n"], frame["members"])]
            yield frame[["common", "id", "n", "component"]].assign(
                excess=excess, apart=apart, differ=[None if a else d.tobytes() for a, d in zip(apart, found)])

    differing = tables.write(members.join(counts.join(texts, "common", "left"), "common").join(sets, "id").mapInPandas(
        differences, "common long, id long, n int, component long, excess long, apart boolean, differ binary"), "differences")
    closest = differing.groupBy("common").agg(F.min(F.struct("excess", "id")).alias("closest"))
    placed = differing.join(closest, "common")
    links = placed.where("excess + closest.excess <= 0 and id != closest.id").select(F.col("closest.id").alias("a"), F.col("id").alias("b"))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for common, n, excess, least, raw in zip(frame["common"], frame["n"], frame["excess"], frame["least"], frame["differ"]):
                d = np.frombuffer(raw, np.uint64)
                d = d[:max(0, len(d) - least_overlap(n, len(d), excess, least, similarity) + 1)]
                found.append(_mix(d * np.uint64(_BASE) + np.uint64(common & (1 << 64) - 1)))
            times = [len(f) for f in found]
            yield pd.DataFrame({"entry": np.concatenate(found).view(np.int64),
                                **{c: np.repeat(frame[c].to_numpy(), times) for c in ("id", "n", "component")}})

    entries = placed.where("not apart").select(
        "common", "id", "n", "component", "excess", F.col("closest.excess").alias("least"), "differ").mapInPandas(
        index, "entry long, id long, n int, component long")
    others = members.select("common", F.col("id").alias("other"), F.col("n").alias("m"), F.col("component").alias("of_other"))
    pairs = (placed.where("apart").select("common", "id", "n", "component").join(others, "common")
             .where("component != of_other").where(near_sizes("n", "m", similarity))
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    return links, entries, tables.write(pairs, "member_pairs")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   similarity: float = 0.8, few: int = 32, rounds: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link when |A and B| / |A or B| >= ``similarity`` for their sets of ``words``-word shingles. Texts
    without words, null texts and rows with a null id link with nothing. Of rows that repeat an id, at least
    one text is compared.

    Texts with equal sets link at once, and one of them stands for all. Documents that share an index entry with no third
    one are then compared. In larger entries each document is compared with one other: of the smallest documents of its
    entries, the one that it shares most entries with. Entries that still hold several components are compared in full
    if they hold at most ``few`` documents. Larger ones are first replaced, up to ``rounds`` times, by entries for what
    their documents do not have in common, so groups of near copies are not compared all with all.
    """
    ratio = Fraction(similarity).limit_denominator(10_000)
    tables = WorkTables(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sizes, frequent = survey(rows, words)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(shared.value).astype(bool)
        for frame in frames:
            sets = [shingle_set(t, words) for t in frame["text"]]
            sizes_of, found = [len(x) for x in sets], [signatures(x, bits, ratio) for x in sets]
            times = [len(f) for f in found]
            yield pd.DataFrame({"entry": np.concatenate(found).view(np.int64),
                                "id": np.repeat(frame["doc_id"].to_numpy(np.int64), times),
                                "n": np.repeat(np.array(sizes_of, np.int32), times)})

    filled = sizes.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    copies = tables.write(filled.join(firsts, ["whole", "n_shingles"]).where("doc_id > a")
                          .select("a", F.col("doc_id").alias("b")).distinct(), "equal_sets")

    entries = rows.where("doc_id is not null and text is not null").mapInPandas(index, "entry long, id long, n int")
    together = Window.partitionBy("entry")
    crowded = (entries.withColumn("first", F.min(F.struct("id", "n")).over(together))
               .withColumn("last", F.max("id").over(together)).withColumn("members", F.count("*").over(together))
               .where("first.id < last and (members > 2 or id = last)")
               .join(copies.select(F.col("b").alias("id")), "id", "left_anti")
               .select(F.when(F.col("members") > 2, F.col("entry")).alias("entry"), "id", "n",
                       F.col("first.id").alias("first"), F.col("first.n").alias("first_n")))
    # An entry of two documents is no more than a pair, so it is kept as one row without the entry.
    crowded = tables.write(crowded, "shingle_index")
    near_first = crowded.where(near_sizes("n", "first_n", ratio) & (F.col("id") > F.col("first")))
    twos = near_first.where("entry is null").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = near_first.where("entry is not null").groupBy("id", "first").count()
    stars = stars.groupBy(F.col("id").alias("b")).agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a"))

    def sets_of(ids: DataFrame) -> DataFrame:
        """The sets of some documents. Their ids are written first: Spark then knows how many there are and, if few, moves no texts."""
        return tables.write(shingle_sets(rows, tables.write(ids.distinct(), "ids"), words), "shingle_sets")

    def alike(pairs: DataFrame) -> DataFrame:
        some = tables.write(plausible_pairs(pairs, sizes, ratio), "shingle_pairs")
        return alike_pairs(some, sets_of(some.select(F.explode(F.array("a", "b")).alias("id"))), ratio)

    links = tables.write(copies.unionByName(alike(twos.unionByName(stars.select("a", "b")))), "shingle_links")

    open_entries = crowded.where("entry is not null").select("entry", "id", "n")
    pairs = sets = None
    for step in range(rounds + 1):
        groups = connected_components(links)
        placed = (open_entries.join(groups, "id", "left")
                  .select("entry", "id", "n", F.coalesce("component_id", "id").alias("component")))
        held = (placed.groupBy("entry").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low < high").select("entry", "members"))
        mixed = tables.write(placed.join(held, "entry"), "mixed_entries")
        crowd = mixed.where(F.col("members") > few)
        last = step == rounds or crowd.isEmpty()
        now = mixed if last else mixed.where(F.col("members") <= few)
        left = now.select("entry", F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("n").alias("n_a"))
        right = now.select("entry", F.col("id").alias("b"), F.col("component").alias("of_b"), F.col("n").alias("n_b"))
        across = left.join(right, "entry").where("a < b and of_a != of_b").where(near_sizes("n_a", "n_b", ratio)).select("a", "b").distinct()
        pairs = across if pairs is None else pairs.unionByName(across)
        if last:
            break
        sets = sets or sets_of(crowd.select("id"))
        more, open_entries, direct = refine(crowd.drop("members"), sets, ratio, tables)
        pairs = pairs.unionByName(direct)
        links = tables.write(links.unionByName(more), "shingle_links")
        open_entries = open_entries.select("entry", "id", "n")
    groups = connected_components(links.unionByName(alike(pairs))).withColumnRenamed("id", "doc_id")
    tables.drop()
    return sizes.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
