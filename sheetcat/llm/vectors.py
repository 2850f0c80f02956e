"""Near-duplicate vectors by spherical-cap filters.

A filter is a cap of the unit sphere around a direction from a random product code: the halves of the
direction are code words of two small codebooks, so n words a half give n * n directions. A vector is
list-decoded to all directions whose inner product with it exceeds a threshold. Near vectors fall into
common caps; vectors are joined on (label, filter) and verified by cosine in double precision.

Every vector has at least ``caps`` filters. A direction near one of two close vectors is almost as near to the
other, so a pair at the similarity asked for hardly ever misses all common caps.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetcat.llm.rows import connected_components, group_starts, whole_groups
from sheetcat.session import materialize


def codebooks(size: int, words: int, seed: int = 11) -> list[np.ndarray]:
    """Two sets of random unit vectors, one for each half of a direction."""
    draw = np.random.default_rng(seed)
    halves = [draw.standard_normal((words, n)) for n in (size // 2, size - size // 2)]
    return [h / np.linalg.norm(h, axis=1, keepdims=True) for h in halves]


def decode(vector: np.ndarray, books: list[np.ndarray], threshold: float, least: int) -> np.ndarray:
    """All filters whose direction has an inner product above ``threshold`` with a unit vector.

    For a vector with fewer than ``least`` of them the threshold is lowered until it has so many.
    """
    left, right = (b @ v for b, v in zip(books, np.split(vector, [books[0].shape[1]])))
    top = np.add.outer(*(np.partition(x, -least)[-least:] for x in (left, right))).ravel()
    need = min(threshold * np.sqrt(2), np.partition(top, -least)[-least] - 1e-12)
    a = np.flatnonzero(left > need - right.max())
    b = np.flatnonzero(right > need - left.max())
    i, j = np.nonzero(left[a][:, None] + right[b][None, :] > need)
    return a[i] * len(right) + b[j]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = 0.98, caps: float = 20.0, block: int = 2000) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Vectors link if their labels are equal and not null and their cosine is at least ``similarity``. Null and zero
    vectors, and those with null or non-finite components, link with nothing. Equal vectors are compared
    once. A filter with more than ``block`` vectors is compared in blocks, each pair of blocks in a group of its
    own. A pair that shares several filters counts in the first of them.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                      & F.exists("v", lambda x: x != 0), F.lit(False))
    usable = rows.where(good).withColumn("key", F.sha2(F.concat_ws(",", F.transform("v", lambda x: x.cast("string"))), 256))
    one = usable.groupBy("label", "key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    one = materialize(one, "distinct_vectors")
    n, size = one.agg(F.count("*"), F.max(F.size("v"))).first()
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if not n:
        return rows.select("vec_id", *alone)
    words = max(16, 1 << int(np.ceil(np.log2(8 * n) / 2)))
    threshold = NormalDist().inv_cdf(1 - min(0.5, caps / words ** 2)) / np.sqrt(size)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = codebooks(size, words)
        for frame in frames:
            found = []
            for v in frame["v"]:
                v = np.asarray(v)
                v = v / np.abs(v).max()
                found.append(np.sort(decode(np.pad(v, (0, size - len(v))) / np.linalg.norm(v), books, threshold, min(words, round(caps)))))
            yield frame.assign(filters=found)

    filed = materialize(one.mapInPandas(file, one.select("*", F.array().cast("array<long>").alias("filters")).schema), "vector_filters")
    places = filed.select("id", "label", F.explode("filters").alias("filter"))
    crowd = places.groupBy("label", "filter").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (places.join(crowd.drop("n"), ["label", "filter"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "label", "filter", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    keys = ["label", "filter", "low", "high"]
    cells = cells.join(filed.select("id", "copies", "v", "filters"), "id").repartition(*keys).sortWithinPartitions(*keys)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            if frame.empty:
                continue
            starts = group_starts(*[frame[k].to_numpy() for k in keys])
            ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
            mine, low, high = (frame[k].to_numpy() for k in ("mine", "low", "high"))
            out = []
            for s, e in zip(starts, np.r_[starts[1:], len(frame)]):
                if e - s < 2:
                    continue
                x = np.stack([np.pad(np.asarray(v), (0, size - len(v))) for v in frame["v"].iloc[s:e]])
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                near = x @ x.T >= similarity
                np.fill_diagonal(near, False)
                if low[s] != high[s]:
                    near &= mine[s:e, None] != mine[None, s:e]
                if not near.any():
                    continue
                # Pairs that meet in an earlier filter were counted there.
                lists = [f[f < frame["filter"].iat[s]] for f in frame["filters"].iloc[s:e]]
                seen, at = np.unique(np.concatenate(lists), return_inverse=True)
                if len(seen):
                    member = np.zeros((e - s, len(seen)), np.float32)
                    member[np.repeat(np.arange(e - s), [len(f) for f in lists]), at] = 1
                    near &= member @ member.T == 0
                linked = np.flatnonzero(near.any(1))
                root = np.arange(e - s)
                while True:
                    new = root.copy()
                    for i in linked:
                        new[i] = min(new[i], new[near[i]].min())
                    if (new == root).all():
                        break
                    root = new
                local = ids[s:e]
                smallest = {r: local[root == r].min() for r in np.unique(root[linked])}
                links = near[linked] @ copies[s:e]
                out += [(local[i], int(c), int(smallest[root[i]])) for i, c in zip(linked, links)]
            yield pd.DataFrame(out, columns=["id", "links", "to"])

    found = materialize(cells.mapInPandas(compare, "id long, links long, to long"), "vector_links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counted = (one.select("label", "key", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, "id", "left")
               .select("label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    linked = usable.select("vec_id", "label", "key").join(counted, ["label", "key"]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(rows.where(~good).select("vec_id", *alone))
