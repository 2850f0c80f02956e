"""Helpers shared by the text and vector operators: groups inside tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcat.session import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_groups(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted frames so that no group of equal ``keys`` is cut between two of them.

    Only the last, possibly unfinished group of a frame is held back. Callers bound the size of a group.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        same = np.ones(len(frame), bool)
        for k in keys:
            col = frame[k].to_numpy()
            same &= col == col[-1]
        start = int(np.argmax(same))
        if start == 0 and held and all(held[-1][k].iloc[-1] == frame[k].iloc[-1] for k in keys):
            held.append(frame)
            continue
        yield pd.concat([*held, frame.iloc[:start]], ignore_index=True) if held else frame.iloc[:start]
        held = [frame.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(*cols: np.ndarray) -> np.ndarray:
    """Positions where a new group of equal values begins in sorted columns."""
    n = len(cols[0])
    if n == 0:
        return np.zeros(0, np.int64)
    new = np.zeros(n, bool)
    new[0] = True
    for c in cols:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) for every id that occurs in ``links``; component_id is the smallest reachable id.

    Each pass first points the larger neighbours of every id to its smallest neighbour, then the smaller
    ones. The number of passes grows with the logarithm of the longest chain. Every pass is written to
    the shared folder, so a lost executor costs one pass at most and the plan stays short.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct())
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(low, "u").where("v > u and v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u != v").distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before == now:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
