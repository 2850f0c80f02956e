"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to three bytes long, holds how often each next byte
followed. A text's code length under a language is the sum of -log2 p(next byte | longest known context);
where a context has not seen the byte, an escape probability leads to the next shorter context. The
statistics are frozen after fitting, so the cost of a byte depends on its context alone and the trees
unfold into one lookup table. The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_TO_SPACE = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letters(text: str) -> bytes:
    """Lower-case UTF-8 bytes with every run of ASCII non-letters as one space, after three spaces."""
    raw = text.lower().encode("utf-8", "replace").translate(_TO_SPACE)
    return b"   " + b" ".join(raw.split()) + b" "


def _grams(raw: bytes) -> np.ndarray:
    b = np.frombuffer(raw, np.uint8).astype(np.int64)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


@dataclass
class ContextTrees:
    """The unfolded trees: ``node`` finds the longest known context, ``bits`` the cost of the next byte."""

    languages: list[str]
    classes: np.ndarray
    width: int
    node: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> "ContextTrees":
        """``counts``: lang, gram (four bytes as one number), n."""
        languages = sorted(counts["lang"].unique())
        lang = np.searchsorted(languages, counts["lang"].to_numpy())
        gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        used = np.unique(np.concatenate([(gram >> s) & 255 for s in (0, 8, 16, 24)]))
        classes = np.zeros(256, np.int64)
        classes[used] = np.arange(1, len(used) + 1)
        width, many = len(used) + 1, len(languages)
        parts = [classes[(gram >> s) & 255] for s in (24, 16, 8, 0)]
        node = np.zeros(width ** 3, np.int32)
        cube = node.reshape(width, width, width)
        rows = [np.full((1, width, many), 8.0)]
        offset = 0
        for order in range(4):
            context = np.zeros(len(gram), np.int64)
            for p in parts[3 - order:3]:
                context = context * width + p
            known, at = np.unique(context, return_inverse=True)
            seen = np.zeros((len(known), width, many))
            np.add.at(seen, (at, parts[3], lang), n)
            total, distinct = seen.sum(1), (seen > 0).sum(1)
            if order == 0:
                parent = np.zeros(1, np.int64)
            else:
                shorter = known % (width ** (order - 1)) if order > 1 else np.zeros(len(known), np.int64)
                parent = np.searchsorted(previous, shorter)
            escape = np.where(total > 0, np.log2(np.maximum(total + distinct, 1) / np.maximum(distinct, 1)), 0.0)
            cost = rows[-1][parent] + escape[:, None, :]
            hit = seen > 0
            mass = np.broadcast_to((total + distinct)[:, None, :], seen.shape)
            cost[hit] = np.log2(mass[hit] / seen[hit])
            rows.append(cost)
            ids = np.arange(len(known), dtype=np.int32) + offset
            if order == 0:
                cube[:] = ids[0]
            elif order == 1:
                cube[:, :, known] = ids
            elif order == 2:
                cube[:, known // width, known % width] = ids
            else:
                node[known] = ids
            offset += len(known)
            previous = known
        bits = np.concatenate(rows[1:]).reshape(-1, many).astype(np.float32)
        return cls(languages, classes, width, node, np.ascontiguousarray(bits))

    def code_lengths(self, text: str, chunk: int = 1 << 20) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        c = self.classes[np.frombuffer(letters(text), np.uint8)]
        out = np.zeros(len(self.languages))
        for i in range(3, len(c), chunk):
            s = c[i - 3:i + chunk]
            at = self.node[(s[:-3] * self.width + s[1:-2]) * self.width + s[2:-1]].astype(np.int64)
            out += np.ones(len(at), np.float32) @ self.bits[at * self.width + s[3:]]
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the posterior; ``und`` and 0 without any letter."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1.0 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum())


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = 2000) -> ContextTrees | None:
    """Count byte contexts over about ``rows_per_language`` whole texts of each language.

    The rows are those with the smallest hash of their id, so a rerun takes the same ones. Rows without
    text or language are left out; None if nothing remains.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, rows_per_language / v))])
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([_grams(letters(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    counts = (picked.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees.from_counts(counts) if len(counts) else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: the id, the columns of ``keep``, ``lang_pred`` and ``score``.

    Null or letterless texts, and all texts if nothing was fitted, get ``und`` with score 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vars(trees) if trees else None)
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, F.col(text_col).alias("text"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ContextTrees(**shared.value) if shared.value else None
        for frame in frames:
            found = [model.predict(t) if model else (UNDETERMINED, 0.0) for t in frame["text"]]
            yield frame.drop(columns="text").assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    return rows.mapInPandas(predict, schema)
