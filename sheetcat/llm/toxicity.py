"""Toxicity scores by weak supervision.

Many weak voters look at a document: each owns a few words or word beginnings that are rare in clean
texts, or a pattern of their number. A generative label model estimates by expectation
maximisation how often each voter fires on toxic and on clean documents, and how strongly voters fire
together beyond that; correlated voters share one vote. A linear classifier is then trained on the
posterior labels and scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common English insults, known before any label is seen.
SEED_TERMS = ("asshole", "bastard", "clown", "disgusting", "dumb", "idiot", "loser", "moron", "pathetic", "scum",
              "stupid", "trash", "worthless")
STEMS = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and the beginnings of longer words marked by a trailing ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:k] + "*" for w in words if len(w) > k} for k in STEMS))


@dataclass
class ToxicityModel:
    """``owner`` maps a term to its voter; ``weights`` and ``bias`` are the linear classifier."""

    owner: dict[str, int]
    voters: int
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        z = self.bias + float(features(text, self.owner, self.voters) @ self.weights)
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -50, 50))))


def features(text: str | None, owner: dict[str, int], voters: int) -> np.ndarray:
    """The votes on one text, as the classifier takes them."""
    return as_features(counts_of(terms_of(text), owner, voters)[None, :])[0]


def as_features(counts: np.ndarray) -> np.ndarray:
    """Log counts of each voter's terms, then whether any and whether several terms occur."""
    hits = counts.sum(1, keepdims=True)
    return np.hstack([np.log2(1 + counts), hits > 0, hits > 1])


def label_model(votes: np.ndarray, start: np.ndarray, passes: int = 50) -> np.ndarray:
    """Posterior that each row is toxic, from a matrix of fired voters and first guesses of the posterior.

    Given the true class voters fire independently, except that voters whose residuals correlate count
    as shares of one voter.
    """
    fired, p = votes.astype(np.float64), start.astype(np.float64)
    share = np.ones(fired.shape[1])
    for step in range(passes):
        prior = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        rate = [(fired * w[:, None]).sum(0) + s for w, s in ((p, 0.5), (1 - p, 0.05))]
        on, off = rate[0] / (p.sum() + 1), rate[1] / ((1 - p).sum() + 1)
        if step == 5:
            left = fired - p[:, None] * on - (1 - p[:, None]) * off
            scale = np.sqrt((left ** 2).mean(0)) + 1e-9
            together = np.abs((left / scale).T @ (left / scale)) / len(left)
            share = 1.0 / np.where(together > 0.3, together, 0).sum(1).clip(1.0)
        gain = share * (fired * np.log(on / off) + (1 - fired) * np.log((1 - on) / (1 - off)))
        new = 1.0 / (1.0 + np.exp(-np.clip(np.log(prior / (1 - prior)) + gain.sum(1), -50, 50)))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def train_linear(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, passes: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    penalty = decay * len(x) * np.eye(a.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(passes):
        q = 1.0 / (1.0 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (q * (1 - q) + 1e-6)[:, None]) + penalty, a.T @ (q - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows_per_class: int = 6000, voters: int = 24,
                 terms_per_voter: int = 10) -> ToxicityModel:
    """Fit on about ``rows_per_class`` labelled whole texts of either class, those with the smallest id hash.

    Of copies that share their smallest word hash the one with the smallest id counts, so that a much copied text does not turn its
    own words into signs of toxicity. Terms are taken if they occur in several toxic texts and in next to
    no clean one. Rows with a null id, text or label are left out. Without labelled texts of both
    classes the known insults alone decide.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
             .where("id is not null and y in (0, 1)").groupBy("id").agg(F.max("y").alias("y")))
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    share = F.when(F.col("y") == 1, min(1.0, rows_per_class / sizes.get(1, 1))).otherwise(
        min(1.0, rows_per_class / sizes.get(0, 1)))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    # These are about twice rows_per_class ids, so the texts stay where they are.
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
             .join(F.broadcast(known), "id").select("id", "text", "y"))

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for id_, text, y in zip(frame["id"], frame["text"], frame["y"]):
                terms = terms_of(text)
                key = min((hash_of(t) for t in terms if len(t) > 6), default=hash_of(text))
                rows.append((id_, key, int(y), sorted(terms)))
            yield pd.DataFrame(rows, columns=["id", "key", "y", "terms"])

    kind = texts.schema["id"].dataType.simpleString()
    found = (texts.mapInPandas(gather, f"id {kind}, key long, y int, terms array<string>")
             .groupBy("key", "y").agg(F.min_by("terms", "id").alias("terms")).persist())
    totals = {r["y"]: r["count"] for r in found.groupBy("y").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    owner: dict[str, int] = {t: i % voters for i, t in enumerate(SEED_TERMS)}
    if not toxic or not clean:
        found.unpersist()
        return ToxicityModel(owner, voters, np.r_[np.full(voters, 2.0), 2.0, 2.0], -4.0)
    least = max(3, round(0.01 * toxic))
    strong = (found.select("y", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count_if(F.col("y") == 1).alias("toxic"), F.count_if(F.col("y") == 0).alias("clean"))
              .where((F.col("toxic") >= least) & (F.col("toxic") / toxic >= 20 * (F.col("clean") + 0.5) / clean))
              .orderBy(F.desc("toxic"), "clean", "term").limit(voters * terms_per_voter).collect())
    for i, row in enumerate(strong):
        owner.setdefault(row["term"], i % voters)

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"y": frame["y"], "x": [
                [float(c) for c in counts_of(set(terms), owner, voters)] for terms in frame["terms"]]})

    sample = found.select("y", "terms").mapInPandas(vote, "y int, x array<double>").toPandas()
    found.unpersist()
    counts, y = np.array(sample["x"].tolist()), sample["y"].to_numpy()
    # A stored label is one more voter with a known small error, as people mislabel now and then.
    posterior = label_model(counts > 0, np.where(y == 1, 0.95, 0.05))
    odds = np.log(np.clip(posterior, 1e-6, 1 - 1e-6) / np.clip(1 - posterior, 1e-6, 1)) + np.where(y == 1, 2.0, -2.0)
    soft = 1.0 / (1.0 + np.exp(-odds))
    weights, bias = train_linear(as_features(counts), soft)
    return ToxicityModel(owner, voters, weights, bias)


def counts_of(terms: set[str], owner: dict[str, int], voters: int) -> np.ndarray:
    """How many of each voter's terms are in ``terms``."""
    by = Counter(owner[t] for t in terms & owner.keys())
    return np.array([by.get(v, 0) for v in range(voters)])


def hash_of(term: str) -> int:
    """A 63-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh3_64_intdigest(term.encode("utf-8", "replace")) >> 1


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[Column, ...] = (), keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: the id, the columns of ``keep``, the text if wanted, ``score`` and ``predicted``.

    Null and empty texts are scored like texts without any sign of toxicity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, F.col(text_col).alias("text"))
    away = [] if keep_text else ["text"]
    schema = rows.drop(*away).schema.add("score", "double")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = ToxicityModel(**shared.value)
        for frame in frames:
            yield frame.drop(columns=away).assign(score=[fitted.score(t) for t in frame["text"]])

    return rows.mapInPandas(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
