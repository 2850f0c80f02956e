"""Removal of byte strings that already occurred earlier in the corpus; the first occurrence stays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier. Only equality of strings of this one
length matters, so they are compared by 64-bit hashes and need no order among suffixes. Every string is filed
under its anchor, the short run inside it with the smallest hash, which is the same wherever the string
occurs; so a group holds all matches of its strings.

Most anchors occur once or in the same surroundings as before; hashes settle those. Only where surroundings
differ do the bytes travel, and the strings of each group are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.llm.rows import group_starts, whole_groups
from sheetcat.session import materialize

ANCHOR = 16
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 17), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(b: np.ndarray) -> np.ndarray:
    up, _ = _powers(len(b) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((b.astype(np.uint64) + np.uint64(1)) * up[:len(b)])])


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the byte runs from ``start`` to ``end``, equal for equal runs."""
    _, down = _powers(len(sums))
    return _mix((sums[end] - sums[start]) * down[:len(sums)][start])


def anchors(b: np.ndarray, length: int, segment: int = 1 << 23) -> pd.DataFrame:
    """The anchors of all strings of ``length`` bytes of a text.

    anchor: hash of the anchor; span: hash of all bytes that its strings cover; at: the first string's start
    times 256 plus the number of further strings. ``length`` is at most 255.
    """
    if len(b) > segment + length:
        parts = []
        for i in range(0, len(b) - length + 1, segment):
            part = anchors(b[i:i + segment + length - 1], length, segment)
            part["at"] += i * 256
            parts.append(part)
        return pd.concat(parts)
    width = length - ANCHOR + 1
    sums = _sums(b)
    grams = _hashes(sums, slice(0, len(b) - ANCHOR + 1), slice(ANCHOR, len(b) + 1))
    low = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    rest = width - step
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    first = group_starts(place)
    last = np.r_[first[1:], len(place)] - 1
    place = place[first]
    shape = (place - first) * 256 + last - first
    span = _hashes(sums, first, last + length) + _mix(shape.astype(np.uint64))
    return pd.DataFrame({"anchor": grams[place].view(np.int64), "span": span.view(np.int64), "at": first * 256 + last - first})


def has_earlier_match(prefix: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether each string, given by the hash ``prefix``, equals one at a smaller position."""
    order = np.argsort(prefix, kind="stable")
    starts = group_starts(prefix[order])
    smallest = np.minimum.reduceat(position[order], starts) if len(starts) else position
    found = np.zeros(len(prefix), bool)
    found[order] = position[order] > np.repeat(smallest, np.diff(np.r_[starts, len(prefix)]))
    return found


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, at) for the strings of ``length`` bytes of ``docs`` (doc_id, text) that also start earlier.

    ``at`` is the start of a run of such strings times 256, plus the number of further strings.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 500):
                found = [anchors(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), length).assign(doc_id=d)
                         for d, t in zip(frame["doc_id"][i:i + 500], frame["text"][i:i + 500]) if len(t) * 4 >= length
                         and len(t.encode("utf-8", "replace")) >= length]
                if found:
                    yield pd.concat(found)

    rows = docs.where("doc_id is not null and text is not null")
    found = rows.mapInPandas(find, "anchor long, span long, at long, doc_id long")
    same, near = Window.partitionBy("anchor", "span"), Window.partitionBy("anchor")
    found = (found.withColumn("again", F.row_number().over(same.orderBy("doc_id", "at")) > 1)
             .withColumn("low", F.min("span").over(near)).withColumn("high", F.max("span").over(near))
             .where("again or low < high").select("doc_id", "anchor", "at", "again"))
    found = materialize(found, "repeated_anchors")

    spans = found.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("spans"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                raw, at = text.encode("utf-8", "replace"), np.array([s["at"] for s in spans], np.int64)
                yield pd.DataFrame({"anchor": [s["anchor"] for s in spans], "doc_id": doc_id, "at": at, "bytes": [
                    raw[s:s + length + more] for s, more in zip((at >> 8).tolist(), (at & 255).tolist())]})

    def order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["anchor"]):
            if frame.empty:
                continue
            frame = frame.sort_values(["doc_id", "at"], kind="stable")
            more = (frame["at"].to_numpy() & 255) + 1
            sizes = frame["bytes"].str.len().to_numpy()
            sums = _sums(np.frombuffer(b"".join(frame["bytes"]), np.uint8))
            within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
            starts = np.repeat(np.cumsum(sizes) - sizes, more) + within
            prefix = _hashes(sums, starts, starts + length)
            prefix = _mix(prefix + np.repeat(frame["anchor"].to_numpy().view(np.uint64), more))
            hit = np.flatnonzero(has_earlier_match(prefix, np.arange(len(prefix))))
            row = np.repeat(np.arange(len(frame)), more)[hit]
            begin = group_starts(hit - np.arange(len(hit)), row)
            count = np.diff(np.r_[begin, len(hit)])
            row, first = row[begin], within[hit[begin]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[row],
                                "at": ((frame["at"].to_numpy()[row] >> 8) + first) * 256 + count - 1})

    loose = (rows.join(spans, "doc_id").mapInPandas(cut, "anchor long, doc_id long, at long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(order, "doc_id long, at long"))
    return found.where("again").select("doc_id", "at").unionByName(loose)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the bytes that stay.

    Texts are read as UTF-8. "Earlier" means a smaller id, or an earlier start in the same document. Null
    texts count as empty. Rows with a null id keep all bytes; rows that repeat an id lose what any of them
    loses.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    gone = repeated_strings(rows, length).groupBy("doc_id").agg(F.collect_list("at").alias("gone"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, at in zip(frame["text"], frame["gone"]):
                raw = text.encode("utf-8", "replace")
                if at is None or not len(at):
                    out.append((len(raw), 0, 0, raw))
                    continue
                at = np.asarray(at, np.int64)
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, np.minimum(at >> 8, len(raw)), 1)
                np.add.at(edge, np.minimum((at >> 8) + (at & 255) + length, len(raw)), -1)
                away = np.cumsum(edge[:-1]) > 0
                out.append((len(raw), int(away.sum()), int((away & ~np.r_[False, away[:-1]]).sum()),
                            np.frombuffer(raw, np.uint8)[~away].tobytes()))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=frame["doc_id"].values)

    return rows.join(gone, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
