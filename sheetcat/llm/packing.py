"""Packing of documents into sequences of one size, shortest pack first over the histogram of lengths.

A document's windows of full size are sequences of their own. What is left of it is shorter than a sequence, so the
whole corpus has fewer different lengths than a sequence has tokens. The plan is made for these lengths and their counts:
the longest go first, each into the packs with the most room, and packs filled alike stay one entry with a count. The
room of all packs together is the number of tokens, and a length that fits nowhere whole is cut, so every pack is filled.
Each document then finds its place in the plan by its rank among the documents of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetcat.session import materialize

#: Marks that may follow a word directly and always are tokens of their own.
TAILS = ",.;:!?"


@dataclass
class Plan:
    """Where every rank of every length goes.

    Each length has a range of slots, one for each of its documents. Entry i holds the slots from ``start[i]`` up to the
    next start: slot ``start[i] + k`` puts ``length[i]`` tokens at ``offset[i]`` of sequence ``pack[i] + k``. If the length
    was cut, its other tokens have slot ``rest[i] + k``, else ``rest[i]`` is -1.
    """

    first_slot: dict[int, int]
    n_packs: int
    start: np.ndarray
    length: np.ndarray
    pack: np.ndarray
    offset: np.ndarray
    rest: np.ndarray


def plan_packs(counts: Mapping[int, int], size: int) -> Plan:
    """A plan for ``counts`` documents of each length below ``size``, a power of two.

    All packs hold ``size`` tokens, but for the last ones: these are powers of two that add up to the remainder.
    """
    total = sum(length * n for length, n in counts.items())
    rooms, n_packs = ([(-size, 0, total // size, 0)] if total >= size else []), total // size
    for bit in reversed(range(size.bit_length())):
        if total % size & 1 << bit:
            rooms.append((-(1 << bit), n_packs, 1, 0))
            n_packs += 1
    heapq.heapify(rooms)
    first_slot, slots, lengths = {}, 0, []
    for length in sorted(counts, reverse=True):
        if length > 0 and counts[length] > 0:
            first_slot[length] = slots
            lengths.append((-length, slots, counts[length]))
            slots += counts[length]
    entries = []
    while lengths:
        length, slot, n = heapq.heappop(lengths)
        room, pack, alike, used = heapq.heappop(rooms)
        length, room, taken = -length, -room, min(n, alike)
        piece, rest = min(length, room), -1
        if n > taken:
            heapq.heappush(lengths, (-length, slot + taken, n - taken))
        if alike > taken:
            heapq.heappush(rooms, (-room, pack + taken, alike - taken, used))
        if room > piece:
            heapq.heappush(rooms, (piece - room, pack, taken, used + piece))
        if length > piece:
            rest, slots = slots, slots + taken
            heapq.heappush(lengths, (piece - length, rest, taken))
        entries.append((slot, piece, pack, used, rest))
    return Plan(first_slot, n_packs, *np.array(sorted(entries), np.int64).reshape(-1, 5).T)


class WordEncoder:
    """Token ids of texts by a tokenizer whose words end at white space.

    Each distinct word is encoded once and remembered. Once ``memory`` words are held, only those that are used again stay.
    Ids are bytes, two for each where the vocabulary allows it, else four.
    """

    def __init__(self, rules: str, memory: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(rules)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        if self.encode_each(["a \t\nb"]) != [b"".join(self.encode_each(["a", "b"]))]:
            raise ValueError("the tokenizer joins words across white space")
        self.tails = dict(zip(TAILS, self.encode_each(list(TAILS))))
        upper, lower = self.encode_each(["QUÉ", "qué"])
        self.ignores_case = upper == lower
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.memory = memory

    def encode_each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def recall(self, words: Iterable[str]) -> list[str]:
        """Those of ``words`` that are not known; words last used long ago are taken over."""
        new = []
        for w in words:
            if w not in self.known:
                if w in self.older:
                    self.known[w] = self.older[w]
                else:
                    new.append(w)
        return new

    def plain_form(self, word: str) -> str:
        """``word`` in lower case if the tokenizer ignores case and this is the same for each letter alone."""
        lower = word.lower() if self.ignores_case and "Σ" not in word else word
        return lower if len(lower) == len(word) else word

    def learn(self, words: list[str], chunk: int = 1000) -> None:
        """Encode new words. Those of letters alone go many in one text, which is faster; a mark at the end of a word is
        looked up apart if the letter before it is Latin and no accent comes off in lower case."""
        ends = {w: w[:-1] for w in words if w[-1:] in self.tails and w[-2:-1] < "\u0300" and w[-2:-1].lower().isalpha()}
        stems = {w: self.plain_form(w) for w in self.recall(dict.fromkeys(ends.get(w, w) for w in words))}
        new = self.recall(dict.fromkeys(stems.values()))
        plain, alone = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        chunks = [plain[i:i + chunk] for i in range(0, len(plain), chunk)]
        for part, found in zip(chunks, self.tokenizer.encode_batch([" ".join(c) for c in chunks], add_special_tokens=False)):
            raw, word = np.array(found.ids, self.dtype).tobytes(), np.array(found.word_ids)
            cuts = ((np.flatnonzero(word[1:] != word[:-1]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) + 1 == len(part):
                self.known.update(zip(part, [raw[i:j] for i, j in zip([0, *cuts], [*cuts, len(raw)])]))
            else:
                alone += part
        self.known.update(zip(alone, self.encode_each(alone)))
        self.known.update((w, self.known[form]) for w, form in stems.items())
        self.known.update((w, self.known[stem] + self.tails[w[-1]]) for w, stem in ends.items())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.memory:
            self.known, self.older = {}, self.known
        self.learn(self.recall(distinct))
        found = [self.known[w] for w in distinct]
        ids = list(map(found.__getitem__, coded.indices.to_numpy().tolist()))
        bounds = (words.offsets.to_numpy() - words.offsets[0].as_py()).tolist()
        return [b"".join(ids[a:b]) for a, b in zip(bounds, bounds[1:])]


def text_batches(batch: pa.RecordBatch, column: str, chars: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have about ``chars`` bytes together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // chars
    cuts = [0, *(np.flatnonzero(total[1:] != total[:-1]) + 1).tolist(), len(total)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def tokenize(docs: DataFrame, rules: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text",
             chars: int = 4_000_000) -> DataFrame:
    """Every document's ids with ``end_id`` after them, and what it takes to rank documents of equal length.

    ``part`` names the task that read a document. ``tail`` is the number of tokens beyond its full windows, ``rank`` counts
    the documents of that tail in the part before it, and ``windows`` the full windows in the part before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"rules": rules})
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part int, tokens long, tail int, rank long, windows long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The value lives as long as the worker process, and with it the words that the encoder remembers.
        state = shared.value
        encoder = state.setdefault("encoder", None) or WordEncoder(state["rules"])
        state["encoder"] = encoder
        part, windows, ranks = TaskContext.get().partitionId(), 0, np.zeros(size, np.int64)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for some in text_batches(batch, "text", chars):
                out = []
                for ids in encoder.encode(pc.fill_null(some["text"], "")):
                    tokens = len(ids) // encoder.dtype.itemsize + 1
                    tail = tokens % size
                    out.append((part, tokens, tail, ranks[tail], windows, ids + end))
                    ranks[tail] += 1
                    windows += tokens // size
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([some["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                                 ["doc_id", "part", "tokens", "tail", "rank", "windows", "ids"])

    return rows.mapInArrow(encode, schema)


def find_pieces(plan: Plan, tails: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, length, sequence, offset) of every piece of the given tails, a document's pieces in order."""
    base = np.full(max([0, *plan.first_slot]) + 1, -1, np.int64)
    base[list(plan.first_slot)] = list(plan.first_slot.values())
    doc = np.flatnonzero(tails > 0)
    slot, found = base[tails[doc]] + ranks[doc], []
    while len(doc):
        entry = np.searchsorted(plan.start, slot, "right") - 1
        k = slot - plan.start[entry]
        found.append((doc, plan.length[entry], plan.pack[entry] + k, plan.offset[entry]))
        cut = plan.rest[entry] >= 0
        doc, slot = doc[cut], (plan.rest[entry] + k)[cut]
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def pack_documents(docs: DataFrame, rules: str, end_id: int, size: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (32-bit little-endian integers).

    ``rules`` is the JSON text of a tokenizer whose words end at white space; ``end_id`` closes every document. Sequences
    have ``size`` tokens, a power of two, except for a few last ones whose sizes are smaller powers of two; none has
    room left. Their ids are unique but not consecutive. A null or empty text is its closing token. Rows with equal or null
    ids are documents of their own.
    """
    if size < 1 or size & size - 1:
        raise ValueError("size must be a power of two")
    spark = docs.sparkSession
    stored = materialize(tokenize(docs, rules, end_id, size, id_col, text_col), "tokens")
    per_part = stored.where("tail > 0").groupBy("tail", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ranks")
    # At most one row for each length below the size of a sequence.
    counts = {r["tail"]: r["n"] for r in before.groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    shared = spark.sparkContext.broadcast(vars(plan_packs(counts, size)))
    ranked = (stored.join(before.drop("n"), ["tail", "part"], "left")
              .select("doc_id", "part", "tokens", "tail", (F.col("rank") + F.coalesce("before", F.lit(0))).alias("rank"), "windows", "ids"))
    schema = (f"doc_id {stored.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = Plan(**shared.value)
        for whole in batches:
            for batch in text_batches(whole, "ids", 8_000_000):
                part, tokens, tail, rank, windows = (batch[c].to_numpy() for c in ("part", "tokens", "tail", "rank", "windows"))
                full = tokens // size
                owner = np.repeat(np.arange(len(full)), full)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
                # Full windows are numbered after the packs, in a range of their own for each part.
                sequence = plan.n_packs + (part[owner].astype(np.int64) << 32) + windows[owner] + nth
                doc, length, pack, offset = find_pieces(plan, tail, rank)
                new = np.concatenate([[True], doc[1:] != doc[:-1]])[:len(doc)]
                done = np.cumsum(length) - length
                start = full[doc] * size + done - done[new][np.cumsum(new) - 1]
                doc, start = np.concatenate([owner, doc]), np.concatenate([nth * size, start])
                length = np.concatenate([np.full(len(owner), size), length])
                sequence, offset = np.concatenate([sequence, pack]), np.concatenate([np.zeros(len(owner), np.int64), offset])
                raw = batch["ids"].to_pylist()
                held = [np.frombuffer(r, f"<u{len(r) // n}") for r, n in zip(raw, tokens.tolist())]
                ids = [held[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in (start, length, tokens[doc], sequence, offset)),
                     pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return ranked.mapInArrow(deal, schema)


def read_rules(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file, from the driver's own disk or any store that Spark reads."""
    from sheetcat.llm.pieces import model_bytes

    return model_bytes(spark, path).decode()
