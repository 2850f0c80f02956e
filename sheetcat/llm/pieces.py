"""SentencePiece encoding and decoding on the ``tokenizers`` library.

A model file is a protobuf message. It is parsed here, and its normaliser, white space marker, scores and byte
fallback are rebuilt as a ``tokenizers`` pipeline that encodes batches on several threads. Both unigram and
BPE models are read; a BPE model's merges follow from the scores of its pieces.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"
WORD = f"{MARK}*[^{MARK}]+|{MARK}+"
#: Kinds of pieces and of models, as the format numbers them.
UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def read_message(raw: bytes) -> dict[int, list]:
    """The fields of one protobuf message: numbers as int, four bytes as float, the rest as bytes."""
    fields: dict[int, list] = defaultdict(list)
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            fields[number].append(varint())
        elif kind == 5:
            fields[number].append(struct.unpack_from("<f", raw, at)[0])
            at += 4
        elif kind == 1:
            fields[number].append(struct.unpack_from("<d", raw, at)[0])
            at += 8
        elif kind == 2:
            size = varint()
            fields[number].append(raw[at:at + size])
            at += size
        else:
            raise ValueError(f"not a SentencePiece model: field {number} has wire type {kind}")
    return fields


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that encodes and decodes like the given SentencePiece model."""
    top = read_message(model)
    trainer, rules = read_message(top[2][0]), read_message(top[3][0])
    rule = lambda number: (rules[number] or [1])[0]
    pieces = [(p[1][0].decode(), (p[2] or [0.0])[0], (p[3] or [1])[0]) for p in map(read_message, top[1])]
    unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), None)
    fallback = bool((trainer[35] or [0])[0])
    if (trainer[3] or [UNIGRAM])[0] == BPE:
        ids = {p: i for i, (p, _, _) in enumerate(pieces)}
        usable = {p: s for p, s, kind in pieces if kind not in (UNKNOWN, CONTROL, UNUSED, BYTE)}
        merges = [(-score, i, p[:i], p[i:]) for p, score in usable.items() for i in range(1, len(p))
                  if p[:i] in usable and p[i:] in usable]
        core = models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges)], fuse_unk=True, byte_fallback=fallback,
                          unk_token=None if unknown is None else pieces[unknown][0])
    else:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unknown, fallback)
    tokenizer = Tokenizer(core)

    steps = [normalizers.Precompiled(rules[2][0])] if rules[2] and rules[2][0] else []
    if rule(4):
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rule(3):
        steps.append(normalizers.Prepend(MARK))
    if rule(5):
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARK in p.lstrip(MARK) for p, _, _ in pieces):
        # No piece crosses from a word into the next marker, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD), "isolated")
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == USER_DEFINED])
    tail = [decoders.Strip(" ", 1, 0)] if rule(3) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts.

    Where words can be encoded one by one, each distinct word is encoded once and remembered; ``memory`` bounds
    how many are. Decoding always reads the ids of whole texts. Ids are arrays of int32.
    """

    def __init__(self, model: bytes, memory: int = 1_000_000):
        self.whole = build_tokenizer(model)
        self.by_word = bool(self.whole.pre_tokenizer) and not self.whole.get_added_tokens_decoder()
        if self.by_word:
            self.single = build_tokenizer(model)
            self.single.normalizer = normalizers.Sequence([])
            rules = read_message(read_message(model)[3][0])
            #: Without a character map and white space rules, only the marker is to be set.
            self.plain = not (rules[2] and rules[2][0]) and rules[4] == [0] and rules[5] != [0]
            self.prefix = self.whole.normalizer.normalize_str("a") == MARK + "a"
            self.bytes_of = {i: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(MARK, " ").encode()
                             for p, i in self.whole.get_vocab().items()}
        self.known: dict[str, bytes] = {}
        self.memory = memory

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.decode_one(i.tolist()) for i in ids]

    def decode_one(self, ids: list[int]) -> str:
        """Joins the bytes of the pieces; the library reads ids that are unknown or no valid UTF-8."""
        if self.by_word:
            try:
                text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
                return text[1:] if self.prefix and text[:1] == " " else text
            except (KeyError, UnicodeDecodeError):
                pass
        return self.whole.decode(ids, skip_special_tokens=False)

    def round_trip(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether these very ids decode to the text."""
        ids = self.encode(texts)
        return ids, [a == b for a, b in zip(texts, self.decode(ids))]

    def normalize(self, text: str) -> str:
        if self.plain:
            return (MARK if self.prefix else "") + text.replace(" ", MARK)
        return self.whole.normalizer.normalize_str(text)

    def learn(self, words: list[str], chunk: int = 2000) -> None:
        """Encode new words, many in one call.

        A word without a leading marker can only open a text, and one that ends in a marker can only close it, so
        these go alone.
        """
        inner = [w for w in words if w[0] == MARK and w[-1] != MARK]
        chunks = [inner[i:i + chunk] for i in range(0, len(inner), chunk)]
        chunks += [[w] for w in words if w[0] != MARK or w[-1] == MARK]
        found = self.single.encode_batch(["".join(c) for c in chunks], add_special_tokens=False)
        for c, e in zip(chunks, found):
            raw, word = np.array(e.ids, np.int32).tobytes(), np.array(e.word_ids)
            ends = [*(4 * np.flatnonzero(word[1:] != word[:-1]) + 4).tolist(), len(raw)]
            self.known.update(zip(c, [raw[i:j] for i, j in zip([0, *ends], ends)]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(e.ids, np.int32) for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
        words = [re.findall(WORD, self.normalize(t)) if t else [] for t in texts]
        if len(self.known) > self.memory:
            self.known.clear()
        self.learn(list(set().union(*words) - self.known.keys()))
        return [np.frombuffer(b"".join([self.known[w] for w in each]), np.int32) for each in words]


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """The model file, from any store that Spark reads, or from the driver's own disk."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[Column, ...] = (), batch_chars: int = 4_000_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, the columns of ``keep``, ``token_ids``, ``n_tokens``, and ``exact``:
    whether decoding gives the text back.

    Null texts count as empty; an empty text has no tokens. Texts go to the encoder in batches of about
    ``batch_chars`` characters.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"model": model_bytes(spark, model_path)})
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = (rows.drop("text").schema.add("token_ids", ArrayType(IntegerType())).add("n_tokens", "integer").add("exact", "boolean"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        # The value lives as long as the worker process, and with it the words that the codec remembers.
        state = shared.value
        codec = state.setdefault("codec", None) or Codec(state["model"])
        state["codec"] = codec
        for frame in frames:
            sizes = frame["text"].str.len().cumsum().to_numpy()
            for _, part in frame.groupby(sizes // batch_chars):
                texts = part["text"].tolist()
                ids, exact = codec.round_trip(texts)
                yield part.drop(columns="text").assign(
                    token_ids=ids, n_tokens=[len(i) for i in ids],
                    exact=exact)

    return rows.mapInPandas(encode, schema)
