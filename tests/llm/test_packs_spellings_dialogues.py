"""Packing, spelling variants and conversation repair against brute-force versions. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from sheetcat.llm.dialogues import plan_repairs, repair_turns
from sheetcat.llm.packing import pack_documents, plan_packs
from sheetcat.llm.spelling import count_words, group_spellings


@pytest.fixture(scope="module")
def rules():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_every_token_lies_in_one_piece_and_no_room_is_left(spark, rules):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    letters = "abcdeéA1., ;'-\n\t \x1ćİß好"
    texts = ["".join(rng.choices(letters, k=rng.choice([0, 3, 40, 40, 400]))) for _ in range(150)]
    texts += [None, "", " \n", "it's 'so'.", "word<|endoftext|>word, word", "copy of this text"] + ["copy of this text"] * 40 + ["a b " * 900]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, part int, ids string")
    tokenizer = Tokenizer.from_str(rules)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.repartition(5), rules, end_id=2, size=64).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["doc_tokens"] == len(want[r["doc_id"]])
        found[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: [i for _, ids in sorted(pieces) for i in ids] for d, pieces in found.items()} == want
    assert all(start == sum(len(i) for s, i in pieces if s < start) for pieces in found.values() for start, _ in pieces)
    sizes = []
    for pieces in sequences.values():
        pieces.sort()
        assert all(o == sum(n for _, n in pieces[:k]) for k, (o, _) in enumerate(pieces))
        sizes.append(sum(n for _, n in pieces))
    assert all(n <= 64 and n & n - 1 == 0 for n in sizes)
    assert sum(n < 64 for n in sizes) <= 6


def test_plan_of_few_and_of_no_lengths():
    assert plan_packs({}, 64).n_packs == 0
    plan = plan_packs({40: 3, 1: 10**9}, 64)
    assert plan.n_packs == (120 + 10**9) // 64 + bin((120 + 10**9) % 64).count("1") and len(plan.start) < 500


def test_packing_an_empty_table(spark, rules):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, rules, end_id=2).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, rules, end_id=2, size=100)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [7, 20_000])
def test_spellings_by_brute_force(spark, cell_words):
    rng = random.Random(cell_words)
    counts = {"".join(rng.choices("abcäÿ", k=rng.randint(1, 7))): int(2 ** rng.uniform(0, 12)) for _ in range(500)}
    counts |= {"a" * 150: 9, "a" * 151: 99, "ab" * 70: 3, "ba" * 70: 80}
    words = spark.createDataFrame([*counts.items(), (None, 3), ("", 8)], "word string, n long")
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_spellings(words, cell_words=cell_words).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_are_counted_over_all_texts(spark):
    texts = ["Ähre Straße, straße-STRAßE", None, "", "strasse 好Straße好 x" * 2, "ÉTUDES études"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r["n"] for r in count_words(docs, min_count=1).collect()}
    assert found == {"straße": 5, "strasse": 1, "xstrasse": 1, "Études": 1, "études": 1}
    assert group_spellings(count_words(docs, min_count=9)).count() == 0


def cheapest(turns: list[tuple[str, bool, bool]], inserts: int = 3) -> tuple[int, str]:
    """(cost, audit) of the best of all edits of (initial, must go, cut off), by trying them all."""
    best = (99, "")
    gaps = range(inserts)
    for edits in product(*[["D"] if gone else ["K", "R"] + ["D"] for _, gone, _ in turns]):
        for more in product(gaps, repeat=len(turns) + 1):
            audit, roles, cost = "I" * more[0], "?" * more[0], 2 * sum(more)
            for (initial, _, cut_off), edit, n in zip(turns, edits, more[1:]):
                audit += edit + "I" * n
                roles += {"K": initial, "R": "?", "D": ""}[edit] + "?" * n
                cost += {"K": cut_off, "R": 2 + cut_off, "D": 3}[edit]
            if cost > best[0]:
                continue
            body = roles[1:] if roles[:1] == "s" else roles
            fits = len(body) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
            if fits and (body or not roles):
                best = min(best, (cost, audit))
    return best


@pytest.mark.parametrize("chunk", [2, 100_000])
def test_repairs_by_brute_force(spark, chunk):
    rng = random.Random(chunk)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool"], ["Yes.", "no", " \n", "Fine! ", None, "Why?", "So"]
    talks = {c: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 4))] for c in range(60)}
    rows = [(c, *turn, 7) for c, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int").repartition(3)
    plans = plan_repairs(turns, chunk)
    found = {r["conv_id"]: r for r in plans.collect()}
    after = defaultdict(list)
    for r in repair_turns(turns, plans).orderBy("place").collect():
        after[r["conv_id"]].append(r["role"])
    for c, talk in talks.items():
        seen, given, faults = set(), [], []
        for _, role, text in talk:
            text = (text or "").strip()
            fault = "blank" if not text else "duplicate" if (role, text) in seen else "truncated" if text[-1] not in ".!?" else ""
            seen.add((role, text))
            faults.append(fault)
            given.append((role[0], fault in ("blank", "duplicate"), fault == "truncated"))
        assert (found[c]["cost"], found[c]["audit"]) == cheapest(given)
        assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[c]["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(given, given[1:]))
        pairs = after[c][1:] if after[c][:1] == ["system"] else after[c]
        assert pairs == ["user", "assistant"] * (len(pairs) // 2)


def test_one_long_conversation_is_repaired_the_same_in_chunks(spark):
    rng = random.Random(1)
    rows = [(None if i % 9 else 1, i, rng.choice(["user", "assistant"]), f"{i % 97}.") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = (sorted(map(tuple, plan_repairs(turns, n).collect()), key=str) for n in (100_000, 16))
    assert whole == cut and len(whole) == 2
    assert plan_repairs(turns.limit(0)).count() == 0
