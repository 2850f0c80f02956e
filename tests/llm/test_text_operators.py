"""Text operators on small built rows, against brute-force versions or held-out accuracy. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from sheetcat.llm.fingerprints import compare_with_edit
from sheetcat.llm.language import fit_languages, identify_languages
from sheetcat.llm.lines import remove_lines, widespread_lines
from sheetcat.llm.mixture import apply_mixture, plan_mixture
from sheetcat.llm.pieces import Codec, encode_texts
from sheetcat.llm.repeats import remove_repeats
from sheetcat.llm.shingles import parities, plausible_pairs, refine, shingle_set, similar_groups
from sheetcat.llm.toxicity import fit_toxicity, score_toxicity
from sheetcat.session import WorkTables

#: Extra columns carry names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, id long, key string, part int, rank int, n int, `where` string"
WORDS = {"en": "the of and to in that was with for are this from have which would there".split(),
         "de": "der die und das nicht mit sich auch werden eine nach über können müssen für".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "x", "yz"]) for _ in range(n))


def table(spark, rows):
    """Documents from (doc_id, text, lang, source), with clashing extra columns."""
    return spark.createDataFrame([(*r, 1, "k", 2, 3, 4, "w") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = [(i, sentence(rng, lang, rng.randint(3, 120)), lang, f"s{i % 7}") for i, lang in
           enumerate(rng.choices(["en", "de"], k=120))]
    long = " ".join(sentence(rng, "en", 12) for _ in range(900))
    copy = out[3][1] + " " + sentence(rng, "en", 200)
    return out + [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", None, "s1"), (203, "123 !?", "de", None),
                  (204, long, "en", "s2"), (205, copy, "en", "s2"), (206, copy, "en", "s3"), (207, copy + " end", "en", "s3"),
                  (None, "the text without id", "en", "s1")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_language_of_held_out_texts(spark, rows):
    docs = table(spark, rows)
    trees = fit_languages(docs.where("doc_id % 3 != 0"))
    found = {r["doc_id"]: r for r in identify_languages(docs, trees).collect()}
    assert len(found) == len(rows)
    held = [r for r in rows if r[0] is not None and r[0] % 3 == 0 and r[0] < 200]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in held) >= 0.95 * len(held)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (200, 201, 202, 203))
    assert fit_languages(docs.limit(0)) is None
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, rows):
    rng = random.Random(3)
    marked = [(r[0], f"{r[1]} {' '.join(rng.sample(['grobian' + e for e in ('a', 'er', 'isch', 'tum')], 3))}", *r[2:])
              if r[0] is not None and r[0] < 120 and r[0] % 4 == 0 else r for r in rows]
    docs = table(spark, marked)
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 == 0)) for r in marked if r[0] is not None and r[0] < 120]
                                   + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    found = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == int(i % 4 == 0) for i in range(0, 120, 5))
    assert found[200] == found[201] == 0
    bare = fit_toxicity(docs.limit(0), labels)
    assert [r["predicted"] for r in score_toxicity(table(spark, [(1, "You idiot, you moron", "en", "s")]), bare).collect()] == [1]


def test_mixture_meets_capped_targets(spark):
    docs = table(spark, [(i, "w " * (1 + i % 9), "en", "big" if i % 10 else ("small" if i % 20 else None)) for i in range(400)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 8.0), (None, 1.0)], "source string, weight double")
    plan = plan_mixture(docs, weights).collect()
    assert sorted(map(str, plan)) == sorted(map(str, plan_mixture(docs, weights).collect()))
    total = sum(r["size"] for r in plan)
    target = {r["source"]: r["target"] for r in plan}
    own = {r["source"]: r["source_size"] for r in plan}
    assert target["small"] == 3 * own["small"]
    assert sum(target.values()) == pytest.approx(total)
    for source, want in target.items():
        assert sum(r["repeats"] * r["size"] + r["part"] for r in plan if r["source"] == source) == pytest.approx(want, abs=1)
    assert all(r["repeats"] * r["size"] + r["part"] <= 3 * r["size"] for r in plan)
    mixed = apply_mixture(docs, plan_mixture(docs, weights))
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == pytest.approx(total, abs=3)
    assert plan_mixture(docs.limit(0), weights).count() == 0


def test_partial_copies_keep_their_lines(spark):
    docs = table(spark, [(1, " one\n\n  two\tthree four\n", "en", "s"), (2, "a b\nc", "en", "s"), (3, "left out", "en", "s")])
    plan = spark.createDataFrame([(1, 0, 3), (2, 1, 2), (3, 0, 0)], "doc_id long, repeats int, part long")
    assert sorted((r["doc_id"], r["text"]) for r in apply_mixture(docs, plan).collect()) == [
        (1, " one\n\n  two\tthree"), (2, "a b"), (2, "a b\nc")]


def test_lines_on_many_sites_go(spark):
    shared, local = "All rights belong to their owners", "seen on two sites only"
    rows = [(i, f"  {shared} \nbody of text number {i} which is long enough to stay here\n{local if i < 4 else i}", "en", f"s{i % 8}")
            for i in range(40)]
    copied = "a whole article\nthat many sites copied\nword by word"
    rows += [(100 + i, copied, "en", f"s{i}") for i in range(8)] + [(200, None, "en", "s1"), (201, shared, "en", None)]
    docs = table(spark, rows)
    lines = widespread_lines(docs, min_sites=6)
    found = {r["doc_id"]: r["text"] for r in remove_lines(docs, lines).collect()}
    assert len(found) == len(rows)
    assert all(shared not in found[i] and f"number {i}" in found[i] for i in range(40))
    assert local in found[0] and found[100] == copied and found[200] is None
    assert remove_lines(docs.limit(0), lines).count() == 0


def test_shared_lines_go_however_little_remains(spark):
    shared = ["Free to use under the terms of the licence of this site", "Read more stories like this one in our archive"]
    copied = "a whole article\n\nthat many sites copied"
    rows = [(i, "\n".join([shared[0], f"own {i}", shared[1]]), "en", f"s{i}") for i in range(8)]
    rows += [(50, "\n".join(shared), "en", "s1")]
    rows += [(100 + i, copied + " " * i, "en", f"s{i}") for i in range(8)]
    docs = table(spark, rows)
    found = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in remove_lines(docs, widespread_lines(docs, min_sites=6)).collect()}
    assert found == ({i: (f"own {i}", 2) for i in range(8)} | {50: ("", 2)}
                     | {100 + i: (copied + " " * i, 0) for i in range(8)})


def test_similar_groups_equal_brute_force(spark, rows):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             similar_groups(table(spark, rows), words=4, similarity=0.85).collect() if r["doc_id"] is not None}
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        if i is not None:
            sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    first[a] = min(first[a], first[b])
        if all(first[first[i]] == first[i] for i in first):
            break
    assert found == {i: (len(s), first[i]) for i, s in sets.items()}
    assert found[206][1] == found[207][1] == 205


@pytest.mark.parametrize("few, rounds", [(2, 1), (2, 3)])
def test_crowded_groups_of_near_copies_equal_brute_force(spark, few, rounds):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(70):
        text = list(base) if i % 3 else base[:60] + [f"v{j}" for j in range(30)]
        for _ in range(rng.randint(1, 4)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(6)}"
        rows.append((i, " ".join(text + [f"own{i}x{j}" for j in range(rng.choice([0, 0, 3, 60]))]), "en", "s"))
    sets = {i: {tuple(t.split()[j:j + 4]) for j in range(len(t.split()) - 3)} for i, t, *_ in rows}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            first[a] = min(first[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert 3 < len(set(first.values())) < len(first)
    found = similar_groups(table(spark, rows), words=4, similarity=0.85, few=few, rounds=rounds).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == first


def test_long_texts_that_differ_are_not_compared_in_full(spark):
    """Of sets with 1,000 to 5,000 shingles, only pairs near the threshold or above it remain."""
    rng = np.random.default_rng(8)
    sets, pairs, alike = [], [], set()
    for n in (1000, 1020, 2040, 5000):
        for part in (0.05, 0.07, 0.15, 0.3):
            base = rng.integers(0, 1 << 63, n, np.uint64)
            other = np.concatenate([base[int(part * n):], rng.integers(0, 1 << 63, int(part * n) + n // 50, np.uint64)])
            pairs.append((len(sets), len(sets) + 1))
            if 100 * len(np.intersect1d(base, other)) >= 85 * len(np.union1d(base, other)):
                alike.add(pairs[-1])
            sets += [base, other]
    sizes = spark.createDataFrame([(i, len(x), bytearray(parities(x).tobytes())) for i, x in enumerate(sets)],
                                  "doc_id long, n_shingles long, parities binary")
    found = plausible_pairs(spark.createDataFrame(pairs * 2, "a long, b long"), sizes, Fraction(85, 100)).collect()
    assert len(alike) == 8 and sorted(map(tuple, found)) == sorted(alike)


def test_repeated_bytes_equal_brute_force(spark, rows):
    found = {r["doc_id"]: r for r in remove_repeats(table(spark, rows)).collect() if r["doc_id"] is not None}
    seen = set()
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - 99):
            if raw[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(raw[j:j + 100])
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(raw, gone) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(raw), sum(gone))
        assert found[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert found[206]["n_removed"] == found[206]["n_bytes"] > 0


def test_fingerprints_estimate_weighted_similarity(spark, rows):
    found = {r["doc_id"]: r for r in compare_with_edit(table(spark, rows)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    off = []
    for (i, text, *_), after in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after[1] or ""
        cut = len(text) // 3
        a, b = (Counter(t.lower().split()) for t in (text, text[:len(text) - cut] + after[:cut]))
        if a | b:
            off.append(sum((a & b).values()) / sum((a | b).values()) - found[i]["near_edited"])
        assert found[i]["n_chars"] == len(text)
    assert abs(sum(off)) / len(off) < 0.03 and sum(map(abs, off)) / len(off) < 0.08
    assert found[205]["fingerprint"] == found[206]["fingerprint"] != found[204]["fingerprint"]


def test_encoding_round_trip_and_parity(spark, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    found = encode_texts(table(spark, rows), path).collect()
    assert len(found) == len(rows) and all(r["exact"] for r in found)
    own, odd = sentencepiece.SentencePieceProcessor(model_file=path), [
        "", " ", "  a  b ", "\n\n x\t y ", "日本語 テスト 🎉", "<s> </s> <unk>", "ababab" * 9, "​z", "<0x41>", "é é"]
    with open(path, "rb") as file:
        codec = Codec(file.read())
    texts = odd + [r[1] for r in rows if r[1]]
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == own.encode(texts)
    assert codec.decode(ids) == texts
    assert {r["n_tokens"] for r in found if r["doc_id"] in (200, 201)} == {0}


def test_wrong_ids_are_not_exact():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        codec = Codec(file.read())
    texts = ["one house", "two trees"]
    assert codec.round_trip(texts)[1] == [True, True]
    house, trees = (next(w for w in codec.known if w.endswith(end)) for end in ("house", "trees"))
    codec.known[house] = codec.known[trees]
    assert codec.round_trip(texts)[1] == [False, True]
    rng = random.Random(3)
    ids = [[rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randrange(12))] for _ in range(3000)]
    assert codec.decode([np.array(i, np.int32) for i in ids]) == codec.whole.decode_batch(ids, skip_special_tokens=False)


def test_long_texts_that_share_a_passage_are_paired_not_indexed_by_their_differences(spark):
    # Texts made up for the test: 40 long ones hold one common passage, and the last two of them are near copies.
    passage = " ".join(f"common{i}" for i in range(12))
    texts = [passage + " " + " ".join(f"w{d}x{i}" for i in range(600)) for d in range(39)]
    texts.append(texts[38] + " changed")
    sets = [shingle_set(t, 4) for t in texts]
    crowded = spark.createDataFrame([(1, i, len(s), i) for i, s in enumerate(sets)], "entry long, id long, n int, component long")
    stored = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "id long, shingles binary")
    tables = WorkTables(spark)
    links, entries, pairs = refine(crowded, stored, Fraction(17, 20), tables)
    linked = {tuple(sorted(r)) for r in links.collect()}
    compared = {tuple(r) for r in pairs.collect()}
    assert entries.count() == 0
    assert len(compared) <= 40 * 39 // 2
    assert (38, 39) in linked | compared
    tables.drop()
