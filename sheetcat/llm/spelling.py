"""Groups of words that differ by one letter, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters by two at most. Words of one length are
therefore kept in a k-d tree over their counts, and a search visits only the boxes that a word can reach by taking one
letter away and adding one. Words found there are compared letter by letter. The upper part of each tree deals the words
out to tasks, and each task builds the lower part for the words of its cell.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetcat.session import materialize

#: Letters whose code points are equal modulo this share a counter, and counts stop at the highest value. Both can only
#: make words look closer than they are.
COUNTERS, HIGHEST = 64, 100
#: Every byte of Latin-1 text as ``latin_words`` writes it.
RUNS = bytes(c if c > 191 else ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else 32 for c in range(256))


def letters(words: np.ndarray, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return words.astype(f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often every counter's letters occur in each row of ``letters``."""
    n = len(points)
    cell = points % COUNTERS + np.arange(n, dtype=np.int64)[:, None] * COUNTERS
    return np.minimum(np.bincount(cell.ravel(), minlength=n * COUNTERS), HIGHEST).astype(np.int8).reshape(n, COUNTERS)


def best_cut(held: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that divide the rows most evenly, or None if all rows are alike."""
    best, cut = 0, None
    for most in range(int(held.max())):
        left = (held <= most).sum(0)
        even = np.minimum(left, len(held) - left)
        letter = int(even.argmax())
        if even[letter] <= best:
            break
        best, cut = even[letter], (letter, most)
    return cut


def letter_tree(counts: np.ndarray, leaf_size: int) -> tuple[list[tuple], list[np.ndarray]]:
    """A k-d tree over letter counts: its nodes, and the row numbers of each leaf.

    A node is (letter, most, low, high, left, right): rows with at most ``most`` of the letter go left, and the node's box
    allows from ``low`` to ``high`` of it. A leaf is (-1, number of the leaf). The boxes fill the whole space, so rows that the
    tree was not built from have a leaf as well.
    """
    nodes, leaves = [], []
    stack = [(np.arange(len(counts)), np.zeros(COUNTERS, np.int8), np.full(COUNTERS, HIGHEST, np.int8), None, 0)]
    while stack:
        rows, low, high, parent, side = stack.pop()
        if parent is not None:
            nodes[parent][side] = len(nodes)
        cut = best_cut(counts[rows]) if len(rows) > leaf_size else None
        if cut is None:
            nodes.append([-1, len(leaves)])
            leaves.append(rows)
            continue
        letter, most = cut
        left = counts[rows, letter] <= most
        left_high, right_low = high.copy(), low.copy()
        left_high[letter], right_low[letter] = most, most + 1
        stack += [(rows[left], low, left_high, len(nodes), 4), (rows[~left], right_low, high, len(nodes), 5)]
        nodes.append([letter, most, int(low[letter]), int(high[letter]), 0, 0])
    return nodes, leaves


def reach(nodes: list[tuple], counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf with the rows of ``counts`` that get into its box by so many added and removed letters."""
    by_letter = np.ascontiguousarray(counts.T)
    everyone = np.arange(len(counts))
    stack = [(0, everyone, np.full(len(counts), added, np.int8), np.full(len(counts), removed, np.int8))]
    while stack:
        node, rows, to_add, to_remove = stack.pop()
        if not len(rows):
            continue
        if nodes[node][0] < 0:
            yield nodes[node][1], rows
            continue
        letter, most, low, high, left, right = nodes[node]
        has = by_letter[letter][rows]
        # What the box already cost in this letter is not charged again.
        rest = to_remove - np.maximum(has - most, 0) + np.maximum(has - high, 0)
        ok = rest >= 0
        stack.append((left, rows[ok], to_add[ok], rest[ok]))
        rest = to_add - np.maximum(most + 1 - has, 0) + np.maximum(low - has, 0)
        ok = rest >= 0
        stack.append((right, rows[ok], rest[ok], to_remove[ok]))


def one_edit(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of a, row of b) of words that differ by exactly one letter. The words of ``a`` are as long as those of
    ``b``, or longer by one letter."""
    length = b.shape[1]
    same = a[:, None, :length] == b[None]
    if a.shape[1] == length:
        return np.nonzero(same.sum(2) == length - 1)
    shifted = a[:, None, 1:] == b[None]
    # The letters before the removed one match in place, those after it one place later.
    prefix = np.where(same.all(2), length, same.argmin(2))
    suffix = np.where(shifted.all(2), length, shifted[:, :, ::-1].argmin(2))
    return np.nonzero(prefix + suffix >= length)


def near_in_cell(words: np.ndarray, longer: np.ndarray, equal: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (asked word, near word of the cell), for asked words of ``equal`` length and ``longer`` by one."""
    length = len(words[0])
    points = letters(words, length)
    counts = letter_counts(points)
    nodes, leaves = letter_tree(counts, leaf_size)
    boxes = [(counts[held].min(0), counts[held].max(0)) for held in leaves]
    asked_for, found = [], []
    for asked, more, added in ((equal, 0, 1), (longer, 1, 0)):
        if not len(asked):
            continue
        theirs = letters(asked, length + more)
        their_counts = letter_counts(theirs)
        for leaf, rows in reach(nodes, their_counts, added, 1):
            held, (low, high), their = leaves[leaf], boxes[leaf], their_counts[rows]
            rows = rows[(np.maximum(low - their, 0).sum(1) <= added) & (np.maximum(their - high, 0).sum(1) <= 1)]
            step = max(1, 4_000_000 // (len(held) * length))
            for i in range(0, len(rows), step):
                a, b = one_edit(theirs[rows[i:i + step]], points[held])
                asked_for.append(asked[rows[i:i + step][a]])
                found.append(words[held[b]])
    if not found:
        return np.zeros(0, object), np.zeros(0, object)
    return np.concatenate(asked_for), np.concatenate(found)


def upper_trees(words: DataFrame, cell_words: int, sample: int) -> dict[int, list[tuple]]:
    """For each length the nodes of a tree whose leaves hold about ``cell_words`` words, fitted on about ``sample`` words."""
    total = words.count()
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-total // sample) or 1)) == 0)
    seen = pd.Series([r["word"] for r in some.select("word").limit(2 * sample).collect()], dtype=object)
    leaf = max(2, cell_words * len(seen) // max(total, 1))
    return {int(n): letter_tree(letter_counts(letters(part.to_numpy(), n)), leaf)[0]
            for n, part in seen.groupby(seen.str.len()) if n}


def near_pairs(words: DataFrame, cell_words: int = 20_000, sample: int = 100_000, leaf_size: int = 24) -> DataFrame:
    """(word, near, near_n): every pair of distinct words that differ by exactly one inserted, deleted or replaced letter, in
    both directions. ``words`` has a row (word, n) for each word.

    About ``sample`` words decide where cells are cut. Every word is searched for in every cell that it can reach.
    """
    trees = words.sparkSession.sparkContext.broadcast(upper_trees(words, cell_words, sample))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = letter_tree(np.zeros((0, COUNTERS), np.int8), 1)[0]
        for frame in frames:
            for length, part in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(letters(part["word"].to_numpy(object), length))
                # Kind 0 is a word of the cell; 1 and 2 ask for words as long, and shorter by one.
                for kind, other, added, removed in ((0, length, 0, 0), (1, length, 1, 1), (2, length - 1, 0, 1)):
                    if other:
                        for cell, rows in reach(trees.value.get(other, whole), counts, added, removed):
                            yield part.iloc[rows].assign(length=other, cell=cell, kind=kind)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame[frame["kind"] == 0]
        if own.empty:
            return own[[]].assign(word=None, near=None, near_n=None)
        word = frame["word"].to_numpy(object)
        kind = frame["kind"].to_numpy()
        asked, found = near_in_cell(word[kind == 0], word[kind == 2], word[kind == 1], leaf_size)
        n = frame.drop_duplicates("word").set_index("word")["n"]
        # Shorter words do not ask for longer ones, so these pairs are turned round here.
        longer = np.fromiter(map(len, asked), int, len(asked)) > len(found[0]) if len(found) else slice(0)
        asked, found = np.concatenate([asked, found[longer]]), np.concatenate([found, asked[longer]])
        return pd.DataFrame({"word": pd.Series(asked, dtype=object), "near": pd.Series(found, dtype=object),
                             "near_n": n.reindex(found).to_numpy()})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell int, kind int")
    return dealt.groupBy("length", "cell").applyInPandas(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row (word, form): root is where following the forms ends. Forms have no circles."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def latin_words(text: str) -> bytes:
    """The runs of A-Z, a-z and À-ÿ in ``text``, with A to Z in lower case and blanks for all else, in Latin-1: one byte for
    each code point."""
    return text.encode("latin-1", "replace").translate(RUNS)


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                memory: int = 500_000) -> DataFrame:
    """(word, n): every run of ``latin_words`` with at least ``min_letters`` letters and ``min_count`` occurrences. Null texts
    have no words.

    Tasks count before they hand words on, and do so whenever they hold ``memory`` different words.
    """
    def batch(held: Counter[bytes]) -> pd.DataFrame:
        long = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= min_letters]
        held.clear()
        return pd.DataFrame(long, columns=["word", "n"], dtype=object)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                held.update(latin_words(text).split())
                if len(held) > memory:
                    yield batch(held)
        yield batch(held)

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return (texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def group_spellings(words: DataFrame, ratio: int = 5, cell_words: int = 20_000) -> DataFrame:
    """One row per word of ``words`` (word, n): ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is the most frequent word that differs from it by one letter (of equals the first by code points), if
    that is at least ``ratio`` times as frequent. ``root`` is reached by following forms to the last, and is the word itself
    if it has none. ``n_near`` counts all words one letter away. ``words`` has each word once; null and empty words are
    left out. A task searches about ``cell_words`` words.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")).where("word != ''"), "words")
    best = near_pairs(words, cell_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")), "forms")
    return (found.join(last_forms(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
