"""Main text of web pages, without markup and boilerplate.

A page becomes a stream of text blocks. Named containers settle most blocks: what stands in ``article`` or
``main`` is content; menus, headers, footers, sidebars, forms, adverts, notices and comments are not. An article
inside a form or a container that is only named like a sidebar or menu is content again. Every other
block is judged by its host: the word streams of the host's pages are joined, a suffix array over them finds
long runs of words that occur on several pages, and blocks that such runs cover are boilerplate. Repeats
never cut text inside an article, where a common sentence is still content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcat.llm.rows import whole_groups
from sheetcat.session import materialize

_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>")
#: Elements whose content is no text of the page. What follows those of the second line is plain characters up to their end tag.
_SKIPPED = frozenset("math noscript select svg template".split())
_RAW = frozenset("iframe script style textarea title".split())
_ENDS = {name: re.compile(rf"</{name}\b[^>]*+>", re.I) for name in _SKIPPED | _RAW}
_ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary "
                   "table tbody td tfoot th thead tr ul".split())
#: Elements that hold no main text.
AWAY = frozenset("aside button dialog footer menu nav".split())
#: Words of class, id and role names for texts of others than the page's author; an article among them is one of theirs.
OTHERS_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising comment comments disqus promo promos promoted promotion "
    "promotions related replies respond sponsor sponsored sponsors".split())
#: Words for parts of the page's frame. Layouts around an article are named by them as well.
FRAME_WORDS = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice popup search share sharing sidebar signup skip social subscribe toolbar widget".split())
#: Words of place and shape, which may stand beside those above in one name: ``right-sidebar``, but not ``with-sidebar``.
SHAPE_WORDS = frozenset(
    "area article articles bar block blog bottom box button buttons container fixed form global google header inner item items "
    "label left link links list lists main message mobile overlay page panel post posts primary privacy right secondary section "
    "site slot sticky tabs title to top unit user widgets wrap wrapper".split())
CONTENT = frozenset(("article", "main"))
CONTENT_NAMES = frozenset("articlebody article-body post-content entry-content article-content main".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_BLOCK, AWAY_BLOCK, OPEN_BLOCK = 1, 0, 2
#: Like ``AWAY_BLOCK``, but an article or main element inside is content.
_WRAPPER = 3


def _named(name: str) -> int:
    """What one class, id, role or itemprop name says of its element's text."""
    name = name.lower()
    if name in CONTENT_NAMES:
        return CONTENT_BLOCK
    words = {w for w in re.split(r"[_-]+", name) if w and not w[0].isdigit()}
    if words <= OTHERS_WORDS | FRAME_WORDS | SHAPE_WORDS:
        if words & OTHERS_WORDS:
            return AWAY_BLOCK
        if words & FRAME_WORDS:
            return _WRAPPER
    return OPEN_BLOCK


def _kind_inside(kind: int, name: str, attributes: str, names: dict[str, int]) -> int:
    """The kind of the text in an element that opens where the text is of ``kind``; ``names`` remembers what names say."""
    if kind == AWAY_BLOCK or name in ("html", "body"):
        return kind
    said, main = set(), name in CONTENT
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value.strip().lower() == "true") or (
                key == "style" and _UNSEEN.search(value)):
            return AWAY_BLOCK
        if key in ("class", "id", "role", "itemprop"):
            for word in value.split():
                if word not in names:
                    names[word] = _named(word)
                said.add(names[word])
            main = main or (key == "role" and value.strip().lower() == "main")
    if AWAY_BLOCK in said or name in AWAY or (name == "header" and kind != CONTENT_BLOCK):
        return AWAY_BLOCK
    if main:
        return CONTENT_BLOCK
    if kind == _WRAPPER or _WRAPPER in said or name == "form":
        return _WRAPPER
    return CONTENT_BLOCK if CONTENT_BLOCK in said else kind


def tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, slash, name, attributes) of every tag. Comments, and elements without text of the page, have no name.

    Each part of the page is read a bounded number of times, however badly the page is formed. An element that lacks its
    end tag reaches to the end of the page if its content is plain characters; else only its start tag is left out.
    """
    pattern, unclosed, last = _TAG, set(), page.rfind(">")
    at = page.find("<")
    while 0 <= at < last:
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = len(page) if end < 0 else end + 3
            yield at, end, "", "", ""
        elif page[at + 1] in "!?":
            end = page.find(">", at) + 1
            yield at, end, "", "", ""
        elif page[at + 1] != "/" and not page[at + 1].isalpha():
            end = at + 1
        else:
            found = pattern.match(page, at)
            if not found and (found := _LOOSE_TAG.match(page, at)):
                # Quotes do not pair up from here on.
                pattern = _LOOSE_TAG
            if not found:
                at = page.find("<", at + 1)
                continue
            slash, name, attributes = found[1], found[2].lower(), found[3]
            end = found.end()
            if not slash and name in _ENDS:
                if name not in unclosed and not (name in _SKIPPED and attributes.endswith("/")):
                    close = _ENDS[name].search(page, end)
                    if close:
                        end = close.end()
                    elif name in _RAW:
                        end = len(page)
                    else:
                        unclosed.add(name)
                name = ""
            yield at, end, slash, name, attributes
        at = page.find("<", end)


def blocks(page: str | None) -> list[tuple[int, str]]:
    """(kind, text) of every non-empty block in page order, white space collapsed and references decoded."""
    out: list[tuple[int, str]] = []
    held: list[str] = []
    stack: list[tuple[str, int]] = []
    kind, at = OPEN_BLOCK, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((AWAY_BLOCK if kind == _WRAPPER else kind, text))

    names: dict[str, int] = {}
    page = page or ""
    for start, end, slash, name, attributes in tags(page):
        if start > at:
            held.append(page[at:start])
        at = end
        if name in BLOCKS:
            close()
        if not name or name in _VOID:
            continue
        if name in ("p", "li") and not slash and stack and stack[-1][0] == name:
            kind = stack.pop()[1]
        if slash:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    if stack[i][1] != kind:
                        close()
                    kind = stack[i][1]
                    del stack[i:]
                    break
            continue
        new = _kind_inside(kind, name, attributes, names)
        if new != kind:
            close()
        if name != "p" and name != "li":
            stack.append((name, kind))
            kind = new
        elif new != kind and new != CONTENT_BLOCK:
            stack.append((name, kind))
            kind = new
    if at < len(page):
        held.append(page[at:])
    close()
    return out


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence of numbers in order, and each one's rank, by prefix doubling."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    k = 1
    while True:
        second = np.full(n, -1, np.int64)
        second[:n - k if k < n else 0] = rank[k:]
        key = rank * (n + 1) + second + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank = new
        if n == 0 or rank.max() == n - 1:
            return order, rank
        k *= 2


def word_runs(words: np.ndarray, page: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, group, spread) of all runs of ``min_words`` words that lie within one page.

    ``page`` names the page of each word. Equal runs have the same group; ``spread`` counts the distinct pages of
    each group.
    """
    none = np.zeros(0, np.int64)
    n = len(words)
    if n < min_words:
        return none, none, none
    order, _ = suffix_order(words)
    fits = order[order + min_words <= n]
    fits = fits[page[fits] == page[fits + min_words - 1]]
    if not len(fits):
        return none, none, none
    same = np.ones(len(fits) - 1, bool)
    for i in range(min_words):
        same &= words[fits[1:] + i] == words[fits[:-1] + i]
    group = np.r_[0, np.cumsum(~same)]
    return fits, group, np.bincount(np.unique(np.stack([group, page[fits]]), axis=1)[0])


def covered(n: int, starts: np.ndarray, min_words: int) -> np.ndarray:
    """Which of ``n`` words lie in a run that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + min_words, -1)
    return np.cumsum(change)[:n] > 0


def covered_by_repeats(words: np.ndarray, page: np.ndarray, min_words: int, min_pages: int) -> np.ndarray:
    """Which words lie in a run of ``min_words`` that ``min_pages`` distinct pages hold."""
    starts, group, spread = word_runs(words, page, min_words)
    return covered(len(words), starts[spread[group] >= min_pages], min_words)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, min_words: int) -> np.ndarray:
    """A 64-bit hash of the run at each of ``starts``, from the hashes of all words; equal in every task."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(min_words):
        out = (out ^ hashes[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


class _OpenWords:
    """The words of all open blocks of some pages, one after the other."""

    def __init__(self, pages: pd.DataFrame) -> None:
        self.blocks = [t.split("\n") for t in pages["blocks"]]
        texts = [(n, i, t.split()) for n, (kinds, page) in enumerate(zip(pages["kinds"], self.blocks))
                 for i, (k, t) in enumerate(zip(kinds, page)) if k == OPEN_BLOCK]
        self.places = [(n, i) for n, i, _ in texts]
        self.sizes = np.array([len(t) for _, _, t in texts])
        self.words, self.known = pd.factorize(np.array([w for _, _, t in texts for w in t], object))
        self.page = np.repeat([n for n, _, _ in texts], self.sizes)

    def hashes(self) -> np.ndarray:
        return pd.util.hash_array(self.known, categorize=False)[self.words]

    def without(self, hit: np.ndarray, max_share: float) -> list[str]:
        """The text of every page without open blocks of which more than ``max_share`` is hit."""
        share = np.add.reduceat(hit, np.r_[0, np.cumsum(self.sizes)[:-1]], dtype=np.int64) / self.sizes
        for (n, i), s in zip(self.places, share):
            if s > max_share:
                self.blocks[n][i] = ""
        return [" ".join(filter(None, p)) for p in self.blocks]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 keep: tuple[Column, ...] = (), min_words: int = 6, min_pages: int = 3, max_share: float = 0.8,
                 shard_pages: int = 2000) -> DataFrame:
    """One row per row of ``pages``: page_id, the columns of ``keep``, and ``text``, the kept blocks joined by a space.

    An open block goes if runs of ``min_words`` words that ``min_pages`` pages of its host hold cover more than
    ``max_share`` of its words. A host with more than ``shard_pages`` such pages spreads over many tasks: each counts
    the runs of its shard, the counts are added up over the host, and the shards then use the sums. Null pages and pages
    without main text give an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("page"), F.col(id_col).alias("page_id"), *keep,
                        host.alias("host"), F.col(html_col).alias("html"))
    names = ["page_id", *[c for c in rows.columns[2:-2]]]
    schema = rows.drop("html").schema.add("kinds", "binary").add("blocks", "string").add("has_open", "boolean")

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[b for b in blocks(p) if b[0] != AWAY_BLOCK] for p in frame["html"]]
            yield frame.drop(columns="html").assign(
                kinds=[bytes(k for k, _ in f) for f in found], blocks=["\n".join(t for _, t in f) for f in found],
                has_open=[any(k == OPEN_BLOCK for k, _ in f) for f in found])

    parsed = materialize(rows.mapInPandas(parse, schema), "page_blocks")
    settled, is_open = parsed.where("not has_open"), parsed.where("has_open")
    sizes = is_open.groupBy("host").agg(F.ceil(F.count("*") / shard_pages).alias("shards"))
    sharded = is_open.join(sizes, "host").withColumn("shard", F.pmod(F.xxhash64("page"), "shards"))
    shard = ["host", "shard"]

    def by_shard(some: DataFrame) -> DataFrame:
        return some.repartition(*shard).sortWithinPartitions(*shard)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, shard):
            for _, group in frame.groupby(shard, sort=False):
                found = _OpenWords(group)
                hit = covered_by_repeats(found.words, found.page, min_words, min_pages)
                yield group[names].assign(text=found.without(hit, max_share))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, shard):
            for (host, part), group in frame.groupby(shard, sort=False):
                found = _OpenWords(group)
                starts, runs, spread = word_runs(found.words, found.page, min_words)
                first = starts[np.unique(runs, return_index=True)[1]]
                yield pd.DataFrame({"host": host, "shard": part, "run": run_hashes(found.hashes(), first, min_words), "n": spread})

    def judge_shard(group: pd.DataFrame, wide: pd.DataFrame) -> pd.DataFrame:
        found = _OpenWords(group)
        ends = found.page[min_words - 1:]
        starts = np.flatnonzero(found.page[:len(ends)] == ends)
        repeated = np.isin(run_hashes(found.hashes(), starts, min_words), wide["run"].to_numpy(np.int64))
        return group[names].assign(text=found.without(covered(len(found.words), starts[repeated], min_words), max_share))

    done = settled.select(*names, F.translate("blocks", "\n", " ").alias("text"))
    small, large = sharded.where("shards = 1"), sharded.where("shards > 1")
    counts = by_shard(large).mapInPandas(count, "host string, shard long, run long, n long")
    wide = (counts.groupBy("host", "run").agg(F.sum("n").alias("n"), F.collect_list("shard").alias("shard"))
            .where(F.col("n") >= min_pages).select("host", F.explode("shard").alias("shard"), "run"))
    spread = large.groupBy(*shard).cogroup(wide.groupBy(*shard)).applyInPandas(judge_shard, done.schema)
    return done.unionByName(by_shard(small).mapInPandas(judge, done.schema)).unionByName(spread)
