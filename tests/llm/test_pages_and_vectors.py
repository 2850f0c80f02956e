"""Page extraction, vector links and connected components on small built rows. All pages are made up."""

from __future__ import annotations

import os
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sheetcat.llm.pages import blocks, covered_by_repeats, extract_text
from sheetcat.llm.rows import connected_components
from sheetcat.llm.vectors import near_vectors


def test_named_containers_settle_blocks():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>x</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>one <b>two</b>three<br>four<p>five
    <script>var t = "</p>";</script><aside>side</aside><div class="comments">nice</div><p>six</article><form>f</form><footer>z"""
    assert " ".join(t for kind, t in blocks(page) if kind) == "A & B one twothree four five six"
    assert blocks(None) == blocks("") == []


def test_layout_names_and_visible_text_do_not_drop_articles():
    def text(page):
        return " ".join(t for kind, t in blocks(page) if kind)

    story = "<article><p>The story</p></article>"
    for around in ("<body class='right-sidebar'>{}</body>", "<div class='content-with-sidebar'>{}</div>",
                   "<div class='right-sidebar'>menu {}</div>", "<main><div id='sidebar'>{}</div></main>", "<form id='page'>{}</form>",
                   "<div class='overflow-hidden'>{}</div>", "<div aria-hidden='false'>{}</div>", "<div data-x='display:none'>{}</div>"):
        assert text(around.format(story)) == "The story", around
    assert text("<body class='right-sidebar'><p>Plain</p></body>") == text("<div class='with-sidebar'>Plain</div>") == "Plain"
    assert text("<p>See <a href='/hidden-gems'>these gems</a></p>") == "See these gems"
    for around in ("<div hidden>{}</div>", "<div aria-hidden='true'>{}</div>", "<div style='color:red; display: none'>{}</div>",
                   "<ol class='comment-list'>{}</ol>", "<div class='related-posts'>{}</div>", "<aside>{}</aside>"):
        assert text(around.format(story)) == "", around
    assert text("<div class='right-sidebar'>Latest news</div><ul class='main-menu'><li>Home</ul>") == ""


def test_badly_formed_pages_keep_their_text():
    def text(page):
        return " ".join(t for kind, t in blocks(page) if kind)

    assert text("<html><head><title>T</title><meta charset=x><body><p>Story</p>") == "Story"
    assert text("<head><title>T</title><style>p{}</style><article>Story</article>") == "Story"
    assert text("<p>One<svg/> two</p><svg viewBox='0'><title>t</title></svg><p>three <svg> four") == "One two three four"
    assert text("<p>One</p><SCRIPT>if (a < b) '</p>'</SCRIPT ><p>two</p><script>var x = '<p>three</p>'") == "One two"
    assert text("<p title='a > b'>One</p><p>1 < 2 <!-- <p>no</p> --> and 3 > 2</p><a title='>open</a>") == "One 1 < 2 and 3 > 2 open"


@pytest.mark.parametrize("part", ["<script ", "<svg>", '<a "x>" ', '<a "', "<", "</", "<!--", "<a '>", "<p"])
def test_time_grows_with_the_page_only(part):
    start = time.process_time()
    blocks(part * 40_000 + ">")
    assert time.process_time() - start < 5


def test_page_reader_works_where_the_library_is_missing(tmp_path):
    reader = tmp_path / "reader"
    reader.write_bytes(cloudpickle.dumps(blocks))
    code = ("import importlib.util, sys; from pyspark import cloudpickle; assert importlib.util.find_spec('sheetcat') is None; "
            "print(cloudpickle.load(open(sys.argv[1], 'rb'))(\"<div class='menu'>x</div><p>Story\"))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, str(reader)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=60)
    assert "Story" in done.stdout, done.stderr


def test_repeats_across_pages_mark_open_blocks(spark):
    greeting, closing = "Welcome to this lovely place on the net", "Every word here belongs to its own writer"
    bodies = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(9)]
    rows = [(i, f"http://Host.example/{i}", f"<div>{greeting}</div><div><p>{b}</p></div><div>{closing}</div>") for i, b in enumerate(bodies)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://other.example", "plain &lt;text&gt;")]
    found = {r["page_id"]: r["text"] for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"), keep=(F.col("url"),)).collect()}
    assert found == dict(enumerate(bodies)) | {20: "", 21: "", 22: "plain <text>"}


def test_repeats_count_over_the_whole_host(spark):
    notice = "This notice stands on just a few pages of the host"
    bodies = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(60)]
    rows = [(i, f"http://big.example/{i}", f"<div>{b}</div>" + f"<div>{notice}</div>" * (i % 20 == 7)) for i, b in enumerate(bodies)]
    rows += [(100 + i, f"http://two.example/{i}", f"<div>{notice}</div>") for i in range(2)] + [(200, "http://big.example/s", "<p>a short page only</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = dict(enumerate(bodies)) | {100: notice, 101: notice, 200: "a short page only"}
    for given, shard_pages in ((pages, 1000), (pages, 2), (pages.repartition(7), 5), (pages, 1)):
        assert {r["page_id"]: r["text"] for r in extract_text(given, shard_pages=shard_pages).collect()} == want


def test_covered_words_equal_brute_force():
    rng = np.random.default_rng(1)
    words, page = rng.integers(0, 3, 300), np.repeat(np.arange(10), 30)
    want = np.zeros(300, bool)
    runs = {i: tuple(words[i:i + 4]) for i in range(297) if page[i] == page[i + 3]}
    for i, run in runs.items():
        if len({page[j] for j, other in runs.items() if other == run}) >= 3:
            want[i:i + 4] = True
    assert (covered_by_repeats(words, page, 4, 3) == want).all()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 8, 90)] + 0.03 * rng.standard_normal((90, 16))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(np.vstack([base, near, near[:5]]))]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [None] * 16, 1)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=20).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows[:-5]]
    links = {i: {j for j, w, z in good if y == z and i != j and v @ w >= 0.98} for i, v, y in good}
    first = {i: i for i in links}
    for _ in range(20):
        first = {i: min(first[j] for j in links[i] | {i}) for i in links}
    want = {i: (len(links[i]), first[i], first[i] == i) for i in links} | {i: (0, i, True) for i in range(900, 905)}
    assert found == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100, 103: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
