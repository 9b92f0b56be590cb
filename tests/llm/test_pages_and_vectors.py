import random
import time

import numpy as np
import pytest

from rodovia.llm.components import connected_components
from rodovia.llm.neighbours import nearest_neighbours
from rodovia.llm.urls import RULES, judge_urls
from rodovia.llm.web_text import extract_text, repeated_words, text_blocks

PAGE = """<html><title>T</title><header>Site</header><nav>menu</nav><div class="cookie-notice"><div>x</div>ok?</div>
<article><h1>Ti<b>t</b>le</h1><p>One &amp;
 two<br>three<p class=ad>buy<p>four<div class="ad">buy<div>now</div></div><aside>s</aside><form><p>mail</p></form>
<script>"<p>"</script><ul><li>i<li>j</ul><section id="comments"><p>hi</p></section>1 < 2</article><footer>f</footer>"""


def test_article_text_without_its_surroundings():
    assert text_blocks(PAGE) == ["Title", "One & two three", "four", "i", "j", "1 < 2"]
    assert text_blocks("") == [] and text_blocks("<p>cut <b") == ["cut <b"]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ('<div class="layout has-sidebar"><article><p>Text</p></article></div>', ["Text"]),
        ('<article class="post comments-open"><p>Text</p></article>', ["Text"]),
        ('<body class="no-comments"><p>Text</p></body>', ["Text"]),
        ('<div class="widget"><h1>Title</h1><p>Text</p></div>', ["Title", "Text"]),
        ("<form><nav>Menu</nav><article>Text</article></form>", ["Text"]),
        ("<form><p>Text</p><button>Go</button></form>", ["Text"]),
        ("<p>Text</p><form>Name</form>", ["Text"]),
        ("<main>A text</main><article>Teaser</article>", ["A text"]),
        ("<main><p>A long text</p><article>Tease</article></main>", ["A long text", "Tease"]),
        ("<main><p>Links</p><article>A long text</article></main>", ["A long text"]),
        ('<p>one <span class="social">two</span> three</p>', ["one three"]),
        ('<article>Text</article><div class="comments"><article class="comment">Reply</article></div>', ["Text"]),
        ('<article>Text</article><div id="comments"><article>Reply</article></div>', ["Text"]),
        ('<nav><h1>Menu</h1></nav><div class="ad">Buy</div>', []),
    ],
)
def test_main_text_in_many_layouts(html, blocks):
    assert text_blocks(html) == blocks


@pytest.mark.parametrize("part", ["<a ", "</a ", '<a "', "<a '", "<!-- ", "<script ", "<p>x", '<div class="ad">', "&amp", "<"])
def test_a_megabyte_of_broken_markup_is_read_quickly(part):
    began = time.process_time()
    text_blocks(part * ((1 << 20) // len(part)))
    assert time.process_time() - began < 3


def test_odd_pages(spark):
    schema = "page_id bigint, url string, html string"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None), (2, "x", ""), (None, "http://a.b", "<article>t</article>"), (4, None, "<p>" + "w " * 300_000)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: "", 2: "", None: "t", 4: ("w " * 300_000).strip()}


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    notice = "Welcome to our site please read the terms of use carefully"
    rows = [(i, f"http://h.example/{i}", f"<div>{notice}</div><p>page {i} says something</p>") for i in range(5)]
    rows += [(9, None, None), (10, "http://h.example/x", ""), (11, "http://other.example/", f"<div>{notice}</div>")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"page {i} says something" for i in range(5)}, 9: "", 10: "", 11: notice}


@pytest.mark.parametrize("group_pages", [1024, 2])
def test_articles_lose_what_stands_in_most_of_their_host(spark, monkeypatch, group_pages):
    monkeypatch.setattr("rodovia.llm.web_text.GROUP_PAGES", group_pages)
    # Made-up pages: all articles hold a notice, four quote one text, and another host holds near copies only.
    notice = "Read our terms of use before you copy anything here"
    quote = "so it was said by many people in the old town"
    own = {i: " ".join(f"p{i}w{j}" for j in range(30)) for i in range(10)}
    rows = [(i, f"http://h.example/{i}", f"<article><p>{own[i]}</p><p>{quote if i < 4 else i}</p><p>{notice}</p></article>") for i in own]
    rows += [(10 + i, f"http://copies.example/{i}", f"<article>{own[0]} {i}</article>") for i in range(5)] + [(20, None, None)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {
        **{i: f"{own[i]}\n{quote if i < 4 else i}" for i in own},
        **{10 + i: f"{own[0]} {i}" for i in range(5)},
        20: "",
    }


def test_a_large_host_loses_what_a_few_of_its_pages_repeat(spark):
    # Made-up pages: of 3000 on one host, 3 share each of 40 notices and 2 share each of 40 others.
    notices = [" ".join(f"n{k}w{j}" for j in range(10)) for k in range(80)]
    shared = [notices[k] for k in range(80) for _ in range(3 if k < 40 else 2)]
    rows = [(i, f"http://h.example/{i}", f"<div>{n}</div><p>page {i} says something</p>") for i, n in enumerate(shared)]
    rows += [(i, f"http://h.example/{i}", f"<p>page {i}</p>") for i in range(len(rows), 3000)] + [(3000, "http://h.example/", "")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(rows) and found[2999] == "page 2999" and found[3000] == ""
    for i, notice in enumerate(shared):
        own = f"page {i} says something"
        assert found[i] == (own if i < 120 else f"{notice}\n{own}")


def test_large_and_small_hosts_give_equal_texts(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, f"http://h{i % 3}.example/{i}", "".join(f"<p>{' '.join(rng.choices('ab', k=rng.randrange(14)))}</p>" for _ in range(3))) for i in range(150)]
    pages = spark.createDataFrame([*rows, *rows[:9]], "page_id bigint, url string, html string")
    small = sorted(map(tuple, extract_text(pages).collect()))
    monkeypatch.setattr("rodovia.llm.web_text.GROUP_PAGES", 1)
    assert sorted(map(tuple, extract_text(pages).collect())) == small


def test_repeated_words_match_all_windows():
    rng = np.random.default_rng(0)
    words, page = rng.integers(0, 2, 600).astype(np.uint64), np.repeat(np.arange(30), 20)
    expected, seen = np.zeros(600, bool), {}
    windows = [(i, tuple(words[i : i + 8])) for i in range(593) if page[i] == page[i + 7]]
    for i, window in windows:
        seen.setdefault(window, set()).add(page[i])
    for i, window in windows:
        expected[i : i + 8] |= len(seen[window]) >= 3
    assert np.array_equal(repeated_words(words, page), expected)


def test_the_longest_rule_decides(spark):
    expected = {
        "http://www.EXAMPLE.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.com?a=/b": ("x.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, 1) for url in expected] * 2
    found = judge_urls(spark.createDataFrame(rows, "url string, rule int"), spark.createDataFrame(RULES, "verdict string, rule string"))
    assert found.count() == len(rows)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()} == expected


def test_nearest_neighbours_match_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, []), (None, vectors[1]), (5, vectors[5])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 7).collect()}
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    for query in ids[ids % 20 == 0]:
        score = (matrix * matrix[query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:7]
        assert [found.pop((query, k + 1)) for k in range(7)] == [(ids[i], score[i]) for i in best]
    assert not found
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(edges)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
