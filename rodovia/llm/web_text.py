"""The main text of web pages.

Words of a host's pages are put in one stream, whose suffixes are sorted by their first words,
and runs that the host repeats are taken out. Where a page marks its article, only that is
read, and as articles quote and copy each other, a run must stand in most articles of the host
to go. From other pages goes what several different pages hold. Where a host has more pages
than one task can hold, Spark counts the pages of runs instead, with equal results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.frames import PAGES, identity
from rodovia.llm.urls import url_host
from rodovia.llm.words import find_words, run_hashes, shingle_sets
from rodovia.sources.tables import load_table

RUN = 8  # a repeated run has at least so many words
REPEATS = 3  # and stands on at least so many different pages of the host
GROUP_PAGES = 1024  # a host with at most so many pages is compared in one task
GROUP_BYTES = 1 << 24  # if they also have at most so many bytes
MARKED = r"(?i)<(article|main)[\s/>]"

# Unquoted attributes hold no "<", so that each of many unclosed tags is read only up to the next one.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^<>]*+>""", re.S
)
_LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in an element's class, id or role that mark it as no part of the text.
_OTHER = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored "
    "subscribe toolbar widget".split()
)
_COMMENTS = {"comment", "comments", "disqus"}
# Words that make a label a statement about the element, as in "has-sidebar" or "comments-open".
_STATES = set("has no not with without is open closed enabled disabled allowed".split())


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of the text, by its name or labels."""
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body"):
        return False
    words = _COMMENTS if name in ("article", "main") else _OTHER
    for label in " ".join("".join(found) for found in _LABELS.findall(attributes)).lower().split():
        parts = re.split(r"[^a-z0-9]+", label)
        if not words.isdisjoint(parts) and _STATES.isdisjoint(parts):
            return True
    return False


def text_blocks(html: str) -> list[str]:
    """Texts of a page's blocks in order, without menus, adverts and the like.

    Only the blocks of a ``main`` element count, or of the ``article`` elements if these make
    up most of it or there is no ``main``. Without either, all blocks count. A form or an
    element labelled as something else still counts from the page's title, ``main`` or first
    ``article`` on, as it then wraps the page; so does a form on a page without other text.
    """
    return _read_blocks(html, _ASIDE) or _read_blocks(html, _ASIDE - {"form"})


def _main_blocks(blocks: list[tuple[bool, bool, str]]) -> list[str]:
    """Texts of the main part from (in an article, in main, text) of all blocks."""
    articles = [text for in_article, _, text in blocks if in_article]
    main = [text for _, in_main, text in blocks if in_main]
    if main:
        articles = [text for in_article, in_main, text in blocks if in_article and in_main]
        return articles if 2 * sum(map(len, articles)) >= sum(map(len, main)) else main
    return articles or [text for *_, text in blocks]


def _read_blocks(html: str, aside: set[str]) -> list[str]:
    blocks: list[tuple[bool, bool, str]] = []
    depth = {"article": 0, "main": 0}
    parts: list[str] = []
    skipped, inner, at = "", 0, 0
    has_begun = False  # whether the title, main or an article has been met

    def close() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append((depth["article"] > 0, depth["main"] > 0, text))
        parts.clear()

    while tag := _TAG.search(html, at):
        if not skipped:
            parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        ends = tag[1] == "/"
        if name in _RAW and not ends:
            end = re.compile(rf"</{name}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped == "p" and name in _BLOCKS and not ends:
            skipped = ""  # a block ends a paragraph before it
        begins = name in ("h1", "article", "main") and not ends and not _is_other(name, tag[3] or "", True)
        if begins and not has_begun and skipped not in _ASIDE - {"form"}:
            skipped = ""  # what seemed to be beside the text is around it
        has_begun |= begins and not skipped
        if skipped:
            if name == skipped:
                inner += -1 if ends else 1
            if not inner:
                skipped = ""
            continue
        if name in _BLOCKS:
            close()
        elif name == "br" or name in ("td", "th"):
            parts.append(" ")
        is_known = name in _ASIDE and name not in aside
        if not ends and name and name not in _EMPTY and not is_known and _is_other(name, tag[3] or "", depth["article"] > 0):
            skipped, inner = name, 1
        elif name in depth:
            depth[name] = max(0, depth[name] + (-1 if ends else 1))
    if not skipped:
        parts.append(html[at:])
    close()
    return _main_blocks(blocks)


def run_pages(words: np.ndarray, page: np.ndarray) -> np.ndarray:
    """How many different pages hold the run of ``RUN`` words that begins at each word.

    ``words`` are hashes of all pages' words in a row and ``page`` the page of each. Suffixes
    are ranked by their first word, then two, four and so on, up to the length of a run. A
    rank includes the end of the page, so that no run goes beyond it; where one would, 0 is given.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    length = 1
    while length < RUN:
        step = min(length, RUN - length)
        later = np.zeros(n, np.int64)
        later[: n - step] = np.where(page[step:] == page[: n - step], rank[step:], 0)
        alive = (rank > 0) & (later > 0)
        rank = np.where(alive, np.unique(rank * (n + 2) + later, return_inverse=True)[1] + 1, 0)
        length += step
    pairs = np.unique(np.stack([rank[rank > 0], page[rank > 0]]), axis=1)
    pages = np.bincount(pairs[0], minlength=int(rank.max(initial=0)) + 1)
    return np.where(rank > 0, pages[rank], 0)


def repeated_words(words: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Which of the words stand in a run of ``RUN`` words that ``REPEATS`` different pages have."""
    return _in_runs(run_pages(words, page) >= REPEATS)


def _in_runs(begins: np.ndarray) -> np.ndarray:
    """Which words stand in a run, given at which words runs begin."""
    change = begins.astype(np.int64)
    change[RUN:] -= begins[: max(0, len(begins) - RUN)]
    return np.cumsum(change) > 0


def _unique_part(block: list[str], repeated: list[bool]) -> str:
    """A block without what is repeated; a part of it only if that is a run of its own."""
    if all(repeated):
        return ""
    kept = []
    for gone, run in groupby(zip(repeated, block), key=lambda pair: pair[0]):
        words = [word for _, word in run]
        if not gone or len(words) < RUN:
            kept += words
    return " ".join(kept)


def _block_words(text: str) -> list[list[str]]:
    return [line.split(" ") for line in text.split("\n")] if text else []


def _unique_text(page: list[list[str]], gone: Iterator[bool]) -> str:
    """The text of a page's blocks without the words that are ``gone``."""
    return "\n".join(filter(None, [_unique_part(block, [next(gone) for _ in block]) for block in page]))


def _word_stream(texts: list[str]) -> tuple[list[list[list[str]]], list[int], np.ndarray, np.ndarray]:
    """The different texts as blocks of words, the number of each text, and hash and text of all their words."""
    same: dict[str, int] = {}
    number = [same.setdefault(text, len(same)) for text in texts]
    different = [_block_words(text) for text in same]
    stream = [word for page in different for block in page for word in block]
    owner = np.repeat(np.arange(len(different)), [sum(map(len, page)) for page in different])
    return different, number, find_words(pa.array(stream, pa.string())).hashes(), owner


def _with_texts(table: pa.Table, texts: list[str]) -> pa.Table:
    return table.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def _without_repeats(table: pa.Table) -> pa.Table:
    """Pages of one host without the words that they repeat; equal pages count as one."""
    different, number, hashes, owner = _word_stream(table["text"].to_pylist())
    gone = iter(repeated_words(hashes, owner).tolist() if len(hashes) else [])
    kept = [_unique_text(page, gone) for page in different]
    return _with_texts(table, [kept[n] for n in number])


def _own_text(article: list[list[str]], gone: np.ndarray) -> str:
    """An article without the words that are ``gone``. One that mostly consists of them is a copy and stays whole."""
    return _unique_text(article, iter((gone & (2 * np.count_nonzero(gone) <= len(gone))).tolist()))


def _without_site_text(table: pa.Table) -> pa.Table:
    """Articles of one host without the words that stand in most of them; equal articles count as one."""
    different, number, hashes, owner = _word_stream(table["text"].to_pylist())
    least = max(REPEATS, len(different) // 2 + 1)
    gone = _in_runs(run_pages(hashes, owner) >= least) if len(hashes) else np.zeros(0, bool)
    at = np.searchsorted(owner, np.arange(len(different) + 1))
    kept = [_own_text(page, gone[a:b]) for page, a, b in zip(different, at[:-1], at[1:])]
    return _with_texts(table, [kept[n] for n in number])


def _common_runs(table: pa.Table) -> pa.Table:
    """(host, run): hashes of the runs that stand in most articles of this part of a host."""
    different, _, hashes, owner = _word_stream(table["text"].to_pylist())
    common = 2 * run_pages(hashes, owner) > len(different) if len(hashes) else np.zeros(0, bool)
    runs = np.unique(run_hashes(hashes, RUN)[common]).view(np.int64)
    return pa.table({"host": pa.array([table["host"][0].as_py()] * len(runs), pa.string()), "run": pa.array(runs, pa.int64())})


def _begins(text: str, runs: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of a text, and which of them are among ``runs``."""
    found = run_hashes(find_words(pa.array([text])).hashes(), RUN)
    begins = np.isin(found, runs.values.to_numpy().view(np.uint64))
    begins[max(0, len(begins) - RUN + 1) :] = False
    return found, begins


def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the words of its ``runs``, which are given as hashes."""
    kept = []
    for text, gone in zip(texts.to_pylist(), runs):
        if gone.is_valid:
            text = _unique_text(_block_words(text), iter(_in_runs(_begins(text, gone)[1]).tolist()))
        kept.append(text)
    return pa.array(kept, pa.string())


def _without_counted_repeats(pages: DataFrame) -> DataFrame:
    """As ``_without_repeats``, for hosts of any size: (page_id, url, text) of ``pages``.

    Only hashes of runs are counted and joined; texts move in the last join.
    """

    def text_runs(texts: pa.Array) -> pa.Array:
        return pa.array([runs.view(np.int64) for runs in shingle_sets(texts, RUN)], pa.list_(pa.int64()))

    t1, t2 = identity(F.col("text"))
    pages = pages.select("page_id", "url", "text", F.xxhash64("host").alias("host"), t1.alias("t1"), t2.alias("t2"))
    runs = pages.select("host", "t1", "t2", F.explode(F.arrow_udf(text_runs, "array<bigint>")("text")).alias("run")).distinct()
    repeated = runs.groupBy("host", "run").agg(F.count("*").alias("found")).filter(F.col("found") >= REPEATS)
    gone = runs.join(repeated, ["host", "run"]).groupBy("host", "t1", "t2").agg(F.collect_list("run").alias("runs"))
    kept = F.arrow_udf(_without_runs, "string")("text", "runs")
    return pages.join(gone, ["host", "t1", "t2"], "left").select("page_id", "url", kept.alias("text"))


def _held_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Which of the ``runs`` each text holds."""
    held = [np.unique(found[begins]).view(np.int64) for found, begins in map(_begins, texts.to_pylist(), runs)]
    return pa.array(held, pa.list_(pa.int64()))


def _own_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each article without the words of its host's ``runs``."""
    pairs = zip(texts.to_pylist(), runs)
    return pa.array(
        [_own_text(_block_words(t), _in_runs(_begins(t, gone)[1])) if gone.is_valid else t for t, gone in pairs], pa.string()
    )


def _without_counted_site_text(articles: DataFrame) -> DataFrame:
    """As ``_without_site_text``, for hosts of any size: (page_id, url, text) of ``articles``, which also have host and parts.

    What stands in most articles of a host stands in most articles of one of its parts at least.
    Each part is searched by one task, and only what is found there is counted over the host.
    """
    t1, t2 = identity(F.col("text"))
    articles = articles.select("page_id", "url", "host", "text", "parts", t1.alias("t1"), t2.alias("t2"))
    parts = articles.select("host", "text", F.pmod("t1", "parts").alias("part")).groupBy("host", "part")
    found = parts.applyInArrow(_common_runs, "host string, run bigint").groupBy("host").agg(F.collect_set("run").alias("runs"))
    held = articles.join(F.broadcast(found), "host").select("host", "t1", "t2", F.arrow_udf(_held_runs, "array<bigint>")("text", "runs").alias("runs"))
    # Each different article counts once for each run that it holds, and once for the host, as NULL.
    each = F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "runs")).alias("run")
    counts = held.dropDuplicates(["host", "t1", "t2"]).select("host", each).groupBy("host", "run").agg(F.count("*").alias("n"))
    total = F.max(F.when(F.col("run").isNull(), F.col("n"))).over(Window.partitionBy("host"))
    common = counts.withColumn("total", total).filter("run IS NOT NULL AND 2 * n > total").filter(F.col("n") >= REPEATS)
    common = common.groupBy("host").agg(F.collect_list("run").alias("runs"))
    own = F.arrow_udf(_own_texts, "string")("text", "runs")
    return articles.join(F.broadcast(common), "host", "left").select("page_id", "url", own.alias("text"))


def _article_texts(pages: DataFrame, read: Callable[[str], Column]) -> DataFrame:
    """(page_id, url, text) of ``pages`` (page_id, url, html) that mark their article."""
    pages = pages.withColumn("host", url_host(F.col("url")))
    parts = F.ceil(F.greatest(F.count("*") / GROUP_PAGES, F.sum(F.octet_length("html")) / GROUP_BYTES))
    large = pages.groupBy("host").agg(parts.alias("parts")).filter("parts > 1")  # far fewer rows than pages
    pages = pages.join(F.broadcast(large), "host", "left")
    small = pages.filter("parts IS NULL").select("host", "page_id", "url", read("html").alias("text")).groupBy("host")
    return small.applyInArrow(_without_site_text, "page_id bigint, url string, text string").unionByName(
        _without_counted_site_text(pages.filter("parts IS NOT NULL").withColumn("text", read("html")))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    The text has one line for each block, with single spaces between words. It is empty if
    there is none or the html is null. Rows with equal ids are read one by one. What a host
    repeats is counted over all its pages, however many it has: of pages that mark their
    article over these, of others over the others.
    """
    read = F.arrow_udf(lambda html: pa.array(["\n".join(text_blocks(h.as_py() or "")) for h in html], pa.string()), "string")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    marked = F.coalesce(F.col("html").rlike(MARKED), F.lit(True))
    articles = _article_texts(pages.filter(marked), read)
    other = pages.filter(~marked).select("page_id", "url", read("html").alias("text"), url_host(F.col("url")).alias("host"))
    other = other.checkpoint()
    is_large = (F.count("*") > GROUP_PAGES) | (F.sum(F.octet_length("text")) > GROUP_BYTES)
    large = other.groupBy("host").agg(is_large.alias("large")).filter("large").select("host")
    small = other.join(large, "host", "left_anti").select("host", "page_id", "url", "text").groupBy("host")
    return (
        articles.unionByName(small.applyInArrow(_without_repeats, "page_id bigint, url string, text string"))
        .unionByName(_without_counted_repeats(other.join(large, "host", "left_semi")))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_text(load_table(spark, data_dir, PAGES))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
