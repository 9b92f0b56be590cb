"""Phrases, compared with plain counting of every document's words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rodovia.llm import phrases
from rodovia.llm.phrases import document_phrases, mine_phrases


def _plain(rows: list[tuple], least: int, percent: int, top: int) -> set[tuple]:
    found, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in found.items():
        longest = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        ranked = []
        for p, a in f.items():
            if len(p) == 1 or a < least or len(p) == 2 and longest[p] and 100 * longest[p] >= percent * a:
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = [f"W{int(w)}" for w in rng.zipf(1.3, 150) % 300]
        for at in rng.integers(0, 140, 4):
            words[at : at + 3] = ["New", "york", "City,"] if at % 2 else ["ação", "é", "Über."]
        rows.append((" ".join(words), ["en", "de", None, "und"][i % 4]))
    odd = ["", None, " \t\n", ".,;:!?", "a b c " * 20000, "lonely", "x\x0by\x0cz\rx y z", "New  york\tCity"]
    return rows + [(text, "en") for text in odd] + rows[:50]


@pytest.mark.parametrize("least, percent, top", [(10, 50, 2000), (3, 80, 40)])
def test_phrases_match_plain_counting(spark, texts, least, percent, top):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "text string, lang string, found int").repartition(5)
    found = {tuple(r) for r in mine_phrases(docs, min_count=least, covered_percent=percent, top=top).collect()}
    assert found and found == _plain(texts, least, percent, top)


def test_stripes_cut_into_slices_and_merged_in_steps_give_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 100)
    monkeypatch.setattr(phrases, "MERGED", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
        found = {tuple(r) for r in mine_phrases(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == _plain(texts, 10, 50, 2000)


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_of_the_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text", "lang").collect()
    found = {tuple(r) for r in document_phrases(spark, f"{data_root}/sf0.001").collect()}
    assert found == _plain([tuple(r) for r in docs], 10, 50, 2000)
