"""Near duplicates by MinHash bands and odd sketches, compared with all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rodovia.llm import sketches
from rodovia.llm.sketches import MOST_BITS, SAMPLES, near_duplicates, odd_sketches

SCHEMA = "doc_id bigint, text string"


def _all_pairs(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _edited(rng: random.Random, base: list[str], most: int) -> str:
    text = list(base)
    for _ in range(rng.randrange(most + 1)):
        text[rng.randrange(len(text))] = f"edit{rng.randrange(9999)}"
    return " ".join(text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of copies with few edits, looser groups in which many pairs just fail to link, and odd rows."""
    rng = random.Random(11)
    bases = [[f"w{rng.randrange(4000)}" for _ in range(size)] for size in (200, 120, 80, 40)]
    texts = [_edited(rng, bases[0], 6) for _ in range(150)]
    texts += [_edited(rng, bases[1], 12) for _ in range(150)]
    texts += [_edited(rng, bases[2], 14) for _ in range(100)]
    texts += [" ".join(f"w{rng.randrange(4000)}" for _ in range(60)) for _ in range(100)]
    texts += ["a b c", "A  b\nc", "a b", "one", "ONE", "", " \n\x0b", None, "x " * 5000, "é É", " ".join(bases[0]).upper()]
    rng.shuffle(texts)
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("tile", [256, 16])
def test_components_match_all_pairs(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(sketches, "TILE", tile)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", n int, rep string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == _all_pairs(rows)


def test_empty_tables_and_rows_without_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "other"), (7, None)]
    found = near_duplicates(spark.createDataFrame(odd, SCHEMA)).collect()
    expected = {(None, 5, False): 1, (5, 5, True): 2, (None, None, False): 1, (7, 7, True): 1}
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == expected


def test_sketches_of_linked_sets_differ_in_few_bits():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 62, (2000, SAMPLES)).astype(np.uint64)

    def bits(similarity: float) -> np.ndarray:
        other = np.where(rng.random(one.shape) < similarity, one, one + np.uint64(1))
        return np.bitwise_count(odd_sketches(one) ^ odd_sketches(other)).sum(axis=1)

    assert bits(1.0).max() == 0
    assert bits(0.8).max() <= MOST_BITS
    assert (bits(0.3) > MOST_BITS).mean() > 0.99
