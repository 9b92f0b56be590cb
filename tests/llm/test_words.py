import random
import re

import numpy as np
import pyarrow as pa

from rodovia.llm.words import find_words, portions, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(count: int) -> list:
    rng = random.Random(1)
    parts = ["the", "The", "ö", "日本", " ", "  ", "\n", "\t", "\x0b", "x" * 50, ".", "\xa0", "\x1f"]
    return [None, "", " ", *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count))]


def test_words_match_a_regular_expression():
    texts = _texts(300)
    found = find_words(pa.array(texts))
    raw = found.data.tobytes()
    for text, a, b in zip(texts, found.first, found.first[1:]):
        assert [raw[found.start[i] : found.end[i]].decode() for i in range(a, b)] == WORD.findall(text or "")


def test_equal_words_have_equal_hashes_across_steps():
    words = ["abc", "ABC", "x" * 700_000, "é", "É"]
    hashes = find_words(pa.array([" ".join(words), " ".join(reversed(words))])).hashes()
    assert hashes[:5].tolist() == hashes[5:][::-1].tolist()
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 4


def test_shingle_sets_have_the_right_sizes_and_ignore_portions():
    texts = _texts(200)
    for text, found in zip(texts, shingle_sets(pa.array(texts))):
        words = [w.replace("T", "t") for w in WORD.findall(text or "")]
        runs = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert len(found) == len(runs)
    parts = portions(pa.array(texts), 64)
    assert [t for part in parts for t in part.to_pylist()] == texts
    assert np.array_equal(shingle_sets(pa.array(["a b"]))[0], shingle_sets(pa.array(["A\nb"]))[0])
