"""Words of many texts at once: boundaries and 64-bit hashes, computed with numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SPAN = 1 << 18  # bytes hashed in one step


def byte_table(values: bytes) -> np.ndarray:
    """For each byte, whether it is among ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SPACE = byte_table(WHITE_SPACE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _FOLDED[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SPAN), _powers(pow(_BASE, -1, 1 << 64), SPAN)


class Words(NamedTuple):
    """Words of a batch: text i owns the words first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash for each word; equal words have equal hashes, with ``fold`` in any case of A-Z."""
        table = _FOLDED if fold else _BYTE
        out = np.zeros(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            a = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, a + SPAN, side="right")))
            size = int(self.end[to - 1] - a)
            up, down = (_UP, _DOWN) if size <= SPAN else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(table[self.data[a : a + size]] * up[:size], out=sums[1:])
            s, e = self.start[at:to] - a, self.end[at:to] - a
            out[at:to] = mix((sums[e] - sums[s]) * down[s])
            at = to
        return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and where each text begins (one more than texts); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n, skip = len(texts), texts.offset
    if not n or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[skip : skip + n + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def portions(texts: pa.Array, size: int = 1 << 20) -> list[pa.Array]:
    """``texts`` in parts of about ``size`` bytes, which bounds the memory that numpy needs for each."""
    _, at = utf8(texts)
    cuts = np.unique(np.searchsorted(at, np.arange(0, at[-1] + 1, size), side="left"))
    edges = np.unique(np.concatenate([[0], cuts, [len(texts)]]))
    return [texts.slice(a, b - a) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def find_words(texts: pa.Array, between: np.ndarray = _SPACE) -> Words:
    """Words of ``texts``; ``between`` tells for each byte whether it separates words."""
    data, at = utf8(texts)
    solid = np.ones(len(data) + 2, bool)
    solid[0] = solid[-1] = False
    np.logical_not(between[data], out=solid[1:-1])
    # A text's end also ends its last word.
    inner = at[1:-1]
    edges = solid[1:] != solid[:-1]
    joined = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = joined[solid[joined] & solid[joined + 1]]
    edges = np.flatnonzero(edges)
    start = np.sort(np.concatenate([edges[0::2], joined]))
    end = np.sort(np.concatenate([edges[1::2], joined]))
    return Words(data, start, end, np.searchsorted(start, at))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` words from each word on; the last ones stand for fewer words."""
    runs = np.zeros(len(hashes), np.uint64)
    for j in range(min(size, len(hashes))):
        runs[: len(hashes) - j] = runs[: len(hashes) - j] * np.uint64(_BASE) + hashes[j:]
    return mix(runs)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one run, all its words; one without words has none.
    """
    return [found for part in portions(texts) for found in _shingle_sets(part, size)]


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = find_words(texts)
    hashes, first = words.hashes(), words.first
    runs = run_hashes(hashes, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
