"""Token ids of many texts at once, by a byte-level BPE tokenizer file."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa

from rodovia.llm.words import Words, utf8

TOKENIZER = "byte_bpe_50k.tiktoken"

# How the vocabulary's texts are split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A text that is one token wherever it stands; its id follows those of the vocabulary.
END_OF_TEXT = "<|endoftext|>"

# Bytes beside which a space surely begins a token: no white space, nor a part of one.
_PLAIN = np.zeros(256, bool)
_PLAIN[33:127] = True
_LEAD = np.zeros(256, bool)
_LEAD[0xC3:0xE0] = True  # first bytes of two-byte characters, none of which is white space


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the usual tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def _tokenizer(path: str):
    """The encoding whose ranks a file holds, and the bytes in each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    width = np.zeros(len(ranks) + 1, np.int64)
    width[list(ranks.values())] = [len(token) for token in ranks]
    width[-1] = len(END_OF_TEXT)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), width


def _encode(encoding, text: str) -> list[int]:
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def _pieces(data: np.ndarray, at: np.ndarray) -> Words:
    """Parts of the texts that can be encoded on their own, each but the first begun by a space.

    The tokenizer never joins what stands before a single space with what follows it.
    """
    space = np.flatnonzero(data[1:-1] == 32) + 1 if len(data) > 2 else np.zeros(0, np.int64)
    before, after = data[space - 1], data[space + 1]
    lead = np.where(space > 1, data[space - 2], 0)
    space = space[(_PLAIN[before] | ((before & 0xC0 == 0x80) & _LEAD[lead])) & (_PLAIN[after] | _LEAD[after])]
    begins = np.zeros(len(data) + 1, bool)
    begins[space] = begins[at] = True
    start = np.flatnonzero(begins[:-1])
    return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, at))


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and where each text begins (one more than texts); null is empty.

    Words repeat, so each different piece of text is encoded once: all that stand inside
    their texts in one go, those at an end one by one.
    """
    data, at = utf8(texts)
    pieces = _pieces(data, at)
    if not len(pieces.start):
        return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
    encoding, width = _tokenizer(path)
    _, where, which = np.unique(pieces.hashes(fold=False), return_index=True, return_inverse=True)
    outer = np.zeros(len(pieces.start) + 1, bool)
    outer[pieces.first] = outer[pieces.first - 1] = True
    outer = outer[where]
    raw = data.tobytes()
    ends = list(zip(pieces.start[where].tolist(), pieces.end[where].tolist()))
    alone = [_encode(encoding, raw[a:b].decode()) for (a, b), out in zip(ends, outer) if out]
    joined = b"".join([raw[a:b] for (a, b), out in zip(ends, outer) if not out]).decode()
    inner = np.array(_encode(encoding, joined), np.uint32)
    reached = np.cumsum(width[inner])
    stops = np.searchsorted(reached, np.cumsum((pieces.end - pieces.start)[where][~outer])) + 1
    size = np.zeros(len(where), np.int64)
    size[~outer] = np.diff(stops, prepend=0)
    size[outer] = [len(x) for x in alone]
    first = np.zeros(len(where), np.int64)
    first[~outer] = stops - size[~outer]
    first[outer] = len(inner) + np.cumsum(size[outer]) - size[outer]
    ids = np.concatenate([inner, *(np.array(x, np.uint32) for x in alone)])
    count = size[which]
    begin = np.cumsum(count) - count
    out = ids[np.repeat(first[which] - begin, count) + np.arange(int(count.sum()))]
    return out, np.append(begin, len(out))[pieces.first]
