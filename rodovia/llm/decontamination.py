"""Find passages of benchmark items in documents, also with small edits.

An item is found where the edit distance between its words and some run of a document's
words is at most a fifth of the item's length. Long items are cut into pieces of equal length;
where an item is found, edits make up at most a fifth of one of its pieces, too. The search
runs in four steps:

1. Windows as long as a piece begin at every word. One goes on if enough of its word pairs
   occur in the benchmark; an edit breaks two pairs at most, so no match is lost here. The
   pairs are kept in a bitmap of two bytes for each word of the benchmark.
2. A random walk (CGK embedding) reads each window and piece: after each step it stays at a
   word or moves on, as a random function of word and step says. After an edit the walks of
   two similar texts soon fall into step again, so that most places of their traces agree.
   In long texts the walks drift apart, which is why only short pieces are compared.
3. Each of many such walks gives a key from a few sampled places; windows and pieces that
   share a key are candidates. ``repeats`` sets how many keys reach the recall wanted.
4. The exact edit distance between the whole item and the words around the window decides.

Items of fewer than five words allow no edit, so one key finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS
from rodovia.llm.jaccard import BROADCAST_IDS
from rodovia.llm.words import find_words, mix, portions
from rodovia.sources.tables import load_table

BENCHMARK = "benchmark"
PAIR_BITS = 16  # bits of the bitmap for each word of the benchmark
SHARE = 5  # one edit is allowed for so many words of an item
MIN_WORDS = 5
PIECE = 26  # words of a piece at most
SAMPLED = 3  # places of a trace that make a key
AGREEMENT = 0.6  # share of places in which traces of matching pieces agree at least
RECALL = 0.995
COMPARED = 1 << 20  # words of texts that are compared with items in one step


def repeats(recall: float = RECALL) -> int:
    """Keys needed so that matching pieces share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))


def _size_class(n: int) -> int:
    """The greatest window size, of a series that grows by a quarter, that is at most n."""
    if n < MIN_WORDS:
        return n
    size = MIN_WORDS
    while (larger := size + max(1, size // 4)) <= n:
        size = larger
    return size


def _longest(size: int) -> int:
    """The longest piece that windows of this size stand for."""
    if size < MIN_WORDS:
        return size
    return size + max(1, size // 4) - 1


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number of 63 bits for each pair of words."""
    return (mix(first * np.uint64(3) + second) >> np.uint64(1)).astype(np.int64)


def _keys(windows: np.ndarray) -> np.ndarray:
    """Keys of rows of equally many word hashes; one is enough where no edit is allowed."""
    return trace_keys(windows, repeats() if windows.shape[1] >= MIN_WORDS else 1).view(np.int64)


def trace_keys(windows: np.ndarray, count: int) -> np.ndarray:
    """``count`` keys for each row of ``windows``, rows of equally many word hashes."""
    rows, size = windows.shape
    places = np.random.default_rng(size).integers(0, max(1, size * 3 // 2), (count, SAMPLED))
    padded = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], axis=1)
    keys, each = np.zeros((rows, count), np.uint64), np.arange(rows)
    for k in range(count):
        at = np.zeros(rows, np.int64)
        for step in range(places[k].max() + 1):
            word = padded[each, at]
            for _ in range(int((places[k] == step).sum())):
                keys[:, k] = mix(keys[:, k] + word + np.uint64(step + 1))
            move = mix(word + np.uint64((k << 32) + step)) & np.uint64(1)
            at = np.minimum(at + move.astype(np.int64), size)
    return keys


def nearest_runs(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each item the least edit distance to any run of its text's words, and where that run begins.

    Costs hold the edits in their upper and the begin in their lower half, so that of equally
    good runs the first one wins.
    """
    rows, wide = len(items), max(map(len, texts), default=0)
    text = np.zeros((rows, wide), np.uint64)
    for i, t in enumerate(texts):
        text[i, : len(t)] = t
    length = np.array([len(x) for x in items], np.int64)
    item = np.zeros((rows, int(length.max(initial=0))), np.uint64)
    for i, x in enumerate(items):
        item[i, : len(x)] = x
    column, edit = np.arange(wide + 1), np.int64(1 << 32)
    inside = column <= np.array([len(t) for t in texts], np.int64)[:, None]
    cost = np.broadcast_to(column, (rows, wide + 1)).copy()
    best = np.zeros(rows, np.int64)
    for i in range(item.shape[1]):
        new = cost + edit
        new[:, 1:] = np.minimum(new[:, 1:], cost[:, :-1] + edit * (text != item[:, i : i + 1]))
        cost = np.minimum.accumulate(new - column * edit, axis=1) + column * edit
        done = length == i + 1
        best[done] = np.where(inside[done], cost[done], np.iinfo(np.int64).max).min(axis=1)
    return best // edit, best % edit


def _step(words: int) -> int:
    """Edits move a place in an item of so many ``words`` by less than this."""
    return words // SHARE + 1


def _with_offsets(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Portions of ``texts``, each with the number of texts before it."""
    before = 0
    for part in portions(texts):
        yield before, part
        before += len(part)


def _items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item, pieces) for each different item; of equal ones the smallest id."""

    def read(texts: pa.Array) -> pa.Array:
        words = find_words(texts)
        return pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes().view(np.int64)))

    def pieces(items: pa.Array) -> pa.Array:
        out = []
        for item in items:
            words = np.array(item.as_py(), np.int64).view(np.uint64)
            length = len(words) // -(-len(words) // PIECE)
            size = _size_class(length)
            starts = np.arange(0, len(words) - length + 1, length)
            keys = _keys(words[starts[:, None] + np.arange(size)])
            out.append([{"start": a, "size": size, "keys": k} for a, k in zip(starts.tolist(), keys)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("keys", pa.list_(pa.int64()))])))

    return (
        benchmark.select("item_id", F.arrow_udf(read, "array<bigint>")("text").alias("item"))
        .filter(F.size("item") > 0)
        .groupBy("item")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "item", F.arrow_udf(pieces, "array<struct<start: bigint, size: int, keys: array<bigint>>>")("item").alias("pieces"))
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place with the fewest edits for each of the ``places`` at which a text may hold an item."""
    found: list[tuple] = []
    widest = 0

    def compared() -> pa.RecordBatch:
        ids, item_ids, items, begins, texts = zip(*found)
        edits, start = nearest_runs(items, texts)
        return pa.record_batch({"doc_id": ids, "item_id": item_ids, "words": [len(x) for x in items], "first_word": start + begins, "edits": edits})

    for batch in batches:
        for skipped, texts in _with_offsets(batch["text"]):
            words = find_words(texts)
            hashes, first = words.hashes(), words.first.tolist()
            for i in range(len(texts)):
                doc_id, own = batch["doc_id"][skipped + i].as_py(), hashes[first[i] : first[i + 1]]
                for place in batch["places"][skipped + i]:
                    item = place["item"].values.to_numpy().view(np.uint64)
                    step = _step(len(item))
                    begin = max(0, (place["part"].as_py() - 1) * step - PIECE)
                    text = own[begin : begin + 3 * step + 2 * PIECE + len(item) + len(item) // SHARE]
                    widest = max(widest, len(text))
                    found.append((doc_id, place["item_id"].as_py(), item, begin, text))
                    if len(found) * widest >= COMPARED:
                        yield compared()
                        found, widest = [], 0
    if found:
        yield compared()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold items of ``benchmark`` (item_id, text).

    Gives one row for each document and item found in it: doc_id, item_id, first_word (from
    0) and edits, of the place with the fewest edits. Of equal items the smallest id counts.
    Null texts are empty and items without words are nowhere.
    Rows that share a doc_id are one document; rows without a doc_id are left out.
    """
    items = _items(benchmark).checkpoint()

    def pair_numbers(lists: pa.Array) -> pa.Array:
        """Each item's pairs of neighbours; a single word is paired with itself."""
        words = (np.array(x.as_py(), np.int64).view(np.uint64) for x in lists)
        return pa.array([_pairs(w[:-1], w[1:]) if len(w) > 1 else _pairs(w, w) for w in words], pa.list_(pa.int64()))

    pieces = items.select("item_id", "item", F.inline("pieces"))
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    bits = 1 << max(20, (PAIR_BITS * total).bit_length())
    pairs = items.select(F.explode(F.arrow_udf(pair_numbers, "array<bigint>")("item")).alias("p"))
    known = np.zeros(bits, bool)
    known[pairs.select((F.col("p") % bits).alias("p")).distinct().toArrow()["p"].to_numpy()] = True
    bitmap = np.packbits(known, bitorder="little")
    sizes = [r["size"] for r in pieces.select("size").distinct().collect()]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def known(pairs: np.ndarray) -> np.ndarray:
            place = pairs % bits
            return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0

        parts = ((batch["doc_id"], part) for batch in batches for part in _with_offsets(batch["text"]))
        for all_ids, (skipped, texts) in parts:
            words = find_words(texts)
            hashes, first, ids = words.hashes(), words.first, all_ids.slice(skipped, len(texts)).to_numpy()
            if not len(hashes):
                continue
            hits = np.concatenate([[0], np.cumsum(known(_pairs(hashes[:-1], hashes[1:])))])
            owner = np.repeat(np.arange(len(ids)), np.diff(first))
            for size in sizes:
                start = np.arange(len(hashes) - size + 1)
                needed = size - 1 - 2 * (_longest(size) // SHARE)
                if size == 1:
                    start = start[known(_pairs(hashes, hashes))]
                else:
                    start = start[(hits[size - 1 :] - hits[: len(hits) - size + 1])[: len(start)] >= needed]
                start = start[owner[start] == owner[start + size - 1]]
                for at in np.array_split(start, len(start) // 4096 + 1):
                    if len(at):
                        keys = _keys(hashes[at[:, None] + np.arange(size)])
                        yield pa.record_batch(
                            {
                                "doc_id": ids[owner[at]],
                                "first_word": at - first[owner[at]],
                                "size": np.full(len(at), size, np.int32),
                                "keys": pa.array(list(keys), pa.list_(pa.int64())),
                            }
                        )

    docs = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).filter("doc_id is not null and text is not null")
    found = docs.mapInArrow(windows, "doc_id bigint, first_word bigint, size int, keys array<bigint>")

    # Candidates near each other are compared once, with all words around them.
    part = F.floor((F.col("first_word") - F.col("start")) / (F.floor(F.size("item") / SHARE) + 1))
    candidates = (
        found.select("doc_id", "first_word", "size", F.posexplode("keys").alias("walk", "key"))
        .join(pieces.select("item_id", "item", "start", "size", F.posexplode("keys").alias("walk", "key")), ["size", "walk", "key"])
        .select("doc_id", "item_id", "item", part.alias("part"))
        .dropDuplicates(["doc_id", "item_id", "part"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item", "part")).alias("places"))
        .checkpoint()
    )
    ids = candidates.select("doc_id")
    if ids.count() <= BROADCAST_IDS:  # else all texts move to the candidates
        docs = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    return (
        docs.join(candidates, "doc_id")
        .mapInArrow(_compare, "doc_id bigint, item_id bigint, words bigint, first_word bigint, edits bigint")
        .filter(F.col("edits") * SHARE <= F.col("words"))
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct("edits", "first_word")).alias("best"))
        .select("doc_id", "item_id", "best.first_word", "best.edits")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no item of ``benchmark`` is found.

    Items of fewer than ``min_words`` words are left out: documents hold them by chance. Rows
    without a doc_id or text stay.
    """
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    found = find_benchmark_passages(docs, benchmark.filter(words >= min_words)).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["leaking_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_passages(load_table(spark, data_dir, DOCUMENTS), load_table(spark, data_dir, BENCHMARK))
