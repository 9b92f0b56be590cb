"""Word pairs and triples that stand together more often than their parts.

Counting follows the stripes pattern. Each word keys a stripe: a counter over the two words
that follow it in its piece of text. Tasks count the stripes of their own documents, and
stripes of one word are then merged element by element. A merged stripe holds everything
about the phrases that its word begins: its own total, the total of each pair, the count of
each triple, and the largest count among the triples that extend a pair.

A first pass counts single words, so that stripes leave out words too rare for any phrase.
These travel as one bitmap of fixed size; where it fills up, more entries are moved and then
dropped by their counts, with equal results. The same pass tells which words are so frequent
that their stripe must be cut into slices, each merged by a task of its own.

Words travel as 64-bit hashes of their language and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS
from rodovia.llm.words import Words, byte_table, find_words, mix, portions
from rodovia.sources.tables import load_table

MIN_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_PIECE_END, _BETWEEN = byte_table(PIECE_ENDS), byte_table(PIECE_ENDS + b"\x20\x09")

BLOCK = 1 << 23  # bytes of text counted in one step
BITS = 1 << 26  # places of the bitmap of frequent words: 8 MB
HEATS = 1 << 16  # places of the table that tells how far a word's stripe is cut
SLICE = 1 << 22  # occurrences of a word for each slice of its stripe
MERGED = 1 << 20  # stripe entries merged in one step
SHARES = 64  # tasks that rank the phrases of one language first

_COUNTS = "word bigint, found bigint"
_STRIPES = "home bigint, word bigint, lang string, text string, next array<bigint>, after array<bigint>, found array<bigint>"
_GRAMS = "lang string, w1 bigint, w2 bigint, w3 bigint, text string, found bigint, extended bigint"


class _Numbered:
    """Words of a block of texts with a number for each, which also depends on the language."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words: Words = find_words(texts, _BETWEEN)
        coded = langs.fill_null(NO_LANGUAGE).dictionary_encode()
        self.langs = coded.dictionary
        codes = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs.to_pylist()]
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        self.lang = coded.indices.to_numpy()[self.text]
        self.lang_code = np.array(codes, np.uint64)
        self.number = np.maximum(mix(self.words.hashes() ^ self.lang_code[self.lang]), 1)

    def joined(self) -> np.ndarray:
        """For each word, whether the next one stands in the same piece of text."""
        piece = np.searchsorted(np.flatnonzero(_PIECE_END[self.words.data]), self.words.start)
        same = np.zeros(len(piece), bool)
        same[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        return same

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at these places, with A-Z in lower case."""
        start, size = self.words.start[at], (self.words.end - self.words.start)[at]
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        data = self.words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        data[(data >= 65) & (data <= 90)] += 32
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Numbered]:
    """Numbered words of all texts, in blocks of bounded size; a longer text is a block of its own."""
    for batch in batches:
        at = 0
        for texts in portions(batch["text"], BLOCK):
            block = _Numbered(texts, batch["lang"].slice(at, len(texts)))
            at += len(texts)
            if len(block.number):
                yield block


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        number, found = np.unique(block.number, return_counts=True)
        yield pa.record_batch({"word": number.view(np.int64), "found": found})


def _sorted_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows by ``keys``, first key first, and where in it each group begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = reduce(np.logical_or, (k[order][1:] != k[order][:-1] for k in keys))
    return order, np.flatnonzero(new)


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), pa.array(values, kind))


def _make_stripes(frequent: bytes, slices: np.ndarray):
    """Stripes of the words whose bit is set in ``frequent``, and one for all other words of a language."""

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent, np.uint8)
        for block in _blocks(batches):
            number, joined = block.number, block.joined()
            place = number % np.uint64(BITS)
            known = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
            word = np.where(known, number, 0)
            after_next = np.zeros(len(word), np.uint64)
            following = np.zeros(len(word), np.uint64)
            following[:-1] = np.where(joined[:-1] & known[:-1], word[1:], 0)
            after_next[:-1] = np.where(following[:-1] > 0, following[1:], 0)
            # Entries of a cut stripe are dealt over its slices; each slice has a home of its own.
            cut = slices[word % np.uint64(HEATS)]
            part = mix(following + mix(after_next)) % cut
            home = np.where(known, np.where(cut > 1, mix(word + part + np.uint64(1)), word), block.lang_code[block.lang])
            order, first = _sorted_groups(home, following, after_next)
            found = np.diff(np.append(first, len(order)))
            entry = order[first]
            begins = np.flatnonzero(np.append(True, home[entry][1:] != home[entry][:-1]))
            head = entry[begins]
            names = block.texts(head)
            yield pa.record_batch(
                {
                    "home": home[head].view(np.int64),
                    "word": word[head].view(np.int64),
                    "lang": block.langs.take(pa.array(block.lang[head])),
                    "text": names,
                    "next": _lists(following[entry].view(np.int64), begins, pa.int64()),
                    "after": _lists(after_next[entry].view(np.int64), begins, pa.int64()),
                    "found": _lists(found, begins, pa.int64()),
                }
            )

    return stripes


def _merge_stripes(min_count: int, step: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of words, pairs and triples from stripes, which come sorted by their home.

        Rows with fewer than ``min_count`` are left out, unless they are a slice's part of a
        total. A row with no word has the number of all words of its language. About ``step``
        entries are merged at once.
        """
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += len(batch["next"].flatten())
            if size >= step:
                table = pa.concat_tables(held)
                home = table["home"].to_numpy()
                whole = int(np.searchsorted(home, home[-1]))  # the last stripe may go on in the next batch
                merged, _ = _merged(table.slice(0, whole), min_count)
                yield from merged
                _, rest = _merged(table.slice(whole), min_count)
                held, size = [rest], 0
        if held:
            yield from _merged(pa.concat_tables(held), min_count)[0]

    return merge


def _merged(table: pa.Table, min_count: int) -> tuple[list[pa.RecordBatch], pa.Table]:
    """Counts from complete stripes, and the same stripes with one row for each home."""
    if not len(table):
        return [], table
    table = table.combine_chunks()
    home, word = table["home"].to_numpy(), table["word"].to_numpy()
    entries = [table[c].chunk(0) for c in ("next", "after", "found")]
    w2, w3, found = (x.flatten().to_numpy() for x in entries)
    stripe = np.cumsum(np.append(0, home[1:] != home[:-1]))
    head = np.flatnonzero(np.append(True, home[1:] != home[:-1]))
    owner = np.repeat(stripe, np.diff(entries[0].offsets.to_numpy()))
    order, first = _sorted_groups(owner, w2, w3)
    found = np.add.reduceat(found[order].astype(np.int64), first)
    owner, w2, w3 = (x[order[first]] for x in (owner, w2, w3))

    pair = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (w2[1:] != w2[:-1])))
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    in_pair = np.add.reduceat(found, pair)
    extended = np.maximum.reduceat(np.where(w3 != 0, found, 0), pair)
    total = np.add.reduceat(found, begins)

    part = (home != word)[head]
    triples = np.flatnonzero((w3 != 0) & (found >= min_count))
    pairs = np.flatnonzero((w2[pair] != 0) & ((in_pair >= min_count) | part[owner[pair]]))
    words = np.flatnonzero((word[head] != 0) & ((total >= min_count) | part))
    langs = table["lang"].chunk(0).take(pa.array(head))
    all_words = pa.table({"lang": langs, "found": total}).group_by("lang").aggregate([("found", "sum")]).combine_chunks()

    def rows(stripes, second, third, counts, longest=None, texts=None) -> pa.RecordBatch:
        none = np.zeros(len(stripes), np.int64)
        return pa.record_batch(
            {
                "lang": langs.take(pa.array(stripes)),
                "w1": word[head][stripes],
                "w2": none if second is None else second,
                "w3": none if third is None else third,
                "text": pa.nulls(len(stripes), pa.string()) if texts is None else texts,
                "found": counts,
                "extended": none if longest is None else longest,
            }
        )

    names = table["text"].chunk(0).take(pa.array(head[words]))
    sums = all_words.to_batches()[0]
    none = np.zeros(len(sums), np.int64)
    out = [
        rows(owner[triples], w2[triples], w3[triples], found[triples]),
        rows(owner[pair][pairs], w2[pair][pairs], None, in_pair[pairs], extended[pairs]),
        rows(words, None, None, total[words], texts=names),
        pa.record_batch(
            {
                "lang": sums["lang"], "w1": none, "w2": none, "w3": none,
                "text": pa.nulls(len(sums), pa.string()), "found": sums["found_sum"], "extended": none,
            }
        ),
    ]
    shorter = table.select(["home", "word", "lang", "text"]).take(pa.array(head))
    for name, values, kind in (("next", w2, pa.int64()), ("after", w3, pa.int64()), ("found", found, pa.int64())):
        shorter = shorter.append_column(name, _lists(values, begins, kind))
    return out, shorter


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 14 digits."""
    a, left, right = (x.cast("decimal(14,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def count_grams(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, w1, w2, w3, text, found, extended) of words, pairs and triples of ``docs`` (lang, text).

    Missing words are 0. ``extended`` is the largest count of a triple that adds a word to the
    end of a pair. The row without words has the number of all words of its language.
    """
    counts = docs.mapInArrow(_count_words, _COUNTS).groupBy("word").agg(F.sum("found").alias("found"))
    counts = counts.filter(F.col("found") >= min_count).checkpoint()
    place = F.col("word").bitwiseAND(BITS - 1) + 1
    bitmap = np.zeros(BITS // 8, np.uint8)
    parts = counts.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    for bucket, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        at = (bucket - 1) * len(bits)
        bitmap[at : at + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    slices = np.ones(HEATS, np.uint64)
    hot = counts.filter(F.col("found") > SLICE).groupBy(F.col("word").bitwiseAND(HEATS - 1).alias("heat"))
    for heat, found in hot.agg(F.max("found")).collect():  # at most HEATS rows
        slices[heat] = 1 + found // SLICE
    stripes = docs.mapInArrow(_make_stripes(bitmap.tobytes(), slices), _STRIPES)
    merged = stripes.repartition("home").sortWithinPartitions("home").mapInArrow(_merge_stripes(min_count, MERGED), _GRAMS)
    return (
        merged.groupBy("lang", "w1", "w2", "w3")
        .agg(F.max("text").alias("text"), F.sum("found").alias("found"), F.max("extended").alias("extended"))
        .filter((F.col("found") >= min_count) | (F.col("w1") == 0))
    )


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase is two or three words within one piece of text that occur ``a`` >= ``min_count``
    times together. Cut in two at the place where this is least surprising, its parts occur
    ``l`` and ``r`` times, and ``score`` is floor(1000000 * a * a / (l * r)). A pair goes if a
    triple that holds it is at least ``covered_percent`` as frequent. ``n`` is the number of
    all words of the language. Equal scores go by frequency, then by the phrase's bytes.

    Null and empty texts have no words, and a null language is ``und``. Repeated rows count
    each time. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(docs[f"`{lang_col}`"], F.lit(NO_LANGUAGE)).alias("lang"), docs[f"`{text_col}`"].alias("text"))
    grams = count_grams(docs, min_count).checkpoint()
    totals = grams.filter("w1 = 0").select("lang", F.col("found").alias("n"))
    words = grams.filter("w1 <> 0 and w2 = 0")
    pairs = grams.filter("w2 <> 0 and w3 = 0")
    triples = grams.filter("w3 <> 0").select("lang", "w1", "w2", "w3", F.col("found").alias("a"))

    def word(i: int) -> DataFrame:
        return words.select(F.col("w1").alias(f"w{i}"), F.col("text").alias(f"t{i}"), F.col("found").alias(f"f{i}"))

    def pair(i: int) -> DataFrame:
        return pairs.select(F.col("w1").alias(f"w{i}"), F.col("w2").alias(f"w{i + 1}"), F.col("found").alias(f"f{i}{i + 1}"))

    before = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("preceded"))
    longer = F.greatest("extended", F.coalesce("preceded", F.lit(0)))
    two = (
        pairs.join(before, ["w1", "w2"], "left")
        .filter((longer < min_count) | (100 * longer < covered_percent * F.col("found")))
        .join(word(1), "w1")
        .join(word(2), "w2")
        .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), F.col("found").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"))
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    )
    first, second = _score(F.col("a"), F.col("f1"), F.col("f23")), _score(F.col("a"), F.col("f12"), F.col("f3"))
    three = (
        triples.join(pair(1), ["w1", "w2"])
        .join(pair(2), ["w2", "w3"])
        .join(word(1), "w1")
        .join(word(2), "w2")
        .join(word(3), "w3")
        .select("*", first.alias("s1"), second.alias("s2"))
        .select(
            "lang",
            F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"),
            "a",
            F.when(F.col("s1") <= F.col("s2"), F.col("f1")).otherwise(F.col("f12")).alias("l"),
            F.when(F.col("s1") <= F.col("s2"), F.col("f23")).otherwise(F.col("f3")).alias("r"),
            F.least("s1", "s2").alias("score"),
        )
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = two.unionByName(three).withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    best = best.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return mine_phrases(load_table(spark, data_dir, DOCUMENTS))
