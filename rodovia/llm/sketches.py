"""Near-duplicate documents by MinHash bands and odd sketches.

Two documents link when their sets of word pairs have a Jaccard similarity of at least 0.8.

1. Documents with equal sets form one class, which goes on as one set.
2. Each set gets 160 MinHash samples. Sets that agree in all five samples of one of the 32
   bands meet in a bucket. Linked sets fail to meet in three of a million cases at most.
3. The samples are also folded into an *odd sketch*: each sample flips one bit of a short
   bitmap. Equal samples cancel out when two bitmaps are XORed, so that the number of bits
   left tells how many samples differ. Pairs that are surely too different go no further.
4. The sets of a bucket are compared with its smallest document only, which joins most
   groups of copies in linear time. Links are always confirmed on the full sets.
5. Where a bucket still holds sets of several groups, those outside its largest group are
   compared with all others of the bucket, in tiles of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.components import connected_components
from rodovia.llm.frames import DOCUMENTS
from rodovia.llm.words import mix, portions, shingle_sets
from rodovia.sources.tables import load_table

WORDS = 2
PERCENT = 80
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
BITS = 512
TILE = 256  # sets on each side of a tile
TILE_SHINGLES = 1 << 19  # and about so many shingles at most

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "n bigint, k1 bigint, k2 bigint, bands array<bigint>, bits array<bigint>"


def _expected_bits(different: float) -> float:
    """Bits that are set in the XOR of two odd sketches if so many of their samples differ."""
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * different))


def _most_bits() -> int:
    """Bits that the XOR of two linked sets' sketches has at most, but for one case in a million."""
    share = 1 - PERCENT / 100
    spread = math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(_expected_bits(SAMPLES * share + 5 * spread) + math.sqrt(BITS) / 4)


MOST_BITS = _most_bits()


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap of 64-bit numbers for each row of MinHash ``samples``."""
    place = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)
    cell = np.arange(len(samples))[:, None] * BITS + place.astype(np.int64)
    flips = np.bincount(cell.ravel(), minlength=len(samples) * BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(-1, BITS), axis=1, bitorder="little").view(np.uint64)


def _fixed_lists(rows: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sketch(texts: pa.Array) -> pa.Array:
    """Each text's set size, a 128-bit key of the set, its bands and its odd sketch."""
    parts = []
    for part in portions(texts):
        sets = shingle_sets(part, WORDS)
        size = np.array([len(s) for s in sets], np.int64)
        begin = np.cumsum(size) - size
        full = np.flatnonzero(size)
        samples = np.zeros((len(sets), SAMPLES), np.uint64)
        keys = np.zeros((2, len(sets)), np.uint64)
        if len(full):
            values = np.concatenate(sets)
            for i, factor in enumerate(_FACTORS):
                samples[full, i] = np.minimum.reduceat(values * factor, begin[full])
            keys[0, full] = np.add.reduceat(values, begin[full])
            keys[1, full] = np.add.reduceat(mix(values + np.uint64(1)), begin[full])
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + samples[:, row::ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        columns = [size, *keys.view(np.int64), _fixed_lists(bands), _fixed_lists(odd_sketches(samples))]
        parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "k1", "k2", "bands", "bits"]))
    return pa.concat_arrays(parts)


def _all_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([s.view(np.int64) for s in shingle_sets(texts, WORDS)], pa.list_(pa.int64()))


def _may_link(n1: Column, bits1: Column, n2: Column, bits2: Column) -> Column:
    """Whether two sets can be similar enough, by their sizes and odd sketches."""
    different = F.aggregate(F.zip_with(bits1, bits2, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)
    return (100 * F.least(n1, n2) >= PERCENT * F.greatest(n1, n2)) & (different <= MOST_BITS)


def _tile_links(table: pa.Table) -> pa.Table:
    """Links between the left and the right sets of a tile that are in different groups.

    A link between sets that others of the tile already connect is left out.
    """
    table = table.sort_by([("is_left", "descending"), ("rep", "ascending")]).combine_chunks()
    rep, n, group = (table[c].to_numpy() for c in ("rep", "n", "component"))
    bits = table["bits"].chunk(0).flatten().to_numpy().view(np.uint64).reshape(len(rep), -1)
    tokens = table["tokens"].chunk(0)
    names, ids = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    tokens = np.split(ids, (tokens.offsets.to_numpy() - tokens.offsets[0].as_py())[1:-1])
    inside = np.zeros(len(names), bool)
    left = int(table["is_left"].to_numpy().sum())
    root = {int(g): int(g) for g in group}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    links = []
    for i in range(left):
        inside[tokens[i]] = True
        different = np.bitwise_count(bits[left:] ^ bits[i]).sum(axis=1)
        near = left + np.flatnonzero((different <= MOST_BITS) & (group[left:] != group[i]))
        for j in near[100 * np.minimum(n[near], n[i]) >= PERCENT * np.maximum(n[near], n[i])].tolist():
            a, b = find(int(group[i])), find(int(group[j]))
            if a != b:
                common = int(np.count_nonzero(inside[tokens[j]]))
                if 100 * common >= PERCENT * (n[i] + n[j] - common):
                    root[a] = b
                    links.append((rep[i], rep[j]))
        inside[tokens[i]] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_between_groups(buckets: DataFrame, first_links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that the sets of ``buckets`` (key, rep) have beyond the groups of ``first_links``."""
    components = connected_components(first_links)
    grouped = buckets.join(components, buckets["rep"] == components["node"], "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("component")
    )
    # A bucket with one group, or with two sets, has been dealt with; equal buckets count once.
    sizes = grouped.groupBy("key", "component").agg(F.count("*").alias("members"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("sum"))
    mixed = (
        sizes.groupBy("key")
        .agg(
            F.max_by("component", F.struct("members", "component")).alias("largest"),
            F.count("*").alias("groups"),
            F.sum("members").alias("members"),
            F.sum("sum").alias("sum"),
        )
        .filter("groups > 1 and members > 2")
        .groupBy("sum", "members")
        .agg(F.min("key").alias("key"), F.min_by("largest", "key").alias("largest"))
    )
    rows = grouped.join(mixed.select("key", "largest"), "key").join(sets.select("rep", "n"), "rep").checkpoint()
    outside = F.col("component") != F.col("largest")

    def blocks(count: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(count / TILE), F.ceil(shingles / TILE_SHINGLES)).cast("int")

    counts = rows.groupBy("key").agg(
        blocks(F.count_if(outside), F.sum(F.when(outside, F.col("n")).otherwise(0))).alias("lefts"),
        blocks(F.count("*"), F.sum("n")).alias("rights"),
    )
    rows = rows.join(counts, "key")

    def side(df: DataFrame, is_left: bool, own: str, other: str) -> DataFrame:
        mine, theirs = ("i", "j") if is_left else ("j", "i")
        return df.select(
            "key", "rep", "component", F.lit(is_left).alias("is_left"),
            F.pmod(F.xxhash64("rep"), own).cast("int").alias(mine),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(theirs),
        )

    tiles = side(rows.filter(outside), True, "lefts", "rights").unionByName(side(rows, False, "rights", "lefts"))
    return tiles.join(sets, "rep").groupBy("key", "i", "j").applyInArrow(_tile_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest id that a document's links lead to, itself included, and
    that document is ``kept``. A text without words, or null, has 0 shingles and is linked with
    nothing; a text of one word has that word as its set. Rows that share an id are one document
    with several texts. A row without an id links nothing; it gets the component of the
    documents with an equal set, or null, and is not kept.
    """
    docs = docs.select(docs[f"`{id_col}`"].cast("bigint").alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    found = docs.select("doc_id", F.arrow_udf(_sketch, f"struct<{_SKETCH.replace(' ', ':').replace(',:', ',')}>")("text").alias("s"))
    found = found.select("doc_id", "s.*").checkpoint()
    classes = (
        found.filter("n > 0 and doc_id is not null")
        .groupBy("k1", "k2")
        .agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("n", "bands", "bits")))
        .checkpoint()
    )
    members = classes.select("rep", F.explode("bands").alias("key"))
    met = members.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("members")).filter("members > 1")
    buckets = members.join(met, "key").select("key", "rep", "hub").checkpoint()

    def side(i: int) -> DataFrame:
        return classes.select(F.col("rep").alias(f"rep{i}"), F.col("n").alias(f"n{i}"), F.col("bits").alias(f"bits{i}"))

    near = (
        buckets.filter("rep <> hub")
        .select(F.col("hub").alias("rep1"), F.col("rep").alias("rep2"))
        .distinct()
        .join(side(2), "rep2")
        .join(side(1), "rep1")
        .filter(_may_link(F.col("n1"), F.col("bits1"), F.col("n2"), F.col("bits2")))
        .select("rep1", "rep2", "n1", "n2")
        .checkpoint()
    )
    wanted = buckets.select("rep").distinct()
    sets = (
        docs.join(wanted, docs["doc_id"] == wanted["rep"])
        .select("rep", F.arrow_udf(_all_shingles, "array<bigint>")("text").alias("tokens"))
        .join(classes.select("rep", "n", "bits"), "rep")
        .checkpoint()
    )
    common = F.size(F.array_intersect("t1", "t2"))
    links = (
        near.join(sets.select(F.col("rep").alias("rep2"), F.col("tokens").alias("t2")), "rep2")
        .join(sets.select(F.col("rep").alias("rep1"), F.col("tokens").alias("t1")), "rep1")
        .filter(100 * common >= PERCENT * (F.col("n1") + F.col("n2") - common))
        .select(F.col("rep1").alias("a"), F.col("rep2").alias("b"))
        .checkpoint()
    )
    links = links.unionByName(_links_between_groups(buckets, links, sets))
    components = connected_components(links)
    of_class = classes.join(components, classes["rep"] == components["node"], "left").select(
        "k1", "k2", F.coalesce("component", "rep").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return found.join(of_class, ["k1", "k2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def sketched_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by word pairs."""
    return near_duplicates(load_table(spark, data_dir, DOCUMENTS))
