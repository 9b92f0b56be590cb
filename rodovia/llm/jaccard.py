"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of
at least 0.8. The join never compares documents that share no rare text, and it
finds every link.

A document of n shingles that links with another misses at most
``spare = n - ceil(0.8 n)`` of its shingles there. From this follow the steps:

1. Documents with equal sets form one class, which goes on as one set.
2. *Extended prefix.* Of the ``spare + n / 20`` smallest shingle hashes of a set, more
   than n / 20 must also occur in some other set. Most documents fail this and leave.
3. The same holds for all shingles of the sets that are left, whose frequencies among
   these sets also order the shingles, rare ones first.
4. *Signatures.* Each set is indexed by the rare ones among its first ``spare + 1``
   shingles. A set with ``spare`` rare shingles or fewer is also indexed by combinations:
   each two frequent shingles that follow one another in it. A missing shingle breaks two
   combinations and an added one breaks one, which together are less than all of them.
   So linked sets always share a signature.
5. *Verification.* Sets that share a signature meet under its smallest document, in tiles
   of bounded size, where exact intersections are counted. A tile returns no more than a
   spanning forest of its links, so that a large group of copies never becomes all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.llm.components import connected_components
from rodovia.llm.frames import DOCUMENTS
from rodovia.llm.words import mix, shingle_sets
from rodovia.sources.tables import load_table

WORDS = 5
PERCENT = 80
FREQUENT = 64  # a shingle of more sets than this counts as frequent
TILE = 256  # sets in one block of a tile
TILE_SHINGLES = 1 << 20  # and about so many shingles at most
BROADCAST_IDS = 4_000_000  # ids that are sent to every executor at most, about 100 MB


def _spare(n):
    """How many of its n shingles a set may miss in a linked one; for arrays and columns."""
    return n - (PERCENT * n + 99) // 100


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _content_key(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Two sums of shingle hashes, together 128 bits: equal sets have equal keys."""
    one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    two = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return pa.array(one.view(np.int64)), pa.array(two.view(np.int64))


def _size_and_key(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, WORDS)
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), *_content_key(sets)], ["n", "k1", "k2"])


def _extended_prefix(texts: pa.Array) -> pa.Array:
    """The set's key, its smallest shingle hashes, and how many of these a linked set has too."""
    sets = shingle_sets(texts, WORDS)
    needed = [max(1, len(s) // 20) for s in sets]
    low = _lists([s[: _spare(len(s)) + k] for s, k in zip(sets, needed)])
    k1, k2 = _content_key(sets)
    return pa.StructArray.from_arrays([k1, k2, pa.array(needed, pa.int64()), low], ["k1", "k2", "needed", "low"])


def _all_shingles(texts: pa.Array) -> pa.Array:
    return _lists(shingle_sets(texts, WORDS))


def _shared(postings: DataFrame) -> DataFrame:
    """Rows of ``postings`` (token, rep, ...) whose token other sets have too, with their number."""
    return postings.withColumn("df", F.count("*").over(Window.partitionBy("token"))).filter("df > 1")


def _signatures(ordered: pa.Array, n: pa.Array) -> pa.Array:
    """Signatures of sets; ``ordered`` holds (df, token) of each set's shared shingles, rare first."""
    n = n.to_numpy(zero_copy_only=False)
    at = ordered.offsets.to_numpy() - ordered.offsets[0].as_py()
    rows = ordered.flatten()
    df, token = rows.field("df").to_numpy(zero_copy_only=False), rows.field("token").to_numpy(zero_copy_only=False)
    token = token.view(np.uint64)
    out = []
    for a, b, size in zip(at[:-1], at[1:], n):
        own, spare = token[a:b], int(_spare(size))
        rare = int(np.searchsorted(df[a:b], FREQUENT, side="right"))
        single = int(size) - len(own)  # shingles that no other set has; they come first
        found = own[: min(rare, max(0, spare + 1 - single))]
        if single + rare <= spare:
            frequent = np.sort(own[rare:])
            found = np.concatenate([found, mix(frequent[:-1] * np.uint64(3) + mix(frequent[1:]))])
        out.append(found)
    return _lists(out)


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node that links (a, b) lead to."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _tile_links(table: pa.Table) -> pa.Table:
    """Links within one tile, each set linked with the smallest one it is connected to."""
    table = table.sort_by("rep").combine_chunks()
    rep, n = table["rep"].to_numpy(), table["n"].to_numpy()
    tokens = pa.concat_arrays(table["tokens"].chunks)
    at = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
    names, ids = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    inside = np.zeros(len(names), np.int32)
    a, b = [np.zeros(0, int)], [np.zeros(0, int)]
    for i in range(len(rep) - 1):
        mine = ids[at[i] : at[i + 1]]
        inside[mine] = 1
        common = np.add.reduceat(inside[ids[at[i + 1] :]], at[i + 1 : -1] - at[i + 1])
        inside[mine] = 0
        linked = i + 1 + np.flatnonzero(100 * common >= PERCENT * (n[i] + n[i + 1 :] - common))
        a.append(np.full(len(linked), i))
        b.append(linked)
    root = _roots(len(rep), np.concatenate(a), np.concatenate(b))
    own = root != np.arange(len(rep))
    return pa.table({"a": rep[own], "b": rep[root[own]]})


def _links(docs: DataFrame) -> DataFrame:
    """Links (a, b) between ``docs`` (doc_id, text) with different shingle sets, enough to connect them all."""
    prefix = F.arrow_udf(_extended_prefix, "struct<k1: bigint, k2: bigint, needed: bigint, low: array<bigint>>")
    low = (
        docs.select("doc_id", prefix("text").alias("p"))
        .select("doc_id", "p.*")
        .filter("size(low) > 0")
        .groupBy("k1", "k2")
        .agg(F.min("doc_id").alias("rep"), F.first("needed").alias("needed"), F.first("low").alias("low"))
    )
    left = (
        _shared(low.select("rep", "needed", F.explode("low").alias("token")))
        .groupBy("rep")
        .agg((F.count("*") >= F.first("needed")).alias("enough"))
        .filter("enough")
        .select(F.col("rep").alias("doc_id"))
        .checkpoint()
    )
    if left.count() <= BROADCAST_IDS:  # else texts move to the ids
        left = F.broadcast(left)
    sets = (
        docs.join(left, "doc_id")
        .select(F.col("doc_id").alias("rep"), F.arrow_udf(_all_shingles, "array<bigint>")("text").alias("tokens"))
        .withColumn("n", F.size("tokens").cast("bigint"))
        .checkpoint()
    )
    signatures = (
        _shared(sets.select("rep", "n", F.explode("tokens").alias("token")))
        .groupBy("rep", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ordered"))
        .filter(100 * F.size("ordered") >= PERCENT * F.col("n"))
        .select("rep", "n", F.explode(F.arrow_udf(_signatures, "array<bigint>")("ordered", "n")).alias("token"))
    )
    met = (
        _shared(signatures)
        .select(F.min("rep").over(Window.partitionBy("token")).alias("hub"), "rep", "n")
        .distinct()
        .checkpoint()
    )
    blocks = F.ceil(F.greatest(F.count("*") / TILE, F.sum("n") / TILE_SHINGLES)).cast("int")
    groups = met.groupBy("hub").agg(blocks.alias("blocks"), F.count("*").alias("members")).filter("members > 1")
    tiles = (
        met.join(groups, "hub")
        .select("hub", "rep", "blocks", F.pmod(F.xxhash64("rep"), "blocks").cast("int").alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks = 1 or other <> block")
        .select("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "rep")
    )
    return tiles.join(sets, "rep").groupBy("hub", "i", "j").applyInArrow(_tile_links, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id that a document's links lead to, itself included.
    A text without words, or null, has 0 shingles and its own id as component. Rows that
    share an id are one document with several texts. A row without an id gets the
    component of the documents with the same shingles, or null; it links nothing.
    """
    docs = docs.select(docs[f"`{id_col}`"].cast("bigint").alias("doc_id"), docs[f"`{text_col}`"].alias("text"))
    key = F.arrow_udf(_size_and_key, "struct<n: bigint, k1: bigint, k2: bigint>")
    keys = docs.select("doc_id", key("text").alias("k")).select("doc_id", "k.*").checkpoint()
    classes = keys.filter("n > 0 and doc_id is not null").groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"))
    components = connected_components(_links(docs.filter("doc_id is not null")))
    of_class = classes.join(components, classes["rep"] == components["node"], "left").select(
        "k1", "k2", F.coalesce("component", "rep").alias("component")
    )
    return keys.join(of_class, ["k1", "k2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that with the smallest id.

    Documents without words or without an id stay.
    """
    found = near_duplicate_components(docs, id_col, text_col).filter("component_id <> doc_id")
    dropped = found.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[f"`{id_col}`"] == dropped["dropped_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(load_table(spark, data_dir, DOCUMENTS))
