"""Exact nearest neighbours by inner product, as a join of matrix blocks."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.sources.tables import load_table

EMBEDDINGS = "embeddings"
NEIGHBOURS = 20
QUERY_EVERY = 20
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = pa.concat_arrays(column.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each row's scale, and the lengths of rounded row and error."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale)
    rounded = whole * scale
    return whole.astype(np.int8), scale[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def _nearest_in_tile(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The k nearest candidates of each query within one tile.

        int8 products give every inner product up to a bound for the rounding errors. Only pairs
        whose upper bound reaches the k-th best lower bound are computed again in double precision.
        """
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            q, c = _matrix(queries["embedding"]), _matrix(candidates["embedding"])
            q8, q_scale, q_norm, q_error = quantise(q)
            c8, c_scale, c_norm, c_error = quantise(c)
            # float32 sums of int8 products are exact up to 2 ** 24.
            kind = np.float32 if q.shape[1] * 127**2 < 1 << 24 else np.float64
            c8 = c8.astype(kind).T
            for a in range(0, len(q), 64):
                part = slice(a, a + 64)
                near = (q8[part].astype(kind) @ c8) * q_scale[part, None] * c_scale
                slack = (q_norm[part, None] + q_error[part, None]) * c_error + q_error[part, None] * c_norm
                slack += 1e-9 * (1 + q_norm[part, None] * c_norm)
                own = query_ids[part, None] == ids
                lower = np.where(own, -np.inf, near - slack)
                floor = np.partition(lower, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i, (query, least) in enumerate(zip(query_ids[part], floor)):
                    at = np.flatnonzero((near[i] + slack[i] >= least) & ~own[i])
                    score = (c[at] * q[a + i]).sum(axis=1)
                    best = np.argsort(-score, kind="stable")[:k]
                    out["query_id"].append(np.full(len(best), query))
                    out["vec_id"].append(ids[at[best]])
                    out["score"].append(score[best])
        empty = {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)}
        return pa.table({name: np.concatenate([empty[name], *values]) for name, values in out.items()})

    return search


def _merge(k: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the k best of each query in a heap; its rows come one after another."""
        query, heap = None, []

        def ranked() -> pa.RecordBatch:
            best = sorted(heap, reverse=True)
            return pa.record_batch(
                {
                    "query_id": pa.array([query] * len(best), pa.int64()),
                    "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                    "vec_id": pa.array([-negative for _, negative in best], pa.int64()),
                    "score": pa.array([score for score, _ in best], pa.float64()),
                }
            )

        for batch in batches:
            for own, vec_id, score in zip(*(batch[c].to_pylist() for c in ("query_id", "vec_id", "score"))):
                if own != query:
                    yield ranked()
                    query, heap = own, []
                entry = (score, -vec_id)
                if len(heap) < k:
                    heappush(heap, entry)
                elif entry > heap[0]:
                    heapreplace(heap, entry)
        yield ranked()

    return merge


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the k ``vectors`` of the largest inner product.

    Both have the columns vec_id and embedding. A query's own vec_id is no candidate for it,
    and vectors meet only those of their own dimension. Ties go to the smaller vec_id; with
    fewer than k candidates all are given. Vectors that are null, zero, empty or hold a null or
    non-finite component take no part, nor do rows without an id. Of several rows with one id
    the greatest vector counts.

    Both sides are dealt into blocks of bounded size by a hash of the id, and each pair of
    blocks is one task's work. Equal scores of equal vectors are exact copies of each other.
    """

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .filter(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id")
            .agg(F.max("embedding").alias("embedding"))
            .withColumn("size", F.size("embedding"))
        )

    queries, vectors = usable(queries), usable(vectors)
    rows, columns = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (vectors, CANDIDATE_BLOCK)))

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select("*", block(rows).alias("i")).select("*", every(columns).alias("j")).groupBy("size", "i", "j")
    right = vectors.select("*", block(columns).alias("j")).select("*", every(rows).alias("i")).groupBy("size", "i", "j")
    found = left.cogroup(right).applyInArrow(_nearest_in_tile(k), "query_id bigint, vec_id bigint, score double")
    return (
        found.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(_merge(k), "query_id bigint, rank int, vec_id bigint, score double")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    vectors = load_table(spark, data_dir, EMBEDDINGS).select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
