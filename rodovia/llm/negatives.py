"""Hard negatives: rows of another label that score almost as high as a row's own label mates.

For an anchor and each of its positives, the wanted negatives score at most as high as the
positive and not far below. These windows overlap. The positives' scores therefore cut the
range of scores into disjoint slots, and each task keeps only the best few negatives of every
slot. A window begins at the top of one slot and goes on through the slots below it, so all
windows of an anchor are answered from its few kept rows, read downwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodovia.sources.tables import load_table

EMBEDDINGS = "embeddings"
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256  # components are rounded down to whole parts of 1 / SCALE
LARGEST = 1 << 24  # components beyond this after scaling could make scores pass 64 bits
ANCHOR_EVERY = 100
RELABEL_EVERY = 7
LABELS = 10

ANCHOR_BLOCK = 1 << 15  # anchors in one task, 17 MB at 64 dimensions
ROW_BLOCK = 1 << 15  # and rows that they are compared with
_STEP = 128  # anchors scored at once

_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = pa.concat_arrays(column.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of whole numbers are exact."""
    largest = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def _best_in_slots(same_label: bool, keep: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """For each anchor and slot of its scores the ``keep`` best rows of this block.

        Slot i holds scores of at most ``limits[i]`` and above ``limits[i + 1]``; the limits
        come in falling order. Scores above the first limit are in no slot.
        """
        out: dict[str, list] = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            limits = anchors["limits"].to_pylist()
            a, b = _matrix(anchors["vector"]), _matrix(rows["vector"])
            kind = _exact_kind(a, b)
            b = b.astype(kind).T
            for at in range(0, len(a), _STEP):
                scores = (a[at : at + _STEP].astype(kind) @ b).astype(np.int64)
                for i, score in enumerate(scores, at):
                    fits = (labels == own_labels[i]) == same_label
                    bounds = [*dict.fromkeys(limits[i]), None] if limits[i] else [None, None]
                    for slot, (upper, lower) in enumerate(zip(bounds[:-1], bounds[1:])):
                        inside = fits & (ids != own_ids[i])
                        if upper is not None:
                            inside &= score <= upper
                        if lower is not None:
                            inside &= score > lower
                        found = np.flatnonzero(inside)
                        if len(found) > keep:
                            least = np.partition(score[found], -keep)[-keep]
                            found = found[score[found] >= least]
                        best = found[np.argsort(-score[found], kind="stable")[:keep]]
                        out["anchor_id"].append(np.full(len(best), own_ids[i]))
                        out["slot"].append(np.full(len(best), slot, np.int32))
                        out["vec_id"].append(ids[best])
                        out["score"].append(score[best])
        kinds = {"anchor_id": np.int64, "slot": np.int32, "vec_id": np.int64, "score": np.int64}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *values]) for name, values in out.items()})

    return search


def _best(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, keep: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score): the ``keep`` best ``rows`` for each anchor and slot."""

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    anchors = anchors.select([F.col(c).alias(c) for c in anchors.columns])  # columns apart from those of ``rows``
    left = anchors.select("*", block(blocks[0]).alias("i")).select("*", every(blocks[1]).alias("j")).groupBy("size", "i", "j")
    right = rows.select("*", block(blocks[1]).alias("j")).select("*", every(blocks[0]).alias("i")).groupBy("size", "i", "j")
    found = left.cogroup(right).applyInArrow(_best_in_slots(same_label, keep), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has the columns vec_id, embedding and label. Scores are inner products of the
    embeddings, whose components are first rounded down to whole parts of 1/256. An anchor's
    positives are its best ``positives`` other rows of the same label. For each of them follow
    the best ``negatives`` rows of other labels that score from ``least_percent`` percent of the
    positive's score up to that score. Ties go to the smaller vec_id, and with fewer rows all
    are given; a positive without such rows gives none.

    Rows without id, label or vector take no part, nor do vectors that hold a null, non-finite
    or extremely large component (65536 or more). Vectors meet only those of their own
    dimension. Repeated rows count each time as positives and negatives, but an id is one
    anchor, and none of its rows is its own positive or negative.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    rows = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding", is_anchor.alias("is_anchor"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)) & (F.size("embedding") > 0))
        .select("vec_id", F.col("label").cast("bigint").alias("label"), "is_anchor", whole.cast("array<int>").alias("vector"))
        .withColumn("size", F.size("vector"))
    )
    anchors = rows.filter("is_anchor").groupBy("vec_id").agg(F.max(F.struct("label", "size", "vector")).alias("a"))
    anchors = anchors.select("vec_id", "a.*")
    rows = rows.drop("is_anchor")
    total = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks = max(1, -(-total[1] // ANCHOR_BLOCK)), max(1, -(-total[0] // ROW_BLOCK))

    no_limits = F.array().cast("array<bigint>")
    positive = _best(anchors.withColumn("limits", no_limits), rows, blocks, True, positives).checkpoint()
    limits = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), False).alias("limits"))
    kept = _best(anchors.join(limits, "vec_id"), rows, blocks, False, negatives)

    # Each anchor now has at most ``positives`` slots of ``negatives`` rows.
    downwards = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("kept")
    window = F.slice(F.filter("kept", lambda x: -x["below"] <= F.col("positive_score")), 1, negatives)
    window = F.filter(window, lambda x: -100 * x["below"] >= least_percent * F.col("positive_score"))
    return (
        positive.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(kept.groupBy("anchor_id").agg(downwards), "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "negative"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).cast("int").alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            "positive_score",
            (-F.col("negative.below")).alias("negative_score"),
        )
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with the labels of every seventh moved on by one."""
    vectors = load_table(spark, data_dir, EMBEDDINGS).select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % ANCHOR_EVERY == 0)
