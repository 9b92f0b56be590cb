"""A text quality classifier: a factorisation machine over words and text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS, fresh_name
from rodovia.llm.words import find_words, portions, utf8
from rodovia.sources.tables import load_table

LABELS = "labels"
WORD_BUCKETS = 1 << 14
BINS = 16
FACTORS = 4
TRAINING_ROWS = 8000  # the most labelled documents that are fetched for training

_UPPER, _DIGIT, _MARK, _LINE, _LATER = (np.zeros(256, np.uint8) for _ in range(5))
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ",.'"]] = 1
_LINE[10] = 1
_LATER[128:192] = 1  # bytes after the first of a character
STATISTICS = 8
FEATURES = WORD_BUCKETS + STATISTICS * BINS


class Features(NamedTuple):
    """Sparse rows: row i has the features index[first[i]:first[i + 1]] with their values."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(BINS - 1, np.ceil(np.sqrt(part / np.maximum(whole, 1)) * (BINS - 1))).astype(np.int64)


def text_features(texts: pa.Array) -> Features:
    """Hashed words, weighted so that each text's squares add up to 1, and binned statistics.

    The statistics are the length in characters and in lines, the mean length of words, and
    the shares of capitals, digits, marks, distinct words and words equal to the one before.
    """
    data, at = utf8(texts)
    words = find_words(texts)
    hashes, first = words.hashes(), words.first
    rows = len(at) - 1
    owner = np.repeat(np.arange(rows), np.diff(first))
    count = np.diff(first)

    def total(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return np.diff(sums[at])

    chars = np.diff(at) - total(_LATER)
    keys, times = np.unique(owner * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    row, weight = keys // WORD_BUCKETS, np.sqrt(times)
    norm = np.sqrt(np.bincount(row, weights=weight**2, minlength=rows))
    distinct = np.bincount(row, minlength=rows)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    bins = [
        np.minimum(BINS - 1, np.log2(chars + 1)).astype(np.int64),
        np.minimum(BINS - 1, np.log2(total(_LINE) + 1)).astype(np.int64),
        np.minimum(BINS - 1, chars // np.maximum(count, 1)),
        _share_bin(total(_UPPER), chars),
        _share_bin(total(_DIGIT), chars),
        _share_bin(total(_MARK), chars),
        _share_bin(distinct, count),
        _share_bin(np.bincount(owner, weights=again, minlength=rows), count),
    ]
    stats = WORD_BUCKETS + np.arange(STATISTICS) * BINS + np.stack(bins, axis=1)
    index = np.concatenate([keys % WORD_BUCKETS, stats.ravel()])
    value = np.concatenate([weight / norm[row], np.full(stats.size, 0.5)])
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(rows), STATISTICS)]), kind="stable")
    ends = np.concatenate([[0], np.cumsum(distinct + STATISTICS)])
    return Features(index[order], value[order].astype(np.float32), ends)


class FactorisationMachine(NamedTuple):
    """score = sigmoid(bias + sum w_i x_i + sum over i < j of (v_i . v_j) x_i x_j)."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray  # one row of factors for each feature

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Margins before the sigmoid, and the sums of v_i x_i of each row.

        All pairs together cost linear time: they are half of (sum v_i x_i)^2 - sum (v_i x_i)^2.
        """
        if len(x.first) == 1:
            return np.zeros(0), np.zeros((0, self.factor.shape[1]))
        scaled = self.factor[x.index] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.first[:-1], axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), x.first[:-1])
        linear = np.add.reduceat(self.weight[x.index] * x.value, x.first[:-1])
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0].astype(np.float64), -30, 30)))


def fit(x: Features, label: np.ndarray, epochs: int = 30, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by gradient descent with Adam's step sizes on the logistic loss, in batches.

    Without rows the score is 0.5 for every text; the same rows give the same model.
    """
    if not len(label):
        return FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, FACTORS), np.float32))
    rng = np.random.default_rng(0)
    table = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.05, (FEATURES, FACTORS))], axis=1).astype(np.float32)
    bias, mean, square, step = 0.0, np.zeros_like(table), np.zeros_like(table), 0
    length = np.diff(x.first)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(label)), -(-len(label) // 512)):
            part = np.concatenate([np.arange(x.first[r], x.first[r + 1]) for r in rows])
            batch = Features(x.index[part], x.value[part], np.concatenate([[0], np.cumsum(length[rows])]))
            model = FactorisationMachine(bias, table[:, 0], table[:, 1:])
            sums = model.margins(batch)[1]
            error = (model.scores(batch) - label[rows]) / len(rows)
            slope = np.repeat(error, length[rows]) * batch.value
            own = np.repeat(sums, length[rows], axis=0) - table[batch.index, 1:] * batch.value[:, None]
            gradient = decay * table
            gradient[:, 0] += np.bincount(batch.index, weights=slope, minlength=FEATURES)
            for k in range(FACTORS):
                gradient[:, 1 + k] += np.bincount(batch.index, weights=slope * own[:, k], minlength=FEATURES)
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
            bias -= rate * error.sum()
    return FactorisationMachine(bias, table[:, 0], table[:, 1:])


def held_out(id_column: Column) -> Column:
    """Whether a document's label is kept from training, by a hash of its id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, quality) that is not held out.

    Of more than ``rows`` such labels, those with the smallest hash of their ids count, so
    that the driver never holds more. Rows with a null id or label are left out.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("quality"))
        .filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )

    def features(texts: pa.Array) -> pa.Array:
        x = text_features(texts)
        lists = [pa.ListArray.from_arrays(pa.array(x.first.astype(np.int32)), pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
        return pa.StructArray.from_arrays(lists, ["index", "value"])

    made = F.arrow_udf(features, "struct<index: array<int>, value: array<float>>")
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", made("text").alias("x"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    x = found["x"].combine_chunks()
    x = pa.concat_arrays(x.chunks) if isinstance(x, pa.ChunkedArray) else x
    index, value = x.field("index"), x.field("value")
    first = index.offsets.to_numpy().astype(np.int64)
    data = Features(index.flatten().to_numpy(), value.flatten().to_numpy(), first - (first[0] if len(first) else 0))
    return fit(data, found["quality"].to_numpy())


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """Probability that a text is of good quality; null counts as empty."""

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(text_features(part)) for part in portions(texts))]))

    return F.arrow_udf(scores, "double")(text)


def keep_good_documents(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least 0.5."""
    score = fresh_name(docs, "quality_score")
    scored = docs.withColumn(score, quality_score(model, docs[f"`{text_col}`"]))
    return scored.filter(F.col(score) >= 0.5).drop(score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    model = train_quality_model(docs, load_table(spark, data_dir, LABELS))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
