"""Hard negatives, compared with all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rodovia.llm import negatives
from rodovia.llm.negatives import embedding_hard_negatives, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    whole = []
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((vec_id, [math.floor(256 * x) for x in vector], label))
    out = []
    for a, va, la in whole:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in whole if i != a and len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == la][:5]:
            fits = [(n, i) for n, i, label in scored if label != la and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    made = [(i, [float(x) for x in rng.normal(0.1, 0.15, 8)], int(rng.integers(4))) for i in range(600)]
    made += [(600 + i, made[10][1], i % 4) for i in range(40)]
    odd = [None, [], [0.0] * 8, [None] * 8, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], [-0.5] * 8, [3000.0] * 8]
    return made + [(640 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(None, made[0][1], 1), (7000, made[0][1], None)]


@pytest.mark.parametrize("block", [1 << 15, 50])
def test_hard_negatives_match_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    vectors = spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", slot int")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _all_pairs(rows, 10)


def test_hard_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_repeated_rows_count_each_time(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 2)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_hard_negatives_of_the_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    moved = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label in rows]
    assert sorted(map(tuple, embedding_hard_negatives(spark, f"{data_root}/sf0.1").collect())) == _all_pairs(moved, 100)
