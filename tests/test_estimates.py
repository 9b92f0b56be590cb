"""Queries without an exact SQL answer: checked against exact or brute-force versions."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rodovia.functions import lenient_int
from rodovia.plans import reports, spatial
from rodovia.plans.accidents import accidents_silver


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_towns_within_tolerance(spark, folder):
    silver = accidents_silver(spark, folder)
    exact = dict(silver.groupBy("UF").agg(F.countDistinct("municipio")).collect())
    est = dict(reports.approx_distinct_municipalities(spark, folder).collect())
    assert set(est) == set(exact)
    for uf, n in exact.items():
        assert abs(est[uf] - n) <= max(0.05 * n, 2), uf


def test_approx_km_quantiles_rank_error(spark, folder):
    silver = accidents_silver(spark, folder).where("br IS NOT NULL AND km IS NOT NULL")
    kms: dict[int, list[float]] = {}
    for br, km in silver.select("br", "km").collect():
        kms.setdefault(br, []).append(km)
    got = reports.approx_km_quantiles_by_highway(spark, folder).collect()
    assert {r["br"] for r in got} == set(kms)
    for r in got:
        values = kms[r["br"]]
        n = len(values)
        assert r["acidentes"] == n
        for q, v in ((0.5, r["mediana"]), (0.9, r["p90"])):
            below = sum(1 for x in values if x < v) / n
            upto = sum(1 for x in values if x <= v) / n
            slack = 0.01 + 1.0 / n
            assert below - slack <= q <= upto + slack, (r["br"], q)


def test_approx_top_causes(spark, folder):
    silver = accidents_silver(spark, folder)
    total = silver.count()
    exact = Counter(dict(silver.groupBy("causa_acidente").count().collect()))
    got = reports.approx_top_causes(spark, folder).collect()
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    names = {r["causa_acidente"] for r in got}
    for cause, n in exact.items():
        if n > tenth + 0.02 * total:
            assert cause in names
        if n < tenth - 0.02 * total:
            assert cause not in names
    for r in got:
        assert abs(r["acidentes"] - exact[r["causa_acidente"]]) <= 0.01 * total


def test_hotspots_match_brute_force(spark):
    # Invented coordinates: a busy cell beside a quieter one, one far busy cell, and noise.
    pts = [(-23.51, -46.61)] * 3 + [(-23.56, -46.61)] * 4 + [(-10.01, -40.01)] * 3 + [(-5.0, -60.0), (-15.0, -50.0)]
    df = spark.createDataFrame([(lat, lon, 1) for lat, lon in pts], "latitude double, longitude double, mortos int")
    got = spatial.hotspots(df, size=0.05, min_share=0.25).collect()
    assert sorted((r["celulas"], r["acidentes"]) for r in got) == [(1, 3), (2, 7)]
    assert [r["hotspot"] for r in got] == [1, 2]


def test_hotspots_hold_all_cells_that_lead_up_to_their_peak(spark):
    # Invented coordinates: nine cells in a row, each busier than the one before, and a far cell.
    pts = [(-10.5, -50.5 + i) for i in range(9) for _ in range(i + 1)] + [(-20.5, -40.5)] * 5
    df = spark.createDataFrame([(lat, lon, 1) for lat, lon in pts], "latitude double, longitude double, mortos int")
    got = spatial.hotspots(df, size=1.0, min_share=0.0).collect()
    assert [(r["celulas"], r["acidentes"], r["lon_min"], r["lon_max"]) for r in got] == [(9, 45, -51.0, -42.0), (1, 5, -41.0, -40.0)]


def test_all_located_accidents_are_in_one_group(spark, folder):
    silver = accidents_silver(spark, folder)
    located = silver.where(F.col("latitude").between(*spatial.LATITUDE_RANGE) & F.col("longitude").between(*spatial.LONGITUDE_RANGE))
    assert sum(r["acidentes"] for r in spatial.hotspots(silver, min_share=0.0).collect()) == located.count()


def test_hotspots_share_no_accident_and_do_not_depend_on_the_amount_of_data(spark, folder):
    silver = accidents_silver(spark, folder)
    once = spatial.hotspots(silver).collect()
    twice = spatial.hotspots(silver.unionAll(silver)).collect()
    assert once and [2 * r["acidentes"] for r in once] == [r["acidentes"] for r in twice]
    assert sum(r["acidentes"] for r in once) <= silver.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()


def test_segment_chains_brute_force(spark):
    # Invented kilometre marks on one highway; 1.0 apart still chains.
    marks = [1.0, 1.5, 2.5, 4.0, 4.0, 10.0, 11.0, 12.5]
    df = spark.createDataFrame([("SP", 116, km, 1) for km in marks], "UF string, br int, km float, mortos int")
    got = sorted((r["inicio_km"], r["fim_km"], r["acidentes"]) for r in spatial.segment_chains(df).collect())
    assert got == [(1.0, 2.5, 3), (4.0, 4.0, 2), (10.0, 11.0, 2), (12.5, 12.5, 1)]
