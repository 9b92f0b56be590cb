"""Plans that must not depend on how small Spark takes a table to be, or on its number of columns."""

from __future__ import annotations

from rodovia.plans.places import followers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_earlier_accidents_are_not_broadcast(spark):
    rows = spark.range(10).selectExpr(
        "CAST(id AS INT) AS id", "'SP' AS UF", "116 AS br", "id * 100 AS metro", "timestamp_seconds(id * 60) AS data_horario"
    )
    found = followers(rows)
    assert "Broadcast" not in _plan(found)
    assert {r["id"]: r["anteriores"] for r in found.collect()} == {i: i for i in range(1, 10)}
