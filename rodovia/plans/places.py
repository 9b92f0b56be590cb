"""Accidents by their metre on a highway: followers of an earlier accident, and missing coordinates.

The metre comes from the kilometre text, as silver's own ``km`` has no decimal comma repaired.
Both jobs meet accidents in small stretches of highway, so that no highway is gathered in one
task, however many accidents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions import decimal_comma_to_double
from rodovia.plans import sqltext as sq
from rodovia.plans.accidents import RAW_COLUMNS, SILVER_SCHEMA, silver, silver_sql, to_bronze
from rodovia.plans.audits import LATITUDE_RANGE, LONGITUDE_RANGE
from rodovia.sources.tables import ACCIDENTS, load_table

KM_TEXT = "km_texto"
LAST_KM = 10_000
FOLLOW_SECONDS, FOLLOW_METRES = 2 * 3600, 2000
REPAIR_METRES = 5000
GIVEN, ESTIMATED, MISSING = "informadas", "estimadas", "ausentes"


def silver_with_metres(raw: DataFrame) -> DataFrame:
    """Silver rows with ``metro``, the metre on the highway; NULL if the kilometre text gives none."""
    km = decimal_comma_to_double(KM_TEXT)
    metre = F.when(km.between(0, LAST_KM), F.floor(km * 1000 + 0.5).cast("bigint"))
    rows = silver(to_bronze(raw.withColumn(KM_TEXT, F.col("km"))))
    return rows.select(*SILVER_SCHEMA.fieldNames(), metre.alias("metro"))


def _stretches(metres: int, around: int = 1) -> Column:
    """The numbers of a metre's stretch of highway and of ``around`` stretches on each side."""
    own = F.floor(F.col("metro") / metres).cast("bigint")
    return F.explode(F.sequence(own - around, own + around))


def followers(
    rows: DataFrame, seconds: int = FOLLOW_SECONDS, metres: int = FOLLOW_METRES
) -> DataFrame:
    """Accidents that happened up to ``seconds`` after another one up to ``metres`` away.

    ``rows`` are silver rows with ``metro``. An accident is a distinct combination of id, state,
    highway, metre and time. ``anteriores`` counts those it follows, and ``id_anterior`` is the
    latest of them, of several the lowest id. The join is a merge join: earlier accidents come
    several times, which Spark's estimate of their size leaves out, so it might broadcast them.
    """
    key = ["id", "UF", "br", "metro", "data_horario"]
    accidents = rows.select(*key).dropna().distinct()
    at = F.unix_seconds("data_horario")
    period = F.floor(at / seconds)
    later = accidents.select(*key, at.alias("t"), period.alias("p"), _stretches(metres, 0).alias("s"))
    earlier = accidents.select(
        "UF", "br", F.col("id").alias("id0"), F.col("metro").alias("m0"), at.alias("t0"), period.alias("p0"), _stretches(metres).alias("s")
    ).select("*", F.explode(F.array(F.col("p0"), F.col("p0") + 1)).alias("p"))
    gap = F.col("t") - F.col("t0")
    near = (F.abs(F.col("metro") - F.col("m0")) <= metres) & (gap > 0) & (gap <= seconds) & (F.col("id") != F.col("id0"))
    return (
        later.join(earlier.hint("merge"), ["UF", "br", "s", "p"])
        .where(near)
        .groupBy(*key)
        .agg(F.count("*").alias("anteriores"), F.max_by("id0", F.struct("t0", -F.col("id0").cast("bigint"))).alias("id_anterior"))
    )


def repair_coordinates(rows: DataFrame, metres: int = REPAIR_METRES) -> DataFrame:
    """Silver rows with ``metro``, missing or impossible coordinates taken from the nearest accident.

    The nearest is sought on the same highway and state, up to ``metres`` away; ties go to the
    lower metre, latitude and longitude. ``coordenadas`` tells where a row's coordinates are from.
    Each metre of a highway is looked up once, however many rows it has.
    """
    key = ["UF", "br", "metro"]
    sound = F.coalesce(F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(*LONGITUDE_RANGE), F.lit(False))
    placed = rows.dropna(subset=key)
    known = (
        placed.where(sound)
        .groupBy(*key)
        .agg(F.min(F.struct("latitude", "longitude")).alias("c"))
        .select("UF", "br", F.col("metro").alias("m0"), "c", _stretches(metres).alias("s"))
    )
    wanted = placed.where(~sound).select(*key).distinct().select(*key, _stretches(metres, 0).alias("s"))
    away = F.abs(F.col("metro") - F.col("m0"))
    nearest = wanted.join(known.hint("merge"), ["UF", "br", "s"]).where(away <= metres).groupBy(*key).agg(F.min(F.struct(away, "m0", "c")).alias("n"))
    found = rows.join(nearest, key, "left")
    new = {c: F.when(sound, F.col(c)).otherwise(F.col(f"n.c.{c}")).alias(c) for c in ("latitude", "longitude")}
    source = F.when(sound, GIVEN).when(F.col("n").isNotNull(), ESTIMATED).otherwise(MISSING)
    return found.select(*[new.get(c, F.col(c)) for c in rows.columns], source.alias("coordenadas"))


# ---------------------------------------------------------------- jobs


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents soon after another one close by on the same highway."""
    return followers(silver_with_metres(load_table(spark, data_dir, ACCIDENTS)))


def missing_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with missing coordinates taken from the nearest accident on the same highway."""
    return repair_coordinates(silver_with_metres(load_table(spark, data_dir, ACCIDENTS)))


# ---------------------------------------------------------------- equivalent SQL

_KM = sq.decimal_comma(KM_TEXT)
_SILVER = silver_sql(f"SELECT *, km AS {KM_TEXT} FROM acidentes", (*RAW_COLUMNS, KM_TEXT))
_ROWS = (
    f"SELECT * EXCLUDE ({KM_TEXT}), CASE WHEN {_KM} BETWEEN 0 AND {LAST_KM} "
    f"THEN CAST(floor({_KM} * 1000 + 0.5) AS BIGINT) END AS metro FROM ({_SILVER}) AS s"
)
SECONDARY_ACCIDENTS_SQL = f"""
WITH a AS (SELECT DISTINCT id, "UF", br, metro, data_horario FROM ({_ROWS}) AS r
           WHERE id IS NOT NULL AND "UF" IS NOT NULL AND br IS NOT NULL AND metro IS NOT NULL AND data_horario IS NOT NULL)
SELECT f.id, f."UF", f.br, f.metro, f.data_horario, count(*) AS anteriores,
       first(e.id ORDER BY e.data_horario DESC, e.id) AS id_anterior
FROM a AS f JOIN a AS e ON f."UF" = e."UF" AND f.br = e.br AND f.id <> e.id AND f.data_horario > e.data_horario
 AND f.data_horario <= e.data_horario + INTERVAL 2 HOUR AND abs(f.metro - e.metro) <= {FOLLOW_METRES}
GROUP BY ALL"""
_SOUND = (
    f"coalesce(latitude BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]} "
    f"AND longitude BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]}, false)"
)
MISSING_COORDINATE_REPAIR_SQL = f"""
WITH r AS ({_ROWS}),
k AS (SELECT DISTINCT "UF", br, metro AS m, latitude AS lat, longitude AS lon FROM r WHERE {_SOUND}),
w AS (SELECT DISTINCT "UF", br, metro FROM r WHERE NOT {_SOUND}),
n AS (SELECT w."UF", w.br, w.metro, first(lat ORDER BY abs(m - metro), m, lat, lon) AS lat,
             first(lon ORDER BY abs(m - metro), m, lat, lon) AS lon
      FROM w JOIN k ON w."UF" = k."UF" AND w.br = k.br AND abs(m - metro) <= {REPAIR_METRES} GROUP BY ALL)
SELECT r.* REPLACE (CASE WHEN {_SOUND} THEN latitude ELSE lat END AS latitude,
                    CASE WHEN {_SOUND} THEN longitude ELSE lon END AS longitude),
       CASE WHEN {_SOUND} THEN '{GIVEN}' WHEN lat IS NOT NULL THEN '{ESTIMATED}' ELSE '{MISSING}' END AS coordenadas
FROM r LEFT JOIN n ON r."UF" = n."UF" AND r.br = n.br AND r.metro = n.metro"""
