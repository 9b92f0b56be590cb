"""Reports over the silver accident rows.

Every report aggregates first, with a partial aggregate in each task before
the shuffle, and only then applies windows, ranks or top-k to the small
aggregated result. Repeated rows count each time. Each job takes the silver
rows of the accident table; :func:`rodovia.plans.accidents.accidents_silver`
computes them lazily so Catalyst prunes the columns a report does not need.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rodovia.functions import FATAL, INJURED, NO_VICTIMS
from rodovia.operators.ranking import rank_by_value
from rodovia.plans.accidents import LABEL_COLUMN, SILVER_SQL, accidents_silver

TOP_SEGMENTS = 20
SEGMENT_KM = 10
TOP_TOWNS = 5
TOP_CAUSES = 10
TRACKED_CAUSES = 4096


def _rows() -> Column:
    return F.count(F.lit(1))


def _deaths() -> Column:
    return F.coalesce(F.sum("mortos"), F.lit(0)).cast("bigint")


@F.pandas_udf(StringType())
def fold_spelling(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return s.map(lambda x: unicodedata.normalize("NFC", x).strip().lower(), na_action="ignore")


def year_state_totals(silver: DataFrame) -> DataFrame:
    """Accidents, deaths, injured and people involved per year and state."""
    return silver.groupBy("ano", "UF").agg(
        _rows().alias("acidentes"),
        F.sum("mortos").cast("bigint").alias("mortos"),
        F.sum("feridos").cast("bigint").alias("feridos"),
        F.sum("pessoas").cast("bigint").alias("pessoas"),
    )


def severity_mix(silver: DataFrame) -> DataFrame:
    """Share of each severity label among each year's accidents."""
    counts = silver.groupBy("ano", LABEL_COLUMN).agg(_rows().alias("acidentes"))
    year_total = F.sum("acidentes").over(Window.partitionBy("ano"))
    return counts.withColumn("parcela", F.col("acidentes") / year_total)


def highway_fatality_rate(silver: DataFrame) -> DataFrame:
    """Deaths per hundred people involved, per highway."""
    agg = silver.where(F.col("br").isNotNull()).groupBy("br").agg(
        _rows().alias("acidentes"),
        F.sum("mortos").cast("bigint").alias("mortos"),
        F.sum("pessoas").cast("bigint").alias("pessoas"),
    )
    return agg.withColumn("taxa", F.try_divide(F.col("mortos") * 100, F.col("pessoas")).cast("double"))


def deadliest_segments(silver: DataFrame, top: int = TOP_SEGMENTS, width: int = SEGMENT_KM) -> DataFrame:
    """Top ``top`` highway segments of ``width`` km by deaths, then accidents.

    The order-and-limit plans as a top-k inside each task followed by a merge
    of at most ``top`` rows per task; the positions are numbered on that
    bounded result.
    """
    seg = (F.floor(F.col("km").cast("double") / width) * width).cast("int")
    agg = (
        silver.where(F.col("UF").isNotNull() & F.col("br").isNotNull() & F.col("km").isNotNull())
        .groupBy("UF", "br", seg.alias("trecho"))
        .agg(_deaths().alias("mortos"), _rows().alias("acidentes"))
    )
    order = [F.desc("mortos"), F.desc("acidentes"), F.asc("UF"), F.asc("br"), F.asc("trecho")]
    best = agg.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("posicao"), "UF", "br", "trecho", "mortos", "acidentes"
    )


def hourly(silver: DataFrame) -> DataFrame:
    """Accidents and deaths per hour of ``data_horario``, read as UTC wall-clock time."""
    hour = F.floor(F.pmod(F.unix_seconds("data_horario"), F.lit(86400)) / 3600).cast("int")
    return (
        silver.where(F.col("data_horario").isNotNull())
        .groupBy(hour.alias("hora"))
        .agg(_rows().alias("acidentes"), F.sum("mortos").cast("bigint").alias("mortos"))
    )


def weekday_phase(silver: DataFrame) -> DataFrame:
    """Accidents per weekday (any case) and light condition."""
    return silver.groupBy(F.lower(F.trim("dia_semana")).alias("dia_semana"), "fase_dia").agg(
        _rows().alias("acidentes")
    )


def type_counts(silver: DataFrame) -> DataFrame:
    """Accidents and deaths per accident type, spelling variants merged.

    Rows are first reduced to one per stored spelling; only those few
    spellings go through the Python normalisation, then merge per type.
    """
    per_spelling = silver.groupBy("tipo_acidente").agg(
        _rows().alias("acidentes"), F.sum("mortos").alias("mortos")
    )
    return per_spelling.groupBy(fold_spelling("tipo_acidente").alias("tipo")).agg(
        F.sum("acidentes").cast("bigint").alias("acidentes"), F.sum("mortos").cast("bigint").alias("mortos")
    )


def cause_ranking(silver: DataFrame) -> DataFrame:
    """Causes ranked by the share of their accidents with a death (ties share a rank).

    The per-cause table is checkpointed once, so ranking it reads that small
    table twice instead of scanning all accident rows twice.
    """
    agg = silver.groupBy("causa_acidente").agg(
        _rows().alias("acidentes"), F.count_if(F.col("mortos") > 0).alias("com_mortes")
    )
    agg = agg.withColumn("parcela", F.col("com_mortes") / F.col("acidentes")).checkpoint(eager=True)
    return rank_by_value(agg, "parcela", "posicao")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def monthly_state(silver: DataFrame) -> DataFrame:
    """Accidents and deaths per calendar month and state."""
    return silver.groupBy("ano", F.month("data_inversa").alias("mes"), "UF").agg(
        _rows().alias("acidentes"), _deaths().alias("mortos")
    )


def rolling_state_deaths(silver: DataFrame, months: int = 12) -> DataFrame:
    """Per state and month with rows: the month's deaths and those of the trailing ``months``."""
    monthly = silver.groupBy("UF", "ano", F.month("data_inversa").alias("mes")).agg(
        F.sum("mortos").cast("bigint").alias("mortos_mes")
    )
    idx = month_index(F.col("ano"), F.col("mes"))
    w = Window.partitionBy("UF").orderBy(idx).rangeBetween(-(months - 1), 0)
    return monthly.withColumn("mortos_12m", F.sum("mortos_mes").over(w))


def state_rank_per_year(silver: DataFrame) -> DataFrame:
    """Deaths per state and year, with the dense rank of the state within its year."""
    agg = silver.groupBy("ano", "UF").agg(_deaths().alias("mortos"))
    w = Window.partitionBy("ano").orderBy(F.desc("mortos"))
    return agg.withColumn("posicao", F.dense_rank().over(w))


def top_towns(silver: DataFrame, top: int = TOP_TOWNS) -> DataFrame:
    """The busiest towns of each state (name trimmed and upper-cased), numbered 1 to ``top``."""
    agg = silver.groupBy("UF", F.upper(F.trim("municipio")).alias("municipio")).agg(_rows().alias("acidentes"))
    w = Window.partitionBy("UF").orderBy(F.desc("acidentes"), F.asc("municipio"))
    ranked = agg.withColumn("posicao", F.row_number().over(w))
    return ranked.where(F.col("posicao") <= top).select("UF", "posicao", "municipio", "acidentes")


def weather_crosstab(silver: DataFrame) -> DataFrame:
    """Per weather condition, accidents by severity label, other labels counted apart."""
    label = F.col(LABEL_COLUMN)
    known = F.coalesce(label.isin(FATAL, INJURED, NO_VICTIMS), F.lit(False))
    return silver.groupBy("condicao_metereologica").agg(
        F.count_if(label == FATAL).alias("fatais"),
        F.count_if(label == INJURED).alias("feridas"),
        F.count_if(label == NO_VICTIMS).alias("sem_vitimas"),
        F.count_if(~known).alias("outros"),
    )


def year_over_year(silver: DataFrame) -> DataFrame:
    """Deaths per state and year, with the previous year's and the relative change.

    The previous year comes from a ``lag`` over the small per-state yearly
    table, kept only when it is exactly the year before.
    """
    cur = silver.groupBy("UF", "ano").agg(_deaths().alias("mortos"))
    w = Window.partitionBy("UF").orderBy("ano")
    prev = F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag("mortos").over(w))
    change = F.try_divide(F.col("mortos") - F.col("mortos_anterior"), F.col("mortos_anterior"))
    return cur.withColumn("mortos_anterior", prev).withColumn("variacao", change.cast("double"))


def highway_rollup(silver: DataFrame) -> DataFrame:
    """Accidents and deaths per highway and state, per highway, and in total."""
    per_state = (
        silver.where(F.col("br").isNotNull())
        .groupBy("br", "UF")
        .agg(_rows().alias("acidentes"), _deaths().alias("mortos"))
    )
    # The rollup repeats its input once per level, so it runs on the summed rows.
    agg = per_state.rollup("br", "UF").agg(
        F.grouping_id().alias("_g"), F.sum("acidentes").alias("acidentes"), F.sum("mortos").alias("mortos")
    )
    level = F.when(F.col("_g") == 0, "br_uf").when(F.col("_g") == 1, "br").otherwise("total")
    return agg.select(level.alias("nivel"), "br", "UF", "acidentes", "mortos")


def vehicles_histogram(silver: DataFrame) -> DataFrame:
    """Accidents, deaths and share of all accidents per number of vehicles."""
    agg = silver.groupBy("veiculos").agg(_rows().alias("acidentes"), _deaths().alias("mortos"))
    total = F.sum("acidentes").over(Window.partitionBy())
    return agg.withColumn("parcela", F.col("acidentes") / total)


def distinct_towns(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state, a HyperLogLog++ estimate of the distinct towns (relative error ``rsd``)."""
    return silver.groupBy("UF").agg(F.approx_count_distinct("municipio", rsd).alias("municipios"))


def km_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per highway, approximate median and 90th percentile of the kilometre mark.

    The rank error is at most ``1 / accuracy`` of each highway's rows; the
    sketches merge across tasks like any partial aggregate.
    """
    q = F.percentile_approx("km", [0.5, 0.9], accuracy)
    agg = (
        silver.where(F.col("br").isNotNull() & F.col("km").isNotNull())
        .groupBy("br")
        .agg(_rows().alias("acidentes"), q.alias("_q"))
    )
    return agg.select("br", "acidentes", F.col("_q")[0].alias("mediana"), F.col("_q")[1].alias("p90"))


def top_causes(silver: DataFrame, top: int = TOP_CAUSES) -> DataFrame:
    """The ``top`` most frequent causes with their estimated counts.

    Each task keeps a sketch of at most ``TRACKED_CAUSES`` causes, so rare free-text
    notes are never shuffled. Counts are exact up to that many distinct causes; beyond,
    they are off by a few rows in ``TRACKED_CAUSES`` at most.
    """
    sketch = F.expr(f"approx_top_k(causa_acidente, {top}, {TRACKED_CAUSES})")
    return silver.agg(sketch.alias("_top")).select(F.inline("_top").alias("causa_acidente", "acidentes"))


# ---------------------------------------------------------------- jobs


def accidents_by_year_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`year_state_totals` over the silver rows."""
    return year_state_totals(accidents_silver(spark, data_dir))


def severity_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`severity_mix` over the silver rows."""
    return severity_mix(accidents_silver(spark, data_dir))


def fatality_rate_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`highway_fatality_rate` over the silver rows."""
    return highway_fatality_rate(accidents_silver(spark, data_dir))


def deadliest_highway_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`deadliest_segments` over the silver rows."""
    return deadliest_segments(accidents_silver(spark, data_dir))


def accidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`hourly` over the silver rows."""
    return hourly(accidents_silver(spark, data_dir))


def accidents_by_weekday_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`weekday_phase` over the silver rows."""
    return weekday_phase(accidents_silver(spark, data_dir))


def accident_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`type_counts` over the silver rows."""
    return type_counts(accidents_silver(spark, data_dir))


def cause_fatality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`cause_ranking` over the silver rows."""
    return cause_ranking(accidents_silver(spark, data_dir))


def monthly_deaths_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`monthly_state` over the silver rows."""
    return monthly_state(accidents_silver(spark, data_dir))


def rolling_12_month_deaths_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`rolling_state_deaths` over the silver rows."""
    return rolling_state_deaths(accidents_silver(spark, data_dir))


def state_rank_by_deaths_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`state_rank_per_year` over the silver rows."""
    return state_rank_per_year(accidents_silver(spark, data_dir))


def top_municipalities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`top_towns` over the silver rows."""
    return top_towns(accidents_silver(spark, data_dir))


def weather_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`weather_crosstab` over the silver rows."""
    return weather_crosstab(accidents_silver(spark, data_dir))


def year_over_year_deaths_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`year_over_year` over the silver rows."""
    return year_over_year(accidents_silver(spark, data_dir))


def highway_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`highway_rollup` over the silver rows."""
    return highway_rollup(accidents_silver(spark, data_dir))


def vehicles_per_accident_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`vehicles_histogram` over the silver rows."""
    return vehicles_histogram(accidents_silver(spark, data_dir))


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`distinct_towns` over the silver rows."""
    return distinct_towns(accidents_silver(spark, data_dir))


def approx_km_quantiles_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`km_quantiles` over the silver rows."""
    return km_quantiles(accidents_silver(spark, data_dir))


def approx_top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job: :func:`top_causes` over the silver rows."""
    return top_causes(accidents_silver(spark, data_dir))


# ---------------------------------------------------------------- equivalent SQL

_S = f"({SILVER_SQL}) AS s"
_DEATHS = "CAST(coalesce(sum(mortos), 0) AS BIGINT)"

# Equivalent SQL (DuckDB, over a view named acidentes) of the exact reports.
ACCIDENTS_BY_YEAR_STATE_SQL = f"""
SELECT ano, "UF", count(*) AS acidentes, CAST(sum(mortos) AS BIGINT) AS mortos,
       CAST(sum(feridos) AS BIGINT) AS feridos, CAST(sum(pessoas) AS BIGINT) AS pessoas
FROM {_S} GROUP BY ano, "UF\""""
SEVERITY_MIX_BY_YEAR_SQL = f"""
SELECT ano, {LABEL_COLUMN}, acidentes, acidentes / sum(acidentes) OVER (PARTITION BY ano) AS parcela
FROM (SELECT ano, {LABEL_COLUMN}, count(*) AS acidentes FROM {_S} GROUP BY ALL) AS c"""
FATALITY_RATE_BY_HIGHWAY_SQL = f"""
SELECT br, acidentes, mortos, pessoas, CAST(100 * mortos / NULLIF(pessoas, 0) AS DOUBLE) AS taxa FROM (
  SELECT br, count(*) AS acidentes, CAST(sum(mortos) AS BIGINT) AS mortos, CAST(sum(pessoas) AS BIGINT) AS pessoas
  FROM {_S} WHERE br IS NOT NULL GROUP BY br) AS a"""
DEADLIEST_HIGHWAY_SEGMENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mortos DESC, acidentes DESC, "UF", br, trecho) AS INTEGER) AS posicao,
       "UF", br, trecho, mortos, acidentes FROM (
  SELECT "UF", br, CAST(floor(CAST(km AS DOUBLE) / {SEGMENT_KM}) * {SEGMENT_KM} AS INTEGER) AS trecho,
         {_DEATHS} AS mortos, count(*) AS acidentes
  FROM {_S} WHERE "UF" IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL GROUP BY ALL) AS a
ORDER BY mortos DESC, acidentes DESC, "UF", br, trecho LIMIT {TOP_SEGMENTS}"""
ACCIDENTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(data_horario) AS INTEGER) AS hora, count(*) AS acidentes, CAST(sum(mortos) AS BIGINT) AS mortos
FROM {_S} WHERE data_horario IS NOT NULL GROUP BY ALL"""
ACCIDENTS_BY_WEEKDAY_PHASE_SQL = f"""
SELECT lower(trim(dia_semana)) AS dia_semana, fase_dia, count(*) AS acidentes FROM {_S} GROUP BY ALL"""
ACCIDENT_TYPE_COUNTS_SQL = f"""
SELECT lower(trim(nfc_normalize(tipo_acidente))) AS tipo, count(*) AS acidentes, CAST(sum(mortos) AS BIGINT) AS mortos
FROM {_S} GROUP BY ALL"""
CAUSE_FATALITY_RANKING_SQL = f"""
SELECT causa_acidente, acidentes, com_mortes, parcela, CAST(rank() OVER (ORDER BY parcela DESC) AS INTEGER) AS posicao
FROM (SELECT causa_acidente, count(*) AS acidentes, count(*) FILTER (WHERE mortos > 0) AS com_mortes,
             count(*) FILTER (WHERE mortos > 0) / count(*) AS parcela FROM {_S} GROUP BY ALL) AS a"""
MONTHLY_DEATHS_BY_STATE_SQL = f"""
SELECT ano, CAST(month(data_inversa) AS INTEGER) AS mes, "UF", count(*) AS acidentes, {_DEATHS} AS mortos
FROM {_S} GROUP BY ALL"""
ROLLING_12_MONTH_DEATHS_BY_STATE_SQL = f"""
SELECT "UF", ano, mes, mortos_mes,
       CAST(sum(mortos_mes) OVER (PARTITION BY "UF" ORDER BY ano * 12 + mes - 1
                                  RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS mortos_12m
FROM (SELECT "UF", ano, CAST(month(data_inversa) AS INTEGER) AS mes, CAST(sum(mortos) AS BIGINT) AS mortos_mes
      FROM {_S} GROUP BY ALL) AS m"""
STATE_RANK_BY_DEATHS_PER_YEAR_SQL = f"""
SELECT ano, "UF", mortos, CAST(dense_rank() OVER (PARTITION BY ano ORDER BY mortos DESC) AS INTEGER) AS posicao
FROM (SELECT ano, "UF", {_DEATHS} AS mortos FROM {_S} GROUP BY ALL) AS a"""
TOP_MUNICIPALITIES_PER_STATE_SQL = f"""
SELECT "UF", posicao, municipio, acidentes FROM (
  SELECT "UF", municipio, acidentes,
         CAST(row_number() OVER (PARTITION BY "UF" ORDER BY acidentes DESC, municipio) AS INTEGER) AS posicao
  FROM (SELECT "UF", upper(trim(municipio)) AS municipio, count(*) AS acidentes FROM {_S} GROUP BY ALL) AS a) AS r
WHERE posicao <= {TOP_TOWNS}"""
WEATHER_SEVERITY_CROSSTAB_SQL = f"""
SELECT condicao_metereologica,
       count(*) FILTER (WHERE {LABEL_COLUMN} = '{FATAL}') AS fatais,
       count(*) FILTER (WHERE {LABEL_COLUMN} = '{INJURED}') AS feridas,
       count(*) FILTER (WHERE {LABEL_COLUMN} = '{NO_VICTIMS}') AS sem_vitimas,
       count(*) FILTER (WHERE {LABEL_COLUMN} NOT IN ('{FATAL}', '{INJURED}', '{NO_VICTIMS}')) AS outros
FROM {_S} GROUP BY ALL"""
YEAR_OVER_YEAR_DEATHS_BY_STATE_SQL = f"""
WITH a AS (SELECT "UF", ano, {_DEATHS} AS mortos FROM {_S} GROUP BY ALL)
SELECT a."UF", a.ano, a.mortos, p.mortos AS mortos_anterior,
       CAST((a.mortos - p.mortos) / NULLIF(p.mortos, 0) AS DOUBLE) AS variacao
FROM a LEFT JOIN a AS p ON a."UF" IS NOT DISTINCT FROM p."UF" AND p.ano = a.ano - 1"""
HIGHWAY_STATE_ROLLUP_SQL = f"""
SELECT CASE grouping(br, "UF") WHEN 0 THEN 'br_uf' WHEN 1 THEN 'br' ELSE 'total' END AS nivel,
       br, "UF", count(*) AS acidentes, {_DEATHS} AS mortos
FROM {_S} WHERE br IS NOT NULL GROUP BY ROLLUP (br, "UF")"""
VEHICLES_PER_ACCIDENT_HISTOGRAM_SQL = f"""
SELECT veiculos, acidentes, mortos, acidentes / sum(acidentes) OVER () AS parcela
FROM (SELECT veiculos, count(*) AS acidentes, {_DEATHS} AS mortos FROM {_S} GROUP BY ALL) AS a"""
