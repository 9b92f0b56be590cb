"""Data-quality audits of delivered accident rows.

Each audit is one pass over the accident table or its bronze or silver rows,
grouped where it reports per file. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.functions import lenient_int, parse_day_first_date
from rodovia.operators.cleaning import all_present, drop_incomplete, null_columns, qcol
from rodovia.operators.quality import content_hash, null_counts, null_counts_by
from rodovia.plans import sqltext as sq
from rodovia.plans.accidents import (
    BRONZE_SCHEMA,
    BRONZE_SQL,
    FILE_COLUMN,
    LABEL_COLUMN,
    NA,
    RAW_COLUMNS,
    SILVER_SQL,
    TABLE,
    accidents_bronze,
    accidents_silver,
    severity_rule,
)
from rodovia.sources.lake import layer_path, read_layer, shared_folder, write_partitioned
from rodovia.sources.tables import ACCIDENTS, load_table

# Columns that silver converts from text; a NULL in silver is a failed conversion.
CONVERTED_COLUMNS = (
    "id", "br", "km", "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos", "latitude", "longitude", "data_horario",
)
# Weekday names as the source writes them, Sunday first (Spark's dayofweek order).
WEEKDAYS = (
    "domingo", "segunda-feira", "terça-feira", "quarta-feira",
    "quinta-feira", "sexta-feira", "sábado",
)
# Bounding box of the country, in degrees.
LATITUDE_RANGE = (-34.0, 6.0)
LONGITUDE_RANGE = (-74.0, -28.0)


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ACCIDENTS)


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column, the silver rows whose present text did not convert."""
    counts = null_counts(accidents_silver(spark, data_dir), CONVERTED_COLUMNS)
    return counts.select("coluna", F.col("nulos").alias("falhas"))


def label_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and filled label, how many ``NA`` labels the rule replaced."""
    complete = drop_incomplete(accidents_bronze(spark, data_dir))
    return (
        complete.where(F.col(LABEL_COLUMN) == F.lit(NA))
        .groupBy("ano", severity_rule().alias(LABEL_COLUMN))
        .agg(F.count(F.lit(1)).alias("preenchidos"))
    )


def label_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows whose supplied label differs from the rule's label for their counts."""
    complete = drop_incomplete(accidents_bronze(spark, data_dir))
    rule = severity_rule()
    return complete.where((F.col(LABEL_COLUMN) != F.lit(NA)) & (F.col(LABEL_COLUMN) != rule)).select(
        "id", FILE_COLUMN, LABEL_COLUMN, rule.alias("gravidade")
    )


def duplicate_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once, identical in every column (NULL equals NULL).

    Rows are grouped by number, file and a 128-bit hash of all columns, so the
    texts are not shuffled. Copies are combined inside each task first, so even a
    very large group of copies costs one row per task.
    """
    acc = _accidents(spark, data_dir)
    return (
        acc.groupBy("id", FILE_COLUMN, content_hash(acc.columns).alias("_content"))
        .agg(F.count(F.lit(1)).alias("copias"))
        .where(F.col("copias") > 1)
        .select("id", FILE_COLUMN, "copias")
    )


def conflicting_accident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident numbers reported with different contents, with the files involved.

    Versions are the distinct rows of a number, ignoring the file name, told apart
    by a 128-bit hash. One aggregate over one scan counts them and gathers the file
    names; a file list holds at most one entry per delivered file.
    """
    acc = _accidents(spark, data_dir)
    keyed = acc.withColumn("_id", lenient_int("id")).where(F.col("_id").isNotNull())
    content = content_hash(c for c in acc.columns if c != FILE_COLUMN)
    per_id = keyed.groupBy("_id").agg(
        F.count_distinct(content).alias("versoes"),
        F.sort_array(F.collect_set(FILE_COLUMN)).alias("arquivos"),
    )
    return per_id.where(F.col("versoes") >= 2).select(F.col("_id").alias("id"), "versoes", "arquivos")


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows in, rows reaching silver, and their share.

    A row reaches silver exactly when its bronze row has no NULL, so both
    counts come from one aggregate over one scan.
    """
    bronze = accidents_bronze(spark, data_dir)
    return (
        bronze.groupBy(FILE_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(all_present(bronze.columns)).alias("em_silver"),
        )
        .withColumn("parcela", F.col("em_silver") / F.col("linhas"))
    )


def unparseable_dates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, missing accident dates and date texts that do not parse."""
    acc = _accidents(spark, data_dir)
    text = F.col("data_inversa")
    return acc.groupBy(FILE_COLUMN).agg(
        F.count_if(text.isNull()).alias("data_nula"),
        F.count_if(text.isNotNull() & parse_day_first_date(text).isNull()).alias("data_invalida"),
    )


def weekday_name(date_col) -> F.Column:
    """Portuguese weekday name of a date, as the source writes it in lower case."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(date_col))


def weekday_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stated weekday (trimmed, any case) is not the weekday of their date."""
    acc = _accidents(spark, data_dir).withColumn("data", parse_day_first_date("data_inversa"))
    stated = F.lower(F.trim(F.col("dia_semana")))
    return acc.where(
        F.col("data").isNotNull() & F.col("dia_semana").isNotNull() & (stated != weekday_name(F.col("data")))
    ).select("id", FILE_COLUMN, "data", "dia_semana")


def _sum_int(*cols: str) -> F.Column:
    out = F.col(cols[0])
    for c in cols[1:]:
        out = F.try_add(out, F.col(c))
    return out


def people_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose casualty counts do not add up to the stated totals."""
    s = accidents_silver(spark, data_dir).select(
        "id",
        FILE_COLUMN,
        "pessoas",
        _sum_int("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados").alias("soma_pessoas"),
        "feridos",
        _sum_int("feridos_leves", "feridos_graves").alias("soma_feridos"),
    )
    return s.where(
        (F.col("pessoas") != F.col("soma_pessoas")) | (F.col("feridos") != F.col("soma_feridos"))
    )


def coordinates_outside_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose coordinates fall outside the country's bounding box."""
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = ~lat.between(*LATITUDE_RANGE) | ~lon.between(*LONGITUDE_RANGE)
    return (
        accidents_silver(spark, data_dir)
        .where(lat.isNotNull() & lon.isNotNull() & outside)
        .select("id", FILE_COLUMN, "UF", "latitude", "longitude")
    )


def null_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every accident column within each delivered file, zeros kept."""
    return null_counts_by(_accidents(spark, data_dir), FILE_COLUMN)


def rejects_with_reasons(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, with the sorted names of their NULL columns."""
    return bronze.where(~all_present(bronze.columns)).select(
        qcol("id").alias("id"),
        qcol(FILE_COLUMN).alias(FILE_COLUMN),
        F.array_sort(null_columns(bronze.columns)).alias("motivos"),
    )


def silver_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of rejected rows next to silver and return it."""
    path = layer_path(shared_folder(spark, "lake"), "quarantine", TABLE)
    write_partitioned(rejects_with_reasons(accidents_bronze(spark, data_dir)), path, ())
    schema = rejects_with_reasons(spark.createDataFrame([], BRONZE_SCHEMA)).schema
    return read_layer(spark, path, schema, require_complete=True)


def late_reported_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated before the month their file covers, with the delay in months.

    A file's month is the ``yyyyMM`` after the first ``_`` of its name.
    """
    acc = _accidents(spark, data_dir).withColumn("data", parse_day_first_date("data_inversa"))
    ym = F.regexp_extract(F.col(FILE_COLUMN), r"^[^_]*_([0-9]{6})", 1)
    file_month = F.when(ym != "", ym.substr(1, 4).cast("int") * 12 + ym.substr(5, 2).cast("int") - 1)
    date_month = F.year("data") * 12 + F.month("data") - 1
    late = acc.withColumn("meses_atraso", file_month - date_month)
    return late.where(F.col("data").isNotNull() & (F.col("meses_atraso") >= 1)).select(
        "id", FILE_COLUMN, "data", "meses_atraso"
    )


def _sum_sql(*cols: str) -> str:
    return " + ".join(cols)


_DATE = sq.day_first_date("data_inversa")
_RULE = sq.severity("mortos", "feridos_leves", "feridos_graves")
_BRONZE_COLUMNS = [c for c in RAW_COLUMNS if c != "uf"] + ["ano", "UF"]
_COMPLETE = " AND ".join(f"{sq.quoted(c)} IS NOT NULL" for c in _BRONZE_COLUMNS)

# Equivalent SQL (DuckDB, over views named acidentes).
CAST_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS falhas FROM ({SILVER_SQL}) AS s"
    for c in CONVERTED_COLUMNS
)
LABEL_FILL_SUMMARY_SQL = (
    f"SELECT ano, {_RULE} AS {LABEL_COLUMN}, count(*) AS preenchidos FROM ({BRONZE_SQL}) AS b "
    f"WHERE {_COMPLETE} AND {LABEL_COLUMN} = 'NA' GROUP BY ALL"
)
LABEL_RULE_DISAGREEMENT_SQL = (
    f"SELECT id, arquivo, {LABEL_COLUMN}, {_RULE} AS gravidade FROM ({BRONZE_SQL}) AS b "
    f"WHERE {_COMPLETE} AND {LABEL_COLUMN} <> 'NA' AND {LABEL_COLUMN} <> {_RULE}"
)
DUPLICATE_ACCIDENT_ROWS_SQL = (
    "SELECT id, arquivo, count(*) AS copias FROM acidentes GROUP BY ALL HAVING count(*) > 1"
).replace("GROUP BY ALL", "GROUP BY " + ", ".join(sq.quoted(c) for c in RAW_COLUMNS))
CONFLICTING_ACCIDENT_REPORTS_SQL = f"""
WITH k AS (SELECT {sq.lenient_int('id')} AS _id, * FROM acidentes),
v AS (SELECT _id, count(*) AS versoes FROM (SELECT DISTINCT _id, {', '.join(sq.quoted(c) for c in RAW_COLUMNS if c != FILE_COLUMN)} FROM k WHERE _id IS NOT NULL) GROUP BY _id),
f AS (SELECT _id, list_sort(list(DISTINCT arquivo)) AS arquivos FROM k WHERE _id IS NOT NULL GROUP BY _id)
SELECT v._id AS id, versoes, arquivos FROM v JOIN f USING (_id) WHERE versoes >= 2"""
FILE_ROW_COUNTS_SQL = f"""
SELECT arquivo, count(*) AS linhas, count(*) FILTER (WHERE {_COMPLETE}) AS em_silver,
       count(*) FILTER (WHERE {_COMPLETE}) / count(*) AS parcela
FROM ({BRONZE_SQL}) AS b GROUP BY arquivo"""
UNPARSEABLE_DATES_BY_FILE_SQL = f"""
SELECT arquivo, count(*) FILTER (WHERE data_inversa IS NULL) AS data_nula,
       count(*) FILTER (WHERE data_inversa IS NOT NULL AND {_DATE} IS NULL) AS data_invalida
FROM acidentes GROUP BY arquivo"""
WEEKDAY_MISMATCH_SQL = f"""
SELECT id, arquivo, data, dia_semana FROM (SELECT *, {_DATE} AS data FROM acidentes) AS a
WHERE data IS NOT NULL AND dia_semana IS NOT NULL
  AND lower(trim(dia_semana)) <> ({list(WEEKDAYS)})[dayofweek(data) + 1]"""
PEOPLE_TOTAL_MISMATCH_SQL = f"""
SELECT id, arquivo, pessoas, soma_pessoas, feridos, soma_feridos FROM (
  SELECT id, arquivo, pessoas, {_sum_sql('mortos', 'feridos_leves', 'feridos_graves', 'ilesos', 'ignorados')} AS soma_pessoas,
         feridos, {_sum_sql('feridos_leves', 'feridos_graves')} AS soma_feridos
  FROM ({SILVER_SQL}) AS s) AS t
WHERE pessoas <> soma_pessoas OR feridos <> soma_feridos"""
COORDINATES_OUTSIDE_COUNTRY_SQL = f"""
SELECT id, arquivo, "UF", latitude, longitude FROM ({SILVER_SQL}) AS s
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]}
       OR longitude NOT BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]})"""
NULL_COUNTS_BY_FILE_SQL = " UNION ALL ".join(
    f"SELECT arquivo, '{c}' AS coluna, CAST(count(*) FILTER (WHERE {sq.quoted(c)} IS NULL) AS BIGINT) AS nulos "
    "FROM acidentes GROUP BY arquivo"
    for c in RAW_COLUMNS
    if c != FILE_COLUMN
)
SILVER_REJECTS_BY_REASON_SQL = f"""
SELECT id, arquivo, list_sort(list_filter([{', '.join(f"CASE WHEN {sq.quoted(c)} IS NULL THEN '{c}' END" for c in _BRONZE_COLUMNS)}], lambda x: x IS NOT NULL)) AS motivos
FROM ({BRONZE_SQL}) AS b WHERE NOT ({_COMPLETE})"""
LATE_REPORTED_ACCIDENTS_SQL = f"""
SELECT id, arquivo, data, meses_atraso FROM (
  SELECT id, arquivo, {_DATE} AS data,
         CAST(substr(regexp_extract(arquivo, '^[^_]*_([0-9]{{6}})', 1), 1, 4) AS INTEGER) * 12
         + CAST(substr(regexp_extract(arquivo, '^[^_]*_([0-9]{{6}})', 1), 5, 2) AS INTEGER) - 1
         - (CAST(year({_DATE}) AS INTEGER) * 12 + CAST(month({_DATE}) AS INTEGER) - 1) AS meses_atraso
  FROM acidentes WHERE regexp_extract(arquivo, '^[^_]*_([0-9]{{6}})', 1) <> '') AS t
WHERE data IS NOT NULL AND meses_atraso >= 1"""
