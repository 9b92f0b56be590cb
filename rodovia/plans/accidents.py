"""The road-accident pipeline: delivered files to a bronze and a silver layer.

Bronze keeps every delivered row as text, with the accident date parsed and
its year added; it is partitioned by year and state. Silver keeps the complete
rows, fills the ``NA`` severity label from the casualty counts, applies the
type map and adds the share of people involved who died; it is partitioned by
year.

Each stage is a ``DataFrame -> DataFrame`` function with no I/O, so batch
jobs, streams and reports share them, and Catalyst fuses them into one
projection over the scan. The stages are schema-agnostic: columns they do
not name pass through as text.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rodovia.functions import (
    combine_date_time,
    decimal_comma_to_double,
    lenient_float,
    lenient_int,
    parse_day_first_date,
    percent_of,
    severity,
)
from rodovia.operators.cleaning import all_present, cast_columns, drop_incomplete, impute_sentinel, null_columns, qcol
from rodovia.plans import sqltext as sq
from rodovia.sources.delimited import delivered_lines, rows_by_header
from rodovia.sources.lake import (
    check_not_inside,
    layer_path,
    read_layer,
    shared_folder,
    write_partitioned,
)
from rodovia.sources.tables import ACCIDENTS, load_table

log = logging.getLogger(__name__)

# Header fields of a delivered accident file, in file order.
SOURCE_FIELDS = (
    "id", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia",
    "condicao_metereologica", "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos", "latitude", "longitude",
)
# Column holding the name of the delivered file a row came from.
FILE_COLUMN = "arquivo"
RAW_COLUMNS = SOURCE_FIELDS + (FILE_COLUMN,)

DATE_COLUMN = "data_inversa"
TIME_COLUMN = "horario"
LABEL_COLUMN = "classificacao_acidente"
YEAR, STATE = "ano", "UF"
BRONZE_KEYS = (YEAR, STATE)
SILVER_KEYS = (YEAR,)
COUNT_COLUMNS = (
    "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos",
)
INT_COLUMNS = ("id", "br") + COUNT_COLUMNS + (YEAR,)
NA = "NA"
TABLE = "car_accidents"

# The type map of the silver layer; every other column stays text. The year is
# already an int, made so by the bronze step.
TYPE_MAP: dict[str, Callable[[Column], Column]] = {
    **{c: lenient_int for c in INT_COLUMNS if c != YEAR},
    "km": lenient_float,
    "latitude": decimal_comma_to_double,
    "longitude": decimal_comma_to_double,
}
_TYPES = {
    **{c: IntegerType() for c in INT_COLUMNS},
    "km": FloatType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    DATE_COLUMN: DateType(),
}


def _state_column(columns: Sequence[str]) -> str:
    for c in columns:
        if c.lower() == STATE.lower():
            return c
    raise ValueError(f"no state column among {list(columns)}")


def bronze_schema(raw_columns: Sequence[str] = RAW_COLUMNS) -> StructType:
    """Schema of a bronze layer for the given raw columns: text, the parsed date, then ano and UF."""
    state = _state_column(raw_columns)
    fields = [
        StructField(c, DateType() if c == DATE_COLUMN else StringType(), True)
        for c in raw_columns
        if c != state
    ]
    return StructType(fields + [StructField(YEAR, IntegerType(), True), StructField(STATE, StringType(), True)])


def silver_schema(raw_columns: Sequence[str] = RAW_COLUMNS, enriched: bool = True) -> StructType:
    """Schema of the silver (or, unenriched, the typed) rows for the given raw columns."""
    state = _state_column(raw_columns)
    fields = [StructField(c, _TYPES.get(c, StringType()), True) for c in raw_columns if c != state]
    tail = [StructField(STATE, StringType(), True), StructField("data_horario", TimestampType(), True)]
    if enriched:
        tail.append(StructField("percentual_fatalidades", DoubleType(), True))
    return StructType(fields + tail + [StructField(YEAR, IntegerType(), True)])


BRONZE_SCHEMA = bronze_schema()
SILVER_SCHEMA = silver_schema()


def to_bronze(raw: DataFrame) -> DataFrame:
    """Raw text rows to bronze: parse the date in place, add its year, keep every row.

    The state column (``uf`` in any case) moves to the end as ``UF`` after
    ``ano``, the order in which both come back from the partitioned layer. A
    date column that is already a date is kept as it is.
    """
    state = _state_column(raw.columns)
    date = qcol(DATE_COLUMN)
    if not isinstance(raw.schema[DATE_COLUMN].dataType, DateType):
        date = parse_day_first_date(date)
    body = [date.alias(c) if c == DATE_COLUMN else qcol(c) for c in raw.columns if c != state]
    return raw.select(*body, F.year(date).alias(YEAR), qcol(state).alias(STATE))


def severity_rule() -> Column:
    """The severity label the counts of a row call for, from its text counts."""
    return severity("mortos", "feridos_leves", "feridos_graves")


def clean(bronze: DataFrame) -> DataFrame:
    """Drop every row holding a NULL, then fill the ``NA`` label from the counts.

    Only the exact text ``NA`` is replaced; ``na``, accented labels and labels
    that contradict the counts stay. Counts remain text. Applying it again
    changes nothing.
    """
    return impute_sentinel(drop_incomplete(bronze), LABEL_COLUMN, severity_rule(), NA)


def apply_types(cleaned: DataFrame) -> DataFrame:
    """Apply the type map and add ``data_horario``; no row is dropped.

    A failed conversion gives NULL and keeps the row. ``UF``,
    ``data_horario`` and ``ano`` end the row.
    """
    typed = cast_columns(cleaned, TYPE_MAP).withColumn(
        "data_horario", combine_date_time(DATE_COLUMN, TIME_COLUMN)
    )
    body = [qcol(c) for c in cleaned.columns if c not in (STATE, YEAR)]
    return typed.select(*body, STATE, "data_horario", YEAR)


def enrich(typed: DataFrame) -> DataFrame:
    """Add ``percentual_fatalidades``: deaths as a percentage of people involved."""
    body = [qcol(c) for c in typed.columns if c != YEAR]
    return typed.select(
        *body, percent_of("mortos", "pessoas").alias("percentual_fatalidades"), YEAR
    )


def silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows to silver rows: clean, type and enrich in one fused projection."""
    return enrich(apply_types(clean(bronze)))


def rejected(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bronze rows that silver leaves out, whole, with the names of their NULL columns in ``motivos``.

    Columns in ``extra`` are kept, but may be NULL.
    """
    needed = [c for c in bronze.columns if c not in extra]
    return bronze.where(~all_present(needed)).withColumn("motivos", F.array_sort(null_columns(needed)))


def accidents_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of the accident table of ``data_dir``, computed lazily."""
    return to_bronze(load_table(spark, data_dir, ACCIDENTS))


def accidents_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the accident table of ``data_dir``, computed lazily."""
    return silver(accidents_bronze(spark, data_dir))


def read_published_silver(spark: SparkSession, lake_root: str, table: str = TABLE) -> DataFrame:
    """The silver table a pipeline run published under ``lake_root``, for reports.

    Reports read this instead of recomputing silver from raw rows; a filter
    on ``ano`` prunes whole year folders.
    """
    return read_layer(spark, layer_path(lake_root, "silver", table), SILVER_SCHEMA, require_complete=True)


@dataclass
class PipelineRun:
    """Where a pipeline run wrote its tables, the published silver and its counts."""

    bronze_path: str
    silver_path: str
    quarantine_path: str
    silver: DataFrame
    metrics: dict


def write_silver_layer(
    bronze: DataFrame, silver_path: str, raw_columns: Sequence[str] = RAW_COLUMNS
) -> tuple[DataFrame, dict]:
    """Write the silver layer of stored bronze rows; returns it as stored, with its counts.

    Silver is Snappy Parquet partitioned by year and replaces the whole
    table. The count of ``NA`` labels left after the fill must be 0; it is
    read back from the written table, where the label filter is pushed into
    the Parquet scan and only that one column is read.
    """
    spark = bronze.sparkSession
    write_partitioned(silver(bronze), silver_path, SILVER_KEYS, compression="snappy", rebalance=False)
    published = read_layer(spark, silver_path, silver_schema(raw_columns), require_complete=True)
    na_left = published.where(qcol(LABEL_COLUMN) == F.lit(NA)).count()
    metrics = {"na_restantes": na_left}
    if na_left:
        raise RuntimeError(f"{na_left} 'NA' labels left in silver")
    log.info("silver written to %s: %s", silver_path, metrics)
    return published, metrics


def bronze_to_silver_layer(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    raw_columns: Sequence[str] = RAW_COLUMNS,
) -> tuple[DataFrame, dict]:
    """Read a bronze layer with its known schema and write the silver layer."""
    check_not_inside(silver_path, [bronze_path])
    bronze = read_layer(spark, bronze_path, bronze_schema(raw_columns), require_complete=True)
    return write_silver_layer(bronze, silver_path, raw_columns)


def run_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    lake_root: str,
    table: str = TABLE,
    sources: Sequence[str] = (),
) -> PipelineRun:
    """Raw rows to a bronze and a silver layer and a quarantine under ``lake_root``.

    Bronze goes to ``<root>/bronze/<table>`` partitioned by year then state,
    silver to ``<root>/silver/<table>`` partitioned by year, and the bronze rows
    that silver leaves out, with their reasons, to ``<root>/quarantine/<table>``.
    All replace the previous table whole, so a repeated run gives the same tables. Rows
    with a NULL year or state go to the null partitions of bronze.
    ``sources`` lists paths the raw rows are read from, which the job refuses
    to overwrite.
    """
    bronze_path = layer_path(lake_root, "bronze", table)
    silver_path = layer_path(lake_root, "silver", table)
    quarantine_path = layer_path(lake_root, "quarantine", table)
    check_not_inside(bronze_path, sources)
    write_partitioned(to_bronze(raw), bronze_path, BRONZE_KEYS)
    # Read once for both tables: listing the many partition folders takes as long as a small load.
    bronze = read_layer(spark, bronze_path, bronze_schema(raw.columns), require_complete=True)
    published, metrics = write_silver_layer(bronze, silver_path, raw.columns)
    write_partitioned(rejected(bronze), quarantine_path, ())
    return PipelineRun(bronze_path, silver_path, quarantine_path, published, metrics)


def run_file_pipeline(
    spark: SparkSession, landing: str, lake_root: str, table: str = TABLE
) -> PipelineRun:
    """Delivered ``;``-separated files under ``landing`` to bronze, silver and quarantine.

    Every file in the folder is read, every field as text and found by its name
    in the file's own header; each delivered file keeps the name it was delivered
    under, which becomes ``arquivo``. Files that lack a field are not loaded:
    ``<root>/incomplete/<table>`` lists them with the missing names.
    """
    raw, incomplete = rows_by_header(delivered_lines(spark.read.text(landing)), SOURCE_FIELDS)
    check_not_inside(layer_path(lake_root, "incomplete", table), [landing])
    write_partitioned(incomplete, layer_path(lake_root, "incomplete", table), ())
    return run_pipeline(spark, raw, lake_root, table, sources=[landing])


# ---------------------------------------------------------------- jobs


def accidents_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze layer of the accident table and return it as stored."""
    path = layer_path(shared_folder(spark, "lake"), "bronze", TABLE)
    write_partitioned(accidents_bronze(spark, data_dir), path, BRONZE_KEYS)
    return read_layer(spark, path, BRONZE_SCHEMA, require_complete=True)


def bronze_layer_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a written bronze layer back with its known schema, partitions restored."""
    path = layer_path(shared_folder(spark, "lake"), "bronze", TABLE)
    write_partitioned(accidents_bronze(spark, data_dir), path, BRONZE_KEYS)
    return read_layer(spark, path, BRONZE_SCHEMA)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, read it back, and write and return the silver layer."""
    root = shared_folder(spark, "lake")
    bronze_path = layer_path(root, "bronze", TABLE)
    write_partitioned(accidents_bronze(spark, data_dir), bronze_path, BRONZE_KEYS)
    published, _ = bronze_to_silver_layer(spark, bronze_path, layer_path(root, "silver", TABLE))
    return published


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bronze partition (year, state), NULL partitions included."""
    return accidents_bronze(spark, data_dir).groupBy(YEAR, STATE).agg(F.count(F.lit(1)).alias("linhas"))


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete bronze rows of the accident table, with the ``NA`` label filled."""
    return clean(accidents_bronze(spark, data_dir))


def typed_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accident rows with the type map applied and ``data_horario`` added."""
    return apply_types(clean(accidents_bronze(spark, data_dir)))


def enriched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accident rows with the fatality percentage: the silver rows."""
    return accidents_silver(spark, data_dir)


def publish_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze and silver to ``<root>/<layer>/car_accidents``; return silver."""
    from rodovia.sources.lake import publish_layer as publish

    root = shared_folder(spark, "lake")
    publish(accidents_bronze(spark, data_dir), root, "bronze", TABLE, BRONZE_KEYS, BRONZE_SCHEMA)
    return publish(accidents_silver(spark, data_dir), root, "silver", TABLE, SILVER_KEYS, SILVER_SCHEMA)


# ---------------------------------------------------------------- equivalent SQL


def bronze_sql(source: str, columns: Sequence[str]) -> str:
    """DuckDB text of :func:`to_bronze` over the rows of ``source``."""
    state = _state_column(columns)
    date = sq.day_first_date(sq.quoted(DATE_COLUMN))
    body = [f"{date} AS {DATE_COLUMN}" if c == DATE_COLUMN else sq.quoted(c) for c in columns if c != state]
    return (
        f"SELECT {', '.join(body)}, CAST(year({date}) AS INTEGER) AS {YEAR}, "
        f"{sq.quoted(state)} AS \"{STATE}\" FROM ({source}) AS raw"
    )


def _bronze_columns(columns: Sequence[str]) -> list[str]:
    state = _state_column(columns)
    return [c for c in columns if c != state] + [YEAR, STATE]


def clean_sql(source: str, columns: Sequence[str]) -> str:
    """DuckDB text of :func:`clean` over raw rows."""
    cols = _bronze_columns(columns)
    rule = sq.severity("mortos", "feridos_leves", "feridos_graves")
    body = [
        f"CASE WHEN {LABEL_COLUMN} = '{NA}' THEN {rule} ELSE {LABEL_COLUMN} END AS {LABEL_COLUMN}"
        if c == LABEL_COLUMN
        else sq.quoted(c)
        for c in cols
    ]
    where = " AND ".join(f"{sq.quoted(c)} IS NOT NULL" for c in cols)
    return f"SELECT {', '.join(body)} FROM ({bronze_sql(source, columns)}) AS b WHERE {where}"


def _typed_select(c: str) -> str:
    q = sq.quoted(c)
    if c in INT_COLUMNS:
        return f"{sq.lenient_int(q)} AS {q}"
    if c == "km":
        return f"{sq.lenient_float(q)} AS {q}"
    if c in ("latitude", "longitude"):
        return f"{sq.decimal_comma(q)} AS {q}"
    return q


def silver_sql(source: str, columns: Sequence[str], enriched: bool = True) -> str:
    """DuckDB text of the silver rows (or the typed rows) of raw rows."""
    body = [_typed_select(c) for c in _bronze_columns(columns) if c not in (STATE, YEAR)]
    tail = [f'"{STATE}"', f"{sq.date_time(DATE_COLUMN, TIME_COLUMN)} AS data_horario"]
    if enriched:
        tail.append(
            f"{sq.percent(sq.lenient_int('mortos'), sq.lenient_int('pessoas'))} AS percentual_fatalidades"
        )
    tail.append(f"CAST({YEAR} AS INTEGER) AS {YEAR}")
    return f"SELECT {', '.join(body + tail)} FROM ({clean_sql(source, columns)}) AS c"


ACCIDENTS_SOURCE_SQL = "SELECT * FROM acidentes"
# Equivalent SQL (DuckDB, over a view named acidentes) of each pipeline stage.
BRONZE_SQL = bronze_sql(ACCIDENTS_SOURCE_SQL, RAW_COLUMNS)
CLEAN_SQL = clean_sql(ACCIDENTS_SOURCE_SQL, RAW_COLUMNS)
TYPED_SQL = silver_sql(ACCIDENTS_SOURCE_SQL, RAW_COLUMNS, enriched=False)
SILVER_SQL = silver_sql(ACCIDENTS_SOURCE_SQL, RAW_COLUMNS)
BRONZE_PARTITION_COUNTS_SQL = (
    f"SELECT {YEAR}, \"{STATE}\", count(*) AS linhas FROM ({BRONZE_SQL}) AS b GROUP BY ALL"
)
