"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

ACCIDENTS = "acidentes"
FILE_LINES = "linhas_csv"
DELIVERIES = "entregas"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))
