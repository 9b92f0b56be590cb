"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENTS = "documents"
PAGES = "pages"


def replace_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """``df`` with the ``new`` columns last; a column of ``df`` with such a name (in any case) goes."""
    taken = {name.lower() for name in new}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in new.items()])


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def identity(*columns: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes, together 128 bits: rows agree in both only if they agree in ``columns``."""
    return F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)
