"""DataFrame operators: cleaning, quality counts and distributed ranking."""

from rodovia.operators.cleaning import (
    all_present,
    cast_columns,
    drop_incomplete,
    impute_sentinel,
    null_columns,
    qcol,
)

__all__ = [
    "all_present",
    "cast_columns",
    "drop_incomplete",
    "impute_sentinel",
    "null_columns",
    "qcol",
]
