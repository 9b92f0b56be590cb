"""Column functions: lenient parsing of text fields and derived measures."""

from rodovia.functions.metrics import (
    FATAL,
    INJURED,
    NO_VICTIMS,
    SEVERITY_LABELS,
    percent_of,
    severity,
)
from rodovia.functions.parsing import (
    combine_date_time,
    decimal_comma_to_double,
    decimal_number,
    lenient_float,
    lenient_int,
    parse_day_first_date,
)

__all__ = [
    "FATAL",
    "INJURED",
    "NO_VICTIMS",
    "SEVERITY_LABELS",
    "decimal_number",
    "lenient_float",
    "lenient_int",
    "percent_of",
    "severity",
]
