"""Lenient conversions of delivered text fields into typed values.

Every function returns a ``Column`` made only of Spark's built-in expressions,
so it stays inside whole-stage code generation. Each one guards its input with
a pattern before converting, which makes the result the same whether or not
the session runs in ANSI mode: text that cannot be converted becomes NULL
instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Exactly two digits of day, two of month and four of year.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# A wall-clock time HH:mm:ss with hour 00-23 and minute and second 00-59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Optional sign, digits, then an optional fraction; group 1 is the integer part.
INTEGER_PART = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Optional sign and a fraction with no integer part, such as ".5".
FRACTION_ONLY = r"^[+-]?[.][0-9]*\z"
# A plain decimal number: optional sign, digits and fraction, no exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy`` text into a date.

    Only two-digit days and months and four-digit years that name a real
    calendar day give a date; ISO dates, unpadded or two-digit parts,
    impossible days, the year 0000 and surrounding spaces give NULL.
    """
    c = _col(c)
    shaped = c.rlike(DAY_FIRST_DATE) & (F.substring(c, 7, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(c, "dd/MM/yyyy"))


def lenient_int(c: ColumnOrName) -> Column:
    """Cast text to a 32-bit int the way a non-ANSI cast does.

    Surrounding spaces are trimmed and a fraction is truncated (``12.7`` is 12,
    ``-3.9`` is -3, ``.5`` is 0). Exponents, other junk and values that do not
    fit in 32 bits give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    # Plain integers, by far the most common text, take the first branch and
    # one pattern match; coalesce evaluates the second only when needed.
    return F.coalesce(
        F.regexp_extract(t, INTEGER_PART, 1).try_cast("int"),
        F.when(t.rlike(FRACTION_ONLY), F.lit(0)),
    )


def decimal_number(c: ColumnOrName) -> Column:
    """Read trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def lenient_float(c: ColumnOrName) -> Column:
    """Cast trimmed text to the nearest 32-bit float; NULL unless a plain decimal.

    A decimal comma is deliberately not repaired, so ``123,4`` gives NULL.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("float"))


def decimal_comma_to_double(c: ColumnOrName) -> Column:
    """Replace every comma by a point, then read the trimmed text as a double.

    ``-23,5505`` and ``-19.5`` both parse; ``1.234,5`` has two points after the
    replacement and gives NULL. No range check is made.
    """
    t = F.trim(F.replace(_col(c).cast("string"), F.lit(","), F.lit(".")))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def combine_date_time(date: ColumnOrName, clock: ColumnOrName) -> Column:
    """Timestamp of a date at the wall-clock time given as ``HH:mm:ss`` text.

    The wall-clock time is read in UTC, independent of the session time zone.
    NULL when the date is NULL or the text is not exactly a valid time
    (``07:30``, ``24:00:00`` and ``7:30:00`` all give NULL).
    """
    d, t = _col(date), _col(clock)
    seconds = (
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int")
    )
    return F.when(
        d.isNotNull() & t.rlike(CLOCK_TIME),
        F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400 + seconds),
    )
