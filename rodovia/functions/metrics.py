"""Derived accident measures: fatality share and the severity rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodovia.functions.parsing import ColumnOrName, _col, decimal_number, lenient_int

# The three severity labels of the source data, most severe first.
FATAL = "Com Vitimas Fatais"
INJURED = "Com Vitimas Feridas"
NO_VICTIMS = "Sem Vitimas"
SEVERITY_LABELS = (FATAL, INJURED, NO_VICTIMS)


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double, dividing first; NULL on a zero or NULL divisor.

    The order matters for the last digit: 1 of 3 gives 33.33333333333333.
    """
    return F.try_divide(_col(part), _col(whole)) * 100


def severity(dead: ColumnOrName, light: ColumnOrName, serious: ColumnOrName) -> Column:
    """Severity label from casualty counts; the first matching rule wins.

    Any death gives ``Com Vitimas Fatais``; otherwise a positive sum of light
    and serious injuries gives ``Com Vitimas Feridas``; otherwise ``Sem
    Vitimas``. Deaths are read as lenient ints (so ``0.5`` is not a death) and
    injuries as decimal numbers. A count that cannot be read makes its test
    NULL, and the row falls through to the next rule.
    """
    return (
        F.when(lenient_int(dead) > 0, F.lit(FATAL))
        .when(decimal_number(light) + decimal_number(serious) > 0, F.lit(INJURED))
        .otherwise(F.lit(NO_VICTIMS))
    )
