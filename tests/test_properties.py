"""Lenient conversions against plain-Python statements of their rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rodovia.functions import combine_date_time, decimal_comma_to_double, lenient_int, parse_day_first_date

DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
# Generated text mixes digits, signs, separators, spaces and letters.
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,+- eNA", max_size=14)), min_size=150, max_size=150)


def int_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?\.[0-9]*", t):
        return 0
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def comma_rule(s):
    if s is None:
        return None
    t = s.replace(",", ".").strip(" ")
    return float(t) if re.fullmatch(DECIMAL, t) else None


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_lenient_int_follows_its_rule(spark, values):
    assert _apply(spark, lenient_int, values) == [int_rule(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_decimal_comma_follows_its_rule(spark, values):
    assert _apply(spark, decimal_comma_to_double, values) == [comma_rule(v) for v in values]


def date_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%d/%m/%Y").date()
    except ValueError:
        return None


def clock_rule(d, h):
    if d is None or h is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", h):
        return None
    return dt.datetime(d.year, d.month, d.day, int(h[:2]), int(h[3:5]), int(h[6:]))


# Day, month and year numbers, in range or not, written with the usual padding.
DATES = st.lists(
    st.tuples(st.integers(0, 35), st.integers(0, 14), st.integers(0, 3000)).map(
        lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]:04d}"
    ),
    min_size=150,
    max_size=150,
)
CLOCKS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)).map(
        lambda t: f"{t[0]:02d}:{t[1]:02d}:{t[2]:02d}"
    ),
    min_size=150,
    max_size=150,
)


@settings(max_examples=4, deadline=None)
@given(DATES, CLOCKS)
def test_dates_and_times_follow_their_rules(spark, dates, clocks):
    df = spark.createDataFrame(list(zip(dates, clocks)), "d string, h string")
    parsed = df.select(parse_day_first_date("d").alias("p"), "h")
    got = [(r["p"], r["t"]) for r in parsed.select("p", combine_date_time("p", "h").alias("t")).collect()]
    want = [(date_rule(d), clock_rule(date_rule(d), h)) for d, h in zip(dates, clocks)]
    assert got == want
