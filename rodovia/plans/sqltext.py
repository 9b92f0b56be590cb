"""DuckDB expressions that state the lenient conversions in SQL.

The equivalent SQL of each query is built from these templates, so that tests
can run it in DuckDB over the same tables and compare with the Spark result.
DuckDB's own casts are more lenient than Spark's (``'12.7'`` casts to 13,
``'1e+05'`` to 100000, ``5/1/2019`` parses), so every conversion is guarded by
the same patterns that the Spark functions use.
"""

from __future__ import annotations

FATAL, INJURED, NO_VICTIMS = "Com Vitimas Fatais", "Com Vitimas Feridas", "Sem Vitimas"


def day_first_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr({x}, 7, 4) <> '0000' "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"
    )


def lenient_int(x: str) -> str:
    t = f"trim(CAST({x} AS VARCHAR))"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[.][0-9]*') THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END"
    )


_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def decimal_number(x: str) -> str:
    t = f"trim(CAST({x} AS VARCHAR))"
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


def lenient_float(x: str) -> str:
    t = f"trim({x})"
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS FLOAT) END"


def decimal_comma(x: str) -> str:
    t = f"trim(replace({x}, ',', '.'))"
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


def date_time(d: str, h: str) -> str:
    return (
        f"CASE WHEN {d} IS NOT NULL AND regexp_full_match({h}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN {d} + CAST({h} AS TIME) END"
    )


def percent(part: str, whole: str) -> str:
    return f"({part} / NULLIF({whole}, 0) * 100)"


def severity(dead: str, light: str, serious: str) -> str:
    return (
        f"CASE WHEN {lenient_int(dead)} > 0 THEN '{FATAL}' "
        f"WHEN {decimal_number(light)} + {decimal_number(serious)} > 0 THEN '{INJURED}' "
        f"ELSE '{NO_VICTIMS}' END"
    )


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
