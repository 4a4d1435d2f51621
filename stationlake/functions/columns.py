"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schemas import NON_NEGATIVE_MEASUREMENTS

# Leading or trailing white space of any kind, tabs included.
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_year(path: str | Column = "member_path") -> Column:
    """Year in an observation file name `...YYYYMM.csv`, NULL when not digits."""
    p = col(path)
    digits = F.substring(p, -10, 4)
    return F.when(
        p.endswith(".csv") & F.regexp_like(digits, F.lit("^[0-9]{4}$")), digits.cast("int")
    )


def file_month(path: str | Column = "member_path") -> Column:
    """Month in an observation file name `...YYYYMM.csv`, NULL when not digits."""
    p = col(path)
    digits = F.substring(p, -6, 2)
    return F.when(
        p.endswith(".csv") & F.regexp_like(digits, F.lit("^[0-9]{2}$")), digits.cast("int")
    )


def state_folder(path: str | Column = "member_path") -> Column:
    """Second '/'-separated segment of a member path, upper-cased."""
    return F.upper(F.get(F.split(col(path), "/"), 1))


def member_kind(path: str | Column = "member_path") -> Column:
    """'observations' for .csv, 'stations' for .txt, else 'other' (case-sensitive)."""
    p = col(path)
    return (
        F.when(p.endswith(".csv"), F.lit("observations"))
        .when(p.endswith(".txt"), F.lit("stations"))
        .otherwise(F.lit("other"))
    )


def record_id(name: str | Column = "station_name", date: str | Column = "date") -> Column:
    """Station-day key `NAME_yyyyMMdd`; NULL when either part is NULL."""
    return F.concat(col(name), F.lit("_"), F.date_format(col(date), "yyyyMMdd"))


def temperature_range(
    mx: str | Column = "maximum_temperature", mn: str | Column = "minimum_temperature"
) -> Column:
    """Daily temperature range; NULL when either temperature is NULL."""
    return col(mx) - col(mn)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def normalised_name(c: str | Column = "station_name") -> Column:
    """Station name for matching across sources: stripped, single-spaced, upper case."""
    return F.upper(F.regexp_replace(strip(c), r"\s+", " "))


def blank_to_null(c: str | Column) -> Column:
    """An empty or single-space field is missing."""
    v = col(c)
    return F.when((v != "") & (v != " "), v)


def passes_validation() -> Column:
    """True when no measurement is physically impossible.

    Non-temperature measurements must be NULL or >= 0; the maximum temperature
    must not be below the minimum unless either is NULL.
    """
    cond = F.coalesce(F.col("maximum_temperature") >= F.col("minimum_temperature"), F.lit(True))
    for m in NON_NEGATIVE_MEASUREMENTS:
        cond = cond & F.coalesce(F.col(m) >= 0, F.lit(True))
    return cond


def date_literal(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    An expression used inside the lambda of a higher-order function is computed
    again for every element; a lambda's own argument isn't.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_name(df: DataFrame, stem: str) -> str:
    """A name for a helper column that no column of `df` has, in any case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name
