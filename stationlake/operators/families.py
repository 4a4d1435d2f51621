"""Measurement families: the warehouse's yearly measurement tables.

Staging rows are split into seven families, each a distinct projection keyed
by `record_id` (`NAME_yyyyMMdd`) and partitioned by year. The monthly model
re-joins them, driven by the temperature family.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import date_literal, record_id, temperature_range
from stationlake.operators.joins import broadcast_if_small
from stationlake.schemas import FAMILIES, MEASUREMENTS, TEMPERATURE_RANGE, family_value_columns
from stationlake.session import written

# Staged rows of one year that are written as one file, about.
ROWS_PER_FILE = 1_000_000
# Staged rows whose measurements are joined in one task, about.
ROWS_PER_JOIN = 50_000
# Station-months with new days that are shipped to every task; each is a name and two numbers.
MAX_NEW_MONTHS = 1_000_000


def family_rows(staged: DataFrame, family: str, run_date: dt.date) -> DataFrame:
    """Distinct family rows of `staged`, stamped with `run_date`.

    Exact duplicate staging rows collapse; rows with equal keys and different
    values all stay; rows with a NULL name or date keep a NULL record_id.
    """
    # The other columns follow from these, so only these are shuffled.
    return _with_keys(staged.select("station_name", "date", *FAMILIES[family], "state").distinct(), family, run_date)


def yearly_family_rows(staged: DataFrame, family: str, run_date: dt.date) -> DataFrame:
    """`family_rows`, each year's in as few partitions as their number needs.

    One shuffle serves both for finding repeated rows and for writing a table
    partitioned by year. Rows of one station lie together, those without a name by date.
    """
    most = staged.groupBy(F.year("date").alias("year")).count().agg(F.max("count")).first()[0] or 0
    piece = F.pmod(F.xxhash64(F.coalesce("station_name", F.col("date").cast("string"))), F.lit(1 + most // ROWS_PER_FILE))
    rows = staged.select("station_name", "date", *FAMILIES[family], "state", F.year("date").alias("year"), piece.alias("piece"))
    return _with_keys(rows.repartition("year", "piece").distinct(), family, run_date)


def _with_keys(rows: DataFrame, family: str, run_date: dt.date) -> DataFrame:
    values = [F.col(c) for c in FAMILIES[family]]
    if family == "temperature":
        values.append(temperature_range().alias(TEMPERATURE_RANGE))
    return rows.select(
        record_id().alias("record_id"),
        "station_name",
        "date",
        *values,
        "state",
        date_literal(run_date).alias("load_date"),
        F.year("date").alias("year"),
    )


def all_family_rows(staged: DataFrame, run_date: dt.date) -> dict[str, DataFrame]:
    """The rows of all families, each clustered by station-day, so that joins on it need no second shuffle.

    A task that joins them holds its part of every family. So their number of parts
    follows from the rows: by compressed size alone, too many would meet in one task.
    """
    # Joins would shuffle tables of a single part once more.
    parts = max(2, 1 + staged.count() // ROWS_PER_JOIN)
    return {f: family_rows(staged.select("station_name", "date", *FAMILIES[f], "state").repartition(parts, "station_name", "date"), f, run_date) for f in FAMILIES}


def new_station_days(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staging rows whose station-day the family table `target` does not hold yet.

    Matching is on (station_name, date), the parts of record_id, with NULL
    equal to NULL, so rows with a NULL name are loaded once and not on every run.
    The days of each station and month are compared as the bits of one number, so
    that neither side's rows are shuffled to find the few new ones.
    """
    month = F.year("date") * 12 + F.month("date")
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.dayofmonth("date"), F.lit(0)))

    def months(table: DataFrame) -> DataFrame:
        return table.groupBy("station_name", month.alias("month")).agg(F.bit_or(day).alias("days"))

    def same_month(a: str, b: str) -> Column:
        return F.col(f"{a}.station_name").eqNullSafe(F.col(f"{b}.station_name")) & F.col(f"{a}.month").eqNullSafe(F.col(f"{b}.month"))

    missing = F.col("s.days").bitwiseAND(F.bitwise_not(F.coalesce("t.days", F.lit(0).cast("long"))))
    new = months(staged).alias("s").join(months(target).alias("t"), same_month("s", "t"), "left").select("s.station_name", "s.month", missing.alias("days"))
    new = broadcast_if_small(written(new.filter("days != 0"), "new-days"), MAX_NEW_MONTHS).alias("n")
    rows = staged.withColumns({"month": month, "day": day}).alias("r")
    return rows.join(new, same_month("r", "n") & (F.col("r.day").bitwiseAND(F.col("n.days")) != 0), "left_semi").select(*staged.columns)


def union_distinct(family_table: DataFrame, family: str) -> DataFrame:
    """A family's yearly tables stacked into one distinct set, load stamp dropped."""
    cols = ["record_id", "station_name", "state", "date"] + family_value_columns(family)
    return family_table.select(*cols).distinct()


def reassemble(families: dict[str, DataFrame]) -> DataFrame:
    """Re-join the seven families on the record key into one wide daily table.

    Temperature drives: its rows supply name, date and state; a key missing
    from another family gives NULLs there; a key missing from temperature is
    lost. Station name and date are joined instead of the record_id made of them:
    tables clustered by them aren't shuffled again, and rows without a name,
    which match nothing, are spread by date. No side is broadcast: each has a row
    per station-day, far more than the size of its compressed files suggests.
    """
    wide = families["temperature"].select(
        "record_id", "station_name", "date", "state",
        "maximum_temperature", "minimum_temperature", TEMPERATURE_RANGE,
    )
    for family, table in families.items():
        if family == "temperature":
            continue
        right = table.filter(F.col("record_id").isNotNull()).select(
            F.col("station_name").alias("_name"), F.col("date").alias("_date"), *FAMILIES[family]
        )
        same_day = (wide["station_name"] == right["_name"]) & (wide["date"] == right["_date"])
        wide = wide.join(right.hint("merge"), same_day, "left").drop("_name", "_date")
    return wide.select(
        "record_id", "station_name", "date", "state", *MEASUREMENTS, TEMPERATURE_RANGE
    )
