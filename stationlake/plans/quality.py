"""Quality jobs: column tests and reconciliation over the models built from staging."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import families as fam
from stationlake.operators import quality
from stationlake.operators.contents import differing_keys
from stationlake.operators.monthly import monthly_average
from stationlake.plans.models import (
    FAMILY_EVAPO_TRANSPIRATION_SQL,
    FAMILY_PAN_EVAPORATION_SQL,
    FAMILY_RAIN_SQL,
    FAMILY_RELATIVE_HUMIDITY_SQL,
    FAMILY_SOLAR_RADIATION_SQL,
    FAMILY_TEMPERATURE_SQL,
    FAMILY_WIND_SPEED_SQL,
    MONTHLY_AVERAGE_SQL,
    new_warehouse,
)
from stationlake.plans.refresh import load_in_two_steps
from stationlake.schemas import FAMILIES, REPORT_STATES, family_schema
from stationlake.session import resolve_run_date, written
from stationlake.sources import tables


# What the record keys of freshly built family rows are made of; the rows are clustered by it.
KEY_PARTS = ("station_name", "date")


def _models(spark: SparkSession, folder: str, run_date: dt.date | None):
    run_date = resolve_run_date(run_date)
    staged = tables.staged(spark, folder)
    return fam.all_family_rows(staged, run_date), monthly_average(staged, run_date, REPORT_STATES)


def _summed(report: DataFrame, test: str, with_column: bool) -> DataFrame:
    keys = ["table_name", "column_name"] if with_column else ["table_name"]
    return report.filter(F.col("test") == test).groupBy(*keys).agg(F.sum("failures").cast("long").alias("failures"))


def _checks(spark: SparkSession, folder: str, run_date: dt.date | None, test: str) -> DataFrame:
    families, monthly = _models(spark, folder, run_date)
    return quality.quality_report(families, monthly, by_year=False, only={test}, key_parts=KEY_PARTS)


def check_not_null(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """NULL counts in the columns each warehouse table promises to fill."""
    return _summed(_checks(spark, folder, run_date, "not_null"), "not_null", True)


def check_unique_record_id(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Repeated record keys per family table."""
    return _summed(_checks(spark, folder, run_date, "unique"), "unique", False)


def check_non_negative(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Negative values in measurement and average columns."""
    return _summed(_checks(spark, folder, run_date, "non_negative"), "non_negative", True)


def check_state_in_set(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows whose state is not an accepted state code."""
    return _summed(_checks(spark, folder, run_date, "in_set"), "in_set", False)


def quality_report(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Every column test on every warehouse table, per year; written and returned."""
    families, monthly = _models(spark, folder, run_date)
    wh = new_warehouse(spark, "quality")
    wh.replace(quality.quality_report(families, monthly, by_year=True, key_parts=KEY_PARTS), "quality_report")
    return wh.read("quality_report")


def reconcile_row_counts(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, fail_on_mismatch: bool = False
) -> DataFrame:
    """Staging row count against each family table's distinct row count.

    With `fail_on_mismatch` the job fails if any family's count differs.
    """
    families, _ = _models(spark, folder, run_date)
    report = written(quality.reconcile_counts(tables.staged(spark, folder), families), "reconciliation")
    if fail_on_mismatch:
        quality.raise_on_mismatch(report)
    return report


def reconcile_table_contents(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1), run_date: dt.date | None = None
) -> DataFrame:
    """Station-days whose rows differ between staging and a family table that two loads have filled."""
    run_date, staged = resolve_run_date(run_date), tables.staged(spark, folder)
    wh = new_warehouse(spark, "reconcile-contents")
    found = []
    for family, measurements in FAMILIES.items():
        load_in_two_steps(wh, staged, family, cutoff, run_date)
        columns = ["station_name", "date", "state", *measurements]
        table = wh.read(family, family_schema(family))
        differing = differing_keys(staged.withColumn("year", F.year("date")), table, columns, ["station_name", "date"])
        found.append(differing.select(
            F.lit(family).alias("family"), "station_name", "date", F.col("left_rows").alias("staging_rows"),
            F.col("right_rows").alias("family_rows"), "difference",
        ))
    return written(reduce(DataFrame.unionByName, found), "differing-days")


_FAMILY_SQL = {
    "evapo_transpiration": (FAMILY_EVAPO_TRANSPIRATION_SQL, ["evapo_transpiration"]),
    "rain": (FAMILY_RAIN_SQL, ["rain"]),
    "pan_evaporation": (FAMILY_PAN_EVAPORATION_SQL, ["pan_evaporation"]),
    "temperature": (FAMILY_TEMPERATURE_SQL, ["variance_temperature"]),
    "relative_humidity": (FAMILY_RELATIVE_HUMIDITY_SQL, ["maximum_relative_humidity", "minimum_relative_humidity"]),
    "wind_speed": (FAMILY_WIND_SPEED_SQL, ["average_10m_wind_speed"]),
    "solar_radiation": (FAMILY_SOLAR_RADIATION_SQL, ["solar_radiation"]),
}
_MONTHLY_AVGS = [
    "avg_evapo_transpiration", "avg_rain_fall", "avg_pan_evaporation", "avg_var_temperature",
    "avg_max_rel_humidity", "avg_min_rel_humidity", "avg_10m_wind_speed", "avg_solar_radiation",
]


def _report_sql() -> str:
    """Per-year column tests of all tables, in plain SQL."""
    parts = []
    for family, (sql, nonneg) in _FAMILY_SQL.items():
        t = f"(SELECT * FROM ({sql}))"
        for c in ("record_id", "station_name", "date"):
            parts.append(f"SELECT '{family}' AS table_name, year, '{c}' AS column_name, 'not_null' AS test, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t} GROUP BY year")
        for c in nonneg:
            parts.append(f"SELECT '{family}', year, '{c}', 'non_negative', count(*) FILTER (WHERE {c} < 0) "
                         f"FROM {t} GROUP BY year")
        parts.append(f"SELECT '{family}', year, 'state', 'in_set', count(*) FILTER (WHERE state IS NULL OR state "
                     f"NOT IN ('NSW','NT','QLD','SA','TAS','VIC','WA')) FROM {t} GROUP BY year")
        parts.append(f"SELECT '{family}', y.year, 'record_id', 'unique', coalesce(d.n, 0) FROM "
                     f"(SELECT DISTINCT year FROM {t}) y LEFT JOIN (SELECT year, count(*) AS n FROM (SELECT year, "
                     f"record_id FROM {t} WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY year) d "
                     f"ON d.year = y.year")
    m = f"(SELECT * FROM ({MONTHLY_AVERAGE_SQL}))"
    for c in ("station_name", "state", "year", "month"):
        parts.append(f"SELECT 'monthly_average', year, '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) "
                     f"FROM {m} GROUP BY year")
    for c in _MONTHLY_AVGS:
        parts.append(f"SELECT 'monthly_average', year, '{c}', 'non_negative', count(*) FILTER (WHERE {c} < 0) "
                     f"FROM {m} GROUP BY year")
    parts.append(f"SELECT 'monthly_average', year, 'state', 'in_set', count(*) FILTER (WHERE state IS NULL OR state "
                 f"NOT IN ('NSW','NT','QLD','SA','TAS','VIC','WA')) FROM {m} GROUP BY year")
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _report_sql()
CHECK_NOT_NULL_SQL = (
    f"SELECT table_name, column_name, sum(failures)::BIGINT AS failures FROM ({QUALITY_REPORT_SQL}) "
    "WHERE test = 'not_null' GROUP BY ALL"
)
CHECK_UNIQUE_RECORD_ID_SQL = (
    f"SELECT table_name, sum(failures)::BIGINT AS failures FROM ({QUALITY_REPORT_SQL}) WHERE test = 'unique' GROUP BY ALL"
)
CHECK_NON_NEGATIVE_SQL = (
    f"SELECT table_name, column_name, sum(failures)::BIGINT AS failures FROM ({QUALITY_REPORT_SQL}) "
    "WHERE test = 'non_negative' GROUP BY ALL"
)
CHECK_STATE_IN_SET_SQL = (
    f"SELECT table_name, sum(failures)::BIGINT AS failures FROM ({QUALITY_REPORT_SQL}) WHERE test = 'in_set' GROUP BY ALL"
)
RECONCILE_ROW_COUNTS_SQL = (
    "SELECT family, staging_rows, family_rows, staging_rows = family_rows AS matches FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS family, (SELECT count(*) FROM staged_observations) AS staging_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}))) AS family_rows"
        for f, (sql, _) in _FAMILY_SQL.items()
    )
    + ")"
)
