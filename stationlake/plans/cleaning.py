"""Cleaning jobs over the raw feed table, each `(spark, folder) -> DataFrame`.

`folder` holds the feed's Parquet tables. The SQL constants state the same
results in plain SQL over those tables; the test suite checks the jobs
against them. `$run_date` in them stands for the run date literal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import file_month, file_year
from stationlake.operators import cleaning
from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.monthly import monthly_average
from stationlake.schemas import MIN_FILE_YEAR, REPORT_STATES
from stationlake.session import resolve_run_date
from stationlake.sources import tables

_VALID_SQL = """coalesce(evapo_transpiration >= 0, true) AND coalesce(rain >= 0, true)
  AND coalesce(pan_evaporation >= 0, true) AND coalesce(maximum_relative_humidity >= 0, true)
  AND coalesce(minimum_relative_humidity >= 0, true) AND coalesce(average_10m_wind_speed >= 0, true)
  AND coalesce(solar_radiation >= 0, true) AND coalesce(maximum_temperature >= minimum_temperature, true)"""

_FILE_YEAR_SQL = """CASE WHEN member_path LIKE '%.csv' AND regexp_full_match(left(right(member_path, 10), 4), '[0-9]{4}')
  THEN CAST(left(right(member_path, 10), 4) AS INTEGER) END"""

_MEASURES_SQL = """evapo_transpiration, rain, pan_evaporation, maximum_temperature, minimum_temperature,
  maximum_relative_humidity, minimum_relative_humidity, average_10m_wind_speed, solar_radiation"""


def exclude_misfiled(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows without those filed under a listed wrong state folder."""
    return cleaning.exclude_misfiled(tables.readings(spark, folder), tables.misfiled(spark, folder))


EXCLUDE_MISFILED_SQL = """
SELECT r.* FROM weather_readings r
WHERE NOT EXISTS (SELECT 1 FROM misfiled_stations m
                  WHERE m.station_name = r.station_name AND m.state = r.state)
"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First feed row per station-day in archive order."""
    return cleaning.dedup_keep_first(tables.readings(spark, folder))


DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_name, date ORDER BY member_index, line_no) AS rn
  FROM weather_readings) WHERE rn = 1
"""


def validate_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose measurements are all physically possible."""
    return cleaning.validate_measurements(tables.readings(spark, folder))


VALIDATE_MEASUREMENTS_SQL = f"SELECT * FROM weather_readings WHERE {_VALID_SQL}"


def clean_observations(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """One valid row per station-day from the raw feed."""
    return cleaning.clean_observations(
        tables.readings(spark, folder), tables.misfiled(spark, folder), resolve_run_date(run_date), min_year
    )


CLEAN_OBSERVATIONS_SQL = f"""
WITH recent AS (
  SELECT * FROM weather_readings WHERE {_FILE_YEAR_SQL} >= 2012
), kept AS (
  SELECT r.* FROM recent r WHERE NOT EXISTS (
    SELECT 1 FROM misfiled_stations m WHERE m.station_name = r.station_name AND m.state = r.state)
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, date ORDER BY member_index, line_no) AS rn
  FROM kept
)
SELECT station_name, date, {_MEASURES_SQL}, state, DATE '$run_date' AS load_date
FROM firsts WHERE rn = 1 AND {_VALID_SQL}
"""


def rejected_readings(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Every feed row cleaning drops, with the step that dropped it."""
    return cleaning.rejected_readings(tables.readings(spark, folder), tables.misfiled(spark, folder), min_year)


REJECTED_READINGS_SQL = f"""
WITH base AS (
  SELECT r.*, {_FILE_YEAR_SQL} AS fy,
         EXISTS (SELECT 1 FROM misfiled_stations m
                 WHERE m.station_name = r.station_name AND m.state = r.state) AS listed
  FROM weather_readings r
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, date ORDER BY member_index, line_no) AS rn
  FROM base WHERE fy >= 2012 AND NOT listed
)
SELECT member_index, line_no, station_name, date, state, 'file_year' AS reason
FROM base WHERE fy IS NULL OR fy < 2012
UNION ALL
SELECT member_index, line_no, station_name, date, state, 'misfiled' FROM base WHERE fy >= 2012 AND listed
UNION ALL
SELECT member_index, line_no, station_name, date, state, 'duplicate' FROM ranked WHERE rn > 1
UNION ALL
SELECT member_index, line_no, station_name, date, state, 'invalid' FROM ranked
WHERE rn = 1 AND NOT ({_VALID_SQL})
"""


def feed_monthly_average(
    spark: SparkSession,
    folder: str,
    run_date: dt.date | None = None,
    states: tuple[str, ...] = REPORT_STATES,
    min_year: int = MIN_FILE_YEAR,
) -> DataFrame:
    """Monthly station averages straight from the cleaned feed; nothing is written."""
    run_date = resolve_run_date(run_date)
    clean = cleaning.clean_observations(
        tables.readings(spark, folder), tables.misfiled(spark, folder), run_date, min_year
    )
    return monthly_average(clean, run_date, states, distinct_rows=False)


MONTHLY_SELECT_SQL = """
SELECT station_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  avg(evapo_transpiration) AS avg_evapo_transpiration, avg(rain) AS avg_rain_fall,
  avg(pan_evaporation) AS avg_pan_evaporation,
  avg(maximum_temperature - minimum_temperature) AS avg_var_temperature,
  avg(maximum_relative_humidity) AS avg_max_rel_humidity,
  avg(minimum_relative_humidity) AS avg_min_rel_humidity,
  avg(average_10m_wind_speed) AS avg_10m_wind_speed, avg(solar_radiation) AS avg_solar_radiation,
  state, DATE '$run_date' AS load_date
FROM rows_in_scope
WHERE station_name IS NOT NULL AND date IS NOT NULL AND state IN ('VIC', 'WA')
GROUP BY station_name, state, year(date), month(date)
"""

FEED_MONTHLY_AVERAGE_SQL = (
    "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + "), rows_in_scope AS (SELECT * FROM clean)"
    + MONTHLY_SELECT_SQL
)


def late_rows_report(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Feed rows that arrived in a file for a later month than their own date.

    A pure projection and filter: no shuffle, one pass over the feed.
    """
    r = tables.readings(spark, folder)
    months_late = (file_year() * 12 + file_month()) - (F.year("date") * 12 + F.month("date"))
    return (
        r.filter((file_year() >= F.lit(min_year)) & F.col("date").isNotNull())
        .select(
            "member_index", "member_path", "line_no", "station_name", "date", "state",
            months_late.cast("int").alias("months_late"),
        )
        .filter(F.col("months_late") >= 1)
    )


LATE_ROWS_REPORT_SQL = f"""
SELECT member_index, member_path, line_no, station_name, date, state, months_late FROM (
  SELECT *, CAST(({_FILE_YEAR_SQL}) * 12 + CAST(left(right(member_path, 6), 2) AS INTEGER)
              - (year(date) * 12 + month(date)) AS INTEGER) AS months_late
  FROM weather_readings WHERE {_FILE_YEAR_SQL} >= 2012 AND date IS NOT NULL)
WHERE months_late >= 1
"""


def cross_state_duplicates(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Stations whose rows appear under more than one state folder.

    Rows are first counted per (name, state, date) with partial aggregation,
    so the mirrored hot station is reduced map-side; the per-day state count
    then works on groups no larger than the number of state folders.
    """
    r = tables.readings(spark, folder).filter(
        (file_year() >= F.lit(min_year)) & F.col("station_name").isNotNull() & F.col("date").isNotNull()
    )
    per_day = r.groupBy("station_name", "date", "state").agg(F.count(F.lit(1)).alias("rows"))
    per_day = per_day.groupBy("station_name", "date").agg(
        F.collect_list(F.struct("state", "rows")).alias("by_state")
    )
    exploded = per_day.select(
        "station_name",
        (F.size("by_state") > 1).alias("shared"),
        F.inline("by_state"),
    )
    pairs = exploded.groupBy("station_name", "state").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("day_count"),
        F.count_if("shared").alias("shared_days"),
    )
    multi = pairs.groupBy("station_name").agg(F.count(F.lit(1)).alias("_states")).filter("_states > 1")
    listed = broadcast_if_small(
        tables.misfiled(spark, folder).select("station_name", "state").distinct().withColumn("listed", F.lit(True))
    )
    return (
        pairs.join(multi.select("station_name"), "station_name", "left_semi")
        .join(listed, ["station_name", "state"], "left")
        .select(
            "station_name", "state", "row_count", "day_count", "shared_days",
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        )
    )


CROSS_STATE_DUPLICATES_SQL = f"""
WITH r AS (
  SELECT station_name, state, date FROM weather_readings
  WHERE {_FILE_YEAR_SQL} >= 2012 AND station_name IS NOT NULL AND date IS NOT NULL
), day_states AS (
  SELECT station_name, date, count(DISTINCT state) AS n_states FROM r GROUP BY 1, 2
), multi AS (
  SELECT station_name FROM r GROUP BY 1 HAVING count(DISTINCT state) > 1
)
SELECT r.station_name, r.state, count(*) AS row_count, count(DISTINCT r.date) AS day_count,
  count(DISTINCT CASE WHEN d.n_states > 1 THEN r.date END) AS shared_days,
  EXISTS (SELECT 1 FROM misfiled_stations m WHERE m.station_name = r.station_name AND m.state = r.state) AS listed
FROM r JOIN day_states d ON d.station_name = r.station_name AND d.date = r.date
WHERE r.station_name IN (SELECT station_name FROM multi)
GROUP BY r.station_name, r.state
"""


def recover_rejected_days(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Station-days that cleaning loses to a faulty first row, from a valid later row or without the faulty values."""
    return cleaning.recover_rejected_days(tables.readings(spark, folder), tables.misfiled(spark, folder), min_year)


RECOVER_REJECTED_DAYS_SQL = f"""
WITH candidates AS (
  SELECT *, {_VALID_SQL} AS valid FROM weather_readings r
  WHERE {_FILE_YEAR_SQL} >= 2012 AND station_name IS NOT NULL AND date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM misfiled_stations m WHERE m.station_name = r.station_name AND m.state = r.state)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_name, date ORDER BY member_index, line_no) AS place,
    row_number() OVER (PARTITION BY station_name, date, valid ORDER BY member_index, line_no) AS place_of_kind,
    bool_or(valid) OVER (PARTITION BY station_name, date) AS any_valid
  FROM candidates
), lost AS (SELECT station_name, date FROM ranked WHERE place = 1 AND NOT valid)
SELECT station_name, date, {_MEASURES_SQL}, state, 'duplicate' AS method
FROM ranked JOIN lost USING (station_name, date) WHERE valid AND place_of_kind = 1
UNION ALL
SELECT station_name, date,
  CASE WHEN evapo_transpiration >= 0 THEN evapo_transpiration END, CASE WHEN rain >= 0 THEN rain END,
  CASE WHEN pan_evaporation >= 0 THEN pan_evaporation END,
  CASE WHEN maximum_temperature < minimum_temperature THEN NULL ELSE maximum_temperature END,
  CASE WHEN maximum_temperature < minimum_temperature THEN NULL ELSE minimum_temperature END,
  CASE WHEN maximum_relative_humidity >= 0 THEN maximum_relative_humidity END,
  CASE WHEN minimum_relative_humidity >= 0 THEN minimum_relative_humidity END,
  CASE WHEN average_10m_wind_speed >= 0 THEN average_10m_wind_speed END,
  CASE WHEN solar_radiation >= 0 THEN solar_radiation END, state, 'blanked'
FROM ranked WHERE place = 1 AND NOT any_valid
"""
