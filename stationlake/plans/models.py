"""Warehouse model jobs over the staging table, each `(spark, folder) -> DataFrame`.

Jobs that must write do so into a fresh warehouse under the session's shared
folder and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import families as fam
from stationlake.operators.monthly import climate_normals
from stationlake.operators.monthly import monthly_average as monthly_op
from stationlake.plans.cleaning import MONTHLY_SELECT_SQL
from stationlake.schemas import MEASUREMENTS, REPORT_STATES, family_schema
from stationlake.session import fresh_folder, resolve_run_date
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label))


def monthly_average(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, states: tuple[str, ...] = REPORT_STATES
) -> DataFrame:
    """Replace the monthly table with averages computed from staging, and return it."""
    run_date = resolve_run_date(run_date)
    wh = new_warehouse(spark, "monthly")
    wh.replace(monthly_op(tables.staged(spark, folder), run_date, states), "monthly_average")
    return wh.read("monthly_average")


MONTHLY_AVERAGE_SQL = (
    "WITH rows_in_scope AS (SELECT DISTINCT * EXCLUDE (load_date) FROM staged_observations)"
    + MONTHLY_SELECT_SQL
)


def write_family(spark: SparkSession, folder: str, family: str, run_date: dt.date | None = None) -> DataFrame:
    """Write one family table partitioned by year, and return it read back."""
    rows = fam.family_rows(tables.staged(spark, folder), family, resolve_run_date(run_date))
    wh = new_warehouse(spark, f"family-{family}")
    wh.replace(rows, family, ["year"])
    return wh.read(family, family_schema(family)).select(*family_schema(family).fieldNames())


def family_evapo_transpiration(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The evapo-transpiration table, partitioned by year."""
    return write_family(spark, folder, "evapo_transpiration", run_date)


def family_rain(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The rain table, partitioned by year."""
    return write_family(spark, folder, "rain", run_date)


def family_pan_evaporation(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The pan-evaporation table, partitioned by year."""
    return write_family(spark, folder, "pan_evaporation", run_date)


def family_temperature(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The temperature table with the daily range, partitioned by year."""
    return write_family(spark, folder, "temperature", run_date)


def family_relative_humidity(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The relative-humidity table, partitioned by year."""
    return write_family(spark, folder, "relative_humidity", run_date)


def family_wind_speed(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The wind-speed table, partitioned by year."""
    return write_family(spark, folder, "wind_speed", run_date)


def family_solar_radiation(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The solar-radiation table, partitioned by year."""
    return write_family(spark, folder, "solar_radiation", run_date)


def family_sql(family: str) -> str:
    """SQL for one family table's rows."""
    from stationlake.schemas import FAMILIES

    values = ", ".join(FAMILIES[family])
    if family == "temperature":
        values += ", maximum_temperature - minimum_temperature AS variance_temperature"
    return f"""
SELECT DISTINCT station_name || '_' || strftime(date, '%Y%m%d') AS record_id, station_name, date,
  {values}, state, DATE '$run_date' AS load_date, CAST(year(date) AS INTEGER) AS year
FROM staged_observations
"""


FAMILY_EVAPO_TRANSPIRATION_SQL = family_sql("evapo_transpiration")
FAMILY_RAIN_SQL = family_sql("rain")
FAMILY_PAN_EVAPORATION_SQL = family_sql("pan_evaporation")
FAMILY_TEMPERATURE_SQL = family_sql("temperature")
FAMILY_RELATIVE_HUMIDITY_SQL = family_sql("relative_humidity")
FAMILY_WIND_SPEED_SQL = family_sql("wind_speed")
FAMILY_SOLAR_RADIATION_SQL = family_sql("solar_radiation")


def family_union_distinct(
    spark: SparkSession, folder: str, family: str = "rain", run_date: dt.date | None = None
) -> DataFrame:
    """One family's yearly tables as one distinct set, load stamp dropped."""
    rows = fam.family_rows(tables.staged(spark, folder), family, resolve_run_date(run_date))
    return fam.union_distinct(rows, family)


FAMILY_UNION_DISTINCT_SQL = (
    "SELECT DISTINCT record_id, station_name, state, date, rain FROM ("
    + FAMILY_RAIN_SQL
    + ")"
)


def reassemble_families(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The seven families re-joined on record_id, temperature driving."""
    return fam.reassemble(fam.all_family_rows(tables.staged(spark, folder), resolve_run_date(run_date)))


REASSEMBLE_FAMILIES_SQL = f"""
WITH t AS ({FAMILY_TEMPERATURE_SQL}), e AS ({FAMILY_EVAPO_TRANSPIRATION_SQL}), r AS ({FAMILY_RAIN_SQL}),
p AS ({FAMILY_PAN_EVAPORATION_SQL}), h AS ({FAMILY_RELATIVE_HUMIDITY_SQL}), w AS ({FAMILY_WIND_SPEED_SQL}),
s AS ({FAMILY_SOLAR_RADIATION_SQL})
SELECT t.record_id, t.station_name, t.date, t.state, e.evapo_transpiration, r.rain, p.pan_evaporation,
  t.maximum_temperature, t.minimum_temperature, h.maximum_relative_humidity, h.minimum_relative_humidity,
  w.average_10m_wind_speed, s.solar_radiation, t.variance_temperature
FROM t LEFT JOIN e ON t.record_id = e.record_id LEFT JOIN r ON t.record_id = r.record_id
LEFT JOIN p ON t.record_id = p.record_id LEFT JOIN h ON t.record_id = h.record_id
LEFT JOIN w ON t.record_id = w.record_id LEFT JOIN s ON t.record_id = s.record_id
"""


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar years present in staging; they decide the yearly partitions."""
    return tables.staged(spark, folder).select(F.year("date").alias("year")).distinct()


AVAILABLE_YEARS_SQL = "SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM staged_observations"


def monthly_average_from_families(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, states: tuple[str, ...] = REPORT_STATES
) -> DataFrame:
    """Monthly station averages computed the way the warehouse model computes them.

    Each family's rows are stacked into a distinct set (load stamp dropped),
    the seven sets are re-joined on record_id with temperature driving, the
    report states are kept on the temperature side, and the daily values are
    averaged per station, state, year and month. Where staging holds one row
    per station-day this equals `monthly_average`; keys repeated with
    different values weigh in as the joins multiply them.
    """
    run_date = resolve_run_date(run_date)
    rows = fam.all_family_rows(tables.staged(spark, folder), run_date)
    stacked = {f: fam.union_distinct(t, f) for f, t in rows.items()}
    wide = fam.reassemble(stacked).filter(F.col("state").isin(list(states)))
    return monthly_op(wide, run_date, states, distinct_rows=False)


MONTHLY_AVERAGE_FROM_FAMILIES_SQL = (
    "WITH wide AS ("
    + REASSEMBLE_FAMILIES_SQL
    + "), rows_in_scope AS (SELECT * FROM wide)"
    + MONTHLY_SELECT_SQL
)


def monthly_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each station's months were, from the staging table."""
    return climate_normals(tables.staged(spark, folder))


MONTHLY_CLIMATE_NORMALS_SQL = f"""
WITH days AS (SELECT DISTINCT * EXCLUDE (load_date) FROM staged_observations WHERE station_name IS NOT NULL),
long AS (UNPIVOT days ON {', '.join(MEASUREMENTS)} INTO NAME measurement VALUE reading),
means AS (
  SELECT station_name, state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, measurement,
    avg(reading) AS monthly_mean
  FROM long GROUP BY ALL)
SELECT m.station_name, m.state, m.year, m.month, m.measurement, m.monthly_mean, avg(p.monthly_mean) AS normal,
  count(p.monthly_mean) AS other_years, 1 + count(*) FILTER (WHERE p.monthly_mean > m.monthly_mean + 0.000001) AS high_rank,
  1 + count(*) FILTER (WHERE p.monthly_mean < m.monthly_mean - 0.000001) AS low_rank
FROM means m LEFT JOIN means p ON p.station_name = m.station_name AND p.state = m.state AND p.month = m.month
  AND p.measurement = m.measurement AND p.year != m.year
GROUP BY ALL
"""
