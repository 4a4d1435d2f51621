"""Climate and feed-health reports over staging and the raw feed, each `(spark, folder) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators import series
from stationlake.operators.joins import broadcast_if_small
from stationlake.schemas import MEASUREMENTS
from stationlake.sources import tables

_DEDUP_STAGED_SQL = "SELECT DISTINCT * EXCLUDE (load_date) FROM staged_observations"


def _distinct_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with exact duplicates (load stamp ignored) counted once."""
    return tables.staged(spark, folder).drop("load_date").distinct()


def yearly_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: reporting days, rain total and rain days, temperature means and extremes."""
    rows = _distinct_staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("station_name", "state", F.year("date").alias("year")).agg(
        F.count_distinct("date").alias("days"),
        F.sum("rain").alias("total_rain"),
        F.count_if(F.col("rain") > 0).alias("rain_days"),
        F.avg("maximum_temperature").alias("avg_max_temperature"),
        F.avg("minimum_temperature").alias("avg_min_temperature"),
        F.max("maximum_temperature").alias("highest_max_temperature"),
        F.min("minimum_temperature").alias("lowest_min_temperature"),
    )


YEARLY_STATION_SUMMARY_SQL = f"""
SELECT station_name, state, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS days,
  sum(rain) AS total_rain, count(*) FILTER (WHERE rain > 0) AS rain_days,
  avg(maximum_temperature) AS avg_max_temperature, avg(minimum_temperature) AS avg_min_temperature,
  max(maximum_temperature) AS highest_max_temperature, min(minimum_temperature) AS lowest_min_temperature
FROM ({_DEDUP_STAGED_SQL}) WHERE station_name IS NOT NULL AND date IS NOT NULL
GROUP BY station_name, state, year(date)"""


def state_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and month: reporting stations, rows, temperature and rain means, wettest day."""
    rows = _distinct_staged(spark, folder).filter(F.col("date").isNotNull())
    return rows.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_distinct("station_name").alias("stations"),
        F.count(F.lit(1)).alias("row_count"),
        F.avg("maximum_temperature").alias("avg_maximum_temperature"),
        F.avg("minimum_temperature").alias("avg_minimum_temperature"),
        F.avg("rain").alias("avg_rain"),
        F.max("rain").alias("max_rain"),
    )


STATE_MONTHLY_SUMMARY_SQL = f"""
SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(DISTINCT station_name) AS stations, count(*) AS row_count,
  avg(maximum_temperature) AS avg_maximum_temperature, avg(minimum_temperature) AS avg_minimum_temperature,
  avg(rain) AS avg_rain, max(rain) AS max_rain
FROM ({_DEDUP_STAGED_SQL}) WHERE date IS NOT NULL
GROUP BY state, year(date), month(date)"""


def station_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: days reported against calendar days, and days with rain and temperatures.

    Rows are first reduced to one per station-day (partial aggregation), so
    repeated rows never inflate a count and the month aggregate sees small rows.
    """
    rows = tables.staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    per_day = rows.groupBy("station_name", "state", "date").agg(
        F.bool_or(F.col("rain").isNotNull()).alias("has_rain"),
        F.bool_or(F.col("maximum_temperature").isNotNull() & F.col("minimum_temperature").isNotNull()).alias(
            "has_temperatures"
        ),
    )
    monthly = per_day.groupBy(
        "station_name", "state", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days_reported"),
        F.dayofmonth(F.last_day(F.min("date"))).alias("days_in_month"),
        F.count_if("has_rain").alias("rain_days"),
        F.count_if("has_temperatures").alias("temperature_days"),
    )
    return monthly.select(
        "station_name", "state", "year", "month", "days_reported", "days_in_month",
        (F.col("days_reported") / F.col("days_in_month")).alias("completeness"),
        "rain_days", "temperature_days",
    )


STATION_MONTH_COMPLETENESS_SQL = """
WITH d AS (
  SELECT station_name, state, date, bool_or(rain IS NOT NULL) AS has_rain,
    bool_or(maximum_temperature IS NOT NULL AND minimum_temperature IS NOT NULL) AS has_temperatures
  FROM staged_observations WHERE station_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT station_name, state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(*) AS days_reported, CAST(day(last_day(min(date))) AS INTEGER) AS days_in_month,
  count(*) / day(last_day(min(date))) AS completeness,
  count(*) FILTER (WHERE has_rain) AS rain_days, count(*) FILTER (WHERE has_temperatures) AS temperature_days
FROM d GROUP BY station_name, state, year(date), month(date)"""


def wettest_days_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k wettest station-days of each state, ranked with a full tie-break.

    `row_number() <= k` is planned as a group limit applied before and after
    the shuffle, so each map task forwards at most k rows per state.
    """
    rows = _distinct_staged(spark, folder).filter(
        F.col("station_name").isNotNull() & F.col("date").isNotNull() & F.col("rain").isNotNull()
    )
    rest = [F.col(m).asc_nulls_first() for m in MEASUREMENTS if m != "rain"]
    w = Window.partitionBy("state").orderBy(F.desc("rain"), F.asc("station_name"), F.asc("date"), *rest)
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int"), "station_name", "date", "rain")
    )


WETTEST_DAYS_TOP_K_SQL = f"""
SELECT state, CAST(rk AS INTEGER) AS rank, station_name, date, rain FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY rain DESC, station_name, date,
    evapo_transpiration NULLS FIRST, pan_evaporation NULLS FIRST, maximum_temperature NULLS FIRST,
    minimum_temperature NULLS FIRST, maximum_relative_humidity NULLS FIRST, minimum_relative_humidity NULLS FIRST,
    average_10m_wind_speed NULLS FIRST, solar_radiation NULLS FIRST) AS rk
  FROM ({_DEDUP_STAGED_SQL}) WHERE station_name IS NOT NULL AND date IS NOT NULL AND rain IS NOT NULL)
WHERE rk <= 10"""


def _station_days(spark: SparkSession, folder: str) -> DataFrame:
    return (
        tables.staged(spark, folder)
        .filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
        .select("station_name", "state", "date")
        .distinct()
    )


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's runs of missing days between its first and last report."""
    return series.observation_gaps(_station_days(spark, folder))


OBSERVATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_name, state, date FROM staged_observations
           WHERE station_name IS NOT NULL AND date IS NOT NULL),
n AS (SELECT *, lead(date) OVER (PARTITION BY station_name, state ORDER BY date) AS nd FROM d)
SELECT station_name, state, date + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - date - 1 AS INTEGER) AS days
FROM n WHERE nd - date > 1"""


def dry_spell_runs(spark: SparkSession, folder: str, min_days: int = 10) -> DataFrame:
    """Each station's runs of at least `min_days` consecutive days with zero rain."""
    rows = tables.staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    dry = (
        rows.groupBy("station_name", "state", "date")
        .agg(F.bool_and(F.coalesce(F.col("rain") == 0, F.lit(False))).alias("dry"))
        .filter("dry")
        .drop("dry")
    )
    return series.consecutive_runs(dry, min_days).select("station_name", "state", "start_date", "end_date", "days")


DRY_SPELL_RUNS_SQL = """
WITH d AS (SELECT station_name, state, date FROM staged_observations
           WHERE station_name IS NOT NULL AND date IS NOT NULL
           GROUP BY ALL HAVING bool_and(coalesce(rain = 0, false))),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_name, state ORDER BY date) AS INTEGER) AS grp
      FROM d)
SELECT station_name, state, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY station_name, state, grp HAVING count(*) >= 10"""


def approx_distinct_stations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per state and month.

    Sketches merge map-side, so the estimate costs one small shuffle however
    many rows a state holds; `rsd` 0.01 keeps the error far inside 5%.
    """
    rows = tables.staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct("station_name", rsd).alias("approx_stations")
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per state and month.

    `percentile_approx` keeps a mergeable quantile summary per group (rank
    error at most n / accuracy) and returns values that occur in the group.
    """
    rows = (
        tables.staged(spark, folder)
        .filter(F.col("date").isNotNull() & F.col("maximum_temperature").isNotNull())
        .drop("load_date")
        .distinct()
    )
    q = F.percentile_approx("maximum_temperature", [0.5, 0.9], accuracy)
    agg = rows.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    )
    return agg.select(
        "state", "year", "month", "n_values",
        F.col("_q")[0].alias("p50_max_temperature"), F.col("_q")[1].alias("p90_max_temperature"),
    )


def heavy_hitter_stations(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Station names carrying at least `share` of the raw feed's lines.

    Counts are exact: a grouped count with partial aggregation reduces the hot
    names map-side, and the feed total is a scalar subquery, so no join and no
    driver round trip is needed.
    """
    r = tables.readings(spark, folder)
    total = r.select(F.count(F.lit(1))).scalar()
    counts = r.filter(F.col("station_name").isNotNull()).groupBy("station_name").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.filter(F.col("approx_rows") >= total * F.lit(share))


HEAVY_HITTER_STATIONS_SQL = """
SELECT station_name, count(*) AS approx_rows FROM weather_readings WHERE station_name IS NOT NULL
GROUP BY station_name HAVING count(*) >= 0.01 * (SELECT count(*) FROM weather_readings)"""


def reading_anomaly_flags(spark: SparkSession, folder: str, z: float = 4.0, jump: float = 15.0) -> DataFrame:
    """Readings that pass validation but look implausible, for review.

    Two flags per staged reading:
    - `seasonal_outlier`: a measurement more than `z` standard deviations
      from the station's mean for that calendar month over all years;
    - `temperature_jump`: the maximum temperature changed by more than
      `jump` degrees from the station's highest maximum of the calendar
      day before, across months and years.
    The climatology is one grouped aggregate (one row per station, state and
    calendar month), broadcast after a size check. Days meet the day
    before by a join on the date, over one row per station-day.
    """
    staged = tables.staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    checked = ["rain", "maximum_temperature", "minimum_temperature", "solar_radiation", "evapo_transpiration"]
    keyed = staged.withColumn("cal_month", F.month("date"))
    clim = keyed.groupBy("station_name", "state", "cal_month").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in checked],
        *[F.stddev_samp(c).alias(f"_s_{c}") for c in checked],
    )
    # One row per station, state and calendar month: shipped to the rows after a
    # size check, so a hot station's rows are never shuffled for this join.
    joined = keyed.join(broadcast_if_small(clim), ["station_name", "state", "cal_month"])
    outliers = [
        F.when(F.abs(F.col(c) - F.col(f"_m_{c}")) > F.lit(z) * F.col(f"_s_{c}"), F.lit(c)) for c in checked
    ]
    days = staged.groupBy("station_name", "state", "date").agg(F.max("maximum_temperature").alias("_prev_max"))
    prev = days.select(
        F.col("station_name").alias("_pn"), F.col("state").alias("_ps"), F.date_add("date", 1).alias("_pd"), "_prev_max"
    )
    joined = joined.join(
        prev,
        (joined["station_name"] == prev["_pn"]) & (joined["state"] == prev["_ps"]) & (joined["date"] == prev["_pd"]),
        "left",
    )
    flagged = joined.select(
        "station_name", "state", "date", "maximum_temperature",
        F.filter(F.array(*outliers), lambda x: x.isNotNull()).alias("seasonal_outliers"),
        (F.abs(F.col("maximum_temperature") - F.col("_prev_max")) > F.lit(jump)).alias("temperature_jump"),
    )
    return flagged.filter(
        (F.size("seasonal_outliers") > 0) | F.coalesce(F.col("temperature_jump"), F.lit(False))
    ).select(
        "station_name", "state", "date", "seasonal_outliers",
        F.coalesce(F.col("temperature_jump"), F.lit(False)).alias("temperature_jump"),
    )


def station_series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """When each staged station's temperatures shifted most against the rest of its state."""
    return series.series_breaks(tables.staged(spark, folder))


STATION_SERIES_BREAKS_SQL = """
WITH days AS (SELECT DISTINCT * EXCLUDE (load_date) FROM staged_observations WHERE station_name IS NOT NULL AND maximum_temperature IS NOT NULL AND date IS NOT NULL),
means AS (SELECT station_name, state, CAST(date_trunc('month', date) AS DATE) AS month, avg(maximum_temperature) AS m FROM days GROUP BY ALL),
own AS (SELECT *, m - avg(m) OVER (PARTITION BY station_name, state, month(month)) AS a FROM means),
apart AS (SELECT x.station_name, x.state, x.month, x.a - avg(o.a) AS d FROM own x
  JOIN own o ON o.state = x.state AND o.month = x.month AND o.station_name != x.station_name GROUP BY x.station_name, x.state, x.month, x.a),
z AS (SELECT *, count(*) OVER s AS n, avg(d) OVER s AS centre, stddev_pop(d) OVER s AS spread, row_number() OVER (PARTITION BY station_name, state ORDER BY month) AS k
  FROM apart WINDOW s AS (PARTITION BY station_name, state)),
cuts AS (SELECT c.station_name, c.state, c.n, c.k, c.month,
    avg((r.d - c.centre) / c.spread) FILTER (r.k <= c.k) AS z1, avg((r.d - c.centre) / c.spread) FILTER (r.k > c.k) AS z2,
    avg(r.d) FILTER (r.k > c.k) - avg(r.d) FILTER (r.k <= c.k) AS shift
  FROM z c JOIN z r ON r.station_name = c.station_name AND r.state = c.state
  WHERE c.k < c.n AND c.n >= 24 AND c.spread > 0.000001 GROUP BY ALL)
SELECT station_name, state, n AS months, k * z1 * z1 + (n - k) * z2 * z2 AS t_max, month AS last_month, shift
FROM cuts QUALIFY row_number() OVER (PARTITION BY station_name, state ORDER BY t_max DESC, k) = 1
"""
