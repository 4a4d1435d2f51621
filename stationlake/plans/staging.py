"""Staging jobs: insert-only merges of cleaned batches and the snapshot load.

`stage_snapshot_run` is the job a deployment schedules: it works on an
existing warehouse. The `(spark, folder)` functions seed a fresh warehouse
under the session's shared folder with the folder's staging tables, run the
job there, and return the resulting table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.operators import merge
from stationlake.operators.cleaning import clean_observations
from stationlake.operators.joins import anti_join_null_safe, broadcast_if_small
from stationlake.operators.quality import family_tests
from stationlake.plans.cleaning import CLEAN_OBSERVATIONS_SQL
from stationlake.plans.models import new_warehouse
from stationlake.schemas import (
    FAMILIES,
    MIN_FILE_YEAR,
    STAGED_SCHEMA,
    STATION_COLUMNS,
    STATION_SCHEMA,
    STORED_STAGED_COLUMNS,
    family_schema,
    with_year,
)
from stationlake.session import resolve_run_date, written
from stationlake.sources import observation_files, snapshots, station_list, tables
from stationlake.sources.archives import stored_archive_members
from stationlake.sources.warehouse import Warehouse

STAGING = "staged_observations"
STATIONS = "station_register"
QUARANTINE = "malformed_lines"
PREPARED_TESTS = "prepared_tests"
MISSING_LISTS = "snapshots_without_station_list"


class MissingStationList(RuntimeError):
    """A chosen snapshot holds no `.txt` station list."""


def seed_warehouse(spark: SparkSession, folder: str, label: str, stations: bool = False) -> Warehouse:
    """A fresh warehouse holding the folder's staging table (and station table)."""
    wh = new_warehouse(spark, label)
    wh.replace(merge.with_year_column(tables.staged(spark, folder)).select(*STORED_STAGED_COLUMNS), STAGING, ["year"])
    if stations:
        wh.replace(tables.register(spark, folder).select(*STATION_COLUMNS), STATIONS)
    return wh


def read_staging(wh: Warehouse) -> DataFrame:
    return wh.read(STAGING, with_year(STAGED_SCHEMA)).select(*STORED_STAGED_COLUMNS)


def merge_observations(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Merge the cleaned feed into staging, insert-only, and return the table."""
    run_date = resolve_run_date(run_date)
    wh = seed_warehouse(spark, folder, "merge-observations")
    readings = tables.readings(spark, folder)
    batch = clean_observations(readings, tables.misfiled(spark, folder), run_date, min_year)
    # The feed's years are a superset of the cleaned batch's, read without the dedup shuffle.
    merge.merge_observations(wh, batch, STAGING, merge.batch_years(readings))
    return read_staging(wh)


_STAGED_WITH_YEAR = "SELECT *, CAST(year(date) AS INTEGER) AS year FROM "

MERGE_DELTA_OBSERVATIONS_SQL = (
    "WITH batch AS (" + CLEAN_OBSERVATIONS_SQL + ")\n"
    + _STAGED_WITH_YEAR
    + """batch b WHERE NOT EXISTS (SELECT 1 FROM staged_observations s
  WHERE s.station_name IS NOT DISTINCT FROM b.station_name AND s.date IS NOT DISTINCT FROM b.date)"""
)

MERGE_OBSERVATIONS_SQL = (
    _STAGED_WITH_YEAR + "staged_observations UNION ALL SELECT * FROM (" + MERGE_DELTA_OBSERVATIONS_SQL + ")"
)


MONTHLY_AVERAGE_AFTER_MERGE_SQL = (
    "WITH merged AS (" + MERGE_OBSERVATIONS_SQL + "), "
    "rows_in_scope AS (SELECT DISTINCT * EXCLUDE (load_date, year) FROM merged)"
)


def merge_delta_observations(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Exactly the station-days the merge adds to staging in this run."""
    batch = clean_observations(
        tables.readings(spark, folder), tables.misfiled(spark, folder), resolve_run_date(run_date), min_year
    )
    return merge.observation_delta(batch, tables.staged(spark, folder))


def ignored_corrections(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Station-days whose newer values the insert-only merge leaves unapplied."""
    batch = clean_observations(
        tables.readings(spark, folder), tables.misfiled(spark, folder), resolve_run_date(run_date), min_year
    )
    return merge.ignored_corrections(batch, tables.staged(spark, folder))


IGNORED_CORRECTIONS_SQL = (
    "WITH batch AS (" + CLEAN_OBSERVATIONS_SQL + """),
s AS (SELECT DISTINCT station_name, date, evapo_transpiration, rain, pan_evaporation, maximum_temperature,
        minimum_temperature, maximum_relative_humidity, minimum_relative_humidity, average_10m_wind_speed,
        solar_radiation, state, load_date FROM staged_observations WHERE station_name IS NOT NULL),
p AS (
  SELECT s.station_name, s.date, s.load_date AS staged_load_date, list_filter([
    CASE WHEN s.evapo_transpiration IS DISTINCT FROM b.evapo_transpiration THEN 'evapo_transpiration' END,
    CASE WHEN s.rain IS DISTINCT FROM b.rain THEN 'rain' END,
    CASE WHEN s.pan_evaporation IS DISTINCT FROM b.pan_evaporation THEN 'pan_evaporation' END,
    CASE WHEN s.maximum_temperature IS DISTINCT FROM b.maximum_temperature THEN 'maximum_temperature' END,
    CASE WHEN s.minimum_temperature IS DISTINCT FROM b.minimum_temperature THEN 'minimum_temperature' END,
    CASE WHEN s.maximum_relative_humidity IS DISTINCT FROM b.maximum_relative_humidity
         THEN 'maximum_relative_humidity' END,
    CASE WHEN s.minimum_relative_humidity IS DISTINCT FROM b.minimum_relative_humidity
         THEN 'minimum_relative_humidity' END,
    CASE WHEN s.average_10m_wind_speed IS DISTINCT FROM b.average_10m_wind_speed THEN 'average_10m_wind_speed' END,
    CASE WHEN s.solar_radiation IS DISTINCT FROM b.solar_radiation THEN 'solar_radiation' END,
    CASE WHEN s.state IS DISTINCT FROM b.state THEN 'state' END], lambda x: x IS NOT NULL) AS changed
  FROM s JOIN batch b ON b.station_name = s.station_name AND b.date = s.date)
SELECT * FROM p WHERE len(changed) > 0"""
)


def new_year_partitions(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Years the cleaned batch brings that staging does not hold yet, with their row counts.

    Each new year gets an empty typed partition in the staging table and in
    every family table of a new warehouse, and its column tests are listed in
    the warehouse's table `PREPARED_TESTS`.
    """
    batch = clean_observations(
        tables.readings(spark, folder), tables.misfiled(spark, folder), resolve_run_date(None), min_year
    )
    years = batch.filter(F.col("date").isNotNull()).groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("batch_rows")
    )
    staged_years = tables.staged(spark, folder).select(F.year("date").alias("year")).filter(
        F.col("year").isNotNull()
    ).distinct()
    found = written(years.join(staged_years, "year", "left_anti"), "new-years")
    prepare_years(new_warehouse(spark, "new-year-partitions"), [r.year for r in found.select("year").collect()])
    return found


def prepare_years(wh: Warehouse, years: list[int]) -> None:
    """Create the empty partitions of `years` and list their column tests; partitions with rows are left alone."""
    schemas = {STAGING: STAGED_SCHEMA} | {f: family_schema(f) for f in FAMILIES}
    for year in years:
        for table, schema in schemas.items():
            if not wh.exists(f"{table}/year={year}"):
                columns = StructType([c for c in schema if c.name != "year"])
                wh.replace(wh.spark.createDataFrame([], columns), f"{table}/year={year}")
        tests = [(family, column, test) for family in FAMILIES for column, test in family_tests(family)]
        wh.replace(
            wh.spark.createDataFrame(tests, "table_name string, column_name string, test string"), f"{PREPARED_TESTS}/year={year}"
        )


NEW_YEAR_PARTITIONS_SQL = (
    "WITH batch AS (" + CLEAN_OBSERVATIONS_SQL + """)
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS batch_rows FROM batch
WHERE date IS NOT NULL AND year(date) NOT IN (
  SELECT year(date) FROM staged_observations WHERE date IS NOT NULL)
GROUP BY 1"""
)


def feed_staging_reconciliation(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Station-day counts of the cleaned feed and the merged staging table per state and month.

    The merged table is the staging table and what the merge would add to it; neither is written.
    """
    run_date = resolve_run_date(run_date)
    batch = clean_observations(tables.readings(spark, folder), tables.misfiled(spark, folder), run_date, min_year)
    staged = merge.with_year_column(tables.staged(spark, folder)).select(*STORED_STAGED_COLUMNS)
    return reconcile_feed(batch, staged.union(merge.observation_delta(batch, staged)))


def reconcile_feed(feed: DataFrame, staged: DataFrame) -> DataFrame:
    keys = ["state", "year", "month"]

    def day_counts(df: DataFrame, name: str) -> DataFrame:
        days = df.filter(F.col("date").isNotNull()).select(
            "state", F.year("date").alias("year"), F.month("date").alias("month"), "station_name", "date"
        ).distinct()
        return days.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    feed_keys = feed.filter(F.col("date").isNotNull())
    missing = anti_join_null_safe(feed_keys, staged.select("station_name", "date"), ["station_name", "date"])
    result = (
        day_counts(feed, "feed_days")
        .join(day_counts(staged, "staged_days"), keys, "full_outer")
        .join(day_counts(missing, "missing_days"), keys, "left")
    )
    return result.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("feed_days", "staged_days", "missing_days")],
    )


FEED_STAGING_RECONCILIATION_SQL = (
    "WITH feed AS (" + CLEAN_OBSERVATIONS_SQL + "), merged AS (" + MERGE_OBSERVATIONS_SQL + """),
f AS (SELECT DISTINCT state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        station_name, date FROM feed WHERE date IS NOT NULL),
t AS (SELECT DISTINCT state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        station_name, date FROM merged WHERE date IS NOT NULL),
fc AS (SELECT state, year, month, count(*) AS feed_days FROM f GROUP BY ALL),
tc AS (SELECT state, year, month, count(*) AS staged_days FROM t GROUP BY ALL),
mc AS (SELECT state, year, month, count(*) AS missing_days FROM f WHERE NOT EXISTS (
        SELECT 1 FROM merged m WHERE m.station_name IS NOT DISTINCT FROM f.station_name AND m.date = f.date)
       GROUP BY ALL),
k AS (SELECT state, year, month FROM fc UNION SELECT state, year, month FROM tc)
SELECT k.state, k.year, k.month, coalesce(feed_days, 0) AS feed_days, coalesce(staged_days, 0) AS staged_days,
  coalesce(missing_days, 0) AS missing_days
FROM k LEFT JOIN fc ON fc.state IS NOT DISTINCT FROM k.state AND fc.year = k.year AND fc.month = k.month
LEFT JOIN tc ON tc.state IS NOT DISTINCT FROM k.state AND tc.year = k.year AND tc.month = k.month
LEFT JOIN mc ON mc.state IS NOT DISTINCT FROM k.state AND mc.year = k.year AND mc.month = k.month"""
)


@dataclass
class StagingBatches:
    """What one snapshot load writes: cleaned observations, station rows and malformed lines."""

    observations: DataFrame
    stations: DataFrame
    malformed: DataFrame
    years: list[int] | None = None


def chosen_members(landed: DataFrame, entries: DataFrame, wh: Warehouse | None = None) -> DataFrame:
    """Members of the newest snapshot of every bucket.

    Fails before any data is staged when a chosen snapshot has no `.txt` station
    list. With a warehouse, all such snapshots are listed in its table
    `MISSING_LISTS`; the error names their number and the first one.
    """
    chosen = snapshots.latest_snapshot(landed).select(F.col("object_uri").alias("archive_uri"))
    members = entries.join(broadcast_if_small(chosen), "archive_uri", "left_semi")
    with_list = members.filter(F.col("member_path").endswith(".txt")).select("archive_uri").distinct()
    lacking = chosen.join(with_list, "archive_uri", "left_anti")
    count, first = lacking.agg(F.count(F.lit(1)), F.min("archive_uri")).first()
    if count:
        if wh is not None:
            wh.replace(lacking, MISSING_LISTS)
        raise MissingStationList(f"{count} chosen snapshots without a station list, the first is {first}")
    return members


def snapshot_batches(
    landed: DataFrame,
    entries: DataFrame,
    misfiled: DataFrame,
    run_date: dt.date,
    min_year: int = MIN_FILE_YEAR,
    wh: Warehouse | None = None,
) -> StagingBatches:
    """Parse and clean the newest snapshot of every bucket.

    With a warehouse, the parsed lines are written to a table of this run and
    everything downstream reads that table, so each file is parsed once however
    many outputs the run writes. Every run parses anew: an earlier run's lines
    may be incomplete, or come from other files or settings.
    """
    members = chosen_members(landed, entries, wh)
    parsed = observation_files.parsed_observation_lines(members, min_year)
    years = None
    if wh is not None:
        name = f"_runs/run_date={run_date.isoformat()}/run={uuid.uuid4().hex}/parsed_lines"
        wh.replace(parsed, name)
        parsed = wh.read(name)
        years = [r.y for r in parsed.select(F.year("date").alias("y")).distinct().collect()]
    rows = observation_files.observation_rows(parsed, run_date)
    observations = clean_observations(rows, misfiled, run_date, min_year)
    stations = station_list.read_station_list(members, run_date)
    malformed = observation_files.malformed_lines(parsed).withColumn("load_date", F.lit(run_date).cast("date"))
    return StagingBatches(observations, stations, malformed, years)


def stage_snapshot_run(
    wh: Warehouse,
    landed: DataFrame,
    entries: DataFrame,
    misfiled: DataFrame,
    run_date: dt.date | None = None,
    min_year: int = MIN_FILE_YEAR,
) -> DataFrame:
    """Stage the newest snapshots into `wh` and return the staging table.

    Writes, in order: the parsed lines of the run, the malformed-line
    quarantine (the run's load_date partition, replaced), the new
    station-days (insert-only), the new stations (insert-only). Every write
    is idempotent, so rerunning after a stop anywhere in between ends as one
    uninterrupted run.
    """
    run_date = resolve_run_date(run_date)
    batches = snapshot_batches(landed, entries, misfiled, run_date, min_year, wh)
    # Replacing the run date's folder also clears it when a rerun finds no malformed lines.
    wh.replace(batches.malformed.drop("load_date"), f"{QUARANTINE}/load_date={run_date.isoformat()}")
    merge.merge_observations(wh, batches.observations, STAGING, batches.years)
    merge.merge_stations(wh, batches.stations, STATIONS)
    return read_staging(wh)


def stage_snapshot(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Stage the newest snapshot of every bucket into a warehouse seeded from `folder`."""
    wh = seed_warehouse(spark, folder, "stage-snapshot", stations=True)
    return stage_snapshot_run(
        wh, tables.landed(spark, folder), tables.archive_entries(spark, folder), tables.misfiled(spark, folder),
        run_date, min_year,
    )


def stage_landed_archives(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, min_year: int = MIN_FILE_YEAR
) -> DataFrame:
    """Stage the newest snapshot of every bucket straight from the stored archives.

    Only the chosen archives are unpacked, once, into the shared folder. A chosen
    archive that is missing, damaged or without a station list stops the job
    before it writes to the warehouse; other archives may be damaged.
    """
    landed = tables.landed(spark, folder)
    chosen = snapshots.latest_snapshot(landed).select("object_uri")
    archives = tables.landed_archives(spark, folder).join(broadcast_if_small(chosen), "object_uri", "left_semi")
    entries = written(stored_archive_members(archives), "archive-members")
    chosen_members(landed, entries)
    wh = seed_warehouse(spark, folder, "stage-archives", stations=True)
    return stage_snapshot_run(wh, landed, entries, tables.misfiled(spark, folder), run_date, min_year)


def merge_stations(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Merge the newest station lists into the station table, insert-only, and return it."""
    run_date = resolve_run_date(run_date)
    wh = new_warehouse(spark, "merge-stations")
    wh.replace(tables.register(spark, folder).select(*STATION_COLUMNS), STATIONS)
    landed, entries = tables.landed(spark, folder), tables.archive_entries(spark, folder)
    chosen = snapshots.latest_snapshot(landed).select(F.col("object_uri").alias("archive_uri"))
    members = entries.join(broadcast_if_small(chosen), "archive_uri", "left_semi")
    merge.merge_stations(wh, station_list.read_station_list(members, run_date), STATIONS)
    return wh.read(STATIONS, STATION_SCHEMA)
