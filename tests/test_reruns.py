"""Loads that stop, run again or run beside others must lose no row and repeat none."""

import datetime as dt
import os

import pytest
from helpers import data_dir

from stationlake.operators.families import family_rows, new_station_days, yearly_family_rows
from stationlake.operators.graph import shared_value_components
from stationlake.plans import ingest
from stationlake.plans.staging import (
    QUARANTINE,
    MissingStationList,
    prepare_years,
    read_staging,
    seed_warehouse,
    stage_landed_archives,
    stage_snapshot,
    stage_snapshot_run,
)
from stationlake.schemas import FAMILIES, MEASUREMENTS, STAGED_SCHEMA
from stationlake.session import fresh_folder
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse

DAY = dt.date(2025, 1, 15)


def staged_row(name, rain):
    values = {m: 1.0 for m in MEASUREMENTS} | {"rain": rain}
    row = {"station_name": name, "date": dt.date(2023, 1, 1), "state": "VIC", "load_date": DAY} | values
    return tuple(row[c] for c in STAGED_SCHEMA.names)


def test_new_station_days_are_found_without_shuffling_rows(spark):
    fresh_folder(spark, "any")
    days = [("A", dt.date(2023, 1, 1)), ("A", dt.date(2023, 1, 31)), ("A", dt.date(2024, 1, 1)), (None, dt.date(2023, 1, 1)), (None, dt.date(2023, 1, 2)), ("A", None), ("B", None)]
    keys = "station_name string, date date"
    staged = spark.createDataFrame([(*d, float(i)) for i, d in enumerate(days * 2)], f"{keys}, rain double")
    new = new_station_days(staged, spark.createDataFrame([days[0], days[3], days[5]], keys))
    assert sorted(r.rain for r in new.collect()) == [1.0, 2.0, 4.0, 6.0, 8.0, 9.0, 11.0, 13.0]
    assert "Exchange hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()


def test_yearly_family_rows_are_shuffled_once(spark):
    staged = spark.createDataFrame([staged_row("A", 1.0), staged_row("A", 1.0), staged_row(None, 2.0)], STAGED_SCHEMA)
    rows = yearly_family_rows(staged, "rain", DAY)
    assert rows.exceptAll(family_rows(staged, "rain", DAY)).isEmpty() and rows.count() == 2
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_later_run_of_the_day_sees_its_own_settings(spark):
    folder = data_dir("sf0.001")
    wh = seed_warehouse(spark, folder, "min-year", stations=True)
    landed, entries, misfiled = tables.landed(spark, folder), tables.archive_entries(spark, folder), tables.misfiled(spark, folder)
    stage_snapshot_run(wh, landed, entries, misfiled, DAY, 2012)
    both = stage_snapshot_run(wh, landed, entries, misfiled, DAY, 2010).count()
    assert wh.read(QUARANTINE).count() > 0
    once = seed_warehouse(spark, folder, "min-year-once", stations=True)
    assert both == stage_snapshot_run(once, landed, entries, misfiled, DAY, 2010).count()
    # A rerun that finds no faulty lines leaves none behind.
    lists_only = entries.filter("member_path LIKE '%.txt'")
    stage_snapshot_run(wh, landed, lists_only, misfiled, DAY)
    assert wh.read(QUARANTINE).count() == 0 and read_staging(wh).count() == both
    with pytest.raises(MissingStationList):
        stage_snapshot_run(wh, landed, entries.filter("member_path LIKE '%.csv'"), misfiled, DAY)


def test_reading_files_sets_malformed_lines_aside(spark):
    folder, warehouse = data_dir("sf0.001"), Warehouse(spark, fresh_folder(spark, "reader"))
    rows = ingest.read_observation_files(spark, folder, DAY, warehouse=warehouse)
    kept, aside = warehouse.read(QUARANTINE), ingest.malformed_line_quarantine(spark, folder)
    key = ["member_index", "line_no", "reason"]
    assert sorted(map(tuple, kept.select(key).collect())) == sorted(map(tuple, aside.select(key).collect())) != []
    assert {r.load_date for r in kept.collect()} == {DAY} and rows.join(kept, ["member_index", "line_no"]).isEmpty()


def test_a_chain_of_names_is_one_group(spark):
    rows = [(f"{i:04}", n) for i in range(400) for n in (i, i + 1)]
    groups = shared_value_components(spark.createDataFrame(rows, "id string, value int")).collect()
    assert len(groups) == 400 and {r.group_id for r in groups} == {"0000"}


def test_new_years_get_empty_partitions_and_tests(spark):
    wh = Warehouse(spark, fresh_folder(spark, "years"))
    prepare_years(wh, [2031])
    assert all(wh.read(f"{f}/year=2031").count() == 0 for f in FAMILIES)
    assert wh.read("prepared_tests/year=2031").select("table_name").distinct().count() == len(FAMILIES)


def test_stored_archives_stage_like_their_unpacked_members(spark):
    folder = data_dir("sf0.001")
    got, expected = stage_landed_archives(spark, folder, DAY), stage_snapshot(spark, folder, DAY)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected.select(*got.columns)).isEmpty()
