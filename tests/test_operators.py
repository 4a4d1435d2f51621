"""Operators on small hand-built inputs: cleaning cases, merges, runs, components, sketches."""

import datetime as dt
import io
import itertools
import os
import tarfile
import tempfile

import pytest
from pyspark.sql import functions as F

from stationlake.operators import cleaning, merge, series
from stationlake.operators import families as family_operators
from stationlake.operators.families import all_family_rows, reassemble
from stationlake.operators.graph import shared_value_components
from stationlake.operators.monthly import monthly_average
from stationlake.schemas import MEASUREMENTS, READINGS_SCHEMA, STAGED_SCHEMA, STATION_SCHEMA
from stationlake.session import fresh_folder
from stationlake.sources.warehouse import Warehouse

RUN_DATE = dt.date(2025, 1, 15)
D = dt.date


def reading(idx, line, name, day, state, rain=1.0, mx=20.0, mn=10.0, path=None, **values):
    vals = {m: 1.0 for m in MEASUREMENTS}
    vals.update(rain=rain, maximum_temperature=mx, minimum_temperature=mn, **values)
    if path is None:
        path = f"tables/{state.lower()}/s/s-{day.year}{day.month:02d}.csv"
    return (idx, path, line, name, day, *[vals[m] for m in MEASUREMENTS], state)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def misfiled_df(spark, pairs):
    return spark.createDataFrame(pairs, "station_name string, state string")


def test_misfiled_exclusion_is_exact(spark):
    rows = [
        reading(1, 14, "ALBURY AIRPORT", D(2023, 1, 1), "VIC"),
        reading(2, 14, "ALBURY AIRPORT", D(2023, 1, 1), "NSW"),
        reading(3, 14, "EUCLA", D(2023, 1, 2), "SA"),
        reading(4, 14, "EUCLA ", D(2023, 1, 2), "SA"),
        reading(5, 14, None, D(2023, 1, 3), "SA"),
    ]
    pairs = misfiled_df(spark, [("ALBURY AIRPORT", "VIC"), ("EUCLA", "SA")])
    kept = cleaning.exclude_misfiled(readings_df(spark, rows), pairs)
    assert sorted(r.member_index for r in kept.collect()) == [2, 4, 5]
    assert kept.columns == READINGS_SCHEMA.fieldNames()


def test_dedup_then_validate_order(spark):
    rows = [
        # The first copy is faulty, so the valid later copy does not rescue the day.
        reading(1, 14, "ALPHA", D(2023, 5, 1), "VIC", rain=-1.0),
        reading(2, 14, "ALPHA", D(2023, 5, 1), "NSW", rain=2.0),
        # Zeros, all-NULL, equal and negative temperatures, humidity over 100 all pass.
        reading(1, 15, "ALPHA", D(2023, 5, 2), "VIC", rain=0.0, mx=-1.0, mn=-5.0, maximum_relative_humidity=105.0),
        reading(1, 16, "ALPHA", D(2023, 5, 3), "VIC", rain=None, mx=7.0, mn=7.0),
        reading(1, 17, "ALPHA", D(2023, 5, 4), "VIC", rain=0.0, mx=1.0, mn=2.0),
        reading(1, 18, "ALPHA", D(2023, 5, 5), "VIC", solar_radiation=-0.25),
        # A repeated line and a NULL key.
        reading(1, 19, "ALPHA", D(2023, 5, 6), "VIC"),
        reading(1, 19, "ALPHA", D(2023, 5, 6), "VIC"),
        reading(1, 20, None, D(2023, 5, 6), "VIC"),
        # A 2011 file is cut even though its row is dated 2023.
        reading(0, 14, "ALPHA", D(2023, 5, 7), "VIC", path="tables/vic/s/s-201112.csv"),
    ]
    clean = cleaning.clean_observations(readings_df(spark, rows), misfiled_df(spark, []), RUN_DATE)
    assert sorted((r.station_name or "", r.date.day) for r in clean.collect()) == [
        ("", 6), ("ALPHA", 2), ("ALPHA", 3), ("ALPHA", 6),
    ]
    rejected = cleaning.rejected_readings(readings_df(spark, rows), misfiled_df(spark, []))
    reasons = sorted((r.member_index, r.line_no, r.reason) for r in rejected.collect())
    assert reasons == [
        (0, 14, "file_year"), (1, 14, "invalid"), (1, 17, "invalid"), (1, 18, "invalid"),
        (1, 19, "duplicate"), (2, 14, "duplicate"),
    ]


def test_monthly_average_of_the_sample_file(spark):
    rows = [
        ("ALPHA FIELD", D(2023, 10, 1), 4.0, 0.0, None, 24.0, 10.0, 90.0, 30.0, 5.0, 18.0, "VIC", RUN_DATE),
        ("ALPHA FIELD", D(2023, 10, 2), 2.0, 3.0, None, 18.0, 12.0, 100.0, 50.0, 3.0, None, "VIC", RUN_DATE),
    ]
    out = monthly_average(spark.createDataFrame(rows, STAGED_SCHEMA), RUN_DATE).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.avg_evapo_transpiration, r.avg_rain_fall, r.avg_pan_evaporation, r.avg_var_temperature) == (3.0, 1.5, None, 10.0)
    assert (r.avg_max_rel_humidity, r.avg_min_rel_humidity, r.avg_10m_wind_speed, r.avg_solar_radiation) == (95.0, 40.0, 4.0, 18.0)


def staged_row(name, day, state="VIC", rain=1.0, load=RUN_DATE):
    return (name, day, 1.0, rain, 1.0, 20.0, 10.0, 50.0, 40.0, 3.0, 10.0, state, load)


def test_insert_only_merge_is_idempotent(spark):
    wh = Warehouse(spark, fresh_folder(spark, "test-merge"))
    first = spark.createDataFrame(
        [staged_row("A", D(2023, 1, 1)), staged_row(None, D(2023, 1, 2)), staged_row("B", None)], STAGED_SCHEMA
    )
    merge.merge_observations(wh, first)
    merge.merge_observations(wh, first)
    assert wh.read("staged_observations").count() == 3
    # A correction is ignored, a late row for a new day and a new year are added.
    second = spark.createDataFrame(
        [staged_row("A", D(2023, 1, 1), rain=9.0), staged_row("A", D(2022, 12, 31)), staged_row("C", D(2024, 3, 1))],
        STAGED_SCHEMA,
    )
    merge.merge_observations(wh, second)
    table = wh.read("staged_observations")
    assert table.count() == 5
    assert table.filter((F.col("station_name") == "A") & (F.col("date") == D(2023, 1, 1))).first().rain == 1.0
    assert sorted(r.year for r in table.select("year").distinct().collect() if r.year) == [2022, 2023, 2024]


def test_station_merge_keeps_first_line(spark):
    wh = Warehouse(spark, fresh_folder(spark, "test-stations"))
    batch = spark.createDataFrame(
        [
            ("s3://b/x_2024-01-01.tgz", 2, "000001", "VIC", "1", "A", None, 1.0, 1.0, RUN_DATE),
            ("s3://b/x_2024-01-01.tgz", 1, "000001", "VIC", "1", "A", None, 2.0, 2.0, RUN_DATE),
            ("s3://b/x_2024-01-01.tgz", 3, None, "VIC", "1", "B", None, 2.0, 2.0, RUN_DATE),
        ],
        "archive_uri string, line_no int, station_id string, state string, district_code string, "
        "station_name string, station_since date, latitude double, longitude double, load_date date",
    )
    merge.merge_stations(wh, batch)
    merge.merge_stations(wh, batch)
    rows = wh.read("station_register", STATION_SCHEMA).collect()
    assert [(r.station_id, r.latitude) for r in rows] == [("000001", 2.0)]


def brute_runs(days):
    days = sorted(days)
    runs, start = [], None
    for a, b in itertools.zip_longest(days, days[1:]):
        start = start or a
        if b is None or (b - a).days != 1:
            runs.append((start, a))
            start = None
    return runs


def test_runs_cross_year_boundaries(spark):
    base = D(2019, 12, 20)
    picked = [base + dt.timedelta(days=i) for i in range(0, 800) if (i // 37) % 3 != 1 and i % 101 != 5]
    df = spark.createDataFrame([("S", "VIC", d) for d in picked], "station_name string, state string, date date")
    got = sorted((r.start_date, r.end_date) for r in series.consecutive_runs(df, 1).collect())
    assert got == brute_runs(picked)
    gaps = sorted((r.gap_start, r.gap_end, r.days) for r in series.observation_gaps(df).collect())
    expected = [
        (a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1)
        for a, b in zip(sorted(picked), sorted(picked)[1:]) if (b - a).days > 1
    ]
    assert gaps == expected


def test_components_match_union_find(spark):
    edges = [("1", "A"), ("2", "A"), ("2", "B"), ("3", "B"), ("4", "C"), ("5", "D"), ("6", "D"), ("7", "E"), ("6", "E")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for i, v in edges:
        find(i)
        if v in by_value:
            a, b = find(i), find(by_value[v])
            parent[max(a, b)] = min(a, b)
        by_value.setdefault(v, i)
    expected = {i: find(i) for i, _ in edges}
    df = spark.createDataFrame(edges, "id string, value string")
    got = {r.id: r.group_id for r in shared_value_components(df).collect()}
    assert got == expected


def test_reassemble_keeps_temperature_keys_only(spark):
    staged = spark.createDataFrame([staged_row("A", D(2023, 1, 1)), staged_row("A", D(2023, 2, 1))], STAGED_SCHEMA)
    families = all_family_rows(staged, RUN_DATE)
    families["rain"] = families["rain"].filter(F.month("date") == 1)
    families["temperature"] = families["temperature"].filter(F.month("date") == 2).unionByName(
        families["temperature"].filter(F.month("date") == 2)
    )
    wide = reassemble(families).collect()
    assert len(wide) == 2 and all(r.rain is None and r.date.month == 2 for r in wide)


def test_tasks_that_join_families_hold_a_bounded_number_of_days(spark, monkeypatch):
    monkeypatch.setattr(family_operators, "ROWS_PER_JOIN", 20, raising=False)
    rows = [staged_row(name, D(2023, 1, 1 + day)) for name in "ABCDEFGHIJ" for day in range(20)]
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    parts = [len(part) for part in reassemble(all_family_rows(staged, RUN_DATE)).rdd.glom().collect()]
    assert sum(parts) == 200 and len(parts) == 11 and max(parts) < 60


def test_run_date_defaults_to_melbourne_calendar():
    from zoneinfo import ZoneInfo

    from stationlake.session import melbourne_today, resolve_run_date

    now = dt.datetime.now(ZoneInfo("Australia/Melbourne")).date()
    assert melbourne_today() in (now, now + dt.timedelta(days=1))
    assert resolve_run_date("2024-02-29") == D(2024, 2, 29)
    assert resolve_run_date(D(2020, 1, 1)) == D(2020, 1, 1)


def test_written_files_are_clustered_by_station_and_date(spark):
    import glob

    import pyarrow.parquet as pq

    wh = Warehouse(spark, fresh_folder(spark, "test-cluster"))
    rows = [staged_row(f"S{i % 7}", D(2023, 1 + i % 12, 1 + i % 28)) for i in range(300)]
    wh.replace(spark.createDataFrame(rows, STAGED_SCHEMA).repartition(3), "t", None)
    for path in glob.glob(wh.path("t").removeprefix("file:") + "/*.parquet"):
        keys = [(r["station_name"], r["date"]) for r in pq.read_table(path).to_pylist()]
        assert keys == sorted(keys)


def test_hot_key_holding_a_third_of_rows(spark):
    from helpers import data_dir
    from stationlake.sources import tables

    readings = tables.readings(spark, data_dir("sf0.01"))
    n = readings.count()
    # Made-up hot key: one station-day re-sent in many files, half as many rows again as the feed.
    hot = (
        spark.range(n // 2)
        .select(
            (F.col("id") + 10_000_000).alias("member_index"),
            F.lit("tables/vic/hot/hot-202301.csv").alias("member_path"),
            F.lit(14).alias("line_no"),
            F.lit("HOT STATION").alias("station_name"),
            F.lit(D(2023, 1, 5)).alias("date"),
            *[F.lit(1.0).alias(m) for m in MEASUREMENTS],
            F.lit("VIC").alias("state"),
        )
    )
    feed = readings.unionByName(hot)
    kept = cleaning.dedup_keep_first(feed).filter(F.col("station_name") == "HOT STATION").collect()
    assert [r.member_index for r in kept] == [10_000_000]
    rejected = cleaning.rejected_readings(feed, misfiled_df(spark, []))
    hot_reasons = rejected.filter(F.col("station_name") == "HOT STATION").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in hot_reasons} == {"duplicate": n // 2 - 1}


def test_one_line_repeated_a_third_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "DUPLICATE_CHUNK", 1000)
    base = [reading(1, 14, "ALPHA", D(2023, 5, 1), "VIC"), reading(2, 14, "BETA", D(2023, 5, 1), "VIC", rain=-1.0)]
    copies = spark.range(4500).select(
        F.lit(3).cast("long").alias("member_index"), F.lit("tables/vic/s/s-202305.csv").alias("member_path"),
        F.lit(14).alias("line_no"), F.lit("GAMMA").alias("station_name"), F.lit(D(2023, 5, 2)).alias("date"),
        *[F.lit(1.0).alias(m) for m in MEASUREMENTS], F.lit("VIC").alias("state"),
    )
    feed = readings_df(spark, base).unionByName(copies)
    rejected = cleaning.rejected_readings(feed, misfiled_df(spark, []))
    counts = {(r.station_name, r.reason): r["count"] for r in rejected.groupBy("station_name", "reason").count().collect()}
    assert counts == {("GAMMA", "duplicate"): 4499, ("BETA", "invalid"): 1}
