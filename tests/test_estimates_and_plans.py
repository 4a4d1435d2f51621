"""Approximate reports within their error bounds, and the physical plans the jobs produce."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from stationlake.operators.cleaning import dedup_keep_first
from stationlake.operators.merge import staged_target
from stationlake.plans import models, quality, reports
from stationlake.schemas import FAMILIES
from stationlake.session import fresh_folder
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse


def test_approx_distinct_stations_within_bound(spark):
    folder = data_dir("sf0.01")
    staged = tables.staged(spark, folder).filter(F.col("station_name").isNotNull() & F.col("date").isNotNull())
    exact = {
        (r.state, r.year, r.month): r.n
        for r in staged.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count_distinct("station_name").alias("n"))
        .collect()
    }
    got = {(r.state, r.year, r.month): r.approx_stations for r in reports.approx_distinct_stations(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)


def test_approx_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    rows = pq.read_table(f"{folder}/staged_observations.parquet").to_pandas()
    rows = rows.drop(columns=["load_date"]).drop_duplicates()
    rows = rows[rows["date"].notna() & rows["maximum_temperature"].notna()]
    rows["year"] = rows["date"].map(lambda d: d.year)
    rows["month"] = rows["date"].map(lambda d: d.month)
    groups = {k: sorted(g["maximum_temperature"]) for k, g in rows.groupby(["state", "year", "month"])}
    for r in reports.approx_temperature_quantiles(spark, folder).collect():
        values = groups[(r.state, r.year, r.month)]
        n = len(values)
        assert r.n_values == n
        for p, v in ((0.5, r.p50_max_temperature), (0.9, r.p90_max_temperature)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    folder = data_dir("odd")
    r = tables.readings(spark, folder)
    n = r.count()
    counts = {x.station_name: x.c for x in r.groupBy("station_name").agg(F.count(F.lit(1)).alias("c")).collect() if x.station_name}
    got = {x.station_name: x.approx_rows for x in reports.heavy_hitter_stations(spark, folder).collect()}
    assert all(name in got for name, c in counts.items() if c >= 0.01 * n)
    assert all(counts[name] >= 0.009 * n and abs(got[name] - counts[name]) <= 0.001 * n for name in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_trims_each_key_before_the_shuffle(spark):
    plan = _plan(dedup_keep_first(tables.readings(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan


def test_monthly_averages_from_families_broadcast_no_family(spark):
    plan = _plan(models.monthly_average_from_families(spark, data_dir("sf0.001")))
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") >= 6


def test_each_family_is_shuffled_once_to_be_rejoined(spark):
    plan = _plan(models.reassemble_families(spark, data_dir("sf0.001")))
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == len(FAMILIES)


def test_record_keys_are_counted_without_another_shuffle(spark):
    plan = _plan(quality.check_unique_record_id(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == len(FAMILIES)


def test_the_quality_report_counts_record_keys_without_another_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, *_: plans.append(_plan(df)))
    monkeypatch.setattr(Warehouse, "read", lambda self, *_: None)
    quality.quality_report(spark, data_dir("sf0.001"))
    # Each family by station-day and by year; the monthly averages by row, by month and by year.
    assert [p.count("Exchange hashpartitioning") for p in plans] == [2 * len(FAMILIES) + 3]


def test_year_filter_prunes_partitions(spark):
    folder = data_dir("sf0.001")
    path = fresh_folder(spark, "test-pruning")
    tables.staged(spark, folder).withColumn("year", F.year("date")).write.partitionBy("year").parquet(path)
    pruned = staged_target(spark.read.parquet(path), [2023])
    plan = _plan(pruned)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark):
    df = reports.heavy_hitter_stations(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<station_name:string>" in plan


@pytest.mark.parametrize(
    "job",
    [reports.yearly_station_summary, reports.observation_gaps, reports.wettest_days_top_k],
)
def test_no_python_in_report_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def _staged_with(spark, rows):
    from stationlake.schemas import STAGED_SCHEMA

    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_anomaly_flags_find_a_planted_reading(spark, monkeypatch):
    import datetime as dt

    from stationlake.plans import reports as rep

    # Made-up station: thirty Januaries of mild days, one of them with a 60 degree maximum.
    rows = []
    for year in range(1990, 2020):
        for day in range(1, 29):
            mx = 25.0 + (day % 5) + (35.0 if (year, day) == (2005, 14) else 0.0)
            rows.append(("PLANTED", dt.date(year, 1, day), 5.0, 1.0, 6.0, mx, 12.0, 80.0, 40.0, 3.0, 20.0, "VIC",
                         dt.date(2020, 2, 1)))
    staged = _staged_with(spark, rows)
    monkeypatch.setattr(rep.tables, "staged", lambda s, f: staged)
    flags = rep.reading_anomaly_flags(spark, "unused").collect()
    flagged = {(r.date, tuple(r.seasonal_outliers), r.temperature_jump) for r in flags}
    assert (dt.date(2005, 1, 14), ("maximum_temperature",), True) in flagged
    assert all(r.date in (dt.date(2005, 1, 14), dt.date(2005, 1, 15)) for r in flags)
