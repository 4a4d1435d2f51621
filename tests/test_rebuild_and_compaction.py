"""Rebuilding and compacting tables: no row is lost or repeated, wherever a job stops."""

import datetime as dt
from collections import Counter

import pytest
from helpers import counted, data_dir
from pyspark.sql import functions as F

from stationlake.operators import contents
from stationlake.operators.cleaning import clean_observations
from stationlake.plans.compaction import RowsChanged, compact_family, compact_measurement_tables
from stationlake.plans.rebuild import rebuild_staging_from_snapshots
from stationlake.schemas import FAMILIES, family_columns, family_schema
from stationlake.session import fresh_folder
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse

CUTOFF, DAY = dt.date(2024, 1, 1), dt.date(2025, 1, 15)


def rows_of(wh, family):
    return Counter(tuple(r) for r in wh.read(family, family_schema(family)).select(*family_columns(family)).collect())


def test_compaction_clusters_stations_in_fewer_files(spark):
    got = compact_measurement_tables(spark, data_dir("sf0.001"), run_date=DAY).collect()
    assert {r.table_name for r in got} == set(FAMILIES) and all(r.files_after == 1 <= r.files_before for r in got)
    assert any(r.files_before > 1 for r in got)


def test_compaction_reads_a_table_once_and_finds_lost_rows(spark, monkeypatch):
    wh, read = Warehouse(spark, fresh_folder(spark, "compaction-reads")), Warehouse.read
    days = [("A", dt.date(2023, 1, 1)), ("A", dt.date(2023, 1, 1)), (None, dt.date(2023, 1, 2)), ("B", None), (None, None)]
    table = spark.createDataFrame(days, "station_name string, date date").selectExpr(
        "station_name || date AS record_id", "*", "1.0D AS rain", "'VIC' AS state", "DATE '2025-01-15' AS load_date", "year(date) AS year")
    wh.replace(table.select(*family_columns("rain")), "rain", ["year"])
    wh.replace(table.select(*family_columns("rain")).drop("year").limit(0), "wind_speed/year=2023")
    rows, seen = rows_of(wh, "rain"), []

    def counting(self, *args):
        found, reads = counted(read(self, *args))
        seen.append(reads)
        return found

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "read", counting)
        assert sorted(r[1:3] for r in compact_family(wh, "rain") if r[1]) == [(2023, 3)]
    assert [s.value for s in seen] == [len(days)] and rows_of(wh, "rain") == rows
    assert compact_family(wh, "wind_speed") == []
    with monkeypatch.context() as patch, pytest.raises(RowsChanged):
        patch.setattr(type(table), "sortWithinPartitions", lambda self, *_: self.filter("station_name = 'A'"))
        compact_family(wh, "rain")
    assert rows_of(wh, "rain") == rows


def test_one_changed_value_and_one_repeated_row_are_found(spark):
    from stationlake.operators.contents import differing_keys

    rows = [(f"S{i % 9}", dt.date(2020 + i % 3, 1, 1 + i % 28), float(i), 2020 + i % 3) for i in range(500)]
    schema = "station_name string, date date, rain double, year int"
    table, columns, keys = spark.createDataFrame(rows, schema), ["station_name", "date", "rain"], ["station_name", "date"]
    assert differing_keys(table, table.repartition(3), columns, keys).count() == 0
    changed = spark.createDataFrame([(*rows[0][:2], -1.0, rows[0][3]), *rows[1:], rows[7]], schema)
    got = {(r.station_name, r.date): r.difference for r in differing_keys(table, changed, columns, keys).collect()}
    assert got == {rows[0][:2]: "values", rows[7][:2]: "repeats"}


def test_rows_of_months_without_differences_are_not_compared_one_by_one(spark, monkeypatch):
    """Every January day of 60 stations differs, and nothing in the other months."""
    branches = []
    monkeypatch.setattr(contents, "broadcast_if_small", lambda df, *_: branches.append(df.count()) or df)
    days = spark.range(60 * 365).selectExpr(
        "cast(id % 60 AS string) AS station_name", "date_add(DATE '2023-01-01', cast(id div 60 AS int)) AS date", "2023 AS year", "1.0D AS rain")
    other = days.withColumn("rain", F.when(F.month("date") == 1, 2.0).otherwise(F.col("rain")))
    found = contents.differing_keys(days, other, ["station_name", "date", "rain"], ["station_name", "date"])
    assert found.count() == found.filter("month(date) = 1 AND difference = 'values'").count() == 60 * 31
    assert branches == [60]


def test_tables_are_read_once_when_equal_and_twice_when_not(spark):
    days = [(None, None, 1.0), (None, dt.date(2023, 1, 1), 2.0), ("A", None, 3.0), ("A", dt.date(2023, 1, 1), None), ("B", dt.date(2024, 1, 1), 5.0)]
    rows = [(*d, d[1] and d[1].year) for d in days]
    for changed, differing, reads in ([], set(), 1), (rows[:2], {rows[0][:2], rows[1][:2]}, 2):
        (left, left_rows), (right, right_rows) = (counted(spark.createDataFrame(r, "station_name string, date date, rain double, year int")) for r in (rows, rows + changed))
        found = contents.differing_keys(left, right, ["station_name", "date", "rain"], ["station_name", "date"]).collect()
        assert {(r.station_name, r.date) for r in found} == differing and all(r.difference == "repeats" for r in found)
        assert (left_rows.value, right_rows.value) == (reads * len(rows), reads * len(rows + changed))
