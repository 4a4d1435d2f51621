"""Rebuilding the staging tables from the snapshots that are still kept.

The result is what one monthly load after the other would have left: insert-only,
oldest snapshot first. All snapshots are parsed together and their merges are
replayed in one pass, so the work grows with the files and not with the number of
loads times the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.cleaning import exclude_misfiled
from stationlake.operators.merge import replayed_merges, replayed_stations, with_year_column
from stationlake.plans.models import new_warehouse
from stationlake.plans.staging import QUARANTINE, STAGING, STATIONS, MissingStationList
from stationlake.schemas import MIN_FILE_YEAR, STAGED_SCHEMA, STATION_COLUMNS, STORED_STAGED_COLUMNS, with_year
from stationlake.session import melbourne_today, written
from stationlake.sources import observation_files, station_list, tables
from stationlake.sources.snapshots import snapshot_date
from stationlake.sources.warehouse import Warehouse

ORDER = ["load_date", "archive_uri"]


def rebuild_staging(wh: Warehouse, entries: DataFrame, misfiled: DataFrame, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Replace the staging, station and quarantine tables of `wh` by a replay of all snapshots in `entries`.

    Archives without a valid date in their name are ignored. A snapshot without a
    station list stops the job before it writes to a table. Each table is
    replaced whole, so a run that stopped is made good by running it again.
    """
    loaded = snapshot_date("archive_uri")
    members = entries.filter(loaded.isNotNull())
    lists = members.groupBy("archive_uri").agg(F.count_if(F.col("member_path").endswith(".txt")).alias("lists"))
    lacking, first = lists.filter("lists = 0").agg(F.count(F.lit(1)), F.min("archive_uri")).first()
    if lacking:
        raise MissingStationList(f"{lacking} snapshots without a station list, the first is {first}")

    parsed = written(observation_files.parsed_observation_lines(members, min_year), "parsed-lines")
    # The readers stamp one date on all rows; here each row gets its snapshot's.
    today = melbourne_today()
    wh.replace(observation_files.malformed_lines(parsed).withColumn("load_date", loaded), QUARANTINE, ["load_date"])
    rows = exclude_misfiled(observation_files.observation_rows(parsed, today).withColumn("load_date", loaded), misfiled)
    wh.replace(with_year_column(replayed_merges(rows, ORDER)).select(*STORED_STAGED_COLUMNS), STAGING, ["year"])
    stations = station_list.read_station_list(members, today).withColumn("load_date", loaded)
    wh.replace(replayed_stations(stations, ORDER).select(*STATION_COLUMNS), STATIONS)
    return wh.read(STAGING, with_year(STAGED_SCHEMA)).select(*STORED_STAGED_COLUMNS)


def rebuild_staging_from_snapshots(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Rebuild the staging tables in an empty warehouse from the folder's archive members."""
    return rebuild_staging(
        new_warehouse(spark, "rebuild"), tables.archive_entries(spark, folder), tables.misfiled(spark, folder), min_year
    )
