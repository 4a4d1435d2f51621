"""Jobs over the landing listing and the archive members, each `(spark, folder) -> DataFrame`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.staging import QUARANTINE
from stationlake.schemas import MIN_FILE_YEAR
from stationlake.session import fresh_folder, resolve_run_date, written
from stationlake.sources import archives, observation_files, snapshots, station_list, tables
from stationlake.sources.warehouse import Warehouse

_SNAPSHOTS_SQL = """
WITH listed AS (
  SELECT bucket, object_uri, object_key, size_bytes, last_modified,
         try_strptime(regexp_extract(object_key, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tgz$', 1), '%Y-%m-%d')::DATE AS snapshot_date
  FROM landed_objects
), snaps AS (
  SELECT bucket, object_uri, object_key, snapshot_date, max(size_bytes) AS size_bytes,
         max(last_modified) AS last_modified
  FROM listed WHERE snapshot_date IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY snapshot_date DESC, object_key, object_uri) AS snapshot_rank
  FROM snaps
)"""


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing bucket, the snapshot whose name carries the newest date."""
    return snapshots.latest_snapshot(tables.landed(spark, folder))


LATEST_SNAPSHOT_SQL = _SNAPSHOTS_SQL + "\nSELECT bucket, object_uri, snapshot_date FROM ranked WHERE snapshot_rank = 1"


def snapshot_lifecycle(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """Snapshots old enough to archive or delete, keeping the newest per bucket."""
    return snapshots.snapshot_lifecycle(tables.landed(spark, folder), keep)


SNAPSHOT_LIFECYCLE_SQL = _SNAPSHOTS_SQL + """
SELECT bucket, object_uri, snapshot_date, CAST(snapshot_rank AS INTEGER) AS snapshot_rank, size_bytes
FROM ranked WHERE snapshot_rank > 1"""


def snapshot_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets whose upload times contradict the dates in snapshot names."""
    return snapshots.snapshot_order_conflicts(tables.landed(spark, folder))


SNAPSHOT_ORDER_CONFLICTS_SQL = _SNAPSHOTS_SQL + """
SELECT a.bucket, a.object_uri AS older_uri, b.object_uri AS newer_uri, a.snapshot_date AS older_date,
  b.snapshot_date AS newer_date, a.last_modified AS older_modified, b.last_modified AS newer_modified
FROM snaps a JOIN snaps b ON a.bucket = b.bucket AND a.snapshot_date < b.snapshot_date
  AND a.last_modified > b.last_modified"""


def archive_member_catalog(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Every archive member classified, with state folder, file year and inclusion."""
    return archives.member_catalog(tables.archive_entries(spark, folder), min_year)


_CATALOG_SQL = """
WITH c AS (
  SELECT member_index, archive_uri, member_path,
    CASE WHEN member_path LIKE '%.csv' THEN 'observations' WHEN member_path LIKE '%.txt' THEN 'stations'
         ELSE 'other' END AS kind,
    octet_length(content) AS size_bytes
  FROM archive_entries
), y AS (
  SELECT *, CASE WHEN kind = 'observations' THEN upper(split_part(member_path, '/', 2)) END AS state,
    CASE WHEN kind = 'observations' AND regexp_full_match(left(right(member_path, 10), 4), '[0-9]{4}')
         THEN CAST(left(right(member_path, 10), 4) AS INTEGER) END AS file_year
  FROM c
)"""

ARCHIVE_MEMBER_CATALOG_SQL = _CATALOG_SQL + """
SELECT member_index, archive_uri, member_path, kind, state, file_year,
  kind = 'stations' OR (kind = 'observations' AND coalesce(file_year >= 2012, false)) AS included,
  CAST(size_bytes AS BIGINT) AS size_bytes
FROM y"""


def read_observation_files(
    spark: SparkSession,
    folder: str,
    run_date: dt.date | None = None,
    min_year: int = MIN_FILE_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Typed observation rows parsed from the included CSV members.

    Lines that can't be parsed give no row; they are set aside, with why, in the
    `malformed_lines` table of `warehouse` (a fresh one by default), in the
    folder of the run date. Files are parsed once for both.
    """
    run_date = resolve_run_date(run_date)
    warehouse = warehouse or Warehouse(spark, fresh_folder(spark, "observation-files"))
    parsed = written(observation_files.parsed_observation_lines(tables.archive_entries(spark, folder), min_year), "parsed-lines")
    warehouse.replace(observation_files.malformed_lines(parsed), f"{QUARANTINE}/load_date={run_date.isoformat()}")
    return observation_files.observation_rows(parsed, run_date)


def malformed_line_quarantine(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Data lines of the included CSV members that cannot be parsed, with why."""
    return observation_files.malformed_line_quarantine(tables.archive_entries(spark, folder), min_year)


def read_station_list(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Each archive's fixed-width station list as typed station rows."""
    return station_list.read_station_list(tables.archive_entries(spark, folder), resolve_run_date(run_date))


def station_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids repeated within one station list, and whether their lines disagree."""
    parsed = station_list.read_station_list(tables.archive_entries(spark, folder), resolve_run_date(None))
    return station_list.station_id_conflicts(parsed)


def snapshot_member_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Files added, removed or changed in each bucket's newest snapshot."""
    ranked = snapshots.ranked_snapshots(tables.landed(spark, folder))
    return archives.snapshot_member_diff(ranked, tables.archive_entries(spark, folder))


SNAPSHOT_MEMBER_DIFF_SQL = _SNAPSHOTS_SQL + """
, with_members AS (
  SELECT * FROM ranked WHERE object_uri IN (SELECT archive_uri FROM archive_entries)
), newest AS (
  SELECT bucket, object_uri AS newest_uri FROM ranked WHERE snapshot_rank = 1
), previous AS (
  SELECT bucket, object_uri AS previous_uri FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY snapshot_date DESC, object_key, object_uri) AS n
    FROM with_members WHERE snapshot_rank > 1) WHERE n = 1
), pairs AS (SELECT * FROM newest JOIN previous USING (bucket)
), last_members AS (
  SELECT archive_uri, member_path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY archive_uri, member_path ORDER BY member_index DESC) AS n
    FROM archive_entries) WHERE n = 1
), n AS (
  SELECT p.bucket, p.newest_uri, p.previous_uri, m.member_path, m.content
  FROM pairs p JOIN last_members m ON m.archive_uri = p.newest_uri
), o AS (
  SELECT p.bucket, p.newest_uri, p.previous_uri, m.member_path, m.content
  FROM pairs p JOIN last_members m ON m.archive_uri = p.previous_uri
)
SELECT coalesce(n.bucket, o.bucket) AS bucket, coalesce(n.newest_uri, o.newest_uri) AS newest_uri,
  coalesce(n.previous_uri, o.previous_uri) AS previous_uri, coalesce(n.member_path, o.member_path) AS member_path,
  CASE WHEN o.member_path IS NULL THEN 'added' WHEN n.member_path IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL OUTER JOIN o ON n.bucket = o.bucket AND n.member_path = o.member_path
WHERE o.member_path IS NULL OR n.member_path IS NULL OR n.content <> o.content"""


def snapshot_ingest_stats(spark: SparkSession, folder: str, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Per archive: members by kind, bytes, and parsed and malformed data lines.

    One aggregate over the member catalog and one over the parsed lines, both
    partial before their shuffles, joined on archive_uri.
    """
    entries = tables.archive_entries(spark, folder)
    cat = archives.member_catalog(entries, min_year)
    per_archive = cat.groupBy("archive_uri").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("kind") == "observations").alias("csv_members"),
        F.count_if(F.col("kind") == "stations").alias("station_lists"),
        F.count_if((F.col("kind") == "observations") & F.col("included")).alias("included_csv"),
        F.sum("size_bytes").cast("long").alias("content_bytes"),
    )
    parsed = observation_files.parsed_observation_lines(entries, min_year)
    per_lines = parsed.groupBy(F.col("archive_uri").alias("_uri")).agg(
        F.count_if(F.col("reason").isNull()).alias("parsed_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed_lines"),
    )
    joined = per_archive.join(per_lines, per_archive["archive_uri"] == per_lines["_uri"], "left")
    return joined.select(
        "archive_uri", "members", "csv_members", "station_lists", "included_csv", "content_bytes",
        F.coalesce("parsed_lines", F.lit(0)).cast("long").alias("parsed_lines"),
        F.coalesce("malformed_lines", F.lit(0)).cast("long").alias("malformed_lines"),
    )
