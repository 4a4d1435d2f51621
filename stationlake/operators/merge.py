"""Insert-only merges into the warehouse.

A merge appends the batch rows whose key the target does not hold yet and
never updates or deletes. Because the new rows are found by an anti join
against what the table holds at the start of the run, a rerun after a stop
part-way through the writes appends exactly the rows still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import passes_validation, unused_name
from stationlake.operators.joins import anti_join_null_safe
from stationlake.schemas import (
    MEASUREMENTS,
    OBSERVATION_KEY,
    SOURCE_ORDER,
    STAGED_SCHEMA,
    STATION_COLUMNS,
    STATION_SCHEMA,
    STORED_STAGED_COLUMNS,
    with_year,
)
from stationlake.sources.warehouse import Warehouse

# More distinct years than this in one batch disables the target-scan pruning.
MAX_PRUNED_YEARS = 1000


def with_year_column(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def batch_years(batch: DataFrame) -> list[int] | None:
    """Distinct years of a batch (a handful of values), or None when unbounded."""
    years = batch.select(F.year("date").alias("y")).distinct().limit(MAX_PRUNED_YEARS + 1).collect()
    if len(years) > MAX_PRUNED_YEARS:
        return None
    return [r.y for r in years]


def staged_target(target: DataFrame, years: list[int] | None) -> DataFrame:
    """The part of a year-partitioned table a batch of `years` can collide with.

    The filter is on the partition column, so whole year folders are pruned
    from the scan; the NULL-year partition is always kept because NULL dates
    match NULL dates.
    """
    if years is None:
        return target
    known = [y for y in years if y is not None]
    return target.filter(F.col("year").isin(known) | F.col("year").isNull())


def observation_delta(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose (station_name, date) no target row has, NULL equal to NULL."""
    return with_year_column(anti_join_null_safe(batch, target.select(*OBSERVATION_KEY), OBSERVATION_KEY)).select(
        *STORED_STAGED_COLUMNS
    )


def merge_observations(
    wh: Warehouse, batch: DataFrame, table: str = "staged_observations", years: list[int] | None = None
) -> None:
    """Append the batch's new station-days to the year-partitioned staging table.

    `years`, a superset of the batch's years, limits the target scan to those
    year partitions. Callers pass it when it is cheap to know (read from a
    written batch, or from the raw feed's dates); without it the whole target
    is scanned, which reads only the two key columns and the partition column
    and costs less than computing the batch a second time.
    """
    target = wh.read(table, with_year(STAGED_SCHEMA))
    delta = observation_delta(batch, staged_target(target, years))
    wh.append(delta, table, ["year"])


def first_station_rows(stations: DataFrame) -> DataFrame:
    """Per station_id, the first line in (archive_uri, line_no) order; NULL ids dropped."""
    w = Window.partitionBy("station_id").orderBy("archive_uri", "line_no")
    return (
        stations.filter(F.col("station_id").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .filter("_n = 1")
        .select(*STATION_COLUMNS)
    )


def station_delta(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch stations whose id the target does not hold (plain equality)."""
    return first_station_rows(batch).join(target.select("station_id"), "station_id", "left_anti").select(
        *STATION_COLUMNS
    )


def merge_stations(wh: Warehouse, batch: DataFrame, table: str = "station_register") -> None:
    wh.append(station_delta(batch, wh.read(table, STATION_SCHEMA)), table)


def ignored_corrections(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Station-days where the batch's values differ from the loaded row.

    Identical staged rows count once. `changed` names the differing columns
    in table order; NULL against a value differs, two NULLs are equal.
    """
    compared = MEASUREMENTS + ["state"]
    s = staged.filter(F.col("station_name").isNotNull()).select(
        "station_name", "date", *compared, "load_date"
    ).distinct()
    b = batch.filter(F.col("station_name").isNotNull()).select(
        F.col("station_name").alias("_bn"), F.col("date").alias("_bd"),
        *[F.col(c).alias(f"_b_{c}") for c in compared],
    )
    pairs = s.join(b, (s["station_name"] == b["_bn"]) & (s["date"] == b["_bd"]))
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in compared]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (
        pairs.select("station_name", "date", F.col("load_date").alias("staged_load_date"), changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def replayed_merges(rows: DataFrame, order: list[str]) -> DataFrame:
    """What insert-only merges of many batches, one after the other, leave in an empty table.

    `rows` are the batches' observation rows before dedup and validation; `order`
    names the columns that put the batches in order, the last of which tells them
    apart. Every batch offers its first row of each station-day if that row is
    valid, and the table keeps the first offer. All merges are one pass over rows
    clustered by station-day: no batch waits for another.
    """
    day = Window.partitionBy(*OBSERVATION_KEY).orderBy(*order, *SOURCE_ORDER)
    batch = F.col(order[-1])
    offered = unused_name(rows, "offered")
    offers = rows.withColumn(offered, ~batch.eqNullSafe(F.lag(batch).over(day)) & passes_validation()).filter(offered)
    return offers.withColumn(offered, F.row_number().over(day)).filter(F.col(offered) == 1).drop(offered)


def replayed_stations(stations: DataFrame, order: list[str]) -> DataFrame:
    """The first line of every station id over all lists, in the order of the columns `order` and then of lines."""
    place = unused_name(stations, "place")
    lines = Window.partitionBy("station_id").orderBy(*order, "line_no")
    return stations.filter("station_id IS NOT NULL").withColumn(place, F.row_number().over(lines)).filter(F.col(place) == 1).drop(place)
