"""Compaction of measurement tables.

Every load leaves small files in each year it touches. Compaction writes a year's
rows into as few files as their size needs, the rows of one station together and
in order of date, and swaps the partitions in once their rows have been compared
with the old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.models import new_warehouse
from stationlake.plans.refresh import load_in_two_steps
from stationlake.schemas import FAMILIES, family_columns, family_schema
from stationlake.session import resolve_run_date
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse

FILE_BYTES = 256 << 20
RESULT = "table_name string, year int, row_count long, files_before long, files_after long"


class RowsChanged(RuntimeError):
    """The rewritten partitions don't hold the rows of the old ones; the table was left as it is."""


def _sums(table: DataFrame) -> list[Column]:
    """Number of rows and sum of their hashes."""
    hashes = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("n"), F.coalesce(hashes, F.lit(0)).alias("hashes")]


def compact_family(wh: Warehouse, family: str, file_bytes: int = FILE_BYTES) -> list[tuple]:
    """Rewrite all yearly partitions of a family table; one (table_name, year, row_count, files_before, files_after) each.

    No year gets more files than it had. Only one job may write to the table at a time.
    """
    before = {_year(folder): files for folder, files in wh.partition_files(family).items()}
    table = wh.read(family, family_schema(family)).select(*family_columns(family))
    if not before:
        return []
    wanted = F.create_map(*[F.lit(x) for year, (files, size) in before.items() for x in (year or 0, max(1, min(files, -(-size // file_bytes))))])
    # Rows without a station need not lie together.
    piece = F.pmod(F.xxhash64(F.coalesce("station_name", F.col("date").cast("string"))), F.element_at(wanted, F.coalesce("year", F.lit(0))))
    folder, read = wh.swap_folder(family), Observation()
    (
        table.observe(read, *_sums(table)).withColumn("piece", piece).repartition("year", "piece").drop("piece")
        .sortWithinPartitions("year", "station_name", "date").write.partitionBy("year").parquet(f"{folder}/new")
    )
    new = wh.spark.read.schema(family_schema(family)).parquet(f"{folder}/new").select(*table.columns)
    years = new.groupBy("year").agg(*_sums(new)).collect()
    stored = {"n": sum(r.n for r in years), "hashes": sum(int(r.hashes) for r in years)}
    # An empty table has no sums, and rows that were read again after a failure count twice: only the table itself proves a difference.
    if not (years and stored == read.get) and stored != table.agg(*_sums(table)).first().asDict():
        raise RowsChanged(family)
    wh.swap(family, folder)
    after = {_year(folder): files for folder, (files, _) in wh.partition_files(family).items()}
    return [(family, r.year, r.n, before[r.year][0], after[r.year]) for r in years]


def _year(folder: str) -> int | None:
    value = folder.split("=", 1)[1]
    return int(value) if value.lstrip("-").isdigit() else None


def compact_measurement_tables(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1), run_date: dt.date | None = None
) -> DataFrame:
    """Compact the seven family tables after two loads from the folder's staging table have filled them."""
    run_date, staged = resolve_run_date(run_date), tables.staged(spark, folder)
    wh = new_warehouse(spark, "compaction")
    for family in FAMILIES:
        load_in_two_steps(wh, staged, family, cutoff, run_date)
    return spark.createDataFrame([row for family in FAMILIES for row in compact_family(wh, family)], RESULT)
