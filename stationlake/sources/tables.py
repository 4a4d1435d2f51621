"""Reading the landed and staged tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "weather_readings",
    "staged_observations",
    "station_register",
    "landed_objects",
    "archive_entries",
    "landed_archives",
    "misfiled_stations",
    "station_lists",
    "regional_readings",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of `folder`, stored as `<name>.parquet`.

    The scan is lazy: Catalyst prunes its columns and pushes filters into the
    Parquet reader for whatever the caller selects.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_readings")


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_observations")


def register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_register")


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_objects")


def archive_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_entries")


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_archives")


def misfiled(spark: SparkSession, folder: str) -> DataFrame:
    """(station_name, state) pairs whose rows are misfiled copies."""
    return read_table(spark, folder, "misfiled_stations")


def station_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all dated station lists."""
    return read_table(spark, folder, "station_lists")


def regional(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings of the second feed, which has station names of its own."""
    return read_table(spark, folder, "regional_readings")
