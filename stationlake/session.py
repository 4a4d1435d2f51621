"""Session settings, the shared work folder and the run date."""

from __future__ import annotations

import datetime as dt
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import RUN_DATE_TIME_ZONE

# Settings every job relies on. AQE re-plans joins and coalesces or splits
# shuffle partitions at run time; the session time zone keeps date arithmetic
# independent of the host.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "stationlake", **conf: str) -> SparkSession:
    """A session with the job settings; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, as named by `spark.checkpoint.dir`.

    Written intermediate tables and checkpoints go there so that a lost
    executor never takes data with it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` as a Parquet table of its own in the shared folder.

    Later steps read the table instead of computing `df` again, and a lost
    executor takes none of it with it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def melbourne_today() -> dt.date:
    """Today's calendar date where the feed is operated."""
    return dt.datetime.now(ZoneInfo(RUN_DATE_TIME_ZONE)).date()


def resolve_run_date(run_date: dt.date | str | None) -> dt.date:
    if run_date is None:
        return melbourne_today()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date
