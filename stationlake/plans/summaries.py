"""Long-term temperature quantiles and station counts from stored sketches.

Every load leaves one small row for each state and calendar month: a count, a KLL
sketch of the maximum temperatures and a theta sketch of the station names. Both
kinds of sketch can be merged, so a report over all years reads only these rows,
and observations of earlier loads are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.models import new_warehouse
from stationlake.sources import tables
from stationlake.sources.warehouse import Warehouse

SUMMARIES = "temperature_summaries"
# Size of the quantile sketches; ranks are off by less than 0.5 % of the values.
QUANTILE_SIZE = 800
# Binary logarithm of the names a station sketch holds; up to that many are counted exactly, more within 3 %.
STATIONS_LOG = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarise(observations: DataFrame, *loads: str) -> DataFrame:
    """One summary for each state and calendar month, and for each value of the columns `loads`."""
    return observations.groupBy(*loads, "state", F.month("date").alias("month")).agg(
        F.count("maximum_temperature").alias("n_values"),
        F.kll_sketch_agg_double("maximum_temperature", QUANTILE_SIZE).alias("temperatures"),
        F.theta_sketch_agg("station_name", STATIONS_LOG).alias("stations"),
    )


def add_load(wh: Warehouse, observations: DataFrame, load: str) -> None:
    """Store the summaries of one load, named `load`; running a load again replaces them."""
    wh.replace(summarise(observations), f"{SUMMARIES}/load={load}")


def long_term_report(wh: Warehouse) -> DataFrame:
    """Quantiles of the maximum temperature and number of stations per state and calendar month, over all stored loads."""
    merged = wh.read(SUMMARIES).groupBy("state", "month").agg(
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double(F.when(F.col("n_values") > 0, F.col("temperatures")), QUANTILE_SIZE).alias("temperatures"),
        F.theta_union_agg("stations", STATIONS_LOG).alias("stations"),
    )
    quantiles = [F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("state", "month", "n_values", *quantiles, F.theta_sketch_estimate("stations").alias("approx_stations"))


def long_term_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store summaries of all earlier loads of the staging table, add its latest load, and report from the summaries."""
    staged = tables.staged(spark, folder)
    wh = new_warehouse(spark, "summaries")
    latest = staged.agg(F.max("load_date")).first()[0]
    if latest is None:
        add_load(wh, staged, "none")
        return long_term_report(wh)
    earlier = staged.filter(F.col("load_date") < F.lit(latest)).withColumn("load", F.col("load_date").cast("string"))
    wh.replace(summarise(earlier, "load"), SUMMARIES, ["load"])
    add_load(wh, staged.filter(F.col("load_date") == F.lit(latest)), latest.isoformat())
    return long_term_report(wh)
