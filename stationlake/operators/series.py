"""Each station's series over time: observation gaps, dry spells and breaks.

A station's daily series is split by calendar year before any window is applied,
so a window partition holds at most 366 days whatever the station's size;
runs that cross a year boundary are stitched afterwards on a small table of
per-year boundary pieces (at most two per station and year). No station,
however hot, is ever handled by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.schemas import MEASUREMENTS

SERIES = ["station_name", "state"]


def observation_gaps(days: DataFrame) -> DataFrame:
    """Runs of missing calendar days strictly between a series' first and last day.

    `days`: distinct (station_name, state, date). A gap lies between two
    consecutive observed days more than one day apart. Within a year the next
    day comes from `lead`; across years from the first day of the series'
    next year that has data.
    """
    d = days.withColumn("year", F.year("date"))
    in_year = Window.partitionBy(*SERIES, "year").orderBy("date")
    nxt = d.withColumn("next_date", F.lead("date").over(in_year))
    years = d.groupBy(*SERIES, "year").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    boundary = years.select(
        *SERIES,
        F.col("last_day").alias("date"),
        F.lead("first_day").over(by_year).alias("next_date"),
    )
    pairs = nxt.filter(F.col("next_date").isNotNull()).select(*SERIES, "date", "next_date").unionByName(
        boundary.filter(F.col("next_date").isNotNull())
    )
    return pairs.filter(F.datediff("next_date", "date") > 1).select(
        *SERIES,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("int").alias("days"),
    )


def consecutive_runs(days: DataFrame, min_days: int = 1) -> DataFrame:
    """Maximal runs of consecutive calendar days per series, at least `min_days` long.

    `days`: distinct (station_name, state, date) in the runs. Inside a year,
    consecutive days share `date - row_number`; pieces touching Dec 31 or
    Jan 1 are then merged across years the same way on the piece table.
    """
    d = days.withColumn("year", F.year("date"))
    in_year = Window.partitionBy(*SERIES, "year").orderBy("date")
    grouped = d.withColumn("_grp", F.date_sub("date", F.row_number().over(in_year)))
    pieces = grouped.groupBy(*SERIES, "year", "_grp").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )
    touches = (F.dayofyear("start_date") == 1) | (
        (F.month("end_date") == 12) & (F.dayofmonth("end_date") == 31)
    )
    inner = pieces.filter(~touches).select(*SERIES, "start_date", "end_date")
    edge = pieces.filter(touches).select(*SERIES, "start_date", "end_date")
    # Edge pieces: a new run starts unless the previous piece ends the day before.
    by_start = Window.partitionBy(*SERIES).orderBy("start_date")
    prev_end = F.lag("end_date").over(by_start)
    starts = edge.withColumn(
        "_new", F.when(prev_end == F.date_sub("start_date", 1), F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_run", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = starts.groupBy(*SERIES, "_run").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    ).drop("_run")
    runs = inner.unionByName(stitched)
    runs = runs.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    return runs.filter(F.col("days") >= min_days)


def series_breaks(observations: DataFrame, min_months: int = 24) -> DataFrame:
    """The month after which each station's maximum temperatures shifted most against the rest of its state.

    A station's monthly means are compared with its own mean for the calendar
    month, then with what the state's other stations show that month. `t_max` is
    the standard normal homogeneity statistic of what is left: the larger, the
    surer the break. Exact duplicate rows count once, load stamps ignored.
    Stations with fewer than `min_months` comparable months, or whose difference
    never changes, are left out. A window holds one row per month at most.
    """
    days = observations.filter("station_name IS NOT NULL AND maximum_temperature IS NOT NULL AND date IS NOT NULL")
    means = days.select("date", *SERIES, *MEASUREMENTS).distinct().groupBy(*SERIES, F.trunc("date", "month").alias("month")).agg(
        F.avg("maximum_temperature").alias("mean")
    )
    usual = F.avg("mean").over(Window.partitionBy(*SERIES, F.month("month")))
    unusual = means.select(*SERIES, "month", (F.col("mean") - usual).alias("own"))
    state = unusual.groupBy("state", "month").agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("stations")).filter("stations > 1")
    apart = unusual.join(broadcast_if_small(state), ["state", "month"]).select(
        *SERIES, "month", (F.col("own") - (F.col("total") - F.col("own")) / (F.col("stations") - 1)).alias("apart")
    )
    station = Window.partitionBy(*SERIES)
    so_far = station.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = apart.select(
        *SERIES, "month", F.count(F.lit(1)).over(station).alias("n"), F.avg("apart").over(station).alias("centre"),
        F.stddev_pop("apart").over(station).alias("spread"), F.count(F.lit(1)).over(so_far).alias("k"), F.sum("apart").over(so_far).alias("sum"),
    ).filter((F.col("n") >= min_months) & (F.col("spread") > 1e-6) & (F.col("k") < F.col("n")))
    before = F.col("sum") / F.col("k")
    after = (F.col("n") * F.col("centre") - F.col("sum")) / (F.col("n") - F.col("k"))
    deviation = F.col("k") * ((before - F.col("centre")) / F.col("spread")) ** 2 + (F.col("n") - F.col("k")) * ((after - F.col("centre")) / F.col("spread")) ** 2
    best = series.select(*SERIES, "n", F.struct(deviation.alias("t"), (-F.col("k")).alias("earliest"), "month", (after - before).alias("shift")).alias("cut"))
    return best.groupBy(*SERIES, F.col("n").alias("months")).agg(F.max("cut").alias("cut")).select(
        *SERIES, "months", F.col("cut.t").alias("t_max"), F.col("cut.month").alias("last_month"), F.col("cut.shift").alias("shift")
    )
