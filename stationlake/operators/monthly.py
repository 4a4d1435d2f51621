"""Monthly averages per station."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import date_literal, temperature_range
from stationlake.schemas import MEASUREMENTS, MONTHLY_AVERAGES, MONTHLY_COLUMNS, REPORT_STATES, TEMPERATURE_RANGE


def monthly_average(
    observations: DataFrame,
    run_date: dt.date,
    states: Iterable[str] = REPORT_STATES,
    distinct_rows: bool = True,
) -> DataFrame:
    """Mean of each daily value per (station_name, state, year, month).

    Each average ignores its own NULLs and is NULL when all are NULL; rain is a
    mean daily fall, not a total. With `distinct_rows`, exact duplicate rows
    (load stamp ignored) count once. The state filter and NOT NULL filters are
    pushed into the scan; the dedup and the grouping both aggregate partially
    before their shuffles.
    """
    rows = observations.filter(
        F.col("station_name").isNotNull()
        & F.col("date").isNotNull()
        & F.col("state").isin(list(states))
    ).select("station_name", "date", *MEASUREMENTS, "state")
    if distinct_rows:
        rows = rows.distinct()
    rows = rows.select(
        "station_name",
        "state",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        *MEASUREMENTS,
        temperature_range().alias(TEMPERATURE_RANGE),
    )
    monthly = rows.groupBy("station_name", "state", "year", "month").agg(
        *[F.avg(src).alias(name) for name, src in MONTHLY_AVERAGES]
    )
    return monthly.withColumn("load_date", date_literal(run_date)).select(*MONTHLY_COLUMNS)


def climate_normals(observations: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each station's monthly means against the same calendar month of its other years.

    One row per station, state, year, month and measurement with a value. Exact
    duplicate rows count once, load stamps ignored. `normal` averages the other
    years' means, each year weighing the same. A rank counts the other years that
    differ by more than `tolerance`, so months that differ by rounding share it.
    A window holds one row per year, whatever the number of observations.
    """
    days = observations.filter(F.col("station_name").isNotNull()).select("station_name", "date", "state", *MEASUREMENTS).distinct()
    monthly = days.groupBy("station_name", "state", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.avg(m).alias(m) for m in MEASUREMENTS]
    )
    keys = ["station_name", "state", "month", "measurement"]
    means = monthly.unpivot(["station_name", "state", "year", "month"], MEASUREMENTS, "measurement", "monthly_mean").filter("monthly_mean IS NOT NULL")
    others = Window.partitionBy(*keys)
    ordered = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY monthly_mean RANGE BETWEEN"
    step = f"CAST({tolerance!r} AS DOUBLE)"
    return means.select(
        "*",
        F.sum("monthly_mean").over(others).alias("total"),
        F.count(F.lit(1)).over(others).alias("years"),
        F.expr(f"count(*) {ordered} UNBOUNDED PRECEDING AND {step} FOLLOWING)").alias("not_higher"),
        F.expr(f"count(*) {ordered} {step} PRECEDING AND UNBOUNDED FOLLOWING)").alias("not_lower"),
    ).select(
        "station_name", "state", "year", "month", "measurement", "monthly_mean",
        F.when(F.col("years") > 1, (F.col("total") - F.col("monthly_mean")) / (F.col("years") - 1)).alias("normal"),
        (F.col("years") - 1).alias("other_years"),
        (F.col("years") - F.col("not_higher") + 1).alias("high_rank"), (F.col("years") - F.col("not_lower") + 1).alias("low_rank"),
    )
