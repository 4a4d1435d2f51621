"""Stations that appear under several names.

Two names belong to one instrument if the temperatures of their common days are
nearly always equal. Comparing all pairs of stations would take their number
squared, so stations first meet by fingerprints: a hash of the temperatures of two
days that follow each other in a station's record. Hardly any two instruments
share one by chance. Only pairs that share a fingerprint are then compared day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written
from stationlake.sources import tables

TEMPERATURES = ["maximum_temperature", "minimum_temperature"]
MIN_DAYS = 30
MIN_SHARE = 0.9
# A day is paired with this many of the days after it, so that a day which only one of two copies lacks breaks few fingerprints.
NEXT_DAYS = 2
# Common days that one kept fingerprint stands for; the others are left out by their hash.
DAYS_PER_FINGERPRINT = 10


def temperature_days(observations: DataFrame) -> DataFrame:
    """(station_name, date, temperatures): the distinct pairs of temperatures of each station-day that has both."""
    complete = F.lit(True)
    for column in ("station_name", "date", *TEMPERATURES):
        complete = complete & F.col(column).isNotNull()
    # Adding zero turns negative zeros into plain ones, which hash alike.
    pair = F.struct(*[(F.col(t) + F.lit(0.0)).alias(t) for t in TEMPERATURES])
    return observations.filter(complete).groupBy("station_name", "date").agg(F.collect_set(pair).alias("temperatures"))


def _fingerprints(days: DataFrame, min_days: int) -> DataFrame:
    """Distinct (fingerprint, station_name)."""
    order = Window.partitionBy("station_name", F.year("date")).orderBy("date")
    day = F.struct("date", "temperatures")
    following = days.withColumn("following", F.array(*[F.lead(day, i).over(order) for i in range(1, NEXT_DAYS + 1)]))
    paired = following.select("station_name", "date", "temperatures", F.explode("following").alias("next")).filter("next IS NOT NULL")
    hashes = paired.select("station_name", "date", "next", F.explode("temperatures").alias("first")).select(
        "station_name", "date", "first", "next.date", F.explode("next.temperatures").alias("second")
    ).toDF("station_name", "date", "first", "next_date", "second").select(
        F.xxhash64("date", "first", "next_date", "second").alias("fingerprint"), "station_name"
    )
    return hashes.filter(F.pmod("fingerprint", F.lit(max(1, min_days // DAYS_PER_FINGERPRINT))) == 0).distinct()


def mirrored_pairs(observations: DataFrame, min_days: int = MIN_DAYS, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of station names with equal temperatures on at least `min_share` of their `min_days` or more common days.

    Names are compared exactly; state and other measurements play no part. A day
    is equal if any row of one station has the temperatures of any row of the other.
    Counts are exact. Stations that never share two days close together in their
    records, such as one that reports daily and one that reports weekly, aren't found.
    """
    days = written(temperature_days(observations), "temperature-days")
    prints = written(_fingerprints(days, min_days), "fingerprints")
    a, b = prints.alias("a"), prints.alias("b")
    met = a.join(b, (F.col("a.fingerprint") == F.col("b.fingerprint")) & (F.col("a.station_name") < F.col("b.station_name")))
    pairs = written(met.select(F.col("a.station_name").alias("station_a"), F.col("b.station_name").alias("station_b")).distinct(), "station-pairs")
    first = days.select(F.col("station_name").alias("station_a"), "date", F.col("temperatures").alias("of_a"))
    second = days.select(F.col("station_name").alias("station_b"), "date", F.col("temperatures").alias("of_b"))
    return (
        first.join(broadcast_if_small(pairs), "station_a").join(second, ["station_b", "date"])
        .groupBy("station_a", "station_b")
        .agg(F.count(F.lit(1)).alias("shared_days"), F.count_if(F.arrays_overlap("of_a", "of_b")).alias("equal_days"))
        .filter((F.col("shared_days") >= min_days) & (F.col("equal_days") >= F.col("shared_days") * F.lit(min_share) - F.lit(1e-9)))
    )


def mirrored_stations(spark: SparkSession, folder: str, min_days: int = MIN_DAYS) -> DataFrame:
    """Mirrored stations within and between the staged feed and the regional one."""
    columns = ["station_name", "date", *TEMPERATURES]
    return mirrored_pairs(tables.staged(spark, folder).select(*columns).union(tables.regional(spark, folder).select(*columns)), min_days)


MIRRORED_STATIONS_SQL = """
WITH days AS (
  SELECT DISTINCT station_name, date, maximum_temperature AS hi, minimum_temperature AS lo
  FROM (SELECT station_name, date, maximum_temperature, minimum_temperature FROM staged_observations
        UNION ALL SELECT station_name, date, maximum_temperature, minimum_temperature FROM regional_readings)
  WHERE station_name IS NOT NULL AND date IS NOT NULL AND maximum_temperature IS NOT NULL AND minimum_temperature IS NOT NULL),
shared AS (
  SELECT a.station_name AS station_a, b.station_name AS station_b, a.date, max(CAST(a.hi = b.hi AND a.lo = b.lo AS INTEGER)) AS equal
  FROM days a JOIN days b ON a.date = b.date AND a.station_name < b.station_name GROUP BY ALL)
SELECT station_a, station_b, count(*) AS shared_days, CAST(sum(equal) AS BIGINT) AS equal_days
FROM shared GROUP BY ALL HAVING count(*) >= 30 AND sum(equal) * 10 >= count(*) * 9
"""
