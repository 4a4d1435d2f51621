"""Cleaning raw observation rows.

The order is fixed: file-year cutoff, misfiled-station exclusion, keep-first
dedup per station-day, then validation. Dedup runs before validation on
purpose: a faulty first row removes its station-day even when a later copy is
valid, exactly as the staging load has always behaved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import date_literal, file_year, passes_validation
from stationlake.operators.joins import broadcast_if_small
from stationlake.schemas import MEASUREMENTS, MIN_FILE_YEAR, NON_NEGATIVE_MEASUREMENTS, OBSERVATION_KEY, SOURCE_ORDER, STAGED_COLUMNS

# Most duplicate rows one task expands from a single repeated line.
DUPLICATE_CHUNK = 100_000


def cutoff_file_year(readings: DataFrame, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Keep rows from files whose name carries a year >= `min_year`.

    The year comes from the file name only; a row's own date is not checked,
    so a January file may bring a December row of the year before.
    """
    return readings.filter(file_year("member_path") >= F.lit(min_year))


def exclude_misfiled(readings: DataFrame, misfiled: DataFrame) -> DataFrame:
    """Drop rows whose (station_name, state) is a listed misfiled pair.

    Matching is exact (case, spaces and accents count) and a NULL name never
    matches. The pair list is configuration, broadcast after a size check.
    """
    pairs = broadcast_if_small(misfiled.select("station_name", "state").distinct())
    kept = readings.join(pairs, ["station_name", "state"], "left_anti")
    return kept.select(*readings.columns)


def dedup_keep_first(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per station-day: the first in source order.

    NULL is a key value of its own. `row_number() == 1` lets Catalyst insert a
    partial WindowGroupLimit before the shuffle, so every map task forwards at
    most one row per key: a hot key is cut down before it is moved.
    """
    keys = keys or OBSERVATION_KEY
    w = Window.partitionBy(*keys).orderBy(*SOURCE_ORDER)
    return (
        readings.withColumn("_first", F.row_number().over(w))
        .filter(F.col("_first") == 1)
        .drop("_first")
    )


def validate_measurements(readings: DataFrame) -> DataFrame:
    """Drop rows with an impossible measurement; one failure drops the row."""
    return readings.filter(passes_validation())


def clean_observations(
    readings: DataFrame,
    misfiled: DataFrame,
    run_date: dt.date,
    min_year: int = MIN_FILE_YEAR,
) -> DataFrame:
    """Raw rows -> one valid row per station-day, stamped with the run date."""
    kept = cutoff_file_year(readings, min_year)
    kept = exclude_misfiled(kept, misfiled)
    kept = dedup_keep_first(kept)
    kept = validate_measurements(kept)
    return kept.withColumn("load_date", date_literal(run_date)).select(*STAGED_COLUMNS)


def rejected_readings(readings: DataFrame, misfiled: DataFrame, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """Every row cleaning drops, with the first step that dropped it.

    Reasons, in step order: 'file_year', 'misfiled', 'duplicate', 'invalid'.
    Repeats of one line (same member_index and line_no) are identical, so the
    lines are counted first; then each station-day's first line is found with
    a keyed aggregate (partial aggregation map-side, so a hot key never lands
    whole on one task) and joined to the counted lines. All reasons of a line come
    out of that one join.
    """
    keys = ["member_index", "line_no", "station_name", "date", "state"]
    pairs = broadcast_if_small(misfiled.select("station_name", "state").distinct())
    listed = readings.select(*keys, file_year("member_path").alias("_year"), passes_validation().alias("_valid")).join(
        pairs.withColumn("_listed", F.lit(True)), ["station_name", "state"], "left"
    )
    too_old = F.coalesce(F.col("_year") < F.lit(min_year), F.lit(True))
    tagged = listed.select(*keys, "_valid", F.when(too_old, "file_year").when(F.col("_listed"), "misfiled").alias("_dropped"))
    lines = tagged.groupBy(*keys, "_valid", "_dropped").agg(F.count(F.lit(1)).alias("_copies"))
    firsts = tagged.filter("_dropped IS NULL").groupBy(F.col("station_name").alias("_fn"), F.col("date").alias("_fd")).agg(
        F.min(F.struct("member_index", "line_no")).alias("_first")
    )
    joined = lines.join(firsts, lines["station_name"].eqNullSafe(F.col("_fn")) & lines["date"].eqNullSafe(F.col("_fd")), "left")
    is_first = F.col("_dropped").isNull() & (F.col("_first") == F.struct("member_index", "line_no"))
    # The first line of a key yields one kept or invalid row and its other
    # copies are duplicates; every copy of any later line is a duplicate.
    counted = joined.select(
        *keys,
        F.coalesce("_dropped", F.lit("duplicate")).alias("_reason"),
        (F.col("_copies") - F.when(is_first, 1).otherwise(0)).alias("_n"),
        F.when(is_first & ~F.col("_valid"), F.array(F.lit("invalid"))).otherwise(F.array().cast("array<string>")).alias("_invalid"),
    )
    # A line may be repeated any number of times. Lines with up to
    # DUPLICATE_CHUNK copies expand in place; larger ones are cut into chunks
    # of at most DUPLICATE_CHUNK that are spread over tasks before they are
    # expanded, so no task ever materialises one line's copies whole.
    in_place = F.when(F.col("_n") <= DUPLICATE_CHUNK, F.col("_n")).otherwise(0).cast("int")
    small = counted.select(*keys, F.explode(F.concat(F.array_repeat("_reason", in_place), "_invalid")).alias("reason"))
    chunks = counted.filter(F.col("_n") > DUPLICATE_CHUNK).select(
        *keys, "_reason", "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / DUPLICATE_CHUNK))).alias("_c"),
    ).select(*keys, "_reason", F.least(F.lit(DUPLICATE_CHUNK), F.col("_n") - F.col("_c") * DUPLICATE_CHUNK).alias("_size"), "_c")
    large = chunks.repartition("member_index", "line_no", "_c").select(
        *keys, F.explode(F.array_repeat("_reason", F.col("_size").cast("int"))).alias("reason")
    )
    return small.unionByName(large)


def recover_rejected_days(readings: DataFrame, misfiled: DataFrame, min_year: int = MIN_FILE_YEAR) -> DataFrame:
    """The station-days that cleaning loses because their first row is faulty, made good.

    `method` is 'duplicate' where a later row of the day is valid and taken as it
    is, else 'blanked': the first row, with only its faulty values set to NULL.
    One aggregation carries both candidates of every day, so the feed is shuffled
    once and a day with many copies is cut down before that. Rows without a name
    or date belong to no station-day.
    """
    rows = exclude_misfiled(cutoff_file_year(readings, min_year), misfiled).filter(
        F.col("station_name").isNotNull() & F.col("date").isNotNull()
    )
    row = F.struct(*SOURCE_ORDER, *MEASUREMENTS, "state", passes_validation().alias("valid"))
    best = rows.select(*OBSERVATION_KEY, row.alias("row")).groupBy(*OBSERVATION_KEY).agg(
        F.min("row").alias("first"), F.min(F.when(F.col("row.valid"), F.col("row"))).alias("valid")
    )
    lost = best.filter(~F.col("first.valid")).select(
        *OBSERVATION_KEY, F.coalesce("valid", "first").alias("row"), F.when(F.col("valid").isNull(), "blanked").otherwise("duplicate").alias("method")
    )
    crossed = F.col("row.maximum_temperature") < F.col("row.minimum_temperature")

    def mended(m: str):
        faulty = F.col(f"row.{m}") < 0 if m in NON_NEGATIVE_MEASUREMENTS else crossed
        return F.when(~F.coalesce(faulty, F.lit(False)), F.col(f"row.{m}")).alias(m)

    return lost.select(*OBSERVATION_KEY, *[mended(m) for m in MEASUREMENTS], "row.state", "method")
