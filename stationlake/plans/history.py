"""Where stations stood and what they were called over time, from their dated lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import normalised_name
from stationlake.operators.graph import connected_components
from stationlake.operators.joins import broadcast_if_small
from stationlake.plans.models import new_warehouse
from stationlake.sources import tables

ATTRIBUTES = ["state", "district_code", "station_name", "station_since", "latitude", "longitude"]
HISTORY_COLUMNS = ["station_id", "valid_from", "valid_to", *ATTRIBUTES]
HISTORY = "station_history"


def station_versions(lists: DataFrame) -> DataFrame:
    """One row for each version of a station: a run of successive lists that describe it alike.

    `lists` holds the rows of all lists, dated by list_date and ordered by
    list_line; of an id that a list repeats the first row counts. Names are
    compared without regard to case and spacing. valid_to is the date of the first
    list that no longer says so, that day excluded. A station left out of a list
    gets a new version when it returns. Windows hold one row per list at most.
    """
    by_date = Window.orderBy("list_date")
    dates = lists.select("list_date").distinct().select(
        "list_date", F.row_number().over(by_date).alias("at"), F.lead("list_date").over(by_date).alias("next_list")
    )
    attributes = F.struct(*[normalised_name() if a == "station_name" else F.col(a) for a in ATTRIBUTES])
    first = lists.groupBy("station_id", "list_date").agg(F.min_by(F.struct(*ATTRIBUTES, attributes.alias("compared")), "list_line").alias("row"))
    by_station = Window.partitionBy("station_id").orderBy("at")
    goes_on = (F.lag("at").over(by_station) == F.col("at") - 1) & F.lag("row.compared").over(by_station).eqNullSafe(F.col("row.compared"))
    runs = (
        first.join(broadcast_if_small(dates), "list_date")
        .withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(by_station))
    )
    return runs.groupBy("station_id", "version").agg(
        F.min("list_date").alias("valid_from"), F.max_by("next_list", "at").alias("valid_to"), F.min_by("row", "at").alias("row")
    ).select("station_id", "valid_from", "valid_to", *[f"row.{a}" for a in ATTRIBUTES])


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all stations, and return it."""
    wh = new_warehouse(spark, "history")
    wh.replace(station_versions(tables.station_lists(spark, folder)), HISTORY)
    return wh.read(HISTORY).select(*HISTORY_COLUMNS)


def located_days(observations: DataFrame, versions: DataFrame) -> DataFrame:
    """The station id and coordinates that were valid on each distinct station-day.

    A station matches by any name it ever had in the state, and by standing on the
    list of that day. `candidates` counts the stations that do; unless it is one,
    the other columns are NULL. Each name's versions are first cut into periods
    in which its candidates don't change, so an observation meets one period.
    """
    name = normalised_name().alias("name")
    names = versions.select("state", name, "station_id").distinct()
    stands = names.join(versions.drop("state", "station_name"), "station_id")
    cuts = stands.select("state", "name", F.explode(F.array("valid_from", "valid_to")).alias("since")).filter("since IS NOT NULL").distinct()
    periods = cuts.withColumn("until", F.lead("since").over(Window.partitionBy("state", "name").orderBy("since")))
    within = (F.col("p.since") >= F.col("s.valid_from")) & (F.col("s.valid_to").isNull() | (F.col("p.since") < F.col("s.valid_to")))
    found = (
        periods.alias("p").join(stands.alias("s"), (F.col("p.state") == F.col("s.state")) & (F.col("p.name") == F.col("s.name")) & within)
        .groupBy("p.state", "p.name", "since", "until")
        .agg(F.count(F.lit(1)).alias("candidates"), F.first(F.struct("station_id", "latitude", "longitude")).alias("station"))
        .select(F.col("state").alias("its_state"), F.col("name").alias("its_name"), "since", "until", "candidates", F.when(F.col("candidates") == 1, F.col("station")).alias("station"))
    )
    days = observations.filter("station_name IS NOT NULL").select("station_name", "state", "date").distinct().withColumn("name", name)
    valid = (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    return days.join(broadcast_if_small(found), (F.col("state") == F.col("its_state")) & (F.col("name") == F.col("its_name")) & valid, "left").select(
        "station_name", "state", "date", "station.station_id", "station.latitude", "station.longitude", F.coalesce("candidates", F.lit(0)).alias("candidates")
    )


def locate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids and coordinates for all staged station-days."""
    return located_days(tables.staged(spark, folder), station_history(spark, folder))


def lineages(lists: DataFrame) -> DataFrame:
    """The chain of station numbers each station_id belongs to, and its place in it.

    An id continues another one if it first appears on the list after the other's
    last, under the same state and name, and neither has a second such neighbour.
    Names are compared without regard to case and spacing. So stations that share a
    name while both are listed stay apart.
    """
    dates = lists.select("list_date").distinct().select("list_date", F.lead("list_date").over(Window.orderBy("list_date")).alias("next_list"))
    listed = lists.groupBy("station_id").agg(F.min("list_date").alias("first_listed"), F.max("list_date").alias("last_listed"))
    names = lists.join(listed, "station_id").select("station_id", "state", normalised_name().alias("name"), "list_date", "first_listed", "last_listed")
    ends = names.filter("list_date = last_listed").join(broadcast_if_small(dates), "list_date").select(
        F.col("station_id").alias("source"), "state", "name", F.col("next_list").alias("list_date")).distinct()
    starts = names.filter("list_date = first_listed").select(F.col("station_id").alias("target"), "state", "name", "list_date").distinct()
    possible = ends.join(starts, ["state", "name", "list_date"]).select("source", "target").distinct()
    only = [possible.groupBy(end).agg(F.count(F.lit(1)).alias("n")).filter("n = 1").select(end) for end in ("source", "target")]
    chains = connected_components(possible.join(only[0], "source", "left_semi").join(only[1], "target", "left_semi"))
    chained = listed.join(chains, listed["station_id"] == chains["node"], "left").withColumn("chain", F.coalesce("component", "station_id"))
    # Along a chain every id is first listed after the one before it.
    chain = Window.partitionBy("chain").orderBy("first_listed")
    return chained.select(
        "station_id", F.first("station_id").over(chain).alias("lineage_id"), F.row_number().over(chain).alias("position"), "first_listed", "last_listed"
    )


def station_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """The stations of all dated lists, followed through new numbers."""
    return lineages(tables.station_lists(spark, folder))


_NAME_SQL = r"upper(regexp_replace(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

STATION_HISTORY_SQL = f"""
WITH dates AS (SELECT list_date, row_number() OVER (ORDER BY list_date) AS place, lead(list_date) OVER (ORDER BY list_date) AS next_list
  FROM (SELECT DISTINCT list_date FROM station_lists)),
firsts AS (SELECT l.*, place, next_list, {_NAME_SQL} AS name FROM station_lists l JOIN dates USING (list_date)
  QUALIFY row_number() OVER (PARTITION BY station_id, list_date ORDER BY list_line) = 1),
described AS (SELECT *, place - row_number() OVER (PARTITION BY station_id, state, district_code, name, station_since, latitude, longitude ORDER BY place) AS run FROM firsts)
SELECT station_id, min(list_date) AS valid_from, arg_max(coalesce(next_list, DATE '9999-01-01'), place) AS until, state, district_code,
  arg_min(station_name, place) AS station_name, station_since, latitude, longitude
FROM described GROUP BY station_id, state, district_code, name, station_since, latitude, longitude, run
"""
STATION_HISTORY_SQL = f"SELECT * EXCLUDE (until), nullif(until, DATE '9999-01-01') AS valid_to FROM ({STATION_HISTORY_SQL})"

LOCATE_OBSERVATIONS_SQL = f"""
WITH history AS ({STATION_HISTORY_SQL}),
days AS (SELECT DISTINCT station_name, state, date, {_NAME_SQL} AS name FROM staged_observations WHERE station_name IS NOT NULL),
names AS (SELECT DISTINCT station_id, state, {_NAME_SQL} AS name FROM history),
found AS (
  SELECT d.station_name, d.state, d.date, count(h.station_id) AS candidates, any_value(h.station_id) AS station_id,
    first(h.latitude) AS latitude, first(h.longitude) AS longitude
  FROM days d LEFT JOIN names n ON n.state = d.state AND n.name = d.name
  LEFT JOIN history h ON h.station_id = n.station_id AND d.date >= h.valid_from AND (h.valid_to IS NULL OR d.date < h.valid_to)
  GROUP BY ALL)
SELECT station_name, state, date, candidates, CASE WHEN candidates = 1 THEN station_id END AS station_id,
  (SELECT latitude FROM history h WHERE candidates = 1 AND h.station_id = found.station_id AND date >= h.valid_from AND (h.valid_to IS NULL OR date < h.valid_to)) AS latitude,
  (SELECT longitude FROM history h WHERE candidates = 1 AND h.station_id = found.station_id AND date >= h.valid_from AND (h.valid_to IS NULL OR date < h.valid_to)) AS longitude
FROM found
"""

STATION_LINEAGES_SQL = f"""
WITH RECURSIVE dates AS (SELECT list_date, lead(list_date) OVER (ORDER BY list_date) AS next_list FROM (SELECT DISTINCT list_date FROM station_lists)),
listed AS (SELECT station_id, min(list_date) AS first_listed, max(list_date) AS last_listed FROM station_lists GROUP BY ALL),
names AS (SELECT station_id, state, {_NAME_SQL} AS name, list_date, first_listed, last_listed FROM station_lists JOIN listed USING (station_id)),
possible AS (SELECT DISTINCT a.station_id AS earlier, b.station_id AS later FROM names a JOIN dates d ON d.list_date = a.last_listed AND a.list_date = a.last_listed
  JOIN names b ON b.list_date = b.first_listed AND b.first_listed = d.next_list AND b.state = a.state AND b.name = a.name),
links AS (SELECT * FROM possible QUALIFY count(*) OVER (PARTITION BY earlier) = 1 AND count(*) OVER (PARTITION BY later) = 1),
chains AS (
  SELECT station_id, station_id AS lineage_id, 1 AS position FROM listed WHERE station_id NOT IN (SELECT later FROM links)
  UNION ALL SELECT l.later, c.lineage_id, c.position + 1 FROM chains c JOIN links l ON l.earlier = c.station_id)
SELECT station_id, lineage_id, position, first_listed, last_listed FROM chains JOIN listed USING (station_id)
"""
