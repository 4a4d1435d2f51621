"""Corrections that stop part-way, and reports from stored sketches against exact values."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from stationlake.operators.families import family_rows
from stationlake.operators.merge import ignored_corrections, with_year_column
from stationlake.operators.monthly import monthly_average
from stationlake.plans import mirrors, summaries
from stationlake.plans.models import new_warehouse
from stationlake.schemas import MEASUREMENTS, STAGED_COLUMNS, STAGED_SCHEMA
from stationlake.sources import tables

LOADED, TODAY = dt.date(2024, 1, 1), dt.date(2025, 1, 15)


def row(name, day, rain, state="VIC", load=LOADED):
    return (name, day, None, rain, None, 20.0, 10.0, None, None, None, None, state, load)


DAY, OTHER_YEAR = dt.date(2020, 5, 1), dt.date(2021, 5, 1)
# Made-up days: one corrected, one repeated and corrected by a NULL, one equal and repeated, one without a name.
STAGED = [row("A", DAY, 1.0), row("B", DAY, 2.0), row("B", DAY, 2.5), row("C", OTHER_YEAR, 3.0), row("C", OTHER_YEAR, 3.0), row(None, DAY, 4.0), row("D", DAY, 9.0)]
BATCH = [row("A", DAY, 1.5, load=TODAY), row("B", DAY, None, load=TODAY), row("C", OTHER_YEAR, 3.0, load=TODAY), row(None, DAY, 5.0, load=TODAY),
         row(None, OTHER_YEAR, 6.0, load=TODAY), row("E", OTHER_YEAR, 7.0, load=TODAY)]
AFTER = [BATCH[0], BATCH[1], STAGED[3], STAGED[4], STAGED[5], STAGED[6], BATCH[4], BATCH[5]]
REPLACED = [STAGED[0], STAGED[1], STAGED[2]]
FAMILY = "rain"


def rows(df, columns=STAGED_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


class Stopped(Exception):
    pass


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_from_sketches_are_close(spark, scale):
    folder = data_dir(scale)
    values, names = defaultdict(list), defaultdict(set)
    for r in tables.staged(spark, folder).select("state", F.month("date").alias("month"), "maximum_temperature", "station_name").collect():
        values[r.state, r.month] += [r.maximum_temperature] if r.maximum_temperature is not None else []
        names[r.state, r.month] |= {r.station_name} - {None}
    found = summaries.long_term_quantiles(spark, folder).collect()
    assert {(r.state, r.month) for r in found} == set(names) and len(found) == len(names)
    for r in found:
        ordered, n = sorted(values[r.state, r.month]), r.n_values
        assert n == len(ordered)
        assert abs(r.approx_stations - len(names[r.state, r.month])) <= max(2, 0.05 * len(names[r.state, r.month]))
        for name, q in summaries.QUANTILES.items():
            if not n:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[name]]
            wanted = math.ceil(q * n)
            assert ranks and min(abs(k - wanted) for k in ranks) <= 0.02 * n + 1


def test_summaries_don_t_depend_on_the_order_of_loads(spark):
    # Made-up loads; the one without temperatures comes first, and one is loaded twice.
    made = {"c": [row("A", DAY, 1.0)[:5] + (None,) + row("A", DAY, 1.0)[6:]], "a": [row("A", DAY, 1.0)], "b": [row("B", DAY, 1.0), row("A", OTHER_YEAR, 1.0)]}
    wh = new_warehouse(spark, "made-summaries")
    for load in ("c", "b", "a", "b"):
        summaries.add_load(wh, spark.createDataFrame(made[load], STAGED_SCHEMA), load)
    assert [tuple(r) for r in summaries.long_term_report(wh).collect()] == [("VIC", 5, 3, 20.0, 20.0, 20.0, 2)]


def test_mirrored_stations_by_shared_days(spark):
    # Made-up series: B copies A but for every tenth day, C for every fifth, D copies too few days, E is a name with a blank.
    start = dt.date(2020, 12, 1)

    def series(name, changed=lambda i: False, days=range(60)):
        return [(name, start + dt.timedelta(days=i), 20 + (i * 37 % 101) / 10 + (0.5 if changed(i) else 0), (i * 53 % 97) / 10) for i in days]

    made = series("A") + series("B", lambda i: i % 10 == 0) + series("C", lambda i: i % 5 == 0) + series("D", days=range(29)) + series("A ", days=range(0, 60, 2))
    made += series("A") + [("A", start, 1.0, 1.0), (None, start, 1.0, 1.0), ("F", None, 1.0, 1.0), ("F", start, None, 1.0)]
    df = spark.createDataFrame(made, "station_name string, date date, maximum_temperature double, minimum_temperature double")
    found = {tuple(r) for r in mirrors.mirrored_pairs(df).collect()}
    # B and C share their changed values on every tenth day.
    assert found == {("A", "B", 60, 54), ("B", "C", 60, 54), ("A", "A ", 30, 30)}
    assert MEASUREMENTS[3:5] == mirrors.TEMPERATURES
