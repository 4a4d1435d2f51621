"""Table schemas, measurement families and the pipeline's fixed settings.

Everything here is configuration: the column layout of the staging tables, the
seven measurement families the warehouse splits observations into, and the
defaults (report states, accepted states, misfiled pairs, cutoff year) that the
jobs take as parameters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine daily measurements, in file and table order.
MEASUREMENTS = [
    "evapo_transpiration",
    "rain",
    "pan_evaporation",
    "maximum_temperature",
    "minimum_temperature",
    "maximum_relative_humidity",
    "minimum_relative_humidity",
    "average_10m_wind_speed",
    "solar_radiation",
]

# Measurements that can never be negative; temperatures are checked by order instead.
NON_NEGATIVE_MEASUREMENTS = [m for m in MEASUREMENTS if not m.endswith("_temperature")]

# Family name -> the measurement columns it stores. The temperature family also
# stores the daily range, computed as maximum minus minimum.
FAMILIES = {
    "evapo_transpiration": ["evapo_transpiration"],
    "rain": ["rain"],
    "pan_evaporation": ["pan_evaporation"],
    "temperature": ["maximum_temperature", "minimum_temperature"],
    "relative_humidity": ["maximum_relative_humidity", "minimum_relative_humidity"],
    "wind_speed": ["average_10m_wind_speed"],
    "solar_radiation": ["solar_radiation"],
}
TEMPERATURE_RANGE = "variance_temperature"


def family_value_columns(family: str) -> list[str]:
    """Measurement columns of a family table, derived columns included."""
    cols = list(FAMILIES[family])
    if family == "temperature":
        cols.append(TEMPERATURE_RANGE)
    return cols


# Monthly table: output column -> the daily value it averages.
MONTHLY_AVERAGES = [
    ("avg_evapo_transpiration", "evapo_transpiration"),
    ("avg_rain_fall", "rain"),
    ("avg_pan_evaporation", "pan_evaporation"),
    ("avg_var_temperature", TEMPERATURE_RANGE),
    ("avg_max_rel_humidity", "maximum_relative_humidity"),
    ("avg_min_rel_humidity", "minimum_relative_humidity"),
    ("avg_10m_wind_speed", "average_10m_wind_speed"),
    ("avg_solar_radiation", "solar_radiation"),
]

# States whose stations the monthly report covers by default.
REPORT_STATES = ("VIC", "WA")
# State codes a warehouse row may carry; ACT is deliberately not accepted.
ACCEPTED_STATES = ("NSW", "NT", "QLD", "SA", "TAS", "VIC", "WA")
# Observation files named for an earlier year are not loaded.
MIN_FILE_YEAR = 2012
# Time zone whose calendar date stamps a staging run.
RUN_DATE_TIME_ZONE = "Australia/Melbourne"

OBSERVATION_KEY = ["station_name", "date"]
SOURCE_ORDER = ["member_index", "line_no"]

_measure_fields = [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("member_index", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("date", T.DateType()),
        *_measure_fields,
        T.StructField("state", T.StringType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("station_name", T.StringType()),
        T.StructField("date", T.DateType()),
        *_measure_fields,
        T.StructField("state", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)
STAGED_COLUMNS = STAGED_SCHEMA.fieldNames()
# Stored staging rows also carry their partition column.
STORED_STAGED_COLUMNS = STAGED_COLUMNS + ["year"]

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_since", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("load_date", T.DateType()),
    ]
)
STATION_COLUMNS = STATION_SCHEMA.fieldNames()

MONTHLY_COLUMNS = (
    ["station_name", "year", "month"]
    + [name for name, _ in MONTHLY_AVERAGES]
    + ["state", "load_date"]
)

MISFILED_SCHEMA = T.StructType(
    [T.StructField("station_name", T.StringType()), T.StructField("state", T.StringType())]
)


def family_columns(family: str) -> list[str]:
    """Stored columns of a family table, partition column last."""
    return (
        ["record_id", "station_name", "date"]
        + family_value_columns(family)
        + ["state", "load_date", "year"]
    )


def family_schema(family: str) -> T.StructType:
    fields = [
        T.StructField("record_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in family_value_columns(family)]
    fields += [
        T.StructField("state", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
    ]
    return T.StructType(fields)


def with_year(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType())])
