"""Column names and types of the flight tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed flight record, in the column order of the on-time CSV files.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("_c0", "bigint"),
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "double"),
    ("CRSElapsedTime", "double"),
    ("AirTime", "double"),
    ("ArrDelay", "double"),
    ("DepDelay", "double"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "double"),
    ("TaxiOut", "double"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "double"),
    ("WeatherDelay", "double"),
    ("NASDelay", "double"),
    ("SecurityDelay", "double"),
    ("LateAircraftDelay", "double"),
]

COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
COLUMN_TYPES: dict[str, str] = dict(FLIGHT_COLUMNS)

# Columns that stay text when the raw records are typed.
TEXT_COLUMNS: list[str] = ["UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"]
NUMERIC_COLUMNS: list[str] = [c for c in COLUMN_NAMES if c not in TEXT_COLUMNS]
DOUBLE_COLUMNS: list[str] = [c for c, t in FLIGHT_COLUMNS if t == "double"]

# Minutes of arrival delay by cause, in stacking order.
CAUSE_COLUMNS: list[str] = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Columns known only after a flight departs or lands; they would leak the
# outcome into a delay model.
LEAKY_COLUMNS: list[str] = [
    "Year",
    "Diverted",
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "ArrDelay",
    "TaxiOut",
    "Cancelled",
    "TaxiIn",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "CancellationCode",
    "TailNum",
]

# Calendar columns that a model treats as numbers unless told otherwise.
CALENDAR_COLUMNS: list[str] = ["Month", "DayOfWeek", "DayofMonth"]

ROW_KEY = "_c0"
TARGET = "classification_label"

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def flight_schema() -> T.StructType:
    """Spark schema of the typed flight table."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLIGHT_COLUMNS])


def raw_schema(columns: list[str] | None = None) -> T.StructType:
    """All-text schema of the raw on-time CSV records."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in (columns or COLUMN_NAMES)])
