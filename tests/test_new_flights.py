"""Jobs that compare, describe and forecast flights: reference SQL, small hand-made cases and accuracy."""

import numpy as np
import pytest
from conftest import data_dir, rows_of_spark
from pyspark.sql import functions as F
from tarmac.jobs import modelling
from tarmac.modelling import drift, history
from tarmac.plans import connections


def _flights(spark, rows):
    """Flights made up for the test: index, day of March 2022, number, airports, times and delays."""
    types = ("_c0 long, DayofMonth int, FlightNum int, Origin string, Dest string, "
             "CRSDepTime int, CRSArrTime int, ArrDelay double, DepDelay double")
    return spark.createDataFrame(rows, types).select(
        "*", F.lit(2022).alias("Year"), F.lit(3).alias("Month"), F.lit("AA").alias("UniqueCarrier"),
        F.lit(0).alias("Cancelled"), F.lit(0).alias("Diverted"))


def test_connections_across_midnight_and_back(spark):
    flights = _flights(spark, [
        (1, 1, 10, "AAA", "HUB", 2200, 2350, 40.0, 0.0),
        (2, 1, 10, "AAA", "HUB", 2200, 2350, 40.0, 0.0),     # recorded twice
        (3, 2, 11, "HUB", "BBB", 30, 200, 0.0, 0.0),         # 40 minutes later by schedule, missed
        (4, 2, 12, "HUB", "BBB", 250, 400, 0.0, 0.0),        # 180 minutes later, reached
        (5, 2, 13, "HUB", "AAA", 100, 300, 0.0, 0.0),        # leads back
        (6, 2, 14, "HUB", None, 100, 300, 0.0, 0.0),
        (7, 1, 15, "HUB", "CCC", 2400, 100, 0.0, float("nan")),
    ])
    assert rows_of_spark(connections.missed_connections(flights)) == [("HUB", 2, 1, 50.0)]
    assert connections.missed_connections(_flights(spark, [])).isEmpty()


def test_history_of_missing_codes_is_empty(spark):
    flights = _flights(spark, [
        (1, 1, 1, None, "BBB", 800, 900, 60.0, 0.0), (2, 2, 1, None, "BBB", 800, 900, 0.0, 0.0),
        (3, 2, 1, "AAA", "BBB", 800, 900, float("nan"), 0.0)])
    found = sorted(rows_of_spark(history.flight_history(flights)))
    assert found == [(1, 0, None, 0, None, 0, None), (2, 1, 1.0, 0, None, 0, None), (3, 1, 1.0, 0, None, 0, None)]


def test_drift_of_an_empty_delivery_is_unknown(spark):
    flights = _flights(spark, [(1, 1, 1, "AAA", None, 800, 900, 0.0, 0.0)])
    found = {r["column_name"]: r for r in drift.delivery_drift(flights, {"none": flights.limit(0)}).collect()}
    assert found["Dest"]["missing_before"] == 1 and found["Origin"]["missing_before"] == 0
    assert all(r["missing_now"] is None and r["new_values"] == 0 and r["shift"] is None for r in found.values())


def test_departure_delay_matters_most(spark):
    found = modelling.delay_feature_importance(spark, data_dir("sf0.01")).toPandas()
    assert found["column_name"][0] == "DepDelay" and found["importance"][0] >= 0.1
    assert found["accuracy"].nunique() == 1 and found["accuracy"][0] >= 0.65
    assert list(found["importance"]) == sorted(found["importance"], reverse=True)
