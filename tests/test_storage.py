"""Stored tables: typed ingest, labelled storage, database round trip and the end-to-end runs."""

import tempfile
import uuid

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tarmac.jobs import runs
from tarmac.plans import reports
from tarmac.sources.flights import load_flights, load_raw_flights


def test_end_to_end_runs(spark):
    d = data_dir("sf0.001")
    report = {r["name"]: r["rows"] for r in runs.flight_report_run(spark, d).collect()}
    raw_rows = load_raw_flights(spark, d).count()
    assert report["flights"] == raw_rows and report["flights_from_database"] == raw_rows
    assert report["delay_rate_by_hour"] > 0 and report["correlation_matrix"] == 27 * 27
    sql_run = {r["name"]: r["rows"] for r in runs.sql_label_and_rank_run(spark, d).collect()}
    flights = load_flights(spark, d).count()
    assert sql_run["flights_label"] == flights and sql_run["flights_label3"] == flights
    assert sql_run["label_counts"] == load_flights(spark, d).select(reports.outcome_label().alias("l")).distinct().count()
