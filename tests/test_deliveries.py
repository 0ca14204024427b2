"""Deliveries load once whatever happens, raw lines are curated, and a stored model scores new flights."""

import os
import random
import re
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tarmac.plans import curation
from tarmac.schema import raw_schema
from tarmac.sources import deliveries
from tarmac.sources.flights import  read_table


def _new_folder():
    return tempfile.mkdtemp(prefix="tarmac-deliveries-")


def test_a_load_that_breaks_off_leaves_nothing(spark, monkeypatch):
    flights = read_table(spark, data_dir("odd"), "ontime_2023_01").repartition(4)
    table = deliveries.DeliveredFlights(spark, _new_folder())
    bad = F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("_c0"))
    with pytest.raises(Exception, match="lost"):
        table.load("january", flights.withColumn("_c0", bad.cast("long")))
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "outcomes_by_month", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.load("january", flights)
    assert len(os.listdir(f"{table.path}/deliveries")) == 2         # files were written, but nobody reads them
    assert table.loads().isEmpty() and table.flights() is None
    assert table.load("january", flights) and not table.load("january", flights)
    assert table.flights().count() == flights.count()
    assert table.monthly_outcomes().agg(F.sum("flights")).first()[0] == flights.count()


def test_lines_are_judged_by_compiled_code_over_one_shuffle_of_their_text(spark, capsys):
    raw = spark.createDataFrame([(str(i),) + ("1",) * 29 for i in range(9)], raw_schema())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        curation.judge_lines(raw).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        curation.judge_lines(raw).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) <= 8000         # the JVM interprets longer methods forever
    assert "ReusedExchange" in plan


def test_lines_without_an_index_of_their_own_are_set_aside(spark):
    flown = {c: "1" for c in raw_schema().names} | {"Diverted": "0", "CancellationCode": "N"}
    lines = [{"_c0": "1"}, {"_c0": "1"}, {"_c0": "2"}, {"_c0": " 2.0"}, {"_c0": None}, {"_c0": "x"}, {"_c0": "x"},
             {"_c0": "3", "TaxiIn": None}, {"_c0": "3", "TaxiIn": None}, {"_c0": "4", "TaxiIn": None, "Diverted": None},
             {"_c0": "5", "TaxiOut": "NaN"}, {"_c0": "6", "CRSElapsedTime": "", "CancellationCode": None},
             {"_c0": "7", "Year": None}, {"_c0": "7", "Month": None}]
    raw = spark.createDataFrame([tuple((flown | line).values()) for line in lines], raw_schema())
    found = curation.judge_lines(raw).select("_c0", "reason").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("1", None), ("2", "row_index"), (" 2.0", "row_index"), (None, "row_index"), ("x", "row_index"), ("3", "taxi_in"),
        ("4", None), ("5", "taxi_out"), ("6", "scheduled_time"), ("7", "row_index"), ("7", "row_index")], key=str)
