"""Tables of many files, decimal text, stored labels and reports over named views."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tarmac.functions.expressions import text_to_double, text_to_integral, texts_to_numbers
from tarmac.jobs import reports, streaming
from tarmac.modelling.features import varying_columns
from tarmac.sources.flights import load_flights


def test_streams_read_a_table_of_many_files_and_resume(spark, tmp_path):
    flights = spark.read.parquet(f"{data_dir('sf0.001')}/ontime.parquet")
    flights.repartition(3).write.parquet(f"{tmp_path}/ontime.parquet")
    places = {"sink": f"{tmp_path}/labels", "checkpoint": f"{tmp_path}/progress"}
    assert streaming.stream_label_flights(spark, str(tmp_path), **places).count() == flights.count()
    flights.limit(5).write.mode("append").parquet(f"{tmp_path}/ontime.parquet")
    assert streaming.stream_label_flights(spark, str(tmp_path), **places).count() == flights.count() + 5


def test_only_decimal_notation_is_a_number(spark):
    texts = ["12d", "5F", "0x1p3", " 15.0 ", "-4", "1e2", "NaN", ""]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_double("t"), text_to_integral("t"))
    assert [r[0] for r in rows.collect()] == [None, None, None, 15.0, -4.0, 100.0, None, None]
    assert [r[1] for r in rows.collect()][:5] == [None, None, None, 15, -4]


def test_overruns_in_sql_cover_all_schedule_features(spark):
    folder = data_dir("sf0.001")
    rows = reports.schedule_overrun_sql(spark, folder)
    assert rows.agg(F.sum("flights")).first()[0] == reports.schedule_features(spark, folder).count()


def test_route_ranks_share_ties_and_keep_the_minimum(spark):
    rows = reports.route_delay_rank(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["late_flights"] >= 10 for r in rows)
    for r in rows:
        assert r["delay_rank"] == 1 + sum(o["avg_delay"] > r["avg_delay"] for o in rows)


def test_varying_columns_count_missing_as_a_value(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, None, "x"), (1, float("nan"), None, "y")], "same int, holes double, empty string, text string")
    assert varying_columns(rows, rows.columns) == {"holes", "text"}
    assert load_flights(spark, data_dir("sf0.001")).columns


def test_arrays_of_text_follow_the_rules_of_single_texts(spark):
    from pyspark.sql import functions as F

    from tarmac.functions import expressions as e

    # made-up odd numbers
    texts = ["12", " 12 ", "12.5", "\u00a07\n", "1e3", ".5", "-", "12d", "0x1F", "", "NaN", "1e400", "-3.7", None,
             "99999999999999999999", "9007199254740993.0"]  # made up for the test
    row = spark.createDataFrame([(texts,)], "t array<string>").select(
        *[e.texts_to_numbers(F.col("t"), t).alias(t) for t in ("double", "int", "bigint")]).first()
    none = [None] * 6
    assert row["double"] == [12, 12, 12.5, 7, 1000, .5, *none, -3.7, None, 1e20, 9007199254740992.0]
    assert row["int"] == [12, 12, 12, 7, 1000, 0, *none, -3, None, None, None]
    assert row["bigint"] == [12, 12, 12, 7, 1000, 0, *none, -3, None, None, 9007199254740993]


@pytest.mark.parametrize("kind", ["double", "int", "bigint"])
def test_texts_in_arrays_follow_the_rules_of_single_texts(spark, kind):
    texts = [None, "", "NaN", "12", "+12", "-12.9", "12.", ".5", "-0.0", "1e3", "1E400", "999999999.99999", "2147483648",
             "9223372036854775807", "9223372036854775808", "12d", "0x1", " 7 ", "7\n", "1.2.3", "0012", "9007199254740993.0"]  # made up for the test
    rule = text_to_double if kind == "double" else lambda c: text_to_integral(c, kind)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        rule("t"), texts_to_numbers(F.array("t"), kind)[0]).collect()
    assert [repr(one) for one, _ in rows] == [repr(other) for _, other in rows]
