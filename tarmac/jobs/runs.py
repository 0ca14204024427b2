"""End-to-end runs that chain ingest, storage, labelling and reports.

Each run writes every table it makes as a new table under the session's
checkpoint folder and returns one row per step: the step, what it produced,
where it was written and how many rows it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.jobs.profiling import jdbc_url
from tarmac.plans import ingest, profiling, reports
from tarmac.session import work_path
from tarmac.sources.csv import write_new_table
from tarmac.sources.flights import load_flights, load_raw_flights

_SUMMARY = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
])


def _store(df: DataFrame, base: str, name: str, step: int, out: list) -> DataFrame:
    path = f"{base}/{name}"
    write_new_table(df, path)
    stored = df.sparkSession.read.parquet(path)
    out.append((step, name, path, stored.count()))
    return stored


def flight_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV text to an audited typed table, a database round trip, labels, reports and chart tables."""
    base = work_path(spark, "flight_report_run")
    out: list[tuple] = []
    raw = load_raw_flights(spark, data_dir)
    stored = ingest.ingest_flights(raw, f"{base}/flights")
    out.append((1, "flights", stored.path, stored.table.count()))
    for name, audit in stored.audits.items():
        out.append((1, f"audit_{name}", f"{stored.path}_audit/{name}", audit.count()))
    table = "FLIGHTS_" + uuid.uuid4().hex[:12].upper()
    back = ingest.round_trip_jdbc(stored.table, jdbc_url(spark), table)
    flights = _store(back, base, "flights_from_database", 2, out)
    step3 = {
        "diverted_by_month": reports.diverted_by_month,
        "cancelled_by_month": reports.cancelled_by_month,
        "highly_delayed_by_month": reports.highly_delayed_by_month,
        "schedule_features": reports.schedule_features,
        "delay_rate_by_hour": reports.delay_rate_by_hour,
        "delay_rate_by_distance": reports.delay_rate_by_distance,
    }
    for name, fn in step3.items():
        _store(fn(flights), base, name, 3, out)
    step4 = {
        "numeric_histograms": profiling.numeric_histograms,
        "monthly_outcomes": reports.monthly_outcomes,
        "weekday_outcomes": reports.weekday_outcomes,
        "flights_by_cancelled": reports.flights_by_cancelled,
        "cancellation_reasons": reports.cancellation_reasons,
        "flights_by_diverted": reports.flights_by_diverted,
        "flights_by_outcome": reports.flights_by_outcome,
        "carrier_scorecard": reports.carrier_scorecard,
        "high_delay_avg_by_origin": reports.high_delay_avg_by_origin,
        "high_delay_avg_by_dest": reports.high_delay_avg_by_dest,
        "outcomes_by_departure_time": reports.outcomes_by_departure_time,
        "outcomes_by_month_bin": reports.outcomes_by_month_bin,
        "outcomes_by_distance_bin": reports.outcomes_by_distance_bin,
        "delay_causes_by_carrier": reports.delay_causes_by_carrier,
        "cancellation_codes_by_carrier": reports.cancellation_codes_by_carrier,
        "correlation_matrix": profiling.correlation_matrix,
    }
    for name, fn in step4.items():
        _store(fn(flights), base, name, 4, out)
    return spark.createDataFrame(out, _SUMMARY).orderBy("step", "name")


def sql_label_and_rank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore codes and diversions, store the three- then four-class label, then rank carriers and airports."""
    base = work_path(spark, "label_and_rank_run")
    out: list[tuple] = []
    flights = load_flights(spark, data_dir)
    _store(reports.flights_by_cancellation_code(flights), base, "flights_by_cancellation_code", 1, out)
    _store(reports.flights_by_diverted(flights), base, "flights_by_diverted", 1, out)
    with3 = _store(flights.withColumn("label", reports.outcome_label3()), base, "flights_label3", 2, out)
    counts3 = with3.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("count")).orderBy("label")
    _store(counts3, base, "label3_counts", 2, out)
    refined = with3.withColumn(
        "label",
        F.when(F.col("CancellationCode").isNotNull() & (F.col("CancellationCode") != "N"), F.lit(2))
        .when(F.col("Diverted") == 1, F.lit(3))
        .otherwise(F.col("label")).cast("int"),
    )
    labelled = _store(refined, base, "flights_label", 3, out)
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("Flights_in_each_category"))
    _store(counts.orderBy("label"), base, "label_counts", 3, out)
    step4 = {
        "highly_delayed_by_carrier": reports.highly_delayed_by_carrier,
        "cancelled_by_carrier": reports.cancelled_by_carrier,
        "diverted_by_carrier": reports.diverted_by_carrier,
        "avg_delay_by_carrier": reports.avg_delay_by_carrier,
        "avg_delay_by_origin": reports.avg_delay_by_origin,
        "avg_delay_by_dest": reports.avg_delay_by_dest,
    }
    for name, fn in step4.items():
        _store(fn(labelled), base, name, 4, out)
    return spark.createDataFrame(out, _SUMMARY).orderBy("step", "name")
