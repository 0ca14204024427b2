"""Streams over arriving files: results equal the batch jobs, across a stop and restart."""

import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.sources.flights import load_flights
from tarmac.streaming import flights as streams


def _arrive(df, folder, part, parts=3):
    """Write one share of the rows (split by row key) as Parquet files into the landing folder."""
    df.where(F.pmod(F.col("_c0"), F.lit(parts)) == part).repartition(2).write.parquet(f"{folder}/arrival{part}")


@pytest.fixture(scope="module")
def flights(spark):
    return load_flights(spark, data_dir("odd"))


def test_running_reports_survive_restarts(spark, flights):
    base = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    outs = {k: (f"{base}/{k}", f"{base}/{k}_ckpt") for k in ("labels", "counts", "carrier", "hour")}
    for part in range(3):
        _arrive(flights, landing, part)
        src = streams.read_flight_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        streams.run_to_end(streams.start_labels(src, *outs["labels"]))
        streams.run_to_end(streams.start_outcome_counts(src, *outs["counts"]))
        streams.run_to_end(streams.start_carrier_delay(src, *outs["carrier"]))
        streams.run_to_end(streams.start_delay_rate_by_hour(src, *outs["hour"]))

    labels = spark.read.parquet(outs["labels"][0])
    assert labels.count() == flights.count()
    assert labels.subtract(reports.label_rows(flights)).count() == 0

    counts = streams.latest_snapshot(spark, outs["counts"][0])
    expected = flights.groupBy("Month", reports.outcome_label().alias("label")).count()
    got = {(r["Month"], r["label"]): r["flights"] for r in counts.collect()}
    assert got == {(r["Month"], r["label"]): r["count"] for r in expected.collect()}

    carrier = {r["UniqueCarrier"]: r["Avg_Delay"] for r in streams.latest_snapshot(spark, outs["carrier"][0]).collect()}
    batch = {r["UniqueCarrier"]: r["Avg_Delay"] for r in reports.avg_delay_by_carrier(flights).collect()}
    assert carrier.keys() == batch.keys()
    for k in batch:
        assert carrier[k] == pytest.approx(batch[k])

    hours = {r["CRSDeptHr"]: r["DelayedPercentage"] for r in streams.latest_snapshot(spark, outs["hour"][0]).collect()}
    batch_h = {r["CRSDeptHr"]: r["DelayedPercentage"] for r in reports.delay_rate_by_hour(flights).collect()}
    assert hours.keys() == batch_h.keys()
    for k, v in batch_h.items():
        assert (hours[k] is None and v is None) or hours[k] == pytest.approx(v)


def test_daily_stream_closes_days_with_watermark(spark, flights):
    base = tempfile.mkdtemp(prefix="tarmac-daily-")
    ordered = flights.withColumn("d", F.make_date("Year", "Month", "DayofMonth"))
    early = ordered.where(F.col("d") < F.lit("2022-01-01")).drop("d")
    late = ordered.where(F.col("d") >= F.lit("2022-01-01")).drop("d")
    early.write.parquet(f"{base}/landing/a1")
    src = streams.read_flight_stream(spark, f"{base}/landing/*")
    streams.run_to_end(streams.start_daily_delays(src, f"{base}/out", f"{base}/ckpt"))
    late.write.parquet(f"{base}/landing/a2")
    streams.run_to_end(streams.start_daily_delays(src, f"{base}/out", f"{base}/ckpt"))
    out = spark.read.parquet(f"{base}/out")
    days = {r["flight_date"]: r["flights"] for r in out.collect()}
    assert len(days) == out.count(), "a day is emitted once"
    batch = {r["d"]: r["count"] for r in ordered.groupBy("d").count().collect()}
    # every closed day of the first arrival is complete
    closed_2021 = [d for d in days if str(d) < "2021-12-25"]
    assert closed_2021 and all(days[d] == batch[d] for d in closed_2021)


def test_daily_stream_dates_do_not_depend_on_session_time_zone(spark, flights):
    base = tempfile.mkdtemp(prefix="tarmac-daily-tz-")
    flights.write.parquet(f"{base}/landing/a1")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        src = streams.read_flight_stream(spark, f"{base}/landing/*")
        streams.run_to_end(streams.start_daily_delays(src, f"{base}/out", f"{base}/ckpt"))
        days = {r["flight_date"]: r["flights"] for r in spark.read.parquet(f"{base}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    batch = {r["d"]: r["count"] for r in
             flights.groupBy(F.make_date("Year", "Month", "DayofMonth").alias("d")).count().collect()}
    first = min(batch)
    assert min(days) == first and days[first] == batch[first]
