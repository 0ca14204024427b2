"""Structured Streaming versions of ingest, labelling and the running flight reports.

Sources are folders that receive files (typed Parquet flight records, or raw
on-time CSV text).  Every query keeps its progress in a checkpoint folder,
so a stopped job restarted on the same checkpoint resumes where it stopped:
file sinks commit each batch exactly once, and the running aggregates
restore their state before processing new files.

The running reports keep one state row per group (months x labels, carriers,
departure hours), so their state and their complete-mode output stay small
however much data arrives.  Each trigger writes the complete result as a
snapshot folder named by batch id; replaying a batch rewrites the same
snapshot, and readers take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.expressions import (
    completed,
    elapsed_overrun,
    hhmm_hour,
    late_completed,
    outcome_label,
    percentage,
)
from tarmac.schema import flight_schema, raw_schema
from tarmac.sources.csv import type_flights
from tarmac.sources.flights import normalise_missing


def read_flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed flight records arriving as Parquet files, NaN read as missing.

    ``source`` is a folder that receives files, or a glob pattern of such folders and files.
    """
    reader = spark.readStream.schema(flight_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalise_missing(reader.parquet(source))


def read_raw_csv_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw on-time CSV files arriving in ``source``, read with the fixed all-text schema."""
    reader = (
        spark.readStream.schema(raw_schema())
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer


def start_ingest(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type each arriving raw row exactly as the batch ingest does and append it to ``table``."""
    w = _start(type_flights(raw_stream).writeStream.format("parquet").outputMode("append"), checkpoint, available_now)
    return w.start(table)


def start_labels(flights: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``(_c0, label)`` for each arriving flight to ``table``."""
    out = flights.select("_c0", outcome_label().alias("label"))
    w = _start(out.writeStream.format("parquet").outputMode("append"), checkpoint, available_now)
    return w.start(table)


def _snapshots(agg: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    w = _start(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)
    return w.start()


def start_outcome_counts(flights: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running flights per ``(Month, label)``."""
    agg = (
        flights.select("Month", outcome_label().alias("label"))
        .groupBy("Month", "label").agg(F.count(F.lit(1)).cast("bigint").alias("flights"))
    )
    return _snapshots(agg, sink, checkpoint, available_now)


def start_carrier_delay(flights: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running late-flight count and mean arrival delay per carrier (late, completed flights only)."""
    agg = (
        flights.where(late_completed())
        .groupBy("UniqueCarrier")
        .agg(F.count(F.lit(1)).cast("bigint").alias("late_flights"), F.avg("ArrDelay").alias("Avg_Delay"))
    )
    return _snapshots(agg, sink, checkpoint, available_now)


def start_delay_rate_by_hour(flights: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running overrun counts and share per scheduled departure hour (completed flights)."""
    over = elapsed_overrun()
    agg = (
        flights.where(completed())
        .select(hhmm_hour("CRSDepTime").alias("CRSDeptHr"), over["Delayed"].alias("d"), over["OnTime"].alias("o"))
        .groupBy("CRSDeptHr")
        .agg(F.sum("d").cast("bigint").alias("delayed"), F.sum("o").cast("bigint").alias("on_time"))
        .withColumn("DelayedPercentage", percentage(F.col("delayed"), F.col("on_time")))
    )
    return _snapshots(agg, sink, checkpoint, available_now)


def start_daily_delays(flights: DataFrame, table: str, checkpoint: str, lateness: str = "3 days",
                       available_now: bool = True) -> StreamingQuery:
    """Per flight date: flights and arrivals more than 15 minutes late, closed after ``lateness``.

    The flight date is the event time.  A day's row is appended once the
    watermark (latest date seen minus ``lateness``) passes the end of that
    day; rows for a day already closed are dropped, so state stays bounded
    by the days inside the allowance.
    """
    # the instant of UTC midnight of the flight date, built from its day number so that day windows
    # (aligned to UTC days) match calendar days whatever the session time zone
    day = F.unix_date(F.make_date("Year", "Month", "DayofMonth"))
    dated = flights.withColumn("flight_date", F.timestamp_seconds(day.cast("bigint") * F.lit(86400)))
    agg = (
        dated.withWatermark("flight_date", lateness)
        .groupBy(F.window("flight_date", "1 day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(F.coalesce(F.col("ArrDelay") > 15, F.lit(False))).cast("bigint").alias("delayed_flights"),
            F.count_if(F.col("ArrDelay").isNotNull()).cast("bigint").alias("arrived_flights"),
        )
        .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int"))
                .alias("flight_date"), "flights", "arrived_flights", "delayed_flights")
    )
    w = _start(agg.writeStream.format("parquet").outputMode("append"), checkpoint, available_now)
    return w.start(table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete result written by a running aggregate."""
    snaps = spark.read.parquet(sink)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
