"""Streaming jobs over a data folder, each taking ``(spark, data_dir)``.

Each job reads the stored flight table as a file stream, runs it to the end
of the available input with an available-now trigger, and returns the
result.  ``sink`` and ``checkpoint`` name where the result and the progress are
kept; a later run with the same two continues with the files that arrived since.
Without them, both go to new locations under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.streaming import flights as streams
from tarmac.session import work_path


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    # a stream reads folders; the pattern finds the table whether it is one file or a folder of files
    return streams.read_flight_stream(spark, f"{data_dir.rstrip('/')}/ontime.parque[t]")


def _places(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    return sink or work_path(spark, name), checkpoint or work_path(spark, f"{name}_checkpoint")


def stream_label_flights(spark: SparkSession, data_dir: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Labels appended as flight records arrive; the final table has one row per flight."""
    sink, ckpt = _places(spark, "stream_labels", sink, checkpoint)
    streams.run_to_end(streams.start_labels(_flights(spark, data_dir), sink, ckpt))
    return spark.read.parquet(sink)


def stream_outcome_counts(spark: SparkSession, data_dir: str, sink: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Running flights per month and outcome label."""
    sink, ckpt = _places(spark, "stream_outcomes", sink, checkpoint)
    streams.run_to_end(streams.start_outcome_counts(_flights(spark, data_dir), sink, ckpt))
    return streams.latest_snapshot(spark, sink).orderBy("Month", "label")


def stream_carrier_delay(spark: SparkSession, data_dir: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Running mean arrival delay of late, completed flights per carrier."""
    sink, ckpt = _places(spark, "stream_carrier_delay", sink, checkpoint)
    streams.run_to_end(streams.start_carrier_delay(_flights(spark, data_dir), sink, ckpt))
    return streams.latest_snapshot(spark, sink).select("UniqueCarrier", "late_flights", "Avg_Delay").orderBy(
        "UniqueCarrier")


def stream_delay_rate_by_hour(spark: SparkSession, data_dir: str, sink: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Running schedule-overrun share per scheduled departure hour."""
    sink, ckpt = _places(spark, "stream_hour_rate", sink, checkpoint)
    streams.run_to_end(streams.start_delay_rate_by_hour(_flights(spark, data_dir), sink, ckpt))
    return streams.latest_snapshot(spark, sink).select(
        "CRSDeptHr", "delayed", "on_time", "DelayedPercentage").orderBy("CRSDeptHr")


def stream_daily_delays_watermarked(spark: SparkSession, data_dir: str, sink: str | None = None,
                                    checkpoint: str | None = None) -> DataFrame:
    """Daily flight and delay counts, each day closed three days after the latest date seen."""
    sink, ckpt = _places(spark, "stream_daily", sink, checkpoint)
    streams.run_to_end(streams.start_daily_delays(_flights(spark, data_dir), sink, ckpt))
    return spark.read.parquet(sink).orderBy("flight_date")
