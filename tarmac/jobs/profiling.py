"""Profiling and storage jobs over a data folder, each taking ``(spark, data_dir)``.

Jobs that store a table write it under the session's shared checkpoint
folder (``spark.checkpoint.dir``) in a new, uniquely named location and
return the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import ingest, profiling, reports
from tarmac.session import work_path
from tarmac.sources.csv import infer_types
from tarmac.sources.flights import load_flights, load_raw_flights, read_table

JDBC_URL_CONF = "spark.tarmac.jdbc.url"


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of the typed flight table."""
    return profiling.typed_missing_counts(load_flights(spark, data_dir))


def missing_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of the raw on-time text."""
    return profiling.raw_missing_counts(load_raw_flights(spark, data_dir))


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that test whether missing times are explained by diversion or cancellation."""
    return profiling.raw_missing_audit(load_raw_flights(spark, data_dir))


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows missing taxi-out or scheduled elapsed time, per rule."""
    return profiling.raw_missing_value_rows(load_raw_flights(spark, data_dir))


def row_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against exact distinct row-index values of the raw text."""
    return profiling.row_key_uniqueness(load_raw_flights(spark, data_dir))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against an approximate distinct row-index count of the raw text."""
    return profiling.row_key_uniqueness_approx(load_raw_flights(spark, data_dir))


def zero_filled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting form of the flight table: no NULL, no NaN."""
    return profiling.zero_filled_flights(load_flights(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of every numeric column of the labelled flights."""
    return profiling.numeric_histograms(load_flights(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the numeric columns of the labelled flights."""
    return profiling.correlation_matrix(load_flights(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with exact quartiles of the labelled flights."""
    return profiling.numeric_summary(load_flights(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with sketch quartiles of the labelled flights."""
    return profiling.approx_numeric_summary(load_flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quartiles per carrier."""
    return profiling.approx_delay_quantiles(load_flights(spark, data_dir))


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw on-time records with column types inferred from their text."""
    return infer_types(load_raw_flights(spark, data_dir))


def ingest_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and type the raw on-time records and store them as a new flight table."""
    stored = ingest.ingest_flights(load_raw_flights(spark, data_dir), work_path(spark, "flights"))
    return stored.table


def label_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flight table with its four-class label and return ``(_c0, label)``."""
    stored = ingest.store_labelled(read_table(spark, data_dir, "ontime"), work_path(spark, "labelled_flights"))
    return stored.table.select("_c0", reports.LABEL)


def jdbc_url(spark: SparkSession) -> str:
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"Set {JDBC_URL_CONF} to the JDBC URL of a database every executor can reach")
    # an in-memory embedded database lives inside this one local JVM
    return f"jdbc:derby:memory:tarmac_{uuid.uuid4().hex};create=true"


def table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed flights to a new database table and read it back in parallel."""
    table = "FLIGHTS_" + uuid.uuid4().hex[:12].upper()
    return ingest.round_trip_jdbc(load_flights(spark, data_dir), jdbc_url(spark), table)


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled flights stored more than once under different row indexes."""
    return profiling.duplicate_flights(load_flights(spark, data_dir))


def tail_number_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, placeholder and over-long tail numbers per carrier."""
    return profiling.tail_number_quality(load_flights(spark, data_dir))
