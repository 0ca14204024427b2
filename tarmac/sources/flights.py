"""Readers for the stored flight tables and the carrier and airport code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.expressions import null_if_nan


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def normalise_missing(df: DataFrame) -> DataFrame:
    """The same rows with NaN in floating-point columns turned into NULL.

    Downstream averages, comparisons and counts then treat NaN and NULL alike.
    Other columns pass through untouched, so column pruning still reaches the
    scan.
    """
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(null_if_nan(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The typed flight table at ``path`` with NaN read as missing."""
    return normalise_missing(spark.read.parquet(path))


def load_flights(spark: SparkSession, data_dir: str, name: str = "ontime") -> DataFrame:
    """The typed flight table of a data folder with NaN read as missing."""
    return read_flights(spark, table_path(data_dir, name))


def load_raw_flights(spark: SparkSession, data_dir: str, name: str = "ontime_csv") -> DataFrame:
    """The raw, all-text flight records of a data folder."""
    return read_table(spark, data_dir, name)


def load_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier code list: ``code``, ``description``."""
    return read_table(spark, data_dir, "carrier_codes")


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport code list: ``iata``, ``airport``, ``city``, ``state``, ``country``, ``lat``, ``lon``."""
    return read_table(spark, data_dir, "airport_codes")
