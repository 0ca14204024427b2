"""Curation of raw on-time text: sound lines become the flight table, the others are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import texts_to_numbers
from tarmac.plans.ingest import StoredTable
from tarmac.schema import COLUMN_TYPES, ROW_KEY
from tarmac.sources.csv import type_flights, write_new_table

REASON = "reason"


def judge_lines(raw: DataFrame) -> DataFrame:
    """Each distinct line once, as text, with the first ``reason`` against it or null.

    - ``row_index``: the row index is missing, or another line has the same.
    - ``taxi_in``, ``taxi_out``: the taxi time is missing though the flight was flown.
    - ``scheduled_time``: the scheduled time is missing though the flight wasn't diverted.

    Values count as missing if they are after typing.  Neither the order of the lines nor
    repeating them changes anything.
    """
    typed = lambda c: texts_to_numbers(F.array(c), COLUMN_TYPES[c])[0]
    flown = F.col("CancellationCode") == "N"
    fault = (F.when(typed("TaxiIn").isNull() & flown & (typed("Diverted") == 0), "taxi_in")
             .when(typed("TaxiOut").isNull() & flown, "taxi_out")
             .when(typed("CRSElapsedTime").isNull() & (typed("Diverted") == 0), "scheduled_time"))
    lines = raw.select(F.struct(*raw.columns).alias("line"), typed(ROW_KEY).alias("index"), fault.alias("fault")).distinct()
    shared = lines.groupBy(F.col("index").alias("shared")).agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    # a null-safe join filters neither side, so both use the same distinct lines
    judged = lines.join(shared, F.col("index").eqNullSafe(F.col("shared")), "left")
    no_index = F.col("index").isNull() | F.col("lines").isNotNull()
    return judged.select("line.*", F.when(no_index, "row_index").otherwise(F.col("fault")).alias(REASON))


def curate_flights(raw: DataFrame, path: str) -> StoredTable:
    """Write the sound lines, typed, as a new flight table under ``path``.

    Beside it, ``<path>_quarantine`` keeps the other lines with their text and reason,
    ``<path>_lines`` all judged lines, and ``<path>_audit/reasons`` the number of lines
    per reason (null for the flight table).  Nothing is overwritten.
    """
    spark = raw.sparkSession
    write_new_table(judge_lines(raw), f"{path}_lines")
    lines = spark.read.parquet(f"{path}_lines")
    write_new_table(type_flights(lines.where(F.col(REASON).isNull()).drop(REASON)), path)
    write_new_table(lines.where(F.col(REASON).isNotNull()), f"{path}_quarantine")
    write_new_table(lines.groupBy(REASON).agg(F.count(F.lit(1)).alias("lines")).coalesce(1), f"{path}_audit/reasons")
    audits = {"quarantine": f"{path}_quarantine", "reasons": f"{path}_audit/reasons"}
    return StoredTable(spark.read.parquet(path), path, {name: spark.read.parquet(p) for name, p in audits.items()})
