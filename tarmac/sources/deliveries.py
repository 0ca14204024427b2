"""A flight table that grows by named deliveries, each loaded exactly once.

A load first writes the delivery's rows and their monthly outcome counts to new files.
Then it records the delivery in the ``loads`` table, in one file of one row, which Spark
moves into place at once.  Readers follow the records only.  So rows, counts and record
become visible together, and files of a load that broke off are never read; loading
again writes new ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.expressions import outcome_label

LOADS_SCHEMA = "delivery string, rows_path string, months_path string"
OUTCOMES = ["slightly_delayed", "highly_delayed", "cancelled", "diverted"]


def outcomes_by_month(flights: DataFrame) -> DataFrame:
    """``flights`` and the number with each outcome per year and month of the flight date."""
    return flights.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.count_if(outcome_label() == label).alias(name) for label, name in enumerate(OUTCOMES)])


@dataclass
class DeliveredFlights:
    """The flight table stored under ``path``; an empty or missing folder is a table without loads."""

    spark: SparkSession
    path: str

    def loads(self) -> DataFrame:
        """One row per delivery in the table, with the paths of its rows and monthly counts.

        If two loads of one delivery ran at once and both finished, one of them counts.
        """
        try:
            records = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.path}/loads")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            records = self.spark.createDataFrame([], LOADS_SCHEMA)
        return records.groupBy("delivery").agg(F.min_by(F.struct("rows_path", "months_path"), "rows_path").alias("p")
                                               ).select("delivery", "p.*")

    def load(self, delivery: str, flights: DataFrame) -> bool:
        """Add all rows of a delivery; false, and nothing done, if it is in the table already.

        Only the months that the delivery touches get new counts.
        """
        if not self.loads().where(F.col("delivery") == delivery).isEmpty():
            return False
        folder = f"{self.path}/deliveries/{uuid.uuid4().hex}"
        rows, months = f"{folder}/rows", f"{folder}/months"
        flights.write.parquet(rows)
        outcomes_by_month(self.spark.read.parquet(rows)).coalesce(1).write.parquet(months)
        record = self.spark.createDataFrame([(delivery, rows, months)], LOADS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")
        return True

    def _read(self, column: str) -> DataFrame | None:
        paths = [r[0] for r in self.loads().select(column).collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def flights(self) -> DataFrame | None:
        """All rows of all deliveries; ``None`` before the first load."""
        return self._read("rows_path")

    def monthly_outcomes(self) -> DataFrame | None:
        """Outcome counts per year and month over the whole table; ``None`` before the first load.

        They add up the counts made by each load, so no flight is read again.
        """
        counts = self._read("months_path")
        return None if counts is None else counts.groupBy("Year", "Month").agg(
            *[F.sum(c).alias(c) for c in ("flights", *OUTCOMES)]).orderBy("Year", "Month")
