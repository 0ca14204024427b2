"""Row selections and label columns over flight DataFrames.

Each function is one ``where`` or ``withColumn`` over the expressions in
``tarmac.functions``, so it fuses into the surrounding plan and its flag and
code tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    completed,
    delay_label,
    late_completed,
    outcome_label,
    outcome_label3,
)
from tarmac.schema import TARGET


def completed_by_flags(flights: DataFrame) -> DataFrame:
    """Flights with ``Cancelled = 0`` and ``Diverted = 0``; a missing flag drops the row."""
    return flights.where(completed())


def late_arrivals(flights: DataFrame, minutes: float = 0) -> DataFrame:
    """Flown, undiverted flights with code ``N`` that arrived more than ``minutes`` late."""
    return flights.where(late_completed(minutes=minutes))


def filter_months(flights: DataFrame, months: Iterable[int] = (10, 11, 12)) -> DataFrame:
    """Flights in the listed months (a plain ``IN`` that prunes month partitions when the table has them)."""
    return flights.where(F.col("Month").isin(*list(months)))


def with_outcome_label3(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Flights with the three-class ``label`` (0 slightly, 1 highly delayed, 2 anything else)."""
    return flights.withColumn("label", outcome_label3(threshold))


def with_outcome_label(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Flights with the four-class ``label`` (0 slightly, 1 highly delayed, 2 cancelled or unknown, 3 diverted)."""
    return flights.withColumn("label", outcome_label(threshold))


def with_delay_label(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Flights with the binary ``classification_label`` (whole minutes late above ``threshold``)."""
    return flights.withColumn(TARGET, delay_label(threshold))
