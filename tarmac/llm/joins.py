"""Joins that adapt to the size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of short keys is broadcast; at some 100 bytes a row, 50 MB.
MOST_BROADCAST = 500_000


def sized(keys: DataFrame) -> DataFrame:
    """A table of short keys, marked for broadcast if it is small; else its join shuffles."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else keys


def prefiltered(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` without some that a later join with ``keys`` would drop.

    Few keys are broadcast, and only matching rows are shuffled by the join; with many
    keys the join alone does the work.
    """
    return rows.join(F.broadcast(keys), name, "left_semi") if keys.count() <= MOST_BROADCAST else rows
