"""Labelled documents for training: a bounded, reproducible sample, and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(parts: int) -> Column:
    """``crc32`` of the identifier's text modulo ``parts``; a null identifier gives 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int,
                    most_rows: int) -> DataFrame:
    """``text`` and ``label`` (double) of at most ``most_rows`` labelled documents.

    Documents whose remainder is ``held_out`` never appear.  The choice depends on
    identifiers only.  A document labelled twice gets its larger label.  The chosen
    identifiers, at most ``most_rows``, are small enough to broadcast.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & (id_remainder(parts) != held_out))
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
