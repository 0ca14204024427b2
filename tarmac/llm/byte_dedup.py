"""Removal of every byte string of 400 bytes that occurs more than once.

Where strings may repeat, the surrounding bytes are gathered, aligned at an anchor
that equal strings share.  A collection of such surroundings is then indexed column
by column from the right: each round inserts one symbol per text, sorts the texts by
that symbol (keeping the order of the round before) and updates the longest common
prefixes of neighbours.  The sorted column is the positional form of the collection's
Burrows-Wheeler transform.  Neighbours that share 400 bytes or more are repeats.

Defined results: a null text has no bytes; a row stored twice repeats itself; matches
never cross documents; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.repeats import (
    Passages,
    byte_units,
    content_units,
    covered_units,
    cut_column,
    per_text,
    repeated_passages,
)
from tarmac.llm.substring_dedup import marked_starts
from tarmac.llm.wordhash import text_slices

#: Long enough that texts which share an anchor mostly share the whole string too.
_ANCHOR_BYTES = 160
_NONE = 256


def _insert_column(symbols: np.ndarray, order: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the texts by one more symbol in front, and update the common prefixes of neighbours."""
    column = symbols[order]
    turn = np.argsort(column, kind="stable")
    above, below = turn[:-1], turn[1:]
    least = np.minimum.reduceat(np.append(common, 0), np.column_stack([above + 1, below + 1]).ravel())[::2]
    same = (column[above] == column[below]) & (column[below] != _NONE)
    return order[turn], np.append(0, np.where(same, least + 1, 0))


def repeated_columns(symbols: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per column, from the right, the texts whose next ``length`` symbols another text has there too.

    ``symbols`` has one row per column and one entry per text; 256 stands for none.
    """
    texts = symbols.shape[1]
    order, common = np.arange(texts), np.zeros(texts, dtype=np.int64)
    for column in range(len(symbols) - 1, -1, -1):
        if texts < 2:
            return
        order, common = _insert_column(symbols[column], order, common)
        long = np.flatnonzero(common >= length)
        if len(long):
            yield column, order[np.union1d(long, long - 1)]


def shared_strings(passages: Passages) -> Callable[[pa.Table], pa.Table]:
    """A judge that reports every string of a group that another text has at the same place."""
    reach = passages.length - passages.gram

    def judge(part: pa.Table) -> pa.Table:
        before = part.column("before").to_numpy().astype(np.int64)
        symbols = np.full((reach + passages.length, part.num_rows), _NONE, dtype=np.int16)
        for first, texts, units in content_units(part, passages):
            size = np.diff(units.bounds)
            owner = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(texts.data)) - units.bounds[owner] + reach - before[first + owner]
            symbols[at, first + owner] = texts.data
        owners, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for column, found in repeated_columns(symbols, passages.length):
            owners.append(found)
            starts.append(column - reach + before[found])
        owner, start = np.concatenate(owners), np.concatenate(starts)
        return marked_starts(part, owner, start, np.arange(len(owner)))

    return judge


def drop_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = 400, **limits: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    passages = Passages(byte_units, length, min(_ANCHOR_BYTES, length))
    spans = repeated_passages(spark, keyed, passages, shared_strings(passages), keep_first=False, **limits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("spans")
            for texts in text_slices(batch.column("text")):
                n = len(texts.bounds) - 1
                gone = covered_units(found.slice(texts.first, n), texts.bounds, length)
                begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
                first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
                begins[first] = gone[first]
                sizes, removed = np.diff(texts.bounds), per_text(gone, texts.bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, n), pa.array(sizes), pa.array(removed),
                     pa.array(per_text(begins, texts.bounds)), cut_column(pa.binary(), texts.data[~gone], sizes - removed)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
