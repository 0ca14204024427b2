"""Removal of passages of words that stand earlier in the corpus.

A passage is a run of 20 words.  Suffixes of the texts are taken where a passage may
repeat and are split by the words at their anchors into groups that fit in memory;
where one short prefix is too common, whole passages serve as prefixes.  In each group
a suffix tree grows from the root, one word per level; leaves that branch off alone
are dropped.  Suffixes that are still together 20 words deep hang below an internal
node: they are a repeat, and all but the earliest are removed.

Defined results: a null text has no words; of documents without ``doc_id`` every
other is earlier; a row stored twice counts as one document; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.repeats import (
    Passages,
    content_units,
    covered_units,
    cut_column,
    per_text,
    repeated_passages,
    word_units,
)
from tarmac.llm.wordhash import ByteHasher, gather, mix, text_slices

_ANCHOR_WORDS = 8


def deep_nodes(codes: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes below internal nodes at ``depth``, and the node of each.

    ``codes`` are words and ``suffixes`` positions among them.  The tree grows one
    word per level; a suffix alone in its node is a leaf and goes.
    """
    alive, node = np.arange(len(suffixes)), np.zeros(len(suffixes), dtype=np.uint64)
    for level in range(depth):
        branch = mix(node * np.uint64(0x9E3779B97F4A7C15) + codes[suffixes[alive] + level])
        order = np.argsort(branch)
        branch = branch[order]
        new = np.append(True, branch[1:] != branch[:-1])[:len(branch)]
        number = np.cumsum(new) - 1
        shared = np.bincount(number)[number] > 1 if len(number) else new
        alive, node = alive[order][shared], number[shared].astype(np.uint64)
    return alive, node.astype(np.int64)


def later_passages(passages: Passages) -> Callable[[pa.Table], pa.Table]:
    """A judge that reports every passage of a group but the earliest of each."""

    def judge(part: pa.Table) -> pa.Table:
        place = part.column("place").combine_chunks()
        field = {n: place.field(n).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False) for n in ("no_id", "doc_id", "row", "at")}
        order = np.lexsort((field["row"], field["doc_id"], field["no_id"]))
        ranked = np.column_stack([field[n][order].astype(np.int64) for n in ("no_id", "doc_id", "row")])
        rank = np.zeros(len(order), dtype=np.int64)
        rank[order] = np.append(0, np.cumsum((ranked[1:] != ranked[:-1]).any(axis=1)))
        base = field["at"].astype(np.int64) - part.column("before").to_numpy()
        codes, suffixes, owners, starts, done = [], [], [], [], 0
        for first, _, units in content_units(part, passages):
            words = units.hashes(1)
            start = np.flatnonzero(passages.starts(units.bounds, max(0, len(words) - passages.length + 1)))
            owner = np.searchsorted(units.bounds, start, side="right") - 1
            codes.append(words)
            suffixes.append(done + start)
            owners.append(first + owner)
            starts.append(start - units.bounds[owner])
            done += len(words)
        owner, start = np.concatenate(owners), np.concatenate(starts)
        alive, node = deep_nodes(np.concatenate(codes), np.concatenate(suffixes), passages.length)
        where = (rank[owner] << 32) + base[owner] + start
        earliest = np.full(int(node.max()) + 1 if len(node) else 0, np.iinfo(np.int64).max)
        np.minimum.at(earliest, node, where[alive])
        return marked_starts(part, owner, start, alive[where[alive] > earliest[node]])

    return judge


def marked_starts(part: pa.Table, owner: np.ndarray, start: np.ndarray, marked: np.ndarray) -> pa.Table:
    """``key``, ``id`` and the list of marked starts for every row of ``part`` that has any."""
    marked = marked[np.argsort(owner[marked], kind="stable")]
    count = np.bincount(owner[marked], minlength=part.num_rows)
    rows = np.flatnonzero(count)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(count[rows])).astype(np.int32)), pa.array(start[marked].astype(np.int32)))
    return pa.table({"key": part.column("key").take(rows), "id": part.column("id").take(rows), "starts": lists})


def drop_repeated_words(spark: SparkSession, docs: DataFrame, length: int = 20, **limits: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    passages = Passages(word_units, length, min(_ANCHOR_WORDS, length))
    spans = repeated_passages(spark, keyed, passages, later_passages(passages), keep_first=True, **limits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            found = batch.column("spans")
            for texts in text_slices(batch.column("text")):
                units = word_units(texts, hasher)
                n = len(texts.bounds) - 1
                stays = ~covered_units(found.slice(texts.first, n), units.bounds, length)
                size = (units.end - units.start)[stays]
                left = per_text(stays, units.bounds)
                spaced = np.full(int((size + 1).sum()), 0x20, dtype=np.uint8)
                gaps = np.cumsum(size + 1) - 1
                letters = np.ones(len(spaced), dtype=bool)
                letters[gaps] = False
                spaced[letters] = gather(texts.data, units.start[stays], size)
                last = gaps[(np.cumsum(left) - 1)[left > 0]]
                lengths = per_text(np.where(stays, units.end - units.start + 1, 0), units.bounds) - (left > 0)
                words = np.diff(units.bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, n), pa.array(words), pa.array(words - left),
                     cut_column(pa.string(), np.delete(spaced, last), lengths)],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return keyed.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
