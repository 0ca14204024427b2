"""Search for passages that occur more than once, whatever they are made of.

Passages are runs of ``length`` units (words or bytes).  Of every passage, the gram
with the smallest hash is its anchor, so equal passages have equal anchors at equal
offsets.  Only anchors that occur again are followed up: the text around them is
gathered by anchor, identical surroundings count once, and a judge compares the
rest.  Whole copies of a text are set aside before.  Anchors around which too many different surroundings stand are judged passage
by passage instead, so no task holds a group that grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.joins import prefiltered, sized
from tarmac.llm.wordhash import ByteHasher, Texts, find_words, gather, mix, text_slices, window_codes
from tarmac.session import work_path

#: Surroundings of one anchor that a task compares at most.
MOST_IN_GROUP = 20_000


@dataclass
class Units:
    """Byte ranges of the units of a slice of texts, and the range of units of each text."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: Callable[[int], np.ndarray]


def word_units(texts: Texts, hasher: ByteHasher) -> Units:
    words = find_words(texts, hasher, lower=False)
    return Units(words.start, words.end, words.bounds, lambda size: window_codes(words.codes, size))


def byte_units(texts: Texts, hasher: ByteHasher) -> Units:
    at = np.arange(len(texts.data) + 1)

    def hashes(size: int) -> np.ndarray:
        n = max(0, len(texts.data) - size + 1)
        return mix(hasher.ranges(hasher.prefix(texts.data), at[:n], at[size:size + n]))

    return Units(at[:-1], at[1:], texts.bounds, hashes)


@dataclass
class Passages:
    """What repeats: ``length`` units as cut by ``units``, found by anchors of ``gram`` units."""

    units: Callable[[Texts, ByteHasher], Units]
    length: int
    gram: int

    def starts(self, bounds: np.ndarray, n: int) -> np.ndarray:
        """For ``n`` window starts, whether the window lies in one text."""
        last = np.repeat(bounds[1:], np.diff(bounds))[:n]
        return np.arange(n) + self.length <= last


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every run of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.resize(values, (-(-len(values) // width), width))
    upto = best.accumulate(blocks, axis=1).ravel()
    onward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(onward[:n], upto[width - 1:width - 1 + n])


def anchors(units: Units, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Unit positions and hashes of the smallest gram of every passage."""
    grams = units.hashes(passages.gram)
    width = passages.length - passages.gram + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), grams[:0]
    least = _sliding(np.minimum, grams, width)
    least[~passages.starts(units.bounds, len(least))] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams) & (grams > 0))
    return chosen, grams[chosen]


def _anchor_rows(docs: DataFrame, passages: Passages) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for texts in text_slices(batch.column("text")):
                units = passages.units(texts, hasher)
                at, keys = anchors(units, passages)
                text = np.searchsorted(units.bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(rows[texts.first + text]),
                     pa.array((at - units.bounds[text]).astype(np.int32))], ["key", "row", "at"])

    return docs.select("row", "text").mapInArrow(find, "key long, row long, at int")


def _surroundings(docs: DataFrame, passages: Passages) -> DataFrame:
    """The text around every anchor in ``found``, as far as passages with that anchor reach.

    Surroundings that repeat within a slice of texts are sent once; the others of the
    same ``key`` and ``id`` have empty ``content``.
    """
    reach = passages.length - passages.gram

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            found = batch.column("found")
            counts = np.diff(found.offsets.to_numpy())
            flat = found.flatten()
            at_all, keys_all = flat.field("at").to_numpy(), flat.field("key").to_numpy()
            ends = np.append(0, np.cumsum(counts))
            for texts in text_slices(batch.column("text")):
                units = passages.units(texts, hasher)
                n = len(texts.bounds) - 1
                mine = slice(ends[texts.first], ends[texts.first + n])
                text = np.repeat(np.arange(n), counts[texts.first:texts.first + n])
                at = units.bounds[text] + at_all[mine]
                first = np.maximum(units.bounds[text], at - reach)
                last = np.minimum(units.bounds[text + 1], at + passages.length) - 1
                keys = keys_all[mine]
                ids = mix(hasher.ranges(hasher.prefix(texts.data), units.start[first], units.end[last])
                          + (at - first).astype(np.uint64)).view(np.int64)
                order = np.lexsort((ids, keys))
                again = np.zeros(len(at), dtype=bool)
                again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (ids[order[1:]] == ids[order[:-1]])
                for some in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1):
                    start = units.start[first[some]]
                    length = np.where(again[some], 0, units.end[last[some]] - start)
                    content = pa.Array.from_buffers(pa.binary(), len(some), [
                        None, pa.py_buffer(np.append(0, np.cumsum(length)).astype(np.int32)),
                        pa.py_buffer(gather(texts.data, start, length))])
                    origin = pa.array(texts.first + text[some])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[some]), pa.array(ids[some]), pa.array((at - first)[some].astype(np.int32)), content,
                         batch.column("doc_id").take(origin), batch.column("row").take(origin),
                         pa.array(at_all[mine][some])], ["key", "id", "before", "content", "doc_id", "row", "at"])

    return docs.mapInArrow(cut, "key long, id long, before int, content binary, doc_id long, row long, at int")


def content_units(part: pa.RecordBatch | pa.Table, passages: Passages) -> Iterator[tuple[int, Texts, Units]]:
    """Units of stored surroundings, slice by slice, with the row at which the slice begins."""
    hasher, column = ByteHasher(), part.column("content")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for texts in text_slices(column):
        yield texts.first, texts, passages.units(texts, hasher)


def _single_passages(contexts: DataFrame, passages: Passages) -> DataFrame:
    """Every passage of the given surroundings as two hashes and its offset from the anchor."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, units in content_units(batch, passages):
                a = units.hashes(passages.length)
                start = np.flatnonzero(passages.starts(units.bounds, len(a)))
                text = np.searchsorted(units.bounds, start, side="right") - 1
                half = units.hashes(passages.length // 2)
                rows = pa.array(first + text)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in ("key", "id", "place", "before")),
                     pa.array((start - units.bounds[text]).astype(np.int32)),
                     pa.array(a[start].view(np.int64)), pa.array(half[start].view(np.int64))],
                    ["key", "id", "place", "before", "start", "a", "b"])

    place = contexts.schema["place"].dataType.simpleString()
    return contexts.select("key", "id", "place", "before", "content").mapInArrow(
        digest, f"key long, id long, place {place}, before int, start int, a long, b long").withColumn(
        "offset", F.col("start") - F.col("before"))


def _text_hashes(docs: DataFrame) -> DataFrame:
    return docs.filter("text is not null").select(
        "row", "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def text_copies(texts: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Rows that need no search since an earlier row has the same text, and rows that repeat as a whole."""
    origin = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = texts.groupBy("a", "b").agg(F.min(origin).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = texts.join(groups, ["a", "b"]).select("row", (F.col("row") != F.col("first.row")).alias("later")).distinct()
    later = rows.filter("later").select("row")
    return later, later if keep_first else rows.select("row")


def repeated_passages(spark: SparkSession, docs: DataFrame, passages: Passages, judge: Callable[[pa.Table], pa.Table],
                      keep_first: bool, most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``row`` and ``starts``, the unit positions of repeated passages, for every row that has any.

    ``docs`` has ``row`` (a key of identifier and text), ``doc_id`` and ``text``.  With
    ``keep_first``, the first occurrence of a passage (smallest ``doc_id``, then position)
    is not reported.  ``judge`` gets distinct surroundings, complete by anchor, and
    returns ``key``, ``id`` and the repeated ``starts`` of each.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"repeats-{name}")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    copied, whole_rows = text_copies(stored(_text_hashes(docs), "texts"), keep_first)
    docs = docs.join(sized(stored(copied, "copied")), "row", "left_anti")
    found = _anchor_rows(docs, passages).repartition("key")
    where = F.xxhash64("row", "at")
    again = found.groupBy("key").agg(F.min(where).alias("a"), F.max(where).alias("b")).filter("a <> b").select("key")
    by_row = stored(found.join(again, "key").distinct().groupBy("row").agg(
        F.collect_list(F.struct("at", "key")).alias("found")), "anchors")
    around = _surroundings(prefiltered(docs, by_row.select("row"), "row").join(by_row, "row").select("row", "doc_id", "text", "found"), passages)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "at")
    around = stored(around.select(
        "key", "id", "before", "content", place.alias("place")), "around")
    contexts = stored(around.groupBy("key", "id").agg(
        F.first("before").alias("before"), F.max("content").alias("content"),
        F.min("place").alias("place"), F.count(F.lit(1)).alias("n")), "contexts")

    crowded = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("m")).filter(F.col("m") > most_in_group).select("key")
    crowded = stored(crowded, "crowded")
    parts = contexts.count() // most_in_group + 1
    judged = (contexts.join(crowded, "key", "left_anti").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
              .groupBy("part").applyInArrow(judge, "key long, id long, starts array<int>"))
    single = _single_passages(contexts.join(crowded, "key", "left_semi"), passages)
    same = ["key", "offset", "a", "b"]
    best = single.groupBy(*same).agg(F.min("place").alias("best"), F.count(F.lit(1)).alias("m")).filter("m > 1")
    marked = single.join(best, same)
    if keep_first:
        marked = marked.filter("place <> best")
    judged = judged.union(marked.groupBy("key", "id").agg(F.collect_list("start").alias("starts")))

    whole = F.col("place") != F.col("first") if keep_first else F.col("n") > 1
    spans = (around.select("key", "id", "before", "place")
             .join(contexts.select("key", "id", "n", F.col("place").alias("first")), ["key", "id"])
             .join(judged, ["key", "id"], "left")
             .select("place.row", "place.at", (F.col("place.at") - F.col("before")).alias("base"),
                    whole.alias("whole"), "starts")
             .filter("whole or size(starts) > 0").distinct())
    spans = spans.select("row", "base", "at", F.when(~F.col("whole"), F.col("starts")).alias("starts"))
    everything = whole_rows.selectExpr("row", "0 AS base", f"{2 ** 30} AS at", "CAST(NULL AS array<int>) AS starts")
    return spans.union(everything).groupBy("row").agg(F.collect_list(F.struct("base", "at", "starts")).alias("spans"))


def covered_units(spans: pa.ListArray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Which units of a slice of texts lie in a repeated passage.

    ``spans`` has one entry per text, null without any; ``bounds`` gives the units of each
    text.  Spans without ``starts`` repeat as a whole.
    """
    flat = spans.flatten()
    text = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    base, at = (flat.field(c).to_numpy().astype(np.int64) for c in ("base", "at"))
    starts = flat.field("starts")
    listed = np.repeat(bounds[text] + base, pc.fill_null(pc.list_value_length(starts), 0).to_numpy()) + starts.flatten().to_numpy()
    last = np.minimum(np.diff(bounds)[text], at + length) - length
    whole = starts.is_null().to_numpy(zero_copy_only=False) & (last >= base)
    first = np.concatenate([listed, (bounds[text] + base)[whole]])
    end = np.concatenate([listed, (bounds[text] + last)[whole]]) + length
    n = int(bounds[-1]) + 1
    return np.cumsum(np.bincount(first, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0


def per_text(amounts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the amounts that belong to each text."""
    return np.diff(np.append(0, np.cumsum(amounts, dtype=np.int64))[bounds])


def cut_column(kind: pa.DataType, data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A column of texts whose bytes stand one after the other in ``data``."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
