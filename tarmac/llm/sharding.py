"""Shards of near-equal bytes from a k-d tree over document metadata.

Every document is a point: its identifier, size, source and language.  A cell is
split at the weighted median of its widest dimension, weights being bytes, until
each leaf holds the bytes of one shard.  Documents of a shard are thus alike in
their metadata.

Medians come from distributed histograms, narrowed until the cut is exact to one
document or a thousandth of a shard.  The Spark driver holds the tree and the
histograms of its open cells, whatever the number of documents.

Defined results: a null text has 0 bytes; nulls in a dimension share one
coordinate; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import work_path

#: Fixed bytes that storing a document takes besides its text.
ROW_BYTES = 16
DIMENSIONS = ("by_id", "by_size", "by_source", "by_lang")
_HALF = 2 ** 20
_FULL = _HALF * _HALF


@dataclass
class Cell:
    """A box of documents that becomes ``shards`` shards, the first being ``first``."""

    first: int
    shards: int
    box: dict[str, tuple[int, int]] = field(default_factory=lambda: {d: (0, _FULL - 1) for d in DIMENSIONS})
    dimension: str = ""
    cut: int = 0
    low: Cell | None = None
    high: Cell | None = None

    def leaves(self) -> list[Cell]:
        return self.low.leaves() + self.high.leaves() if self.low else [self]

    def assign(self) -> Column:
        """The first shard of the leaf that a document falls into."""
        if not self.low:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.low.assign()).otherwise(self.high.assign())

    def split(self, dimension: str, cut: int) -> None:
        start, end = self.box[dimension]
        half = self.shards // 2
        self.dimension, self.cut = dimension, cut
        self.low = Cell(self.first, half, self.box | {dimension: (start, min(cut, end))})
        self.high = Cell(self.first + half, self.shards - half, self.box | {dimension: (min(cut + 1, end), end)})


@dataclass
class Median:
    """The search for one cell's cut: it lies in ``low .. high``, with ``before`` bytes below."""

    cell: Cell
    dimension: str
    low: int
    high: int
    step: int = 1
    before: float = 0
    bytes: float = -1
    rows: int = 2
    target: float = -1
    enough: float = 0

    def found(self) -> bool:
        return self.low >= self.high or self.rows <= 1 or self.bytes >= 0 and self.bytes <= self.enough

    def narrow(self, bins: list[tuple[int, float, int]]) -> None:
        """Move to the bin that holds the median; ``bins`` are (bin, bytes, rows) in order."""
        total = sum(b for _, b, _ in bins)
        if self.target < 0:
            self.target = total * (self.cell.shards // 2) / self.cell.shards
            self.enough = total / self.cell.shards / 1000
        start, end, self.rows = self.low, self.high, 0
        for at, size, rows in bins:
            self.low, self.bytes, self.rows = start + at * self.step, size, rows
            self.high = min(self.low + self.step - 1, end)
            if self.before + size >= self.target:
                break
            self.before += size

    def cut(self) -> int:
        below = self.target - self.before < self.before + self.bytes - self.target
        return self.low - 1 if below else self.high


def document_points(docs: DataFrame) -> DataFrame:
    """Identifier, size, text checksum and one 40-bit coordinate per dimension.

    The low 20 bits of a coordinate are a hash of the row, so that a value shared
    by a third of all documents can still be cut in the middle.
    """
    ids = docs.agg(F.min("doc_id").cast("double"), F.max("doc_id").cast("double")).first()
    width = max(1.0, (ids[1] or 0) - (ids[0] or 0))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    tie = F.pmod(F.xxhash64("doc_id", checksum), F.lit(_HALF))
    code = lambda name: F.coalesce(F.crc32(F.col(name).cast("binary")) % _HALF, F.lit(0))
    coordinates = {
        "by_id": F.coalesce((F.col("doc_id") - F.lit(ids[0] or 0)) / width, F.lit(0)) * (_HALF - 1),
        "by_size": F.log2(size + 1) / 32 * (_HALF - 1), "by_source": code("source"), "by_lang": code("lang")}
    return docs.select(
        "doc_id", (size + ROW_BYTES).cast("long").alias("size"), checksum.alias("text_crc32"),
        *[(F.floor(c).cast("long") * _HALF + tie).alias(name) for name, c in coordinates.items()])


def _histograms(points: DataFrame, root: Cell, medians: list[Median]) -> dict[int, list]:
    """Bytes and rows of every open cell in equal steps of its value range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {m.cell.first: np.zeros((2, (m.high - m.low) // m.step + 1)) for m in medians}
        for batch in batches:
            columns = {name: batch.column(name).to_numpy() for name in ("size", *DIMENSIONS)}
            inside = [(root, np.arange(batch.num_rows))]
            members = {}
            while inside:
                cell, rows = inside.pop()
                if cell.low:
                    lower = columns[cell.dimension][rows] <= cell.cut
                    inside += [(cell.low, rows[lower]), (cell.high, rows[~lower])]
                else:
                    members[cell.first] = rows
            for m in medians:
                rows = members[m.cell.first]
                values = columns[m.dimension][rows]
                rows = rows[(values >= m.low) & (values <= m.high)]
                at = (columns[m.dimension][rows] - m.low) // m.step
                total = sums[m.cell.first]
                total[0] += np.bincount(at, columns["size"][rows], total.shape[1])
                total[1] += np.bincount(at, minlength=total.shape[1])
        for first, total in sums.items():
            at = np.flatnonzero(total[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), first)), pa.array(at), pa.array(total[0, at]),
                 pa.array(total[1, at].astype(np.int64))], ["cell", "bin", "bytes", "rows"])

    bins = defaultdict(list)
    found = points.select("size", *DIMENSIONS).mapInArrow(count, "cell long, bin long, bytes double, rows long")
    for r in found.groupBy("cell", "bin").agg(F.sum("bytes"), F.sum("rows")).collect():
        bins[r[0]].append((r[1], r[2], r[3]))
    return {first: sorted(found) for first, found in bins.items()}


def grow_tree(points: DataFrame, shards: int, bins: int = 4096) -> Cell:
    """Split until every leaf holds one shard's share of the bytes."""
    root = Cell(0, shards)
    while parts := [c for c in root.leaves() if c.shards > 1]:
        medians = []
        for c in parts:
            widest = max(DIMENSIONS, key=lambda d: c.box[d][1] - c.box[d][0])
            medians.append(Median(c, widest, *c.box[widest]))
        while searched := [m for m in medians if not m.found()]:
            for m in searched:
                m.step = (m.high - m.low) // bins + 1
            found = _histograms(points, root, searched)
            for m in searched:
                m.narrow(found.get(m.cell.first, []))
        for m in medians:
            m.cell.split(m.dimension, m.cut())
    return root


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 40,
                    rows_per_bucket: int = 20_000) -> DataFrame:
    """Every document with its size, text checksum, shard and gapless slot within the shard."""
    path = work_path(spark, "shard-points")
    document_points(docs).write.parquet(path)
    points = spark.read.parquet(path)
    buckets = points.count() // (shards * rows_per_bucket) + 1
    placed = points.withColumn("shard", grow_tree(points, shards).assign()).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("at", F.row_number().over(inside) - 1).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).cast("long").alias("slot")))
