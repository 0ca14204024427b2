"""Exact, seeded, partitioning-independent sampling and ranking.

Every row gets a salted 64-bit hash of its key; the random order is the order
of ``(hash read as an unsigned number, key)``.  Because hashes are uniform, their top bits split the rows
into equal buckets whatever the keys look like, so no bucket is hot:

- counting rows per bucket is one grouped aggregate whose result is bounded
  by the number of buckets (times the number of groups);
- cumulative bucket counts (computed on the Spark driver from that bounded
  table) locate the bucket that holds any wanted rank;
- only the rows of that one boundary bucket are ranked with a window.

The same seed and input always give the same rows, however the input is
partitioned, and a different ``stage`` name gives an independent draw.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 12


def salted_hash(key: str | Column, stage: str, seed: int) -> Column:
    """Uniform 64-bit hash of ``key`` salted by a stage name and a seed."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{stage}:{seed}"), k)


def _with_order(df: DataFrame, key: str, stage: str, seed: int, bits: int) -> DataFrame:
    h = salted_hash(key, stage, seed)
    return df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bits).cast("int"))


def _bucket_counts(ordered: DataFrame, by: Sequence[str]) -> dict[tuple, list[tuple[int, int]]]:
    rows = ordered.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("n")).collect()
    out: dict[tuple, list[tuple[int, int]]] = {}
    for r in rows:
        out.setdefault(tuple(r[c] for c in by), []).append((r["__b"], r["n"]))
    for g in out:
        out[g].sort()
    return out


def group_sizes(df: DataFrame, by: Sequence[str]) -> dict[tuple, int]:
    """Rows per group (a small grouped count)."""
    return {tuple(r[c] for c in by): r["n"] for r in df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}


def take_first(df: DataFrame, key: str, stage: str, seed: int, n: int | Mapping[tuple, int],
               by: Sequence[str] = (), bits: int = BUCKET_BITS, max_boundary_rows: int = 2_000_000) -> DataFrame:
    """The first ``n`` rows of each group in the seeded random order, without replacement.

    ``n`` is a number for every group or a mapping from group values to a
    number.  Rows are bucketed by the top ``bits`` bits of their hash; bucket
    counts locate the bucket where each group's cut falls.  While that
    boundary bucket holds more than ``max_boundary_rows`` rows it is split
    again by the next ``bits`` bits of the hash (one more counting pass over
    the rows of that bucket only), so the window that finds the last row taken
    ranks a bounded number of rows per group however large the input.  The result
    is one filter over ``df``: hash and key up to those of that last row.  ``key``
    identifies a row; rows that share the last row's key are all taken.
    """
    by = list(by)
    ordered = df.withColumn("__h", salted_hash(key, stage, seed))
    def wanted(g: tuple) -> int:
        return int((n.get(g, 0) if isinstance(n, Mapping) else n) or 0)

    # per group: (prefix length in bits, boundary prefix, rows still wanted inside it)
    state: dict[tuple, tuple[int, int, int]] = {}
    pending: dict[tuple, tuple[int, int, int]] | None = None   # None: every group, at the top level
    level = 0
    while pending is None or pending:
        length = (level + 1) * bits           # stays below 64, so prefixes are unsigned
        prefix = F.shiftrightunsigned(F.col("__h"), 64 - length)
        parent = F.shiftrightunsigned(F.col("__h"), 64 - level * bits) if level else F.lit(0)
        scope = ordered
        if pending is not None:
            cond = None
            for g, (_, p, _) in pending.items():
                c = parent == F.lit(p)
                for col, v in zip(by, g):
                    c = c & (F.col(col) == F.lit(v))
                cond = c if cond is None else (cond | c)
            scope = ordered.where(cond)
        rows = scope.groupBy(*by, prefix.alias("__b")).agg(F.count(F.lit(1)).alias("n")).collect()
        buckets: dict[tuple, list[tuple[int, int]]] = {}
        for r in rows:
            buckets.setdefault(tuple(r[c] for c in by), []).append((r["__b"], r["n"]))
        if pending is None:
            pending = {g: (0, 0, wanted(g)) for g in buckets}
        nxt = {}
        for g, (_, p, rest) in pending.items():
            seen = 0
            found = None
            for b, cnt in sorted(buckets.get(g, [])):
                if seen + cnt >= rest:
                    found = (b, rest - seen, cnt)
                    break
                seen += cnt
            if found is None:                 # fewer rows than wanted: keep everything up to the parent
                state[g] = (length, (p + 1) << (length - level * bits) if level else 1 << length, 0)
                continue
            b, left, cnt = found
            if cnt > max_boundary_rows and left > 0 and length + bits < 64:
                nxt[g] = (length, b, left)
            else:
                state[g] = (length, b, left)
        pending = nxt
        level += 1
    if not state:
        return df.limit(0)

    def in_group(g: tuple) -> Column:
        return reduce(and_, [F.col(c) == F.lit(v) for c, v in zip(by, g)], F.lit(True))

    def bucket(length: int) -> Column:
        return F.shiftrightunsigned(F.col("__h"), 64 - length)

    # the last row taken from each boundary bucket; only the rows of those buckets are ranked
    edges = {g: edge for g, edge in state.items() if edge[2] > 0}
    cuts: dict[tuple, tuple] = {}
    if edges:
        wanted_rows = reduce(or_, [in_group(g) & (bucket(length) == b) for g, (length, b, _) in edges.items()])
        last = reduce(lambda other, g: F.when(in_group(g), F.lit(edges[g][2])).otherwise(other), edges, F.lit(0))
        ranked = ordered.where(wanted_rows).select(*by, "__h", key, last.alias("__last")).withColumn(
            "__rn", F.row_number().over(Window.partitionBy(*by).orderBy("__h", key)))
        cuts = {tuple(r[c] for c in by): (r["__h"], r[key]) for r in ranked.where("__rn = __last").collect()}
    taken = []
    for g, (length, b, left) in state.items():
        rows = bucket(length) < F.lit(b)
        if left > 0:
            h, last_key = cuts[g]
            rows = rows | ((bucket(length) == b) & ((F.col("__h") < h) | ((F.col("__h") == h) & (F.col(key) <= last_key))))
        taken.append(in_group(g) & rows)
    return ordered.where(reduce(or_, taken)).select(*df.columns)


def exact_rank(df: DataFrame, key: str, stage: str, seed: int, by: Sequence[str] = (),
               name: str = "rank", bits: int = BUCKET_BITS, max_bucket_rows: int = 2_000_000,
               max_bits: int = 20) -> DataFrame:
    """0-based position of every row within its group in the seeded random order.

    Ranks are exact: bucket offsets (a bounded table, broadcast) plus a
    ``row_number`` inside each bucket.  The window is partitioned by group and
    bucket, so the sort is spread evenly over many tasks.  When the largest
    bucket would exceed ``max_bucket_rows``, the buckets are narrowed (more
    hash bits, up to ``max_bits``, so the offsets table never exceeds
    ``groups x 2**max_bits`` rows) before ranking.
    """
    by = list(by)
    ordered = _with_order(df, key, stage, seed, bits)
    counts = _bucket_counts(ordered, by)
    largest = max((c for buckets in counts.values() for _, c in buckets), default=0)
    if largest > max_bucket_rows and bits < max_bits:
        bits = min(max_bits, bits + math.ceil(math.log2(largest / max_bucket_rows)))
        ordered = _with_order(df, key, stage, seed, bits)
        counts = _bucket_counts(ordered, by)
    offsets = []
    for g, buckets in counts.items():
        seen = 0
        for b, cnt in buckets:
            offsets.append((*g, b, seen))
            seen += cnt
    schema = T.StructType(
        [T.StructField(c, df.schema[c].dataType) for c in by]
        + [T.StructField("__b", T.IntegerType()), T.StructField("__off", T.LongType())]
    )
    off = df.sparkSession.createDataFrame(offsets, schema)
    # bounded by groups x 2**max_bits rows
    w = Window.partitionBy(*by, "__b").orderBy("__h", key)
    return (
        ordered.join(F.broadcast(off), on=[*by, "__b"], how="inner")
        .withColumn(name, (F.col("__off") + F.row_number().over(w) - 1).cast("bigint"))
        .select(*df.columns, name)
    )


def balance_classes(df: DataFrame, target: str, key: str, seed: int, stage: str = "balance") -> DataFrame:
    """All rows of the smaller class and as many seeded random rows of the larger one.

    With ``m`` the size of the smaller class (class 0 on a tie), both classes
    end with exactly ``m`` rows.
    """
    sizes = group_sizes(df, [target])
    m = min(sizes.values()) if sizes else 0
    if len(sizes) < 2:
        m = 0
    return take_first(df, key, stage, seed, {g: m for g in sizes}, by=[target])


def sample_exact(df: DataFrame, key: str, seed: int, n: int = 300000, stage: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` seeded random rows, without replacement."""
    return take_first(df, key, stage, seed, n)


def split_holdout(df: DataFrame, key: str, seed: int, fraction: float = 0.8, stage: str = "holdout",
                  name: str = "split") -> DataFrame:
    """Label the first ``floor(fraction * n)`` rows of a seeded random order ``train``, the rest ``valid``."""
    total = df.count()
    n_train = int(fraction * total)
    ranked = exact_rank(df, key, stage, seed, name="__r")
    return ranked.withColumn(name, F.when(F.col("__r") < n_train, F.lit("train")).otherwise(F.lit("valid"))).drop("__r")


def stratified_folds(df: DataFrame, target: str, key: str, seed: int, k: int = 5, stage: str = "folds",
                     name: str = "fold") -> DataFrame:
    """Assign ``k`` folds so that within each class fold sizes differ by at most one."""
    ranked = exact_rank(df, key, stage, seed, by=[target], name="__r")
    return ranked.withColumn(name, (F.col("__r") % k).cast("int")).drop("__r")
