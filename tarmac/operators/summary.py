"""Numeric summaries with exact or approximate quantiles.

Exact quantiles are found by distributed selection rather than by sorting
every value in one task:

1. one pass computes a grid of approximate quantiles per column (mergeable
   sketches, bounded memory), together with the counts and moments of the
   summary;
2. one pass counts, for every wanted rank, the rows at or below two sketch
   values that bracket it, which pins the rank to a narrow value interval;
3. only the rows inside those intervals are kept, de-duplicated to
   ``(value, count)`` and ranked with a window partitioned by target rank.

Step 2 also counts the rows below and at the sketch value nearest to the rank.  A
frequent value is found by that alone.  If an interval still holds more rows than one
task should sort, steps 1-2 repeat inside it.  Every step is a grouped or global aggregate;
only grids and counts (bounded by the number of wanted ranks, not by the
data) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GRID = 200


def _grid_probs(g: int = _GRID) -> list[float]:
    return [i / g for i in range(g + 1)]


def _bracket(grid_values: list[float], n: int, r: int, accuracy: int, g: int = _GRID) -> tuple[float | None, float | None]:
    """Two sketch values around 0-based rank ``r`` of ``n``: (lower or None, upper or None)."""
    margin = 2.0 * n / accuracy + n / g + 1
    q_lo = math.floor(max(0.0, (r - margin) / n) * g)
    q_hi = math.ceil(min(1.0, (r + 1 + margin) / n) * g)
    lo = None if q_lo <= 0 else grid_values[q_lo]
    hi = None if q_hi >= g else grid_values[q_hi]
    return lo, hi


def _nearest(grid_values: list[float], n: int, r: int, g: int = _GRID) -> float:
    """The sketch value nearest to 0-based rank ``r`` of ``n``."""
    return grid_values[round((r + 0.5) / n * g)]


def _in_interval(v, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def sketch_aggregates(columns: Sequence[str], accuracy: int = 10000) -> list:
    """Per column: non-NULL count ``sn<i>`` and the sketch grid ``sg<i>`` that ``select_ranks`` starts from.

    Callers that aggregate the same columns anyway (counts, means, extremes)
    can add these to their aggregate and pass the result as ``presketch``,
    saving one pass over the data.
    """
    probs = F.array(*[F.lit(p) for p in _grid_probs()])
    out = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        out += [F.count(v).alias(f"sn{i}"), F.percentile_approx(v, probs, accuracy).alias(f"sg{i}")]
    return out


def read_presketch(row, columns: Sequence[str]) -> dict[str, tuple[int, list[float] | None]]:
    """The whole-column counts and grids from a row holding ``sketch_aggregates``."""
    return {c: (row[f"sn{i}"], row[f"sg{i}"]) for i, c in enumerate(columns)}


def select_ranks(df: DataFrame, wanted: dict[str, list[int]], accuracy: int = 10000,
                 max_window_rows: int = 2_000_000, max_rounds: int = 6,
                 presketch: dict[str, tuple[int, list[float] | None]] | None = None) -> dict[tuple[str, int], float]:
    """Exact value at each wanted 0-based rank of each column (ascending, NULLs excluded)."""
    targets = [(c, r) for c, ranks in wanted.items() for r in sorted(set(ranks))]
    found: dict[tuple[str, int], float] = {}
    if not targets:
        return {}
    columns = list(wanted)
    # state per target: (lo, hi, local rank, rows in interval or None)
    state = {t: (None, None, t[1], None) for t in targets}
    probs = F.array(*[F.lit(p) for p in _grid_probs()])

    for round_no in range(max_rounds):
        open_targets = [t for t in targets if t not in found
                        and (state[t][3] is None or state[t][3] > max_window_rows)]
        if not open_targets:
            break
        # 1. sketch grid per distinct open interval (targets of a column share one at first)
        intervals: dict[tuple, int] = {}
        for t in open_targets:
            intervals.setdefault((t[0], state[t][0], state[t][1]), len(intervals))
        sketch: dict[tuple, tuple] = {}
        if presketch is not None and round_no == 0:
            sketch = {key: presketch[key[0]] for key in intervals if key[1] is None and key[2] is None}
        todo = [key for key in intervals if key not in sketch]
        if todo:
            aggs = []
            for i, (c, lo, hi) in enumerate(todo):
                v = F.col(c).cast("double")
                inside = _in_interval(v, lo, hi) & v.isNotNull()
                aggs.append(F.count_if(inside).alias(f"n{i}"))
                aggs.append(F.percentile_approx(F.when(inside, v), probs, accuracy).alias(f"g{i}"))
            row = df.select(*columns).agg(*aggs).first()
            for i, key in enumerate(todo):
                sketch[key] = (row[f"n{i}"], row[f"g{i}"])
        # 2. count rows at or below the bracketing values; targets sharing a bracket share counts
        brackets = {}
        bounds: dict[tuple, int] = {}
        for t in open_targets:
            c = t[0]
            lo, hi, r, _ = state[t]
            n, grid = sketch[(c, lo, hi)]
            if not n or grid is None:
                raise ValueError(f"rank {t[1]} is beyond the values of column {c}")
            b_lo, b_hi = _bracket(list(grid), n, r, accuracy)
            near = _nearest(list(grid), n, r)
            brackets[t] = (b_lo, b_hi, near, n)
            for b in (b_lo, b_hi, near):
                bounds.setdefault((c, lo, hi, b), len(bounds))
        count_aggs = []
        for (c, lo, hi, b), j in bounds.items():
            v = F.col(c).cast("double")
            inside = _in_interval(v, lo, hi) & v.isNotNull()
            count_aggs.append(F.count_if(inside & (v <= F.lit(b)) if b is not None else inside).alias(f"c{j}"))
            if b is not None:
                count_aggs.append(F.count_if(inside & (v < F.lit(b))).alias(f"b{j}"))
        counts = df.select(*columns).agg(*count_aggs).first()
        for t in open_targets:
            c = t[0]
            lo, hi, r, _ = state[t]
            b_lo, b_hi, near, n = brackets[t]
            j = bounds[(c, lo, hi, near)]
            if counts[f"b{j}"] <= r < counts[f"c{j}"]:
                found[t] = near
                continue
            at_lo = counts[f"c{bounds[(c, lo, hi, b_lo)]}"] if b_lo is not None else 0
            at_hi = counts[f"c{bounds[(c, lo, hi, b_hi)]}"]
            if r < at_lo:                      # answer at or below the lower bracket
                state[t] = (lo, b_lo, r, at_lo)
            elif r < at_hi:                    # the usual case: inside the bracket
                state[t] = (b_lo if b_lo is not None else lo, b_hi if b_hi is not None else hi, r - at_lo,
                            at_hi - at_lo)
            else:                              # above the upper bracket
                state[t] = (b_hi, hi, r - at_hi, n - at_hi)

    # 3. exact ranks inside the narrowed intervals; targets sharing an interval share its rows
    targets = [t for t in targets if t not in found]
    if not targets:
        return found
    spark = df.sparkSession
    final: dict[tuple, int] = {}
    for t in targets:
        final.setdefault((t[0], state[t][0], state[t][1]), len(final))
    tagged_parts = []
    for (c, lo, hi), i in final.items():
        v = F.col(c).cast("double")
        tagged_parts.append(F.when(v.isNotNull() & _in_interval(v, lo, hi),
                                   F.struct(F.lit(i).alias("t"), v.alias("value"))))
    tagged = (
        df.select(F.explode(F.filter(F.array(*tagged_parts), lambda s: s.isNotNull())).alias("s"))
        .select("s.t", "s.value")
    )
    vc = tagged.groupBy("t", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("t").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vc.withColumn("upto", F.sum("cnt").over(w))
    wanted_df = spark.createDataFrame(
        [(final[(t[0], state[t][0], state[t][1])], k, int(state[t][2])) for k, t in enumerate(targets)],
        T.StructType([T.StructField("t", T.IntegerType()), T.StructField("k", T.IntegerType()),
                      T.StructField("r", T.LongType())]),
    )
    hits = (
        ranked.join(F.broadcast(wanted_df), "t")
        .where((F.col("upto") - F.col("cnt") <= F.col("r")) & (F.col("r") < F.col("upto")))
        .select(F.col("k").alias("t"), "value")
        .collect()
    )
    found |= {targets[h["t"]]: h["value"] for h in hits}
    missing = [t for t in targets if t not in found]
    if missing:
        raise RuntimeError(f"exact rank selection did not resolve {missing}")
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    counts: dict[str, int] | None = None, **kwargs) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation: for ``p``, position ``h = p * (n - 1)`` between ranks.

    ``counts`` may pass the non-NULL count per column when already known.
    """
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
        counts = {c: row[c] for c in columns}
    wanted: dict[str, list[int]] = {}
    for c in columns:
        n = counts[c]
        if not n:
            continue
        for p in probs:
            h = p * (n - 1)
            wanted.setdefault(c, []).extend([math.floor(h), math.ceil(h)])
    values = select_ranks(df, wanted, **kwargs)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = counts[c]
        qs = []
        for p in probs:
            if not n:
                qs.append(None)
                continue
            h = p * (n - 1)
            a, b = values[(c, math.floor(h))], values[(c, math.ceil(h))]
            qs.append(a + (h - math.floor(h)) * (b - a))
        out[c] = qs
    return out


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("std", T.DoubleType(), True),
    T.StructField("min", T.DoubleType(), True),
    T.StructField("q25", T.DoubleType(), True),
    T.StructField("q50", T.DoubleType(), True),
    T.StructField("q75", T.DoubleType(), True),
    T.StructField("max", T.DoubleType(), True),
])


def _moments(df: DataFrame, columns: Sequence[str], accuracy: int = 10000):
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    return df.agg(*aggs, *sketch_aggregates(columns, accuracy)).first()


def numeric_summary(df: DataFrame, columns: Sequence[str], **kwargs) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per column.

    Quartiles interpolate linearly between ranks (``h = p * (n - 1)``).  The
    standard deviation is NULL for a single value.
    """
    row = _moments(df, columns, kwargs.get("accuracy", 10000))
    counts = {c: row[f"n{i}"] for i, c in enumerate(columns)}
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75], counts=counts,
                         presketch=read_presketch(row, columns), **kwargs)
    rows = []
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        rows.append((c, int(n), row[f"m{i}"], row[f"s{i}"] if n and n > 1 else None,
                     row[f"lo{i}"], *qs[c], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(rows, _SUMMARY_SCHEMA)


def approx_numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``numeric_summary`` but with sketch quartiles from one pass (rank error about ``n / accuracy``)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        q = row[f"q{i}"] or [None, None, None]
        rows.append((c, int(n), row[f"m{i}"], row[f"s{i}"] if n and n > 1 else None,
                     row[f"lo{i}"], *[float(x) if x is not None else None for x in q], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(rows, _SUMMARY_SCHEMA)


def approx_quartiles_by(df: DataFrame, key: str, value: str, accuracy: int = 10000,
                        count_name: str = "n") -> DataFrame:
    """Per group: non-NULL count and sketch quartiles ``q25, q50, q75`` of ``value``.

    Each task builds one bounded-size sketch per group and the sketches merge
    after the shuffle, so a group holding a third of the rows costs no more
    memory than a small one.
    """
    q = F.percentile_approx(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).cast("bigint").alias(count_name), q.alias("_q"))
        .select(key, count_name,
                F.col("_q")[0].cast("double").alias("q25"),
                F.col("_q")[1].cast("double").alias("q50"),
                F.col("_q")[2].cast("double").alias("q75"))
    )
