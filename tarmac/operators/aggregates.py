"""Grouping, ranking and reshaping operators over flight DataFrames.

All of them are declarative DataFrame plans: grouping runs as a partial
aggregation in every task followed by one shuffle of the partial results, so
a key holding a third of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import percentage


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def cohort(df: DataFrame, predicate: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows meeting ``predicate``, optionally cut to ``columns``."""
    out = df.where(predicate)
    return out.select(*columns) if columns else out


def count_by(df: DataFrame, keys: str | Sequence[str], of: str | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or non-NULL values of ``of`` per group."""
    measure = F.count(F.col(of)) if of else F.count(F.lit(1))
    return df.groupBy(*_cols(keys)).agg(measure.alias(name))


def mean_by(df: DataFrame, keys: str | Sequence[str], values: str | Sequence[str],
            names: Sequence[str] | None = None) -> DataFrame:
    """Mean of each value column per group, skipping NULL."""
    vals = _cols(values)
    out_names = list(names) if names else vals
    return df.groupBy(*_cols(keys)).agg(*[F.avg(v).alias(n) for v, n in zip(vals, out_names)])


def rate_by(df: DataFrame, keys: str | Sequence[str], hit: str, miss: str,
            name: str = "percentage") -> DataFrame:
    """``100 * sum(hit) / (sum(hit) + sum(miss))`` per group; NULL when both sums are 0."""
    return df.groupBy(*_cols(keys)).agg(percentage(F.sum(hit), F.sum(miss)).alias(name))


def sort_by_measure(df: DataFrame, measure: str, keys: str | Sequence[str]) -> DataFrame:
    """A report ordered by its measure, largest first and NULL last, ties by key."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in _cols(keys)])


def top_n(df: DataFrame, measure: str, keys: str | Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` leading rows of a report sorted by its measure (a top-k, not a full sort)."""
    return sort_by_measure(df, measure, keys).limit(n)


def first_n_by_key(df: DataFrame, key: str | Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` groups in key order."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in _cols(key)]).limit(n)


def crosstab(df: DataFrame, row: str, column: str, values: Sequence) -> DataFrame:
    """Two-way counts with one column per listed value, empty cells 0.

    Listing the values up front spares the extra pass that discovers them.
    """
    return df.groupBy(row).pivot(column, list(values)).count().na.fill(0, subset=[str(v) for v in values])


def stack_offsets(df: DataFrame, key: str | Sequence[str], order: str, value: str,
                  name: str = "stack_base") -> DataFrame:
    """For each component of a stacked bar, the sum of the components before it (0 first).

    The window is partitioned by the bar key, so each task sees one bar's few
    components; use it on aggregated rows, never on raw flights.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0.0)).cast("double"))


def union_rows(*frames: DataFrame) -> DataFrame:
    """Rows of all frames matched by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_on_row_id(left: DataFrame, right: DataFrame, key: str = "_c0") -> DataFrame:
    """Inner equi-join of two column groups of one table on its row id; the key appears once."""
    return left.join(right, on=key, how="inner")


def align_columns(left: DataFrame, right: DataFrame, key: str = "_c0") -> DataFrame:
    """Side-by-side columns of two frames aligned on a row id, rows of either side kept."""
    return left.join(right, on=key, how="full")


def fill_missing(df: DataFrame, number: float = 0, text: str = "Unknown") -> DataFrame:
    """Missing numbers (NULL or NaN) become ``number`` and missing text becomes ``text``.

    Column types are unchanged.
    """
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "byte", "decimal")]
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in numeric:
            if f.dataType.typeName() in ("double", "float"):
                c = F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)), F.lit(number).cast(f.dataType))
            else:
                c = F.coalesce(c, F.lit(number).cast(f.dataType))
        elif f.name in strings:
            c = F.coalesce(c, F.lit(text))
        cols.append(c.alias(f.name))
    return df.select(*cols)
