"""How far newly delivered flights depart from those that a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import null_if_nan
from tarmac.modelling.features import candidate_columns


def delivery_drift(before: DataFrame, deliveries: dict[str, DataFrame]) -> DataFrame:
    """One row per delivery and candidate feature, comparing its values with those of ``before``.

    Columns: ``delivery``, ``column_name``, ``missing_before`` and ``missing_now`` (shares of
    rows without a value), ``new_values`` (distinct values that ``before`` never has) and
    ``shift``, from 0 (alike) to 1.  For text, ``shift`` is half the sum of all differences
    between a value's shares; for numbers, the largest difference between the shares of
    values up to any number.  It is NULL if either table has no value.

    Every table is read once.  Rows add up per distinct value before anything is
    compared, so the comparison grows with the values of a column, not with the flights.
    Shares are compared as whole numbers over a common denominator, so no order of
    adding them up changes the last digits.
    """
    types = dict(before.dtypes)
    columns = candidate_columns(before)
    text = [c for c in columns if types[c] == "string"]
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.lit(None) if c in text else null_if_nan(F.col(c).cast("double"))).cast("double").alias("number"),
        (F.col(c) if c in text else F.lit(None)).cast("string").alias("word")) for c in columns])
    tables = [before, *deliveries.values()]
    rows = tables[0].select(F.lit(0).alias("source"), F.inline(cells))
    for i, table in enumerate(tables[1:], 1):
        rows = rows.union(table.select(F.lit(i), F.inline(cells)))
    values = rows.groupBy("column_name", "number", "word").agg(
        *[F.count_if(F.col("source") == i).alias(f"n{i}") for i in range(len(tables))])

    present = F.col("number").isNotNull() | F.col("word").isNotNull()
    column = Window.partitionBy("column_name")
    known = lambda i, window: F.sum(F.when(present, F.col(f"n{i}")).otherwise(0)).over(window)
    times = lambda a, b: a.cast("decimal(18,0)") * b.cast("decimal(18,0)")
    apart = lambda i, now, old: F.abs(times(now, known(0, column)) - times(old, known(i, column)))
    upto = lambda i: known(i, column.orderBy("number"))
    compared = values.select("column_name", present.alias("present"), F.array(*[F.struct(
        F.lit(name).alias("delivery"), F.col("n0").alias("before"), F.col(f"n{i}").alias("now"),
        apart(i, F.col(f"n{i}"), F.col("n0")).alias("apart"), apart(i, upto(i), upto(0)).alias("apart_upto"),
        times(known(i, column), known(0, column)).alias("whole"))
        for i, name in enumerate(deliveries, 1)]).alias("pairs")).select("column_name", "present", F.inline("pairs"))
    part = lambda apart: F.try_divide(apart.cast("double"), F.max("whole").cast("double"))
    missing = lambda n: F.try_divide(F.sum(F.when(F.col("present"), 0).otherwise(F.col(n))), F.sum(n))
    return compared.groupBy("delivery", "column_name").agg(
        missing("before").alias("missing_before"), missing("now").alias("missing_now"),
        F.count_if(F.col("present") & (F.col("before") == 0) & (F.col("now") > 0)).alias("new_values"),
        F.when(F.col("column_name").isin(text), part(F.sum(F.when(F.col("present"), F.col("apart")))) / 2)
        .otherwise(part(F.max("apart_upto"))).alias("shift"))


#: Compares the shares at every value that either table has.
DELIVERY_DRIFT_SQL = """
WITH r AS (
  SELECT 'ontime' AS source, * FROM ontime UNION ALL BY NAME SELECT 'ontime_2023_01' AS source, * FROM ontime_2023_01
  UNION ALL BY NAME SELECT 'ontime_2023_02' AS source, * FROM ontime_2023_02
  UNION ALL BY NAME SELECT 'ontime_2023_03' AS source, * FROM ontime_2023_03
), t AS (
  SELECT source, UniqueCarrier, Origin, Dest, Month::DOUBLE::VARCHAR AS Month, DayofMonth::DOUBLE::VARCHAR AS DayofMonth,
    DayOfWeek::DOUBLE::VARCHAR AS DayOfWeek, DepTime::DOUBLE::VARCHAR AS DepTime, CRSDepTime::DOUBLE::VARCHAR AS CRSDepTime,
    CRSArrTime::DOUBLE::VARCHAR AS CRSArrTime, FlightNum::DOUBLE::VARCHAR AS FlightNum,
    CASE WHEN NOT isnan(CRSElapsedTime) THEN CRSElapsedTime::VARCHAR END AS CRSElapsedTime,
    CASE WHEN NOT isnan(DepDelay) THEN DepDelay::VARCHAR END AS DepDelay, Distance::DOUBLE::VARCHAR AS Distance FROM r
), cells AS (
  FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE source)))
), sizes AS (
  SELECT source, column_name, count(*) AS n, count(value) AS known FROM cells GROUP BY ALL
), n AS (SELECT source, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
points AS (
  SELECT d.source AS delivery, v.column_name, v.value, b.n AS before, a.n AS now,
    coalesce(a.n, 0)::HUGEINT * sb.known - coalesce(b.n, 0)::HUGEINT * sa.known AS gap, nullif(sa.known::HUGEINT * sb.known, 0) AS whole,
    1 - sb.known / sb.n AS missing_before, 1 - sa.known / sa.n AS missing_now
  FROM (SELECT DISTINCT source FROM sizes WHERE source <> 'ontime') d CROSS JOIN (SELECT DISTINCT column_name, value FROM n) v
  LEFT JOIN n b ON b.source = 'ontime' AND b.column_name = v.column_name AND b.value = v.value
  LEFT JOIN n a ON a.source = d.source AND a.column_name = v.column_name AND a.value = v.value
  JOIN sizes sb ON sb.source = 'ontime' AND sb.column_name = v.column_name
  JOIN sizes sa ON sa.source = d.source AND sa.column_name = v.column_name
), gaps AS (
  SELECT *, abs(gap) AS apart,
    abs(sum(gap) OVER (PARTITION BY delivery, column_name ORDER BY try_cast(value AS DOUBLE))) AS upto
  FROM points
)
SELECT delivery, column_name, any_value(missing_before) AS missing_before, any_value(missing_now) AS missing_now,
  count(*) FILTER (WHERE before IS NULL AND now IS NOT NULL) AS new_values,
  CASE WHEN column_name IN ('UniqueCarrier', 'Origin', 'Dest') THEN sum(apart) / any_value(whole) / 2
    ELSE max(upto) / any_value(whole) END AS shift
FROM gaps GROUP BY delivery, column_name
"""
