"""What was known about a carrier, an airport and a route before the day of a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import delay_label, flight_day
from tarmac.modelling.features import undisrupted
from tarmac.schema import ROW_KEY

#: Which columns flights share with those of their history.
HISTORIES = {"carrier": ["UniqueCarrier"], "origin": ["Origin"], "route": ["Origin", "Dest"]}


def flight_history(flights: DataFrame, days: int = 28) -> DataFrame:
    """Per flight, how many flights of its carrier, origin and route were late on the ``days`` days before.

    Columns: ``_c0`` and, for each history, ``<name>_flights`` (rows with a known outcome)
    and ``<name>_late`` (the share of them more than 15 minutes late, NULL without any).
    Flights of the same day and later ones have no influence.  A missing code or date
    matches nothing.

    Flights first add up per day, carrier and route; the moving sums run over these
    daily figures, and one join brings them back to the flights.
    """
    on = ["day", "UniqueCarrier", "Origin", "Dest"]
    dated = flights.select(ROW_KEY, flight_day().alias("day"), *on[1:], F.when(undisrupted(), delay_label()).alias("late"))
    daily = dated.groupBy(*on).agg(F.count("late").alias("n"), F.coalesce(F.sum("late"), F.lit(0)).alias("n_late"))
    known = daily
    for name, keys in HISTORIES.items():
        before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        sums = daily.dropna(subset=["day", *keys]).groupBy("day", *keys).agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
        known = known.join(sums.select(
            "day", *keys, F.sum("n").over(before).alias(f"{name}_flights"),
            F.try_divide(F.sum("n_late").over(before), F.sum("n").over(before)).alias(f"{name}_late")), ["day", *keys], "left")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"k.{c}")) for c in on]
    return dated.alias("f").join(known.alias("k"), same).select(ROW_KEY, *[c for name in HISTORIES for c in (
        F.coalesce(f"{name}_flights", F.lit(0)).alias(f"{name}_flights"), F.col(f"{name}_late"))])


#: Counts the earlier flights of every single flight.
FLIGHT_HISTORY_SQL = """
WITH f AS (
  SELECT _c0, make_date(Year, Month, DayofMonth) AS day, UniqueCarrier, Origin, Dest,
    CASE WHEN Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND NOT isnan(ArrDelay)
         THEN CAST(trunc(ArrDelay) > 15 AS INTEGER) END AS late
  FROM (SELECT * FROM ontime UNION ALL BY NAME SELECT * FROM ontime_2023_01
        UNION ALL BY NAME SELECT * FROM ontime_2023_02 UNION ALL BY NAME SELECT * FROM ontime_2023_03)
), keys AS (SELECT DISTINCT day, UniqueCarrier, Origin, Dest FROM f),
known AS (SELECT day, UniqueCarrier, Origin, Dest, count(late) AS n, sum(late) AS late FROM f GROUP BY ALL),
c AS (SELECT k.day, k.UniqueCarrier, sum(h.n) AS n, sum(h.late) AS late
      FROM (SELECT DISTINCT day, UniqueCarrier FROM keys) k JOIN known h
        ON h.UniqueCarrier = k.UniqueCarrier AND h.day BETWEEN k.day - 28 AND k.day - 1 GROUP BY ALL),
o AS (SELECT k.day, k.Origin, sum(h.n) AS n, sum(h.late) AS late
      FROM (SELECT DISTINCT day, Origin FROM keys) k JOIN known h
        ON h.Origin = k.Origin AND h.day BETWEEN k.day - 28 AND k.day - 1 GROUP BY ALL),
r AS (SELECT k.day, k.Origin, k.Dest, sum(h.n) AS n, sum(h.late) AS late
      FROM (SELECT DISTINCT day, Origin, Dest FROM keys) k JOIN known h
        ON h.Origin = k.Origin AND h.Dest = k.Dest AND h.day BETWEEN k.day - 28 AND k.day - 1 GROUP BY ALL)
SELECT f._c0, CAST(coalesce(c.n, 0) AS BIGINT) AS carrier_flights, c.late / nullif(c.n, 0) AS carrier_late,
  CAST(coalesce(o.n, 0) AS BIGINT) AS origin_flights, o.late / nullif(o.n, 0) AS origin_late,
  CAST(coalesce(r.n, 0) AS BIGINT) AS route_flights, r.late / nullif(r.n, 0) AS route_late
FROM f LEFT JOIN c USING (day, UniqueCarrier) LEFT JOIN o USING (day, Origin) LEFT JOIN r USING (day, Origin, Dest)
"""
