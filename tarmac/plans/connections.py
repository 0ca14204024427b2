"""Connections that passengers miss because flights run late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import completed, flight_day, null_if_nan

_DAY = 24 * 60


def _clock_minutes(hhmm: str) -> Column:
    """Minutes since midnight of an HHMM clock value; 2400 is the midnight that ends the day."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport, connections between flights of one carrier and how many of them are missed.

    A connection leaves ``shortest`` to ``longest`` minutes after the scheduled arrival,
    and not back to where the first flight came from.  It is missed if fewer than
    ``shortest`` minutes remain after both delays.  Flights recorded twice count once.
    Flights without a delay, an airport or a scheduled time have no connections.

    Pairs are counted, never listed: arrivals and departures first add up per minute and
    delay, so a busy airport's work grows with its hours, not with the square of its
    flights.  Pairs that lead back are counted the same way and taken off.
    """
    flown = flights.where(completed() & null_if_nan("ArrDelay").isNotNull() & null_if_nan("DepDelay").isNotNull()
                          & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    once = (flown.groupBy("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime")
            .agg(F.min_by(F.struct("CRSArrTime", "ArrDelay", "DepDelay"), "_c0").alias("f"))
            .select("*", "f.*"))
    midnight = flight_day() * _DAY
    overnight = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), _DAY).otherwise(0)

    def ends(airport: str, other: str, minute: Column, delay: str) -> DataFrame:
        pairs = F.array(F.struct(F.lit(1).alias("sign"), F.lit("").alias("other")),
                        F.struct(F.lit(-1).alias("sign"), F.col(other).alias("other")))
        return (once.select("UniqueCarrier", F.col(airport).alias("airport"), minute.alias("minute"),
                            F.col(delay).alias("delay"), F.inline(pairs))
                .groupBy("UniqueCarrier", "airport", "sign", "other", "minute", "delay").agg(F.count(F.lit(1)).alias("n")))

    span = lambda minute: F.floor(minute / longest)
    arrivals = ends("Dest", "Origin", midnight + _clock_minutes("CRSArrTime") + overnight, "ArrDelay").withColumn(
        "span", F.explode(F.sequence(span(F.col("minute") + shortest), span(F.col("minute") + longest))))
    departures = ends("Origin", "Dest", midnight + _clock_minutes("CRSDepTime"), "DepDelay").withColumn(
        "span", span(F.col("minute")))
    left = F.col("d.minute") - F.col("a.minute")
    count = F.col("sign") * F.col("a.n") * F.col("d.n")
    late = left + F.col("d.delay") - F.col("a.delay") < shortest
    return (arrivals.alias("a").join(departures.alias("d"), ["UniqueCarrier", "airport", "sign", "other", "span"])
            .where(left.between(shortest, longest))
            .groupBy("airport").agg(F.sum(count).alias("connections"),
                                    F.sum(F.when(late, count).otherwise(0)).alias("missed"))
            .where("connections > 0")
            .withColumn("missed_percentage", 100.0 * F.col("missed") / F.col("connections"))
            .orderBy("airport"))


#: Every pair of flights listed and tested one by one.
MISSED_CONNECTIONS_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
                               ORDER BY _c0) AS copy
  FROM ontime
  WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
    AND DepDelay IS NOT NULL AND NOT isnan(DepDelay)
), f AS (
  SELECT UniqueCarrier, Origin, Dest, ArrDelay, DepDelay,
    (make_date(Year, Month, DayofMonth) - DATE '1970-01-01') * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departs,
    (make_date(Year, Month, DayofMonth) - DATE '1970-01-01') * 1440 + CRSArrTime // 100 * 60 + CRSArrTime % 100
      + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arrives
  FROM kept WHERE copy = 1
), pairs AS (
  SELECT a.Dest AS airport, d.departs + d.DepDelay - a.arrives - a.ArrDelay < 30 AS missed
  FROM f a JOIN f d ON a.UniqueCarrier = d.UniqueCarrier AND a.Dest = d.Origin AND d.Dest <> a.Origin
    AND d.departs - a.arrives BETWEEN 30 AND 180
)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
  100.0 * count(*) FILTER (WHERE missed) / count(*) AS missed_percentage
FROM pairs GROUP BY 1 ORDER BY 1
"""
