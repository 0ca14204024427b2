"""Reference SQL (DuckDB dialect) for the flight reports.

Each constant states what one report returns, written directly from the
report's definition over the stored ``ontime``, ``carrier_codes`` and
``airport_codes`` tables, independently of the Spark plans.  The test suite
runs them in DuckDB and compares the rows with the Spark results.
"""

# Flights with NaN read as missing and the three- and four-class labels.
FLIGHTS_CTE = """
WITH f AS (
  SELECT o.*,
    CASE WHEN isnan(ArrDelay) THEN NULL ELSE ArrDelay END AS arr,
    CASE WHEN isnan(ActualElapsedTime) THEN NULL ELSE ActualElapsedTime END AS aet,
    CASE WHEN isnan(CRSElapsedTime) THEN NULL ELSE CRSElapsedTime END AS cet
  FROM ontime o
), l AS (
  SELECT f.*,
    CASE WHEN CancellationCode = 'N' AND Diverted = 0 AND arr <= 15 THEN 0
         WHEN CancellationCode = 'N' AND Diverted = 0 AND arr > 15 THEN 1
         ELSE 2 END AS label3,
    CASE WHEN CancellationCode IS NOT NULL AND CancellationCode <> 'N' THEN 2
         WHEN Diverted = 1 THEN 3
         WHEN CancellationCode = 'N' AND Diverted = 0 AND arr <= 15 THEN 0
         WHEN CancellationCode = 'N' AND Diverted = 0 AND arr > 15 THEN 1
         ELSE 2 END AS label,
    (arr > 0 AND CancellationCode = 'N' AND Diverted = 0) IS TRUE AS late
  FROM f
), done AS (
  SELECT l.*,
    CAST(floor(CRSDepTime / 100) AS INTEGER) AS CRSDeptHr,
    CAST(floor(CRSArrTime / 100) AS INTEGER) AS CRSArrHr,
    CASE WHEN Distance IS NULL THEN ''
         ELSE CAST(CAST(floor(Distance / 250) * 250 AS BIGINT) AS VARCHAR) || '-'
              || CAST(CAST(floor(Distance / 250) * 250 + 250 AS BIGINT) AS VARCHAR) END AS DistRange,
    CASE WHEN aet - cet > 0 THEN 1 ELSE 0 END AS Delayed,
    CASE WHEN aet - cet <= 0 THEN 1 ELSE 0 END AS OnTime,
    CASE WHEN aet - cet > 0 THEN aet - cet ELSE 0.0 END AS Delay
  FROM l WHERE Cancelled = 0 AND Diverted = 0
)
"""

FLIGHTS_BY_CANCELLATION_CODE_SQL = FLIGHTS_CTE + """
SELECT CancellationCode, CAST(count(CancellationCode) AS BIGINT) AS Number_of_Flights
FROM l GROUP BY CancellationCode ORDER BY CancellationCode NULLS FIRST
"""

FLIGHTS_BY_DIVERTED_SQL = FLIGHTS_CTE + """
SELECT Diverted, CAST(count(Diverted) AS BIGINT) AS Number_of_Flights
FROM l GROUP BY Diverted ORDER BY Diverted NULLS FIRST
"""

FLIGHTS_BY_LABEL3_SQL = FLIGHTS_CTE + """
SELECT CAST(label3 AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS count FROM l GROUP BY 1 ORDER BY 1
"""

FLIGHTS_BY_OUTCOME_SQL = FLIGHTS_CTE + """
SELECT CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS Flights_in_each_category
FROM l GROUP BY 1 ORDER BY 1
"""

FLIGHTS_BY_CANCELLED_SQL = FLIGHTS_CTE + """
SELECT CAST(coalesce(Cancelled, 0) AS INTEGER) AS Cancelled, CAST(count(*) AS BIGINT) AS count
FROM l GROUP BY 1 ORDER BY count DESC, Cancelled
"""

CANCELLATION_REASONS_SQL = FLIGHTS_CTE + """
SELECT coalesce(CancellationCode, 'Unknown') AS CancellationCode, CAST(count(*) AS BIGINT) AS count
FROM l WHERE Cancelled = 1 GROUP BY 1 ORDER BY 1
"""

HIGHLY_DELAYED_BY_CARRIER_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS Count FROM l WHERE label = 1
GROUP BY 1 ORDER BY Count DESC, UniqueCarrier
"""

CANCELLED_BY_CARRIER_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS Count FROM l WHERE label = 2
GROUP BY 1 ORDER BY Count DESC, UniqueCarrier
"""

DIVERTED_BY_CARRIER_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS Count FROM l WHERE label = 3
GROUP BY 1 ORDER BY Count DESC, UniqueCarrier
"""

AVG_DELAY_BY_CARRIER_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, avg(arr) AS Avg_Delay FROM l WHERE late
GROUP BY 1 ORDER BY Avg_Delay DESC, UniqueCarrier
"""

AVG_DELAY_BY_ORIGIN_SQL = FLIGHTS_CTE + """
SELECT Origin, avg(arr) AS Avg_delay_per_flight FROM l WHERE late
GROUP BY 1 ORDER BY Avg_delay_per_flight DESC, Origin
"""

AVG_DELAY_BY_DEST_SQL = FLIGHTS_CTE + """
SELECT Dest, avg(arr) AS Avg_delay_per_flight FROM l WHERE late
GROUP BY 1 ORDER BY Avg_delay_per_flight DESC, Dest
"""

HIGH_DELAY_AVG_BY_CARRIER_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, avg(arr) AS avg_delay FROM l WHERE label = 1 GROUP BY 1 ORDER BY 1
"""

HIGH_DELAY_AVG_BY_ORIGIN_SQL = FLIGHTS_CTE + """
SELECT Origin, avg(arr) AS avg_delay FROM l WHERE label = 1 GROUP BY 1 ORDER BY 1 LIMIT 10
"""

HIGH_DELAY_AVG_BY_DEST_SQL = FLIGHTS_CTE + """
SELECT Dest, avg(arr) AS avg_delay FROM l WHERE label = 1 GROUP BY 1 ORDER BY 1 LIMIT 10
"""

WORST_ORIGIN_AIRPORTS_SQL = FLIGHTS_CTE + """
SELECT Origin, avg(arr) AS avg_delay FROM l WHERE label = 1 GROUP BY 1
ORDER BY avg_delay DESC, Origin LIMIT 10
"""

DIVERTED_BY_MONTH_SQL = FLIGHTS_CTE + """
SELECT Month, CAST(count(*) AS BIGINT) AS count FROM l WHERE Diverted = 1 GROUP BY 1 ORDER BY count DESC, Month
"""

CANCELLED_BY_MONTH_SQL = FLIGHTS_CTE + """
SELECT Month, CAST(count(*) AS BIGINT) AS count FROM l WHERE Cancelled = 1 GROUP BY 1 ORDER BY count DESC, Month
"""

HIGHLY_DELAYED_BY_MONTH_SQL = FLIGHTS_CTE + """
SELECT Month, CAST(count(*) AS BIGINT) AS count FROM l WHERE label = 1 GROUP BY 1 ORDER BY count DESC, Month
"""

DIVERTED_BY_WEEKDAY_SQL = FLIGHTS_CTE + """
SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS count FROM l WHERE Diverted = 1 GROUP BY 1 ORDER BY 1
"""

CANCELLED_BY_WEEKDAY_SQL = FLIGHTS_CTE + """
SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS count FROM l WHERE Cancelled = 1 GROUP BY 1 ORDER BY 1
"""

HIGHLY_DELAYED_BY_WEEKDAY_SQL = FLIGHTS_CTE + """
SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS count FROM l WHERE label = 1 GROUP BY 1 ORDER BY 1
"""

MONTHLY_OUTCOMES_SQL = FLIGHTS_CTE + """
SELECT Month, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
  CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS highly_delayed
FROM l GROUP BY 1 ORDER BY 1
"""

WEEKDAY_OUTCOMES_SQL = FLIGHTS_CTE + """
SELECT DayOfWeek, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted,
  CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS highly_delayed
FROM l GROUP BY 1 ORDER BY 1
"""

CARRIER_SCORECARD_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS slightly_delayed,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS highly_delayed,
  CAST(count(*) FILTER (WHERE label = 2) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE label = 3) AS BIGINT) AS diverted,
  avg(arr) FILTER (WHERE late) AS avg_positive_delay,
  avg(arr) FILTER (WHERE label = 1) AS avg_high_delay
FROM l GROUP BY 1 ORDER BY 1
"""

CARRIER_OUTCOMES_NAMED_SQL = FLIGHTS_CTE + """
, card AS (
  SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS slightly_delayed,
    CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS highly_delayed,
    CAST(count(*) FILTER (WHERE label = 2) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE label = 3) AS BIGINT) AS diverted,
    avg(arr) FILTER (WHERE late) AS avg_positive_delay,
    avg(arr) FILTER (WHERE label = 1) AS avg_high_delay
  FROM l GROUP BY 1
)
SELECT card.UniqueCarrier, c.description, flights, slightly_delayed, highly_delayed, cancelled, diverted,
  avg_positive_delay, avg_high_delay
FROM card LEFT JOIN carrier_codes c ON c.code = card.UniqueCarrier ORDER BY 1
"""

ROUTE_DELAY_SUMMARY_SQL = FLIGHTS_CTE + """
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_flights,
  avg(arr) FILTER (WHERE late) AS avg_delay
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""

DELAY_BY_ORIGIN_STATE_SQL = FLIGHTS_CTE + """
SELECT a.state, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_flights,
  avg(arr) FILTER (WHERE late) AS avg_delay
FROM l LEFT JOIN airport_codes a ON a.iata = l.Origin GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SCHEDULE_FEATURES_SQL = FLIGHTS_CTE + """
SELECT _c0, Distance, DistRange, CRSDeptHr, CRSArrHr, CAST(Delayed AS INTEGER) AS Delayed,
  CAST(OnTime AS INTEGER) AS OnTime, CAST(Delay AS DOUBLE) AS Delay
FROM done
"""

DELAY_RATE_BY_HOUR_SQL = FLIGHTS_CTE + """
SELECT CRSDeptHr,
  CASE WHEN sum(Delayed) + sum(OnTime) = 0 THEN NULL
       ELSE 100.0 * sum(Delayed) / (sum(Delayed) + sum(OnTime)) END AS DelayedPercentage
FROM done GROUP BY 1 ORDER BY DelayedPercentage DESC NULLS LAST, CRSDeptHr
"""

WORST_DEPARTURE_HOURS_SQL = DELAY_RATE_BY_HOUR_SQL + " LIMIT 24"

DELAY_RATE_BY_DISTANCE_SQL = FLIGHTS_CTE + """
SELECT DistRange,
  CASE WHEN sum(Delayed) + sum(OnTime) = 0 THEN NULL
       ELSE 100.0 * sum(Delayed) / (sum(Delayed) + sum(OnTime)) END AS DelayedPercentage
FROM done GROUP BY 1 ORDER BY DelayedPercentage DESC NULLS LAST, DistRange
"""

OUTCOME_LABEL3_SQL = FLIGHTS_CTE + "SELECT _c0, CAST(label3 AS INTEGER) AS label FROM l"

LABEL_FLIGHTS_SQL = FLIGHTS_CTE + "SELECT _c0, CAST(label AS INTEGER) AS label FROM l"


def _cohort_histogram_sql(x: str) -> str:
    """Ten shared equal-width bins of ``x`` with counts for four outcome cohorts."""
    return FLIGHTS_CTE + f"""
, xs AS (SELECT {x} AS x, label, Cancelled, Diverted FROM l),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM xs
),
edges AS (
  SELECT b, r.lo + (b - 1) * (r.hi - r.lo) / 10 AS bin_lo, r.lo + b * (r.hi - r.lo) / 10 AS bin_hi
  FROM range(1, 11) t(b), r
),
binned AS (
  SELECT (SELECT CAST(count(*) AS INTEGER) FROM edges e WHERE e.b > 1 AND e.bin_lo <= xs.x) + 1 AS b,
         label, Cancelled, Diverted
  FROM xs
)
SELECT CAST(e.b AS INTEGER) AS bin, e.bin_lo, e.bin_hi,
  CAST(count(binned.b) AS BIGINT) AS all_flights,
  CAST(count(binned.b) FILTER (WHERE label = 1) AS BIGINT) AS highly_delayed,
  CAST(count(binned.b) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
  CAST(count(binned.b) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted
FROM edges e LEFT JOIN binned ON binned.b = e.b
GROUP BY 1, 2, 3 ORDER BY 1
"""


OUTCOMES_BY_DEPARTURE_TIME_SQL = _cohort_histogram_sql("CAST(CRSDepTime AS DOUBLE)")
OUTCOMES_BY_MONTH_BIN_SQL = _cohort_histogram_sql("CAST(Month AS DOUBLE)")
OUTCOMES_BY_DISTANCE_BIN_SQL = _cohort_histogram_sql("CAST(coalesce(Distance, 0) AS DOUBLE)")

DELAY_CAUSES_BY_CARRIER_SQL = """
WITH m AS (
  SELECT UniqueCarrier,
    avg(CASE WHEN CarrierDelay IS NULL OR isnan(CarrierDelay) THEN 0 ELSE CarrierDelay END) AS a1,
    avg(CASE WHEN WeatherDelay IS NULL OR isnan(WeatherDelay) THEN 0 ELSE WeatherDelay END) AS a2,
    avg(CASE WHEN NASDelay IS NULL OR isnan(NASDelay) THEN 0 ELSE NASDelay END) AS a3,
    avg(CASE WHEN SecurityDelay IS NULL OR isnan(SecurityDelay) THEN 0 ELSE SecurityDelay END) AS a4,
    avg(CASE WHEN LateAircraftDelay IS NULL OR isnan(LateAircraftDelay) THEN 0 ELSE LateAircraftDelay END) AS a5
  FROM ontime GROUP BY 1
)
SELECT UniqueCarrier, cause, avg_minutes, stack_base FROM (
  SELECT UniqueCarrier, 1 AS k, 'CarrierDelay' AS cause, a1 AS avg_minutes, 0.0 AS stack_base FROM m
  UNION ALL SELECT UniqueCarrier, 2, 'WeatherDelay', a2, a1 FROM m
  UNION ALL SELECT UniqueCarrier, 3, 'NASDelay', a3, a1 + a2 FROM m
  UNION ALL SELECT UniqueCarrier, 4, 'SecurityDelay', a4, a1 + a2 + a3 FROM m
  UNION ALL SELECT UniqueCarrier, 5, 'LateAircraftDelay', a5, a1 + a2 + a3 + a4 FROM m
) ORDER BY UniqueCarrier, k
"""

CANCELLATION_CODES_BY_CARRIER_SQL = """
SELECT UniqueCarrier,
  CAST(count(*) FILTER (WHERE CancellationCode = 'A') AS BIGINT) AS A,
  CAST(count(*) FILTER (WHERE CancellationCode = 'B') AS BIGINT) AS B,
  CAST(count(*) FILTER (WHERE CancellationCode = 'C') AS BIGINT) AS C,
  CAST(count(*) FILTER (WHERE CancellationCode = 'D') AS BIGINT) AS D
FROM ontime WHERE Cancelled = 1 GROUP BY 1 ORDER BY 1
"""

CARRIER_MONTHLY_DELAY_SQL = FLIGHTS_CTE + """
SELECT UniqueCarrier, Year, Month, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_flights,
  avg(arr) FILTER (WHERE late) AS avg_late_delay,
  100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS highly_delayed_pct
FROM l GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

AIRCRAFT_DELAY_CARRYOVER_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
                               ORDER BY _c0) AS copy
  FROM ontime
  WHERE Cancelled = 0 AND Diverted = 0 AND CRSDepTime IS NOT NULL
    AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay) AND DepDelay IS NOT NULL AND NOT isnan(DepDelay)
    AND length(TailNum) <= 10 AND TailNum NOT IN ('0', '000000', 'UNKNOW', 'N/A', '-', 'NONE')
), f AS (SELECT * FROM kept WHERE copy = 1), pairs AS (
  SELECT f.UniqueCarrier, f.DepDelay, p.ArrDelay AS before,
         row_number() OVER (PARTITION BY f._c0 ORDER BY p.CRSDepTime DESC, p._c0) AS nearness
  FROM f JOIN f p ON f.TailNum = p.TailNum AND f.Year = p.Year AND f.Month = p.Month
    AND f.DayofMonth = p.DayofMonth AND p.CRSDepTime < f.CRSDepTime
)
SELECT UniqueCarrier, count(*) FILTER (WHERE before > 15) AS after_late,
  count(*) FILTER (WHERE before <= 15) AS after_punctual,
  avg(DepDelay) FILTER (WHERE before > 15) AS delay_after_late,
  avg(DepDelay) FILTER (WHERE before <= 15) AS delay_after_punctual
FROM pairs WHERE nearness = 1 GROUP BY 1 ORDER BY 1
"""
