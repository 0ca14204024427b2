"""Reference SQL (DuckDB dialect) for the profiles, the typed ingest and the modelling rows.

Like ``reports_sql``, each constant states what one job returns, directly
from its definition, over the stored ``ontime`` and ``ontime_csv`` tables.
Statements that repeat a pattern for every column are assembled from the
column lists once, at import.
"""

from tarmac.schema import COLUMN_NAMES, COLUMN_TYPES, LEAKY_COLUMNS, TEXT_COLUMNS


def _q(c: str) -> str:
    return f'"{c}"'


_NUMERIC = [c for c in COLUMN_NAMES if c not in TEXT_COLUMNS]
_DOUBLES = [c for c in COLUMN_NAMES if COLUMN_TYPES[c] == "double"]


def _missing_typed(c: str) -> str:
    cond = f"{_q(c)} IS NULL" + (f" OR isnan({_q(c)})" if c in _DOUBLES else "")
    return f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM ontime"


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(_missing_typed(c) for c in COLUMN_NAMES)


def _raw_missing(c: str) -> str:
    return (f"{_q(c)} IS NULL OR lower(trim({_q(c)})) = 'nan'")


MISSING_COUNTS_RAW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_raw_missing(c)}) AS BIGINT) AS missing "
    f"FROM ontime_csv" for c in COLUMN_NAMES
)

MISSING_AUDIT_SQL = f"""
WITH r AS (
  SELECT ({_raw_missing('ArrDelay')}) AS arr_m, ({_raw_missing('TaxiIn')}) AS taxi_m,
         ({_raw_missing('CRSElapsedTime')}) AS cet_m,
         TRY_CAST(trim(Diverted) AS DOUBLE) AS div, CancellationCode AS code
  FROM ontime_csv
)
SELECT 'arrdelay_missing_diverted' AS rule, CAST(count(*) FILTER (WHERE arr_m AND div = 1) AS BIGINT) AS n FROM r
UNION ALL SELECT 'taxiin_missing', CAST(count(*) FILTER (WHERE taxi_m) AS BIGINT) FROM r
UNION ALL SELECT 'taxiin_missing_not_diverted', CAST(count(*) FILTER (WHERE taxi_m AND div = 0) AS BIGINT) FROM r
UNION ALL SELECT 'taxiin_missing_not_diverted_not_cancelled',
  CAST(count(*) FILTER (WHERE taxi_m AND div = 0 AND code = 'N') AS BIGINT) FROM r
UNION ALL SELECT 'crselapsed_missing_not_diverted', CAST(count(*) FILTER (WHERE cet_m AND div = 0) AS BIGINT) FROM r
"""

MISSING_VALUE_ROWS_SQL = f"""
SELECT _c0, 'taxiout_missing' AS rule, TaxiOut, CRSElapsedTime, CancellationCode, Cancelled, Diverted
FROM ontime_csv WHERE {_raw_missing('TaxiOut')}
UNION ALL
SELECT _c0, 'taxiout_missing_not_cancelled', TaxiOut, CRSElapsedTime, CancellationCode, Cancelled, Diverted
FROM ontime_csv WHERE ({_raw_missing('TaxiOut')}) AND CancellationCode = 'N'
UNION ALL
SELECT _c0, 'crselapsed_missing', TaxiOut, CRSElapsedTime, CancellationCode, Cancelled, Diverted
FROM ontime_csv WHERE {_raw_missing('CRSElapsedTime')}
"""

ROW_KEY_UNIQUENESS_SQL = """
WITH k AS (SELECT _c0, count(*) AS n FROM ontime_csv GROUP BY _c0)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM k
"""


def _fill(c: str) -> str:
    t = COLUMN_TYPES[c]
    if t == "string":
        return f"coalesce({_q(c)}, 'Unknown') AS {_q(c)}"
    if t == "double":
        return f"CASE WHEN {_q(c)} IS NULL OR isnan({_q(c)}) THEN 0.0 ELSE {_q(c)} END AS {_q(c)}"
    return f"coalesce({_q(c)}, 0) AS {_q(c)}"


ZERO_FILLED_FLIGHTS_SQL = "SELECT " + ",\n  ".join(_fill(c) for c in COLUMN_NAMES) + "\nFROM ontime"

# Zero-filled numeric columns of the labelled flights, and the sum of the causes.
_LABELLED_NUMERIC_CTE = """
WITH z AS (
  SELECT """ + ",\n    ".join(
    f"CAST(CASE WHEN {_q(c)} IS NULL OR isnan({_q(c)}) THEN 0 ELSE {_q(c)} END AS DOUBLE) AS {_q(c)}"
    if c in _DOUBLES else f"CAST(coalesce({_q(c)}, 0) AS DOUBLE) AS {_q(c)}" for c in _NUMERIC) + """,
    CAST(CASE WHEN CancellationCode IS NOT NULL AND CancellationCode <> 'N' THEN 2
         WHEN Diverted = 1 THEN 3
         WHEN CancellationCode = 'N' AND Diverted = 0 AND NOT isnan(ArrDelay) AND ArrDelay <= 15 THEN 0
         WHEN CancellationCode = 'N' AND Diverted = 0 AND NOT isnan(ArrDelay) AND ArrDelay > 15 THEN 1
         ELSE 2 END AS DOUBLE) AS label
  FROM ontime
), zt AS (
  SELECT *, CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS total_delay FROM z
)
"""

_SUMMARY_COLUMNS = _NUMERIC + ["label"]

NUMERIC_SUMMARY_SQL = _LABELLED_NUMERIC_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({_q(c)}) AS BIGINT) AS count, avg({_q(c)}) AS mean, "
    f"stddev_samp({_q(c)}) AS std, min({_q(c)}) AS min, quantile_cont({_q(c)}, 0.25) AS q25, "
    f"quantile_cont({_q(c)}, 0.5) AS q50, quantile_cont({_q(c)}, 0.75) AS q75, max({_q(c)}) AS max FROM zt"
    for c in _SUMMARY_COLUMNS
)


def _histogram_sql(c: str, bins: int = 20) -> str:
    return f"""
SELECT '{c}' AS column_name, CAST(e.b AS INTEGER) AS bin, e.bin_lo, e.bin_hi, CAST(count(x.b) AS BIGINT) AS n
FROM (
  SELECT b, r.lo + (b - 1) * (r.hi - r.lo) / {bins} AS bin_lo, r.lo + b * (r.hi - r.lo) / {bins} AS bin_hi
  FROM range(1, {bins + 1}) t(b), (
    SELECT CASE WHEN min({_q(c)}) = max({_q(c)}) THEN min({_q(c)}) - 0.5 ELSE min({_q(c)}) END AS lo,
           CASE WHEN min({_q(c)}) = max({_q(c)}) THEN max({_q(c)}) + 0.5 ELSE max({_q(c)}) END AS hi
    FROM zt) r
) e LEFT JOIN (
  SELECT 1 + (SELECT count(*) FROM range(1, {bins}) k(j), (
      SELECT CASE WHEN min({_q(c)}) = max({_q(c)}) THEN min({_q(c)}) - 0.5 ELSE min({_q(c)}) END AS lo,
             CASE WHEN min({_q(c)}) = max({_q(c)}) THEN max({_q(c)}) + 0.5 ELSE max({_q(c)}) END AS hi
      FROM zt) r2
    WHERE r2.lo + j * (r2.hi - r2.lo) / {bins} <= zt.{_q(c)}) AS b
  FROM zt
) x ON x.b = e.b
GROUP BY 1, 2, 3, 4"""


NUMERIC_HISTOGRAMS_SQL = _LABELLED_NUMERIC_CTE + "\nUNION ALL\n".join(
    _histogram_sql(c) for c in _SUMMARY_COLUMNS) + "\nORDER BY column_name, bin"

_CORR_COLUMNS = _SUMMARY_COLUMNS + ["total_delay"]

CORRELATION_MATRIX_SQL = _LABELLED_NUMERIC_CTE + """
, lng AS (
  SELECT row_number() OVER () AS rid, * FROM zt
), u AS (
  UNPIVOT lng ON """ + ", ".join(_q(c) for c in _CORR_COLUMNS) + """ INTO NAME name VALUE v
), c AS (
  SELECT a.name AS x, b.name AS y, corr(a.v, b.v) AS r
  FROM u a JOIN u b ON a.rid = b.rid GROUP BY 1, 2
), k AS (
  SELECT name, min(v) = max(v) AS constant FROM u GROUP BY 1
)
SELECT c.x, c.y,
  CASE WHEN kx.constant OR ky.constant THEN NULL WHEN c.x = c.y THEN 1.0
       ELSE greatest(-1.0, least(1.0, c.r)) END AS r
FROM c JOIN k kx ON kx.name = c.x JOIN k ky ON ky.name = c.y
"""


def _int_text(c: str, t: str) -> str:
    sql_t = "BIGINT" if t == "bigint" else "INTEGER"
    return f"TRY_CAST(trunc(TRY_CAST(trim({_q(c)}) AS DOUBLE)) AS {sql_t}) AS {_q(c)}"


def _dbl_text(c: str) -> str:
    v = f"TRY_CAST(trim({_q(c)}) AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END AS {_q(c)}"


def _typed(c: str) -> str:
    t = COLUMN_TYPES[c]
    if t == "string":
        return _q(c)
    if t == "double":
        return _dbl_text(c)
    return _int_text(c, t)


INGEST_FLIGHTS_CSV_SQL = "SELECT " + ",\n  ".join(_typed(c) for c in COLUMN_NAMES) + "\nFROM ontime_csv"

# Distinct raw lines with the first reason that keeps them out of the flight table.
CURATE_FLIGHTS_CSV_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM ontime_csv),
typed AS (SELECT {", ".join(_typed(c) for c in COLUMN_NAMES)} FROM lines)
SELECT _c0, CASE
  WHEN _c0 IS NULL OR count(*) OVER (PARTITION BY _c0) > 1 THEN 'row_index'
  WHEN TaxiIn IS NULL AND Diverted = 0 AND CancellationCode = 'N' THEN 'taxi_in'
  WHEN TaxiOut IS NULL AND CancellationCode = 'N' THEN 'taxi_out'
  WHEN CRSElapsedTime IS NULL AND Diverted = 0 THEN 'scheduled_time' END AS reason
FROM typed
"""

# Flights neither cancelled nor diverted, with the binary delay target.
_BINARY_CTE = """
WITH b AS (
  SELECT *, CASE WHEN ArrDelay IS NULL OR isnan(ArrDelay) THEN NULL
                 WHEN trunc(ArrDelay) > 15 THEN 1 ELSE 0 END AS classification_label
  FROM ontime
  WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1
)
"""

BINARY_DELAY_LABEL_SQL = _BINARY_CTE + "SELECT _c0, CAST(classification_label AS INTEGER) AS classification_label FROM b"

FOURTH_QUARTER_FLIGHTS_SQL = _BINARY_CTE + """
SELECT _c0, CAST(classification_label AS INTEGER) AS classification_label FROM b WHERE Month IN (10, 11, 12)
"""

CANDIDATE_COLUMNS = [c for c in COLUMN_NAMES if c != "_c0" and c not in LEAKY_COLUMNS]


def _distinct(c: str) -> str:
    miss = f"{_q(c)} IS NULL" + (f" OR isnan({_q(c)})" if c in _DOUBLES else "")
    present = f"count(DISTINCT {_q(c)}) FILTER (WHERE NOT ({miss}))"
    return (f"SELECT '{c}' AS column_name, CAST({present} + CASE WHEN count(*) FILTER (WHERE {miss}) > 0 "
            f"THEN 1 ELSE 0 END AS BIGINT) AS distinct_values FROM m")


CONSTANT_COLUMNS_SQL = _BINARY_CTE + ", m AS (SELECT * FROM b WHERE classification_label IS NOT NULL), d AS (\n" + \
    "\nUNION ALL\n".join(_distinct(c) for c in CANDIDATE_COLUMNS) + \
    "\n) SELECT column_name, distinct_values, distinct_values <= 1 AS constant FROM d"


def _feature_rows(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f"SELECT _c0, '{c}_' || coalesce({_q(c)}, 'Unknown') AS feature, 1.0 AS value, '{c}' AS src FROM m"
    v = f"CASE WHEN {_q(c)} IS NULL OR isnan(CAST({_q(c)} AS DOUBLE)) THEN 0.0 ELSE CAST({_q(c)} AS DOUBLE) END"
    return f"SELECT _c0, '{c}' AS feature, {v} AS value, '{c}' AS src FROM m"


FEATURE_MATRIX_SQL = CONSTANT_COLUMNS_SQL.replace(
    "\n) SELECT column_name, distinct_values, distinct_values <= 1 AS constant FROM d",
    "\n), keep AS (SELECT column_name FROM d WHERE distinct_values > 1), rowsf AS (\n"
    + "\nUNION ALL\n".join(_feature_rows(c) for c in CANDIDATE_COLUMNS)
    + "\n) SELECT _c0, feature, value FROM rowsf WHERE src IN (SELECT column_name FROM keep)",
)

DUPLICATE_FLIGHTS_SQL = """
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime,
  CAST(count(*) AS BIGINT) AS copies, min(_c0) AS first_row, max(_c0) AS last_row
FROM ontime GROUP BY ALL HAVING count(*) > 1
ORDER BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime
"""

TAIL_NUMBER_QUALITY_SQL = """
WITH t AS (
  SELECT UniqueCarrier, TailNum IS NULL AS missing,
    coalesce(TailNum IN ('0', '000000', 'UNKNOW', 'N/A', '-', 'NONE'), false) AS placeholder,
    coalesce(length(TailNum) > 10, false) AS too_long
  FROM ontime
)
SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE placeholder) AS BIGINT) AS placeholder,
  CAST(count(*) FILTER (WHERE too_long AND NOT placeholder) AS BIGINT) AS too_long,
  CAST(count(*) FILTER (WHERE NOT missing AND NOT placeholder AND NOT too_long) AS BIGINT) AS plausible
FROM t GROUP BY 1 ORDER BY 1
"""
