"""Column expressions shared by the reports, the audits and the models.

Every function returns a native ``Column``; nothing here evaluates Python per
row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import CAUSE_COLUMNS


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


# --------------------------------------------------------------------------
# Missing values
# --------------------------------------------------------------------------

def null_if_nan(column: str | Column) -> Column:
    """The value of a DOUBLE column with NaN turned into NULL.

    Spark orders NaN above every number, so ``NaN > 15`` is true; turning NaN
    into NULL first makes every comparison treat it as missing.
    """
    return F.nanvl(_c(column), F.lit(None).cast("double"))


def is_missing(column: str | Column, numeric: bool = True) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    c = _c(column)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


_WS = r"^[\s ]+|[\s ]+$"


def strip_space(column: str | Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(_c(column), _WS, "")


def is_missing_text(column: str | Column) -> Column:
    """True when raw text is NULL or reads as NaN (any case, white space ignored)."""
    c = _c(column)
    return c.isNull() | (F.lower(strip_space(c)) == F.lit("nan"))


# --------------------------------------------------------------------------
# Typing raw text
# --------------------------------------------------------------------------

_SPACE = _WS[1:_WS.index("+")]
_DECIMAL = rf"^{_SPACE}*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?){_SPACE}*\z"


def decimal_text(column: str | Column) -> Column:
    """The number in decimal notation that a text holds, without white space around it; else empty text or NULL.

    Casts alone also take type suffixes and hexadecimal notation, such as ``12d``.
    """
    return F.regexp_extract(_c(column), _DECIMAL, 1)


def text_to_double(column: str | Column) -> Column:
    """Decimal value of a text field; NULL for empty, NaN, NA, infinite or bad text."""
    s = decimal_text(column)
    d = F.when(s != "", s.try_cast("double"))
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def text_to_integral(column: str | Column, spark_type: str = "int") -> Column:
    """Whole-number value of a text field, any fraction dropped toward zero.

    Plain integers cast directly (exact for every BIGINT); text with a
    fraction or an exponent goes through a wide decimal so that large ids do
    not lose precision.  Values outside the target type give NULL.
    """
    return _decimal_to_integral(decimal_text(column), spark_type)


def _decimal_to_integral(s: Column, spark_type: str) -> Column:
    # a cast that fails builds an exception, so texts that can't pass never reach one
    direct = F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(spark_type))
    via_decimal = F.when(s != "", s.try_cast("decimal(38,18)").try_cast(spark_type))
    return F.coalesce(direct, via_decimal)


def texts_to_numbers(texts: Column, spark_type: str) -> Column:
    """``text_to_double`` or ``text_to_integral`` of every text in an array.

    Most are short plain numbers, which a cast alone reads right, or hold no digit; only
    the others go through every rule.
    """
    rules = text_to_double if spark_type == "double" else lambda s: text_to_integral(s, spark_type)

    def number(s: Column) -> Column:
        fraction = s.rlike(r"^-?[0-9]{1,9}[.][0-9]{0,5}\z"), s.try_cast("double").try_cast(spark_type)
        whole = s.rlike(r"^-?[0-9]{1,9}\z"), s.try_cast(spark_type)
        first, second = (fraction, whole) if spark_type == "double" else (whole, fraction)
        return F.when(*first).when(*second).when(s.rlike("[0-9]"), rules(s))

    return F.transform(texts, number)


def type_column(column: str, spark_type: str) -> Column:
    """Typed value of one raw text column, named as the column."""
    if spark_type == "string":
        return F.col(column).alias(column)
    if spark_type == "double":
        return text_to_double(column).alias(column)
    return text_to_integral(column, spark_type).alias(column)


# --------------------------------------------------------------------------
# Flags and outcome labels
# --------------------------------------------------------------------------

def flag_is(column: str | Column, value: int) -> Column:
    """The flag equals ``value``; a NULL flag never matches.

    Left as a plain comparison (NULL, not false, for a NULL flag) so that a
    filter splits into conjuncts Spark can push into the Parquet scan; use it
    in ``where``, ``count_if`` and ``when``, which all treat NULL as false,
    and wrap it in ``coalesce(..., false)`` before negating it.
    """
    return _c(column) == F.lit(value)


def completed(cancelled: str = "Cancelled", diverted: str = "Diverted") -> Column:
    """Flights flown to their destination: both flags are 0 (NULL flags drop)."""
    return flag_is(cancelled, 0) & flag_is(diverted, 0)


def late_completed(arr_delay: str = "ArrDelay", code: str = "CancellationCode",
                   diverted: str = "Diverted", minutes: float = 0) -> Column:
    """Arrived late: ``ArrDelay > minutes``, code ``N`` and not diverted; missing values drop.

    NULL (treated as false by filters and counts) when a value is missing, so
    the code and flag comparisons can be pushed into the scan.
    """
    return (null_if_nan(arr_delay) > F.lit(minutes)) & (_c(code) == F.lit("N")) & (_c(diverted) == F.lit(0))


def outcome_label3(threshold: float = 15, arr_delay: str = "ArrDelay",
                   code: str = "CancellationCode", diverted: str = "Diverted") -> Column:
    """Three-class outcome: 0 slightly delayed, 1 highly delayed, 2 anything else.

    Only a flown, undiverted flight with code ``N`` and a known arrival delay
    gets 0 (at most ``threshold`` minutes, early included) or 1; every other
    row, missing values included, is 2.
    """
    flown = (_c(code) == F.lit("N")) & (_c(diverted) == F.lit(0))
    delay = null_if_nan(arr_delay)
    return (
        F.when(flown & (delay <= F.lit(threshold)), F.lit(0))
        .when(flown & (delay > F.lit(threshold)), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def outcome_label(threshold: float = 15, arr_delay: str = "ArrDelay",
                  code: str = "CancellationCode", diverted: str = "Diverted") -> Column:
    """Four-class outcome: 0 slightly, 1 highly delayed, 2 cancelled or unknown, 3 diverted.

    A present code other than ``N`` means cancelled and beats diversion; a
    diverted flag then gives 3; otherwise the three-class value stands.
    """
    c = _c(code)
    return (
        F.when(c.isNotNull() & (c != F.lit("N")), F.lit(2))
        .when(_c(diverted) == F.lit(1), F.lit(3))
        .otherwise(outcome_label3(threshold, arr_delay, code, diverted))
        .cast("int")
    )


def has_label(label: int, threshold: float = 15) -> Column:
    """Predicate for one value of the four-class label, in a form Spark can push into scans.

    Labels 0 and 1 need code ``N``, no diversion and a known delay, so they
    are plain conjunctions; labels 2 and 3 fall back to the label expression.
    """
    flown = (F.col("CancellationCode") == F.lit("N")) & (F.col("Diverted") == F.lit(0))
    if label == 1:
        return flown & (null_if_nan("ArrDelay") > F.lit(threshold))
    if label == 0:
        return flown & (null_if_nan("ArrDelay") <= F.lit(threshold))
    return outcome_label(threshold) == F.lit(label)


def delay_label(threshold: int = 15, arr_delay: str = "ArrDelay") -> Column:
    """Binary model target: 1 when the arrival delay, truncated to whole minutes, exceeds 15.

    Truncation is toward zero, so 15.5 gives 0 and 16 gives 1; a missing
    delay gives NULL.
    """
    whole = null_if_nan(arr_delay).try_cast("bigint")
    return F.when(whole.isNull(), F.lit(None)).otherwise((whole > F.lit(threshold)).cast("int")).cast("int")


# --------------------------------------------------------------------------
# Schedule features
# --------------------------------------------------------------------------

def flight_day() -> Column:
    """The flight date as days since 1970; NULL when a part of it is missing."""
    return F.unix_date(F.make_date("Year", "Month", "DayofMonth"))


def hhmm_hour(column: str | Column) -> Column:
    """Hour of an HHMM clock value: 5 gives 0, 959 gives 9 and 2400 gives 24."""
    return F.floor(_c(column) / F.lit(100)).cast("int")


def distance_bucket(column: str | Column = "Distance", width: int = 250) -> Column:
    """Half-open distance range label: 249 gives ``0-250``, 250 gives ``250-500``.

    A NULL distance gives the empty string.
    """
    low = F.floor(_c(column) / F.lit(width)) * F.lit(width)
    return F.concat_ws("-", low.cast("bigint").cast("string"), (low + F.lit(width)).cast("bigint").cast("string"))


def elapsed_overrun(actual: str = "ActualElapsedTime", scheduled: str = "CRSElapsedTime") -> dict[str, Column]:
    """Whether and by how much a flight overran its scheduled gate-to-gate time.

    With ``d = actual - scheduled``: ``Delayed`` is 1 if ``d > 0``, ``OnTime``
    is 1 if ``d <= 0`` and ``Delay`` is ``max(d, 0)``; all three are 0 when
    ``d`` is missing.
    """
    d = null_if_nan(actual) - null_if_nan(scheduled)
    return {
        "Delayed": F.when(d > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "OnTime": F.when(d <= 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "Delay": F.when(d > 0, d).otherwise(F.lit(0.0)).cast("double"),
    }


def total_delay(causes: list[str] | None = None) -> Column:
    """Sum of the delay-cause minutes, a missing cause counting as 0."""
    parts = [F.coalesce(null_if_nan(c), F.lit(0.0)) for c in (causes or CAUSE_COLUMNS)]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def percentage(hit: Column, miss: Column) -> Column:
    """``100 * hit / (hit + miss)``, NULL when both are 0."""
    return F.try_divide(hit.cast("double") * F.lit(100.0), (hit + miss).cast("double"))
