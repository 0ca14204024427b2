"""Named flight reports.

Each report takes the typed flight table (NaN already read as missing, see
``tarmac.sources.normalise_missing``) and returns one lazy plan: a filter and
a projection that Spark pushes into the scan, a partial aggregation in every
task, one shuffle of partial results, and a small final sort.  Reports that
need the outcome label compute it on the fly with ``outcome_label``; it is
never materialised.

Where the label and the flags disagree on dirty rows (a NULL code, a flight
both cancelled and diverted), carrier reports follow the label and month and
weekday reports follow the flags, so their totals can differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    completed,
    distance_bucket,
    elapsed_overrun,
    flag_is,
    has_label,
    hhmm_hour,
    late_completed,
    null_if_nan,
    outcome_label,
    outcome_label3,
    percentage,
)
from tarmac.operators.aggregates import first_n_by_key, sort_by_measure, top_n
from tarmac.operators.distributions import cohort_histogram
from tarmac.schema import CAUSE_COLUMNS

LABEL = "label"


def with_label(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Flights with the four-class ``label`` column added."""
    return flights.withColumn(LABEL, outcome_label(threshold))


def label_rows(flights: DataFrame) -> DataFrame:
    """``(_c0, label)`` for every flight: the four-class outcome."""
    return flights.select("_c0", outcome_label().alias(LABEL))


def label3_rows(flights: DataFrame) -> DataFrame:
    """``(_c0, label)`` for every flight: the three-class outcome."""
    return flights.select("_c0", outcome_label3().alias(LABEL))


# --------------------------------------------------------------------------
# Codes, flags and labels
# --------------------------------------------------------------------------

def flights_by_cancellation_code(flights: DataFrame) -> DataFrame:
    """Flights per stored cancellation code, NULL code shown with count 0 (only codes are counted)."""
    return (
        flights.groupBy("CancellationCode")
        .agg(F.count("CancellationCode").cast("bigint").alias("Number_of_Flights"))
        .orderBy(F.col("CancellationCode").asc_nulls_first())
    )


def flights_by_diverted(flights: DataFrame) -> DataFrame:
    """Flights per diverted-flag value, NULL flag shown with count 0."""
    return (
        flights.groupBy("Diverted")
        .agg(F.count("Diverted").cast("bigint").alias("Number_of_Flights"))
        .orderBy(F.col("Diverted").asc_nulls_first())
    )


def flights_by_label3(flights: DataFrame) -> DataFrame:
    """Flights per three-class outcome, by label."""
    return (
        flights.select(outcome_label3().alias(LABEL))
        .groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy(LABEL)
    )


def flights_by_outcome(flights: DataFrame) -> DataFrame:
    """Flights per four-class outcome, by label."""
    return (
        flights.select(outcome_label().alias(LABEL))
        .groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("Flights_in_each_category"))
        .orderBy(LABEL)
    )


def flights_by_cancelled(flights: DataFrame) -> DataFrame:
    """Cancelled and not-cancelled flights, a missing flag counted as not cancelled; largest first."""
    return sort_by_measure(
        flights.select(F.coalesce(F.col("Cancelled"), F.lit(0)).cast("int").alias("Cancelled"))
        .groupBy("Cancelled").agg(F.count(F.lit(1)).cast("bigint").alias("count")),
        "count", "Cancelled",
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Cancelled flights (by flag) per cancellation code; a NULL code reads ``Unknown``."""
    return (
        flights.where(flag_is("Cancelled", 1))
        .select(F.coalesce(F.col("CancellationCode"), F.lit("Unknown")).alias("CancellationCode"))
        .groupBy("CancellationCode").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("CancellationCode")
    )


def _count_label_by(flights: DataFrame, key: str, label: int, name: str) -> DataFrame:
    return (
        flights.where(has_label(label))
        .groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    )


def highly_delayed_by_carrier(flights: DataFrame) -> DataFrame:
    """Carriers ranked by highly delayed flights (label 1)."""
    return sort_by_measure(_count_label_by(flights, "UniqueCarrier", 1, "Count"), "Count", "UniqueCarrier")


def cancelled_by_carrier(flights: DataFrame) -> DataFrame:
    """Carriers ranked by flights labelled cancelled (label 2, unknown outcomes included)."""
    return sort_by_measure(_count_label_by(flights, "UniqueCarrier", 2, "Count"), "Count", "UniqueCarrier")


def diverted_by_carrier(flights: DataFrame) -> DataFrame:
    """Carriers ranked by flights labelled diverted (label 3)."""
    return sort_by_measure(_count_label_by(flights, "UniqueCarrier", 3, "Count"), "Count", "UniqueCarrier")


# --------------------------------------------------------------------------
# Mean delays
# --------------------------------------------------------------------------

def _avg_late(flights: DataFrame, key: str | list[str], name: str) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return (
        flights.where(late_completed())
        .groupBy(*keys).agg(F.avg("ArrDelay").alias(name))
    )


def avg_delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Carriers ranked by mean arrival delay of their late, completed flights."""
    return sort_by_measure(_avg_late(flights, "UniqueCarrier", "Avg_Delay"), "Avg_Delay", "UniqueCarrier")


def avg_delay_by_origin(flights: DataFrame) -> DataFrame:
    """Origin airports ranked by mean arrival delay of their late, completed flights."""
    return sort_by_measure(_avg_late(flights, "Origin", "Avg_delay_per_flight"), "Avg_delay_per_flight", "Origin")


def avg_delay_by_dest(flights: DataFrame) -> DataFrame:
    """Destination airports ranked by mean arrival delay of their late, completed flights."""
    return sort_by_measure(_avg_late(flights, "Dest", "Avg_delay_per_flight"), "Avg_delay_per_flight", "Dest")


def _high_delay_avg(flights: DataFrame, key: str) -> DataFrame:
    return (
        flights.where(has_label(1))
        .groupBy(key).agg(F.avg("ArrDelay").alias("avg_delay"))
    )


def high_delay_avg_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of highly delayed flights per carrier, by carrier code."""
    return _high_delay_avg(flights, "UniqueCarrier").orderBy("UniqueCarrier")


def high_delay_avg_by_origin(flights: DataFrame, n: int = 10) -> DataFrame:
    """Mean arrival delay of highly delayed flights for the first ``n`` origin airports in code order."""
    return first_n_by_key(_high_delay_avg(flights, "Origin"), "Origin", n)


def high_delay_avg_by_dest(flights: DataFrame, n: int = 10) -> DataFrame:
    """Mean arrival delay of highly delayed flights for the first ``n`` destination airports in code order."""
    return first_n_by_key(_high_delay_avg(flights, "Dest"), "Dest", n)


def worst_origin_airports(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` origin airports whose highly delayed flights have the largest mean arrival delay."""
    return top_n(_high_delay_avg(flights, "Origin"), "avg_delay", "Origin", n)


# --------------------------------------------------------------------------
# Months and weekdays
# --------------------------------------------------------------------------

def _count_flag_by(flights: DataFrame, key: str, flag: str) -> DataFrame:
    return flights.where(flag_is(flag, 1)).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def diverted_by_month(flights: DataFrame) -> DataFrame:
    """Months ranked by diverted flights (by flag)."""
    return sort_by_measure(_count_flag_by(flights, "Month", "Diverted"), "count", "Month")


def cancelled_by_month(flights: DataFrame) -> DataFrame:
    """Months ranked by cancelled flights (by flag)."""
    return sort_by_measure(_count_flag_by(flights, "Month", "Cancelled"), "count", "Month")


def highly_delayed_by_month(flights: DataFrame) -> DataFrame:
    """Months ranked by highly delayed flights (label 1)."""
    return sort_by_measure(_count_label_by(flights, "Month", 1, "count"), "count", "Month")


def diverted_by_weekday(flights: DataFrame) -> DataFrame:
    """Diverted flights (by flag) per day of the week."""
    return _count_flag_by(flights, "DayOfWeek", "Diverted").orderBy("DayOfWeek")


def cancelled_by_weekday(flights: DataFrame) -> DataFrame:
    """Cancelled flights (by flag) per day of the week."""
    return _count_flag_by(flights, "DayOfWeek", "Cancelled").orderBy("DayOfWeek")


def highly_delayed_by_weekday(flights: DataFrame) -> DataFrame:
    """Highly delayed flights (label 1) per day of the week."""
    return _count_label_by(flights, "DayOfWeek", 1, "count").orderBy("DayOfWeek")


def _outcomes_by(flights: DataFrame, key: str) -> DataFrame:
    return (
        flights.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(flag_is("Diverted", 1)).cast("bigint").alias("diverted"),
            F.count_if(flag_is("Cancelled", 1)).cast("bigint").alias("cancelled"),
            F.count_if(outcome_label() == F.lit(1)).cast("bigint").alias("highly_delayed"),
        )
        .orderBy(key)
    )


def monthly_outcomes(flights: DataFrame) -> DataFrame:
    """Per month: flights, diverted, cancelled (by flags) and highly delayed (label 1), in one pass."""
    return _outcomes_by(flights, "Month")


def weekday_outcomes(flights: DataFrame) -> DataFrame:
    """Per day of the week: flights, diverted, cancelled and highly delayed, in one pass."""
    return _outcomes_by(flights, "DayOfWeek")


# --------------------------------------------------------------------------
# Carrier scorecards
# --------------------------------------------------------------------------

def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """One row per carrier: outcome counts and mean delays, all from a single pass; by carrier code."""
    return _scorecard(flights).orderBy("UniqueCarrier")


def _scorecard(flights: DataFrame) -> DataFrame:
    label = outcome_label()
    late = late_completed()
    return (
        flights.groupBy("UniqueCarrier")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(label == 0).cast("bigint").alias("slightly_delayed"),
            F.count_if(label == 1).cast("bigint").alias("highly_delayed"),
            F.count_if(label == 2).cast("bigint").alias("cancelled"),
            F.count_if(label == 3).cast("bigint").alias("diverted"),
            F.avg(F.when(late, null_if_nan("ArrDelay"))).alias("avg_positive_delay"),
            F.avg(F.when(label == 1, null_if_nan("ArrDelay"))).alias("avg_high_delay"),
        )
    )


def carrier_outcomes_named(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """The carrier scorecard with each carrier's name from the carrier list.

    Flights are aggregated first, so the join sees one row per carrier on the
    left; the planner broadcasts the code list when its size allows.
    """
    card = _scorecard(flights)
    names = carriers.select(F.col("code").alias("UniqueCarrier"), "description")
    return (
        card.join(names, on="UniqueCarrier", how="left")
        .select("UniqueCarrier", "description", "flights", "slightly_delayed", "highly_delayed",
                "cancelled", "diverted", "avg_positive_delay", "avg_high_delay")
        .orderBy("UniqueCarrier")
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per origin and destination pair: flights, late completed flights and their mean arrival delay."""
    late = late_completed()
    return (
        flights.groupBy("Origin", "Dest")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(late).cast("bigint").alias("late_flights"),
            F.avg(F.when(late, null_if_nan("ArrDelay"))).alias("avg_delay"),
        )
        .orderBy("Origin", "Dest")
    )


def route_delay_rank(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Routes ranked by the mean delay of their late, completed flights, of which there are ``min_flights`` or more."""
    routes = (route_delay_summary(flights.where(late_completed())).where(F.col("late_flights") >= min_flights)
              .select("Origin", "Dest", "late_flights", "avg_delay"))
    # one row per route by now, so that one task can rank them
    rank = F.rank().over(Window.orderBy(F.desc("avg_delay"))).cast("bigint").alias("delay_rank")
    return routes.select(rank, "*").orderBy("delay_rank", "Origin", "Dest")


def delay_by_origin_state(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per state of the origin airport: flights, late completed flights and their mean delay.

    Flights are first reduced to per-origin sums (one row per airport), then
    joined to the airport list and re-aggregated by state, so the join never
    sees flight rows.  Unlisted airports form one NULL state.
    """
    late = late_completed()
    per_origin = flights.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(late).alias("late_flights"),
        F.sum(F.when(late, null_if_nan("ArrDelay"))).alias("late_minutes"),
    )
    states = airports.select(F.col("iata").alias("Origin"), "state")
    return (
        per_origin.join(states, on="Origin", how="left")
        .groupBy("state")
        .agg(
            F.sum("flights").cast("bigint").alias("flights"),
            F.sum("late_flights").cast("bigint").alias("late_flights"),
            F.try_divide(F.sum("late_minutes"), F.sum("late_flights").cast("double")).alias("avg_delay"),
        )
        .orderBy(F.col("state").asc_nulls_first())
    )


# --------------------------------------------------------------------------
# Schedule overruns
# --------------------------------------------------------------------------

def schedule_features(flights: DataFrame, width: int = 250) -> DataFrame:
    """Per completed flight: distance range, scheduled hours and its elapsed-time overrun."""
    over = elapsed_overrun()
    return flights.where(completed()).select(
        "_c0",
        "Distance",
        distance_bucket("Distance", width).alias("DistRange"),
        hhmm_hour("CRSDepTime").alias("CRSDeptHr"),
        hhmm_hour("CRSArrTime").alias("CRSArrHr"),
        over["Delayed"].alias("Delayed"),
        over["OnTime"].alias("OnTime"),
        over["Delay"].alias("Delay"),
    )


def _overrun_rate(flights: DataFrame, key_col, key: str) -> DataFrame:
    over = elapsed_overrun()
    return (
        flights.where(completed())
        .select(key_col.alias(key), over["Delayed"].alias("d"), over["OnTime"].alias("o"))
        .groupBy(key)
        .agg(percentage(F.sum("d"), F.sum("o")).alias("DelayedPercentage"))
    )


def delay_rate_by_hour(flights: DataFrame) -> DataFrame:
    """Share of completed flights overrunning their scheduled elapsed time, per scheduled departure hour."""
    return sort_by_measure(_overrun_rate(flights, hhmm_hour("CRSDepTime"), "CRSDeptHr"),
                           "DelayedPercentage", "CRSDeptHr")


def worst_departure_hours(flights: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` scheduled departure hours with the highest overrun share."""
    return top_n(_overrun_rate(flights, hhmm_hour("CRSDepTime"), "CRSDeptHr"), "DelayedPercentage", "CRSDeptHr", n)


def delay_rate_by_distance(flights: DataFrame, width: int = 250) -> DataFrame:
    """Share of completed flights overrunning their scheduled elapsed time, per distance range."""
    return sort_by_measure(_overrun_rate(flights, distance_bucket("Distance", width), "DistRange"),
                           "DelayedPercentage", "DistRange")


# --------------------------------------------------------------------------
# Chart tables
# --------------------------------------------------------------------------

def _outcome_cohorts() -> dict:
    return {
        "all_flights": F.lit(True),
        "highly_delayed": outcome_label() == F.lit(1),
        "cancelled": flag_is("Cancelled", 1),
        "diverted": flag_is("Diverted", 1),
    }


def outcomes_by_departure_time(flights: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of scheduled departure (raw HHMM) for all, highly delayed, cancelled and diverted flights."""
    return cohort_histogram(flights, F.col("CRSDepTime"), _outcome_cohorts(), bins)


def outcomes_by_month_bin(flights: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of flight month for the same four cohorts on shared edges."""
    return cohort_histogram(flights, F.col("Month"), _outcome_cohorts(), bins)


def outcomes_by_distance_bin(flights: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of distance (missing as 0) for the same four cohorts on shared edges."""
    return cohort_histogram(flights, F.coalesce(F.col("Distance"), F.lit(0)), _outcome_cohorts(), bins)


def delay_causes_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean minutes of each delay cause per carrier over all its flights, with stacked-bar offsets.

    Missing cause minutes count as 0.  ``stack_base`` of a cause is the sum of
    the means of the causes before it (carrier, weather, NAS, security, late
    aircraft); it is computed within each carrier's aggregated row, so no
    window or extra shuffle is needed.
    """
    means = flights.groupBy("UniqueCarrier").agg(
        *[F.avg(F.coalesce(null_if_nan(c), F.lit(0.0))).alias(c) for c in CAUSE_COLUMNS]
    )
    parts = []
    for i, c in enumerate(CAUSE_COLUMNS):
        base = F.lit(0.0)
        for prev in CAUSE_COLUMNS[:i]:
            base = base + F.col(prev)
        parts.append(F.struct(F.lit(c).alias("cause"), F.lit(i).alias("pos"),
                              F.col(c).alias("avg_minutes"), base.alias("stack_base")))
    return (
        means.select("UniqueCarrier", F.inline(F.array(*parts)))
        .orderBy("UniqueCarrier", "pos")
        .select("UniqueCarrier", "cause", "avg_minutes", "stack_base")
    )


def cancellation_codes_by_carrier(flights: DataFrame, codes: tuple[str, ...] = ("A", "B", "C", "D")) -> DataFrame:
    """Cancelled flights (by flag) per carrier split by cancellation code, absent codes 0."""
    return (
        flights.where(flag_is("Cancelled", 1))
        .groupBy("UniqueCarrier")
        .agg(*[F.count_if(F.col("CancellationCode") == F.lit(code)).cast("bigint").alias(code) for code in codes])
        .orderBy("UniqueCarrier")
    )


def carrier_monthly_delay(flights: DataFrame) -> DataFrame:
    """Per carrier and calendar month: flights, late completed flights, their mean delay, highly delayed share."""
    late = late_completed()
    return (
        flights.groupBy("UniqueCarrier", "Year", "Month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(late).cast("bigint").alias("late_flights"),
            F.avg(F.when(late, null_if_nan("ArrDelay"))).alias("avg_late_delay"),
            percentage(F.count_if(has_label(1)), F.count_if(~F.coalesce(has_label(1), F.lit(False))))
            .alias("highly_delayed_pct"),
        )
        .orderBy("UniqueCarrier", "Year", "Month")
    )


# --------------------------------------------------------------------------
# Delays carried over by an aircraft
# --------------------------------------------------------------------------

NO_TAIL_NUMBER = ["0", "000000", "UNKNOW", "N/A", "-", "NONE"]


def aircraft_delay_carryover(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """Per carrier, how late flights leave after a late and after a punctual arrival of their aircraft.

    A flight follows the one that its aircraft was scheduled to leave with before it on
    the same day.  Flights recorded twice count once, and those without a plausible tail
    number don't count.  Flights scheduled for the same minute follow the same flight,
    so the window is a range of departure times, not of rows.
    """
    day = ["Year", "Month", "DayofMonth"]
    flown = flights.where(completed() & null_if_nan("ArrDelay").isNotNull() & null_if_nan("DepDelay").isNotNull()
                          & F.col("CRSDepTime").isNotNull()
                          & (F.length("TailNum") <= 10) & ~F.col("TailNum").isin(*NO_TAIL_NUMBER))
    once = flown.groupBy(*day, "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime").agg(
        F.min_by(F.struct("_c0", "TailNum", "ArrDelay", "DepDelay"), "_c0").alias("f")).select(
        *day, "UniqueCarrier", "CRSDepTime", "f.*")
    earlier = Window.partitionBy("TailNum", *day).orderBy("CRSDepTime").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct("CRSDepTime", (-F.col("_c0")).alias("first"), "ArrDelay")).over(earlier)
    after_late = F.col("before") > threshold
    return (once.withColumn("before", latest["ArrDelay"]).where("before IS NOT NULL").groupBy("UniqueCarrier").agg(
        F.count_if(after_late).alias("after_late"), F.count_if(~after_late).alias("after_punctual"),
        F.avg(F.when(after_late, F.col("DepDelay"))).alias("delay_after_late"),
        F.avg(F.when(~after_late, F.col("DepDelay"))).alias("delay_after_punctual")).orderBy("UniqueCarrier"))
