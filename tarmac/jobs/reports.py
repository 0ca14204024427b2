"""Report jobs: each reads the flight tables of a data folder and returns one report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``ontime``, ``carrier_codes`` and ``airport_codes``, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import connections, reports, sql
from tarmac.sources.flights import load_airports, load_carriers, load_flights


def flights_by_cancellation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per stored cancellation code, NULL code shown with count 0 (only codes are counted)."""
    return reports.flights_by_cancellation_code(load_flights(spark, data_dir))

def flights_by_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per diverted-flag value, NULL flag shown with count 0."""
    return reports.flights_by_diverted(load_flights(spark, data_dir))

def flights_by_label3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per three-class outcome, by label."""
    return reports.flights_by_label3(load_flights(spark, data_dir))

def flights_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per four-class outcome, by label."""
    return reports.flights_by_outcome(load_flights(spark, data_dir))

def flights_by_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and not-cancelled flights, a missing flag counted as not cancelled; largest first."""
    return reports.flights_by_cancelled(load_flights(spark, data_dir))

def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights (by flag) per cancellation code; a NULL code reads ``Unknown``."""
    return reports.cancellation_reasons(load_flights(spark, data_dir))

def highly_delayed_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by highly delayed flights (label 1)."""
    return reports.highly_delayed_by_carrier(load_flights(spark, data_dir))

def cancelled_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by flights labelled cancelled (label 2, unknown outcomes included)."""
    return reports.cancelled_by_carrier(load_flights(spark, data_dir))

def diverted_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by flights labelled diverted (label 3)."""
    return reports.diverted_by_carrier(load_flights(spark, data_dir))

def avg_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by mean arrival delay of their late, completed flights."""
    return reports.avg_delay_by_carrier(load_flights(spark, data_dir))

def avg_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin airports ranked by mean arrival delay of their late, completed flights."""
    return reports.avg_delay_by_origin(load_flights(spark, data_dir))

def avg_delay_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination airports ranked by mean arrival delay of their late, completed flights."""
    return reports.avg_delay_by_dest(load_flights(spark, data_dir))

def high_delay_avg_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of highly delayed flights per carrier, by carrier code."""
    return reports.high_delay_avg_by_carrier(load_flights(spark, data_dir))

def high_delay_avg_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of highly delayed flights for the first ``n`` origin airports in code order."""
    return reports.high_delay_avg_by_origin(load_flights(spark, data_dir))

def high_delay_avg_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of highly delayed flights for the first ``n`` destination airports in code order."""
    return reports.high_delay_avg_by_dest(load_flights(spark, data_dir))

def worst_origin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` origin airports whose highly delayed flights have the largest mean arrival delay."""
    return reports.worst_origin_airports(load_flights(spark, data_dir))

def diverted_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ranked by diverted flights (by flag)."""
    return reports.diverted_by_month(load_flights(spark, data_dir))

def cancelled_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ranked by cancelled flights (by flag)."""
    return reports.cancelled_by_month(load_flights(spark, data_dir))

def highly_delayed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ranked by highly delayed flights (label 1)."""
    return reports.highly_delayed_by_month(load_flights(spark, data_dir))

def diverted_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverted flights (by flag) per day of the week."""
    return reports.diverted_by_weekday(load_flights(spark, data_dir))

def cancelled_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights (by flag) per day of the week."""
    return reports.cancelled_by_weekday(load_flights(spark, data_dir))

def highly_delayed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highly delayed flights (label 1) per day of the week."""
    return reports.highly_delayed_by_weekday(load_flights(spark, data_dir))

def monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: flights, diverted, cancelled (by flags) and highly delayed (label 1), in one pass."""
    return reports.monthly_outcomes(load_flights(spark, data_dir))

def weekday_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the week: flights, diverted, cancelled and highly delayed, in one pass."""
    return reports.weekday_outcomes(load_flights(spark, data_dir))

def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per carrier: outcome counts and mean delays, all from a single pass."""
    return reports.carrier_scorecard(load_flights(spark, data_dir))

def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and destination pair: flights, late completed flights and their mean arrival delay."""
    return reports.route_delay_summary(load_flights(spark, data_dir))

def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed flight: distance range, scheduled hours and its elapsed-time overrun."""
    return reports.schedule_features(load_flights(spark, data_dir))

def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed flights overrunning their scheduled elapsed time, per scheduled departure hour."""
    return reports.delay_rate_by_hour(load_flights(spark, data_dir))

def worst_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` scheduled departure hours with the highest overrun share."""
    return reports.worst_departure_hours(load_flights(spark, data_dir))

def delay_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed flights overrunning their scheduled elapsed time, per distance range."""
    return reports.delay_rate_by_distance(load_flights(spark, data_dir))

def outcomes_by_departure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of scheduled departure (raw HHMM) for all, highly delayed, cancelled and diverted flights."""
    return reports.outcomes_by_departure_time(load_flights(spark, data_dir))

def outcomes_by_month_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of flight month for the same four cohorts on shared edges."""
    return reports.outcomes_by_month_bin(load_flights(spark, data_dir))

def outcomes_by_distance_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of distance (missing as 0) for the same four cohorts on shared edges."""
    return reports.outcomes_by_distance_bin(load_flights(spark, data_dir))

def delay_causes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes of each delay cause per carrier over all its flights, with stacked-bar offsets."""
    return reports.delay_causes_by_carrier(load_flights(spark, data_dir))

def cancellation_codes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights (by flag) per carrier split by cancellation code, absent codes 0."""
    return reports.cancellation_codes_by_carrier(load_flights(spark, data_dir))

def outcome_label3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class outcome of every flight: ``(_c0, label)``."""
    return reports.label3_rows(load_flights(spark, data_dir))


def carrier_outcomes_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier scorecard with the carrier names from the code list."""
    return reports.carrier_outcomes_named(load_flights(spark, data_dir), load_carriers(spark, data_dir))


def delay_by_origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, late flights and mean delay per state of the origin airport."""
    return reports.delay_by_origin_state(load_flights(spark, data_dir), load_airports(spark, data_dir))


def carrier_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay series per carrier."""
    return reports.carrier_monthly_delay(load_flights(spark, data_dir))


def route_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with ten or more late flights, ranked by their mean delay."""
    return reports.route_delay_rank(load_flights(spark, data_dir))


def schedule_overrun_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule overruns per distance range and departure hour, as SQL over named views."""
    return sql.flight_sql(load_flights(spark, data_dir))


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late aircraft leave after a late and after a punctual arrival, per carrier."""
    return reports.aircraft_delay_carryover(load_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per airport and how many are missed because flights run late."""
    return connections.missed_connections(load_flights(spark, data_dir))
