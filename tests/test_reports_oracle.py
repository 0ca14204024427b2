"""Every flight report against its reference SQL run in DuckDB, on clean and dirty tables."""

import pytest
from conftest import assert_same_rows, data_dir, rows_of_duckdb, rows_of_spark

from tarmac.jobs import reports as jobs
from tarmac.plans import reports_sql as sql

CASES = [
    ("flights_by_cancellation_code", sql.FLIGHTS_BY_CANCELLATION_CODE_SQL),
    ("flights_by_diverted", sql.FLIGHTS_BY_DIVERTED_SQL),
    ("flights_by_label3", sql.FLIGHTS_BY_LABEL3_SQL),
    ("flights_by_outcome", sql.FLIGHTS_BY_OUTCOME_SQL),
    ("flights_by_cancelled", sql.FLIGHTS_BY_CANCELLED_SQL),
    ("cancellation_reasons", sql.CANCELLATION_REASONS_SQL),
    ("highly_delayed_by_carrier", sql.HIGHLY_DELAYED_BY_CARRIER_SQL),
    ("cancelled_by_carrier", sql.CANCELLED_BY_CARRIER_SQL),
    ("diverted_by_carrier", sql.DIVERTED_BY_CARRIER_SQL),
    ("avg_delay_by_carrier", sql.AVG_DELAY_BY_CARRIER_SQL),
    ("avg_delay_by_origin", sql.AVG_DELAY_BY_ORIGIN_SQL),
    ("avg_delay_by_dest", sql.AVG_DELAY_BY_DEST_SQL),
    ("high_delay_avg_by_carrier", sql.HIGH_DELAY_AVG_BY_CARRIER_SQL),
    ("high_delay_avg_by_origin", sql.HIGH_DELAY_AVG_BY_ORIGIN_SQL),
    ("high_delay_avg_by_dest", sql.HIGH_DELAY_AVG_BY_DEST_SQL),
    ("worst_origin_airports", sql.WORST_ORIGIN_AIRPORTS_SQL),
    ("diverted_by_month", sql.DIVERTED_BY_MONTH_SQL),
    ("cancelled_by_month", sql.CANCELLED_BY_MONTH_SQL),
    ("highly_delayed_by_month", sql.HIGHLY_DELAYED_BY_MONTH_SQL),
    ("diverted_by_weekday", sql.DIVERTED_BY_WEEKDAY_SQL),
    ("cancelled_by_weekday", sql.CANCELLED_BY_WEEKDAY_SQL),
    ("highly_delayed_by_weekday", sql.HIGHLY_DELAYED_BY_WEEKDAY_SQL),
    ("monthly_outcomes", sql.MONTHLY_OUTCOMES_SQL),
    ("weekday_outcomes", sql.WEEKDAY_OUTCOMES_SQL),
    ("carrier_scorecard", sql.CARRIER_SCORECARD_SQL),
    ("carrier_outcomes_named", sql.CARRIER_OUTCOMES_NAMED_SQL),
    ("route_delay_summary", sql.ROUTE_DELAY_SUMMARY_SQL),
    ("delay_by_origin_state", sql.DELAY_BY_ORIGIN_STATE_SQL),
    ("schedule_features", sql.SCHEDULE_FEATURES_SQL),
    ("delay_rate_by_hour", sql.DELAY_RATE_BY_HOUR_SQL),
    ("worst_departure_hours", sql.WORST_DEPARTURE_HOURS_SQL),
    ("delay_rate_by_distance", sql.DELAY_RATE_BY_DISTANCE_SQL),
    ("outcome_label3", sql.OUTCOME_LABEL3_SQL),
    ("outcomes_by_departure_time", sql.OUTCOMES_BY_DEPARTURE_TIME_SQL),
    ("outcomes_by_month_bin", sql.OUTCOMES_BY_MONTH_BIN_SQL),
    ("outcomes_by_distance_bin", sql.OUTCOMES_BY_DISTANCE_BIN_SQL),
    ("delay_causes_by_carrier", sql.DELAY_CAUSES_BY_CARRIER_SQL),
    ("cancellation_codes_by_carrier", sql.CANCELLATION_CODES_BY_CARRIER_SQL),
    ("carrier_monthly_delay", sql.CARRIER_MONTHLY_DELAY_SQL),
    ("aircraft_delay_carryover", sql.AIRCRAFT_DELAY_CARRYOVER_SQL),
]

UNORDERED = {"schedule_features", "outcome_label3"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder, name, query):
    d = data_dir(folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, d))
    expected = rows_of_duckdb(query, d)
    assert_same_rows(actual, expected, ordered=name not in UNORDERED)
