"""Profiles, typed ingest and modelling rows against their reference SQL in DuckDB."""

import pytest
from conftest import assert_same_rows, data_dir, rows_of_duckdb, rows_of_spark

from tarmac.jobs import modelling, profiling
from tarmac.plans import profiling_sql as sql

CASES = [
    (profiling.missing_counts, sql.MISSING_COUNTS_SQL, False),
    (profiling.missing_counts_raw, sql.MISSING_COUNTS_RAW_SQL, False),
    (profiling.missing_audit, sql.MISSING_AUDIT_SQL, False),
    (profiling.missing_value_rows, sql.MISSING_VALUE_ROWS_SQL, False),
    (profiling.row_key_uniqueness, sql.ROW_KEY_UNIQUENESS_SQL, False),
    (profiling.zero_filled_flights, sql.ZERO_FILLED_FLIGHTS_SQL, False),
    (profiling.numeric_summary, sql.NUMERIC_SUMMARY_SQL, False),
    (profiling.numeric_histograms, sql.NUMERIC_HISTOGRAMS_SQL, True),
    (profiling.correlation_matrix, sql.CORRELATION_MATRIX_SQL, False),
    (profiling.ingest_flights_csv, sql.INGEST_FLIGHTS_CSV_SQL, False),
    (modelling.binary_delay_label, sql.BINARY_DELAY_LABEL_SQL, False),
    (modelling.fourth_quarter_flights, sql.FOURTH_QUARTER_FLIGHTS_SQL, False),
    (modelling.constant_columns, sql.CONSTANT_COLUMNS_SQL, False),
    (modelling.feature_matrix, sql.FEATURE_MATRIX_SQL, False),
    (profiling.duplicate_flights, sql.DUPLICATE_FLIGHTS_SQL, True),
    (profiling.tail_number_quality, sql.TAIL_NUMBER_QUALITY_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference_sql(spark, folder, job, query, ordered):
    d = data_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duckdb(query, d), ordered=ordered)


def _rank_ok(values_sorted, q, p):
    import bisect

    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, q) + 1   # first rank holding q
    hi = bisect.bisect_right(values_sorted, q)      # last rank holding q
    if lo > hi:
        return False                                # not a value of the column
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delay_quantiles_rank_error(spark, folder):
    from tarmac.sources.flights import load_flights

    d = data_dir(folder)
    flights = load_flights(spark, d).select("UniqueCarrier", "ArrDelay").where("ArrDelay IS NOT NULL")
    by_carrier = {}
    for r in flights.collect():
        by_carrier.setdefault(r["UniqueCarrier"], []).append(r["ArrDelay"])
    rows = profiling.approx_delay_quantiles(spark, d).collect()
    assert {r["UniqueCarrier"] for r in rows} == set(by_carrier)
    for r in rows:
        vals = sorted(by_carrier[r["UniqueCarrier"]])
        assert r["flown_flights"] == len(vals)
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(vals, q, p), (r, p)


def test_approx_key_uniqueness_within_two_percent(spark):
    d = data_dir("sf0.01")
    exact = profiling.row_key_uniqueness(spark, d).first()
    approx = profiling.approx_key_uniqueness(spark, d).first()
    assert approx["rows"] == exact["rows"]
    assert abs(approx["approx_distinct_keys"] - exact["distinct_keys"]) <= 0.02 * exact["distinct_keys"]
    assert approx["approx_distinct_keys"] <= approx["rows"]
