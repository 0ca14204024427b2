"""Operators and expressions on small hand-built rows, odd rows included."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.functions import expressions as X
from tarmac.operators import aggregates, sampling, summary
from tarmac.plans import reports
from tarmac.schema import flight_schema

# Thirteen flights with hand-picked edge cases: exactly 15 minutes late, 15.5 minutes
# (truncation), hour 24, bucket boundaries, cancelled and diverted, both at once, a NULL code.
EDGE = [
    # _c0, Month, DayOfWeek, carrier, Origin, Dest, CRSDep, CRSArr, Distance, AET, CET, ArrDelay, Canc, Code, Div, CarrierDelay
    (0, 1, 1, "AA", "P01", "P02", 5, 105, 249, 60.0, 60.0, 15.0, 0, "N", 0, 15.0),
    (1, 1, 2, "AA", "P01", "P03", 59, 159, 250, 61.0, 60.0, 16.0, 0, "N", 0, 16.0),
    (2, 2, 3, "AA", "P02", "P01", 100, 230, 499, 80.0, 90.0, 40.0, 0, "N", 0, 20.0),
    (3, 2, 4, "BB", "P02", "P03", 959, 1129, 500, 95.0, 90.0, 0.0, 0, "N", 0, None),
    (4, 10, 5, "BB", "P03", "P01", 1000, 1200, 750, 110.0, 120.0, -5.0, 0, "N", 0, None),
    (5, 11, 6, "BB", "P03", "P02", 2359, 159, 1000, 120.0, 120.0, 15.5, 0, "N", 0, 15.5),
    (6, 12, 7, "AA", "P01", "P02", 2400, 100, 249, 70.0, 60.0, 100.0, 0, "N", 0, 0.0),
    (7, 12, 1, "AA", "P01", "P02", 800, 900, 249, None, 60.0, None, 1, "A", 0, None),
    (8, 12, 2, "BB", "P02", "P01", 800, 930, 499, None, 90.0, None, 1, "D", 0, None),
    (9, 3, 3, "BB", "P02", "P03", 1200, 1330, 500, None, None, None, 0, "N", 1, None),
    (10, 3, 4, "CC", "P03", "P01", 1300, 1500, 750, None, 120.0, None, 1, "B", 1, None),
    (11, 4, 5, "CC", "P03", "P02", 1400, 1600, 1000, None, 120.0, None, 0, "N", 0, None),
    (12, 4, 6, "CC", "P01", "P03", 1500, 1600, 250, 65.0, 60.0, 30.0, 0, None, 0, 30.0),
]
EDGE_COLS = ["_c0", "Month", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "CRSDepTime", "CRSArrTime",
             "Distance", "ActualElapsedTime", "CRSElapsedTime", "ArrDelay", "Cancelled", "CancellationCode",
             "Diverted", "CarrierDelay"]


@pytest.fixture(scope="module")
def edge(spark):
    schema = flight_schema()
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    ddl = ", ".join(f"{c} {types[c]}" for c in EDGE_COLS)
    df = spark.createDataFrame(EDGE, ddl)
    missing = [f for f in schema.fields if f.name not in EDGE_COLS]
    for f in missing:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[f.name for f in schema.fields])


def by_key(df, key="_c0"):
    return {r[key]: r for r in df.collect()}


def test_labels(edge):
    rows = by_key(edge.select("_c0", X.outcome_label3().alias("l3"), X.outcome_label().alias("l4"),
                              X.delay_label().alias("b")))
    assert [rows[i]["l3"] for i in range(13)] == [0, 1, 1, 0, 0, 1, 1, 2, 2, 2, 2, 2, 2]
    assert [rows[i]["l4"] for i in range(13)] == [0, 1, 1, 0, 0, 1, 1, 2, 2, 3, 2, 2, 2]
    assert [rows[i]["b"] for i in (0, 1, 2, 3, 4, 5, 6, 12)] == [0, 1, 1, 0, 0, 0, 1, 1]
    assert rows[11]["b"] is None


def test_schedule_features(edge):
    rows = by_key(reports.schedule_features(edge))
    assert set(rows) == {0, 1, 2, 3, 4, 5, 6, 11, 12}
    assert rows[0]["DistRange"] == "0-250" and rows[1]["DistRange"] == "250-500"
    assert [rows[i]["CRSDeptHr"] for i in (0, 1, 3, 5, 6)] == [0, 0, 9, 23, 24]
    assert (rows[3]["Delayed"], rows[3]["OnTime"], rows[3]["Delay"]) == (1, 0, 5.0)
    assert (rows[11]["Delayed"], rows[11]["OnTime"], rows[11]["Delay"]) == (0, 0, 0.0)
    assert (rows[6]["Delayed"], rows[6]["Delay"]) == (1, 10.0)


def test_edge_reports(edge):
    codes = {r["CancellationCode"]: r["Number_of_Flights"] for r in reports.flights_by_cancellation_code(edge).collect()}
    assert codes == {None: 0, "A": 1, "B": 1, "D": 1, "N": 9}
    outcome = {r["label"]: r["Flights_in_each_category"] for r in reports.flights_by_outcome(edge).collect()}
    assert outcome == {0: 3, 1: 4, 2: 5, 3: 1}
    cancelled = [(r["UniqueCarrier"], r["Count"]) for r in reports.cancelled_by_carrier(edge).collect()]
    assert cancelled == [("CC", 3), ("AA", 1), ("BB", 1)]
    avg = {r["UniqueCarrier"]: r["Avg_Delay"] for r in reports.avg_delay_by_carrier(edge).collect()}
    assert avg == {"AA": pytest.approx(42.75), "BB": pytest.approx(15.5)}
    months = [(r["Month"], r["count"]) for r in reports.cancelled_by_month(edge).collect()]
    assert months == [(12, 2), (3, 1)]
    hours = {r["CRSDeptHr"]: r["DelayedPercentage"] for r in reports.delay_rate_by_hour(edge).collect()}
    assert hours[9] == 100 and hours[24] == 100 and hours[15] == 100 and hours[0] == 50
    assert hours[1] == 0 and hours[10] == 0 and hours[23] == 0 and hours[14] is None
    order = [r["CRSDeptHr"] for r in reports.delay_rate_by_hour(edge).collect()]
    assert order[-1] == 14, "NULL shares sort last"
    causes = {(r["UniqueCarrier"], r["cause"]): r for r in reports.delay_causes_by_carrier(edge).collect()}
    assert causes[("AA", "CarrierDelay")]["avg_minutes"] == pytest.approx(10.2)
    assert causes[("BB", "CarrierDelay")]["avg_minutes"] == pytest.approx(3.1)
    assert causes[("CC", "CarrierDelay")]["avg_minutes"] == pytest.approx(10.0)
    assert causes[("AA", "WeatherDelay")]["stack_base"] == pytest.approx(10.2)


def test_exact_quantiles_match_pandas_with_ties(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 50, 2000), np.full(500, 7), [1e9, -1e9]]).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    qs = summary.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75], max_window_rows=100)
    expected = pd.Series(values).quantile([0.25, 0.5, 0.75]).tolist()
    assert qs["v"] == pytest.approx(expected)


def test_sampling_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumn("label", (F.col("id") % 7 == 0).cast("int")).withColumnRenamed("id", "_c0")
    s1 = sampling.sample_exact(df, "_c0", 1, n=1234)
    s2 = sampling.sample_exact(df.repartition(13), "_c0", 1, n=1234)
    k1 = sorted(r["_c0"] for r in s1.collect())
    assert len(k1) == 1234 and len(set(k1)) == 1234
    assert k1 == sorted(r["_c0"] for r in s2.collect())
    assert sampling.sample_exact(df, "_c0", 1, n=10**6).count() == 5000
    bal = sampling.balance_classes(df, "label", "_c0", 2)
    sizes = {r["label"]: r["count"] for r in bal.groupBy("label").count().collect()}
    ones = df.where("label = 1").count()
    assert sizes == {0: ones, 1: ones}
    folds = sampling.stratified_folds(df, "label", "_c0", 3)
    per = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        c = [r["count"] for r in per if r["label"] == lab]
        assert len(c) == 5 and max(c) - min(c) <= 1
    split = sampling.split_holdout(df, "_c0", 4)
    assert split.where("split = 'train'").count() == int(0.8 * 5000)


def test_crosstab_and_stack_offsets(spark):
    df = spark.createDataFrame([("AA", "A"), ("AA", "B"), ("BB", "B")], "carrier string, code string")
    t = {r["carrier"]: (r["A"], r["B"], r["C"])
         for r in aggregates.crosstab(df, "carrier", "code", ["A", "B", "C"]).collect()}
    assert t == {"AA": (1, 1, 0), "BB": (0, 1, 0)}
    parts = spark.createDataFrame([("AA", 1, 2.0), ("AA", 2, 3.0), ("AA", 3, 1.0)], "k string, o int, v double")
    got = [r["stack_base"] for r in aggregates.stack_offsets(parts, "k", "o", "v").orderBy("o").collect()]
    assert got == [0.0, 2.0, 5.0]


def test_fill_missing(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a int, b double, c string")
    r = aggregates.fill_missing(df).first()
    assert (r["a"], r["b"], r["c"]) == (0, 0.0, "Unknown")
    assert not math.isnan(r["b"])


def test_sql_over_views_chain_equals_dataframe_plan(spark, edge):
    from tarmac.plans.sql import flight_sql

    query = """SELECT CRSDeptHr, try_divide(100.0D * sum(Delayed), sum(Delayed) + sum(OnTime)) AS share
               FROM dfres GROUP BY CRSDeptHr ORDER BY share DESC NULLS LAST, CRSDeptHr"""
    a = [(r[0], r[1]) for r in flight_sql(edge, query).collect()]
    b = [(r[0], r[1]) for r in reports.delay_rate_by_hour(edge).collect()]
    assert a == b


def test_grouping_and_joining_operators(spark):
    # large row ids that a 32-bit float would merge, to check the join key stays exact
    nums = spark.createDataFrame([(16777216, 1.0), (16777217, 2.0), (3, None)], "_c0 long, x double")
    cats = spark.createDataFrame([(16777216, "A"), (16777217, "B"), (4, "C")], "_c0 long, c string")
    inner = aggregates.join_on_row_id(nums, cats)
    assert sorted(r["_c0"] for r in inner.collect()) == [16777216, 16777217] and inner.columns.count("_c0") == 1
    assert aggregates.align_columns(nums, cats).count() == 4
    both = aggregates.union_rows(nums, nums.select("x", "_c0"))
    assert both.count() == 6 and both.columns == ["_c0", "x"]

    df = spark.createDataFrame(
        [("a", 1.0, 1, 0), ("a", None, 0, 1), ("b", 3.0, 0, 0), ("c", 5.0, 1, 1), ("c", 7.0, 1, 0)],
        "k string, v double, hit int, miss int")
    assert {r["k"]: r["count"] for r in aggregates.count_by(df, "k").collect()} == {"a": 2, "b": 1, "c": 2}
    assert {r["k"]: r["count"] for r in aggregates.count_by(df, "k", of="v").collect()} == {"a": 1, "b": 1, "c": 2}
    assert {r["k"]: r["v"] for r in aggregates.mean_by(df, "k", "v").collect()} == {"a": 1.0, "b": 3.0, "c": 6.0}
    rates = {r["k"]: r["percentage"] for r in aggregates.rate_by(df, "k", "hit", "miss").collect()}
    assert rates == {"a": 50.0, "b": None, "c": pytest.approx(200 / 3)}
    assert [r["k"] for r in aggregates.top_n(aggregates.mean_by(df, "k", "v"), "v", "k", 2).collect()] == ["c", "b"]
    assert [r["k"] for r in aggregates.first_n_by_key(aggregates.mean_by(df, "k", "v"), "k", 2).collect()] == ["a", "b"]
    assert aggregates.cohort(df, F.col("hit") == 1, ["k"]).count() == 3


def test_prepare_selections_and_labels(spark, edge):
    from tarmac.plans import prepare

    assert sorted(r["_c0"] for r in prepare.completed_by_flags(edge).collect()) == [0, 1, 2, 3, 4, 5, 6, 11, 12]
    assert sorted(r["_c0"] for r in prepare.late_arrivals(edge).collect()) == [0, 1, 2, 5, 6]
    assert sorted(r["_c0"] for r in prepare.late_arrivals(edge, 15).collect()) == [1, 2, 5, 6]
    assert sorted(r["_c0"] for r in prepare.filter_months(edge).collect()) == [4, 5, 6, 7, 8]
    l4 = {r["_c0"]: r["label"] for r in prepare.with_outcome_label(edge).collect()}
    assert l4[9] == 3 and l4[10] == 2 and l4[12] == 2
    l3 = {r["_c0"]: r["label"] for r in prepare.with_outcome_label3(edge).collect()}
    assert l3[9] == 2
    b = {r["_c0"]: r["classification_label"] for r in prepare.with_delay_label(edge).collect()}
    assert b[5] == 0 and b[1] == 1 and b[7] is None


def test_drop_constant_and_one_hot(spark):
    from tarmac.modelling.features import drop_constant, one_hot

    df = spark.createDataFrame([(1, 0, 5.0, "x", None), (2, 1, 5.0, "y", None)],
                               "_c0 long, classification_label int, k double, c string, z string")
    assert drop_constant(df).columns == ["_c0", "classification_label", "c"]
    enc = {r["_c0"]: r["c_vec"].toArray().tolist() for r in one_hot(df, ["c"]).collect()}
    assert enc == {1: [1.0, 0.0], 2: [0.0, 1.0]}


def test_one_hot_unseen_value_is_all_zero(spark):
    from tarmac.modelling.features import FeatureSpec, feature_pipeline, prepared_columns

    spec = FeatureSpec(numeric=[], categorical=["Origin"])
    train = spark.createDataFrame([(1, 0, "AAA"), (2, 1, None)], "_c0 long, classification_label int, Origin string")
    model = feature_pipeline(spec).fit(prepared_columns(train, spec))
    new = spark.createDataFrame([(3, 0, "ZZZ")], "_c0 long, classification_label int, Origin string")
    seen = [r["features"].toArray().tolist() for r in model.transform(prepared_columns(train, spec)).orderBy("_c0").collect()]
    assert seen == [[1.0, 0.0], [0.0, 1.0]]
    unseen = model.transform(prepared_columns(new, spec)).first()["features"].toArray().tolist()
    assert unseen == [0.0, 0.0]


def test_take_first_refines_large_boundary_buckets_exactly(spark):
    # a brute-force sort of the salted order must pick the same rows as the bucketed cut,
    # also when tiny bucket widths and a tiny boundary limit force several refinement rounds
    df = spark.range(0, 20000).withColumn("g", (F.col("id") % 3 == 0).cast("int")).withColumnRenamed("id", "_c0")
    # the operator's order is the hash read as an unsigned number; flipping the sign bit makes
    # a signed sort agree with it
    ordered = df.withColumn("h", sampling.salted_hash("_c0", "t", 5).bitwiseXOR(F.lit(-(2 ** 63))))
    for g, n in ((0, 1234), (1, 4321)):
        expect = sorted(r["_c0"] for r in ordered.where(F.col("g") == g).orderBy("h", "_c0").limit(n).collect())
        got_df = sampling.take_first(df, "_c0", "t", 5, {(0,): 1234, (1,): 4321}, by=["g"], bits=3,
                                     max_boundary_rows=50)
        got = sorted(r["_c0"] for r in got_df.where(F.col("g") == g).collect())
        assert got == expect
    plain = sampling.take_first(df, "_c0", "t", 5, 777, bits=4, max_boundary_rows=10)
    expect = sorted(r["_c0"] for r in ordered.orderBy("h", "_c0").limit(777).collect())
    assert sorted(r["_c0"] for r in plain.collect()) == expect


def test_exact_rank_with_narrowed_buckets_is_a_permutation(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "_c0").withColumn("g", (F.col("_c0") % 2).cast("int"))
    wide = sampling.exact_rank(df, "_c0", "r", 1, by=["g"])
    narrow = sampling.exact_rank(df, "_c0", "r", 1, by=["g"], max_bucket_rows=5)
    a = {r["_c0"]: r["rank"] for r in wide.collect()}
    b = {r["_c0"]: r["rank"] for r in narrow.collect()}
    assert a == b
    for g in (0, 1):
        ranks = sorted(v for k, v in a.items() if k % 2 == g)
        assert ranks == list(range(1500))


def test_a_frequent_value_needs_no_further_pass(spark, monkeypatch):
    values = [5.0] * 6000 + [float(i) for i in range(3000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    passes, first = [], type(df).first
    monkeypatch.setattr(type(df), "first", lambda self: passes.append(1) or first(self))
    monkeypatch.setattr(summary.F, "explode", lambda *a: pytest.fail("rows were ranked"))
    ordered = sorted(v for v in values if v is not None)
    found = summary.select_ranks(df, {"v": [1000, 4500]}, max_window_rows=100)
    assert found == {("v", r): ordered[r] for r in (1000, 4500)} and len(passes) == 2
