"""Physical plans of the reports: JVM-only expressions, no single-partition window, pushed filters."""

import inspect
import re

import pytest
from conftest import data_dir

from tarmac.jobs import reports as jobs

REPORTS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_stays_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # a window with an empty partition list would pull every row into one task
    assert not re.search(r"Window \[.*\], \[\], \[", plan), plan


@pytest.mark.parametrize("name,pushed", [
    ("avg_delay_by_carrier", ["EqualTo(CancellationCode,N)", "EqualTo(Diverted,0)"]),
    ("cancelled_by_month", ["EqualTo(Cancelled,1)"]),
    ("delay_rate_by_hour", ["EqualTo(Cancelled,0)", "EqualTo(Diverted,0)"]),
    ("highly_delayed_by_carrier", ["EqualTo(CancellationCode,N)", "EqualTo(Diverted,0)"]),
])
def test_flag_and_code_tests_reach_the_scan(spark, name, pushed):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for f in pushed:
        assert f in plan, plan


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(jobs.avg_delay_by_origin(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Origin" in scan and "TailNum" not in scan and "CarrierDelay" not in scan
