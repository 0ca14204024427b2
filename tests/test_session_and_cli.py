"""Session helpers and the command-line runner."""

import os

from conftest import data_dir

from tarmac import __main__ as cli
from tarmac.session import checkpoint_root, work_path


def test_checkpoint_root_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    a, b = work_path(spark, "t"), work_path(spark, "t")
    assert a != b and a.startswith(configured.rstrip("/"))


def test_cli_lists_and_runs_jobs(spark, capsys, tmp_path):
    jobs = cli.available_jobs()
    assert "delay_rate_by_hour" in jobs and "jdbc_url" not in jobs
    out = str(tmp_path / "hourly")
    assert cli.main(["delay_rate_by_hour", data_dir("sf0.001"), "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() == jobs["delay_rate_by_hour"](spark, data_dir("sf0.001")).count()
