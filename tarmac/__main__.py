"""Run one job from the command line.

    python -m tarmac JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N]

``JOB`` is any function of ``tarmac.jobs.reports``, ``profiling``, ``modelling``,
``streaming`` or ``runs`` (``python -m tarmac --list`` prints them).  With
``--out`` the result is written as a new table at PATH (the write fails if it
exists); otherwise the first ``--show`` rows are printed.  The session comes from
``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.jobs import deliveries, modelling, profiling, reports, runs, streaming

_MODULES = [reports, profiling, modelling, deliveries, streaming, runs]


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job by name."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
