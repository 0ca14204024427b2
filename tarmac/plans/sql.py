"""SQL over named DataFrames, for analysts who prefer to write a report as a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.reports import schedule_features


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``query``.

    The result is an ordinary lazy DataFrame, so it can itself be passed as a
    view to the next query; Catalyst inlines the views and optimises the whole
    chain as one plan.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


SCHEDULE_OVERRUN_SQL = """
SELECT DistRange, CRSDeptHr, count(*) AS flights, sum(Delayed) AS delayed,
       try_divide(100.0D * sum(Delayed), sum(Delayed) + sum(OnTime)) AS DelayedPercentage,
       avg(Delay) FILTER (WHERE Delayed = 1) AS mean_overrun
FROM dfres
GROUP BY DistRange, CRSDeptHr
ORDER BY DistRange, CRSDeptHr
"""


def flight_sql(flights: DataFrame, query: str = SCHEDULE_OVERRUN_SQL) -> DataFrame:
    """Any query over the views ``df`` (flights) and ``dfres`` (their schedule features).

    By default, schedule overruns per distance range and scheduled departure hour.
    """
    return sql_over_views(flights.sparkSession, query, df=flights, dfres=schedule_features(flights))
