"""tarmac: flight on-time analytics and delay prediction on Apache Spark.

The package turns airline on-time records into typed, labelled flight tables,
reports delays, cancellations and diversions by carrier, airport, month,
weekday, hour and distance, profiles data quality, and compares delay
classifiers with Spark ML.  Every row-level step runs as a Spark job; only
small aggregates and model parameters ever reach the Spark driver.

Layout:

- ``tarmac.functions``  column expressions (labels, buckets, typing rules)
- ``tarmac.sources``    CSV, Parquet and JDBC readers and writers
- ``tarmac.operators``  reusable DataFrame operators (grouping, histograms,
  correlation, quantiles, exact seeded sampling)
- ``tarmac.plans``      the named flight reports built from the operators
- ``tarmac.modelling``  features, sampling and classifiers for delay prediction
- ``tarmac.streaming``  Structured Streaming versions of ingest and reports
- ``tarmac.jobs``       entry points taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
