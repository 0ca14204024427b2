"""Session helpers: where jobs keep intermediate tables and checkpoints.

Jobs never pick a machine-local folder on a cluster.  Intermediate tables and
checkpoints go under the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting (a test or a laptop run) gets
a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When unset, a local-mode session gets
    a new folder of its own (set on the session so later calls agree); any
    other session must configure it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "jobs keep intermediate tables and checkpoints there."
        )
    root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a table this run writes."""
    return f"{checkpoint_root(spark)}/tarmac/{name}-{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", app_name: str = "tarmac",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
