"""Connected components of a graph held as a DataFrame of links.

Each round hangs every node on its smallest neighbour, first the larger
neighbours and then the smaller ones, until all links of a component point at its
smallest node.  Rounds are written to the shared folder, so lost executors cost
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_path


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link other than to itself.

    ``links`` has the integer columns ``a`` and ``b``; direction and repeats don't matter.
    """
    links, before = links.select("a", "b").filter("a <> b").distinct(), None
    while True:
        path = work_path(spark, "component-links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before, links = state, _small_star(_large_star(links)).distinct()
