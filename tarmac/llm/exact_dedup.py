"""Exact duplicates found by a stateful stream over content digests.

Texts count as equal when they match after all ASCII white space is deleted.
Arriving documents are reduced to a digest, an identifier and a locator.  A
stream folds them into one state row per digest; the state lives in RocksDB
on disk, never expires and is checkpointed to the shared folder, so a later run
on the same checkpoint continues where this one ended.

Equal digests are only a hit: the full bytes behind every digest that occurs again are
compared too, and texts that merely share a digest are regrouped by their bytes.

Defined results: a null text counts as empty; a null ``doc_id`` loses every
tie; of repeated rows exactly one stays; an empty table gives no rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.joins import prefiltered
from tarmac.session import checkpoint_root, work_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, "")


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def locator() -> Column:
    """A key of identifier and text that finds a row again: two hashes, as one alone repeats by chance among billions."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("b"))


def store_arrivals(docs: DataFrame, path: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append one narrow row per document: digest, code points, identifier and locator.

    ``arrival`` is the time of the call, so ``arrival`` and ``row`` together name one row of all arrivals.
    """
    docs.select(
        digest(squeezed(F.col("text"))).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(time.time_ns()).alias("arrival"),
        F.monotonically_increasing_id().alias("row"),
        locator().alias("locator"),
    ).write.mode("append").parquet(path)


def _preference() -> Column:
    """Largest for the row that stays: most code points, then smallest identifier, then first row."""
    return F.struct(
        F.col("n_points"), F.bitwise_not("doc_id").alias("id_desc"),
        F.bitwise_not("arrival").alias("arrival_desc"), F.bitwise_not("row").alias("row_desc"), F.col("locator"))


def fold_arrivals(spark: SparkSession, arrivals: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Fold arrivals not seen before into the keyed state and return the whole state.

    One row per digest: ``digest``, ``group_size`` and ``stays``, the preferred row
    with its identifier and locator.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    reader = session.readStream.schema(session.read.parquet(arrivals).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(arrivals).groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(_preference()).alias("stays"))
    query = (state.writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    stored = spark.read.format("statestore").load(checkpoint)
    size, stays = stored.schema["value"].dataType.names
    return stored.select(
        F.col("key.digest").alias("digest"), F.col("value")[size].alias("group_size"),
        F.col("value")[stays].alias("stays"))


def shared_digests(docs: DataFrame, hits: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Digests behind which different bytes stand; ``hits`` are those that occur more than once.

    Copies collapse in each task before the shuffle, so a text that fills a third
    of the table moves once per task.
    """
    content = squeezed(F.col("text"))
    return (prefiltered(docs.select(digest(content).alias("digest"), content.alias("content")), hits, "digest")
            .groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("contents"))
            .filter("contents > 1").select("digest"))


def _members(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    stays = F.col("stays")
    return rows.join(groups, key).select(
        "doc_id", F.bitwise_not(stays["id_desc"]).alias("keep_id"), "group_size",
        ((F.col("row") == F.bitwise_not(stays["row_desc"]))
         & (F.col("arrival") == F.bitwise_not(stays["arrival_desc"]))).alias("kept"), "digest", "locator")


def exact_duplicates(spark: SparkSession, docs: DataFrame,
                     digest: Callable[[Column], Column] = sha256,
                     files_per_batch: int | None = None, folder: str | None = None,
                     earlier: DataFrame | None = None) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and
    ``locator`` (hashes of identifier and text that find the row again).

    With a shared ``folder``, arrivals and state stay there.  A later call takes only the
    new documents as ``docs`` and those of the calls before as ``earlier``, to compare
    bytes; it folds in what is new and returns the rows of all.
    """
    checkpoint_root(spark)
    folder = folder or work_path(spark, "dedup")
    arrivals = f"{folder}/arrivals"
    store_arrivals(docs, arrivals, digest)
    rows = spark.read.parquet(arrivals)
    groups = fold_arrivals(spark, arrivals, f"{folder}/state", files_per_batch)
    docs = docs.select("doc_id", "text")
    if earlier is not None:
        docs = docs.union(earlier.select("doc_id", "text"))
    hits_path, shared_path = work_path(spark, "dedup-hits"), work_path(spark, "dedup-shared-digests")
    groups.filter("group_size > 1").select("digest").write.parquet(hits_path)
    shared_digests(docs, spark.read.parquet(hits_path), digest).write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    if shared.isEmpty():
        return _members(rows, groups, ["digest"])
    contents = (docs.select(digest(squeezed(F.col("text"))).alias("digest"),
                            locator().alias("locator"),
                            squeezed(F.col("text")).alias("content"))
                .join(shared, "digest", "left_semi").distinct())
    split = rows.join(contents, ["digest", "locator"])
    regrouped = split.groupBy("digest", "content").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(_preference()).alias("stays"))
    return _members(rows.join(shared, "digest", "left_anti"), groups, ["digest"]).unionByName(
        _members(split, regrouped, ["digest", "content"]))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged; one of several identical rows stays."""
    staying = exact_duplicates(spark, docs).filter("kept").select("locator")
    keyed = docs.select(locator().alias("locator"), F.struct("*").alias("doc"))
    return keyed.join(staying, "locator", "left_semi").dropDuplicates(["locator"]).select("doc.*")
