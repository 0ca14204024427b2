"""Collapse of cumulative chat snapshots, and rendering of what remains.

Chat services often log a conversation anew after every turn.  A rolling hash
over the turns gives every prefix of every conversation a 128-bit fingerprint.
A conversation whose whole fingerprint is a prefix of a longer one is a snapshot
and goes; of identical conversations the smallest identifier stays.

Defined results: rows repeated in full count once; a null role or text differs
from an empty one and renders as empty; a null turn number comes first; rows
without ``conv_id`` form one conversation; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PRINT = ["print_a", "print_b"]


def turn_prefixes(turns: DataFrame, block: int = 1000) -> DataFrame:
    """Every turn with the fingerprint of its conversation up to it.

    Columns: ``conv_id``, ``turn``, ``role``, ``text``, ``n_turns`` so far,
    ``print_a`` and ``print_b``.  The scan runs in blocks of turn numbers, so one
    endless conversation is spread over many tasks.
    """
    key = F.coalesce(F.col("turn").cast("long"), F.lit(-(2 ** 62)))
    rows = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", F.col("conv_id").isNull().alias("no_id"), F.coalesce("conv_id", F.lit(0)).alias("conv"),
        "turn", "role", "text", F.floor(key / block).alias("block"), key.alias("at"),
        *[F.xxhash64(F.lit(seed), key, F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(name)
          for seed, name in enumerate(_PRINT)])
    conv = ["no_id", "conv"]
    blocks = rows.groupBy(*conv, "block").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(c).alias(c) for c in _PRINT])
    before = Window.partitionBy(*conv).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = blocks.select(
        *conv, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in _PRINT])
    upto = (Window.partitionBy(*conv, "block").orderBy("at", "role", "text")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.select(
        "*", F.count(F.lit(1)).over(upto).alias("n"), *[F.bit_xor(c).over(upto).alias(f"{c}_in") for c in _PRINT])
    return local.join(start, [*conv, "block"]).select(
        "conv_id", "turn", "role", "text", (F.col("n") + F.col("n_before")).alias("n_turns"),
        *[F.col(f"{c}_in").bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in _PRINT])


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id``, ``n_turns`` and ``n_copies``."""
    whole = prefixes.groupBy("conv_id").agg(
        F.max(F.struct("n_turns", *_PRINT)).alias("last")).select("conv_id", "last.*")
    distinct = whole.groupBy("n_turns", *_PRINT).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    lengths = whole.select(F.col("conv_id").alias("id"), F.col("n_turns").alias("all_turns"))
    continued = (prefixes.join(lengths, F.col("conv_id").eqNullSafe(F.col("id")))
                 .filter("n_turns < all_turns").select("n_turns", *_PRINT).distinct())
    return distinct.join(continued, ["n_turns", *_PRINT], "left_anti").select("conv_id", "n_turns", "n_copies")


def render_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Maximal conversations as one text each, every turn between its markers.

    Columns: ``conv_id``, ``n_turns``, ``n_copies`` (identical conversations it
    stands for) and ``text``.
    """
    prefixes = turn_prefixes(turns)
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "id")
    line = F.concat(F.lit(start), F.coalesce("role", F.lit("")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit(end + "\n"))
    return (prefixes.join(kept.drop("n_turns"), F.col("conv_id").eqNullSafe(F.col("id")))
            .groupBy("conv_id", "n_copies")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct("n_turns", line.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")))
