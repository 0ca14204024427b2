"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn.  Every turn is kept, given the other role, or deleted, and empty turns can be
inserted; each edit has a cost, and the cheapest edits win.

They are found by interval parsing.  The grammar has one symbol for every fragment of a
sound conversation, named by what stands before it and how it ends, and each rule joins
two fragments or edits one turn.  A chart cell holds the cheapest edits that turn a span
into a fragment; insertions are worked into the cells of single turns.  Spans are joined
bottom-up, their length doubling each time.  As fragments can be cut anywhere, one cut
per span is enough.  Long conversations are parsed in blocks by separate tasks, and the
charts of the blocks are joined the same way.

Defined results: turns come in order of turn number (null first), role and text; a null
text is blank; a null role is neither system, user nor assistant; turns without
``conv_id`` form one conversation; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.session import work_path

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a turn that stays although its text is cut off.
CUT_OFF_COST = 5

# What a fragment can follow or end with: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER,
        (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
#: Roles that may stand next to each other, by their initials.
SOUND_PAIRS = {"su", "ua", "au"}

#: Turns in a block, and charts that one task joins at a time.
BLOCK, FAN_IN = 256, 64
SPACE = " \t\n\x0b\x0c\r"

# Cells by the two ends of a fragment: cost, edits, and the end of every block inside.
Chart = dict[tuple[int, int], tuple[int, str, str]]


def _cheapest(cells: Iterable[tuple[tuple[int, int], tuple[int, str, str]]]) -> Chart:
    chart: Chart = {}
    for ends, cell in cells:
        if ends not in chart or cell < chart[ends]:
            chart[ends] = cell
    return chart


def join_charts(left: Chart, right: Chart) -> Chart:
    """Chart of two neighbouring spans: every fragment of the left with every one that can follow it."""
    return _cheapest(((p, q), (c + d, a + b, x + y)) for (p, r), (c, a, x) in left.items()
                     for (s, q), (d, b, y) in right.items() if r == s)


def join_spans(charts: list[Chart]) -> Chart:
    """Chart of a row of neighbouring spans, joined in pairs until one is left."""
    while len(charts) > 1:
        charts = [join_charts(*charts[i:i + 2]) if i + 1 < len(charts) else charts[i]
                  for i in range(0, len(charts), 2)]
    return charts[0]


def _insertions() -> Chart:
    """Cheapest insertions between any two ends, none included."""
    none = [((p, p), (0, "", "")) for p in range(4)]
    one = _cheapest(none + [((p, q), (COST[INSERT], INSERT, "")) for (p, role), q in NEXT.items() if role in ROLES])
    return join_charts(join_charts(one, one), one)


INSERTIONS = _insertions()


@lru_cache(maxsize=1000)
def _turn_chart(symbol: str) -> Chart:
    """Cells of one turn: the initial of its role, in upper case if its text is cut off, or ``-`` if it must go."""
    cells = [((p, p), (COST[DELETE], DELETE, "")) for p in range(4)]
    if symbol != "-":
        extra = CUT_OFF_COST if symbol.isupper() else 0
        for (p, role), q in NEXT.items():
            if role == symbol.lower():
                cells.append(((p, q), (COST[KEEP] + extra, KEEP, "")))
            if role in ROLES:
                cells.append(((p, q), (COST[REROLE] + extra, REROLE, "")))
    return join_spans([INSERTIONS, _cheapest(cells), INSERTIONS])


@lru_cache(maxsize=10_000)
def parse_turns(symbols: str) -> Chart:
    """Chart of a block of turns, one symbol each."""
    return join_spans([_turn_chart(s) for s in symbols])


def list_edits(symbols: str, edits: str, state: int) -> Iterator[tuple[int | None, str, str | None]]:
    """Turn edited (null for an insertion), edit and new role, for edits that start after ``state``."""
    turn = 0
    for edit in edits:
        role = symbols[turn].lower() if edit == KEEP else next(
            r for (p, r) in NEXT if p == state and r in ROLES)
        yield (None if edit == INSERT else turn), edit, (ROLES[role] if edit in (REROLE, INSERT) else None)
        turn += edit != INSERT
        state = state if edit == DELETE else NEXT[state, role]


def _by_row(rows: DataFrame, schema: str, change: Callable[[dict], Iterable[dict]]) -> DataFrame:
    """``change`` applied to every row inside the tasks; it may give any number of rows."""
    columns = to_arrow_schema(T.StructType.fromDDL(schema))

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                found = [new for row in batch.slice(start, 100).to_pylist() for new in change(row)]
                if found:
                    yield pa.RecordBatch.from_pylist(found, columns)

    return rows.mapInArrow(convert, schema)


_SPAN = ("conv_id {id}, start long, starts array<long>, first string, last string, unsound long, "
         "cells array<struct<before:int,after:int,cost:long,edits:string,path:string>>")


def _span(conv_id, starts: list[int], first: str, last: str, unsound: int, chart: Chart) -> dict:
    cells = [{"before": p, "after": q, "cost": c, "edits": e, "path": x} for (p, q), (c, e, x) in chart.items()]
    return {"conv_id": conv_id, "start": starts[0], "starts": starts, "first": first, "last": last,
            "unsound": unsound, "cells": cells}


def _parse_block(row: dict) -> Iterator[dict]:
    chart = {(p, q): (c, e, str(q)) for (p, q), (c, e, _) in parse_turns(row["symbols"]).items()}
    roles = row["roles"]
    unsound = sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
    yield _span(row["conv_id"], [row["start"]], roles[0], roles[-1], unsound, chart)


def _join_blocks(row: dict) -> Iterator[dict]:
    spans = row["spans"]
    charts = [{(c["before"], c["after"]): (c["cost"], c["edits"], c["path"]) for c in s["cells"]} for s in spans]
    unsound = sum(s["unsound"] for s in spans) + sum(
        a["last"] + b["first"] not in SOUND_PAIRS for a, b in zip(spans, spans[1:]))
    yield _span(row["conv_id"], [i for s in spans for i in s["starts"]], spans[0]["first"], spans[-1]["last"],
                unsound, join_spans(charts))


def _choose(row: dict) -> Iterator[dict]:
    """The cheapest sound conversation: an empty one, or one that ends with an assistant turn."""
    best = min((c["cost"], c["edits"], c["path"]) for c in row["cells"]
               if c["before"] == NOTHING and c["after"] in (NOTHING, ASSISTANT))
    yield {"conv_id": row["conv_id"], "illegal": row["unsound"], "cost": best[0], "audit": best[1],
           "path": best[2], "starts": row["starts"]}


def _edit_block(row: dict) -> Iterator[dict]:
    edits = parse_turns(row["symbols"])[row["before"], row["after"]][1]
    for place, (turn, edit, role) in enumerate(list_edits(row["symbols"], edits, row["before"])):
        yield {"conv_id": row["conv_id"], "start": row["start"], "place": place, "edit": edit, "new_role": role,
               "at": None if turn is None else row["start"] + turn}


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def ordered_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Stored turns with their place ``at`` in the order of all turns; within a task's share it has no gaps."""
    ordered = turns.select("conv_id", "turn", "role", "text").orderBy(
        "conv_id", F.asc_nulls_first("turn"), "role", "text")
    return _stored(spark, ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``at``, the ``initial`` of the role, and the ``fault`` of every turn.

    The fault is the first that applies: ``blank`` (white space at most), ``duplicate``
    (role and text of an earlier turn of the conversation), ``truncated`` (the text
    doesn't end with a full stop, an exclamation or a question mark), or null.
    """
    first = turns.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select(
        "at", F.lit(True).alias("is_first"))
    end = F.coalesce(F.rtrim("text", F.lit(SPACE)), F.lit(""))
    initial = F.substring("role", 1, 1)
    narrow = turns.select("conv_id", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
                          .alias("initial"), F.right(end, F.lit(1)).alias("end"))
    return narrow.join(first, "at", "left").select(
        "conv_id", "turn", "at", "initial",
        F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated").alias("fault"))


@dataclass
class Repair:
    """``turns`` of the repaired conversations, and a ``report`` with one row per conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(spark: SparkSession, turns: DataFrame) -> Repair:
    """The cheapest repair of every conversation; of equally cheap ones, that with the smallest ``audit``.

    ``turns`` needs the columns ``conv_id``, ``turn``, ``role`` and ``text``.  The
    repaired turns have these too, and the ``edit`` that each went through; ``start``
    and ``place`` order them.  The report has ``gaps`` (missing turn numbers), turns with
    each fault, ``illegal`` (neighbouring roles that don't fit), and the ``cost`` and
    ``audit`` of the repair, one letter per edit.
    """
    ordered = ordered_turns(spark, turns)
    faults = _stored(spark, find_faults(ordered), "turn-faults")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
        F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    part = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "").alias(name)
    blocks = (faults.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", F.col("initial").alias("roles"),
                                                        symbol.alias("symbols")))).alias("turns"))
              .select("conv_id", F.col("turns")[0]["at"].alias("start"), part("roles"), part("symbols")))
    blocks = _stored(spark, blocks, "turn-blocks")
    schema = _SPAN.format(id=turns.schema["conv_id"].dataType.simpleString())
    spans = _by_row(blocks, schema, _parse_block)
    most = blocks.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    for _ in range(math.ceil(math.log(most, FAN_IN))):
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy("start"))
        groups = (spans.withColumn("group", F.floor((rank - 1) / FAN_IN)).groupBy("conv_id", "group")
                  .agg(F.sort_array(F.collect_list(F.struct(
                      "start", "starts", "first", "last", "unsound", "cells"))).alias("spans")))
        spans = _stored(spark, _by_row(groups, schema, _join_blocks), "turn-spans")
    chosen = _stored(spark, _by_row(
        spans, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, illegal long, cost long, audit string, "
        "path string, starts array<long>", _choose), "chosen-repairs")

    after = F.split("path", "")
    paths = chosen.select(F.explode(F.arrays_zip(
        F.col("starts").alias("start"), F.concat(F.array(F.lit(str(NOTHING))), after).alias("before"),
        after.alias("after"))).alias("block")).select(
        "block.start", F.col("block.before").try_cast("int").alias("before"),
        F.col("block.after").try_cast("int").alias("after")).filter("start IS NOT NULL")
    edits = _by_row(blocks.join(paths, "start"),
                    f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, start long, place int, edit string, "
                    "new_role string, at long", _edit_block).filter(F.col("edit") != DELETE)
    repaired = edits.join(ordered.select("at", "turn", "role", "text"), "at", "left").select(
        "conv_id", "start", "place", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"), "edit")

    counts = faults.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = chosen.join(counts, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repair(repaired, report)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``digest``: SHA-256 of the lines ``role:text`` of each repaired conversation.

    Sorted turns pass through the hash one batch at a time, so a conversation may be
    larger than a task's memory.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if found is None or conv_id != current:
                    if found is not None:
                        ids.append(current)
                        digests.append(found.hexdigest())
                    current, found = conv_id, hashlib.sha256(line.encode())
                else:
                    found.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict({"conv_id": ids, "digest": digests}, columns)
        if found is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "digest": found.hexdigest()}], columns)

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    schema = T.StructType([turns.schema["conv_id"], T.StructField("digest", T.StringType())])
    columns = to_arrow_schema(schema)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "start", "place")
            .select("conv_id", line.alias("line"))
            .mapInArrow(digest, schema))
