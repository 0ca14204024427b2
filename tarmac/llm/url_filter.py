"""Allow and block lists for web addresses.

The entries form a trie: first the labels of the host from right to left, then the
segments of the path.  One walk down the trie finds the longest entry that fits an
address, so an allowed site can lie inside a blocked domain and the other way round.
The trie is broadcast; an address list of any length is judged where it lies.

Defined results: a null address, or one without ``://``, has an empty host and path,
which no entry fits; an address that no entry fits gets the default verdict; repeated
rows get equal verdicts; an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Entries that a trie may hold: it is kept in every Python worker, at some 300 bytes an entry.
MOST_ENTRIES = 1_000_000


@dataclass(slots=True)
class Node:
    """A point in the trie: the labels and path segments that go on from it, and the entries that end here."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    #: Entries by the beginning of the next path segment that they ask for.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, in lower case) and path of an address; both empty if it has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def build_trie(entries: Iterable[tuple[str, str]]) -> Node:
    """The trie of ``(verdict, entry)`` pairs; an entry is a host and the beginning of a path, such as ``org/en/``.

    An entry fits its host and every host below it.  If one entry is both allowed and
    blocked, it blocks.
    """
    root, count = Node(), 0
    for verdict, entry in entries:
        count += 1
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {entry!r} must be {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
        if count > MOST_ENTRIES:
            raise ValueError(f"over {MOST_ENTRIES:,} entries are too many to hold in every worker")
        host, slash, path = entry.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.ends.get(last, ("", ""))[1] != BLOCK:
            node.ends[last] = (entry, verdict)
    return root


def _on_path(node: Node, segments: list[str]) -> tuple[str, str] | None:
    """The entry with the longest path among those of one host."""
    found = None
    for segment in segments:
        fitting = [end for end in node.ends if segment.startswith(end)]
        if fitting:
            found = node.ends[max(fitting, key=len)]
        node = node.segments.get(segment)
        if node is None:
            break
    return found


def longest_entry(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """Entry and verdict that fit an address: the longest host decides, then the longest path."""
    found, node, segments = None, root, path.split("/")
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        found = _on_path(node, segments) or found
    return found


def judge_url(spark: SparkSession, url: Column, entries: Iterable[tuple[str, str]], default: str = ALLOW) -> Column:
    """A struct of ``host``, ``path``, ``rule`` (the entry that decides, or null) and ``verdict``."""
    trie = spark.sparkContext.broadcast(build_trie(entries))

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_entry(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = host_and_path(url)
    decision = decide(host, path)
    return F.struct(host.alias("host"), path.alias("path"), decision["rule"].alias("rule"),
                    decision["verdict"].alias("verdict"))
