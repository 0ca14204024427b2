"""Near duplicates by a grouped prefix join on word shingles.

A document is its set of shingles, runs of five lower-case words.  Two documents
link when their sets' Jaccard similarity is at least 0.8.  Shingles have one global
order, frequent ones last; linked sets of similar size then share a shingle among
their first fifth (the prefix).

Documents with equal sets count once.  Those with identical prefix and size form
one group.  Groups that share a prefix shingle are paired, expanded to their members,
and the members' sets are compared in full.  This happens twice: first every member
meets only the centre of its group and of each shared shingle; then only members of
different components still meet.  The first shingle that two sets share also bounds
how much they have in common, by its places in both: what comes before it is not
shared.  Pairs below the bound never meet.  The centre is the set with the least before
the shingle, so it links with most of those that share a common passage.  A group of
near copies thus costs comparisons in proportion to its size, and no link between
components is lost.

Defined results: a text of fewer than five words is one shingle; a null text or one
without words has no shingles and links with nothing; a null ``doc_id`` takes part but
is never a component's name unless it has no other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.joins import sized
from tarmac.llm.wordhash import ByteHasher, find_words, giving_back, mix, text_slices, window_codes
from tarmac.session import work_path

_SLICES, _SLICE = 64, 2 ** 14
#: Hashed counters of the frequency sketch.
COUNTERS = _SLICES * _SLICE


def document_shingles(column: pa.Array | pa.ChunkedArray, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: shingle hashes in text order, repeats included, and their bounds per text."""
    hasher = ByteHasher()
    for texts in text_slices(column):
        found = find_words(texts, hasher, lower=True)
        size = np.diff(found.bounds)
        codes = window_codes(np.append(found.codes, np.zeros(words, np.uint64)), words)
        inside = np.arange(len(found.codes)) + words <= np.repeat(found.bounds[1:], size)
        for i in np.flatnonzero((size > 0) & (size < words)):
            start, end = found.bounds[i], found.bounds[i + 1]
            codes[start] = mix(window_codes(found.codes[start:end], int(end - start)) + np.uint64(end - start))[0]
            inside[start] = True
        kept = np.flatnonzero(inside)
        yield codes[kept], np.searchsorted(kept, found.bounds)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each of ``COUNTERS`` hash buckets occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for codes, _ in document_shingles(batch.column("text"), words):
                total += np.bincount((codes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            yield _slices(np.arange(_SLICES), total)

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), np.uint32).astype(np.int64) for b in part["counts"])
        return pa.Table.from_batches([_slices(part["slice"].to_numpy()[:1], total)])

    def _slices(numbers: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        rows = np.minimum(total, 2 ** 32 - 1).astype(np.uint32).reshape(len(numbers), _SLICE)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    out = np.zeros((_SLICES, _SLICE), dtype=np.uint32)
    for r in docs.select("text").mapInArrow(giving_back(count), schema).groupBy("slice").applyInArrow(add, schema).collect():
        out[r["slice"]] = np.frombuffer(r["counts"], np.uint32)
    return out.ravel()


def prefix_levels(counts: np.ndarray) -> np.ndarray:
    """0 for buckets of usual size, then one more for every doubling beyond twice the mean."""
    return np.log2(np.maximum(counts / max(1.0, 2.0 * counts.mean()), 1)).astype(np.uint64)


def ordered_sets(column: pa.Array | pa.ChunkedArray, words: int, level: np.ndarray) -> Iterator[np.ndarray]:
    """The shingle set of every text in the global order, frequent shingles last."""
    for codes, bounds in document_shingles(column, words):
        ordered = (level[(codes % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(58)) | (codes >> np.uint64(6))
        for start, end in zip(bounds[:-1], bounds[1:]):
            s = np.sort(ordered[start:end])
            yield s[np.append(True, s[1:] != s[:-1])] if len(s) else s


def set_prefix(s: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of which a similar set of similar size has one too, and a hash of them and the size."""
    prefix = s[:len(s) - -(-percent * len(s) // 100) + 1]
    place = np.arange(1, len(prefix) + 1, dtype=np.uint64)
    return prefix, int(mix(np.array([mix(prefix + mix(place)).sum() + np.uint64(len(s))])).view(np.int64)[0])


def parity_bits(s: np.ndarray) -> np.ndarray:
    """Packed bits, two to four a shingle; each tells whether an odd number of shingles falls on it."""
    width = max(64, 1 << (2 * len(s) - 1).bit_length()) if len(s) else 64
    odd = np.bincount((s % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, words: int, percent: int, levels: Broadcast) -> DataFrame:
    """``row``, ``doc_id``, set size ``n``, set fingerprint, group ``grp`` and parity ``bits`` of every document."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, groups, bits = [], [], [], []
            for s in ordered_sets(batch.column("text"), words, levels.value):
                sizes.append(len(s))
                prints.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5555555555555555)).sum()]).tobytes())
                groups.append(set_prefix(s, percent)[1])
                bits.append(parity_bits(s))
            flat = np.concatenate([np.zeros(0, np.int64), *bits])
            at = np.append(0, np.cumsum([len(b) for b in bits])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(groups, pa.int64()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
                ["row", "doc_id", "n", "print", "grp", "bits"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        giving_back(reduce), "row long, doc_id long, n long, print binary, grp long, bits array<long>")


def _prefix_rows(docs: DataFrame, words: int, percent: int, levels: Broadcast) -> DataFrame:
    """Group, prefix shingle, its ``place`` in the set and set size ``n``, once for all texts of a group in a batch."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(prefixes: dict[int, np.ndarray], sizes: list[int]) -> pa.RecordBatch:
            lengths = [len(p) for p in prefixes.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(list(prefixes.values())).view(np.int64)),
                 pa.array(np.repeat(np.array(list(prefixes), np.int64), lengths)),
                 pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths))],
                ["token", "grp", "place", "n"])

        for batch in batches:
            seen, prefixes, sizes, size = set(), {}, [], 0
            for s in ordered_sets(batch.column("text"), words, levels.value):
                prefix, group = set_prefix(s, percent)
                if len(s) and group not in seen:
                    seen.add(group)
                    prefixes[group] = prefix
                    sizes.append(len(s))
                    size += len(prefix)
                if size > 500_000:
                    yield rows(prefixes, sizes)
                    prefixes, sizes, size = {}, [], 0
            if prefixes:
                yield rows(prefixes, sizes)

    return docs.select("text").mapInArrow(giving_back(unpack), "token long, grp long, place int, n int")


def verified_links(spark: SparkSession, pairs: DataFrame, sets: DataFrame, docs: DataFrame,
                   words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose shingle sets are similar enough.

    Two sets differ in at least as many shingles as their parity bits differ in places,
    which rules most pairs out before any text is read.  Sizes of a pair are close, so one
    side has at most twice the bits of the other; its halves are then laid on each other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                left, right = (
                    [np.sort(codes[s:e]) for codes, bounds in document_shingles(part.column(c), words)
                     for s, e in zip(bounds[:-1], bounds[1:])] for c in ("text_a", "text_b"))
                similar = []
                for x, y in zip(left, right):
                    x, y = (s[np.append(True, s[1:] != s[:-1])] for s in (x, y))
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    similar.append(100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(similar))

    side = lambda c: sets.select(*[F.col(x).alias(y) for x, y in (("set", c), ("n", f"n_{c}"), ("bits", f"bits_{c}"))])
    half = lambda c, other: (f"if(size({c}) > size({other}), zip_with(slice({c}, 1, size({other})), "
                             f"slice({c}, size({other}) + 1, size({other})), (x, y) -> x ^ y), {c})")
    apart = (f"aggregate(zip_with({half('bits_a', 'bits_b')}, {half('bits_b', 'bits_a')}, "
             "(x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)")
    pairs = stored(spark, pairs.join(side("a"), "a").join(side("b"), "b").filter(
        f"{100 + percent} * {apart} <= {100 - percent} * (n_a + n_b)").select("a", "b"), "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    texts = stored(spark, docs.select("row", "text").join(sized(involved), "row", "left_semi").dropDuplicates(["row"]), "texts")
    known = lambda c: texts.select(F.col("row").alias(c), F.col("text").alias(f"text_{c}"))
    return stored(spark, pairs.join(known("a"), "a").join(known("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        giving_back(compare), "a long, b long"), "links")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, f"near-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _may_link(a: str, b: str, percent: int) -> str:
    """Whether two sets can still be similar if the shingle at ``place_a`` and ``place_b`` is the first they share."""
    return f"{100 + percent} * least(n_{a} - place_{a}, n_{b} - place_{b}) >= {percent} * (n_{a} + n_{b})"


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its component.

    Columns: ``doc_id``, ``row`` (a hash of identifier and text), ``n_shingles``, ``part``
    (a key of the component, null without shingles) and ``component_id`` (its smallest
    ``doc_id``).
    """

    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(prefix_levels(shingle_counts(docs, words)))
    rows = stored(spark, shingle_sets(docs, words, percent, levels), "rows")
    sets = stored(spark, rows.filter("n > 0").groupBy("print", "n").agg(
        F.min("row").alias("set"), F.first("grp").alias("grp"), F.first("bits").alias("bits")), "sets")
    groups = stored(spark, sets.groupBy("grp").agg(F.min("set").alias("head"), F.first("n").alias("n")), "groups")
    members = stored(spark, sets.select("set", "n", "grp").join(groups.select("grp", "head"), "grp"), "members")
    index = _prefix_rows(docs, words, percent, levels).repartition("token")
    shared = index.groupBy("token").agg(
        F.min(F.struct("place", "grp", "n")).alias("centre"), F.min("grp").alias("least"), F.max("grp").alias("most")
    ).filter("least <> most").select("token", *[F.col(f"centre.{c}").alias(f"{c}_c") for c in ("grp", "place", "n")])
    index = stored(spark, index.join(shared, "token").distinct(), "index")

    head = lambda c, s: groups.select(F.col("grp").alias(c), F.col("head").alias(s))
    to_centre = (index.withColumnsRenamed({"place": "place_g", "n": "n_g"}).filter("grp <> grp_c")
                 .filter(_may_link("c", "g", percent)).select("grp_c", "grp").distinct()
                 .join(head("grp_c", "a"), "grp_c").join(head("grp", "b"), "grp").select("a", "b"))
    in_group = members.filter("set <> head").select(F.col("head").alias("a"), F.col("set").alias("b"))
    near = verified_links(spark, to_centre.union(in_group), sets, docs, words, percent)
    parts = connected_components(spark, near)

    placed = (members.join(parts.withColumnRenamed("node", "set"), "set", "left")
              .select("set", "n", "grp", F.coalesce("component", "set").alias("part")))
    tokens = index.select("token", "grp", "place").union(
        members.filter("set <> head").select(F.col("grp").alias("token"), "grp", F.lit(0)).distinct())
    open_rows = tokens.join(placed, "grp").select("token", "set", "place", "n", "part")
    mixed = open_rows.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p <> q").select("token")
    open_rows = stored(spark, open_rows.join(mixed, "token"), "open")
    sides = [open_rows.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("set", "place", "n", "part")]) for s in "ab"]
    across = (sides[0].join(sides[1], "token").filter("part_a < part_b").filter(_may_link("a", "b", percent))
              .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())
    links = near.union(verified_links(spark, across, sets, docs, words, percent))
    parts = connected_components(spark, links).withColumnRenamed("node", "set")

    named = (rows.join(sets.select("print", "n", "set"), ["print", "n"], "left").join(parts, "set", "left")
             .select("doc_id", "row", "n", F.coalesce("component", "set").alias("part")))
    names = named.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("name"))
    return named.join(names, "part", "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), "part", F.coalesce("name", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The first document of every component (smallest ``doc_id``), with its columns unchanged.

    Documents without shingles all stay.  Of rows that are alike in identifier and text,
    one stays.
    """
    found = near_duplicates(spark, docs, words, percent)
    named = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = found.filter("part is not null").groupBy("part").agg(F.min(named).alias("first")).select("first.row")
    staying = first.union(found.filter("part is null").select("row")).distinct()
    return (docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
            .join(staying, "row", "left_semi").dropDuplicates(["row"]).select("doc.*"))
