"""Benchmark passages in training texts, found through a positional inverted index.

The index stores, per term and training document, the positions of the term.  A
benchmark passage is looked up by its two rarest terms: each posting list is shifted
by the term's offset in the passage, and where the lists meet the passage may begin.
An exact match is then confirmed word for word; a proximity match only asks that both
terms stand within a few words of where the passage would have them.

Only terms that some passage is looked up by are indexed.  Everything runs as built-in
DataFrame functions.

Defined results: a null text has no words; an item of fewer words than a passage is one
passage, an item without words is none; documents are told apart by identifier and
text, so repeated rows get equal results; an empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.joins import sized
from tarmac.session import work_path

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def item_passages(items: DataFrame, length: int) -> DataFrame:
    """Distinct passages of all items: ``phrase``, its ``words`` and the ``items`` that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), lower_words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - length, F.lit(0))
    return (words.filter(F.size("all") > 0)
            .select("item", "all", F.explode(F.sequence(F.lit(1), last + 1)).alias("start"))
            .select("item", F.slice("all", F.col("start"), length).alias("words"))
            .groupBy(F.array_join("words", " ").alias("phrase"), "words")
            .agg(F.collect_set("item").alias("items")))


def rarest_terms(docs: DataFrame, passages: DataFrame, stored) -> DataFrame:
    """Each passage with its one or two rarest terms in ``docs``: ``term_1``, ``offset_1``, ``term_2``, ``offset_2``."""
    terms = stored(passages.select(F.explode("words").alias("term")).distinct(), "terms")
    counts = (docs.select(F.explode(lower_words(F.col("text"))).alias("term")).join(sized(terms), "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    placed = passages.select("phrase", F.posexplode("words").alias("offset", "term")).join(counts, "term", "left")
    order = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
    rare = (placed.withColumn("rank", F.row_number().over(order)).filter("rank <= 2").groupBy("phrase").agg(
        *[F.max(F.when(F.col("rank") == r, F.col(c))).alias(f"{c}_{r}") for r in (1, 2) for c in ("term", "offset")],
        F.min(F.coalesce("n", F.lit(0))).alias("n")).filter("n > 0").drop("n"))
    return passages.join(rare, "phrase")


def index_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, document ``key`` and the sorted ``positions`` of the term in the document."""
    return (docs.select(document_key().alias("key"), F.posexplode(lower_words(F.col("text"))).alias("at", "term"))
            .join(sized(terms), "term").distinct()
            .groupBy("term", "key").agg(F.sort_array(F.collect_list("at")).alias("positions")))


def passage_candidates(passages: DataFrame, postings: DataFrame, slop: int = 0) -> DataFrame:
    """Where passages may begin: ``phrase``, ``key``, ``starts`` (lists meet) and ``near`` (within ``slop`` words)."""
    shifted = lambda r: F.transform("positions", lambda p: p - F.col(f"offset_{r}"))
    first = passages.join(postings.withColumnRenamed("term", "term_1"), "term_1").withColumn("from_1", shifted(1)).drop("positions")
    second = postings.withColumnRenamed("term", "term_2")
    pairs = first.filter("term_2 is not null").join(second, ["term_2", "key"]).withColumn("from_2", shifted(2)).drop("positions")
    both = pairs.unionByName(first.filter("term_2 is null").withColumn("from_2", F.col("from_1")))
    around = F.flatten(F.transform("from_2", lambda s: F.sequence(s - slop, s + slop)))
    return (both.select("phrase", "items", F.size("words").alias("length"), "key",
                        F.array_intersect("from_1", "from_2").alias("starts"),
                        F.array_intersect("from_1", around).alias("near"))
            .filter(F.size("near") > 0))


def benchmark_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, length: int = 10,
                      slop: int = 3) -> DataFrame:
    """Matches per document.

    Columns: those of ``docs``, ``n_words``, ``n_hit`` (words inside exact matches),
    ``item_ids`` (items matched exactly, sorted) and ``near_ids`` (items of which two rare
    terms stand within ``slop`` words of their places, exact matches included).
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"benchmark-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select("doc_id", "text")
    passages = stored(rarest_terms(texts, stored(item_passages(items, length), "passages"), stored), "rarest")
    terms = passages.select(F.explode(F.array("term_1", "term_2")).alias("term")).filter("term is not null").distinct()
    postings = stored(index_postings(texts, stored(terms, "index-terms")), "postings")
    found = (passage_candidates(passages, postings, slop).groupBy("key")
             .agg(F.collect_list(F.struct("phrase", "items", "length", "starts")).alias("found")))

    names = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids", "near_ids")]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), document_key().alias("key"))
    text = F.col("doc.text")
    joined = keyed.join(found, "key", "left").withColumn(
        "words", F.when(F.col("found").isNotNull(), lower_words(text)))
    at = lambda s, m: F.array_join(F.slice("words", s + 1, m["length"]), " ") == m["phrase"]
    exact = F.transform("found", lambda m: F.struct(
        m["items"].alias("items"), m["length"].alias("length"),
        F.filter(m["starts"], lambda s: (s >= 0) & at(F.greatest(s, F.lit(0)), m)).alias("starts")))
    covered = F.flatten(F.transform("exact", lambda m: F.flatten(F.transform(
        m["starts"], lambda s: F.sequence(s, s + m["length"] - 1)))))
    ids = lambda matches: F.sort_array(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"]))))
    nothing = F.array().cast("array<string>")
    return joined.withColumn("exact", exact).select(
        "doc.*",
        F.coalesce(F.array_size(F.array_remove(F.split(text, _BETWEEN_ANY_CASE), "")), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.array_size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids(F.filter("exact", lambda m: F.size(m["starts"]) > 0)), nothing).alias("item_ids"),
        F.coalesce(ids(F.col("found")), nothing).alias("near_ids"))
