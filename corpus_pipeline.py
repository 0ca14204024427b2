"""From raw documents to clean, tokenized training text.

Stages run in order; each reads what the one before has stored.  Documents leave when
they are toxic, repeat another text, nearly repeat one, or hold passages of a benchmark.
The last stage tokenizes what remains.

Defined results: a null text counts as empty; empty texts are copies of each other, so
one of them stays; of rows that are alike in identifier and text, one stays; columns
other than ``doc_id`` and ``text`` may have any names and pass through unchanged; an
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontamination, exact_dedup, jobs, near_dedup, toxicity
from tarmac.session import work_path


def _keep(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Documents that meet a condition on what ``operator`` adds.

    Their other columns travel in one struct, so they can't clash with those it adds.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    kept = operator(docs.select("doc_id", "text", rest)).filter(condition)
    return kept.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = jobs.toxicity_model(spark, sf_dir)
    return _keep(docs, lambda d: toxicity.score_toxicity(d, model), f"toxicity < {jobs.THRESHOLD}")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, white space aside."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _keep(docs, lambda d: decontamination.benchmark_matches(spark, d, items), "n_hit = 0")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their decoded text for every document."""
    coded = bpe.encode_documents(docs, jobs.tokenizer_definition())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's stored table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
