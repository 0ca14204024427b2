"""The operators applied to the tables of a data folder; every job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    bpe,
    byte_dedup,
    chat,
    decontamination,
    exact_dedup,
    labelled,
    near_dedup,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
)

#: Labelled documents that a classifier is fitted on at most.
TOXICITY_SAMPLE = 12_000
QUALITY_SAMPLE = 3_000
#: Score from which a document gets label 1.
THRESHOLD = 0.7
#: Sites and language sections of the page filter.
PAGE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a byte-level tokenizer file; by default the 50k one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document that stays for its text, white space aside."""
    return exact_dedup.exact_duplicates(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that no longer one repeats, rendered as training texts."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def _scored(docs: DataFrame, column: str, parts: int, held_out: int) -> DataFrame:
    return docs.select(
        "doc_id", (labelled.id_remainder(parts) == held_out).alias("held_out"), F.col(column).alias("score"),
        (F.col(column) >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """Fitted on at most ``TOXICITY_SAMPLE`` labelled documents outside the held-out third."""
    return toxicity.train_toxicity(labelled.labelled_sample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), "toxic", 3, 1, TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)), "toxicity", 3, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it was held out from fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(labelled.labelled_sample(
        docs, _table(spark, data_dir, "labels"), "quality", 4, 2, QUALITY_SAMPLE))
    return _scored(quality.score_quality(docs, model), "quality", 4, 2)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    coded = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer_definition())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.shard_documents(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside passages of ten words that a benchmark item holds, and those items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(spark, docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near_items"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest document it is linked with by similar word shingles."""
    return near_dedup.near_duplicates(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words removed because their passage of 20 words stands earlier."""
    cut = substring_dedup.drop_repeated_words(spark, _table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed because their string of 400 bytes occurs again."""
    cut = byte_dedup.drop_repeated_bytes(spark, _table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the page filter allows or blocks each page, and the rule that decides."""
    pages = _table(spark, data_dir, "pages")
    judged = url_filter.judge_url(spark, F.col("url"), PAGE_RULES)
    return pages.select("page_id", judged.alias("judged")).select("page_id", "judged.*")
