"""The stages from raw documents to tokens, on documents made up for the test."""

import random

import corpus_pipeline
import pytest
from conftest import data_dir

CLASHING = ["row", "locator", "toxicity", "n_hit", "n_words", "item_ids", "doc", "rest"]
SCHEMA = "doc_id long, " + ", ".join(f"{c} string" for c in CLASHING) + ", text string"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _texts(spark, folder):
    r = random.Random(8)
    clean = [" ".join(f"{r.choice('abcdefgh')}{r.randrange(1000)}" for _ in range(120)) for _ in range(6)]
    near = clean[1].split(" ")
    near[60] = "changed"
    item = max((t[0] for t in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()), key=len)
    return {0: clean[0], 1: clean[1], 2: clean[2], 3: clean[0].replace(" ", "\n"), 4: " ".join(near),
            5: clean[3] + "\n" + item, 6: None, 7: "", 8: clean[4]}


def test_stages_drop_copies_and_benchmark_passages_only(spark, folder):
    texts = _texts(spark, folder)
    rows = [(i, *[f"{c} {i}" for c in CLASHING], text) for i, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[2:3], SCHEMA)
    left = {"toxicity": set(texts), "exact dedup": {0, 1, 2, 4, 5, 6, 8}, "near dedup": {0, 1, 2, 5, 6, 8},
            "decontamination": {0, 1, 2, 6, 8}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        found = docs.collect()
        assert {r["doc_id"] for r in found} == left[name], name
        assert docs.columns == before.columns
        assert all(r[c] == f"{c} {r['doc_id']}" for r in found for c in CLASHING)
        assert {r["doc_id"]: r["text"] for r in found}.items() <= texts.items()
    name, tokenize = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"]: r["decoded"] for r in tokenize(spark, docs, folder).collect()} == {
        i: texts[i] or "" for i in left["decontamination"]}


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
