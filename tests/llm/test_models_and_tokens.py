"""Classifiers on held-out rows and token round trips."""

import os

import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from tarmac.llm import bpe, jobs, quality, toxicity

TEXTS = [None, "", " ", "a\n\nThe  x   ", "<|endoftext|>hi <|endoftext|>", "x" * 3000, "日本 　　\n yé  's", "à  b"]


def test_ids_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_documents(docs, jobs.tokenizer_definition(path)).collect():
        want = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in want)
        assert r["decoded"] == (TEXTS[r["doc_id"]] or "")


@pytest.mark.parametrize("job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")])
def test_held_out_documents_are_classified(spark, job, label):
    folder = data_dir("sf0.1")
    rows = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = [r["predicted"] == r[label] for r in rows.collect()]
    assert sum(right) > 0.97 * len(right)


def test_scores_keep_other_columns_and_take_nulls(spark):
    rows = [("good bad", 1.0, 5), (None, 0.0, None), ("", 0.0, 1)] * 4
    docs = spark.createDataFrame(rows, "text string, label double, toxicity int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs))
    assert scored.columns == ["text", "label", "toxicity"] and scored.filter("toxicity between 0 and 1").count() == 12
    model = quality.train_quality(docs)
    assert quality.score_quality(docs, model).filter("quality between 0 and 1").count() == 12
    assert quality.score_quality(docs.filter("false"), model).count() == 0
