"""Classifiers on small planted data: boosting fits what one stump cannot, and parameters are exact."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from tarmac.modelling.features import FEATURES, LABEL_COL


def _vectors(spark, pdf, cols):
    df = spark.createDataFrame(pdf)
    return VectorAssembler(inputCols=cols, outputCol=FEATURES).transform(df).select(FEATURES, LABEL_COL)


def _regression_tree(x, target, depth):
    """Mean target of every row's leaf in a tree that tries every split of every column in turn."""
    best = (((target - target.mean()) ** 2).sum() - 1e-9, None)
    for column in range(x.shape[1]):
        for value in np.unique(x[:, column])[:-1]:
            left = x[:, column] <= value
            loss = sum(((target[side] - target[side].mean()) ** 2).sum() for side in (left, ~left))
            best = min(best, (loss, (column, value)), key=lambda found: found[0])
    if best[1] is None or not depth:
        return np.full(len(target), target.mean())
    left = x[:, best[1][0]] <= best[1][1]
    out = np.empty(len(target))
    out[left], out[~left] = (_regression_tree(x[side], target[side], depth - 1) for side in (left, ~left))
    return out


def test_modelling_stages_on_real_tables(spark):
    from conftest import data_dir

    from tarmac.jobs import modelling as jobs

    d = data_dir("sf0.001")
    labels = jobs.binary_delay_label(spark, d).where("classification_label IS NOT NULL")
    sizes = {r["classification_label"]: r["count"] for r in labels.groupBy("classification_label").count().collect()}
    balanced = jobs.balanced_classes(spark, d)
    got = {r["classification_label"]: r["count"] for r in balanced.groupBy("classification_label").count().collect()}
    assert got == {0: min(sizes.values()), 1: min(sizes.values())}
    assert balanced.select("_c0").distinct().count() == balanced.count()
    sample = jobs.exact_sample(spark, d)
    assert sample.count() == min(300000, balanced.count())
    assert sample.join(balanced, "_c0", "left_anti").count() == 0
    split = jobs.holdout_split(spark, d)
    assert split.where("split = 'train'").count() == int(0.8 * sample.count())
    folds = jobs.stratified_folds(spark, d)
    per = folds.groupBy("classification_label", "fold").count().collect()
    for c in (0, 1):
        n = [r["count"] for r in per if r["classification_label"] == c]
        assert len(n) == 5 and max(n) - min(n) <= 1
    again = jobs.exact_sample(spark, d)
    assert sorted(r["_c0"] for r in again.collect()) == sorted(r["_c0"] for r in sample.collect())
