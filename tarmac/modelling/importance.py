"""How much a boosted model's accuracy depends on each column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.modelling import models
from tarmac.modelling.boosting import BinnedSample, Block, BoostedTrees, correct_votes, fit_boosting, held_out_accuracy
from tarmac.modelling.pipeline import Prepared


def shuffled_accuracies(sample: BinnedSample, model: BoostedTrees, seed: int) -> list[float]:
    """Per column, the share of held-out rows predicted correctly after its values change places among them.

    ``sample`` has one training set.  The held-out rows' bin codes are gathered once to
    be shuffled: four bytes a value, so 3 MB for a fifth of 300,000 rows with 13 columns.
    """
    tested = sample.blocks.map(lambda b: b.codes[:, b.held_out == 0]).collect()
    ends = np.cumsum([0] + [codes.shape[1] for codes in tested])
    order = np.random.default_rng(seed)
    shuffled = sample.blocks.context.broadcast(np.stack([order.permutation(c) for c in np.concatenate(tested, axis=1)]))

    categories = sample.categories

    def count(numbered: tuple[Block, int]) -> np.ndarray:
        block, number = numbered
        rows = block.held_out == 0
        right = []
        for column, values in enumerate(shuffled.value[:, ends[number]:ends[number + 1]]):
            codes = block.codes[:, rows]
            codes[column] = values
            changed = Block(codes, block.label[rows], block.held_out[rows], np.zeros((1, len(values))))
            right.append(correct_votes(changed, model, categories).sum())
        return np.array(right)

    return (sample.blocks.zipWithIndex().map(count).reduce(np.add) / max(int(ends[-1]), 1)).tolist()


def feature_importance(prep: Prepared, seed: int, name: str = "gradient_boosting") -> DataFrame:
    """Columns by the accuracy that a model loses when their values are shuffled among the valid rows.

    The model is fitted once, on the train rows.  A category counts as one column.
    Columns: ``column_name``, ``accuracy``, ``shuffled_accuracy`` and ``importance``.
    """
    sample = prep.binned(F.when(F.col("split") == "valid", 0).otherwise(-1), 1)
    model = fit_boosting(sample, models.BOOSTED[name])
    [(_, accuracy)] = held_out_accuracy(sample, model)
    shuffled = shuffled_accuracies(sample, model, seed)
    rows = [(column, accuracy, s, accuracy - s) for column, s in zip(prep.spec.numeric + prep.spec.categorical, shuffled)]
    schema = T.StructType([T.StructField("column_name", T.StringType()), *[
        T.StructField(c, T.DoubleType()) for c in ("accuracy", "shuffled_accuracy", "importance")]])
    return prep.sample.sparkSession.createDataFrame(rows, schema).orderBy(F.desc("importance"), "column_name")
