"""The delay-prediction flow: modelling rows, balancing, sampling, splits and model scores.

Only the modelling sample (at most ``sample_size`` rows, 300,000 by default)
is ever vectorised and cached; everything before it is a Spark plan over the
whole flight table.  The cached sample is checkpointed to the session's
checkpoint folder so that every fit reads the same rows and a lost executor
recomputes nothing upstream.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.util import inheritable_thread_target
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.modelling import models
from tarmac.modelling.boosting import BinnedSample, bin_sample, fit_boosting, held_out_accuracy
from tarmac.modelling.features import (
    LABEL_COL,
    FeatureSpec,
    feature_matrix_long,
    modelling_rows,
    prepared_columns,
    select_features,
    vectorise,
)
from tarmac.modelling.forest import RandomForest
from tarmac.operators.sampling import (
    balance_classes,
    group_sizes,
    sample_exact,
    split_holdout,
    stratified_folds,
    take_first,
)
from tarmac.schema import ROW_KEY, TARGET
from tarmac.session import checkpoint_root

log = logging.getLogger(__name__)

DEFAULT_SEED = 7
SAMPLE_SIZE = 300000
#: Partitions of the prepared sample, at most some 75,000 rows each.
TRAINING_PARTITIONS = 4
FOLDS = 5


@dataclass
class Prepared:
    """Everything the fits share."""

    spec: FeatureSpec
    rows: DataFrame          # modelling rows of the whole table
    balanced: DataFrame      # (_c0, classification_label)
    sample: DataFrame        # prepared columns with features, label, split and fold, checkpointed
    num_features: int
    sizes: dict[str, dict[int, int]]

    def binned(self, held_out: Column, sets: int) -> BinnedSample:
        """Binned columns of the sample; ``held_out`` is the training set that a row is tested in."""
        return bin_sample(self.sample.withColumn("held_out", held_out.cast("int")), self.spec.numeric,
                          self.spec.categorical, LABEL_COL, "held_out", sets)

    @cached_property
    def binned_folds(self) -> BinnedSample:
        """The sample binned once for all boosted models and folds."""
        return self.binned(F.col("fold"), FOLDS)


def balanced_rows(flights: DataFrame, seed: int) -> DataFrame:
    """Modelling rows with both classes cut to the smaller class size, seeded."""
    return balance_classes(modelling_rows(flights), TARGET, ROW_KEY, seed)


def sampled_rows(flights: DataFrame, seed: int, n: int = SAMPLE_SIZE) -> DataFrame:
    """Exactly ``min(n, balanced rows)`` seeded random balanced rows, drawn independently of the balancing."""
    return sample_exact(balanced_rows(flights, seed), ROW_KEY, seed, n)


def prepare(flights: DataFrame, seed: int = DEFAULT_SEED, n: int = SAMPLE_SIZE,
            partitions: int = TRAINING_PARTITIONS) -> Prepared:
    """Balance, sample, encode, split and fold the modelling rows once for all fits.

    The whole flight table is scanned a fixed number of times (feature
    selection, class sizes, the two bucket counts and the draw itself); the
    drawn sample, at most ``n`` rows, is then checkpointed and every later
    step (split, folds, encoding, fits) reads only that.  Seeded forests depend on
    how rows are dealt, so the sample always has the same number of ``partitions``.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    rows = modelling_rows(flights)
    spec = select_features(rows)
    modelling_sizes = {g[0]: c for g, c in group_sizes(rows, [TARGET]).items()}
    m = min(modelling_sizes.values()) if len(modelling_sizes) == 2 else 0
    balanced = take_first(rows, ROW_KEY, "balance", seed, {(c,): m for c in modelling_sizes}, by=[TARGET])
    drawn = prepared_columns(sample_exact(balanced, ROW_KEY, seed, n), spec).checkpoint()
    drawn = split_holdout(drawn, ROW_KEY, seed)
    drawn = stratified_folds(drawn, TARGET, ROW_KEY, seed)
    vectors, _ = vectorise(drawn, spec)
    sample_sizes = {r[TARGET]: r["n"] for r in drawn.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sample_sizes.values())
    vectors = vectors.repartition(partitions, ROW_KEY).checkpoint()
    sizes = {
        "modelling": modelling_sizes,
        "balanced": {c: m for c in modelling_sizes},
        "sample": sample_sizes,
    }
    log.info("class sizes %s", sizes)
    num_features = len(vectors.first()["features"]) if total else 0
    return Prepared(spec, rows, balanced.select(ROW_KEY, TARGET), vectors, num_features, sizes)


def counted_sizes(prep: Prepared) -> dict[str, dict[int, int]]:
    """Class sizes of every stage, the balanced rows counted rather than derived."""
    balanced = prep.balanced.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n")).collect()
    return prep.sizes | {"balanced": {r[TARGET]: r["n"] for r in balanced}}


def class_sizes_frame(spark, sizes: dict[str, dict[int, int]]) -> DataFrame:
    """``(stage, classification_label, rows)`` for both classes of every stage."""
    out = [(stage, int(c), int(sizes[stage].get(c, 0))) for stage in ("modelling", "balanced", "sample")
           for c in (0, 1)]
    schema = T.StructType([T.StructField("stage", T.StringType()), T.StructField(TARGET, T.IntegerType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(out, schema)


def _fit_score(name: str, train: DataFrame, test: DataFrame, seed: int, num_features: int):
    """The fitted model, ``(rows, accuracy)`` on ``test``, and the seconds that the fit alone took."""
    start = time.time()
    if name == "neural_classifier":
        model = models.neural_classifier(num_features, seed).fit(train)
    else:
        model = models.build(name, seed).fit(train)
    seconds = time.time() - start
    return model, models.accuracy(model.transform(test)), seconds


def holdout_score(prep: Prepared, name: str, seed: int = DEFAULT_SEED) -> dict:
    """Fit one model on the train split and score it on the valid split."""
    train = prep.sample.where(F.col("split") == "train")
    out = {"model": name, "train_rows": train.count()}
    if name in models.BOOSTED:
        start = time.time()
        sample = prep.binned(F.when(F.col("split") == "valid", 0).otherwise(-1), 1)
        model = fit_boosting(sample, models.BOOSTED[name])
        seconds = time.time() - start
        [(n_valid, acc)] = held_out_accuracy(sample, model)
        out["rounds"] = model.rounds[0]
    elif name == "random_forest":
        start = time.time()
        sample = prep.binned(F.when(F.col("split") == "valid", 0).otherwise(-1), 1)
        [(n_valid, acc)] = RandomForest(seed=seed).held_out_accuracy(sample)
        seconds = time.time() - start
    else:
        valid = prep.sample.where(F.col("split") == "valid")
        _, (n_valid, acc), seconds = _fit_score(name, train, valid, seed, prep.num_features)
    return out | {"valid_rows": n_valid, "accuracy": acc, "seconds": seconds}


def fold_scores(prep: Prepared, name: str, seed: int = DEFAULT_SEED) -> tuple[list[tuple], float]:
    """Per-fold ``(model, fold, test_rows, accuracy)`` and the wall-clock seconds of all fits and scoring.

    Boosted models and the forest train on all folds together.  The fits of the others are submitted
    from separate driver threads, as Spark ML's own cross-validator does, so their
    Spark jobs overlap on the cluster; the seconds still cover this model alone.
    """
    def one(fold: int) -> tuple[int, float]:
        train = prep.sample.where(F.col("fold") != fold)
        test = prep.sample.where(F.col("fold") == fold)
        return _fit_score(name, train, test, seed, prep.num_features)[1]

    start = time.time()
    if name in models.BOOSTED:
        scores = held_out_accuracy(prep.binned_folds, fit_boosting(prep.binned_folds, models.BOOSTED[name]))
    elif name == "random_forest":
        scores = RandomForest(seed=seed).held_out_accuracy(prep.binned_folds)
    else:
        with ThreadPoolExecutor(max_workers=FOLDS) as pool:
            scores = list(pool.map(inheritable_thread_target(one), range(FOLDS)))
    return [(name, fold, n, acc) for fold, (n, acc) in enumerate(scores)], time.time() - start


def _side_by_side(prep: Prepared, fit: Callable[[str], tuple], names: Sequence[str]) -> list[tuple]:
    """``fit`` of every model at once: boosting takes many short jobs, which leave most of a cluster free."""
    prep.binned_folds.blocks.count()
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(inheritable_thread_target(fit), names))


def cross_validated_accuracy(prep: Prepared, names=models.MODEL_NAMES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Accuracy of every model on every held-out fold."""
    rows = [row for scores, _ in _side_by_side(prep, lambda name: fold_scores(prep, name, seed), names) for row in scores]
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
                           T.StructField("test_rows", T.LongType()), T.StructField("accuracy", T.DoubleType())])
    return prep.sample.sparkSession.createDataFrame(rows, schema)


def model_comparison(prep: Prepared, names=models.MODEL_NAMES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean five-fold accuracy and wall-clock seconds per model, models fitted one after another."""
    rows = []
    for name in names:
        scores, seconds = fold_scores(prep, name, seed)
        rows.append((name, sum(s[3] for s in scores) / len(scores), seconds))
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("mean_accuracy", T.DoubleType()),
                           T.StructField("seconds", T.DoubleType())])
    return prep.sample.sparkSession.createDataFrame(rows, schema)


def delay_prediction(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole modelling run: prepare once, cross-validate five models and test the network on a holdout split.

    The models run side by side, so their seconds include waiting for each other;
    ``model_comparison`` gives times that compare.
    """
    prep = prepare(flights, seed)
    log.info("class sizes before and after balancing: %s", prep.sizes)

    def score(name: str) -> tuple[str, str, float, float]:
        if name == "neural_classifier":
            found = holdout_score(prep, name, seed)
            return name, "holdout", found["accuracy"], found["seconds"]
        scores, seconds = fold_scores(prep, name, seed)
        return name, "cv5", sum(s[3] for s in scores) / len(scores), seconds

    rows = _side_by_side(prep, score, [*models.MODEL_NAMES, "neural_classifier"])
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("method", T.StringType()),
                           T.StructField("accuracy", T.DoubleType()), T.StructField("seconds", T.DoubleType())])
    return flights.sparkSession.createDataFrame(rows, schema)


def feature_matrix(flights: DataFrame) -> DataFrame:
    """Long-form features of every modelling row: ``(_c0, feature, value)``."""
    rows = modelling_rows(flights)
    return feature_matrix_long(rows, select_features(rows))


def gaussian_nb_table(flights: DataFrame) -> DataFrame:
    """Gaussian naive Bayes parameters over all modelling rows."""
    rows = modelling_rows(flights)
    spec = select_features(rows)
    long = feature_matrix_long(rows, spec, with_target=True)
    sizes = {g[0]: n for g, n in group_sizes(rows, [TARGET]).items()}
    return models.gaussian_nb_parameters(flights.sparkSession, long, sizes, spec.numeric)
