"""Delay-prediction jobs over a data folder, each taking ``(spark, data_dir)``.

They share one seed (``tarmac.modelling.pipeline.DEFAULT_SEED``), so the
balanced rows, the sample, the holdout split and the folds of one job are
those of every other job on the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.modelling import features, importance, pipeline
from tarmac.operators import sampling
from tarmac.schema import ROW_KEY, TARGET
from tarmac.sources.flights import load_flights

SEED = pipeline.DEFAULT_SEED


def binary_delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary delay target of every flight neither cancelled nor diverted."""
    return features.binary_delay_label(load_flights(spark, data_dir)).select(ROW_KEY, TARGET)


def fourth_quarter_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary delay target of the October to December flights."""
    rows = features.binary_delay_label(load_flights(spark, data_dir))
    return features.fourth_quarter(rows).select(ROW_KEY, TARGET)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every candidate feature over the modelling rows, and whether it is constant."""
    return features.constant_candidates(features.modelling_rows(load_flights(spark, data_dir)))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form model features of every modelling row."""
    return pipeline.feature_matrix(load_flights(spark, data_dir))


def balanced_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded class balancing of the modelling rows."""
    return pipeline.balanced_rows(load_flights(spark, data_dir), SEED).select(ROW_KEY, TARGET)


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 300,000 (or all) seeded random balanced rows."""
    return pipeline.sampled_rows(load_flights(spark, data_dir), SEED).select(ROW_KEY, TARGET)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train and valid split of the sample in a seeded random order."""
    sample = pipeline.sampled_rows(load_flights(spark, data_dir), SEED).select(ROW_KEY, TARGET)
    return sampling.split_holdout(sample, ROW_KEY, SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds of the sample."""
    sample = pipeline.sampled_rows(load_flights(spark, data_dir), SEED).select(ROW_KEY, TARGET)
    return sampling.stratified_folds(sample, TARGET, ROW_KEY, SEED)


def modelling_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes of the modelling rows, the balanced rows and the sample."""
    prep = pipeline.prepare(load_flights(spark, data_dir), SEED)
    return pipeline.class_sizes_frame(spark, pipeline.counted_sizes(prep))


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes priors, means and variances over all modelling rows."""
    return pipeline.gaussian_nb_table(load_flights(spark, data_dir))


_HOLDOUT = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("train_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()), T.StructField("accuracy", T.DoubleType()),
])


def _holdout(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prep = pipeline.prepare(load_flights(spark, data_dir), SEED)
    r = pipeline.holdout_score(prep, name, SEED)
    return spark.createDataFrame([(r["model"], r["train_rows"], r["valid_rows"], r["accuracy"])], _HOLDOUT)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest trained on the train split, scored on the valid split."""
    return _holdout(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 x depth 3, rate 0.1) on the holdout split."""
    return _holdout(spark, data_dir, "gradient_boosting")


def deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeper boosted trees (100 x depth 6, rate 0.3) on the holdout split."""
    return _holdout(spark, data_dir, "deep_boosting")


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted decision stumps (SAMME, 50 rounds) on the holdout split."""
    prep = pipeline.prepare(load_flights(spark, data_dir), SEED)
    r = pipeline.holdout_score(prep, "adaboost", SEED)
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("rounds", T.IntegerType()),
        T.StructField("train_rows", T.LongType()), T.StructField("valid_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ])
    return spark.createDataFrame([(r["model"], r["rounds"], r["train_rows"], r["valid_rows"], r["accuracy"])], schema)


def neural_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network fitted on the train split and timed, scored on the valid split."""
    prep = pipeline.prepare(load_flights(spark, data_dir), SEED)
    r = pipeline.holdout_score(prep, "neural_classifier", SEED)
    schema = T.StructType([
        T.StructField("train_rows", T.LongType()), T.StructField("valid_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()), T.StructField("fit_seconds", T.DoubleType()),
    ])
    return spark.createDataFrame([(r["train_rows"], r["valid_rows"], r["accuracy"], r["seconds"])], schema)


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold accuracy of the five classifiers under stratified five-fold cross-validation."""
    return pipeline.cross_validated_accuracy(pipeline.prepare(load_flights(spark, data_dir), SEED))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated accuracy and seconds of the five classifiers."""
    return pipeline.model_comparison(pipeline.prepare(load_flights(spark, data_dir), SEED))


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling run with every model's accuracy and seconds."""
    return pipeline.delay_prediction(load_flights(spark, data_dir), SEED)


def delay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by how much the accuracy of gradient boosting depends on them."""
    return importance.feature_importance(pipeline.prepare(load_flights(spark, data_dir), SEED), SEED)
