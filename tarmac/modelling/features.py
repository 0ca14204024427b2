"""Modelling rows, feature selection and feature vectors for delay prediction.

A flight is a modelling row when it was neither cancelled nor diverted (a
missing flag keeps the row) and its arrival delay is known.  The target is 1
when the delay, truncated to whole minutes, exceeds 15.  Columns known only
after the flight departs or lands are never features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import delay_label, null_if_nan
from tarmac.operators.quality import constant_columns
from tarmac.schema import LEAKY_COLUMNS, ROW_KEY, TARGET, TEXT_COLUMNS

FEATURES = "features"
LABEL_COL = "label"


def undisrupted() -> Column:
    """Whether neither the cancelled nor the diverted flag is 1; a missing flag counts as not 1."""
    return ~F.coalesce(F.col("Cancelled") == 1, F.lit(False)) & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))


def drop_disrupted(flights: DataFrame) -> DataFrame:
    """Flights whose cancelled and diverted flags are not 1; a missing flag keeps the row."""
    return flights.where(undisrupted())


def drop_leaky(df: DataFrame, leaky: list[str] | None = None) -> DataFrame:
    """Drop the columns known only after departure or landing; absent names are ignored."""
    return df.drop(*(leaky or LEAKY_COLUMNS))


def binary_delay_label(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted (missing flags kept), with ``classification_label``.

    The label is NULL when the arrival delay is missing.
    """
    return drop_disrupted(flights).withColumn(TARGET, delay_label())


def modelling_rows(flights: DataFrame) -> DataFrame:
    """Rows of ``binary_delay_label`` whose target is known."""
    return binary_delay_label(flights).where(F.col(TARGET).isNotNull())


def fourth_quarter(df: DataFrame, months: tuple[int, ...] = (10, 11, 12)) -> DataFrame:
    """Rows of flights in the listed months (October to December by default)."""
    return df.where(F.col("Month").isin(*months))


def candidate_columns(df: DataFrame) -> list[str]:
    """Every column except the row key, the target and the leaky columns."""
    return [c for c in df.columns if c not in (ROW_KEY, TARGET) and c not in LEAKY_COLUMNS]


def constant_candidates(rows: DataFrame) -> DataFrame:
    """Which candidate columns take a single value over the modelling rows."""
    return constant_columns(rows, candidate_columns(rows))


def varying_columns(rows: DataFrame, columns: list[str]) -> set[str]:
    """Columns with more than one value, missing counting as a value; one aggregate of ends and counts."""
    types = dict(rows.dtypes)
    value = lambda c: null_if_nan(F.col(c)) if types[c] in ("double", "float") else F.col(c)
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.min(value(c)).alias("low"), F.max(value(c)).alias("high"), F.count(value(c)).alias("n")).alias(c)
        for c in columns]).first()
    return {c for c in columns if found[c]["low"] != found[c]["high"] or 0 < found[c]["n"] < found["rows"]}


def drop_constant(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop candidate columns that take a single value (missing counting as a value) over ``rows``.

    Columns in ``keep`` (by default the row key and the target) are never dropped.
    """
    keep = keep or [ROW_KEY, TARGET]
    flags = {r["column_name"]: r["constant"]
             for r in constant_columns(rows, [c for c in rows.columns if c not in keep]).collect()}
    return rows.drop(*[c for c, constant in flags.items() if constant])


def one_hot(df: DataFrame, columns: list[str], missing: str = "Unknown") -> DataFrame:
    """One 0/1 indicator vector per text column, every seen value kept, in alphabetical value order.

    Missing values become ``missing`` first; the output adds ``<column>_vec`` columns.
    """
    filled = df.select(*[F.coalesce(F.col(c), F.lit(missing)).alias(c) if c in columns else F.col(c)
                         for c in df.columns])
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc", handleInvalid="keep")
              for c in columns]
    stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in columns], outputCols=[f"{c}_vec" for c in columns],
                                dropLast=True, handleInvalid="error"))
    return Pipeline(stages=stages).fit(filled).transform(filled).drop(*[f"{c}__idx" for c in columns])


@dataclass
class FeatureSpec:
    """Feature columns chosen for a model: numbers, and categories one-hot encoded."""

    numeric: list[str]
    categorical: list[str]


def select_features(rows: DataFrame) -> FeatureSpec:
    """Non-constant candidates, split into numeric and text columns (calendar columns stay numeric)."""
    varying = varying_columns(rows, candidate_columns(rows))
    cands = [c for c in candidate_columns(rows) if c in varying]
    text = [c for c in cands if c in TEXT_COLUMNS or dict(rows.dtypes)[c] == "string"]
    return FeatureSpec([c for c in cands if c not in text], text)


def prepared_columns(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Row key, target, numbers with missing as 0 and categories with missing as ``Unknown``."""
    cols = [F.col(ROW_KEY), F.col(TARGET).cast("int").alias(TARGET)]
    cols += [F.coalesce(null_if_nan(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in spec.numeric]
    cols += [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in spec.categorical]
    return rows.select(*cols)


def feature_matrix_long(rows: DataFrame, spec: FeatureSpec, with_target: bool = False) -> DataFrame:
    """Long form of the features: one ``(_c0, feature, value)`` per row and feature column.

    Numbers keep their column name; a category gives ``<column>_<value>`` with
    value 1 (zero indicators are not listed).  ``with_target`` carries the
    row's target along, so per-class statistics need no join back to the rows.
    """
    prepared = prepared_columns(rows, spec)
    parts = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in spec.numeric]
    parts += [F.struct(F.concat(F.lit(f"{c}_"), F.col(c)).alias("feature"), F.lit(1.0).alias("value"))
              for c in spec.categorical]
    keep = [ROW_KEY, TARGET] if with_target else [ROW_KEY]
    return prepared.select(*keep, F.inline(F.array(*parts)))


def feature_pipeline(spec: FeatureSpec) -> Pipeline:
    """Index categories alphabetically, one-hot encode them and assemble a sparse vector.

    The indexer keeps one extra index for values unseen when fitting; the
    encoder drops that last slot, so every seen value has exactly one
    indicator and an unseen value encodes as all zeros.
    """
    stages = []
    encoded = []
    for c in spec.categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    if spec.categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in spec.categorical], outputCols=encoded,
                                    dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=encoded + spec.numeric, outputCol=FEATURES, handleInvalid="keep"))
    return Pipeline(stages=stages)


def vectorise(prepared: DataFrame, spec: FeatureSpec, model: PipelineModel | None = None) -> tuple[DataFrame, PipelineModel]:
    """``prepared`` with ``features`` and ``label``, fitting the encoding on it unless a model is given."""
    model = model or feature_pipeline(spec).fit(prepared)
    return model.transform(prepared).select(
        *prepared.columns, FEATURES, F.col(TARGET).cast("double").alias(LABEL_COL)), model
