"""One Tweedie boosted-tree model per material.

Each material's feature rows are packed into one array, which the calendar bounds. Binning, fitting and
predicting are then column expressions over one row per material, so a backtest or forecast
runs from the daily series to its result in one stage, with no join and no further shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stocktide.functions.arrays import array_mean
from stocktide.functions.numbers import integer_divide
from stocktide.functions.policy import not_negative
from stocktide.learners import boosting
from stocktide.learners.batches import to_list_array, split_by_row
from stocktide.operators.binning import feature_bin_edges
from stocktide.operators.features import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    FEATURE_COLUMNS,
)
from stocktide.settings import TreeSettings

MODEL_TYPE = """struct<
    mean: double, depth: int, roots: array<int>, feature: array<tinyint>, threshold: array<float>,
    child: array<int>, value: array<float>, classes: array<string>
>"""
_NODE_ARRAYS = ("roots", "feature", "threshold", "child", "value")
_MATRIX_COLUMNS = ("day_class", *CALENDAR_FEATURES, *HISTORY_FEATURES)
_UNSEEN_CLASS = -1
_PREDICT_BATCH_ROWS = 1024  # A walk holds a node per row and tree, so a long series is predicted in pieces.


def collect_series(features: DataFrame, **parts: Column) -> DataFrame:
    """One row per material. Each part is an array, in day order, of the feature rows that meet its condition."""
    row = struct("day", "qty", *FEATURE_COLUMNS)
    packed = [
        sort_array(collect_list(when(wanted, row))).alias(name)
        for name, wanted in parts.items()
    ]
    return features.groupBy("material").agg(*packed)


def training_set(rows: Column, settings: TreeSettings) -> Column:
    """What a task needs to grow trees: an array of feature rows as `days`, and the `borders` of its inputs' bins."""
    return struct(
        rows.alias("days"),
        feature_bin_edges(rows, _MATRIX_COLUMNS[1:], settings.max_bins).alias(
            "borders"
        ),
    )


def fit_model(rows: Column, settings: TreeSettings) -> Column:
    """The model of an array of feature rows. Negative quantities, which are net returns, train as 0."""

    def fit_trees(training: pa.Array) -> pa.Array:
        return fit_model_batch(training, settings)

    return nondeterministic_arrow_udf(fit_trees, MODEL_TYPE)(
        training_set(rows, settings)
    )


def fit_and_predict(train: Column, test: Column, settings: TreeSettings) -> Column:
    """`predict(fit_model(train), test)` for a model that is not kept, and so never leaves the Python worker."""

    def fit_and_score(earlier: pa.Array, later: pa.Array) -> pa.Array:
        models = fit_model_batch(earlier, settings)
        return to_list_array(
            [
                _predict_in_batches(model, days.values)
                for model, days in zip(models, later)
            ]
        )

    return nondeterministic_arrow_udf(fit_and_score, "array<double>")(
        training_set(train, settings), test
    )


def fit_and_predict_stages(
    train: Column, test: Column, settings: TreeSettings, counts: Sequence[int]
) -> Column:
    """One `fit_and_predict` for each of several numbers of trees, from a single fit that stays in the Python worker."""

    def fit_trees(earlier: pa.Array, later: pa.Array) -> pa.Array:
        models = fit_model_batch(earlier, settings)
        stages = [
            _predict_in_batches(model, days.values, count)
            for model, days in zip(models, later)
            for count in counts
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(models) + 1, dtype=np.int32) * len(counts),
            to_list_array(stages),
        )

    return nondeterministic_arrow_udf(fit_trees, "array<array<double>>")(
        training_set(train, settings), test
    )


def fit_model_batch(training: pa.StructArray, settings: TreeSettings) -> pa.StructArray:
    """Within a task: the model of each `training_set`."""
    series = training.field("days")
    borders = [
        [cuts.values.to_numpy() for cuts in own.values]
        for own in training.field("borders")
    ]
    classes = [pc.unique(days.values.field("day_class")).sort() for days in series]
    inputs = [
        _build_feature_matrix(days.values, known)
        for days, known in zip(series, classes)
    ]
    targets = split_by_row(
        series, np.maximum(series.flatten().field("qty").to_numpy(), 0)
    )
    forests = boosting.fit_forests(inputs, borders, targets, settings)
    fields = [
        pa.array([forest.mean for forest in forests], pa.float64()),
        pa.array([forest.depth for forest in forests], pa.int32()),
        *(
            to_list_array([getattr(forest, name) for forest in forests])
            for name in _NODE_ARRAYS
        ),
        pa.array([known.to_pylist() for known in classes], pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(
        fields, ["mean", "depth", *_NODE_ARRAYS, "classes"]
    )


def predict(model: Column, rows: Column) -> Column:
    """The one-step prediction for each of an array of feature rows."""

    def predict_days(models: pa.Array, series: pa.Array) -> pa.Array:
        return to_list_array(
            [
                _predict_in_batches(model, days.values)
                for model, days in zip(models, series)
            ]
        )

    return nondeterministic_arrow_udf(predict_days, "array<double>")(model, rows)


def score_test_days(series: DataFrame, predictions: Column, *kept: str) -> DataFrame:
    """Zip each row's `test` days and their `predictions` into `scored`: `day, qty, day_class, prediction`."""
    scored = arrays_zip("test.day", "test.qty", "test.day_class", "prediction")
    return series.withColumn("prediction", predictions).select(
        "material", *kept, scored.alias("scored")
    )


def fit_series_models(train: DataFrame, settings: TreeSettings) -> DataFrame:
    """A model table: per material its `model`, its `settings` and how much of the deviance the trees explain."""

    def fit_and_score(training: pa.Array) -> pa.Array:
        models = fit_model_batch(training, settings)
        fitted = [
            _predict_in_batches(model, days.values)
            for model, days in zip(models, training.field("days"))
        ]
        return pa.StructArray.from_arrays(
            [models, to_list_array(fitted)], ["model", "fitted"]
        )

    fit = nondeterministic_arrow_udf(
        fit_and_score, f"struct<model: {MODEL_TYPE}, fitted: array<double>>"
    )
    series = (
        collect_series(train, rows=lit(True))
        .withColumn("fit", fit(training_set(col("rows"), settings)))
        .select("material", "rows", "fit.*")
        .withColumn("targets", transform("rows.qty", not_negative))
    )
    of_mean = transform(
        "targets", lambda y: _deviance(y, col("model.mean"), settings.power)
    )
    of_model = zip_with(
        "targets", "fitted", lambda y, fitted: _deviance(y, fitted, settings.power)
    )
    is_constant = array_min("targets") == array_max("targets")
    return series.select(
        "material",
        size("rows").cast("long").alias("train_rows"),
        col("model.mean").alias("train_mean"),
        size("model.roots").alias("n_trees"),
        when(is_constant, 0.0).otherwise(array_mean(of_mean)).alias("mean_deviance"),
        when(is_constant, 0.0).otherwise(array_mean(of_model)).alias("model_deviance"),
        struct(
            *(lit(value).alias(name) for name, value in asdict(settings).items())
        ).alias("settings"),
        "model",
    )


def score_series(features: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each feature row with its own material's model from a model table; other materials drop out."""
    # The planner takes an array for a single value, so it would broadcast either side long after it is too large.
    series = collect_series(features, test=lit(True)).join(
        models.select("material", "model").hint("merge"), "material"
    )
    return score_test_days(series, predict(col("model"), col("test"))).select(
        "material", inline("scored")
    )


def feature_importance(models: DataFrame) -> DataFrame:
    """Per material and input of a model table, how many splits use it and which share of the model's splits that is."""
    # A tree has one leaf more than it has splits, and every leaf is stored with the same input.
    all_splits = integer_divide(size("model.feature") - size("model.roots"), lit(2))
    leaves = when(
        col("position") == boosting.LEAF_FEATURE, size("feature") - col("all_splits")
    ).otherwise(0)
    uses = (
        size("feature")
        - size(array_remove("feature", col("position").cast("tinyint")))
        - leaves
    )
    return (
        models.select("material", "model.feature", all_splits.alias("all_splits"))
        .select("*", posexplode(lit(list(_MATRIX_COLUMNS))).alias("position", "input"))
        .withColumn("n_splits", uses)
        .select(
            "material",
            "input",
            "n_splits",
            try_divide("n_splits", "all_splits").alias("split_share"),
        )
    )


def class_codes(panel: DataFrame) -> DataFrame:
    """Each material's classes, as written, numbered from 0 in the order in which its model stores them."""
    code = row_number().over(Window.partitionBy("material").orderBy("day_class")) - 1
    classes = panel.groupBy("material", "day_class").agg(F.count("*").alias("n_days"))
    return classes.select("material", "day_class", code.alias("class_code"), "n_days")


def nondeterministic_arrow_udf(function, return_type: str):
    """An Arrow UDF that the optimiser may not copy into filters or other expressions, so it runs once per row."""
    return arrow_udf(function, return_type).asNondeterministic()


def as_forest(model: pa.StructScalar) -> boosting.Forest:
    """A stored model's trees, without copying them."""
    nodes = (model[name].values.to_numpy() for name in _NODE_ARRAYS)
    return boosting.Forest(model["mean"].as_py(), model["depth"].as_py(), *nodes)


def encode_class(day_classes: pa.Array, known: pa.Array) -> np.ndarray:
    """Codes of classes among those seen in training. An unseen one takes the "any other class" side of each split."""
    return pc.index_in(day_classes, known).fill_null(_UNSEEN_CLASS).to_numpy()


def _build_feature_matrix(days: pa.StructArray, known: pa.Array) -> np.ndarray:
    numbers = [days.field(name).to_numpy() for name in _MATRIX_COLUMNS[1:]]
    return np.column_stack(
        [encode_class(days.field("day_class"), known), *numbers]
    ).astype(np.float32)


def _predict_in_batches(
    model: pa.StructScalar, days: pa.StructArray, n_trees: int | None = None
) -> np.ndarray:
    forest, x = as_forest(model), _build_feature_matrix(days, model["classes"].values)
    forest = forest._replace(roots=forest.roots[:n_trees])
    return np.concatenate(
        [
            boosting.predict(forest, part)
            for part in np.array_split(x, 1 + len(x) // _PREDICT_BATCH_ROWS)
        ]
    )


def _deviance(y: Column, prediction: Column, power: float) -> Column:
    low, high = power - 1, 2 - power
    deviance = 2 * (
        y * F.pow(prediction, -low) / low
        + F.pow(prediction, high) / high
        - F.pow(y, high) / (low * high)
    )
    return greatest(deviance, lit(0.0))
