"""Model persistence, batch scoring from the model table, and a pooled model for materials with short histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktide.errors import InputError
from stocktide.operators.features import model_features
from stocktide.operators.models import fit_series_models, score_series
from stocktide.operators.pooled import fit_pooled_model
from stocktide.operators.series import (
    can_backtest,
    daily_panel,
    partitioned_daily_demand,
    series_eligibility,
    train_days,
)
from stocktide.settings import BacktestSettings
from stocktide.sources.reports import Report, read_report, write_report

MODEL_TABLE = "series_models"
SCORES_TABLE = "scores"
UNSCORED_TABLE = "materials_without_model"

# Keep row groups small: each model row is a few hundred kilobytes, and readers decode a whole row group at once.
_MODEL_FILE_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}


def save_models(
    ledger: DataFrame, output_dir: str, settings: BacktestSettings = BacktestSettings()
) -> DataFrame:
    """Fit the backtest models, publish them as a model table and return the stored table."""
    panel = daily_panel(partitioned_daily_demand(ledger)).filter(
        can_backtest(settings) & _is_train(settings)
    )
    fitted = fit_series_models(
        model_features(panel, settings.carry_class), settings.trees
    )
    models = fitted.withColumn(
        "settings", col("settings").withField("carry_class", lit(settings.carry_class))
    )
    return write_report({MODEL_TABLE: models}, output_dir, **_MODEL_FILE_OPTIONS)[
        MODEL_TABLE
    ]


def load_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the latest model table published by `save_models`."""
    return read_report(spark, model_dir, MODEL_TABLE)


def run_scoring(
    ledger: DataFrame,
    models: DataFrame,
    output_dir: str,
    settings: BacktestSettings = BacktestSettings(),
) -> Report:
    """Publish predictions from the split date onward, and list the materials that have test days but no model."""
    if not models.filter(col("settings.carry_class") != settings.carry_class).isEmpty():
        raise InputError(
            f"The models were fitted with carry_class={not settings.carry_class}; use the same here."
        )
    features = model_features(
        daily_panel(partitioned_daily_demand(ledger)),
        settings.carry_class,
        lit(settings.split_date),
    )
    residual = (col("qty") - col("prediction")).alias("residual")
    actual = col("qty").alias("actual_qty")
    scores = score_series(features, models).select(
        "material", "day", actual, "prediction", residual
    )
    test_materials = series_eligibility(ledger, settings).filter(col("test_days") > 0)
    unscored = test_materials.join(models, "material", "left_anti").select(
        "material", "train_days", "test_days"
    )
    return write_report({SCORES_TABLE: scores, UNSCORED_TABLE: unscored}, output_dir)


def pooled_predictions(
    daily: DataFrame, settings: BacktestSettings = BacktestSettings(carry_class=True)
) -> DataFrame:
    """Predict every material's test days with one model fitted on all materials' training days."""
    panel = daily_panel(daily)
    train_features = model_features(
        panel.filter(_is_train(settings)), settings.carry_class
    )
    return model_features(panel, settings.carry_class, lit(settings.split_date)).select(
        "material",
        "day",
        col("qty").alias("actual_qty"),
        (train_days(settings) >= settings.min_train_days).alias("has_own_model"),
        fit_pooled_model(train_features, settings.trees.power, settings.service).alias(
            "prediction"
        ),
    )


def _is_train(settings: BacktestSettings) -> Column:
    return col("day") < lit(settings.split_date)
