"""Queries for raw ledger augmentation, covering the full pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, map_from_arrays

from stocktide.functions.draws import number_below
from stocktide.operators import activity, diffusion, profiles, sampling, synthesis
from stocktide.operators.cleaning import clean_ledger, resolve_columns
from stocktide.operators.partitioning import (
    expand_counts,
    join_null_safe,
    repartition_by_keys,
)
from stocktide.plans import augment, chains
from stocktide.settings import AugmentSettings, DiffusionSettings
from stocktide.sources.scratch import materialize, new_scratch_path
from stocktide.sources.tables import raw_requisitions, raw_workbooks

SITE = ("site",)


def augment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw ledger to 2020 with synthetic rows at four times the real rate."""
    return _publish_augmented_ledger(spark, data_dir, AugmentSettings())


def augment_history_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill as in `augment_history`, using each site's own activity, items and quantities."""
    return _publish_augmented_ledger(spark, data_dir, AugmentSettings(by=SITE))


def augment_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all raw workbooks into one ledger with synthetic history, with each row in a source workbook's layout."""
    report = chains.augment_workbooks(
        raw_workbooks(spark, data_dir), new_scratch_path(spark, "report")
    )
    return report[augment.LEDGER_TABLE]


def provenance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the augmented ledger's real and synthetic rows per site and overall, with each site's expected share."""
    raw = raw_requisitions(spark, data_dir)
    weights = sampling.item_weights(raw, resolve_columns(raw.columns).details)
    site_weights = weights.groupBy(*SITE).agg(F.sum("id_weight").alias("weight"))
    counts = synthesis.provenance_totals(augment.augment_history(raw), SITE)
    site_totals = materialize(
        join_null_safe(counts, site_weights.hint("merge"), SITE), "site-totals"
    )
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in counts.drop(*SITE).columns
    ]
    return _union_scopes(
        site_totals.withColumn(
            "expected_share", sampling.weight_shares(site_totals, "weight")
        ).drop("weight"),
        site_totals.agg(*agg_exprs, lit(1.0).alias("expected_share")),
    )


def synthetic_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's synthetic and real history by rate, variation, weekend activity, quantity and item mix."""
    return synthesis.synthetic_fidelity(
        augment_history(spark, data_dir), SITE, "material"
    )


def daily_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's gap-filled daily requisition counts and their min-max scaled values in [0, 1]."""
    daily = activity.daily_activity(_load_cleaned_ledger(spark, data_dir), SITE)
    return activity.minmax_scale(
        activity.daily_counts(repartition_by_keys(daily, *SITE), SITE), SITE
    )


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-day sliding windows over each site's scaled counts."""
    windows = activity.sliding_windows(
        daily_transaction_counts(spark, data_dir), SITE, DiffusionSettings().window
    )
    return windows.select(*SITE, "start_day", "window_no", "scaled_counts")


def noise_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten noisy copies of every sequence, each paired with its noise as the denoiser's training target."""
    pairs = diffusion.noise_sequences(count_windows(spark, data_dir), SITE)
    return pairs.select(
        *SITE, "start_day", "replica", "noise_step", "model_input", "noise"
    )


def fit_denoisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one denoising network per site, and return its size and error metrics."""
    model = augment.ActivityModel(_load_cleaned_ledger(spark, data_dir), SITE)
    denoisers = augment.save_denoisers(model, new_scratch_path(spark, "models"))
    return denoisers.select(
        *SITE,
        "n_windows",
        "n_pairs",
        "n_parameters",
        "epochs",
        "train_mse",
        "fresh_mse",
    )


def sample_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each site's daily activity for the backfill period."""
    return augment.ActivityModel(
        _load_cleaned_ledger(spark, data_dir), SITE
    ).sampled_series()


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ledger's profile and the planned backfill size, per site and overall."""
    model = augment.ActivityModel(_load_cleaned_ledger(spark, data_dir), SITE)
    return _union_scopes(
        model.plan, activity.backfill_plan(activity.ledger_profile(model.activity))
    )


def calibrate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each site's target volume over the backfill period in proportion to its replayed real history."""
    return _build_replay_model(spark, data_dir).volumes().drop("jittered_rows")


def jitter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jitter the calibrated volumes by adding one row on a random 30% of days."""
    return _build_replay_model(spark, data_dir).volumes().drop("curve_value")


def expand_synthetic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the calibrated volumes into individual tagged rows, with quantities around the overall ledger mean."""
    model = _build_replay_model(spark, data_dir)
    mean_qty = activity.ledger_profile(model.activity).select("mean_qty").scalar()
    volumes = model.volumes().select(
        *SITE, "day", "calibrated_rows", mean_qty.alias("mean_qty")
    )
    return synthesis.synthetic_rows(volumes, SITE, "calibrated_rows")


def item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct item records that synthetic rows are sampled from, with their weights."""
    raw = raw_requisitions(spark, data_dir)
    weights = sampling.item_weights(raw, resolve_columns(raw.columns).details)
    return weights.withColumn("id_share", sampling.weight_shares(weights, "id_weight"))


def sample_weighted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one item record per planned synthetic row under each of the two weighting schemes."""
    raw = raw_requisitions(spark, data_dir)
    settings = AugmentSettings()
    details = resolve_columns(raw.columns).details
    weightings = ["id", "record"]
    weights = map_from_arrays(
        lit(weightings), array(*(f"{name}_weight" for name in weightings))
    )
    records = sampling.item_weights(raw, details).select(
        *details, explode(weights).alias("weighting", "weight")
    )
    population = sampling.Population(records, ["weighting"])
    plan = activity.backfill_plan(
        activity.ledger_profile(activity.daily_activity(clean_ledger(raw), ())),
        settings,
    )
    sample_sizes = population.with_line(
        plan.select(explode(lit(weightings)).alias("weighting"), "target_rows")
    )
    sample_rows = expand_counts(sample_sizes, ["weighting"], "target_rows", "draw_no")
    random_offset = number_below(
        col(sampling.LINE_LENGTH), settings.seed, "item", "weighting", "draw_no"
    )
    return population.sample_weighted(sample_rows, random_offset)


def approx_frequent_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the materials that each account for at least 1% of raw rows and so dominate the sampling weights."""
    return profiles.frequent_materials(raw_requisitions(spark, data_dir))


def _load_cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger(raw_requisitions(spark, data_dir))


def _build_replay_model(spark: SparkSession, data_dir: str) -> augment.ActivityModel:
    return augment.ActivityModel(
        _load_cleaned_ledger(spark, data_dir), SITE, AugmentSettings(curve="replay")
    )


def _publish_augmented_ledger(
    spark: SparkSession, data_dir: str, settings: AugmentSettings
) -> DataFrame:
    report = augment.run_augmentation(
        raw_requisitions(spark, data_dir), new_scratch_path(spark, "report"), settings
    )
    return report[augment.LEDGER_TABLE]


def _union_scopes(per_site: DataFrame, overall: DataFrame) -> DataFrame:
    site_rows = per_site.select(lit("site").alias("scope"), "*")
    return site_rows.unionByName(
        overall.withColumn("scope", lit("ledger")), allowMissingColumns=True
    )
