"""Evaluation jobs for price estimates: error analysis, calibration, and underpriced ads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from saleyard.functions import pricing
from saleyard.operators import evaluation
from saleyard.operators.comparables import estimate_from_comparables
from saleyard.operators.evaluation import FEATURE_VALUE_KEYS, PriceAxis
from saleyard.operators.joins import join_null_safe
from saleyard.operators.ordering import top_n_per_group
from saleyard.operators.quantiles import exact_medians
from saleyard.plans import inputs
from saleyard.plans.training import train_price_model
from saleyard.plans.validating import holdout_estimates, out_of_fold_estimates
from saleyard.session import run_concurrently
from saleyard.sources import outputs

BREAKDOWN_FEATURES = ("age", "gender", "inches", "color", "breed", "breed_group")


def baseline_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline estimate for each ad: the median price of comparable ads in other folds.

    Returns one row per model ad, with its errors and verdict. Comparable ads have the same breed
    and gender; if there are none, the estimate falls back to all ads in the other folds.
    """
    result_columns = ("price", "estimate", "abs_error", "rel_error", "verdict")
    return _compute_baseline_estimates(spark, data_dir).select(
        "id", "fold", "basis", "n_comparables", *result_columns
    )


def error_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    estimates_dir: str | None = None,
    price: str = "price",
    estimate: str = "estimate",
    fold: str = "fold",
) -> DataFrame:
    """Report per-fold error and calibration metrics for saved estimates, or else the baseline.

    Returns one row per fold plus a row with their unweighted mean. ``price``, ``estimate`` and
    ``fold`` name columns of the table in ``estimates_dir``, so any model can be evaluated the same
    way.
    """
    scored = _load_estimates(spark, data_dir, estimates_dir)
    return evaluation.compute_fold_metrics(scored, price, estimate, fold)


def error_by_feature(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    estimates_dir: str | None = None,
    features: Sequence[str] = BREAKDOWN_FEATURES,
    error: str = "rel_error",
) -> DataFrame:
    """Break down the error by feature value for saved estimates, or else the baseline.

    The output table is partitioned by feature and sorted by descending median error. Nulls form
    their own group, so every ad is counted once per feature.
    """
    scored = _load_estimates(spark, data_dir, estimates_dir)
    medians = evaluation.median_error_by_feature(scored, features, error)
    unpivoted = evaluation.unpivot_features(scored, features, ["price", "estimate"])
    overestimate_counts = unpivoted.groupBy(*FEATURE_VALUE_KEYS).agg(
        evaluation.count_overestimates()
    )
    metrics = join_null_safe(medians, overestimate_counts, FEATURE_VALUE_KEYS)
    sorted_metrics = metrics.orderBy(
        "feature", desc(f"median_{error}"), "feature_value"
    )
    path = f"{outputs.output_dir(spark, out_dir)}/error_by_feature"
    return outputs.overwrite_table(sorted_metrics, path, ["feature"])


def approx_error_by_feature(
    spark: SparkSession,
    data_dir: str,
    *,
    estimates_dir: str | None = None,
    features: Sequence[str] = BREAKDOWN_FEATURES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute approximate median errors, as a cheaper alternative to ``error_by_feature``.

    Returns one row per feature and value. Each median's rank is off by at most ``rank_error`` times
    the number of ads with that value.
    """
    scored = _load_estimates(spark, data_dir, estimates_dir)
    return evaluation.approx_median_error_by_feature(scored, features, rank_error)


def model_error_by_feature(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rank each feature's values by the price model's error.

    Returns one row per feature and value, with the exact median relative error on the model's
    training data. Age and height are bucketed into whole years and inches.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    path = inputs.ensure_artifact(
        train_price_model, spark, data_dir, workspace, "scored_ads"
    )
    medians = evaluation.median_error_by_feature(
        outputs.load(spark, path), BREAKDOWN_FEATURES
    )
    return evaluation.rank_by_error(medians)


def model_calibration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Measure bias by regressing out-of-fold and test set estimates on actual prices.

    Returns one row per dataset. A slope below 1 means that cheap horses are overestimated and
    expensive ones underestimated. The regression is null if there are fewer than three ads or the
    values are constant.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    loaders = {"cv": out_of_fold_estimates, "test": holdout_estimates}

    def compute_calibration(dataset: str) -> DataFrame:
        estimates = loaders[dataset](spark, data_dir, workspace)
        return evaluation.calibration(estimates).select(
            lit(dataset).alias("dataset"), "*"
        )

    cv_calibration, test_calibration = run_concurrently(
        spark, compute_calibration, loaders
    )
    return cv_calibration.union(test_calibration)


def estimate_vs_actual_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    axis: PriceAxis = PriceAxis(),
) -> DataFrame:
    """Build a log-scale 2D histogram of out-of-fold estimates vs. actual prices.

    Returns one row per non-empty bin, with its total and overestimated ad counts. For a good model,
    the counts are concentrated near the diagonal.
    """
    estimates = out_of_fold_estimates(
        spark, data_dir, inputs.resolve_workspace(spark, data_dir, out_dir)
    )
    return evaluation.compute_grid_counts(estimates, axis, "n_ads")


def model_vs_baseline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compare the model with the baseline (the median price of comparable ads) per breed group.

    Both use out-of-fold estimates. Errors are relative to the price.
    """
    estimates = out_of_fold_estimates(
        spark, data_dir, inputs.resolve_workspace(spark, data_dir, out_dir)
    )
    n_folds = (estimates.agg(F.max("fold")).first()[0] or 0) + 1
    ads = estimates.withColumn("model_error", pricing.rel_error()).drop("estimate")
    errors = estimate_from_comparables(ads, n_folds).withColumnRenamed(
        "rel_error", "baseline_error"
    )
    counts = errors.groupBy("breed_group").agg(
        count("*").alias("n_ads"),
        count_if(col("model_error") < col("baseline_error")).alias("n_model_closer"),
    )
    medians = exact_medians(errors, ["breed_group"], ["model_error", "baseline_error"])
    return counts.join(medians, "breed_group")


def best_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    per_group: int = 10,
) -> DataFrame:
    """List the unsold ads priced furthest below their out-of-fold estimate in each breed group.

    Returns up to ``per_group`` rows per group, ranked by the saving in dollars. An ad's own price
    never leaks into its estimate. The ``verdicts`` table has the estimate and verdict for every ad.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    estimates = out_of_fold_estimates(spark, data_dir, workspace)
    scored = estimates.select("id", "breed_group", "breed", "sold", "price", "estimate")
    verdicts = outputs.overwrite_table(
        scored.withColumn("verdict", pricing.verdict()), f"{workspace}/verdicts"
    )
    deals = verdicts.filter((col("verdict") == "good") & ~col("sold").eqNullSafe(True))
    savings = deals.withColumn("saving", pricing.amount())
    top_deals = top_n_per_group(
        savings, ["breed_group"], [desc("saving"), "id"], per_group
    )
    return top_deals.select(
        "breed_group", "pos", "id", "breed", "price", "estimate", "saving"
    )


def _compute_baseline_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_from_comparables(inputs.load_split_frame(spark, data_dir, None))


def _load_estimates(
    spark: SparkSession, data_dir: str, estimates_dir: str | None
) -> DataFrame:
    return (
        outputs.load(spark, estimates_dir)
        if estimates_dir
        else _compute_baseline_estimates(spark, data_dir)
    )
