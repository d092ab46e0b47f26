"""Jobs that evaluate price models on held-out ads."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, when

from saleyard.functions import pricing, statistics
from saleyard.models import explain
from saleyard.models.boosting import Boosting
from saleyard.models.features import FeatureSet
from saleyard.models.forest import Forest
from saleyard.models.quoting import with_estimates
from saleyard.models.tree_model import AD_FEATURES, Learner, fit_model, load_model
from saleyard.models.validation import predict_out_of_fold
from saleyard.operators import evaluation, splits
from saleyard.operators.ordering import rank_small_table
from saleyard.operators.splits import TEST, TRAIN, held_out_rows, training_rows
from saleyard.plans import inputs
from saleyard.plans.training import load_or_train_price_model
from saleyard.session import materialize, run_concurrently, small_batches
from saleyard.sources import outputs
from saleyard.sources.tables import local_table

BOOSTING_PRESETS = {
    "shallow": Boosting(),
    "medium": Boosting(n_trees=100, depth=3, min_leaf_rows=1),
    "deep": Boosting(
        n_trees=500, depth=6, min_leaf_rows=13, learning_rate=0.02, subsample=0.7
    ),
}

# Placeholder in a feature list that expands to all skill flags.
ALL_SKILLS = "skills"
FEATURE_SETS = {"base": AD_FEATURES.names, "skills": (*AD_FEATURES.names, ALL_SKILLS)}


def validate_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit on the training set, score the test set, and report the test R2.

    Returns one row per test ad, with its predicted log price and the estimate in dollars.
    Categories not seen in training are treated as an average category.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    fingerprint = inputs.source_fingerprint(spark, data_dir, workspace)
    frame = inputs.load_split_frame(spark, data_dir, out_dir)
    model = fit_model(training_rows(frame), AD_FEATURES, settings)
    model.save(f"{workspace}/holdout_model", fingerprint)
    scored = with_estimates(model, held_out_rows(frame)).dropna(subset="prediction")
    predicted = col("prediction").alias("pred_logprice")
    estimates = outputs.overwrite_table(
        scored.select("id", "price", "logprice", predicted, "estimate"),
        f"{workspace}/holdout_estimates",
        source=fingerprint,
    )
    r2 = statistics.r2(col("pred_logprice"), col("logprice")).alias("r2")
    outputs.report_metrics(
        estimates.agg(count("*").alias("n_ads"), r2), f"{workspace}/holdout_report"
    )
    return estimates


def validate_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved model on stored and newly extracted ads, without refitting.

    Returns one row per dataset. Ads with unseen categories are counted but not scored. A gap
    between the two datasets' metrics indicates that the model needs retraining.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    logprice, price = (
        when(~col("unseen"), col(name)) for name in ("logprice", "price")
    )

    def compute_metrics(dataset: str, ads: DataFrame) -> DataFrame:
        return with_estimates(model, ads).agg(
            lit(dataset).alias("dataset"),
            count("*").alias("n_ads"),
            count_if("unseen").alias("n_unseen"),
            statistics.r2(col("prediction"), logprice).alias("r2"),
            statistics.rmse(col("estimate"), price).alias("rmse"),
        )

    stored_ads = inputs.load_model_frame(spark, data_dir, out_dir)
    new_ads = inputs.load_page_ads(spark, data_dir)
    with small_batches(spark):
        page_metrics = materialize(compute_metrics("pages", new_ads))
    return compute_metrics("stored", stored_ads).union(page_metrics)


def out_of_fold_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_folds: int = 3,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Compute an out-of-fold price estimate for every ad, alongside its unencoded features.

    Returns one row per ad in the model frame. Each fold is scored by a model fitted on the other
    folds. The estimates are saved for the downstream reporting and deal-finding jobs.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    path = f"{workspace}/out_of_fold_estimates"
    fingerprint = inputs.source_fingerprint(spark, data_dir, workspace)
    frame = inputs.load_split_frame(spark, data_dir, out_dir, n_folds)
    estimates = outputs.overwrite_table(
        _estimate_out_of_fold(frame, settings, n_folds), path, source=fingerprint
    )
    features = ("age", "gender", "inches", "color", "breed")
    return estimates.select("id", "fold", *features, "price", "estimate")


def cross_validate_boosting(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report the errors of the out-of-fold estimates, per fold and on average.

    Returns one row per fold plus a row for their unweighted mean. Median errors and RMSE are on the
    dollar scale, and R2 is on the log scale that the model is fitted on.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    estimates = out_of_fold_estimates(spark, data_dir, workspace)
    return evaluation.compute_fold_metrics(estimates).drop(
        *evaluation.REGRESSION_METRICS
    )


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_folds: int = 3,
    settings: Forest = Forest(),
) -> DataFrame:
    """Cross-validate a random forest on the same folds as boosting, for comparison.

    The output has the same layout and metrics as ``cross_validate_boosting``. The underlying
    estimates are written to ``forest_estimates``.
    """
    path = f"{outputs.output_dir(spark, out_dir)}/forest_estimates"
    frame = inputs.load_split_frame(spark, data_dir, out_dir, n_folds)
    estimates = outputs.overwrite_table(
        _estimate_out_of_fold(frame, settings, n_folds), path
    )
    return evaluation.compute_fold_metrics(estimates).drop(
        *evaluation.REGRESSION_METRICS
    )


def cross_validate_skill_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    n_folds: int = 3,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Cross-validate the skill model against the base model, to see if skills help on unseen ads.

    Returns the ``cross_validate_boosting`` metrics for each model, using the same folds. A feature
    set lists model frame columns, with "skills" expanding to all skill flags. The underlying
    estimates are written to ``feature_set_estimates/<model>``.
    """
    estimates_dir = f"{outputs.output_dir(spark, out_dir)}/feature_set_estimates"
    ads, flags = inputs.load_skill_frame(spark, data_dir)
    frame = splits.hash_split(ads, "id", n_folds=n_folds)

    def evaluate_feature_set(name: str) -> DataFrame:
        features = _resolve_features(frame, flags, feature_sets[name])
        scored = _estimate_out_of_fold(frame, settings, n_folds, features)
        estimates = outputs.overwrite_table(
            scored.select("id", "fold", "price", "estimate"), f"{estimates_dir}/{name}"
        )
        metrics = evaluation.compute_fold_metrics(estimates).drop(
            *evaluation.REGRESSION_METRICS
        )
        return metrics.filter(col("n_ads") > 0).select(lit(name).alias("model"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate_feature_set, feature_sets)
    )


def cross_validate_shuffled(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_folds: int = 3,
    test_share: float = 0.1,
    seed: int = 1,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Cross-validate on equal-sized folds of shuffled ads, excluding a held-out test set.

    Use this for hyperparameter tuning: the ``shuffle_split`` test set is reserved for the final
    evaluation, and changing ``seed`` shows how sensitive the metrics are to fold assignment.
    """
    shuffled = splits.shuffle_split(
        inputs.load_model_frame(spark, data_dir, out_dir), "id", test_share, seed
    )
    training = training_rows(shuffled).withColumnRenamed("pos", "shuffled_pos")
    frame = materialize(
        splits.assign_contiguous_folds(training, "shuffled_pos", n_folds)
    )
    path = f"{outputs.output_dir(spark, out_dir)}/shuffled_fold_estimates"
    return evaluation.compute_fold_metrics(
        outputs.overwrite_table(_estimate_out_of_fold(frame, settings, n_folds), path)
    )


def compare_model_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    candidates: Mapping[str, Boosting] = BOOSTING_PRESETS,
) -> DataFrame:
    """Fit each candidate boosting configuration on the training set and rank them by test error.

    Each candidate's test predictions and errors are published atomically to ``settings/<name>``.
    A rerun only fits candidates whose output is missing or whose data or hyperparameters changed.
    """
    settings_dir = f"{outputs.output_dir(spark, out_dir)}/settings"
    fingerprint = inputs.source_fingerprint(spark, data_dir, out_dir)
    frame = inputs.load_split_frame(spark, data_dir, out_dir)

    def evaluate_candidate(name: str) -> DataFrame:
        fit = partial(_evaluate_params, frame, candidates[name])
        result_dir = outputs.refresh_if_stale(
            spark, f"{settings_dir}/{name}", fit, f"{fingerprint} {candidates[name]}"
        )
        return spark.read.parquet(f"{result_dir}/errors").select(
            lit(name).alias("setting"), "*"
        )

    errors = reduce(
        DataFrame.union, run_concurrently(spark, evaluate_candidate, candidates)
    )
    return rank_small_table(errors, [asc_nulls_last("test_rmse"), "setting"])


def boosting_error_curve(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the holdout model's training and test error per iteration, to tune the tree count.

    Returns one row per tree count, with the training and test RMSE of the log price. The row with
    the lowest test error is flagged; additional trees only overfit.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    path = inputs.ensure_artifact(
        validate_holdout, spark, data_dir, workspace, "holdout_model"
    )
    model = load_model(spark, path)
    frame = inputs.load_split_frame(spark, data_dir, out_dir)
    train_rmse = explain.staged_rmse(model, training_rows(frame))
    test_rmse = explain.staged_rmse(model, held_out_rows(frame))
    best_n_trees = test_rmse.index(min(test_rmse)) + 1 if test_rmse else None
    return local_table(
        spark,
        [
            (n, *errors, n == best_n_trees)
            for n, errors in enumerate(zip(train_rmse, test_rmse), start=1)
        ],
        "n_trees int, train_rmse double, test_rmse double, is_best boolean",
    )


def out_of_fold_estimates(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load a workspace's :func:`out_of_fold_prices` output, including all ad columns."""
    path = inputs.ensure_artifact(
        out_of_fold_prices, spark, data_dir, folder, "out_of_fold_estimates"
    )
    return outputs.load(spark, path)


def holdout_estimates(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load a workspace's :func:`validate_holdout` output."""
    path = inputs.ensure_artifact(
        validate_holdout, spark, data_dir, folder, "holdout_estimates"
    )
    return outputs.load(spark, path)


def _resolve_features(
    frame: DataFrame, flags: dict[str, str], names: Sequence[str]
) -> FeatureSet:
    dtypes = dict(frame.dtypes)
    columns = [name for name in names if name != ALL_SKILLS]
    return replace(
        AD_FEATURES,
        numbers=tuple(name for name in columns if dtypes[name] != "string"),
        categories=tuple(name for name in columns if dtypes[name] == "string"),
        flags=tuple(flags.values()) if ALL_SKILLS in names else (),
    )


def _estimate_out_of_fold(
    frame: DataFrame, learner: Learner, n_folds: int, features: FeatureSet = AD_FEATURES
) -> DataFrame:
    scored = predict_out_of_fold(frame, features, learner, n_folds)
    return scored.select(
        *frame.columns, pricing.to_dollars("prediction").alias("estimate")
    )


def _evaluate_params(frame: DataFrame, settings: Boosting, folder: str) -> None:
    scored = with_estimates(
        fit_model(training_rows(frame), AD_FEATURES, settings), frame
    )
    predictions = held_out_rows(scored).select(
        "id", "price", "logprice", "prediction", "estimate"
    )
    predictions.write.parquet(f"{folder}/test_predictions")
    labels = {
        subset: when(col("subset") == subset, col("logprice"))
        for subset in (TRAIN, TEST)
    }
    predicted = col("prediction")
    scored.agg(
        *(count(labels[subset]).alias(f"n_{subset}") for subset in labels),
        *(
            statistics.rmse(predicted, labels[subset]).alias(f"{subset}_rmse")
            for subset in labels
        ),
    ).write.parquet(f"{folder}/errors")
