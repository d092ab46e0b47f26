"""Test the learners and model explanations against brute-force results on synthetic data."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sqrt, stddev_pop, when

from saleyard.functions import statistics
from saleyard.functions.draws import seeded_hash
from saleyard.models import boosting, explain, split_search, sums, trees
from saleyard.models.boosting import Boosting
from saleyard.models.features import FeatureSet
from saleyard.models.forest import Forest
from saleyard.models.text_model import RidgeConfig, fit_text_model
from saleyard.models.tree_model import fit_model, load_model
from saleyard.models.validation import predict_out_of_fold
from saleyard.sources.tables import local_table
from tests.compare import assert_same_rows
from tests.conditions import planned_as_if_large, stopped_at

FEATURES = FeatureSet("id", "y", ("age", "same"), ("breed",), ("flag",))
SETTINGS = Boosting(
    n_trees=40, min_leaf_rows=25, learning_rate=0.3, trees_per_search=20
)
FAST_BOOSTING = Boosting(n_trees=10)


@pytest.fixture(scope="module")
def market(spark):
    rng, n = np.random.default_rng(0), 3000
    age = rng.integers(0, 25, n)
    flag = rng.integers(0, 2, n)
    breed = rng.integers(0, 8, n) * (rng.random(n) < 0.7)
    y = 4 - (age - 8) ** 2 / 300 + np.sin(3 * breed) / 4 + flag * (age > 12) / 5
    columns = {
        "id": range(n),
        "age": age,
        "same": 1,
        "breed": breed.astype(str),
        "flag": flag,
    }
    pdf = pd.DataFrame(
        columns | {"y": y + rng.normal(0, 0.1, n), "fold": np.arange(n) % 3}
    )
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def training(market):
    return market.where("fold > 0")


@pytest.fixture(scope="module")
def model(training):
    return fit_model(training, FEATURES, SETTINGS)


def collect_inputs_and_labels(model, df):
    pdf = model.look_up(df).select(model.inputs, "y").toPandas()
    return np.array(pdf.inputs.tolist()).T, pdf.y.to_numpy()


def compute_error_reduction(leaves, residual):
    return np.sum(np.bincount(leaves, residual) ** 2 / np.bincount(leaves))


def rmse(scored_df):
    return scored_df.agg(statistics.rmse(F.col("prediction"), F.col("y"))).first()[0]


def test_each_tree_fits_current_residuals(model, training):
    x, y = collect_inputs_and_labels(model, training)
    residual, errors = y - y.mean(), []
    assert len(model.ensemble.trees) == SETTINGS.n_trees
    for shape, values in model.ensemble.trees:
        leaves = trees.leaf_indices(shape, x)
        leaf_sizes = np.bincount(leaves)
        assert (
            len(leaf_sizes) <= 2**SETTINGS.depth
            and leaf_sizes.min() >= SETTINGS.min_leaf_rows
        )
        step = SETTINGS.learning_rate * np.bincount(leaves, residual) / leaf_sizes
        assert values == pytest.approx(step, abs=1e-6)
        residual = residual - values[leaves]
        errors.append(np.sqrt(np.mean(residual**2)))
    assert explain.staged_rmse(model, training) == pytest.approx(errors)
    assert rmse(model.score(training)) == pytest.approx(errors[-1])


def test_block_boosting_accuracy_is_comparable_to_spark_gbt(market, training, model):
    stages = [
        StringIndexer(inputCol="breed", outputCol="code"),
        VectorAssembler(inputCols=["age", "code", "flag"], outputCol="features"),
        GBTRegressor(
            labelCol="y", maxIter=40, maxDepth=2, stepSize=0.3, minInstancesPerNode=25
        ),
    ]
    holdout_df = market.where("fold = 0")
    gbt_scored_df = (
        Pipeline(stages=stages).fit(training.coalesce(1)).transform(holdout_df)
    )
    assert rmse(model.score(holdout_df)) < 1.05 * rmse(gbt_scored_df)


def test_each_tree_uses_best_candidate_shape_in_block(model, training):
    x, y = collect_inputs_and_labels(model, training)
    residual = y - y.mean()
    for block in (model.ensemble.trees[:20], model.ensemble.trees[20:]):
        leaves = {shape: trees.leaf_indices(shape, x) for shape, _ in block}
        for selected_shape, values in block:
            gains = {
                shape: compute_error_reduction(indices, residual)
                for shape, indices in leaves.items()
            }
            assert gains[selected_shape] == pytest.approx(max(gains.values()), rel=1e-4)
            residual = residual - values[leaves[selected_shape]]


def test_first_split_maximizes_gain(training):
    stump = fit_model(training, FEATURES, Boosting(n_trees=1, depth=1))
    x, y = collect_inputs_and_labels(stump, training)
    best_gain = max(
        compute_error_reduction(col >= value, y)
        for col in x
        for value in np.unique(col)[1:]
    )
    leaves = trees.leaf_indices(stump.ensemble.trees[0].shape, x)
    assert compute_error_reduction(leaves, y) == pytest.approx(best_gain, rel=1e-9)


def test_tree_aggregation_sums_all_partitions(spark):
    df = spark.range(1000, numPartitions=sums.FAN_IN + 4)
    actual = trees.sum_over_rows(df, lambda ids: np.array([len(ids), ids.sum()]), 2)
    assert actual.tolist() == [1000, sum(range(1000))]


def test_shape_searches_are_batched_by_trees_per_search(training):
    with mock.patch.object(
        boosting, "search_shapes", wraps=boosting.search_shapes
    ) as search_spy:
        fit_model(training, FEATURES, Boosting(n_trees=7, depth=1, trees_per_search=3))
    assert [len(call.args[2]) for call in search_spy.call_args_list] == [3, 3, 1]


def test_rare_adjacent_values_get_distinct_predictions(spark):
    common = [(0, 1, f"common {i % 300}", 0, 0.0) for i in range(6000)]
    rare = [(0, 1, "rare", 0, 4.0), (0, 1, "rarer", 0, 5.0)]
    rare += [(1, 1, "common 0", 0, -2.0), (2, 1, "common 0", 0, -3.0)]
    schema = "id long, age int, same int, breed string, flag int, y double"
    df = local_table(
        spark, [(i, *row) for i, row in enumerate(rare * 2 + common)], schema
    )
    fitted = fit_model(df, FEATURES, Boosting(n_trees=1, depth=4, learning_rate=1))
    scored = fitted.score(df.where("id < 4")).orderBy("id").collect()
    assert [row.prediction for row in scored] == pytest.approx([4, 5, -2, -3], abs=0.1)


def test_fit_is_independent_of_partitioning(spark, training, model):
    with planned_as_if_large(spark), mock.patch.object(
        split_search, "SUMS_PER_PASS", 300
    ):
        refitted = fit_model(
            training.repartition(7).sortWithinPartitions("y"), FEATURES, SETTINGS
        )
        assert not refitted.small_vocabulary
        assert trees.to_document(refitted.ensemble) == trees.to_document(model.ensemble)
        assert_same_rows(refitted.score(training), model.score(training))


def test_each_subsampled_tree_fits_residuals_of_its_own_sample(training):
    learner = Boosting(
        n_trees=24, depth=6, min_leaf_rows=13, learning_rate=0.02, subsample=0.7
    )
    fitted = fit_model(training, FEATURES, learner)
    bucket_masks = learner.samples()
    bucket = pmod(seeded_hash("id", learner.seed), bucket_masks.shape[1]).alias("lot")
    pdf = fitted.look_up(training).select(fitted.inputs, "y", bucket).toPandas()
    x = np.array(pdf.inputs.tolist()).T
    residual = (pdf.y - pdf.y.mean()).to_numpy()
    row_masks = bucket_masks[:, pdf.lot]
    assert row_masks.mean(axis=1) == pytest.approx(0.7, abs=0.04)
    assert (row_masks[1:] != row_masks[:-1]).mean(axis=1).min() > 0.1
    assert len({shape for shape, _ in fitted.ensemble.trees}) == learner.n_trees
    for (shape, values), mask in zip(fitted.ensemble.trees, row_masks):
        leaves = trees.leaf_indices(shape, x)
        leaf_sizes = np.bincount(leaves[mask], minlength=len(values))
        assert leaf_sizes.min() >= 13
        assert values == pytest.approx(
            0.02 * np.bincount(leaves[mask], residual[mask]) / leaf_sizes, abs=1e-6
        )
        residual = residual - values[leaves]


def test_forest_bootstraps_rows_with_identical_features_independently(market):
    constant_df = market.withColumns(
        {"age": lit(1), "breed": lit("one"), "flag": lit(0)}
    )
    forest = fit_model(constant_df, FEATURES, Forest(n_trees=400))
    means = np.array([values[0] * 400 for _, values in forest.ensemble.trees])
    standard_error = market.agg(stddev_pop("y") / sqrt(count("*"))).first()[0]
    assert len(set(means)) == 400 and means.std() == pytest.approx(
        standard_error, rel=0.1
    )


def test_out_of_fold_predictions_have_no_label_leakage(market):
    def predict_fold_zero(df):
        scored_df = predict_out_of_fold(
            df.where("fold < 2"), FEATURES, FAST_BOOSTING, n_folds=2
        )
        return scored_df.where("fold = 0").select("id", "prediction")

    corrupted_df = market.withColumn(
        "y", when(market.fold == 0, -market.y).otherwise(market.y)
    )
    assert_same_rows(predict_fold_zero(corrupted_df), predict_fold_zero(market))


def test_out_of_fold_predictions_match_separate_fit_on_other_folds(market, model):
    out_of_fold_df = predict_out_of_fold(market, FEATURES, SETTINGS, n_folds=3).where(
        "fold = 0"
    )
    assert_same_rows(out_of_fold_df, model.score(market.where("fold = 0")))


def test_missing_and_unseen_values_are_scored(spark, model):
    rows = [
        (None, 1, "0", 0),
        (float("nan"), 1, "0", 0),
        (1e300, 9, "new", 1),
        (5.0, 1, None, 1),
    ]
    edge_cases_df = local_table(
        spark, rows, "age double, same int, breed string, flag int"
    )
    scored = model.score(edge_cases_df).toPandas()
    assert list(scored.unseen) == [False, False, True, True]
    assert scored.prediction.between(2, 5).all()


@pytest.mark.parametrize(
    "learner", [replace(FAST_BOOSTING, subsample=0.1), Forest(n_trees=20)]
)
def test_single_row_fit_predicts_training_label(market, learner):
    fitted = fit_model(
        market.where("id = 0").withColumn("y", lit(3.5)), FEATURES, learner
    )
    assert fitted.score(market).select("prediction").distinct().collect() == [(3.5,)]
    assert {row.importance for row in explain.importances(fitted).collect()} == {0.0}


def test_interrupted_save_preserves_previous_model(spark, market, model, out_dir):
    model.save(out_dir)
    with stopped_at("v000002"):
        fit_model(market.limit(0), FEATURES).save(out_dir)
    assert_same_rows(load_model(spark, out_dir).score(market), model.score(market))


def test_feature_importances_match_synthetic_effects(model):
    ranked = explain.importances(model).orderBy("pos").collect()
    assert [row.feature for row in ranked] == ["age", "breed", "flag", "same"]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[-1].importance == 0


def test_partial_dependence_matches_brute_force(model, training):
    curves = explain.dependence_curves(
        model, training, ["age", "breed"], training
    ).collect()
    for feature, column, n_points in (
        ("age", "value_number", 25),
        ("breed", "value_text", 8),
    ):
        curve = {
            row[column]: row.mean_prediction for row in curves if row.feature == feature
        }
        grid_df = training.withColumn(feature, explode(lit(list(curve))))
        means_df = model.score(grid_df).groupBy(feature).avg("prediction")
        assert len(curve) == n_points
        assert curve == pytest.approx(dict(means_df.collect()))


@pytest.mark.parametrize(
    "settings", [{"depth": 0}, {"learning_rate": 0}, {"subsample": 2}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Boosting(**settings)


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(0)
    words = ["calm", "kind", "lame", "star", "wild"]
    texts = [rng.choice(words, rng.integers(0, 5)).tolist() for _ in range(200)]
    rows = [
        (i, text, 4 + ("star" in text) - rng.random()) for i, text in enumerate(texts)
    ]
    return local_table(spark, rows, "id bigint, tokens array<string>, y double")


def test_text_model_matches_ridge_regression_on_tfidf(documents):
    pdf = (
        fit_text_model(documents, "y", RidgeConfig(penalty=2.0))
        .score(documents)
        .toPandas()
    )
    words = sorted({word for tokens in pdf.tokens for word in tokens})
    counts = np.array(
        [[list(tokens).count(word) for word in words] for tokens in pdf.tokens]
    )
    weights = counts * (np.log(201 / (1 + (counts > 0).sum(axis=0))) + 1)
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    x = weights - weights.mean(axis=0)
    coefficients = np.linalg.solve(x.T @ x + 2.0 * np.eye(len(words)), x.T @ pdf.y)
    assert list(pdf.prediction) == pytest.approx(
        pdf.y.mean() + x @ coefficients, abs=1e-3
    )
    assert list(pdf.n_terms) == list((counts > 0).sum(axis=1))


def test_text_model_reports_convergence(documents, caplog):
    assert (
        fit_text_model(documents, "y", RidgeConfig(n_slots=1000)).converged
        and not caplog.text
    )
    fitted = fit_text_model(documents, "y", RidgeConfig(n_slots=1000, max_passes=1))
    assert (fitted.converged, fitted.n_passes) == (
        False,
        1,
    ) and "not converged" in caplog.text
