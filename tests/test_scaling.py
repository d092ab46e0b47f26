"""Test that driver result size, per-row work and task memory stay bounded as data grows."""

import pickle
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, expr, spark_partition_id

from saleyard.functions import html
from saleyard.models import boosting, explain, forest, split_search, sums, trees
from saleyard.models.boosting import Boosting
from saleyard.models.features import BinnedRows
from saleyard.models.packed_bins import BinPacking
from saleyard.operators import text
from tests.compare import assert_same_rows

N_BINS = [40, 30, *[2] * 30]


@pytest.fixture(scope="module")
def sample():
    rng, n = np.random.default_rng(0), 2000
    x = np.vstack(
        [rng.integers(0, 40, n), rng.integers(0, 30, n), rng.random((30, n)) < 0.05]
    )
    y = (x[0] >= 25) + (x[1] >= 10) / 2 + x[2] / 2 + rng.normal(0, 0.2, n)
    return x, np.round((y - y.mean()) * 1024) / 1024


@pytest.fixture(scope="module")
def rows(spark, sample):
    x, y = sample
    pdf = pd.DataFrame({"key": range(len(y)), "bins": x.T.tolist(), "label": y})
    binned_df = spark.createDataFrame(pdf, "key long, bins array<int>, label double")
    return BinnedRows(binned_df, N_BINS, len(y), 0.0)


def fit_in_tasks(learner, rows, n_tasks):
    with mock.patch.object(BinnedRows, "task_count", return_value=n_tasks):
        return learner.fit(rows)


def test_driver_collects_trees_without_histograms(rows):
    df_class, result_sizes = type(rows.table), []
    to_arrow = df_class.toArrow
    collect = df_class.collect

    def track_size(action):
        return lambda df: result_sizes.append(to_arrow(df).nbytes) or action(df)

    learner = Boosting(n_trees=16, depth=4, subsample=0.7)
    with mock.patch.multiple(
        df_class, toArrow=track_size(to_arrow), collect=track_size(collect)
    ):
        fitted = fit_in_tasks(learner, rows, 3)
    assert 0 < sum(result_sizes) < 200_000
    assert trees.to_document(fitted) == trees.to_document(
        fit_in_tasks(learner, rows, 1)
    )


def test_driver_result_size_does_not_scale_with_cardinality(rows):
    def measure_driver_bytes(n_categories):
        bins = array(col("bins")[0], (col("key") % n_categories).cast("int"))
        binned = BinnedRows(
            rows.table.withColumn("bins", bins), [40, n_categories], 2000, 0.0
        )
        with mock.patch.object(pickle, "loads", wraps=pickle.loads) as loads_spy:
            Boosting(n_trees=50).fit(binned)
        return sum(len(call.args[0]) for call in loads_spy.call_args_list)

    assert 0 < measure_driver_bytes(2000) < 1.5 * measure_driver_bytes(20)


def test_multi_pass_search_finds_same_trees(rows):
    learner = Boosting(n_trees=6, depth=3, subsample=0.7)
    with mock.patch.object(split_search, "SUMS_PER_PASS", 16 * sum(N_BINS)):
        multi_pass_fit = learner.fit(rows)
    assert trees.to_document(multi_pass_fit) == trees.to_document(learner.fit(rows))


@pytest.mark.parametrize("n_rows, n_tasks", [(0, 1), (9, 1), (9, sums.FAN_IN + 1)])
def test_aggregation_finalizer_is_applied_once(spark, n_rows, n_tasks):
    df = spark.range(n_rows, numPartitions=n_tasks)
    actual = trees.sum_over_rows(
        df, lambda ids: np.array([len(ids)]), 1, lambda n: n[0] ** 2 + 1
    )
    assert actual == n_rows**2 + 1


def test_large_forest_matches_spark_ml_without_storing_bootstrap_weights(rows, sample):
    learner = forest.Forest(n_trees=200)
    spark_ml_fit = learner.fit(rows)
    large_rows = BinnedRows(rows.table, N_BINS, 10**7, 0.0)
    with mock.patch.object(forest, "_Regressor", side_effect=AssertionError):
        multi_task, single_task = (
            fit_in_tasks(learner, large_rows, n_tasks) for n_tasks in (3, 1)
        )
    assert trees.to_document(multi_task) == trees.to_document(single_task)
    assert [trees.count_leaves(shape) for shape, _ in multi_task.trees] == [4] * 200
    expected = trees.predictor(spark_ml_fit)(sample[0])
    assert trees.predictor(multi_task)(sample[0]) == pytest.approx(expected, abs=0.005)
    assert multi_task.gains == pytest.approx(spark_ml_fit.gains, abs=0.005)


def test_large_forest_bootstraps_rows_with_identical_features_independently(
    rows, sample
):
    binned = BinnedRows(
        rows.table.selectExpr("key", "array(0) AS bins", "label"), [2], 10**7, 0.0
    )
    fitted = fit_in_tasks(forest.Forest(n_trees=1000), binned, 1)
    means = np.array([values[0] * 1000 for _, values in fitted.trees])
    assert means.std() == pytest.approx(
        sample[1].std() / np.sqrt(rows.n_rows), rel=0.07
    )


def test_histograms_skip_unset_flags(sample):
    (x, y), offsets = sample, np.cumsum([0, *N_BINS])
    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        actual = split_search.make_histogram_fn(x, offsets, 1)(
            np.array([[0, 0], [0, 25]]), y[None]
        )
    assert sum(len(call.args[0]) for call in bincount_spy.call_args_list) < x.size / 5
    for node, mask in enumerate([x[0] < 25, x[0] >= 25]):
        expected = [np.bincount(bins[mask], y[mask], n) for bins, n in zip(x, N_BINS)]
        assert actual[0, node].tolist() == np.concatenate(expected).tolist()


@pytest.mark.parametrize("depth", [2, 3])
def test_branch_and_leaf_code_counting_produce_same_trees(rows, depth):
    repeated_df = rows.table.selectExpr("*", "explode(sequence(0, key % 7))").drop(
        "col"
    )
    binned = BinnedRows(repeated_df, N_BINS, repeated_df.count(), 0.0)
    learner = Boosting(60, depth)
    with mock.patch.object(boosting, "_FEW_LEAVES", 0):
        leaf_code_fit = learner.fit(binned)
    with mock.patch.object(boosting, "_shared_rows", None):
        assert trees.to_document(learner.fit(binned)) == trees.to_document(
            leaf_code_fit
        )


def test_page_parser_limits_pages_held_in_memory(spark):
    class TrackedStr(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def fake_scan_page(page, *_):
        TrackedStr.alive += 1
        return TrackedStr(TrackedStr.alive), [page]

    pages_df = spark.range(1000, numPartitions=1).select(
        col("id").cast("string").alias("page")
    )
    with mock.patch.object(html, "scan_page", fake_scan_page):
        parsed = pages_df.select("page", html.page_cells(col("page"), 0, "")).collect()
    assert len(parsed) == 1000 and all(
        result.cells == [page] for page, result in parsed
    )
    assert max(int(result.status) for _, result in parsed) <= 100


def test_partial_dependence_shares_tree_counts_across_unused_flags(sample):
    x, flags = sample[0], range(2, len(N_BINS))
    shapes = [trees.Split(0, 25, 0, trees.Split(flag, 1, 1, 2)) for flag in flags]
    flag_trees = [
        trees.Tree(shape, np.array([0.0, 1.0, i])) for i, shape in enumerate(shapes)
    ]
    model = mock.Mock(ensemble=trees.Ensemble(1.0, flag_trees, []))
    model.features.names = [str(i) for i in range(len(x))]
    with (
        mock.patch.object(
            trees, "sum_over_rows", lambda _, summarize, size: summarize(x)
        ),
        mock.patch.object(
            np, "count_nonzero", wraps=np.count_nonzero
        ) as count_nonzero_spy,
    ):
        dependence = explain.PartialDependence(
            model, None, [(str(flag),) for flag in flags]
        )
    assert count_nonzero_spy.call_count == 2 * 3 * len(shapes)
    for flag in flags:
        grid_inputs = (
            np.where(np.arange(len(x))[:, None] == flag, value, x) for value in (0, 1)
        )
        expected = [
            trees.predictor(model.ensemble)(inputs).mean() for inputs in grid_inputs
        ]
        assert dependence.curve((str(flag),))(np.array([[0, 1]])) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("small_vocabulary", [True, False])
def test_tfidf_partition_count_scales_with_token_count(spark, small_vocabulary):
    tokens = expr("transform(sequence(id, id + 9), word -> string(word % 50))")
    documents_df = spark.range(600, numPartitions=1).withColumn("tokens", tokens)
    vocabulary = text.fit_vocabulary(documents_df)
    overrides = {"TOKENS_PER_TASK": 150, "fits_broadcast": lambda _: small_vocabulary}
    with mock.patch.multiple(text, **overrides):
        tfidf_df = text.tfidf(documents_df, vocabulary)
    partition_ids = (
        tfidf_df.select("weight", spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts().max() <= 300
    assert_same_rows(tfidf_df, text.tfidf(documents_df, vocabulary))


def test_training_passes_read_bit_packed_flags(rows):
    with mock.patch.object(
        boosting, "search_shapes", wraps=boosting.search_shapes
    ) as search_spy:
        Boosting(n_trees=1, depth=1).fit(rows)
    assert {len(row.bins) for row in search_spy.call_args.args[0].collect()} == {2 + 4}


@pytest.mark.parametrize("n_bins", [[2], [256, 3], [2, 257, *[2] * 8], [70_000, 2, 5]])
def test_bin_packing_round_trips(spark, n_bins):
    bins = np.r_[
        np.random.default_rng(0).integers(0, n_bins, (50, len(n_bins))), [n_bins]
    ]
    bins[-1] -= 1
    df = spark.createDataFrame([(row,) for row in bins.tolist()], "bins array<int>")
    packing = BinPacking(n_bins)
    packed_df = df.coalesce(1).select(packing.pack("bins"))
    unpacked = trees.sum_over_rows(packed_df, packing.unpack, bins.size)
    assert unpacked.tolist() == bins.T.ravel().tolist()


def test_root_splits_on_same_feature_share_one_pass(sample):
    (x, y), offsets = sample, np.cumsum([0, *N_BINS])
    roots = [
        (feature, cut)
        for feature in range(3)
        for cut in range(N_BINS[feature] - 1, 0, -1)
    ]
    splits = split_search.init_splits(len(roots) + 1, 1)
    splits[1:, 1] = roots
    histogram_fn = split_search.make_histogram_fn(x, offsets, 1)
    for batch in (splits, splits[:1]):
        with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
            actual = split_search._root_child_histograms(
                x, offsets, batch[:, 1], y[None]
            )
        assert sum(len(call.args[0]) for call in bincount_spy.call_args_list) < x.size
        assert actual.tolist() == [
            histogram_fn(tree, y[None]).tolist() for tree in batch
        ]


def test_low_cardinality_features_share_one_bincount(sample):
    n_bins, y = [5, 300, 4, 2, 3, 4], sample[1]
    x = np.random.default_rng(0).integers(0, n_bins, (len(y), len(n_bins))).T
    splits = split_search.init_splits(1, 2)[0]
    splits[1], splits[2] = (1, 100), (0, 2)
    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        actual = split_search.make_histogram_fn(x, np.cumsum([0, *n_bins]), 2)(
            splits, y[None]
        )
    assert sum(len(call.args[0]) for call in bincount_spy.call_args_list) < 4 * len(y)
    for node in range(4):
        mask = np.where(x[1] >= 100, 2, x[0] >= 2) == node
        expected = [np.bincount(bins[mask], y[mask], n) for bins, n in zip(x, n_bins)]
        assert actual[0, node].tolist() == np.concatenate(expected).tolist()


def test_concatenated_batches_contain_each_row_once(spark):
    def summarize(ids):
        return np.array([1, len(ids), ids.sum()])

    df = spark.range(65_000, numPartitions=1)
    actual = trees.sum_over_rows(df, summarize, 3, min_rows=30_000)
    assert actual.tolist() == [3, 65_000, sum(range(65_000))]


@pytest.mark.parametrize("n_leaves", [1, 256, 257, 1024])
def test_leaf_indices_do_not_overflow_in_deep_trees(n_leaves):
    def build_tree(lo, hi):
        mid = (lo + hi) // 2
        return (
            lo
            if mid == lo
            else trees.Split(0, mid, build_tree(lo, mid), build_tree(mid, hi))
        )

    actual = trees.leaf_indices(build_tree(0, n_leaves), np.arange(n_leaves)[None])
    assert actual.tolist() == list(range(n_leaves))
