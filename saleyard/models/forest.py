"""Random forest regression with bootstrap sampling.

Spark ML stores a bootstrap weight per row and tree: 4 KB per row for 1000 trees. Above
``MAX_STORED_DRAWS``, the weights are instead recomputed from the row keys on every pass. In both
cases the weights follow Poisson(1), and each split is the best across all features.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, xxhash64

from saleyard.functions.draws import seeded_hash
from saleyard.models import split_search
from saleyard.models.features import BinnedRows
from saleyard.models.trees import Ensemble, TreeStructure, Split, Tree, sum_over_rows
from saleyard.session import materialize
from saleyard.sources import outputs

# Spark ML finds split candidates in a sample whose row count is the square of this value.
MIN_SPLIT_POINTS = 1024

# Limit on stored bootstrap weights (rows * trees): 1 GiB at four bytes each.
MAX_STORED_DRAWS = 2**28

_DRAW_BITS = 16


@dataclass(frozen=True)
class Forest:
    """Learner that averages bagged regression trees, considering all features at every split."""

    n_trees: int = 1000
    depth: int = 2
    min_leaf_rows: int = 2
    number_bins: int = 64
    seed: int = 1

    def fit(self, data: BinnedRows) -> Ensemble:
        """Train all trees together, with one pass over the data per tree level."""
        if data.n_rows * self.n_trees <= MAX_STORED_DRAWS:
            return self._fit_on_stored_draws(data)
        return self._fit_on_computed_draws(data)

    def _fit_on_stored_draws(self, data: BinnedRows) -> Ensemble:
        spark = data.table.sparkSession
        # Spark ML samples by row position and stores a weight per row and tree, so use small
        # partitions with a deterministic layout that is independent of the input order.
        ordered = data.table.repartition(
            data.task_count(20_000), "key"
        ).sortWithinPartitions("key")
        train_df = materialize(ordered).withColumn(
            "features", array_to_vector(col("bins"))
        )
        model = _Regressor(
            numTrees=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=max(MIN_SPLIT_POINTS, *data.n_bins),
            featureSubsetStrategy="all",
            seed=self.seed,
        ).fit(train_df)
        with outputs.temporary_dir(spark) as model_dir:
            model.save(model_dir)
            raw_trees = _read_trees(
                spark.read.parquet(f"{model_dir}/data"), self.n_trees
            )
        trees = [
            Tree(structure, values / self.n_trees) for structure, values in raw_trees
        ]
        return Ensemble(
            data.mean_label, trees, model.featureImportances.toArray().tolist()
        )

    def _fit_on_computed_draws(self, data: BinnedRows) -> Ensemble:
        hashed_df = data.table.select(
            "bins", seeded_hash("key", self.seed).alias("draw"), "label"
        )
        # Cluster rows with identical bins, while letting large groups span several partitions.
        df = hashed_df.repartitionByRange(
            data.task_count(200_000), xxhash64("bins"), "draw"
        )
        train_df = materialize(df.sortWithinPartitions(xxhash64("bins")))
        offsets = np.cumsum([0, *data.n_bins])
        seeds = (
            np.random.default_rng(self.seed).integers(0, 2**64, self.n_trees, np.uint64)
            | 1
        )
        splits = split_search.init_splits(self.n_trees, self.depth)
        means = np.zeros((self.n_trees, 2 ** (self.depth + 1)))
        gains = np.zeros((self.n_trees, len(data.n_bins)))
        for level in range(self.depth):
            for ids in split_search.batch_trees(self.n_trees, level, sum(data.n_bins)):
                splits[ids], means[ids], gains[ids] = self._grow_level(
                    train_df,
                    offsets,
                    level,
                    seeds[ids],
                    (splits[ids], means[ids], gains[ids]),
                )
        trees = []
        for tree_splits, values in zip(splits.tolist(), means / self.n_trees):
            leaves: list[int] = []
            structure = split_search.splits_to_structure(tree_splits, leaves)
            trees.append(Tree(structure, values[leaves]))
        return Ensemble(
            data.mean_label, trees, _normalize(sum(map(_normalize, gains))).tolist()
        )

    def _grow_level(
        self,
        df: DataFrame,
        offsets: np.ndarray,
        level: int,
        seeds: np.ndarray,
        state: tuple,
    ) -> tuple:
        """Grow a batch of trees by one level; return their splits, node means and feature gains."""
        (splits, means, gains), min_leaf_rows = state, self.min_leaf_rows
        shape = (len(seeds), 2, 2**level, offsets[-1])
        bin_features = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

        def build_histograms(
            x: np.ndarray, row_hash: np.ndarray, label: np.ndarray
        ) -> np.ndarray:
            run_ends = np.flatnonzero(np.r_[np.diff(x).any(axis=0), True])
            histogram_fn = split_search.make_histogram_fn(
                x.take(run_ends, axis=1), offsets, level
            )
            histograms = np.empty(shape)
            poisson_table = _poisson_lookup_table()
            for tree, seed in enumerate(seeds):
                top_bits = (row_hash.view(np.uint64) * seed) >> (64 - _DRAW_BITS)
                weights = poisson_table.take(top_bits.view(np.int64))
                cumulative = [
                    weights.cumsum()[run_ends],
                    (weights * label).cumsum()[run_ends],
                ]
                histograms[tree] = histogram_fn(
                    splits[tree], np.diff(cumulative, prepend=0)
                )
            return histograms

        def select_splits(totals: np.ndarray) -> tuple:
            for tree, hist in enumerate(totals.reshape(shape)):
                scores = split_search.split_gains(
                    hist, offsets, bin_features, min_leaf_rows
                )
                for node, (sums, gain) in enumerate(
                    zip(hist.swapaxes(0, 1), scores), 2**level
                ):
                    node_stats = {node: sums[:, : offsets[1]]}
                    if gain.any():
                        cut = gain.argmax() + 1
                        feature = bin_features[cut - 1]
                        start, end = offsets[feature : feature + 2]
                        splits[tree, node] = feature, cut - start
                        gains[tree, feature] += gain.max()
                        node_stats |= {
                            2 * node: sums[:, start:cut],
                            2 * node + 1: sums[:, cut:end],
                        }
                    for node_id, stats in node_stats.items():
                        means[tree, node_id] = stats[1].sum() / max(stats[0].sum(), 1)
            return splits, means, gains

        return sum_over_rows(df, build_histograms, np.prod(shape), select_splits)


def _poisson_lookup_table() -> np.ndarray:
    """Build an inverse CDF table mapping ``_DRAW_BITS`` random bits to a Poisson(1) weight."""
    pmf = np.cumprod([np.exp(-1), *(1 / np.arange(1, _DRAW_BITS))])
    probabilities = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    return np.searchsorted(pmf.cumsum(), probabilities).astype(float)


def _normalize(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


class _JvmForestModel(RandomForestRegressionModel):
    """Model that keeps its trees in the JVM, as wrapping them for Python is slower than the fit."""

    trees = None


class _Regressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _JvmForestModel:
        return _JvmForestModel(java_model)


def _read_trees(nodes_df: DataFrame, n_trees: int) -> list[Tree]:
    flat_df = nodes_df.select(
        "treeID",
        *(
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild")
        ),
        "nodeData.split.featureIndex",
        get("nodeData.split.leftCategoriesOrThreshold", 0),
    )
    nodes = {row[:2]: row[2:] for row in flat_df.collect()}

    def build_subtree(tree: int, node: int, leaf_values: list[float]) -> TreeStructure:
        prediction, low, high, feature, threshold = nodes[tree, node]
        if low >= 0:
            children = build_subtree(tree, low, leaf_values), build_subtree(
                tree, high, leaf_values
            )
            return Split(feature, int(threshold) + 1, *children)
        leaf_values.append(prediction)
        return len(leaf_values) - 1

    trees = []
    for tree in range(n_trees):
        leaf_values: list[float] = []
        structure = build_subtree(tree, 0, leaf_values)
        trees.append(Tree(structure, np.array(leaf_values)))
    return trees
