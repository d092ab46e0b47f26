"""Gradient-boosted trees for squared error, trained in far fewer passes than there are trees.

Spark ML's ``GBTRegressor`` scans the data once per level of every tree: 2000 times for the price
model. Here, rows with identical bins are first aggregated into weighted *cells*, whose number is
bounded as the data grows. Trees are then added in blocks, each built in three steps:

1. One split search over all cells finds the structure of every tree in the block, using the current
   residuals minus the expected contribution of the preceding trees.
2. One aggregation computes the residual sum of every leaf and the overlap (shared row count) of
   every pair of leaves. Its size depends on the number of leaves, not on the data.
3. These statistics determine the standard boosting updates exactly. Each update sets a tree's leaf
   values to the learning rate times their mean residuals, then uses the overlaps to update the
   residual sums of all other leaves without rescanning the rows.

The statistics stay on the executors. Only the resulting splits and leaf values reach the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, pmod

from saleyard.functions.draws import seeded_hash
from saleyard.functions.statistics import GRID_STEPS, quantize
from saleyard.models.branches import Branches
from saleyard.models.features import SMALL_FIT_TASKS, BinnedRows
from saleyard.models.packed_bins import BinPacking
from saleyard.models.split_search import CELLS_PER_BATCH, search_shapes
from saleyard.models.trees import (
    Ensemble,
    TreeStructure,
    Tree,
    count_leaves,
    leaf_indices,
    predictor,
    apply_numpy_udf,
    sum_over_rows,
)
from saleyard.session import materialize

MAX_DEPTH = 10

# Steps 2 and 3 process a block's trees in runs of up to this many leaves: 4 MB of overlap counts.
LEAVES_PER_RUN = 2**MAX_DEPTH

MIN_SUBSAMPLE_BUCKETS = 20

_CODE_BITS = 8

# Up to this many leaves per tree, intersecting branch bitsets is faster than counting leaf codes.
_FEW_LEAVES = 8


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. A lower ``trees_per_search`` fits better but takes more passes.

    With ``subsample`` below 1, rows are randomly assigned to buckets, and each tree samples that
    fraction of the buckets to compute its splits, leaf sizes and values. Without subsampling, all
    structures in a run come from the same rows, and each step picks the one that reduces error most.
    """

    n_trees: int = 1000
    depth: int = 2
    min_leaf_rows: int = 2
    learning_rate: float = 0.1
    subsample: float = 1.0
    trees_per_search: int = 250
    number_bins: int = 128
    seed: int = 1

    def __post_init__(self):
        if (
            min(
                self.n_trees,
                self.min_leaf_rows,
                self.trees_per_search,
                self.number_bins,
            )
            < 1
        ):
            raise ValueError(
                "the numbers of trees, leaf rows and bins must be at least 1"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")
        if not 0.01 <= self.subsample <= 1:
            raise ValueError("subsample must be from 0.01 to 1")
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")

    def samples(self) -> np.ndarray:
        """Return a mask of the buckets each tree is trained on. Rows are bucketed by key hash."""
        fraction = Fraction(self.subsample).limit_denominator(100)
        n_buckets = (
            1
            if fraction == 1
            else fraction.denominator
            * math.ceil(MIN_SUBSAMPLE_BUCKETS / fraction.denominator)
        )
        masks = np.tile(
            np.arange(n_buckets) < int(fraction * n_buckets), (self.n_trees, 1)
        )
        return np.random.default_rng(self.seed).permuted(masks, axis=1)

    def fit(self, rows: BinnedRows) -> Ensemble:
        """Boost from the mean label, checkpointing residuals per block to truncate the lineage."""
        sample_masks = self.samples()
        tree_params = (self.depth, self.min_leaf_rows, self.learning_rate)
        packing = BinPacking(rows.n_bins)
        cells = self._merge_into_cells(rows, packing, sample_masks.shape[1])
        run_size = LEAVES_PER_RUN // 2**self.depth
        trees, gains = [], np.zeros(len(rows.n_bins))
        for block_masks in np.split(
            sample_masks, range(0, self.n_trees, self.trees_per_search)[1:]
        ):
            cells, block_trees = materialize(cells), []
            structures = search_shapes(cells, rows.n_bins, block_masks, *tree_params)
            for i in range(0, len(block_masks), run_size):
                run_trees, gains = self._steps(
                    cells,
                    packing,
                    block_trees,
                    structures[i : i + run_size],
                    block_masks[i : i + run_size],
                    gains,
                )
                block_trees += run_trees
            trees += block_trees
            cells = _compute_residuals(cells, packing, block_trees)
        return Ensemble(rows.mean_label, trees, gains.tolist())

    def _merge_into_cells(
        self, rows: BinnedRows, packing: BinPacking, n_buckets: int
    ) -> DataFrame:
        bucket = pmod(seeded_hash("key", self.seed), n_buckets).alias("lot")
        packed = rows.table.select(packing.pack("bins").alias("bins"), bucket, "label")
        cells = packed.groupBy("bins", "lot").agg(
            count("*").cast("double").alias("weight"),
            quantize(avg("label")).alias("label"),
        )
        # Spark would otherwise coalesce a small table into a single partition.
        n_tasks = rows.task_count(250_000)
        return cells.repartition(n_tasks) if n_tasks <= SMALL_FIT_TASKS else cells

    def _steps(
        self,
        cells: DataFrame,
        packing: BinPacking,
        previous_trees: list[Tree],
        structures: list[TreeStructure],
        sample_masks: np.ndarray,
        gains: np.ndarray,
    ) -> tuple[list[Tree], np.ndarray]:
        """Fit one tree per sample mask in a single pass over the residuals of ``previous_trees``.

        Returns the new trees and a copy of ``gains`` with their split gains added.
        """
        greedy = sample_masks.all()
        structures = list(dict.fromkeys(structures)) if greedy else structures
        offsets = _leaf_offsets(structures)
        learning_rate = self.learning_rate

        def fit_leaf_values(
            overlaps: np.ndarray, sums: np.ndarray
        ) -> tuple[list, np.ndarray]:
            leaf_sizes = np.maximum(overlaps.diagonal(), 1)
            steps = []
            updated_gains = gains.copy()
            for index in range(len(sample_masks)):
                if greedy:
                    index = np.add.reduceat(sums**2 / leaf_sizes, offsets[:-1]).argmax()
                leaves = slice(offsets[index], offsets[index + 1])
                _accumulate_split_gains(
                    structures[index], leaf_sizes[leaves], sums[leaves], updated_gains
                )
                values = learning_rate * sums[leaves] / leaf_sizes[leaves]
                sums -= values @ overlaps[leaves]
                steps.append((index, values))
            return steps, updated_gains

        steps, updated_gains = _aggregate_leaf_statistics(
            cells, packing, previous_trees, structures, sample_masks, fit_leaf_values
        )
        return [
            Tree(structures[index], values) for index, values in steps
        ], updated_gains


def _compute_residuals(
    cells: DataFrame, packing: BinPacking, trees: list[Tree]
) -> DataFrame:
    """Subtract the predictions of ``trees`` from each cell's label."""
    predict = predictor(Ensemble(0.0, trees, []))
    prediction = apply_numpy_udf(lambda bins: predict(packing.unpack(bins)), "bins")
    return cells.withColumn("label", quantize(col("label") - prediction))


def _leaf_offsets(structures: list[TreeStructure]) -> np.ndarray:
    return np.cumsum([0, *map(count_leaves, structures)])


def _aggregate_leaf_statistics(
    cells: DataFrame,
    packing: BinPacking,
    previous_trees: list[Tree],
    structures: list[TreeStructure],
    sample_masks: np.ndarray,
    callback: Callable[[np.ndarray, np.ndarray], tuple],
) -> tuple:
    """Aggregate leaf overlaps and residual sums, then pass them to ``callback`` on an executor.

    The overlap of two leaves is counted on the later tree's subsample.
    """
    leaf_counts = np.diff(_leaf_offsets(structures))
    predict = predictor(Ensemble(0.0, previous_trees, []))
    branches = (
        Branches(structures)
        if sample_masks.all() and leaf_counts.max() <= _FEW_LEAVES
        else None
    )
    n_sums = len(branches) if branches else leaf_counts.sum()
    n_pairs = math.comb(n_sums + 1, 2)

    def aggregate_batch(
        bins: np.ndarray, lot: np.ndarray, weight: np.ndarray, label: np.ndarray
    ):
        x = packing.unpack(bins)
        residual = np.rint((label - predict(x)) * GRID_STEPS) / GRID_STEPS
        if branches:
            return branches.summarize(x, weight, residual)
        leaf_ids = [leaf_indices(structure, x) for structure in structures]
        sample_weights = [
            weight if mask.all() else weight * mask[lot] for mask in sample_masks
        ]
        sums = [
            np.bincount(ids, w * residual, n)
            for ids, w, n in zip(leaf_ids, sample_weights, leaf_counts)
        ]
        return np.concatenate(
            [_shared_rows(leaf_ids, sample_weights, leaf_counts), *sums]
        )

    def finalize(totals: np.ndarray) -> tuple:
        lower = np.zeros((n_sums, n_sums))
        lower[np.tri(n_sums, dtype=bool)] = totals[:n_pairs]
        overlaps = np.maximum(lower, lower.T)
        sums = totals[n_pairs:]
        if branches:
            signs = branches.to_leaves()
            overlaps = signs @ overlaps @ signs.T
            sums = signs @ sums
        return callback(overlaps, sums)

    min_rows = 1 if branches else CELLS_PER_BATCH
    return sum_over_rows(cells, aggregate_batch, n_pairs + n_sums, finalize, min_rows)


def _shared_rows(
    leaf_ids: list[np.ndarray], weights: list[np.ndarray], leaf_counts: np.ndarray
) -> np.ndarray:
    """Return the lower triangle of the leaf overlap matrix, using the later tree's ``weights``.

    A row's leaf ids in several small trees are packed into one code, so one bincount covers them all.
    """
    overlaps = np.zeros((leaf_counts.sum(), leaf_counts.sum()))
    group_size = max(1, int(_CODE_BITS / math.log2(max(2, *leaf_counts))))
    for start in range(0, len(leaf_counts), group_size):
        dims, offset = (
            leaf_counts[start : start + group_size],
            leaf_counts[:start].sum(),
        )
        codes, n_codes = (
            np.ravel_multi_index(leaf_ids[start : start + group_size], dims),
            dims.prod(),
        )
        remaining_trees = zip(leaf_ids[start:], weights[start:], leaf_counts[start:])
        counts = [
            np.bincount(ids * n_codes + codes, w, n * n_codes)
            for ids, w, n in remaining_trees
        ]
        code_to_leaves = np.hstack(
            [np.eye(n)[leaf.ravel()] for n, leaf in zip(dims, np.indices(dims))]
        )
        counts_by_code = np.concatenate(counts).reshape(-1, n_codes)
        overlaps[offset:, offset : offset + dims.sum()] = (
            counts_by_code @ code_to_leaves
        )
    return overlaps[np.tri(len(overlaps), dtype=bool)]


def _accumulate_split_gains(
    node: TreeStructure, leaf_sizes: np.ndarray, sums: np.ndarray, gains: np.ndarray
) -> tuple[float, float]:
    """Add each split's squared error reduction to its feature's entry in ``gains``.

    Returns the node's row count and residual sum.
    """
    if isinstance(node, int):
        return leaf_sizes[node], sums[node]
    n_low, sum_low = _accumulate_split_gains(node.low, leaf_sizes, sums, gains)
    n_high, sum_high = _accumulate_split_gains(node.high, leaf_sizes, sums, gains)
    gains[node.feature] += (
        (sum_low / n_low - sum_high / n_high) ** 2 * n_low * n_high / (n_low + n_high)
    )
    return n_low + n_high, sum_low + sum_high
