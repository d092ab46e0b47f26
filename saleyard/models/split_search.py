"""Histogram-based split search for many trees at once, with one aggregation per tree level."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from saleyard.models.packed_bins import BinPacking
from saleyard.models.trees import TreeStructure, Split, leaf_indices, sum_over_rows

# Maximum histogram entries per aggregation. Exceeding it adds passes but gives the same result.
SUMS_PER_PASS = 2**22

# Minimum batch size, to amortize the cost of filling millions of histogram entries per batch.
CELLS_PER_BATCH = 40_000

_JOINT_CODES = 256

_NO_SPLIT = np.iinfo(np.int32).max


def search_shapes(
    cells: DataFrame,
    n_bins: list[int],
    samples: np.ndarray,
    depth: int,
    min_leaf_rows: int,
    rate: float,
) -> list[TreeStructure]:
    """Find a tree structure for each row of ``samples``, a mask of the buckets to train it on.

    ``cells`` has packed ``bins``, ``lot`` (the sampling bucket), ``weight`` and ``label``. Each
    split minimizes the squared error on the tree's sample, with at least ``min_leaf_rows`` sampled
    rows per child. To avoid repeating earlier trees, their expected contribution is subtracted from
    the labels: for each of their splits, ``rate`` times its effect on that feature's bins.

    The driver receives two effects per split; a task distributes them over the bins. The cumulative
    adjustment, one value per bin, is carried between passes only if a level needs more than one.
    """
    n_trees = len(samples)
    bin_features = np.repeat(np.arange(len(n_bins)), n_bins)
    offsets = np.cumsum([0, *n_bins])
    splits = init_splits(n_trees, depth)
    effects = np.zeros(splits.shape)

    def split_nodes(tree: int, counts: np.ndarray, sums: np.ndarray) -> None:
        gains = split_gains(
            np.array([counts, sums]), offsets, bin_features, min_leaf_rows
        )
        for node in np.flatnonzero(gains.any(axis=1)):
            cut = gains[node].argmax() + 1
            feature = bin_features[cut - 1]
            start, end = offsets[feature : feature + 2]
            splits[tree, len(counts) + node] = feature, cut - start
            n_rows, total = counts[node, start:end].sum(), sums[node, start:end].sum()
            effects[tree, len(counts) + node] = [
                sums[node, child_bins].sum() / counts[node, child_bins].sum()
                - total / n_rows
                for child_bins in (slice(start, cut), slice(cut, end))
            ]

    def split_trees(
        ids: np.ndarray, state_ids: np.ndarray, adjustment: np.ndarray | float, hists
    ):
        # Runs on an executor, with task-local copies of splits and effects.
        for tree, state_id in zip(ids, state_ids):
            counts, sums = hists[state_id]
            split_nodes(tree, counts, sums - counts * adjustment)
            adjustment = adjustment + _distribute_split_effects(
                splits[tree], rate * effects[tree], counts, offsets
            )
        nodes = slice(len(counts), 2 * len(counts))
        return (
            splits[ids, nodes],
            effects[ids, nodes],
            adjustment if ids[-1] + 1 < n_trees else 0.0,
        )

    for level in range(depth):
        nodes, adjustment = slice(2**level, 2 ** (level + 1)), 0.0
        for ids in batch_trees(n_trees, level, len(bin_features)):
            states = np.c_[samples[ids], splits[ids].reshape(len(ids), -1)]
            _, index, state_ids = np.unique(
                states, axis=0, return_index=True, return_inverse=True
            )
            unique_ids = ids[index]
            select_splits = partial(split_trees, ids, state_ids, adjustment)
            splits[ids, nodes], effects[ids, nodes], adjustment = _aggregate_histograms(
                cells,
                offsets,
                samples[unique_ids],
                splits[unique_ids],
                level,
                select_splits,
            )
    return [splits_to_structure(tree, []) for tree in splits.tolist()]


def _distribute_split_effects(
    splits: np.ndarray, effects: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum a tree's split ``effects`` per bin, weighted by each node's fraction of the bin's rows.

    A split affects only its own feature's bins. ``counts`` holds the row counts per node and bin
    at the deepest level; counts for the levels above are rolled up from it.
    """
    levels = [counts]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0][::2] + levels[0][1::2])
    weights = np.vstack(levels) / np.maximum(levels[0], 1)
    adjustment = np.zeros(offsets[-1])
    for (feature, threshold), (low, high), weight in zip(
        splits[1:].tolist(), effects[1:], weights
    ):
        if threshold != _NO_SPLIT:
            start = offsets[feature]
            cut = offsets[feature] + threshold
            end = offsets[feature + 1]
            adjustment[start:cut] += low * weight[start:cut]
            adjustment[cut:end] += high * weight[cut:end]
    return adjustment


def init_splits(n_trees: int, depth: int) -> np.ndarray:
    """Initialize a (feature, threshold) pair per tree and node, with all nodes unsplit.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """
    return np.tile([0, _NO_SPLIT], (n_trees, 2**depth, 1))


def batch_trees(n_trees: int, level: int, n_bins: int) -> Iterator[np.ndarray]:
    """Return batches of tree indices whose histograms for ``level`` are aggregated in one pass."""
    batch_size = max(1, SUMS_PER_PASS // (2 * 2**level * n_bins))
    return map(np.array, batched(range(n_trees), batch_size))


def make_histogram_fn(
    x: np.ndarray, offsets: np.ndarray, level: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that sums row statistics per node and bin, given a tree's splits."""
    n_nodes = 2**level
    aggregate = _make_node_aggregator(x, offsets)

    def build_histogram(splits: np.ndarray, stats: np.ndarray) -> np.ndarray:
        structure = splits_to_structure(splits[:n_nodes].tolist(), leaves := [])
        # Rows in an unsplit node follow the low branch down to the current level.
        nodes = (
            np.array([leaf << (level + 1 - leaf.bit_length()) for leaf in leaves])
            - n_nodes
        )
        return aggregate(nodes.take(leaf_indices(structure, x)), n_nodes, stats)

    return build_histogram


def _make_node_aggregator(
    x: np.ndarray, offsets: np.ndarray
) -> Callable[[np.ndarray, int, np.ndarray], np.ndarray]:
    """Build a function that sums row statistics per node and bin, given each row's node.

    Flags are aggregated only where set; the zero bin is derived by subtracting from the node total.
    """
    is_flag = np.diff(offsets) == 2
    groups = list(_joint_codes(x, offsets, np.flatnonzero(~is_flag)))
    zero_bins = offsets[:-1][is_flag]
    flag_ids, flag_rows = np.divmod(np.flatnonzero(x[is_flag] != 0), x.shape[1])

    def aggregate(node: np.ndarray, n_nodes: int, stats: np.ndarray) -> np.ndarray:
        histogram = np.empty((len(stats), n_nodes, offsets[-1]))
        for code, n_codes, bins, decoder in groups:
            indices = node * n_codes
            indices += code
            for sums, stat in zip(histogram, stats):
                code_sums = np.bincount(indices, stat, n_nodes * n_codes).reshape(
                    n_nodes, -1
                )
                sums[:, bins] = code_sums if decoder is None else code_sums @ decoder
        if len(zero_bins):
            indices = flag_ids + node[flag_rows] * len(zero_bins)
            for sums, stat in zip(histogram, stats):
                flag_sums = np.bincount(
                    indices, stat[flag_rows], n_nodes * len(zero_bins)
                )
                sums[:, zero_bins + 1] = flag_sums.reshape(n_nodes, -1)
                sums[:, zero_bins] = (
                    np.bincount(node, stat, n_nodes)[:, None] - sums[:, zero_bins + 1]
                )
        return histogram

    return aggregate


def _joint_codes(
    x: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> Iterator[tuple]:
    """Combine low-cardinality features into one code per row so they can share a ``bincount``.

    For each feature group, yield the row codes, the number of possible codes, the histogram bin
    indices, and a matrix mapping codes to bins (``None`` for a single-feature group).
    """
    n_bins, groups = np.diff(offsets), []
    for feature in sorted(features, key=n_bins.item):
        if not groups or n_bins[groups[-1]].prod() * n_bins[feature] > _JOINT_CODES:
            groups.append([])
        groups[-1].append(feature)
    for group in groups:
        dims, code, decoder = n_bins[group], x[group[0]].astype(np.intp), None
        for feature in group[1:]:
            code = code * n_bins[feature] + x[feature]
        if len(group) > 1:
            decoder = np.hstack(
                [np.eye(n)[idx.ravel()] for n, idx in zip(dims, np.indices(dims))]
            )
        bins = np.concatenate(
            [np.arange(*offsets[feature : feature + 2]) for feature in group]
        )
        yield code, dims.prod(), bins, decoder


def _root_child_histograms(
    x: np.ndarray, offsets: np.ndarray, roots: np.ndarray, stats: np.ndarray
) -> np.ndarray:
    """Sum ``stats`` per bin for both children of each root split.

    Roots that split on the same feature share one scan. The high child sums the intervals from its
    threshold upward, and the low child is the remainder. The scan skips rows below the lowest
    threshold.
    """
    parent = _make_node_aggregator(x, offsets)(np.zeros(x.shape[1], np.intp), 1, stats)
    (features, thresholds), high = roots.T, np.empty(
        (len(stats), len(roots), offsets[-1])
    )
    for feature in np.unique(features):
        cuts, cut_indices = np.unique(
            thresholds[features == feature], return_inverse=True
        )
        rows = np.flatnonzero(x[feature] >= cuts[0])
        interval = cuts.searchsorted(x[feature, rows], "right") - 1
        sums = _make_node_aggregator(x.take(rows, axis=1), offsets)(
            interval, len(cuts), stats[:, rows]
        )
        high[:, features == feature] = sums[:, ::-1].cumsum(axis=1)[:, -1 - cut_indices]
    return np.stack([parent - high, high], axis=2).swapaxes(0, 1)


def _aggregate_histograms(
    cells: DataFrame,
    offsets: np.ndarray,
    samples: np.ndarray,
    splits: np.ndarray,
    level: int,
    select_splits: Callable[[np.ndarray], tuple],
) -> tuple:
    """Aggregate counts and label sums per tree, node and bin; run ``select_splits`` in a task."""
    shape = (len(samples), 2, 2**level, offsets[-1])
    packing = BinPacking(np.diff(offsets))

    def aggregate(
        bins: np.ndarray, bucket: np.ndarray, weight: np.ndarray, label: np.ndarray
    ):
        x = packing.unpack(bins)
        stats = np.array([weight, weight * label])
        if level == 0:
            bucket_sums = _make_node_aggregator(x, offsets)(
                bucket.astype(np.intp), samples.shape[1], stats
            )
            return (samples @ bucket_sums).swapaxes(0, 1)
        if level == 1 and samples.all():
            return _root_child_histograms(x, offsets, splits[:, 1], stats)
        histograms = np.empty(shape)
        histogram_fn = make_histogram_fn(x, offsets, level)
        for tree, sample in enumerate(samples):
            sampled_stats = (
                stats if sample.all() else stats * sample.astype(float).take(bucket)
            )
            histograms[tree] = histogram_fn(splits[tree], sampled_stats)
        return histograms

    def finalize(sums: np.ndarray) -> tuple:
        return select_splits(sums.reshape(shape))

    return sum_over_rows(cells, aggregate, np.prod(shape), finalize, CELLS_PER_BATCH)


def split_gains(
    histogram: np.ndarray,
    offsets: np.ndarray,
    bin_features: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Compute the squared error reduction from splitting each node just above each bin."""
    cumulative = np.pad(histogram.cumsum(axis=2), [(0, 0), (0, 0), (1, 0)])
    n_low, sum_low = cumulative[..., 1:] - cumulative[..., offsets[bin_features]]
    n_high, sum_high = cumulative[..., offsets[bin_features + 1]] - cumulative[..., 1:]
    is_valid = np.minimum(n_low, n_high) >= min_leaf_rows
    denominator = np.maximum(n_low * n_high * (n_low + n_high), 1)
    return is_valid * (sum_low * n_high - sum_high * n_low) ** 2 / denominator


def splits_to_structure(
    splits: list[list[int]], leaves: list[int], node: int = 1
) -> TreeStructure:
    """Convert one tree's splits to a ``TreeStructure``, appending leaf node IDs to ``leaves``."""
    if node >= len(splits) or splits[node][1] == _NO_SPLIT:
        leaves.append(node)
        return len(leaves) - 1
    children = (
        splits_to_structure(splits, leaves, child) for child in (2 * node, 2 * node + 1)
    )
    return Split(*splits[node], *children)
