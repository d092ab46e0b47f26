"""Tree model interpretation: feature importances, partial dependence and staged RMSE."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from saleyard.models import trees
from saleyard.models.tree_model import TreeModel
from saleyard.operators.encoding import build_vocabulary
from saleyard.operators.quantiles import exact_quantiles
from saleyard.sources.tables import local_table

GRID_POINTS = 100
GRID_RANGE = {"low": 0.05, "high": 0.95}


def importances(model: TreeModel) -> DataFrame:
    """Return each feature's share of the squared error reduction, with its rank in ``pos``."""
    total_gain = sum(model.ensemble.gains) or 1.0
    scores = zip(
        model.features.names, (gain / total_gain for gain in model.ensemble.gains)
    )
    ranked = sorted(scores, key=lambda item: (-item[1], item[0]))
    return local_table(
        model.vocabulary.sparkSession,
        [(*item, pos) for pos, item in enumerate(ranked, start=1)],
        "feature string, importance double, pos int",
    )


def staged_rmse(model: TreeModel, df: DataFrame) -> list[float]:
    """Compute the RMSE after each tree in one pass. Return ``[]`` if there are no rows or trees."""
    base = model.ensemble.base
    all_trees = model.ensemble.trees

    def sum_squared_errors(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        residual, sums = label - base, [len(label)]
        for structure, leaf_values in all_trees:
            residual -= leaf_values.take(trees.leaf_indices(structure, x))
            sums.append(residual @ residual)
        return np.array(sums)

    input_df = model.look_up(df).select(
        model.inputs, col(model.features.label).cast("double")
    )
    n_rows, *squared_errors = trees.sum_over_rows(
        input_df, sum_squared_errors, len(all_trees) + 1
    )
    return np.sqrt(np.array(squared_errors) / n_rows).tolist() if n_rows else []


class PartialDependence:
    """Mean prediction over a dataset with the target features fixed at given values.

    Scoring every row at every grid point would require a cross join. However, a modified row
    reaches a leaf if and only if the row satisfies the leaf's split conditions on non-target
    features and the grid point satisfies those on the targets. One pass therefore counts the
    matching rows per leaf, and each grid point sums its matching leaves weighted by those counts.
    The result is exact. Target sets that agree on a tree's split features share its counts.
    """

    def __init__(
        self, model: TreeModel, df: DataFrame, target_sets: Sequence[tuple[str, ...]]
    ):
        self._names = model.features.names
        self._base = model.ensemble.base
        merged = trees.merge_trees_by_structure(model.ensemble.trees)
        self._shapes = structures = [tree.shape for tree in merged]
        values = np.concatenate([[], *(tree.values for tree in merged)])
        target_id_sets = [
            frozenset(map(self._names.index, targets)) for targets in target_sets
        ]
        count_specs = []
        count_indices = [[] for _ in target_sets]
        size = 1
        for root in structures:
            features = _split_features(root)
            n_leaves = trees.count_leaves(root)
            offsets = {}
            for indices, targets in zip(count_indices, target_id_sets):
                if (non_targets := features - targets) not in offsets:
                    count_specs.append((root, non_targets))
                    offsets[non_targets], size = size, size + n_leaves
                indices += range(offsets[non_targets], offsets[non_targets] + n_leaves)

        def count_leaf_rows(x: np.ndarray) -> np.ndarray:
            counts = [x.shape[1]]
            for root, feature_ids in count_specs:
                columns = {feature_id: x[feature_id] for feature_id in feature_ids}
                counts += map(
                    np.count_nonzero, _iter_leaf_masks([root], columns, x.shape[1])
                )
            return np.array(counts)

        totals = trees.sum_over_rows(
            model.look_up(df).select(model.inputs), count_leaf_rows, size
        )
        self.n_rows = int(totals[0])
        fractions = totals / max(self.n_rows, 1)
        self._leaf_weights = dict(
            zip(target_sets, (fractions[i] * values for i in count_indices))
        )

    def at(self, targets: tuple[str, ...], levels: Sequence[Column]) -> Column:
        """Return the mean prediction with the targets fixed at the given encoded values."""
        return trees.apply_numpy_udf(self.curve(targets), array(*levels))

    def curve(self, targets: tuple[str, ...]) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function mapping ``(n_targets, n_points)`` encoded values to mean predictions."""
        base = self._base
        structures = self._shapes
        weights = self._leaf_weights[targets]
        target_ids = [self._names.index(name) for name in targets]

        def evaluate(points: np.ndarray) -> np.ndarray:
            masks = _iter_leaf_masks(
                structures, dict(zip(target_ids, points)), points.shape[1]
            )
            return sum(map(np.multiply, weights, masks), np.full(points.shape[1], base))

        return evaluate


def dependence_curves(
    model: TreeModel, df: DataFrame, features: Sequence[str], background_df: DataFrame
) -> DataFrame:
    """Compute each feature's partial dependence over ``background_df``, on a grid from ``df``."""
    dependence = PartialDependence(model, background_df, [(name,) for name in features])
    curves = (
        when(col("feature") == name, dependence.at((name,), [col("level")]))
        for name in features
    )
    return feature_grid(model, df, features).select(
        "feature",
        col("grid_no").cast("int"),
        "value_text",
        "value_number",
        lit(dependence.n_rows).cast("bigint").alias("n_rows"),
        coalesce(*curves).alias("mean_prediction"),
    )


def feature_grid(model: TreeModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build each feature's evaluation grid, with the model's encoded value in ``level``.

    Categorical and low-cardinality numeric features use all their distinct values. Other numeric
    features use evenly spaced points from the 5th to the 95th percentile.
    """
    categorical_cols = [name for name in features if name in model.features.categories]
    points = _numeric_grids(
        df, [name for name in features if name not in categorical_cols]
    )
    grid = local_table(
        df.sparkSession,
        [
            (name, i, None, x, x)
            for name, xs in points.items()
            for i, x in enumerate(xs)
        ],
        "feature string, grid_no bigint, value_text string, value_number double, level double",
    )
    if not categorical_cols:
        return grid
    levels = model.vocabulary.select("feature", "value", "level")
    encoded = build_vocabulary(df, categorical_cols).join(
        levels, ["feature", "value"], "left"
    )
    renamed = encoded.withColumnsRenamed({"code": "grid_no", "value": "value_text"})
    return grid.unionByName(
        renamed.fillna({"level": model.mean_label}), allowMissingColumns=True
    )


def _numeric_grids(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    grids = {}
    for name in columns:
        values = (
            df.select(col(name).cast("double")).dropna().distinct().take(GRID_POINTS)
        )
        grids[name] = sorted(row[0] for row in values)
    high_cardinality = [
        name for name, values in grids.items() if len(values) == GRID_POINTS
    ]
    if high_cardinality:
        long_df = df.unpivot([], high_cardinality, "feature", "value")
        for row in exact_quantiles(long_df, ["feature"], "value", GRID_RANGE).collect():
            grids[row.feature] = np.linspace(row.low, row.high, GRID_POINTS).tolist()
    return grids


def _split_features(node: trees.TreeStructure) -> frozenset[int]:
    if isinstance(node, int):
        return frozenset()
    return _split_features(node.low) | _split_features(node.high) | {node.feature}


def _iter_leaf_masks(
    structures: Collection[trees.TreeStructure],
    columns: Mapping[int, np.ndarray],
    n_rows: int,
) -> Iterator[np.ndarray]:
    """Yield a row mask per leaf, applying only the splits on features in ``columns``."""
    for root in structures:
        yield from _iter_subtree_masks(root, columns, np.ones(n_rows, dtype=bool))


def _iter_subtree_masks(
    node: trees.TreeStructure, columns: Mapping[int, np.ndarray], mask: np.ndarray
) -> Iterator[np.ndarray]:
    if isinstance(node, int):
        yield mask
    elif node.feature in columns:
        is_high = columns[node.feature] >= node.threshold
        yield from _iter_subtree_masks(node.low, columns, mask & ~is_high)
        yield from _iter_subtree_masks(node.high, columns, mask & is_high)
    else:
        yield from _iter_subtree_masks(node.low, columns, mask)
        yield from _iter_subtree_masks(node.high, columns, mask)
