"""Regression tree data structures and vectorized evaluation on Arrow batches."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from saleyard.models.sums import sum_over_batches


class Split(NamedTuple):
    """An internal node: rows go to ``high`` if feature >= threshold, otherwise to ``low``."""

    feature: int
    threshold: float
    low: "Split | int"
    high: "Split | int"


# A node is either a split or an integer leaf index. Leaves are numbered from 0, left to right.
TreeStructure = Split | int


class Tree(NamedTuple):
    """A tree structure and each leaf's contribution to the prediction."""

    shape: TreeStructure
    values: np.ndarray


class Ensemble(NamedTuple):
    """Predicts ``base`` plus one leaf value per tree. ``gains`` is loss reduction per feature."""

    base: float
    trees: list[Tree]
    gains: list[float]


def leaf_indices(shape: TreeStructure, x: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row. ``x[f]`` holds feature ``f`` for all rows."""
    index_dtype = np.uint8 if count_leaves(shape) <= 256 else np.uint16

    def traverse(node: TreeStructure) -> np.ndarray:
        if isinstance(node, int):
            return index_dtype(node)
        low = traverse(node.low)
        high_mask = x[node.feature] >= node.threshold
        return low + high_mask.view(np.uint8) * (traverse(node.high) - low)

    return np.full(x.shape[1], traverse(shape), np.intp)


def count_leaves(shape: TreeStructure) -> int:
    """Return the number of leaves. ``shape`` must be a whole tree, not a subtree."""
    return shape + 1 if isinstance(shape, int) else count_leaves(shape.high)


def map_thresholds(
    shape: TreeStructure, convert: Callable[[int, float], float]
) -> TreeStructure:
    """Return the structure with each threshold replaced by ``convert(feature, threshold)``."""
    if isinstance(shape, int):
        return shape
    feature, threshold, low, high = shape
    children = map_thresholds(low, convert), map_thresholds(high, convert)
    return Split(feature, convert(feature, threshold), *children)


def merge_trees_by_structure(trees: Sequence[Tree]) -> list[Tree]:
    """Merge trees with identical structure by summing leaf values, preserving predictions."""
    merged: dict[TreeStructure, np.ndarray] = {}
    for shape, values in trees:
        merged[shape] = merged.get(shape, 0.0) + values
    return [Tree(*item) for item in merged.items()]


def predictor(ensemble: Ensemble) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps an ``(n_features, n_rows)`` matrix to predictions."""
    base = ensemble.base
    trees = merge_trees_by_structure(ensemble.trees)

    def predict(x: np.ndarray) -> np.ndarray:
        total = np.full(x.shape[1], base)
        for shape, values in trees:
            total += values.take(leaf_indices(shape, x))
        return total

    return predict


def apply_numpy_udf(
    func: Callable[[np.ndarray], np.ndarray], inputs: Column | str
) -> Column:
    """Apply a NumPy function to an array or binary column as an Arrow UDF returning doubles."""

    @arrow_udf("double")
    def evaluate(batch: pa.Array) -> pa.Array:
        return pa.array(func(_to_numpy(batch)))

    return evaluate(inputs)


def prediction(ensemble: Ensemble, inputs: Column | str) -> Column:
    """Return the ensemble's prediction for a feature array column."""
    return apply_numpy_udf(predictor(ensemble), inputs)


def predictions(ensemble: Ensemble, variants: Column) -> Column:
    """Return an array of predictions, one per feature array in ``variants``."""
    predict = predictor(ensemble)

    @arrow_udf("array<double>")
    def evaluate(batch: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(batch.offsets, predict(_to_numpy(batch.values)))

    return evaluate(variants)


def sum_over_rows(
    df: DataFrame,
    summarize: Callable[..., np.ndarray],
    size: int,
    finalize: Callable[[np.ndarray], Any] = np.asarray,
    min_rows: int = 1,
) -> Any:
    """Run :func:`sum_over_batches`, passing batch columns to ``summarize`` as NumPy arrays."""
    return sum_over_batches(
        df,
        lambda batch: summarize(*map(_to_numpy, batch.columns)),
        size,
        finalize,
        min_rows,
    )


def to_document(ensemble: Ensemble) -> dict:
    """Convert the ensemble to a JSON-serializable dict."""
    trees = [[shape, values.tolist()] for shape, values in ensemble.trees]
    return ensemble._asdict() | {"trees": trees}


def from_document(document: dict) -> Ensemble:
    """Deserialize an ensemble from the output of :func:`to_document`."""
    trees = [
        Tree(map_thresholds(shape, lambda _, threshold: threshold), np.array(values))
        for shape, values in document["trees"]
    ]
    return Ensemble(document["base"], trees, document["gains"])


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert primitives to a vector and equal-length lists to a ``(length, n_rows)`` matrix.

    Equal-length binary values become an ``(n_rows, width)`` byte matrix.
    """
    if pa.types.is_primitive(column.type):
        return column.to_numpy()
    if column.type in (pa.binary(), pa.large_binary()):
        width = len(column[0].as_py())
        fixed_width = column.cast(pa.binary(width))
        data = fixed_width.buffers()[1].slice(
            fixed_width.offset * width, len(fixed_width) * width
        )
        return np.frombuffer(data, np.uint8).reshape(-1, width)
    return np.ascontiguousarray(column.flatten().to_numpy().reshape(len(column), -1).T)
