"""Gradient-boosted trees that score PII candidates, fit on a sample and run as a SQL expression."""

import json
from dataclasses import dataclass, replace
from statistics import median_high

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    exists,
    exp,
    explode,
    floor,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from saleyard.llm.model_files import load_fields, save_fields
from saleyard.llm.pii.candidates import KINDS, MAX_FEATURE, features, find_candidates
from saleyard.llm.pii.examples import generate_examples
from saleyard.llm.spans import let
from saleyard.session import materialize

_THRESHOLD_STEPS = 100
_MIN_GAIN = 0.1
_NODE_FIELDS = ("feature", "at_most", "low", "high", "value")
_TREES_SCHEMA = (
    "array<array<struct<feature int, at_most int, low int, high int, value double>>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Boosting hyperparameters and the maximum number of training candidates.

    Thresholds are tuned on all candidates from the held-out texts, where one false negative costs
    as much as ``miss_cost`` false positives.
    """

    n_trees: int = 20
    depth: int = 6
    rate: float = 0.4
    max_candidates: int = 50_000
    held_out_percent: int = 25
    miss_cost: float = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with per-kind thresholds. Trees are node lists; leaves link to themselves."""

    trees: list[list[dict]]
    depth: int
    thresholds: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanModel":
        """Load the latest model version from ``path``."""
        return cls(**load_fields(spark, path))

    def save(self, spark: SparkSession, path: str) -> str:
        """Save this model as the latest version at ``path``."""
        return save_fields(spark, path, vars(self))

    def probability(self, feature_vector: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""

        def predict_tree(tree: Column, vector: Column) -> Column:
            def next_node(node: Column, _: Column) -> Column:
                is_left = vector[node["feature"]] <= node["at_most"]
                return tree[when(is_left, node["low"]).otherwise(node["high"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], next_node)[
                "value"
            ]

        def predict_margin(vector: Column) -> Column:
            trees = from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA)
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, vector)
            )

        return 1 / (1 + exp(-let(feature_vector, predict_margin)))

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a candidate of this kind is redacted."""
        kinds, values = zip(*self.thresholds.items())
        return map_from_arrays(lit(list(kinds)), lit(list(values)))[kind]


def default_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic examples. Labeled texts from the target corpus work better."""
    return fit_span_model(materialize(generate_examples(spark)))


def fit_span_model(
    labeled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SpanModel:
    """Fit a model on ``text`` and its labeled ``spans`` (``start``, ``end`` and ``kind``).

    A candidate is positive if it exactly matches a labeled span. Each kind gets the threshold with
    the lowest cost on the held-out texts, using the median to break ties.
    """
    match = col("match")
    matches_df = labeled_df.select(
        "text", "spans", explode(find_candidates(col("text"))).alias("match")
    )

    def is_exact_match(span: Column) -> Column:
        same_offsets = (span["start"] == match["start"]) & (span["end"] == match["end"])
        return same_offsets & (span["kind"] == match["kind"])

    candidates_df = materialize(
        matches_df.filter(~match["strict"]).select(
            match["kind"].alias("kind"),
            features(match).alias("numbers"),
            coalesce(exists("spans", is_exact_match), lit(False))
            .cast("int")
            .alias("label"),
            xxhash64("text").alias("draw"),
        )
    )
    is_held_out = pmod("draw", 100) < config.held_out_percent
    train_df = candidates_df.filter(~is_held_out).orderBy("draw", "numbers", "label")
    sample = train_df.select("numbers", "label").take(config.max_candidates)
    if not sample:
        raise ValueError("the marked texts hold no candidates to learn from")
    model = SpanModel(
        _fit_boosted_trees(*map(np.array, zip(*sample)), config), config.depth, {}
    )

    score_bin = floor(model.probability(col("numbers")) * _THRESHOLD_STEPS).alias(
        "step"
    )
    counts = (
        candidates_df.filter(is_held_out)
        .groupBy("kind", score_bin, "label")
        .count()
        .collect()
    )
    thresholds = {
        kind: _min_cost_threshold(
            [row[1:] for row in counts if row.kind == kind], config
        )
        for kind in KINDS
    }
    return replace(model, thresholds=thresholds)


def _fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, config: TrainingConfig
) -> list[list[dict]]:
    """Fit gradient-boosted trees with logistic loss, taking a Newton step in each leaf."""
    margins, trees = np.zeros(len(y)), []
    for _ in range(config.n_trees):
        p = 1 / (1 + np.exp(-margins))
        residuals, hessians, nodes, queue = (
            y - p,
            p * (1 - p),
            [],
            [(np.arange(len(y)), 0)],
        )
        for node_id, (rows, depth) in enumerate(queue):
            split = depth < config.depth and _best_split(
                x[rows], residuals[rows], hessians[rows]
            )
            if split:
                is_left = x[rows, split[0]] <= split[1]
                nodes.append((*split, len(queue), len(queue) + 1, 0.0))
                queue += [(rows[is_left], depth + 1), (rows[~is_left], depth + 1)]
            else:
                leaf_value = round(
                    config.rate * residuals[rows].sum() / (hessians[rows].sum() + 1), 6
                )
                nodes.append((0, 0, node_id, node_id, leaf_value))
                margins[rows] += leaf_value
        trees.append([dict(zip(_NODE_FIELDS, node)) for node in nodes])
    return trees


def _best_split(
    x: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the best (feature, inclusive left bound), or None if no gain exceeds ``_MIN_GAIN``."""
    n_features, n_values = x.shape[1], MAX_FEATURE + 1
    bin_idx = (x + np.arange(n_features) * n_values).ravel()
    g, h = (
        np.bincount(bin_idx, weights.repeat(n_features), n_features * n_values)
        .reshape(n_features, n_values)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    scores = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
    return (
        divmod(int(scores.argmax()), n_values)
        if scores.max() > scores[0, -1] + _MIN_GAIN
        else None
    )


def _min_cost_threshold(
    counts: list[tuple[int, int, int]], config: TrainingConfig
) -> float:
    def compute_cost(cutoff: int) -> float:
        false_negatives = sum(
            n for score_bin, label, n in counts if label and score_bin < cutoff
        )
        false_positives = sum(
            n for score_bin, label, n in counts if not label and score_bin >= cutoff
        )
        return config.miss_cost * false_negatives + false_positives

    costs = {cutoff: compute_cost(cutoff) for cutoff in range(1, _THRESHOLD_STEPS)}
    min_cost = min(costs.values())
    return (
        median_high(cutoff for cutoff in costs if costs[cutoff] == min_cost)
        / _THRESHOLD_STEPS
    )
