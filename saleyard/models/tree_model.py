"""Fit, score and persist a tree model with its features and category vocabulary."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, transform, when

from saleyard.functions.statistics import quantize
from saleyard.models import trees
from saleyard.models.boosting import Boosting
from saleyard.models.features import (
    BinnedRows,
    FeatureSet,
    bin_edges,
    bin_rows,
    category_levels,
    numeric_level,
    value_counts,
)
from saleyard.models.forest import Forest
from saleyard.operators.encoding import assign_codes, encode
from saleyard.operators.joins import fits_broadcast
from saleyard.session import materialize
from saleyard.sources import outputs

Learner = Boosting | Forest

# Feature overrides: a constant or expression for numeric features, a constant for categorical ones.
Variant = Mapping[str, Column | float | str]

AD_FEATURES = FeatureSet(
    "id", "logprice", ("age", "inches"), ("gender", "color", "breed")
)


@dataclass(frozen=True)
class TreeModel:
    """Scores any DataFrame that has the feature columns. Predicts null if fitted on no rows.

    The vocabulary maps each category to its target encoding (``level``). It stays a DataFrame
    because free-text features such as color have unbounded cardinality; ``small_vocabulary``
    records whether it was measured to be small enough to broadcast.
    """

    features: FeatureSet
    vocabulary: DataFrame
    small_vocabulary: bool
    n_rows: int
    ensemble: trees.Ensemble

    @property
    def mean_label(self) -> float:
        """The mean training label, used as the ensemble's base prediction."""
        return self.ensemble.base

    @cached_property
    def levels(self) -> list[Column]:
        """The encoded numeric and categorical features, for the output of :meth:`look_up`.

        Unseen categories fall back to the mean label.
        """
        default_level = lit(self.mean_label)
        return [
            *(numeric_level(name) for name in self.features.numbers),
            *(
                coalesce(f"{name}_level", default_level)
                for name in self.features.categories
            ),
        ]

    @cached_property
    def inputs(self) -> Column:
        """The feature vector: encoded features and flags in a single array column."""
        return array(*self.levels, *self.features.flags).alias("inputs")

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``<category>_level`` per categorical feature; null for values unseen in training."""
        train_vocab = self.vocabulary.filter(col("n_rows") > 0)
        return encode(
            df, train_vocab, self.features.categories, "level", self.small_vocabulary
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and an ``unseen`` flag for rows with a category unseen in training."""
        predicted = (
            trees.prediction(self.ensemble, self.inputs) if self.n_rows else lit(None)
        )
        return self._with_result(df, "prediction", predicted.cast("double"))

    def score_variants(self, df: DataFrame, variants: Sequence[Variant]) -> DataFrame:
        """Like :meth:`score`, but add a ``predictions`` array with one element per variant.

        The row count is unchanged. A variant that sets an unseen category gets a null prediction.
        """
        categories = self.features.categories
        overrides = [
            value for v in variants for name, value in v.items() if name in categories
        ]
        train_vocab = self.vocabulary.filter(
            col("value").isin(overrides) & (col("n_rows") > 0)
        )
        known_levels = {
            (row.feature, row.value): row.level for row in train_vocab.collect()
        }

        inputs, unseen_indices = [], []
        for index, variant in enumerate(variants):
            levels = dict(zip(self.features.binned, self.levels))
            for name, value in variant.items():
                if name not in categories:
                    levels[name] = lit(value)
                elif (name, value) in known_levels:
                    levels[name] = lit(known_levels[name, value])
                else:
                    unseen_indices.append(index)
            inputs.append(array(*levels.values(), *self.features.flags))
        predicted = trees.predictions(self.ensemble, array(*inputs))
        masked = transform(
            predicted, lambda x, index: when(~index.isin(unseen_indices), x)
        )
        return self._with_result(df, "predictions", masked)

    def write(self, directory: str) -> None:
        """Write the vocabulary, with alphabetical codes, and ``model.json`` to a new directory."""
        assign_codes(self.vocabulary.drop("code")).write.parquet(
            f"{directory}/vocabulary"
        )
        metadata = {
            "features": asdict(self.features),
            "small_vocabulary": self.small_vocabulary,
            "n_rows": self.n_rows,
            "ensemble": trees.to_document(self.ensemble),
        }
        outputs.write_json(
            self.vocabulary.sparkSession, f"{directory}/model.json", metadata
        )

    def save(self, path: str, source: str | None = None) -> str:
        """Replace the model at ``path``. If interrupted, the previous version stays in use."""
        return outputs.replace(self.vocabulary.sparkSession, path, self.write, source)

    def _with_result(self, df: DataFrame, output_col: str, result: Column) -> DataFrame:
        level_cols = [f"{category}_level" for category in self.features.categories]
        unseen = reduce(operator.or_, map(isnull, level_cols))
        return (
            self.look_up(df)
            .withColumns({"unseen": unseen, output_col: result})
            .drop(*level_cols)
        )


def read_model(spark: SparkSession, directory: str) -> TreeModel:
    """Read a model from a directory written by :meth:`TreeModel.write`."""
    metadata = outputs.read_json(spark, f"{directory}/model.json")
    columns = {
        role: names if isinstance(names, str) else tuple(names)
        for role, names in metadata["features"].items()
    }
    return TreeModel(
        features=FeatureSet(**columns),
        vocabulary=spark.read.parquet(f"{directory}/vocabulary"),
        small_vocabulary=metadata["small_vocabulary"],
        n_rows=metadata["n_rows"],
        ensemble=trees.from_document(metadata["ensemble"]),
    )


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load the latest model version saved at ``path``."""
    return read_model(spark, outputs.require_latest_version(spark, path))


def fit_model(
    df: DataFrame,
    features: FeatureSet = AD_FEATURES,
    learner: Learner = Boosting(),
    also_encode: DataFrame | None = None,
) -> TreeModel:
    """Fit a tree model on the labeled rows. ``df`` is scanned twice, so materialize it first.

    Categories in ``also_encode`` are added to the vocabulary but do not affect training.
    """
    vocab_df = df.dropna(subset=features.label)
    if also_encode is not None:
        vocab_df = df.unionByName(
            also_encode.select(*features.categories), allowMissingColumns=True
        )
    return fit_counted(df, value_counts(vocab_df, features), features, learner)


def fit_counted(
    df: DataFrame, counts: DataFrame, features: FeatureSet, learner: Learner
) -> TreeModel:
    """Like :func:`fit_model`, but use precomputed ``value_counts`` to scan ``df`` only once."""
    df = df.dropna(subset=features.label)
    counts = materialize(counts)
    model = _fit_baseline(counts, features)
    if model.n_rows == 0:
        return model

    edges = bin_edges(counts, features, model.vocabulary, learner.number_bins)
    binned_df = bin_rows(model.look_up(df), features, model.levels, edges).select(
        col(features.key).alias("key"),
        "bins",
        quantize(col(features.label) - model.mean_label).alias("label"),
    )
    n_bins = [len(inner_edges) + 1 for inner_edges in edges]
    ensemble = learner.fit(
        BinnedRows(binned_df, n_bins, model.n_rows, model.mean_label)
    )

    def get_lower_edge(feature: int, bin_index: int) -> float:
        return edges[feature][bin_index - 1]

    remapped_trees = [
        trees.Tree(trees.map_thresholds(shape, get_lower_edge), values)
        for shape, values in ensemble.trees
    ]
    return replace(model, ensemble=ensemble._replace(trees=remapped_trees))


def _fit_baseline(counts: DataFrame, features: FeatureSet) -> TreeModel:
    """Fit the vocabulary and return a model with no trees that predicts the mean label."""
    first_feature_counts = counts.filter(col("feature") == features.binned[0])
    n_rows, label_sum = first_feature_counts.agg(
        F.sum("n_rows"), F.sum("total")
    ).first()
    mean_label = label_sum / n_rows if n_rows else 0.0
    vocabulary = category_levels(counts, mean_label)
    ensemble = trees.Ensemble(mean_label, [], [0.0] * len(features.names))
    return TreeModel(
        features, vocabulary, fits_broadcast(vocabulary), n_rows or 0, ensemble
    )
