"""Feature encoding and binning for the tree learners.

Every feature is encoded as a numeric *level*. Numeric features keep their value. Categorical
features are target-encoded with their mean label, so a single threshold can separate low-priced
from high-priced categories at any cardinality. Levels are then discretized into *bins*: one per
category, and one per distinct numeric value unless that exceeds the learner's numeric bin limit.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    nanvl,
    struct,
)

from saleyard.functions.draws import uniform_hash
from saleyard.functions.statistics import quantize
from saleyard.operators.ordering import with_running_total, top_n_per_group

# Target encoding smoothing: the weight of the global mean, in rows.
PRIOR_ROWS = 5

# Maximum relative jitter added to levels, so categories with equal means can still be split.
TIE_BREAK = 1e-9

# Small fits still use this many tasks, provided each has enough rows to justify its overhead.
SMALL_FIT_TASKS = 8
MIN_ROWS_PER_TASK = 6_000


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. ``key`` identifies a row; flags are 0 or 1 and never null."""

    key: str
    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @property
    def binned(self) -> tuple[str, ...]:
        """Features that require binning. Flag values are already bin indices."""
        return (*self.numbers, *self.categories)

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, ordered by their index in the trees."""
        return (*self.binned, *self.flags)


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data with a ``key``, a ``bins`` array and a mean-centered ``label``."""

    table: DataFrame
    n_bins: list[int]
    n_rows: int
    mean_label: float

    def task_count(self, max_rows_per_task: int) -> int:
        """Return the number of tasks to use, given a limit of ``max_rows_per_task``."""
        min_tasks = min(SMALL_FIT_TASKS, self.n_rows // MIN_ROWS_PER_TASK)
        return max(min_tasks, math.ceil(self.n_rows / max_rows_per_task))


def value_counts(df: DataFrame, features: FeatureSet, *group_cols: str) -> DataFrame:
    """Compute ``n_rows`` and label ``total`` per ``feature`` and ``value`` or numeric ``level``.

    Unlabeled rows contribute their values but are not counted. ``group_cols`` adds grouping keys.
    """

    def to_struct(name: str, value: Column, level: Column) -> Column:
        return struct(
            lit(name).alias("feature"), value.alias("value"), level.alias("level")
        )

    entries = array(
        *(to_struct(name, lit(None), numeric_level(name)) for name in features.numbers),
        *(
            to_struct(name, col(name), lit(None).cast("double"))
            for name in features.categories
        ),
    )
    return (
        df.select(
            *group_cols, inline(entries), quantize(col(features.label)).alias("label")
        )
        .groupBy(*group_cols, "feature", "value", "level")
        .agg(
            count("label").alias("n_rows"),
            coalesce(F.sum("label"), lit(0)).alias("total"),
        )
    )


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """Merge per-group :func:`value_counts` into overall totals."""
    sums = (F.sum(name).alias(name) for name in ("n_rows", "total"))
    return counts.groupBy("feature", "value", "level").agg(*sums)


def category_levels(counts: DataFrame, mean_label: float) -> DataFrame:
    """Target-encode categories from :func:`value_counts` as ``(feature, value, n_rows, level)``."""
    smoothed_mean = (col("total") + PRIOR_ROWS * mean_label) / (
        col("n_rows") + PRIOR_ROWS
    )
    level = smoothed_mean + (1 + F.abs(smoothed_mean)) * TIE_BREAK * uniform_hash(
        "value", 0
    )
    return counts.dropna(subset="value").select(
        "feature", "value", "n_rows", level.alias("level")
    )


def numeric_level(col_name: str) -> Column:
    """Cast a numeric column to double, mapping null and NaN to negative infinity."""
    neg_inf = lit(-math.inf)
    return nanvl(coalesce(col(col_name).cast("double"), neg_inf), neg_inf)


def bin_edges(
    counts: DataFrame, features: FeatureSet, vocabulary: DataFrame, max_bins: int
) -> list[list[float]]:
    """Compute each feature's inner bin edges from materialized :func:`value_counts`.

    The edges are the minimum level of every bin except the first. Numeric features with more than
    ``max_bins`` distinct values get approximately equal-frequency bins.
    """
    has_labels = col("n_rows") > 0
    numeric_counts = counts.filter(has_labels & col("level").isNotNull())
    lowest_levels = top_n_per_group(
        numeric_counts, ["feature"], ["level"], max_bins + 1
    )
    levels = lowest_levels.unionByName(
        vocabulary.filter(has_labels), allowMissingColumns=True
    )
    bounds = _levels_by_feature(levels)
    if over_limit := [
        name for name in features.numbers if len(bounds.get(name, [])) > max_bins
    ]:
        over_limit_counts = numeric_counts.filter(col("feature").isin(over_limit))
        ranked = with_running_total(
            over_limit_counts, ["feature"], ["level"], col("n_rows")
        )
        mid_quantile = (col("before") + col("n_rows") / 2) / col("total")
        bins = ranked.groupBy("feature", floor(mid_quantile * max_bins))
        bounds |= _levels_by_feature(bins.agg(F.min("level").alias("level")))
    inner = (
        [edge for edge in bounds.get(name, [])[1:] if edge < math.inf]
        for name in features.binned
    )
    # Binning requires at least one edge, so constant features get an unreachable sentinel.
    return [edges or [sys.float_info.max] for edges in inner] + [[1.0]] * len(
        features.flags
    )


def bin_rows(
    df: DataFrame, features: FeatureSet, levels: list[Column], edges: list[list[float]]
) -> DataFrame:
    """Bucketize the encoded features and combine them with the flags in a ``bins`` array column."""
    input_cols = [f"_level_{i}" for i in range(len(levels))]
    output_cols = [f"_bin_{i}" for i in range(len(levels))]
    splits = [[-math.inf, *inner, math.inf] for inner in edges[: len(levels)]]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=input_cols, outputCols=output_cols
    )
    binned_df = bucketizer.transform(df.withColumns(dict(zip(input_cols, levels))))
    return binned_df.withColumn(
        "bins", array(*output_cols, *features.flags).cast("array<int>")
    )


def _levels_by_feature(df: DataFrame) -> dict[str, list[float]]:
    levels: dict[str, list[float]] = {}
    for feature, level in sorted(set(df.select("feature", "level").collect())):
        levels.setdefault(feature, []).append(level)
    return levels
