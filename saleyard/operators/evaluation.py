"""Model-agnostic evaluation of price estimates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    when,
)
from pyspark.sql.types import NumericType

from saleyard.functions import pricing, statistics
from saleyard.operators.joins import join_null_safe
from saleyard.operators.ordering import number_rows
from saleyard.operators.quantiles import exact_medians, exact_quantiles, approx_quantile
from saleyard.session import materialize

FOLD_METRICS = ("median_abs_error", "median_rel_error", "rmse", "r2")
REGRESSION_METRICS = ("slope", "intercept", "r_squared")
FEATURE_VALUE_KEYS = ["feature", "feature_value"]


@dataclass(frozen=True)
class PriceAxis:
    """A dollar range from ``low`` to ``high``, split into linear or logarithmic bins."""

    low: float = 200.0
    high: float = 500_000.0
    n_bins: int = 25
    logarithmic: bool = True

    def bin_of(self, value: Column) -> Column:
        """Return the zero-based bin index, clamping out-of-range values to the outer bins."""
        if self.logarithmic:
            position = (
                self.n_bins * log(value / self.low) / math.log(self.high / self.low)
            )
        else:
            position = self.n_bins * (value - self.low) / (self.high - self.low)
        return least(greatest(floor(position), lit(0)), lit(self.n_bins - 1)).cast(
            "int"
        )


def compute_fold_metrics(
    scored: DataFrame,
    price_col: str = "price",
    estimate_col: str = "estimate",
    fold_col: str = "fold",
) -> DataFrame:
    """Compute error and estimate-on-price regression metrics per fold, plus a "mean" row.

    ``r2`` is computed on log prices and all other metrics on dollar prices. Scans ``scored`` twice.
    """
    actual = col(price_col)
    predicted = col(estimate_col)
    errors = scored.filter(predicted.isNotNull()).select(
        col(fold_col).cast("string").alias("fold"),
        price_col,
        estimate_col,
        *pricing.error_columns(estimate_col, price_col),
    )
    aggregates = errors.groupBy("fold").agg(
        count("*").alias("n_ads"),
        statistics.rmse(predicted, actual).alias("rmse"),
        statistics.r2(log10(predicted), log10(actual)).alias("r2"),
        *_regression_aggregates(predicted, actual),
    )
    medians = exact_medians(errors, ["fold"], ["abs_error", "rel_error"])
    metric_names = (*FOLD_METRICS, *REGRESSION_METRICS)
    fold_metrics = materialize(
        join_null_safe(aggregates, medians, ["fold"]).select(
            "fold", "n_ads", *metric_names
        )
    )
    mean_metrics = fold_metrics.agg(
        lit("mean"),
        coalesce(F.sum("n_ads"), lit(0)),
        *(avg(name) for name in metric_names),
    )
    return fold_metrics.union(mean_metrics)


def summarize_fit(
    scored: DataFrame, group_by: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Compute row count, ``rmse``, ``slope`` and ``r_squared`` per group, skipping null estimates."""
    price = col("price")
    estimate = col("estimate")
    grouped = scored.filter(estimate.isNotNull()).groupBy(*group_by)
    rmse = statistics.rmse(estimate, price).alias("rmse")
    return grouped.agg(
        count("*").alias(count_col), rmse, *_regression_aggregates(estimate, price)
    ).drop("intercept")


def compute_pooled_fold_metrics(scored: DataFrame, count_col: str) -> DataFrame:
    """Run :func:`summarize_fit` per fold and add an "all" row with the mean RMSE and pooled fit."""
    fold_metrics = materialize(
        summarize_fit(scored, [col("fold").cast("string").alias("fold")], count_col)
    )
    mean_rmse = fold_metrics.agg(avg("rmse")).scalar()
    pooled = summarize_fit(scored, [], count_col).withColumns(
        {"fold": lit("all"), "rmse": mean_rmse}
    )
    return fold_metrics.unionByName(pooled)


def calibration(scored: DataFrame) -> DataFrame:
    """Return one row with the estimate-on-price regression, if defined, and the overestimate rate."""
    price = col("price")
    estimate = col("estimate")
    regression = scored.filter(estimate.isNotNull()).agg(
        count("*").alias("n_ads"),
        *_regression_aggregates(estimate, price),
        statistics.slope_std_error(estimate, price).alias("slope_std_error"),
        avg((estimate > price).cast("int")).alias("share_over"),
    )
    is_defined = (col("n_ads") >= 3) & col("r_squared").isNotNull()
    metric_names = (*REGRESSION_METRICS, "slope_std_error")
    return regression.withColumns(
        {name: when(is_defined, col(name)) for name in metric_names}
    )


def compute_grid_counts(
    scored: DataFrame, axis: PriceAxis, count_col: str
) -> DataFrame:
    """Count rows and overestimates (``n_over``) per non-empty pair of price and estimate bins."""
    bins = (
        axis.bin_of(col(name)).alias(f"{name}_bin") for name in ("price", "estimate")
    )
    return (
        scored.dropna(subset="estimate")
        .groupBy(*bins)
        .agg(count("*").alias(count_col), count_overestimates())
    )


def count_overestimates() -> Column:
    """Return an aggregate expression counting rows whose estimate exceeds the price."""
    return count_if(col("estimate") > col("price")).alias("n_over")


def unpivot_features(
    scored: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format with string values, flooring numeric features first."""

    def cast_to_string(name: str) -> Column:
        is_numeric = isinstance(scored.schema[name].dataType, NumericType)
        return (floor(name) if is_numeric else col(name)).cast("string").alias(name)

    wide_df = scored.select(*id_cols, *map(cast_to_string, features))
    return wide_df.unpivot(list(id_cols), list(features), *FEATURE_VALUE_KEYS)


def median_error_by_feature(
    scored: DataFrame, features: Sequence[str], error_col: str = "rel_error"
) -> DataFrame:
    """Compute ``n_ads`` and the exact ``median_<error_col>`` for each feature value."""
    long_df = unpivot_features(scored, features, [error_col])
    medians = exact_quantiles(
        long_df, FEATURE_VALUE_KEYS, error_col, {f"median_{error_col}": 0.5}
    )
    return medians.withColumnRenamed("n_values", "n_ads")


def approx_median_error_by_feature(
    scored: DataFrame,
    features: Sequence[str],
    rank_error: float,
    error_col: str = "rel_error",
) -> DataFrame:
    """Approximate :func:`median_error_by_feature` using mergeable sketches instead of a sort."""
    grouped = unpivot_features(scored, features, [error_col]).groupBy(
        *FEATURE_VALUE_KEYS
    )
    median = approx_quantile(error_col, 0.5, rank_error)
    return grouped.agg(
        count(error_col).alias("n_ads"), median.alias(f"median_{error_col}")
    )


def rank_by_error(errors: DataFrame, metric_col: str = "median_rel_error") -> DataFrame:
    """Add ``pos``, the one-based rank of each feature's values by descending error."""
    order_by = [desc(metric_col), "feature_value"]
    ranked = number_rows(errors, ["feature"], order_by, start=1).drop("total")
    return ranked.withColumn("pos", col("pos").cast("int"))


def _regression_aggregates(y: Column, x: Column) -> list[Column]:
    return [
        statistics.slope(y, x).alias("slope"),
        statistics.intercept(y, x).alias("intercept"),
        (statistics.correlation(x, y) ** 2).alias("r_squared"),
    ]
