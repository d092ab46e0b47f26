"""Exact and approximate quantiles per group.

Spark's built-in ``median`` and ``percentile`` hold all distinct values of a group in one buffer.
The exact quantiles here compute value counts, then locate ranks with a distributed running total.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, percentile_approx, when

from saleyard.operators.ordering import with_running_total


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``n_values`` and one linearly interpolated quantile per named probability, by group.

    Nulls are ignored. ``weight_col`` optionally names a column of frequency weights.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.sum(weight_col or lit(1)).alias("_n"))
    )
    ranks = {
        name: (col("total") - 1) * probability
        for name, probability in probabilities.items()
    }
    adjacent_ranks = [
        round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)
    ]
    ranked = with_running_total(
        value_counts, group_by, [value_col], col("_n"), only_at=adjacent_ranks
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col(value_col).cast("double")))

    def interpolate_quantile(rank: Column) -> Column:
        low = get_value_at_rank(floor(rank))
        high = get_value_at_rank(ceil(rank))
        return low + (high - low) * F.max(rank - floor(rank))

    return ranked.groupBy(*group_by).agg(
        F.max("total").alias("n_values"),
        *(interpolate_quantile(rank).alias(name) for name, rank in ranks.items()),
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute each value column's exact median per group as ``median_<column>``, in a single sort."""
    long_df = df.unpivot(list(group_by), list(value_cols), "_column", "_value")
    medians = exact_quantiles(
        long_df, [*group_by, "_column"], "_value", {"_median": 0.5}
    )
    return medians.groupBy(*group_by).agg(
        *(
            F.max(when(col("_column") == name, col("_median"))).alias(f"median_{name}")
            for name in value_cols
        )
    )


def approx_quantile(
    value_col: str, probability: float | list[float], rank_error: float
) -> Column:
    """Return an approximate quantile aggregate with a relative rank error of at most ``rank_error``."""
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    # Reserve most of the error budget for integer rank rounding in merged sketches.
    return percentile_approx(value_col, probability, math.ceil(10 / rank_error))
