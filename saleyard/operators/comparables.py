"""Baseline for price models: the out-of-fold median price of comparable ads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from saleyard.functions import pricing
from saleyard.operators.joins import fits_broadcast, lookup_join
from saleyard.operators.quantiles import exact_quantiles
from saleyard.session import materialize


def estimate_from_comparables(
    ads: DataFrame, n_folds: int = 3, match_cols: Sequence[str] = ("breed", "gender")
) -> DataFrame:
    """Add ``basis``, ``n_comparables``, ``estimate``, errors and verdict to ads with a ``fold``.

    Comparables are ads in other folds that match on ``match_cols``, falling back to all ads in
    other folds. To avoid a pairwise self-join, one median is computed per group and fold and joined
    back. Ads with no comparables are dropped. ``ads`` is scanned twice.
    """
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    prices = (
        ads.groupBy(*match_cols, "fold", "price")
        .count()
        .withColumn("fold", explode(other_folds))
        .withColumn("alike", explode(lit([True, False])))
        .withColumns({name: when(col("alike"), col(name)) for name in match_cols})
    )
    group_keys = ["alike", *match_cols, "fold"]
    medians = materialize(
        exact_quantiles(prices, group_keys, "price", {"estimate": 0.5}, "count")
    )
    can_broadcast = fits_broadcast(medians)

    def build_estimate(basis: str) -> Column:
        n_comparables = col("n_values").alias("n_comparables")
        return struct(lit(basis).alias("basis"), n_comparables, "estimate")

    group_estimate = build_estimate("_".join(match_cols))
    group_medians = medians.filter("alike").select(
        *match_cols, "fold", group_estimate.alias("near")
    )
    fallback = medians.filter("not alike").select(
        "fold", build_estimate("all").alias("wide")
    )
    joined = lookup_join(ads, group_medians, [*match_cols, "fold"], small=can_broadcast)
    # ``fallback`` has one row per fold, so it is always safe to broadcast.
    joined = joined.join(broadcast(fallback), "fold").withColumn(
        "best", coalesce("near", "wide")
    )
    estimated = joined.select(*ads.columns, "best.*")
    return estimated.select(
        "*", *pricing.error_columns(), pricing.verdict().alias("verdict")
    )
