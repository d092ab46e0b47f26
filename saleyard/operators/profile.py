"""Descriptive statistics for summary tables, scatter plots and histograms."""

import math
from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    covar_samp,
    exp,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    log10,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from saleyard.functions import statistics
from saleyard.operators.joins import lookup_join
from saleyard.operators.quantiles import exact_quantiles
from saleyard.session import materialize
from saleyard.sources.tables import local_table

MIN_DENSITY = 1e-12


def summarize_groups(
    df: DataFrame, group_by: Sequence[str], value: str, *extra: Column
) -> DataFrame:
    """Compute ``n_rows`` and a column's min, max, mean, stddev and exact median per non-null group.

    ``extra`` holds additional aggregate expressions. Scans ``df`` twice.
    """
    aggregates = df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        avg(value).alias(f"mean_{value}"),
        stddev_samp(value).alias(f"stddev_{value}"),
        *extra,
    )
    medians = exact_quantiles(df, group_by, value, {f"median_{value}": 0.5}).drop(
        "n_values"
    )
    return aggregates.join(medians, list(group_by), "left")


def compute_pairwise_stats(
    df: DataFrame, group_col: str, columns: Sequence[str], count: str
) -> DataFrame:
    """Compute means, covariance and correlation per group and column pair, where both are non-null."""
    pairs = df.select(
        group_col, _column_pairs(columns, lambda name: col(name).cast("double"))
    )
    both_non_null = col("x").isNotNull() & col("y").isNotNull()
    x = when(both_non_null, col("x"))
    y = when(both_non_null, col("y"))
    return pairs.groupBy(group_col, "x_name", "y_name").agg(
        F.count(x).alias(count),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        covar_samp(x, y).alias("covariance"),
        statistics.correlation(x, y).alias("correlation"),
    )


def compute_pairwise_bins(
    df: DataFrame, group_col: str, columns: Sequence[str], count: str, n_bins: int = 10
) -> DataFrame:
    """Compute 2D histograms per group and column pair. Groups share bin edges. Scans ``df`` twice."""
    ranges = _value_ranges(df, columns)

    def get_bin_index(name: str) -> Column:
        low, high = ranges.get(name, (0.0, 0.0))
        return _equal_width_bin(col(name), lit(low), lit(high), lit(n_bins))

    pairs = df.select(group_col, _column_pairs(columns, get_bin_index))
    bin_pairs = pairs.dropna(subset=["x", "y"]).withColumnsRenamed(
        {"x": "x_bin", "y": "y_bin"}
    )
    return bin_pairs.groupBy(*bin_pairs.columns).agg(F.count("*").alias(count))


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Compute equal-width histograms with cumulative counts and empty bins. Scans ``df`` twice."""
    histogram_keys = ["column_name", "n_bins"]
    bin_specs = local_table(
        df.sparkSession,
        [
            (name, n, *bounds)
            for name, bounds in _value_ranges(df, columns).items()
            for n in bin_counts
        ],
        "column_name string, n_bins int, low double, high double",
    )
    low, high, n_bins, bin_no = (
        col(name) for name in ("low", "high", "n_bins", "bin_no")
    )
    counts = (
        _unpivot_columns(df, [], columns)
        .join(broadcast(bin_specs), "column_name")
        .groupBy(
            *histogram_keys,
            _equal_width_bin(col("value"), low, high, n_bins).alias("bin_no"),
        )
        .agg(F.count("*").alias("n_ads"))
    )
    all_bins = bin_specs.withColumn("bin_no", explode(sequence(lit(0), n_bins - 1)))
    dense_counts = all_bins.join(counts, [*histogram_keys, "bin_no"], "left").fillna(
        {"n_ads": 0}
    )
    return dense_counts.select(
        *histogram_keys,
        "bin_no",
        (low + bin_no * (high - low) / n_bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / n_bins).alias("bin_high"),
        "n_ads",
        F.sum("n_ads")
        .over(Window.partitionBy(*histogram_keys).orderBy(bin_no))
        .alias("n_cumulative"),
    )


def estimate_densities(
    df: DataFrame, group_col: str, columns: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group and column, using Scott's bandwidth.

    Values are pre-aggregated into counts, so the kernel is evaluated once per distinct value and
    grid point. Scans ``df`` twice.
    """
    curve_keys = [group_col, "column_name"]
    value = col("value")
    bandwidth = col("bandwidth")
    long_df = _unpivot_columns(df, [group_col], columns)
    curve_params = long_df.groupBy(*curve_keys).agg(
        F.count("*").alias("n"),
        (stddev_samp(value) * F.count("*") ** -0.2).alias("bandwidth"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    curve_params = materialize(curve_params.filter(col("low") < col("high")))
    start = col("low") - 3 * bandwidth
    end = col("high") + 3 * bandwidth
    distance = (col("x") - value) / bandwidth
    kernel = exp(-distance * distance / 2) / (bandwidth * math.sqrt(math.tau))
    density = F.sum(kernel * col("count") / col("n"))
    return (
        lookup_join(
            long_df.groupBy(*curve_keys, "value").count(),
            curve_params,
            curve_keys,
            "inner",
        )
        .withColumn("grid_no", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", start + col("grid_no") * (end - start) / (n_points - 1))
        .groupBy(*curve_keys, "grid_no", "x", "bandwidth")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def summarize_prices_by_term(
    ads: DataFrame, matches: dict[str, Column], terms: Sequence[str]
) -> DataFrame:
    """Compute price statistics per term, with one struct column per matching method.

    ``matches`` maps each method to an array of an ad's distinct terms. The structs hold ``n_with``,
    ``n_without``, ``mean_logprice_with``, ``mean_logprice_without`` and ``median_price_with``.
    """
    # Append a null term to every ad to get overall totals, used to derive the "without" statistics.
    term_arrays = (
        array_append(matched_terms, lit(None)).alias(method)
        for method, matched_terms in matches.items()
    )
    price_counts = materialize(
        ads.select("price", *term_arrays)
        .unpivot("price", list(matches), "way", "terms")
        .select("way", explode("terms").alias("term"), "price")
        .groupBy("way", "term", "price")
        .count()
    )
    # Sum as decimals so that subtracting two large sums is exact.
    weighted_log_price = log10("price").cast("decimal(16, 14)") * col("count")
    sums = price_counts.groupBy("way", "term").agg(
        F.sum("count").alias("n"), F.sum(weighted_log_price).alias("sum")
    )
    totals = (
        sums.filter(col("term").isNull()).drop("term").toDF("way", "n_all", "sum_all")
    )
    medians = exact_quantiles(
        price_counts, ["way", "term"], "price", {"median_price_with": 0.5}, "count"
    )
    n_with = coalesce("n", lit(0))
    n_without = coalesce("n_all", lit(0)) - n_with
    sum_without = col("sum_all") - coalesce("sum", lit(0))
    price_stats = struct(
        n_with.alias("n_with"),
        n_without.alias("n_without"),
        try_divide(col("sum").cast("double"), n_with).alias("mean_logprice_with"),
        try_divide(sum_without.cast("double"), n_without).alias(
            "mean_logprice_without"
        ),
        "median_price_with",
    )
    return (
        local_table(
            ads.sparkSession, product(matches, set(terms)), "way string, term string"
        )
        .join(sums, ["way", "term"], "left")
        .join(medians, ["way", "term"], "left")
        .join(totals, "way", "left")
        .groupBy("term")
        .agg(
            *(
                F.max(when(col("way") == method, price_stats)).alias(method)
                for method in matches
            )
        )
    )


def estimate_distinct_counts(
    df: DataFrame, group_col: str, columns: dict[str, str], lg_k: int = 14
) -> DataFrame:
    """Compute row counts and approximate distinct counts per group, plus an ``is_total`` row.

    ``columns`` maps output names to input columns. The total merges the groups' HyperLogLog
    sketches, whose standard error is 1.04 / sqrt(2 ** lg_k), or 0.8% by default.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), lg_k)

    sketches = materialize(
        df.groupBy(group_col).agg(
            F.count("*").alias("n_rows"),
            *(build_sketch(column).alias(name) for name, column in columns.items()),
        )
    )
    total = sketches.agg(
        lit(True).alias("is_total"),
        lit("").alias(group_col),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in columns),
    )
    all_sketches = total.unionByName(sketches.withColumn("is_total", lit(False)))
    # Union each sketch with itself because an unmerged sketch's estimate depends on insertion order.
    merged = {name: hll_union(name, name) for name in columns}
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(merged[name]) for name in columns}
    )


def _column_pairs(columns: Sequence[str], value_fn: Callable[[str], Column]) -> Column:
    """Explode each row into one ``(x_name, y_name, x, y)`` row per pair of columns."""
    pairs = (
        struct(
            lit(x).alias("x_name"),
            lit(y).alias("y_name"),
            value_fn(x).alias("x"),
            value_fn(y).alias("y"),
        )
        for x, y in combinations(columns, 2)
    )
    return inline(array(*pairs))


def _unpivot_columns(
    df: DataFrame, id_cols: list[str], columns: Sequence[str]
) -> DataFrame:
    wide_df = df.select(*id_cols, *(col(name).cast("double") for name in columns))
    return wide_df.unpivot(id_cols, list(columns), "column_name", "value").dropna(
        subset="value"
    )


def _value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    ranges = (
        _unpivot_columns(df, [], columns)
        .groupBy("column_name")
        .agg(F.min("value"), F.max("value"))
    )
    return {name: (low, high) for name, low, high in ranges.collect()}


def _equal_width_bin(
    value: Column, low: Column, high: Column, n_bins: Column
) -> Column:
    bin_index = coalesce(floor(try_divide(n_bins * (value - low), high - low)), lit(0))
    return when(value.isNotNull(), least(bin_index, n_bins - 1).cast("int"))
