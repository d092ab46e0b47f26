"""Market profiling jobs: prices by breed and sex, and how age, height and price relate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
)

from saleyard.functions.normalize import is_female
from saleyard.operators import cleaning, profile
from saleyard.operators.ordering import rank_small_table
from saleyard.operators.quantiles import approx_quantile
from saleyard.plans import inputs
from saleyard.session import materialize
from saleyard.sources import outputs
from saleyard.sources.tables import read_table

NUMERIC_COLUMNS = ("age", "inches", "logprice")


def breed_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write ad counts per breed to a lookup file, then read it back and return it.

    Returns one row per cleaned breed, by descending count. Ads are deduplicated, but the model
    filters are not applied.
    """
    ads = cleaning.first_versions(inputs.load_cleaned_ads(spark, data_dir))
    # Cleaned breeds come from the breed list, which bounds the size of the ranking.
    counts = ads.groupBy("breed").agg(count("*").alias("n_ads"))
    sort_keys = [desc("n_ads"), "breed"]
    path = f"{outputs.output_dir(spark, out_dir)}/breed_counts"
    ranking_path = outputs.write_ranking(rank_small_table(counts, sort_keys), path)
    reader = spark.read.options(multiLine=True, **outputs.CSV_DIALECT)
    return rank_small_table(
        reader.csv(ranking_path, schema="breed string, n_ads bigint").fillna(""),
        sort_keys,
    )


def price_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asking price statistics by breed over all cleaned rows.

    Returns one row per breed, with an exact median. Duplicates and outliers are included, so the
    gap between mean and median shows the skew that the models' price bounds guard against.
    """
    group_cols = ["breed", "breed_group"]
    ads = materialize(
        inputs.load_cleaned_ads(spark, data_dir).select(*group_cols, "id", "price")
    )
    summary = profile.summarize_groups(
        ads, group_cols, "price", count_distinct("id").alias("n_ads")
    )
    stat_cols = (f"{stat}_price" for stat in ("min", "max", "mean", "median", "stddev"))
    return summary.select(*group_cols, "n_rows", "n_ads", *stat_cols)


def price_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw asking prices of female and other horses, before any cleaning.

    Returns at most two rows. A horse is female if its raw gender mentions a mare or a filly.
    Unknown prices are included as 0 and counted in ``n_unpriced``.
    """
    ads = read_table(spark, data_dir, "scraped_ads").filter(col("price") >= 0)
    flagged = ads.withColumn("is_female", is_female(col("gender")))
    n_unpriced = count_if(col("price") == 0).alias("n_unpriced")
    return profile.summarize_groups(flagged, ["is_female"], "price", n_unpriced).select(
        "is_female", "n_rows", "n_unpriced", "mean_price", "median_price", "max_price"
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Approximate price quantiles per breed using mergeable sketches, for data too large to sort.

    Returns one row per breed and percentile over the model ads. Each quantile is an observed price,
    with a relative rank error of at most ``rank_error`` within its breed.
    """
    quantiles = approx_quantile(
        "price", [percent / 100 for percent in percents], rank_error
    )
    percentile_prices = arrays_zip(lit(list(percents)).alias("pct"), col("price"))
    return (
        inputs.model_ads(spark, data_dir)
        .groupBy("breed")
        .agg(count("*").alias("n_ads"), quantiles.alias("price"))
        .select("breed", "n_ads", inline(percentile_prices))
        .select("breed", "pct", "n_ads", "price")
    )


def pairwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise statistics for age, height and log price by gender.

    Returns one row per gender and column pair, with means, sample covariance and Pearson
    correlation over the model ads.
    """
    return profile.compute_pairwise_stats(
        inputs.model_ads(spark, data_dir), "gender", NUMERIC_COLUMNS, "n_ads"
    )


def pairwise_bins(spark: SparkSession, data_dir: str, *, n_bins: int = 10) -> DataFrame:
    """Compute pairwise 2D histograms of age, height and log price by gender.

    Returns one row per gender, column pair and non-empty bin. All genders share the same bin edges,
    so their plots can be overlaid.
    """
    ads = _load_numeric_columns(spark, data_dir, "gender")
    return profile.compute_pairwise_bins(
        ads, "gender", NUMERIC_COLUMNS, "n_ads", n_bins
    )


def density_by_gender(
    spark: SparkSession, data_dir: str, *, n_points: int = 100
) -> DataFrame:
    """Compute Gaussian kernel density estimates of age, height and log price by gender.

    Returns one row per gender, column and grid point, using all model ads. Constant columns
    produce no curve.
    """
    return profile.estimate_densities(
        _load_numeric_columns(spark, data_dir, "gender"),
        "gender",
        NUMERIC_COLUMNS,
        n_points,
    )


def ad_histograms(
    spark: SparkSession, data_dir: str, *, bin_counts: Sequence[int] = (10, 50)
) -> DataFrame:
    """Compute frequency and cumulative histograms of price, log price, age and height.

    Returns one row per column, number of bins and bin, including empty bins. Bins have equal width
    and span the range of the model ads.
    """
    ads = _load_numeric_columns(spark, data_dir, "price")
    return profile.compute_histograms(ads, ads.columns, bin_counts)


def _load_numeric_columns(spark: SparkSession, data_dir: str, extra: str) -> DataFrame:
    return materialize(
        inputs.model_ads(spark, data_dir).select(*NUMERIC_COLUMNS, extra)
    )
