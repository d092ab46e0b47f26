"""Data quality jobs that audit crawler output and the records dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleyard.operators import audit, cleaning, profile
from saleyard.operators.cleaning import PlausibilityBounds
from saleyard.plans import inputs
from saleyard.sources.tables import read_table
from saleyard.sources.term_lists import read_breed_names, read_breeds, read_words


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: PlausibilityBounds = PlausibilityBounds()
) -> DataFrame:
    """List the ads excluded by the models' price bounds, for manual review.

    Returns one row per ad whose first valid version is priced below or above the bounds. This
    catches placeholder prices and typos.
    """
    ads = cleaning.first_versions(inputs.load_cleaned_ads(spark, data_dir))
    return audit.find_price_outliers(
        ads.select("id", "row_no", "breed", "price"), bounds
    )


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the breeds, colors, genders and skills in the raw ads with the reference lists.

    Returns one row per kind and term, matched exactly, with its ad count. Terms found only in the
    data are candidates for the lists; terms found only in a list are values no model has seen.
    """
    ads = read_table(spark, data_dir, "scraped_ads")
    return audit.compute_list_coverage(
        ads, read_breed_names(spark, data_dir), read_words(spark, data_dir)
    )


def breed_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw breed names map to reference breeds, to find gaps and questionable matches.

    Returns one row per raw name, resolved breed and match type: an exact match, a substring match
    within the raw value, or no match. Substring matching picks the first breed in the reference
    list, even if a longer one also matches.
    """
    ads = read_table(spark, data_dir, "scraped_ads")
    return audit.count_breed_resolutions(ads, read_breeds(spark, data_dir))


def height_notations(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: PlausibilityBounds = PlausibilityBounds()
) -> DataFrame:
    """Report the height formats sellers use and how many ads in each are excluded from modelling.

    Returns one row per format, with digits masked as 9, based on each ad's first valid version. A
    common format with a low parse rate is a candidate for a new cleaning rule.
    """
    ads = cleaning.first_versions(inputs.load_cleaned_ads(spark, data_dir))
    return audit.summarize_height_formats(ads, bounds)


def batch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration and valid row count of each stored batch.

    Returns one row per search and batch, with counts of distinct, duplicate and placeholder rows,
    and of rows that reach the cleaned data and the model frame. A low yield suggests a problem
    during the batch's download.
    """
    ads = read_table(spark, data_dir, "scraped_ads")
    return audit.compute_batch_yield(ads, read_breeds(spark, data_dir))


def repeated_ad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price changes and sales lost by deduplicating each ad to its first row.

    Returns one row per ad with multiple valid versions: the number of price changes between
    consecutive versions, the final price, and whether the ad was sold after its first version.
    """
    return audit.summarize_version_changes(inputs.load_cleaned_ads(spark, data_dir))


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ads and postal codes, per search and overall.

    Returns one row per search plus a total row, in which ads shared between searches count once.
    Row counts are exact. Distinct counts use sketches, which are usually accurate to within 2% and
    avoid shuffling the ids.
    """
    ads = read_table(spark, data_dir, "scraped_ads").filter(col("id").isNotNull())
    return profile.estimate_distinct_counts(
        ads, "search_key", {"n_ids": "id", "n_zips": "zip"}
    )
