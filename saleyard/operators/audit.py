"""Data quality reports on the raw ads and the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    regexp_replace,
    unix_micros,
    when,
)

from saleyard.functions import normalize
from saleyard.functions.strings import null_to_empty
from saleyard.operators import cleaning
from saleyard.operators.ordering import SLICE_COLUMN, assign_range_slices
from saleyard.sources.tables import local_table
from saleyard.sources.term_lists import Breeds, WordLists

MICROS_PER_MINUTE = 60_000_000


def compute_list_coverage(
    ads: DataFrame, breed_names: Sequence[str], word_lists: WordLists
) -> DataFrame:
    """Report whether each breed, color, gender and skill is in the ads, the term lists or both."""
    term_lists = {
        "breed": breed_names,
        "color": word_lists.color,
        "gender": word_lists.gender,
        "skill": word_lists.skill,
    }
    rows = (
        (kind, term, True) for kind, terms in term_lists.items() for term in set(terms)
    )
    listed_terms = local_table(
        ads.sparkSession, rows, "kind string, term string, listed boolean"
    )
    observed_terms = (
        ads.filter(col("id").isNotNull())
        .select(
            "id",
            *(array(kind).alias(kind) for kind in ("breed", "color", "gender")),
            col("skills").alias("skill"),
        )
        .unpivot("id", list(term_lists), "kind", "terms")
        .select("id", "kind", explode("terms").alias("term"))
        .filter(col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(count_distinct("id").alias("n_ads"))
    )
    status = (
        when(col("listed").isNull(), "data_only")
        .when(col("n_ads").isNull(), "list_only")
        .otherwise("both")
    )
    joined = observed_terms.join(listed_terms, ["kind", "term"], "full")
    return joined.select("kind", "term", status.alias("status"), "n_ads").fillna(0)


def count_breed_resolutions(ads: DataFrame, breeds: Breeds) -> DataFrame:
    """Count rows and ads by raw breed name, canonical breed and match method (``route``)."""
    raw_breed = col("breed")
    matched_breed = col("matched")
    match_method = (
        when(normalize.is_listed(raw_breed, breeds.names), "listed")
        .when(matched_breed.isNotNull(), "raw_text")
        .otherwise("unknown")
    )
    counts = (
        ads.filter(col("id").isNotNull())
        .withColumn(
            "matched", normalize.match_breed(raw_breed, col("breed_str"), breeds.names)
        )
        .groupBy(
            null_to_empty(raw_breed).alias("raw_breed"),
            coalesce(matched_breed, lit(normalize.UNKNOWN_BREED)).alias("breed"),
            match_method.alias("route"),
        )
        .agg(
            count_distinct("row_no").alias("n_rows"),
            count_distinct("id").alias("n_ads"),
        )
    )
    return counts.select(
        "raw_breed",
        "breed",
        "route",
        normalize.breed_group(col("breed"), breeds.groups).alias("breed_group"),
        normalize.is_listed(col("breed"), list(breeds.groups)).alias("has_group"),
        "n_rows",
        "n_ads",
    )


def find_price_outliers(
    ads: DataFrame, bounds: cleaning.PlausibilityBounds = cleaning.PlausibilityBounds()
) -> DataFrame:
    """Return rows priced outside the bounds, with ``side`` set to "high" or "low"."""
    outliers = ads.filter(~col("price").between(bounds.min_price, bounds.max_price))
    side = when(col("price") > bounds.max_price, "high").otherwise("low")
    return outliers.withColumn("side", side)


def summarize_height_formats(
    cleaned: DataFrame,
    bounds: cleaning.PlausibilityBounds = cleaning.PlausibilityBounds(),
) -> DataFrame:
    """Summarize parsed heights by raw format, with every digit masked as 9."""
    height_format = regexp_replace(null_to_empty("height"), "[0-9]", "9").alias(
        "notation"
    )
    return cleaned.groupBy(height_format).agg(
        count("*").alias("n_ads"),
        count("inches").alias("n_readable"),
        count_if(cleaning.plausibility_checks(bounds)["tall_enough"]).alias(
            "n_tall_enough"
        ),
        F.min("inches").alias("min_inches"),
        F.max("inches").alias("max_inches"),
    )


def compute_batch_yield(ads: DataFrame, breeds: Breeds) -> DataFrame:
    """Return each stored batch's duration and its duplicate, null-id, clean and model row counts."""
    batch_keys = ["search_key", "batch_id"]
    distinct_rows = ads.groupBy(
        *batch_keys,
        "row_no",
        "scraped_at",
        col("id").isNull().alias("shell"),
        cleaning.is_usable().alias("usable"),
    ).count()
    batch_stats = distinct_rows.groupBy(*batch_keys).agg(
        count("*").alias("n_rows"),
        F.sum(col("count") - 1).alias("n_repeats"),
        count_if("shell").alias("n_shell"),
        count_if("usable").alias("n_clean"),
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
    )
    model_counts = (
        cleaning.model_ads(cleaning.clean(ads, breeds)).groupBy(*batch_keys).count()
    )
    elapsed = (unix_micros("last_at") - unix_micros("first_at")) / MICROS_PER_MINUTE
    return batch_stats.join(model_counts, batch_keys, "left").select(
        *batch_keys,
        "n_rows",
        "n_repeats",
        "n_shell",
        "n_clean",
        coalesce("count", lit(0)).alias("n_model"),
        "first_at",
        "last_at",
        elapsed.alias("elapsed_minutes"),
    )


def summarize_version_changes(cleaned: DataFrame) -> DataFrame:
    """Summarize price and sale status changes for each ad with multiple versions.

    To handle skew from ads with very many versions, aggregate within range slices first. Price
    changes across slice boundaries are counted when the partial aggregates are merged.
    """
    versions = cleaned.select(
        "id", "row_no", "price", col("sold").eqNullSafe(True).alias("sold")
    )
    version_summaries = assign_range_slices(
        versions.distinct(), ["id", "row_no"]
    ).select(
        "id",
        SLICE_COLUMN,
        "row_no",
        lit(1).alias("n_versions"),
        *(
            col("price").alias(name)
            for name in ("first_price", "last_price", "min_price")
        ),
        lit(0).alias("n_price_changes"),
        *(col("sold").alias(name) for name in ("first_sold", "ever_sold")),
    )
    histories = _merge_run_summaries(
        _merge_run_summaries(version_summaries, ["id", SLICE_COLUMN]), ["id"]
    )
    search_counts = cleaned.groupBy("id").agg(
        count_distinct("search_key").alias("n_searches")
    )
    return (
        histories.filter(col("n_versions") > 1)
        .join(search_counts, "id")
        .select(
            "id",
            "n_versions",
            "n_searches",
            "first_price",
            "last_price",
            "min_price",
            "n_price_changes",
            (col("ever_sold") & ~col("first_sold")).alias("sold_later"),
        )
    )


def _merge_run_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries of consecutive runs of versions into one summary per key."""

    def first_value(name: str) -> Column:
        return min_by(name, "row_no").alias(name)

    previous_price = lag("last_price").over(Window.partitionBy(*keys).orderBy("row_no"))
    return (
        summaries.withColumn("changed", col("first_price") != previous_price)
        .groupBy(*keys)
        .agg(
            F.min("row_no").alias("row_no"),
            F.sum("n_versions").alias("n_versions"),
            first_value("first_price"),
            max_by("last_price", "row_no").alias("last_price"),
            F.min("min_price").alias("min_price"),
            (F.sum("n_price_changes") + count_if("changed")).alias("n_price_changes"),
            first_value("first_sold"),
            F.max("ever_sold").alias("ever_sold"),
        )
    )
