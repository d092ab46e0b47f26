"""Bookkeeping of a crawl: which ads are listed, which are new, and which need another try.

Sets of ids are compared by stacking them and grouping by id. That takes one shuffle for any
number of sets, and an id that recurs on most pages is combined before it is shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    trim,
)

from saleyard.functions.html import input_values
from saleyard.functions.strings import AD_ID, cast_if_matches
from saleyard.session import materialize

# The name of the form input in which search pages carry an ad's id.
ID_INPUT_NAME = "form_horse_id"


def listed_ids(pages: DataFrame, input_name: str = ID_INPUT_NAME) -> DataFrame:
    """``(ad_id, search_key)`` for every listing on every search page, repeats included."""
    values = explode(input_values(col("html"), input_name)).alias("value")
    ad_id = cast_if_matches(trim("value"), AD_ID, "bigint").alias("ad_id")
    return (
        pages.select(values, "search_key")
        .select(ad_id, "search_key")
        .dropna(subset="ad_id")
    )


def assign_new_ids(listed: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Each listed id outside ``seen`` once, under the alphabetically first search that has it."""
    assigned = listed.groupBy("ad_id").agg(F.min("search_key").alias("search_key"))
    return assigned if seen is None else assigned.join(seen, "ad_id", "left_anti")


def find_retry_candidates(
    ads: DataFrame, seen: DataFrame, bad_ids: DataFrame
) -> DataFrame:
    """The ids that were taken on, noted as bad or left as shells, and never read."""
    shells = ads.filter(col("id").isNull()).select("row_no", "src_id").distinct()
    counts = _count_per_id(
        n_seen=seen.select("ad_id"),
        n_bad_lines=bad_ids.select("ad_id"),
        n_shell_rows=shells.select("src_id"),
        n_read=ads.select("id"),
    )
    return counts.filter(col("n_read") == 0).select(
        "ad_id", (col("n_seen") > 0).alias("in_seen"), "n_bad_lines", "n_shell_rows"
    )


def compute_coverage(
    pages: DataFrame, seen: DataFrame, ads: DataFrame, ad_pages: DataFrame
) -> DataFrame:
    """Per search, its pages and what became of the ids that they list."""
    listed = materialize(listed_ids(pages).distinct())
    fate = _count_per_id(
        searches=listed.select("ad_id"),
        seen=seen.select("ad_id"),
        stored=ads.select("id"),
        fetched=ad_pages.filter(col("html").isNotNull()).select("ad_id"),
    )

    def has(source: str) -> Column:
        return col(source) > 0

    per_search = (
        listed.join(fate.filter(has("searches")), "ad_id")
        .groupBy("search_key")
        .agg(
            count("*").alias("n_listed"),
            count_if(col("searches") > 1).alias("n_shared"),
            *(
                count_if(has(name)).alias(f"n_{name}")
                for name in ("seen", "stored", "fetched")
            ),
            count_if(~has("stored") & ~has("fetched")).alias("n_missing"),
        )
    )
    searches = pages.groupBy("search_key").agg(
        count_distinct("page_id").alias("n_pages")
    )
    return searches.join(per_search, "search_key", "left").fillna(0)


def _count_per_id(**sources: DataFrame) -> DataFrame:
    """Per non-null id, how often it occurs in each of the named one-column tables."""
    tagged = (
        ids.toDF("ad_id")
        .filter(col("ad_id").isNotNull())
        .withColumn("source", lit(name))
        for name, ids in sources.items()
    )
    counts = (count_if(col("source") == name).alias(name) for name in sources)
    return reduce(DataFrame.union, tagged).groupBy("ad_id").agg(*counts)
