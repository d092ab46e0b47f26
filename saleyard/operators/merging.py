"""Union, deduplicate and merge ads from multiple sources."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from saleyard.operators.ordering import first_per_key
from saleyard.sources.ad_store import SHELL
from saleyard.sources.schemas import AD_FIELDS, TABLE_SCHEMAS, Schema
from saleyard.sources.tables import local_table

# Columns across all sources: the stored batch columns, followed by the identifiers for CSV
# records and fetched pages.
COMBINED_ADS_SCHEMA: Schema = {
    **TABLE_SCHEMAS["scraped_ads"],
    "file_name": "string",
    "record_no": "bigint",
    "fetch_id": "bigint",
}


def union_sources(
    sources: Mapping[str, DataFrame], schema: Schema = COMBINED_ADS_SCHEMA
) -> DataFrame:
    """Union all sources under a common schema, recording the source name in ``origin``."""

    def align_to_schema(origin: str, df: DataFrame) -> DataFrame:
        source_cols = set(df.columns)
        columns = (
            (col(name) if name in source_cols else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in schema.items()
        )
        return df.select(lit(origin).alias("origin"), *columns)

    return reduce(
        DataFrame.union, (align_to_schema(*source) for source in sources.items())
    )


def count_by_origin(combined: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Compute counts per origin, plus an "all" row. Origins with no rows get zero counts.

    Rows are pre-aggregated by ID and origin, which leaves at most a few rows per ID.
    """
    row_counters = {
        "n_rows": lit(1),
        "n_shell": col("id").isNull().cast("int"),
        "n_described": (col("description") != "").cast("int"),
        "n_skill_items": array_size("skills"),
    }
    id_origin_counts = combined.groupBy("id", "origin").agg(
        *(F.sum(value).alias(name) for name, value in row_counters.items())
    )
    id_window = Window.partitionBy("id")
    exploded = id_origin_counts.withColumns(
        {
            "n_origins": count("*").over(id_window),
            "first_origin": F.min("origin").over(id_window),
        }
    ).withColumn("line", explode(array("origin", lit("all"))))
    # In the "all" row, count each ID only under its first origin to avoid double counting.
    should_count_id = col("id").isNotNull() & (
        (col("line") != "all") | (col("origin") == col("first_origin"))
    )
    totals = exploded.groupBy(col("line").alias("origin")).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_shell")),
        count_if(should_count_id).alias("n_ids"),
        count_if(should_count_id & (col("n_origins") == 1)).alias("n_only_here"),
        *(F.sum(name).alias(name) for name in ("n_described", "n_skill_items")),
    )
    origins_df = local_table(
        combined.sparkSession, zip([*origins, "all"]), "origin string"
    )
    return origins_df.join(totals, "origin", "left").fillna(0)


def deduplicate_ads(ads: DataFrame) -> DataFrame:
    """Keep the first populated row per requested ID, or an empty placeholder if there is none."""
    is_placeholder = col("id").isNull()
    deduplicated = first_per_key(ads, ["src_id"], [is_placeholder, "row_no"])
    fields = (when(~is_placeholder, col(name)).alias(name) for name in AD_FIELDS)
    outcome = when(is_placeholder, SHELL).otherwise("kept").alias("outcome")
    return deduplicated.select(col("src_id").alias("ad_id"), outcome, *fields)


def compute_merge_changes(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the upserts (new ads and filled placeholders) and any unmatched placeholders.

    Stored rows that are already populated never change, so only their IDs are read.
    """
    pages = first_per_key(extracted, ["id"], ["fetch_id"]).withColumn(
        "ad_id", col("id")
    )
    stored_outcome = col("outcome")
    outcome = when(stored_outcome.isNull(), "inserted").when(
        stored_outcome == SHELL, "filled"
    )
    joined = pages.join(stored.select("ad_id", "outcome"), "ad_id", "left")
    upserts = joined.withColumn("outcome", outcome).dropna(subset="outcome")
    unmatched_placeholders = stored.filter(stored_outcome == SHELL).join(
        _page_ids(extracted), "ad_id", "left_anti"
    )
    return unmatched_placeholders.unionByName(upserts.select(*stored.columns))


def mark_ignored(merged: DataFrame, extracted: DataFrame) -> DataFrame:
    """Change the outcome from "kept" to "ignored" for ads whose extracted page was not used.

    No other outcome can change, so only the "kept" rows are shuffled for the join.
    """
    is_kept = col("outcome").eqNullSafe("kept")
    extracted_ids = _page_ids(extracted).withColumn("offered", lit(True))
    outcome = when(col("offered"), "ignored").otherwise("kept")
    marked = (
        merged.filter(is_kept)
        .join(extracted_ids, "ad_id", "left")
        .withColumn("outcome", outcome)
    )
    return marked.drop("offered").unionByName(merged.filter(~is_kept))


def _page_ids(extracted: DataFrame) -> DataFrame:
    return extracted.select(col("id").alias("ad_id")).distinct()
