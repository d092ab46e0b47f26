"""Jobs that parse downloaded ad pages into typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    when,
)

from saleyard.operators import extraction
from saleyard.operators.extraction import PageLayout
from saleyard.operators.joins import lookup_join
from saleyard.operators.ordering import assign_batches
from saleyard.plans import inputs
from saleyard.session import materialize, small_batches, repartition_small_scan
from saleyard.sources import batch_store, outputs
from saleyard.sources.schemas import EXTRACTED_ADS_SCHEMA, to_ddl
from saleyard.sources.tables import read_table

AD_KEYS = ["search_key", "ad_id"]

# Failure reason for an ad with no downloaded page.
NO_PAGE = "no_page"

# Maps fetch column names to the stored batch schema.
STORED_COLUMN_NAMES = {
    "fetch_id": "row_no",
    "batch_start": "batch_id",
    "fetched_at": "scraped_at",
    "ad_id": "src_id",
}


def ad_page_cells(
    spark: SparkSession, data_dir: str, *, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Extract the raw text of each page's fields, to validate the layout against the site.

    Returns one row per fetch and field, with the sale status. ``layout`` defines fixed field
    positions, so site changes show up here first. Pages with a missing cell produce no rows.
    """
    return extraction.unpivot_field_cells(
        repartition_small_scan(read_table(spark, data_dir, "ad_pages")), layout
    )


def extract_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Parse ad pages into typed records and quarantine pages that fail to parse.

    Returns one row per successfully parsed fetch. Age is computed as of the fetch date. Unparseable
    prices default to 0 and unparseable temperaments to 11; height stays a string until cleaning.
    """
    parsed = inputs.load_parsed_pages(spark, data_dir, layout)
    path = f"{outputs.output_dir(spark, out_dir)}/extracted"
    extracted_dir = outputs.replace(
        spark, path, lambda staging_dir: write_extraction(parsed, staging_dir)
    )
    return read_extracted_ads(spark, extracted_dir)


def quarantine_ad_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Quarantine unparseable ad pages with a failure reason. The saved table includes raw HTML.

    Returns one row per unparseable fetch. The reason is the first match among no_html, no_table,
    no_status, short_table, bad_place, bad_birth and bad_height.
    """
    parsed = extraction.parse_pages(
        repartition_small_scan(read_table(spark, data_dir, "ad_pages")), layout
    )
    quarantined = extraction.deduplicate_fetches(extraction.quarantined_pages(parsed))
    path = f"{outputs.output_dir(spark, out_dir)}/page_quarantine"
    with small_batches(spark):
        return outputs.overwrite_table(quarantined, path).drop("html")


def scrape_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    searches: Sequence[str] = (),
    batch_size: int = 1000,
    start_offset: int = 0,
    batches_per_commit: int = 100,
) -> DataFrame:
    """Write each search's ads in batches ordered by id, and return per-batch counts.

    An ad with no parseable page is kept as a placeholder row and recorded as a bad id. An empty
    ``searches`` selects all searches. Batches are written in parallel, ``batches_per_commit`` per
    search at a time. Reruns neither reparse nor modify committed batches; late-arriving ads go
    into new batches.
    """
    path = f"{outputs.output_dir(spark, out_dir)}/batches"
    pages = read_table(spark, data_dir, "ad_pages")
    if searches:
        pages = pages.filter(col("search_key").isin(list(searches)))
    batch_plan = plan_batches(
        pages.select(*AD_KEYS).distinct(), path, batch_size, start_offset
    )
    pages = repartition_small_scan(pages)
    if start_offset or outputs.next_part_number(spark, path) > 0:
        pages = lookup_join(pages, batch_plan.select(*AD_KEYS), AD_KEYS, "inner")
    write_batches(batch_plan, pages, path, batch_size * batches_per_commit)

    return (
        batch_store.read_batches(spark, path)
        .groupBy("search_key", col("batch_id").alias("batch_start"))
        .agg(
            F.min("src_id").alias("first_id"),
            F.max("src_id").alias("last_id"),
            count("*").alias("n_ids"),
            count("id").alias("n_ads"),
            count_if(col("id").isNull()).alias("n_bad"),
            count_if("sold").alias("n_sold"),
        )
    )


def write_extraction(parsed: DataFrame, folder: str) -> None:
    """Write parsed pages to the ``ads`` and ``quarantine`` tables in a new directory."""
    with small_batches(parsed.sparkSession):
        materialized = materialize(parsed)
    extraction.readable_ads(materialized).write.parquet(f"{folder}/ads")
    extraction.quarantined_pages(materialized).write.parquet(f"{folder}/quarantine")


def read_extracted_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ads written by :func:`write_extraction`, using their declared schema."""
    return spark.read.schema(to_ddl(EXTRACTED_ADS_SCHEMA)).parquet(f"{folder}/ads")


def plan_batches(ids: DataFrame, path: str, size: int, offset: int = 0) -> DataFrame:
    """Assign a ``batch_start`` to each distinct (search, ad) pair not yet stored at ``path``.

    The first ``offset`` ids of each search are skipped. New batches start after the search's last
    committed batch, so a resumed run produces the same batches as an uninterrupted one and
    late-arriving ids never modify a committed batch.
    """
    spark = ids.sparkSession
    group_cols = ["search_key"]
    batch_plan = assign_batches(ids, group_cols, ["ad_id"], size, offset)
    if outputs.next_part_number(spark, path) > 0:
        committed = batch_store.read_batches(spark, path).withColumnRenamed(
            "src_id", "ad_id"
        )
        end_offsets = materialize(
            committed.groupBy(*group_cols).agg((F.max("batch_id") + size).alias("end"))
        )
        pending = batch_plan.select(*AD_KEYS).join(committed, AD_KEYS, "left_anti")
        rebatched = lookup_join(
            assign_batches(pending, group_cols, ["ad_id"], size),
            end_offsets,
            group_cols,
        )
        base_offset = coalesce("end", lit(offset))
        batch_plan = rebatched.withColumn(
            "batch_start", col("batch_start") + base_offset
        )
    return materialize(batch_plan.select(*AD_KEYS, "batch_start"))


def write_batches(
    batch_plan: DataFrame, pages: DataFrame, path: str, ids_per_commit: int
) -> None:
    """Write the best fetch attempt for each planned ad, using pages with a matching search key.

    Each commit covers, across all searches, the batches that start within one range of
    ``ids_per_commit`` offsets.
    """
    if ids_per_commit < 1:
        raise ValueError("a commit must hold at least one batch")
    best_attempts = extraction.select_best_attempts(extraction.parse_pages(pages))
    reason = when(isnull("fetch_id"), NO_PAGE).otherwise(col("reason"))
    commit_col = floor(col("batch_start") / ids_per_commit)
    ads = batch_plan.join(best_attempts, AD_KEYS, "left").withColumns(
        {"reason": reason, "commit": commit_col}
    )
    with outputs.temporary_dir(pages.sparkSession) as staging_dir:
        with small_batches(pages.sparkSession):
            staged = outputs.overwrite_table(
                ads.withColumnsRenamed(STORED_COLUMN_NAMES), staging_dir, ["commit"]
            )
        for (commit_number,) in sorted(staged.select("commit").distinct().collect()):
            batch_store.append_batches(
                staged.filter(col("commit") == commit_number), path
            )
