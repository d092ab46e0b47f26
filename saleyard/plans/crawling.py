"""Crawl planning jobs: select the ads to fetch and measure the coverage of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array

from saleyard.operators import crawl, walks
from saleyard.operators.ordering import assign_batches, number_rows
from saleyard.session import materialize, repartition_small_scan
from saleyard.sources import outputs
from saleyard.sources.bad_ids import parse_bad_ids
from saleyard.sources.batch_store import search_folder_name
from saleyard.sources.tables import read_table


def collect_new_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    ignore_seen: bool = False,
) -> DataFrame:
    """Find unseen ads on the listing pages, assign each to one search, and mark them as seen.

    Returns one row per new ad, numbered from 1 within its search. An ad listed by multiple searches
    is assigned to the first in alphabetical order, so it is fetched only once.

    Each run appends a part to ``id_lists``, with a sorted list per search, and then a matching part
    to ``seen_ids``. If it fails between the two writes, the next run resumes from the saved lists.
    """
    output_root = outputs.output_dir(spark, out_dir)
    seen_path = f"{output_root}/seen_ids"
    initial_seen_ids = read_table(spark, data_dir, "seen_ids")
    outputs.append_idempotent(initial_seen_ids, seen_path, 0)
    seen_ids = outputs.read_parts(spark, seen_path, initial_seen_ids.schema)
    part_number = outputs.next_part_number(spark, seen_path)

    listed_ids = crawl.listed_ids(
        repartition_small_scan(read_table(spark, data_dir, "listing_pages"))
    )
    new_ids = crawl.assign_new_ids(listed_ids, None if ignore_seen else seen_ids)
    numbered_ids = number_rows(new_ids, ["search_key"], ["ad_id"], start=1).drop(
        "total"
    )
    id_lists = numbered_ids.withColumn("search", search_folder_name()).orderBy(
        "search", "pos"
    )
    part_path = outputs.append_idempotent(
        id_lists, f"{output_root}/id_lists", part_number, partition_by=["search"]
    )
    saved_ids = spark.read.schema(id_lists.schema).parquet(part_path).drop("search")

    unseen_ids = (
        saved_ids.join(seen_ids, "ad_id", "left_anti") if ignore_seen else saved_ids
    )
    outputs.append_idempotent(unseen_ids.select("ad_id"), seen_path, part_number)
    return saved_ids


def retry_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_size: int = 1000,
    start_offset: int = 0,
) -> DataFrame:
    """Plan retry batches for ads that failed or were marked as seen but never scraped.

    Returns one row per ad, with the reason for the retry and its position in ascending id order.
    The ``retry_batches`` table has one row per batch with its sorted ids, for use by a crawler.
    """
    candidates = crawl.find_retry_candidates(
        ads=read_table(spark, data_dir, "scraped_ads"),
        seen=read_table(spark, data_dir, "seen_ids"),
        bad_ids=parse_bad_ids(read_table(spark, data_dir, "bad_id_files")),
    )
    batch_plan = materialize(
        assign_batches(candidates, [], ["ad_id"], batch_size, start_offset)
    )
    # Each collected list is bounded by ``batch_size``.
    ids = sort_array(collect_list("ad_id")).alias("ad_ids")
    path = f"{outputs.output_dir(spark, out_dir)}/retry_batches"
    outputs.overwrite_table(batch_plan.groupBy("batch_start").agg(ids), path)
    return batch_plan.drop("total")


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's listed ads that are shared, seen, stored, fetched or still missing.

    Returns one row per search. An ad is missing if no search has stored it or downloaded its page.
    A high missing count means that fetching lags behind listing.
    """
    return crawl.compute_coverage(
        pages=repartition_small_scan(read_table(spark, data_dir, "listing_pages")),
        seen=read_table(spark, data_dir, "seen_ids"),
        ads=read_table(spark, data_dir, "scraped_ads"),
        ad_pages=read_table(spark, data_dir, "ad_pages"),
    )


def walk_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number search pages by following pagination links; a null number indicates a broken crawl.

    Returns one row per page, with the first page of its chain, its 1-based page number, and whether
    it is the last page. Numbering is based only on the links. Pages after a missing page or on a
    cycle get a null page number.
    """
    return walks.number_pages(read_table(spark, data_dir, "listing_pages"))
