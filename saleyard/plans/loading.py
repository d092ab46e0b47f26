"""Jobs that ingest files from earlier crawls and combine ads from all sources."""

from pyspark.sql import DataFrame, SparkSession

from saleyard.operators import extraction, merging
from saleyard.plans import inputs
from saleyard.session import materialize, small_batches, repartition_small_scan
from saleyard.sources import ad_store, csv_batches, outputs, text_files
from saleyard.sources.bad_ids import parse_bad_ids
from saleyard.sources.tables import read_table

# File extension for each archive table. These tables store whole files.
ARCHIVE_EXTENSIONS = {"csv_files": ".csv", "bad_id_files": ".txt"}


def load_csv_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    pattern: str = "*.csv",
) -> DataFrame:
    """Load a directory of CSV batches with varying headers into the typed ``csv_ads`` table.

    Returns one row per record, including placeholders and duplicates. Columns are matched by
    header, and fields that are empty or fail to cast become null. Records with the wrong field
    count go to ``csv_quarantine``. Without ``files_dir``, files are unpacked from ``csv_files``.
    """
    output_root = outputs.output_dir(spark, out_dir)
    files = _read_source_files(spark, data_dir, "csv_files", files_dir, pattern)
    # Small input files create many small tasks; rebalance to avoid many small output files.
    parsed = materialize(csv_batches.parse_batches(files).hint("rebalance"))
    outputs.overwrite_table(
        csv_batches.malformed_records(parsed), f"{output_root}/csv_quarantine"
    )
    return outputs.overwrite_table(
        csv_batches.loaded_records(parsed), f"{output_root}/csv_ads"
    )


def load_bad_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_dir: str | None = None,
    pattern: str = "*.txt",
) -> DataFrame:
    """Load the bad-id files, which mix ids and error messages, into the ``bad_ids`` table.

    Returns one row per non-empty line, with either an id or a failure reason. The search and batch
    come from the file name. Without ``files_dir``, files are unpacked from ``bad_id_files``.
    """
    bad_ids = parse_bad_ids(
        _read_source_files(spark, data_dir, "bad_id_files", files_dir, pattern)
    )
    return outputs.overwrite_table(
        bad_ids.hint("rebalance"), f"{outputs.output_dir(spark, out_dir)}/bad_ids"
    )


def concat_ad_sources(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Union stored batches, CSV records and page ads into ``all_ads`` and count them by origin.

    No rows are dropped or merged, and columns missing from a source are null. Returns one row per
    origin plus a total row, including the number of ads unique to each origin.
    """
    csv_records = csv_batches.parse_batches(
        repartition_small_scan(read_table(spark, data_dir, "csv_files"))
    )
    sources = {
        "stored": read_table(spark, data_dir, "scraped_ads"),
        "csv": csv_batches.loaded_records(csv_records),
        "pages": extraction.readable_ads(inputs.load_parsed_pages(spark, data_dir)),
    }
    path = f"{outputs.output_dir(spark, out_dir)}/all_ads"
    with small_batches(spark):
        combined = outputs.overwrite_table(merging.union_sources(sources), path)
    return merging.count_by_origin(combined, list(sources))


def merge_extracted_ads(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert ads from new pages into the ``merged_ads`` table, retaining each ad's first version.

    The table is seeded from the stored batches. Merges commit atomically, so readers never see a
    partial update. Returns the merge outcome for each ad.
    """
    output_root = outputs.output_dir(spark, out_dir)
    path = f"{output_root}/merged_ads"
    ad_store.append_part(
        merging.deduplicate_ads(read_table(spark, data_dir, "scraped_ads")), path, 0
    )
    with small_batches(spark):
        parsed = materialize(inputs.load_parsed_pages(spark, data_dir))
    outputs.overwrite_table(
        extraction.quarantined_pages(parsed), f"{output_root}/page_quarantine"
    )

    extracted = extraction.readable_ads(parsed)
    part_number = outputs.next_part_number(spark, path)
    ad_store.append_part(
        merging.compute_merge_changes(ad_store.read_ads(spark, path), extracted),
        path,
        part_number,
    )
    merged = merging.mark_ignored(ad_store.read_ads(spark, path), extracted)
    return merged.select("ad_id", "outcome", "breed", "price", "height", "age", "sold")


def _read_source_files(
    spark: SparkSession,
    data_dir: str,
    archive: str,
    files_dir: str | None,
    pattern: str,
) -> DataFrame:
    if files_dir:
        return text_files.read_files(spark, files_dir, pattern)
    archived_files = read_table(spark, data_dir, archive)
    unpacked_dir = text_files.unpack(
        archived_files, outputs.scratch_dir(spark), ARCHIVE_EXTENSIONS[archive]
    )
    return text_files.restore_file_names(
        text_files.read_files(spark, unpacked_dir, pattern)
    )
