"""Streaming ingestion of search pages, ad pages and CSV files.

Each function runs its streaming query and returns the cumulative output of all runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from saleyard.operators import cleaning, crawl, extraction
from saleyard.session import small_batches
from saleyard.sources import csv_batches, outputs
from saleyard.streaming.arrivals import deduplicate_stream, pre_deduplicate
from saleyard.streaming.delivery import StreamSink, computed


def emit_new_ids(
    pages_df: DataFrame, seen_df: DataFrame, sink: StreamSink
) -> DataFrame:
    """Append each listed ID that is not in ``seen_df`` to ``new_ids``, once across restarts.

    The seen IDs seed the deduplication state in the first micro-batch, as rows with a null
    ``search_key``, so later micro-batches never need to read them.
    """
    spark = pages_df.sparkSession
    path = sink.table("new_ids")
    seed_path = outputs.publish(
        spark, sink.table("seen_at_start"), seen_df.write.parquet
    )
    seed_df = spark.readStream.schema(seen_df.schema).parquet(seed_path)
    listed_df = pre_deduplicate(crawl.listed_ids(pages_df), "ad_id")
    deduped_df = deduplicate_stream(
        listed_df.unionByName(seed_df, allowMissingColumns=True), "ad_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df.dropna(subset="search_key")) as new_df:
            if batch_id == 0:
                new_df = new_df.join(
                    spark.read.schema(seen_df.schema).parquet(seed_path),
                    "ad_id",
                    "anti",
                )
            outputs.append_idempotent(new_df, path, batch_id)

    sink.run(deduped_df, process_batch)
    return outputs.read_parts(spark, path, listed_df.schema)


def extract_pages(pages_df: DataFrame, sink: StreamSink) -> tuple[DataFrame, DataFrame]:
    """Parse pages, append each fetch once to ``ads`` or ``quarantine``, and return both tables."""
    parsed = deduplicate_stream(extraction.parse_pages(pages_df), "fetch_id")
    transforms = {
        "ads": extraction.readable_ads,
        "quarantine": extraction.quarantined_pages,
    }
    with small_batches(pages_df.sparkSession):
        tables = sink.route(parsed, transforms)
    return tables["ads"], tables["quarantine"]


def load_csv_files(files_df: DataFrame, sink: StreamSink) -> DataFrame:
    """Append records to ``ads`` or ``quarantine``, and one summary row per file to ``load_log``."""
    transforms = {
        "ads": csv_batches.loaded_records,
        "quarantine": csv_batches.malformed_records,
        "load_log": _build_load_log,
    }
    return sink.route(csv_batches.parse_batches(files_df), transforms)["load_log"]


def _build_load_log(parsed: DataFrame) -> DataFrame:
    is_loaded = csv_batches.is_well_formed()
    is_usable = is_loaded & cleaning.is_usable()
    return parsed.groupBy("file_name").agg(
        count_if(is_loaded).alias("n_loaded"),
        count("malformed").alias("n_malformed"),
        count_if(is_loaded & col("id").isNull()).alias("n_shell"),
        count_if(is_usable).alias("n_usable"),
        F.max(when(is_usable, col("price"))).alias("max_price"),
    )
