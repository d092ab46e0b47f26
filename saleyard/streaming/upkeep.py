"""Incrementally maintain derived tables from a stream of ad rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from saleyard.operators import cleaning
from saleyard.sources import outputs
from saleyard.sources.keyed_table import KeyedTable
from saleyard.sources.tables import local_table
from saleyard.sources.term_lists import Breeds
from saleyard.streaming.arrivals import deduplicate_stream
from saleyard.streaming.delivery import StreamSink


def maintain_model_frame(
    ads_df: DataFrame, breeds: Breeds, sink: StreamSink
) -> DataFrame:
    """Merge each micro-batch into the ``model_frame`` table and return its non-deleted ads.

    For each ad, the cleaned row with the lowest ``row_no`` takes precedence and is upserted if
    plausible. Otherwise the ad is deleted, leaving a tombstone whose ``row_no`` suppresses later
    versions. Rows that fail cleaning go to ``set_aside``. The cost of a micro-batch is roughly
    proportional to its size.
    """
    path = sink.table("model_frame")
    schema = _build_frame_changes(ads_df, breeds).schema
    frame_table = KeyedTable(ads_df.sparkSession, path, schema, cleaning.first_versions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.filter(~cleaning.is_usable().eqNullSafe(True))
        outputs.append_idempotent(rejected_df, sink.table("set_aside"), batch_id)
        frame_table.merge(_build_frame_changes(batch_df, breeds), batch_id)

    sink.run(ads_df, process_batch)
    return (
        frame_table.read().filter(~col("deleted")).select(*cleaning.MODEL_FRAME_COLUMNS)
    )


def maintain_breed_summary(
    ads_df: DataFrame, breeds: Breeds, sink: StreamSink
) -> DataFrame:
    """Replace ``breed_summary`` after each micro-batch, counting each ``row_no`` once."""
    spark = ads_df.sparkSession
    path = sink.table("breed_summary")
    columns = ["row_no", "breed", "breed_group", "price", "logprice", "scraped_at"]
    deduped_df = deduplicate_stream(
        cleaning.clean(ads_df, breeds).select(*columns), "row_no"
    )
    summary_df = deduped_df.groupBy("breed", "breed_group").agg(
        count("*").alias("n_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("logprice").alias("mean_logprice"),
        F.max("scraped_at").alias("last_scraped_at"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The summary has only one row per listed breed, so write a single file.
        outputs.replace(spark, path, batch_df.repartition(1).write.parquet)

    sink.run(summary_df, process_batch, mode="complete")
    version_dir = outputs.find_latest_version(spark, path)
    return (
        spark.read.parquet(version_dir)
        if version_dir
        else local_table(spark, [], summary_df.schema)
    )


def _build_frame_changes(ads_df: DataFrame, breeds: Breeds) -> DataFrame:
    """Map each usable row to an upsert, or to a tombstone (keys and ``deleted``) if implausible."""
    key_cols = ("id", "row_no")
    is_deleted = col("deleted")
    value_cols = (name for name in cleaning.MODEL_FRAME_COLUMNS if name not in key_cols)
    return (
        cleaning.fill_missing_color(cleaning.clean(ads_df, breeds))
        .withColumn("deleted", ~cleaning.is_plausible().eqNullSafe(True))
        .select(
            *key_cols,
            *(when(~is_deleted, col(name)).alias(name) for name in value_cols),
            is_deleted
        )
    )
