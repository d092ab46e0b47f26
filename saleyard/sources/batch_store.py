"""Storage for scraped batches, partitioned as ``part=N/kind=.../search=.../batch=...``.

Each batch has three kinds of output: typed ``ads``, a ``csv`` copy, and its ``bad_ids``. A part
contains all three for whole batches and is published atomically, so partial batches are never
visible. The typed rows use the ``scraped_ads`` schema, so they can be cleaned without conversion.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, url_encode

from saleyard.session import run_concurrently
from saleyard.sources import outputs
from saleyard.sources.csv_batches import to_batch_format
from saleyard.sources.schemas import TABLE_SCHEMAS, Schema, check_schema, to_ddl
from saleyard.sources.tables import local_table

BATCH_SCHEMA = TABLE_SCHEMAS["scraped_ads"]
BAD_IDS_SCHEMA: Schema = {"search_key": "string", "ad_id": "bigint", "reason": "string"}


def search_folder_name(search_key: Column | str = "search_key") -> Column:
    """URL-encode a search key for use as a directory name on any file system."""
    return url_encode(search_key)


def append_batches(df: DataFrame, path: str) -> None:
    """Append complete batches as a single part.

    ``df`` must have the ``BATCH_SCHEMA`` columns and a ``reason`` that is non-null for bad rows.
    """
    spark = df.sparkSession
    partition_cols = ["search", "batch"]
    keyed = df.withColumns({"search": search_folder_name(), "batch": col("batch_id")})
    batches = keyed.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "src_id"
    )
    bad_rows = batches.filter(col("reason").isNotNull()).withColumnRenamed(
        "src_id", "ad_id"
    )
    csv_writer = to_batch_format(batches, *partition_cols).write.format("csv")
    writers = {
        "ads": batches.select(*BATCH_SCHEMA, *partition_cols).write.format("parquet"),
        "csv": csv_writer.options(header=True, **outputs.CSV_DIALECT),
        "bad_ids": bad_rows.select(*BAD_IDS_SCHEMA, *partition_cols).write.format(
            "parquet"
        ),
    }

    def write_part(part_dir: str) -> None:
        def write_kind(kind: str) -> None:
            writers[kind].save(f"{part_dir}/kind={kind}", partitionBy=partition_cols)

        run_concurrently(spark, write_kind, writers)

    outputs.publish(
        spark, f"{path}/part={outputs.next_part_number(spark, path)}", write_part
    )


def read_batches(
    spark: SparkSession, path: str, search_key: str | None = None
) -> DataFrame:
    """Read all stored batches as one DataFrame, optionally filtered by ``search_key``."""
    ads = _read_kind(spark, path, "ads", BATCH_SCHEMA | {"search": "string"})
    if search_key is not None:
        ads = ads.filter(
            coalesce("search", lit("")) == search_folder_name(lit(search_key))
        )
    return ads.select(*BATCH_SCHEMA)


def read_bad_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids of all shell rows, each with its ``reason``."""
    return _read_kind(spark, path, "bad_ids", BAD_IDS_SCHEMA).select(*BAD_IDS_SCHEMA)


def read_ad_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch store, or any directory of Parquet batches after validating their schema."""
    if outputs.exists(spark, f"{path}/part=0/kind=ads"):
        return read_batches(spark, path)
    batches = spark.read.parquet(path, mergeSchema=True)
    if "origin" in batches.columns:
        raise ValueError(
            f"{path} mixes sources that row_no does not order; use clean_all_sources"
        )
    return check_schema(batches, BATCH_SCHEMA)


def _read_kind(spark: SparkSession, path: str, kind: str, schema: Schema) -> DataFrame:
    partition_dirs = [
        f"{path}/part={part}/kind={kind}"
        for part in range(outputs.next_part_number(spark, path))
    ]
    if not partition_dirs:
        return local_table(spark, [], to_ddl(schema))
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", path)
        .parquet(*partition_dirs)
    )
