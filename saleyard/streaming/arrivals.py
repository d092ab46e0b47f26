"""Streaming sources (watched directories and table replays) and stream deduplication."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from saleyard.sources import outputs
from saleyard.sources.schemas import TABLE_SCHEMAS, to_ddl
from saleyard.sources.tables import read_table, table_path
from saleyard.sources.text_files import MAX_FILE_AGE

FILES_PER_TRIGGER = 1000

# Each micro-batch has a fixed overhead, so bound the batch count regardless of backfill size.
MIN_REPLAY_BATCHES = 3
MAX_REPLAY_BATCHES = 50


def stream_table(
    spark: SparkSession, source_dir: str, table: str, max_files: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream Parquet files as they land in a directory, using the table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, replay_dir: str
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first repartitioned and written
    to ``replay_dir``.
    """
    table_df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    n_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).count()
    if n_files < MIN_REPLAY_BATCHES:
        n_files = MIN_REPLAY_BATCHES * max(table_df.rdd.getNumPartitions(), 1)
        path = outputs.publish(
            spark, replay_dir, table_df.repartition(n_files).write.parquet
        )
    return stream_table(spark, path, table, replay_files_per_trigger(n_files))


def replay_files_per_trigger(n_files: int) -> int:
    """Compute ``maxFilesPerTrigger`` for a replay of ``n_files`` files."""
    n_batches = min(
        max(n_files // FILES_PER_TRIGGER, MIN_REPLAY_BATCHES), MAX_REPLAY_BATCHES
    )
    return max(math.ceil(n_files / n_batches), 1)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how late or how often duplicates arrive.

    There is no watermark, so late data is never dropped. The state store holds only the keys.
    """
    return stream_df.dropDuplicates([key])


def pre_deduplicate(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch to reduce hot-key skew in :func:`deduplicate_stream`."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
