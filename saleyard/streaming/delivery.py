"""Write streams to tables with exactly-once semantics.

If a run stops before committing a micro-batch, Spark replays it with the same batch ID. Each table
uses the batch ID as its part number and skips existing parts, which makes writes idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saleyard.session import cached, apply_default_conf, run_concurrently
from saleyard.sources import outputs
from saleyard.sources.tables import local_table

Transform = Callable[[DataFrame], DataFrame]

STREAM_DEFAULTS = {
    # Deduplication state retains every key seen, which would outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise Spark launches one task per file just to look up a micro-batch's file sizes.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


@dataclass(frozen=True)
class StreamSink:
    """A streaming sink, configured with a directory for its tables and checkpoint, and a trigger.

    By default the query processes all available data and stops. With a trigger interval such as
    ``every="1 minute"`` it keeps polling for new data.
    """

    folder: str
    every: str | None = None

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.folder}/{name}"

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _stream_defaults(stream_df.sparkSession):
            query = writer.start(checkpointLocation=self.table("progress"))
        query.awaitTermination()

    def route(
        self,
        stream_df: DataFrame,
        transforms: Mapping[str, Transform],
        prepare: Transform = lambda df: df,
    ) -> dict[str, DataFrame]:
        """Transform and append each micro-batch to every table, and return the full tables.

        ``transforms`` is keyed by table name. ``prepare`` is a shared step run once per batch.
        """
        spark = stream_df.sparkSession

        def process_batch(portion: DataFrame, batch_id: int) -> None:
            def append_to_table(name: str) -> None:
                outputs.append_idempotent(
                    transforms[name](prepared_df), self.table(name), batch_id
                )

            with computed(prepare(portion)) as prepared_df:
                run_concurrently(spark, append_to_table, transforms)

        self.run(stream_df, process_batch)
        empty_df = prepare(local_table(spark, [], stream_df.schema))
        return {
            name: outputs.read_parts(
                spark, self.table(name), transform(empty_df).schema
            )
            for name, transform in transforms.items()
        }


@contextmanager
def computed(portion: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch and keep it cached for the duration of the block.

    Streaming state only advances once the batch is fully evaluated, and an idempotent append
    would skip evaluating a batch that was already written.
    """
    with cached(portion) as cached_df:
        cached_df.count()
        yield cached_df


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query keeps the config it was started with."""
    applied_keys = apply_default_conf(spark, STREAM_DEFAULTS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
