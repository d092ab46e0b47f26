"""Tree aggregation of fixed-size arrays over all rows, used for each pass of an iterative fit."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

# Maximum number of partial sums merged by one task, regardless of the partition count.
FAN_IN = 16


def sum_over_batches(
    df: DataFrame,
    aggregate: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    finalize: Callable[[np.ndarray], Any] = np.asarray,
    min_rows: int = 1,
) -> Any:
    """Sum per-batch aggregates of ``size`` values within each partition, then tree-reduce them.

    The final task applies ``finalize`` to the total, and only that result is sent to the driver.
    Each task coalesces its input batches until they reach ``min_rows``.
    """

    def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            aggregate(batch).ravel() for batch in _coalesce_batches(batches, min_rows)
        )

    n_partitions = df.rdd.getNumPartitions()
    map_fn = aggregate_batches
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = _sum_partitions(df, map_fn, size, np.ndarray.tobytes)
        indexed_df = partials_df.withColumn("task", spark_partition_id())
        df = indexed_df.repartitionById(n_partitions, col("task")).sortWithinPartitions(
            "task"
        )
        map_fn = _partial_sums
    result_df = _sum_partitions(
        df.coalesce(1), map_fn, size, lambda x: pickle.dumps(finalize(x))
    )
    results = result_df.collect()
    return pickle.loads(results[0].total) if results else finalize(np.zeros(size))


def _sum_partitions(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
    serialize: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """Return one row per partition with the serialized ``total`` of the arrays from ``map_fn``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for partial_sum in map_fn(batches):
            total += partial_sum
        yield pa.record_batch({"total": [serialize(total)]})

    return df.mapInArrow(sum_partition, "total binary")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer())
        for batch in batches
        for value in batch["total"]
    )
