"""Ranking and running totals that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from saleyard.operators.joins import fits_broadcast
from saleyard.session import materialize

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"

# Slices are hash partitioned, so several small slices per task balance better than one per task.
SLICES_PER_TASK = 4


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int, name: str = "pos"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in column ``name``.

    Spark pushes a ``row_number`` filter down as a group limit before the shuffle (for ``n`` up to
    1000), so each group shuffles at most ``n`` rows per input partition regardless of its size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key in the given order. Hot keys are reduced before the shuffle."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def rank_small_table(df: DataFrame, order_by: Order, name: str = "pos") -> DataFrame:
    """Add a one-based rank to a table whose size is bounded by config; otherwise use :func:`number_rows`."""
    return df.withColumn(name, row_number().over(Window.orderBy(*order_by)))


def assign_range_slices(
    df: DataFrame, order_by: Order, share_ahead: Column | None = None
) -> DataFrame:
    """Split the ordered rows into contiguous, task-sized slices, numbered in ``SLICE_COLUMN``.

    Spark samples the range boundaries, so the result is checkpointed to keep the slices stable
    across downstream uses and task retries.

    Pass ``share_ahead``, the approximate fraction of all rows preceding each row, to skip both
    the sampling and the shuffle. It must be non-null and non-decreasing in the sort order.
    """
    if share_ahead is None:
        partitioned = df.repartitionByRange(*order_by)
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
    checkpointed = materialize(df)
    n_shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = SLICES_PER_TASK * max(
        n_shuffle_partitions, checkpointed.rdd.getNumPartitions()
    )
    return checkpointed.withColumn(SLICE_COLUMN, floor(share_ahead * n_slices))


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
    only_at: Sequence[Column] = (),
    share_ahead: Column | None = None,
) -> DataFrame:
    """Add the exclusive running sum (``before``) and overall sum (``total``) of ``weight`` per group.

    Each range slice is summed independently and offset by the weight of the preceding slices.
    This distributes a large group across many tasks and sends only one row per slice to a single
    task. The sort key must be unique within a group.

    If only the rows at certain running totals are needed, pass those totals in ``only_at`` as
    expressions of ``total``. Slices that contain none of them may then be pruned. See
    :func:`assign_range_slices` for ``share_ahead``.
    """
    # Structs compare null fields as equal, which makes the join on the group key null-safe.
    group_key = struct(lit(0), *group_by)
    slice_keys = ["_group", SLICE_COLUMN]
    sliced = assign_range_slices(df, [*group_by, *order_by], share_ahead).withColumn(
        "_group", group_key
    )
    # Slices map one-to-one to partitions only when their boundaries were sampled.
    if share_ahead is None and sliced.rdd.getNumPartitions() <= 1:
        return _with_window_sums(sliced, slice_keys, order_by, weight).drop(*slice_keys)

    slice_offset = col("before")
    slice_weight = col("_size")
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(weight).alias("_size"))
    offsets = _with_window_sums(slice_totals, ["_group"], [SLICE_COLUMN], slice_weight)
    if only_at:
        contains_target = exists(
            array(*only_at),
            lambda x: (slice_offset <= x) & (x < slice_offset + slice_weight),
        )
        offsets = materialize(offsets.filter(contains_target))
        if fits_broadcast(offsets):
            sliced = sliced.join(broadcast(offsets), slice_keys, "left_semi")
    local_sums = _with_window_sums(
        sliced, slice_keys, order_by, weight
    ).withColumnRenamed("before", "_within")
    joined = local_sums.drop("total").join(offsets, slice_keys)
    return joined.select(
        *df.columns, (slice_offset + col("_within")).alias("before"), "total"
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    name: str = "pos",
    start: int = 0,
    share_ahead: Column | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start`` and add the group size as ``total``.

    See :func:`assign_range_slices` for ``share_ahead``.
    """
    running_counts = with_running_total(
        df, group_by, order_by, lit(1), share_ahead=share_ahead
    )
    return running_counts.select(
        *df.columns, (col("before") + start).alias(name), "total"
    )


def assign_batches(
    df: DataFrame, group_by: Sequence[str], order_by: Order, size: int, offset: int = 0
) -> DataFrame:
    """Number the rows and add ``batch_start`` for batches of ``size`` rows starting at ``offset``.

    Rows before ``offset`` belong to no batch and are dropped.
    """
    if size < 1 or offset < 0:
        raise ValueError("the batch size must be positive and the offset not negative")
    pos = col("pos")
    numbered = number_rows(df, group_by, order_by).filter(pos >= offset)
    return numbered.withColumn("batch_start", pos - (pos - offset) % size)


def _with_window_sums(
    df: DataFrame, keys: list[str], order_by: Order, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(full_window),
        }
    )
