"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard using a min-heap. The largest groups
dominate the balance and are scheduled together. The rest are hash-partitioned into lanes that are
scheduled in parallel. Each lane starts from a proportional share of the existing shard loads, so it
fills the same share of the remaining capacity.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from saleyard.operators.joins import lookup_join
from saleyard.operators.ordering import number_rows
from saleyard.session import materialize
from saleyard.sources import outputs

LANE_GROUPS = 4096
ROW_OVERHEAD_BYTES = 8


def assign_least_loaded(
    sizes: Sequence[int], loads: Sequence[float], start_shard: int = 0
) -> list[int]:
    """Assign each size to the least-loaded shard, breaking ties in cyclic order from ``start_shard``."""
    heap = sorted(
        (load, (shard - start_shard) % len(loads), shard)
        for shard, load in enumerate(loads)
    )
    shards = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        shards.append(shard)
    return shards


def assign_groups_to_shards(
    df: DataFrame, n_shards: int, lane_groups: int = LANE_GROUPS
) -> DataFrame:
    """Assign a ``shard`` to each ``group``. Requires non-null ``group`` and ``size`` columns.

    Groups of equal size are processed in key order. A group larger than the average shard size
    gets a dedicated shard, and the other groups are balanced across the remaining shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = col("size")
    sort_key = struct((-col("size")).alias("rank"), "group")
    groups = materialize(df.groupBy("group").agg(F.sum(size).alias("size")))
    largest_groups = groups.orderBy(sort_key).limit(max(lane_groups, 16 * n_shards))
    initial_assignments = materialize(
        _schedule_lanes(largest_groups, lit(0), [0.0] * n_shards)
    )
    shard_stats = initial_assignments.groupBy("shard").agg(
        F.sum(size).alias("load"), F.max(sort_key).alias("last")
    )
    stats_by_shard = {row.shard: row for row in shard_stats.collect()}
    if not stats_by_shard:
        return initial_assignments.drop("size")

    last_rank, last_group = max(row.last for row in stats_by_shard.values())
    remaining_groups = groups.filter(
        (-size > last_rank) | (-size == last_rank) & (col("group") > lit(last_group))
    )
    n_remaining, remaining_size = remaining_groups.agg(count("*"), F.sum(size)).first()
    loads = [
        stats_by_shard[i].load / (remaining_size or 1) if i in stats_by_shard else 0.0
        for i in range(n_shards)
    ]
    lane = pmod(
        xxhash64("group"), max(1, ceil(n_remaining / max(lane_groups, 16 * n_shards)))
    )
    return materialize(
        initial_assignments.union(_schedule_lanes(remaining_groups, lane, loads)).drop(
            "size"
        )
    )


def shard_manifest(
    docs: DataFrame,
    n_shards: int,
    lane_groups: int = LANE_GROUPS,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
) -> DataFrame:
    """Return the id, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    Rows with the same ``group_col`` value (the text by default) go to the same shard. A row's size
    is its text length in bytes plus 8. ``slot`` is the zero-based row number within the shard,
    ordered by group and then id. A null text or group is treated as empty. Ids may be null,
    duplicate rows each get a slot, and other columns are ignored. Texts are scanned once and are
    not shuffled.
    """
    checksum = coalesce(crc32(text_col), lit(0)).alias("text_crc32")
    metadata = materialize(
        docs.select(id_col, *_group_and_size(text_col, group_col), checksum)
    )
    assigned = lookup_join(
        metadata,
        assign_groups_to_shards(metadata, n_shards, lane_groups),
        ["group"],
        small=False,
    )
    numbered = number_rows(assigned, ["shard"], ["group", id_col, "text_crc32"], "slot")
    return numbered.select(id_col, "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
) -> str:
    """Write the shards defined by :func:`shard_manifest` as Parquet and return the output directory.

    Each ``shard=N`` partition stores full rows in a ``doc`` struct, in slot order across its files.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"), *_group_and_size(text_col, group_col)
    )
    assigned = lookup_join(
        keyed_docs, assign_groups_to_shards(keyed_docs, n_shards), ["group"]
    )
    sort_cols = ["shard", "group", col("doc")[id_col]]
    sorted_docs = (
        assigned.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("shard", "doc")
    )
    return outputs.replace(
        docs.sparkSession, path, sorted_docs.write.partitionBy("shard").parquet
    )


def _group_and_size(text_col: str, group_col: str | None) -> list[Column]:
    group_key = coalesce(col(group_col or text_col).cast("string"), lit(""))
    size = coalesce(octet_length(text_col), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    return [unhex(md5(group_key)).alias("group"), size.alias("size")]


def _schedule_lanes(
    groups: DataFrame, lane: Column, loads_per_byte: list[float]
) -> DataFrame:
    def schedule_lane(table: pa.Table) -> pa.Table:
        sorted_groups = table.drop_columns("lane").sort_by(
            [("size", "descending"), ("group", "ascending")]
        )
        sizes = sorted_groups["size"].to_pylist()
        total_size = sum(sizes)
        loads = [load * total_size for load in loads_per_byte]
        shards = assign_least_loaded(sizes, loads, table["lane"][0].as_py())
        return sorted_groups.append_column("shard", pa.array(shards, pa.int32()))

    schema = StructType([*groups.schema]).add("shard", "integer")
    return (
        groups.withColumn("lane", lane)
        .groupBy("lane")
        .applyInArrow(schedule_lane, schema)
    )
