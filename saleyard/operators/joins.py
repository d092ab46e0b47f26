"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 1000
SALTS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, based on its size serialized as JSON."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two aggregates on their shared grouping keys, treating nulls as equal."""
    join_key = struct(*on).alias("_group")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*on), "_group")
        .drop("_group")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
    frequency: Column | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to a stored or checkpointed ``lookup_df`` with unique keys.

    A small lookup table is broadcast; pass ``small`` to reuse a :func:`fits_broadcast` result.
    A larger one uses a sort-merge join with the hot keys of ``df`` salted, so that any unsalted
    key has at most 1,000 rows or 0.1% of all rows. If the lookup table can rank its own keys,
    pass that expression as ``frequency`` to avoid an extra scan of ``df``.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), how)

    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    if frequency is None:
        key_counts = (
            df.groupBy(key_hash.alias("key")).count().filter(col("count") > SALTS)
        )
    else:
        key_counts = lookup_df.select(key_hash.alias("key"), frequency.alias("count"))
    hot_keys = key_counts.orderBy(desc("count")).take(HOT_KEYS)
    n_salts = when(key_hash.isin([row.key for row in hot_keys]), SALTS).otherwise(1)
    # Salt by partition ID rather than row content so that exact duplicates are distributed too.
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
