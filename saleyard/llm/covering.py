"""Match 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing.

A covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) is a set of
bit masks such that any ``radius`` bits are all cleared by at least one mask. Each mask defines a
hash table keyed by the bits it selects, so every pair within the radius shares at least one bucket.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, xxhash64

from saleyard.operators.joins import lookup_join
from saleyard.session import materialize

BITS = 64
BUCKET_SIZE = 2048

# Bucket sizes are estimated by sampling; this is the expected sample count for a full bucket.
_PROBES_PER_BUCKET = 32
_BUCKET_COLUMNS = ["mask", "key"]


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Generate the ``2 ** (radius + 1) - 1`` masks of a covering family as signed 64-bit integers.

    Each bit position is assigned a vector of ``radius + 1`` bits. Mask ``v`` selects positions whose
    vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to all.
    """
    vectors = range(1, 2 ** (radius + 1))
    n_repeats, remainder = divmod(BITS, len(vectors))
    rng = random.Random(seed)
    bit_vectors = [*vectors] * n_repeats + rng.sample(vectors, remainder)
    rng.shuffle(bit_vectors)
    mask_bits = np.bitwise_count(np.bitwise_and.outer(vectors, bit_vectors)) % 2
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``high > low`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Each bucket emits
    fewer edges than it has members. A bucket whose estimated size exceeds ``bucket_size`` is split by
    combining its mask with those of another covering family. Every near-duplicate pair still shares
    a bucket, so ``bucket_size`` only affects how the work is partitioned.
    """
    members = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    stride = max(1, bucket_size // _PROBES_PER_BUCKET)
    assignments = []
    for level in count():
        masks = covering_masks(radius, level)
        sample = _assign_buckets(
            members.filter(xxhash64("fingerprint") % stride == 0), masks
        )
        sample_counts = sample.groupBy(_BUCKET_COLUMNS).count()
        oversized_buckets = materialize(
            sample_counts.filter(col("count") * stride > bucket_size)
        )
        if oversized_buckets.isEmpty():
            assignments.append(_assign_buckets(members, masks))
            break
        joined = lookup_join(
            _assign_buckets(members, masks), oversized_buckets, _BUCKET_COLUMNS
        )
        assignments.append(joined.filter(col("count").isNull()).drop("count"))
        to_split = joined.filter(col("count").isNotNull()).select("fingerprint", "mask")
        members = materialize(to_split.distinct())

    entries = reduce(DataFrame.unionByName, assignments).select("mask", "fingerprint")
    bucket_key = [col("fingerprint").bitwiseAND(col("mask")), "mask"]
    ordered = entries.repartition(*bucket_key).sortWithinPartitions(
        *bucket_key, "fingerprint"
    )
    return ordered.mapInArrow(
        partial(_find_edges_in_batches, radius), "high long, low long"
    )


def _assign_buckets(members: DataFrame, masks: list[int]) -> DataFrame:
    exploded = members.select("*", explode(lit(masks)).alias("added"))
    mask = col("mask").bitwiseOR(col("added"))
    key = col("fingerprint").bitwiseAND(mask)
    return exploded.select("fingerprint", mask.alias("mask"), key.alias("key"))


def _find_edges_in_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_bucket = np.zeros((2, 0), np.int64)
    for batch in batches:
        masks, fingerprints = entries = np.hstack(
            [pending_bucket, np.array(batch.columns)]
        )
        keys = fingerprints & masks
        bucket_ids = np.cumsum(
            np.r_[0, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]
        )
        pending_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield _spanning_edges(
            fingerprints[:pending_start], bucket_ids[:pending_start], radius
        )
        pending_bucket = entries[:, pending_start:]
    yield _spanning_edges(pending_bucket[1], np.zeros(pending_bucket.shape[1]), radius)


def _spanning_edges(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest one in its component, using union-find per bucket."""
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        if not len(left):
            break
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            roots_a = roots[matches]
            roots_b = roots[matches + offset]
            np.minimum.at(
                roots, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b)
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"high": fingerprints[non_root], "low": fingerprints[roots][non_root]}
    )
