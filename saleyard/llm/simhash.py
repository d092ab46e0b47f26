"""Near-duplicate detection using SimHash fingerprints and covering hashing.

Finding the groups scans the texts once and never shuffles them. Fingerprints are deduplicated
before the search, so exact duplicates add nothing to the search cost.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from saleyard.llm.components import connected_components
from saleyard.llm.covering import BITS, BUCKET_SIZE, find_near_duplicate_edges
from saleyard.llm.texts import map_text_batches
from saleyard.operators.joins import lookup_join
from saleyard.operators.ordering import first_per_key
from saleyard.session import materialize

_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: shingle size, hash seed and maximum Hamming distance for a match."""

    shingle_words: int = 4
    seed: int = 42
    radius: int = 4
    bucket_size: int = BUCKET_SIZE

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        the shingle size forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shifted_words = (
            islice(words, i, None) for i in range(min(self.shingle_words, len(words)))
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(self.seed)
        )
        bit_votes = np.zeros(BITS, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, BITS)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
        return np.packbits(bit_votes > 0).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and group ``component_id`` for each input row.

    A group is a connected component of fingerprints linked within the Hamming radius, identified
    by its minimum id. Null and empty texts have fingerprint 0 and are matched like any other text.
    Rows with a null id belong to their group but don't determine its id. Duplicate rows are
    preserved, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, col(id_col), text_col, config)
    grouped = lookup_join(
        fingerprints, _find_duplicate_groups(fingerprints, config), ["fingerprint"]
    )
    component_id = coalesce("first", "key").alias("component_id")
    return grouped.select(col("key").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the minimum id. Null ids sort last, and ties are broken by a content hash.
    """
    key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("content"),
    )
    fingerprints = _compute_fingerprints(docs, key, text_col, config)
    members = lookup_join(
        fingerprints,
        _find_duplicate_groups(fingerprints, config),
        ["fingerprint"],
        "inner",
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )

    flagged_docs = lookup_join(
        docs.select(struct("*").alias("row"), key.alias("key")), duplicate_keys, ["key"]
    )
    deduplicated = flagged_docs.filter(col("stays").isNull())
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(flagged_docs.filter("stays"), ["key"], [to_json("row")])
        )
    return deduplicated.select("row.*")


def _compute_fingerprints(
    docs: DataFrame, key: Column, text_col: str, config: SimHashConfig
) -> DataFrame:
    result = map_text_batches(
        text_col, lambda texts: [[*map(config.fingerprint, texts)]], "value long"
    )
    return materialize(
        docs.select(key.alias("key"), result["value"].alias("fingerprint"))
    )


def _find_duplicate_groups(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the fingerprints in multi-row groups, with each group's minimum key as ``first``."""
    min_key = F.min("first").alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, config.radius, config.bucket_size
        )
    )
    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    duplicates = materialize(
        with_roots.filter(col("root").isNotNull() | (col("n_rows") > 1)).select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    group_min_keys = materialize(duplicates.groupBy("root").agg(min_key))
    return materialize(
        lookup_join(duplicates.drop("first"), group_min_keys, ["root"]).drop("root")
    )
