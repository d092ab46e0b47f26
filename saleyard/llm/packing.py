"""Best-fit packing of documents into training sequences of several allowed lengths.

The plan uses only token counts. Document chunks are hash-partitioned into pools of a few thousand,
which mixes the sources and bounds the work per task. Each pool is packed independently, at a cost
of at most one final, partially filled sequence per pool.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from saleyard.llm.tokenizer import Tokenizer
from saleyard.operators.joins import lookup_join
from saleyard.session import materialize, repartition_by_key

LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_PIECES = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "position", "capacity", "filled")


def training_costs(
    lengths: Sequence[int], overhead: float = 256.0, attention_span: float = 32768.0
) -> dict[int, float]:
    """Map each sequence length to its cost: fixed overhead plus token and attention terms."""
    return {n: overhead + n + n * n / attention_span for n in lengths}


COSTS = training_costs(LENGTHS)


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int, int]]:
    """Return (bin id, position, capacity, bin fill) per item. ``sizes`` must be sorted descending.

    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with
    the capacity that has the lowest cost per usable token, given the tokens left to pack. Finally,
    each bin is resized to the cheapest capacity that holds its contents. Ties are broken by earlier
    bin and smaller capacity.
    """
    open_bins, bin_fills, placements, remaining_tokens = [], [], [], sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= size
            )
            bin_id = len(bin_fills)
            bin_fills.append(0)
        placements.append((bin_id, bin_fills[bin_id]))
        bin_fills[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, n) for n, cost in costs.items() if n >= fill)[1]
        for fill in bin_fills
    ]
    return [
        (bin_id, position, capacities[bin_id], bin_fills[bin_id])
        for bin_id, position in placements
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = COSTS,
    pool_pieces: int = POOL_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a packing plan covering every token. ``costs`` maps each allowed length to its cost.

    A document consists of its tokens plus an end-of-document id; a null or empty text has only that
    id. Documents are split only if they exceed the maximum length.

    Returns one row per chunk: the id, the text's ``checksum``, ``copy`` (zero-based; duplicate rows
    are all packed), the chunk's ``first_token`` and ``n_tokens``, its ``sequence_id`` and
    ``position``, and that sequence's ``capacity`` and ``filled`` token count. The plan does not
    depend on input order or partitioning. Ids may be null, and other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("there must be a permitted length, and all must be positive")
    max_length, length = max(costs), col("length")
    lengths_df = docs.select(
        id_col,
        xxhash64(text_col).alias("checksum"),
        tokenizer.length(text_col).alias("length"),
    )
    lengths_df = materialize(lengths_df.groupBy(*lengths_df.columns).count())
    n_chunks = (
        lengths_df.agg(F.sum(col("count") * F.ceil(length / max_length))).first()[0]
        or 1
    )

    key_cols = [id_col, "checksum", "copy", "first_token"]
    chunks_df = (
        _replicate_rows(lengths_df, pool_pieces)
        .withColumn(
            "first_token", explode(sequence(lit(0), length - 1, lit(max_length)))
        )
        .select(
            *key_cols,
            least(length - col("first_token"), lit(max_length)).alias("n_tokens")
        )
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in key_cols),
    ]

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_chunks = pool.drop_columns("pool").sort_by(sort_keys)
        placements = np.array(
            best_fit_decreasing(sorted_chunks["n_tokens"].to_pylist(), costs)
        )
        placements[:, 0] += pool["pool"][0].as_py() << 32
        for name, values in zip(_PLACEMENT_COLUMNS, placements.T):
            sorted_chunks = sorted_chunks.append_column(name, pa.array(values))
        return sorted_chunks

    pooled_df = chunks_df.withColumn(
        "pool", pmod(xxhash64(*key_cols), ceil(n_chunks / pool_pieces))
    )
    schema = StructType(
        [
            *chunks_df.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build ``sequence_id``, ``starts`` and ``input_ids`` from a :func:`pack_documents` plan.

    ``starts`` holds each chunk's offset, for attention masks. The ids are padded to the sequence's
    capacity with the end-of-document id. A heavily duplicated row is tokenized once, and its chunks
    are distributed across tasks.
    """
    join_key = struct(id_col, "checksum").alias("key")
    texts_df = docs.select(
        id_col, xxhash64(text_col).alias("checksum"), col(text_col).alias("text")
    )
    deduped_df = texts_df.select(join_key, "text").dropDuplicates(["key"])
    tokens_df = materialize(
        deduped_df.select("key", tokenizer.ids("text").alias("ids"))
    )
    chunk = struct(
        "position", F.slice("ids", col("first_token") + 1, "n_tokens").alias("ids")
    )
    sequences_df = (
        lookup_join(
            materialize(plan.select("*", join_key)),
            tokens_df,
            ["key"],
            "inner",
            small=False,
        )
        .groupBy(
            "sequence_id", (col("capacity") - col("filled")).cast("int").alias("free")
        )
        .agg(sort_array(collect_list(chunk)).alias("pieces"))
    )
    padding = array_repeat(lit(tokenizer.end_of_document), "free")
    return sequences_df.select(
        "sequence_id",
        col("pieces.position").alias("starts"),
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
    )


def _replicate_rows(counts_df: DataFrame, run: int) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``.

    Copies are distributed across tasks in batches of ``run`` to avoid skew.
    """
    last_copy = col("count") - 1
    first_copy = col("copy")
    batches_df = counts_df.withColumn(
        "copy", explode(sequence(lit(0), last_copy, lit(run)))
    )
    repartitioned_df = repartition_by_key(
        batches_df.withColumn("run", xxhash64("*")), "run"
    ).drop("run")
    return repartitioned_df.withColumn(
        "copy", explode(sequence(first_copy, least(first_copy + run - 1, last_copy)))
    )
