"""Per-document token counts for flat token files that have no index.

Files are split into blocks at fixed offsets, so a single large file is processed in parallel across
the cluster. Each block is searched for the separator with one vectorised comparison. A prefix scan
over one summary row per block then gives the number of documents preceding each block and the start
offset of its first document.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from saleyard.llm.files import open_file
from saleyard.session import materialize

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 16

_SCAN_SCHEMA = "file string, first long, ends array<long>, file_tokens long"


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``doc_no``, ``first_token``, ``n_tokens`` and ``closed`` for each document.

    ``files`` has the ``file`` and ``n_bytes`` columns from :func:`saleyard.llm.files.list_files`,
    and each file is an array of NumPy type ``dtype``. Documents are numbered from 0 within each
    file. ``n_tokens`` excludes the separator, so consecutive separators produce an empty document.
    Tokens after the last separator form a document with ``closed`` set to false, and a trailing
    partial token is ignored. A document may span any number of blocks. Empty files and rows with
    nulls are skipped, the file list is deduplicated, and other columns are ignored.
    """
    n_tokens = floor(F.max("n_bytes") / np.dtype(dtype).itemsize).alias("file_tokens")
    file_sizes = files.groupBy("file").agg(n_tokens).dropna().filter("file_tokens > 0")
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = materialize(
        file_sizes.select("file", explode(block_starts).alias("first"), "file_tokens")
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    partitioned_blocks = blocks.repartition(
        max(parallelism, ceil(blocks.count() / BLOCKS_PER_TASK)), "file", "first"
    )
    scan_partition = partial(_scan_blocks, separator, np.dtype(dtype), block_tokens)
    scanned_blocks = materialize(
        partitioned_blocks.mapInArrow(scan_partition, _SCAN_SCHEMA)
    )

    summaries = scanned_blocks.select(
        "file",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "file",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )

    def build_document_struct(end, i):
        start = coalesce(get("ends", i - 1), "end_before") + 1
        return struct(
            (col("docs_before") + i).alias("doc_no"),
            start.alias("first_token"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("closed"),
        )

    blocks_with_offsets = scanned_blocks.join(block_offsets, ["file", "first"])
    return blocks_with_offsets.select(
        "file", inline(transform("ends", build_document_struct))
    )


def token_totals(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_tokens` output per file, plus a grand total row with a null ``file``."""
    return counts.rollup("file").agg(
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        count_if(col("n_tokens") == 0).alias("n_empty"),
        count_if(~col("closed")).alias("n_unclosed"),
    )


def _scan_blocks(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, block_start, file_tokens in zip(*batch.to_pydict().values()):
            n_tokens = min(block_tokens, file_tokens - block_start)
            with open_file(uri) as file:
                content = file.read_at(
                    n_tokens * dtype.itemsize, block_start * dtype.itemsize
                )
            tokens = np.frombuffer(content, dtype, n_tokens)
            doc_ends = np.flatnonzero(tokens == separator) + block_start
            if block_start + n_tokens == file_tokens and tokens[-1] != separator:
                doc_ends = np.append(doc_ends, file_tokens)
            row = {
                "file": [uri],
                "first": [block_start],
                "ends": [doc_ends],
                "file_tokens": [file_tokens],
            }
            yield pa.record_batch(row)
