"""Helpers for running NumPy code over a text column in size-bounded chunks of whole texts."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2**20

BatchMetricFn = Callable[[list[bytes]], Iterable[Sequence]]


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte classes for word splitting. All non-ASCII characters are treated as letters.
NON_BLANK = byte_classes(rb"\S")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xff]")
WORDS_AND_SIGNS = byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


@dataclass(frozen=True)
class TokenizedBatch:
    """Flattened words for a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The source text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of the distinct words, and each word's index into those hashes."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.take(*self.distinct())


def split_words(
    texts: list[bytes], class_table: bytes, lower: bool = True
) -> TokenizedBatch:
    """Split texts into maximal runs of the same nonzero byte class; ``lower`` lowercases A to Z."""
    joined = b" ".join([b"", *texts, b""])
    class_ids = np.frombuffer(joined.translate(class_table), np.uint8)
    run_offsets = np.r_[0, np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1]
    buffers = [
        None,
        pa.py_buffer(run_offsets),
        pa.py_buffer(joined.lower() if lower else joined),
    ]
    runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
    word_indices = np.flatnonzero(class_ids[run_offsets])
    word_starts = run_offsets[word_indices]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    offsets = np.searchsorted(word_starts, text_starts)
    return TokenizedBatch(
        runs.take(word_indices),
        offsets,
        word_starts - np.repeat(text_starts[:-1], np.diff(offsets)),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.r_[0, np.cumsum(values)][offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of at most ``chunk_bytes`` plus one text. Nulls become empty."""
    chunk, size = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append(value.as_py() or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_text_batches(
    text_col: Column | str,
    metric_fn: BatchMetricFn,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct per text. ``metric_fn`` maps a chunk of texts to one sequence per field."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_chunk(chunk: list[bytes]) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(metric_fn(chunk), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return arrow_udf(measure_batch, return_type)(text_col)


def wrap_with_result(docs: DataFrame, result: Column) -> DataFrame:
    """Return each input row as a ``row`` struct, with ``result`` in a ``found`` column.

    This avoids column name collisions and keeps downstream filters from re-evaluating ``result``.
    """
    return docs.select(struct("*").alias("row"), explode(array(result)).alias("found"))
