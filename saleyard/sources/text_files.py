"""Read and write directories of small text files as ``(file_name, body)`` rows."""

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from saleyard.sources import outputs

# By default a file stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Marks an extension that was appended to a file name. Never appears in an escaped name.
_ADDED_SUFFIX_MARKER = "~"


def read_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively read files whose names match a glob, with the relative path as ``file_name``."""
    return _read_whole_files(spark, spark.read, directory, pattern)


def stream_files(
    spark: SparkSession, directory: str, pattern: str, max_files: int
) -> DataFrame:
    """Like :func:`read_files`, but stream up to ``max_files`` new files per trigger."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    return _read_whole_files(
        spark, reader.option("maxFileAge", MAX_FILE_AGE), directory, pattern
    )


def unpack(archive_df: DataFrame, directory: str, extension: str) -> str:
    """Write ``(file_name, body)`` rows as files in a new directory, from the executors.

    File names come from the data, so they are escaped to prevent path traversal and to stop Spark
    from treating them as hidden files or glob patterns. All names end in ``extension``. Use
    :func:`restore_file_names` to recover the original names after reading.
    """
    spark = archive_df.sparkSession
    escaped = _escape_file_name(col("file_name"))
    with_extension = concat(escaped, lit(_ADDED_SUFFIX_MARKER + extension))
    files_df = archive_df.select(
        when(escaped.endswith(extension), escaped)
        .otherwise(with_extension)
        .alias("name"),
        # Spark skips zero-byte files, so write a newline for an empty body.
        when(col("body") != "", col("body"))
        .otherwise("\n")
        .cast("binary")
        .alias("body"),
    )

    def write_files(staging: str) -> None:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        uri = re.sub(r"^s3a:", "s3:", outputs.make_folder(spark, staging))

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for name, body in zip(*batch.to_pydict().values()):
                    path = f"{root}/{name}"
                    fs.create_dir(posixpath.dirname(path))
                    with fs.open_output_stream(path, compression=None) as stream:
                        stream.write(body)
                yield batch.select(["name"])

        files_df.mapInArrow(write_batches, "name string").write.save(
            format="noop", mode="append"
        )

    return outputs.publish(spark, directory, write_files)


def restore_file_names(files_df: DataFrame) -> DataFrame:
    """Restore the original ``file_name`` of files written by :func:`unpack`."""
    return files_df.withColumn(
        "file_name", url_decode(substring_index("file_name", _ADDED_SUFFIX_MARKER, 1))
    )


def _escape_file_name(name: Column) -> Column:
    escaped = replace(url_encode(name), lit("*"), lit("%2A"))
    # Keep a slash as a path separator only when it is between two safe characters.
    with_separators = regexp_replace(
        escaped, r"(?<=[\w-])(?<!%2F)%2F(?=[A-Za-z0-9])", "/"
    )
    return regexp_replace(regexp_replace(with_separators, r"^\.", "%2E"), "^_", "%5F")


def _read_whole_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    directory: str,
    pattern: str,
) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(directory, pathGlobFilter=pattern, recursiveFileLookup=True)
    depth = len(re.findall(r"[^/]+", outputs.absolute_uri(spark, directory)))
    relative_path = regexp_replace(
        "_metadata.file_path", rf"^(?:[^/]+/+){{{depth}}}", ""
    )
    name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return files_df.select(
        name.alias("file_name"), col("content").cast("string").alias("body")
    )
