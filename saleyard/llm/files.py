"""Random-access and streaming binary file I/O for tasks, on any PyArrow-supported file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list file URIs (``file``) and sizes (``n_bytes``) without opening the files."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        col("_metadata.file_path").alias("file"), col("length").alias("n_bytes")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_writing-{uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
