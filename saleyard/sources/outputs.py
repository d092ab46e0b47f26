"""Atomic writes to the cluster's file system.

Output is written to a hidden staging directory and renamed into place, so any visible directory
is complete. Published output is never overwritten or deleted. *Replacing* an output adds a new
version directory (``v000001``, ``v000002``, ...), and readers use the latest one. A version may
record its *source*, a fingerprint of the data and settings used to build it. *Appending* to an
output adds a ``part=N`` directory, and readers load all parts.
"""

import json
import logging
import posixpath
import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleyard.session import shared_dir
from saleyard.sources.tables import local_table

logger = logging.getLogger(__name__)

Writer = Callable[[str], None]

# Standard CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Serializes version number allocation across concurrent jobs in the same application.
_NUMBERING_LOCK = threading.Lock()


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the application's shared directory."""
    return f"{shared_dir(spark)}/run-{uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a new :func:`scratch_dir` and delete it recursively on exit."""
    temp_dir = scratch_dir(spark)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _locate(spark, temp_dir)
        fs.delete(hadoop_path, True)


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new :func:`scratch_dir`."""
    return out_dir or scratch_dir(spark)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its URI."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return absolute_uri(spark, path)


def publish(spark: SparkSession, path: str, write: Writer) -> str:
    """Atomically create directory ``path`` with ``write`` unless it exists, and return the path."""
    if not exists(spark, path):
        _move_into_place(spark, _write_to_staging(posixpath.dirname(path), write), path)
    return path


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return an output's latest version directory, or ``None`` if it has no versions."""
    return max(_glob(spark, f"{path}/v[0-9]*[0-9]"), key=_folder_number, default=None)


def require_latest_version(spark: SparkSession, path: str) -> str:
    """Like :func:`find_latest_version`, but raise ``FileNotFoundError`` if no version exists."""
    version_dir = find_latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return version_dir


def replace(
    spark: SparkSession, path: str, write: Writer, source: str | None = None
) -> str:
    """Publish a new version of an output. The previous one stays current until this succeeds."""
    staging = _write_to_staging(path, write)
    if source is not None:
        write_json(spark, f"{staging}/_source.json", {"source": source})
    with _NUMBERING_LOCK:
        latest = find_latest_version(spark, path)
        version = f"{path}/v{_folder_number(latest) + 1 if latest else 1:06d}"
        _move_into_place(spark, staging, version)
    return version


def read_source_fingerprint(spark: SparkSession, version: str) -> str | None:
    """Return the source fingerprint recorded for a version, if any."""
    metadata_path = f"{version}/_source.json"
    return (
        read_json(spark, metadata_path)["source"]
        if exists(spark, metadata_path)
        else None
    )


def refresh_if_stale(spark: SparkSession, path: str, write: Writer, source: str) -> str:
    """Return the latest version if its fingerprint matches ``source``, else publish a new one."""
    latest = find_latest_version(spark, path)
    if latest and read_source_fingerprint(spark, latest) == source:
        return latest
    return replace(spark, path, write, source)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    version_dir = replace(
        spark, path, df.write.partitionBy(*partition_by).parquet, source
    )
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by :func:`overwrite_table`, or a plain Parquet table."""
    return spark.read.parquet(find_latest_version(spark, path) or path)


def write_ranking(ranked_df: DataFrame, path: str) -> str:
    """Publish a new version of a small ranking as one headerless CSV file, sorted by ``pos``."""
    sorted_df = ranked_df.coalesce(1).sortWithinPartitions("pos").drop("pos")
    return replace(
        ranked_df.sparkSession, path, sorted_df.write.options(**CSV_DIALECT).csv
    )


def next_part_number(spark: SparkSession, path: str) -> int:
    """Return the next part number of an append-only table, or 0 for a new table."""
    return max(map(_folder_number, _glob(spark, f"{path}/part=*")), default=-1) + 1


def append_idempotent(
    df: DataFrame, path: str, part: int, partition_by: Sequence[str] = ()
) -> str:
    """Append ``df`` to a table as the given part. This is a no-op if the part already exists."""
    write = df.write.partitionBy(*partition_by).parquet
    return publish(df.sparkSession, f"{path}/part={part}", write)


def read_parts(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all parts of an append-only table, returning an empty DataFrame if there are none."""
    if not exists(spark, path):
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("part")


def report_metrics(metrics_df: DataFrame, path: str) -> None:
    """Write a job's small metrics table to ``path`` and log each row."""
    for row in overwrite_table(metrics_df, path).collect():
        logger.info("%s: %s", posixpath.basename(path), row.asDict())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _write_to_staging(parent_dir: str, write: Writer) -> str:
    staging = posixpath.join(parent_dir, f"_staging-{uuid4().hex}")
    write(staging)
    return staging


def _move_into_place(spark: SparkSession, staging: str, path: str) -> None:
    fs, source = _locate(spark, staging)
    renamed = fs.rename(source, _locate(spark, path)[1])
    # If the target directory was created concurrently, the rename nests the source inside it.
    if not renamed or exists(spark, f"{path}/{posixpath.basename(staging)}"):
        raise OSError(f"could not publish {path}; is another run writing to it?")
    logger.info("published %s", path)


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def _folder_number(path: str) -> int:
    return int(re.search(r"\d+$", path).group())


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
