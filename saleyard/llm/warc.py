"""Read and write WARC files (ISO 28500) as rows with a ``headers`` map and a binary ``block``."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    lpad,
    map_entries,
    map_filter,
    map_from_arrays,
    map_values,
    regexp_replace,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleyard.llm.files import create_file, open_file
from saleyard.llm.spans import let
from saleyard.sources import outputs

BATCH_BYTES = 2**22

_RECORD_SCHEMA = "file string, record_no long, headers map<string,string>, block binary, damage string"
_MAX_LINE_BYTES = 2**20
_MAX_LENGTH_DIGITS = 32
_GZIP_MAGIC = b"\x1f\x8b"


def get_header(headers: Column | str, name: str) -> Column:
    """Look up a header by case-insensitive name, returning null if it is missing."""
    return get(
        map_values(map_filter(headers, lambda key, _: lower(key) == name.lower())), 0
    )


def digest(data: Column) -> Column:
    """Return the WARC digest of ``data``: its Base32-encoded SHA-1, prefixed with ``sha1:``."""

    def to_base32(sha1: Column) -> Column:
        parts = (
            lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)
        )
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
        return translate(concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return concat(lit("sha1:"), let(F.sha1(data), to_base32))


def record_id(name: Column) -> Column:
    """Derive a deterministic UUID from ``name`` so that task retries produce the same record."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(F.sha1(name), pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def record_headers(fields: dict[str, Column], block: Column) -> Column:
    """Build single-line headers from the non-null fields plus the digest and length of ``block``."""
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": length(block),
    }
    values = (
        translate(value.cast("string"), "\r\n", "  ") for value in fields.values()
    )
    headers = map_from_arrays(lit(list(fields)), array(*values))
    return map_filter(headers, lambda _, value: value.isNotNull())


def serialize_record(
    headers: Column | str = "headers", block: Column | str = "block"
) -> Column:
    """Serialize a record to WARC/1.1 bytes."""
    lines = transform(
        map_entries(headers), lambda e: concat_ws(": ", e["key"], e["value"])
    )
    header_text = concat_ws("\r\n", lit("WARC/1.1"), lines, lit("\r\n"))
    return concat(
        header_text.cast("binary"), coalesce(block, lit(b"")), lit(b"\r\n\r\n")
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Stream records from plain or gzipped files listed by :func:`saleyard.llm.files.list_files`.

    Returns ``file``, a zero-based ``record_no``, ``headers``, ``block`` and ``damage`` (null for a
    valid record). Bytes between records are skipped. A truncated or corrupt file yields all readable
    records, followed by one with ``damage`` set. Repeated headers are joined with commas.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            for record_no, record in enumerate(_read_file(uri)):
                rows.append(dict(zip(schema.names, (uri, record_no, *record))))
                buffered_bytes += len(record[1]) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").dropna().mapInArrow(read_partition, _RECORD_SCHEMA)


def write_warc(
    records: DataFrame, path: str, suffix: str = ".warc.gz", level: int = 3
) -> str:
    """Write one file per partition, gzipping each record separately; return the output directory."""
    spark = records.sparkSession

    def write(staging_path: str) -> None:
        staging_dir = outputs.make_folder(spark, staging_path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with create_file(
                f"{staging_dir}/part-{TaskContext.get().partitionId():05d}{suffix}"
            ) as file:
                for batch in batches:
                    for record in batch[0]:
                        file.write(gzip.compress(record.as_py(), level, mtime=0))
            yield from ()

        write_df = records.select(serialize_record().alias("record")).mapInArrow(
            write_partition, "done boolean"
        )
        write_df.write.save(format="noop", mode="append")

    return outputs.replace(spark, path, write)


def _read_file(uri: str) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, BATCH_BYTES)
        is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield from _read_records(
                gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {}, b"", "corrupt_gzip"


def _read_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        headers, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip()
            else:
                name, _, value = (part.strip() for part in line.partition(":"))
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        content_length = next(
            (v for name, v in headers.items() if name.lower() == "content-length"), ""
        )
        if not content_length.isdecimal() or len(content_length) > _MAX_LENGTH_DIGITS:
            yield headers, b"", "no_length"
            continue
        chunks, remaining = [], int(content_length)
        while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        yield headers, b"".join(chunks), "cut_short" if remaining else None
