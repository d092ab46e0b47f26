"""Parse and serialize ad batches in the crawler's CSV format.

Spark's CSV reader assumes one header for all files and does not number records. Here the header
varies by file, and the record number is the key. Batch files are small enough to read whole, so
they are split into records and fields with regular expressions in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from saleyard.functions.strings import DECIMAL, INTEGER, cast_if_matches
from saleyard.sources.schemas import AD_FIELDS, Schema

CSV_FIELDS: Schema = {"src_id": "bigint", **AD_FIELDS}

# Maps column names to CSV headers where the two differ.
CSV_HEADERS = {
    "src_id": "",
    "breed_str": "breedStr",
    "place": "location",
    "temperament": "temp",
    "description": "desc",
}

# Quoting only begins at the start of a field; an unclosed quote consumes the rest of the input.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'

_ITEM_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_LIST_PATTERN = rf"\A\[ *+(?:{_ITEM_PATTERN}(?: *+, *+{_ITEM_PATTERN})*+)?+ *+\]\z"


def parse_batches(
    files: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``(file_name, body)`` rows into typed records with a 1-based ``record_no``.

    Records with the wrong field count keep their raw text in ``malformed``. Each file also yields a
    row numbered 0, so files without records still appear. Columns missing from a file's header take
    their raw value from ``defaults``, or are null. Requires no shuffle, so it suits streaming.
    """

    def extract_field(name: str) -> Column:
        position = col("places")[name]
        value = _unquote(get("fields", position - 1))
        if name in (defaults or {}):
            value = when(position == 0, defaults[name]).otherwise(value)
        return value.alias(name)

    malformed = when(size("fields") != col("width"), col("raw")).alias("malformed")
    records = _split_records(files)
    raw_fields = records.select(
        "file_name", "record_no", malformed, *map(extract_field, CSV_FIELDS)
    )
    return raw_fields.withColumns(
        {name: _cast_field(col(name), dtype) for name, dtype in CSV_FIELDS.items()}
    )


def is_well_formed() -> Column:
    """Return a predicate matching well-formed records in :func:`parse_batches` output."""
    return (col("record_no") > 0) & col("malformed").isNull()


def loaded_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records from :func:`parse_batches` output."""
    return parsed.filter(is_well_formed()).drop("malformed")


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records from :func:`parse_batches` output as raw text."""
    malformed = parsed.filter(col("malformed").isNotNull())
    return malformed.select("file_name", "record_no", col("malformed").alias("raw"))


def to_batch_format(ads: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ads to the batch file's headers and value formats, followed by ``extra_cols``."""
    fields = (col(name).alias(CSV_HEADERS.get(name, name)) for name in CSV_FIELDS)
    return serialize_csv_columns(ads).select(*fields, *extra_cols)


def serialize_csv_columns(df: DataFrame) -> DataFrame:
    """Serialize boolean and string array columns in the format :func:`parse_batches` expects."""

    def quote_item(item: Column) -> Column:
        quote = when(item.contains("'"), '"').otherwise("'")
        return concat(quote, item, quote)

    def serialize_value(value: Column, dtype: str) -> Column:
        if dtype == "boolean":
            return when(value, "True").when(~value, "False")
        return concat(
            lit("["), array_join(transform(value, quote_item), ", "), lit("]")
        )

    to_serialize = [
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype in ("boolean", "array<string>")
    ]
    return df.withColumns(
        {name: serialize_value(col(name), dtype) for name, dtype in to_serialize}
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Split files into records with ``fields``, header ``width`` and positions (``places``)."""
    positions = (
        array_position("header", CSV_HEADERS.get(name, name)).cast("int").alias(name)
        for name in CSV_FIELDS
    )
    return (
        files.withColumn("records", regexp_extract_all("body", lit(_RECORD_PATTERN), 0))
        .withColumn("header", transform(_split_fields(get("records", 0)), _unquote))
        .withColumns({"width": size("header"), "places": struct(*positions)})
        .select(
            "file_name",
            "width",
            "places",
            posexplode_outer("records").alias("no", "raw"),
        )
        .withColumn("record_no", coalesce("no", lit(0)).cast("bigint"))
        .withColumn("fields", _split_fields(col("raw")))
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    inner, trailing = (
        regexp_extract(field, _QUOTED_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(inner, lit('""'), lit('"')), trailing)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return when(text != "", text)
    if dtype == "boolean":
        return when(text == "True", True).when(text == "False", False)
    if dtype == "array<string>":
        items = regexp_extract_all(text, lit(r"""(?s)(['"])(.*?)\1"""), 2)
        return when(text.rlike(_LIST_PATTERN), items)
    return cast_if_matches(text, DECIMAL if dtype == "double" else INTEGER, dtype)
