"""Declared schemas of the input tables, as ordered ``{column: type}`` mappings."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

AD_FIELDS: Schema = {
    "id": "bigint",
    "breed": "string",
    "breed_str": "string",
    "price": "bigint",
    "color": "string",
    "place": "string",
    "age": "double",
    "zip": "string",
    "height": "string",
    "temperament": "int",
    "warmblood": "boolean",
    "sold": "boolean",
    "soldhere": "boolean",
    "gender": "string",
    "forsale": "boolean",
    "forlease": "boolean",
    "registered": "boolean",
    "skills": "array<string>",
    "description": "string",
}

EXTRACTED_ADS_SCHEMA: Schema = {"fetch_id": "bigint", **AD_FIELDS}

_FILE_ARCHIVE_SCHEMA: Schema = {
    "file_name": "string",
    "written_at": "timestamp",
    "body": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "scraped_ads": {
        "row_no": "bigint",
        "batch_id": "bigint",
        "search_key": "string",
        "scraped_at": "timestamp",
        "src_id": "bigint",
        **AD_FIELDS,
    },
    "ad_pages": {
        "fetch_id": "bigint",
        "ad_id": "bigint",
        "search_key": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "listing_pages": {
        "page_id": "bigint",
        "prev_page_id": "bigint",
        "search_key": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "seen_ids": {"ad_id": "bigint"},
    "csv_files": _FILE_ARCHIVE_SCHEMA,
    "bad_id_files": _FILE_ARCHIVE_SCHEMA,
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "breed": "string",
        "age": "string",
        "inches": "string",
        "gender": "string",
        "color": "string",
        "price": "string",
    },
    "car_listings": {
        "listing_id": "bigint",
        "model_year": "int",
        "cylinders": "int",
        "drive": "string",
        "extra": "string",
        "fuel": "string",
        "odometer": "bigint",
        "title_stat": "string",
        "transmission": "string",
        "body_type": "string",
        "price": "bigint",
    },
    "breeds": {"pos": "bigint", "breed": "string"},
    "breed_groups": {"breed": "string", "breed_group": "string"},
    "word_lists": {"pos": "bigint", "kind": "string", "term": "string"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def check_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the declared columns, or raise an error listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {dtype}, found {actual_types.get(name, 'no such column')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema)
