"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each response is converted within its input partition, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    length,
    lit,
    lower,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from saleyard.llm.warc import digest, get_header, record_headers, record_id, write_warc
from saleyard.llm.web_pages import parse_response
from saleyard.session import materialize

SUFFIXES = {"metadata": ".warc.wat.gz", "conversion": ".warc.wet.gz"}


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record and a ``conversion`` record for each response in ``records``.

    Returns ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``headers`` and ``block``.
    Both records reference each other and the response's id, URI, date and digests. The metadata
    record is JSON with the response's WARC and HTTP headers, computed digests and whether they match
    the declared ones, title and links. The conversion record holds its full visible text.

    A response with no extractable text, such as an image or a null block, yields only a metadata
    record that reports the error. A missing id is derived from the content; other missing headers
    are omitted. Duplicate responses yield duplicate records with identical ids. Records of other
    types or without headers are skipped, and other columns are ignored.
    """
    headers = col("headers")
    block = col("block")
    page = col("page")
    responses = records.filter(
        lower(get_header(headers, "WARC-Type")) == "response"
    ).select(
        headers,
        coalesce(block, lit(b"")).alias("block"),
        parse_response(block).alias("page"),
    )
    payload = substring(block, page["head_bytes"] + 1, length(block))
    enriched = responses.select(
        headers,
        page,
        coalesce(get_header(headers, "WARC-Record-ID"), record_id(block)).alias(
            "refers_to"
        ),
        get_header(headers, "WARC-Target-URI").alias("target_uri"),
        get_header(headers, "WARC-Date").alias("date"),
        _verify_digest(block, get_header(headers, "WARC-Block-Digest")).alias(
            "block_digest"
        ),
        _verify_digest(payload, get_header(headers, "WARC-Payload-Digest")).alias(
            "payload_digest"
        ),
    )
    metadata = struct(
        headers.alias("warc_headers"),
        "block_digest",
        "payload_digest",
        page.dropFields("text").alias("response"),
    )
    blocks_by_type = create_map(
        lit("metadata"), to_json(metadata), lit("conversion"), page["text"]
    )
    derived = enriched.select(
        *enriched.columns[2:],
        page["text"].isNotNull().alias("paired"),
        explode(blocks_by_type.cast("map<string,binary>")).alias("warc_type", "block"),
    )
    return derived.filter(block.isNotNull()).select(
        "warc_type",
        _derived_id(col("warc_type")).alias("record_id"),
        "refers_to",
        "target_uri",
        _derived_headers().alias("headers"),
        block,
    )


def write_derivatives(records: DataFrame, path: str) -> dict[str, str]:
    """Write the output of :func:`derive_records` as WAT and WET files; return both directories."""
    derived = materialize(derive_records(records))
    return {
        warc_type: write_warc(
            derived.filter(col("warc_type") == warc_type), f"{path}/{warc_type}", suffix
        )
        for warc_type, suffix in SUFFIXES.items()
    }


def _verify_digest(data: Column, expected: Column) -> Column:
    computed = digest(data)
    matches = when(
        expected.rlike("(?i)^sha1:[A-Z2-7]{32}$"), upper(expected) == upper(computed)
    )
    return struct(
        expected.alias("stated"), computed.alias("computed"), matches.alias("matches")
    )


def _derived_id(warc_type: Column) -> Column:
    return record_id(concat(warc_type, "refers_to"))


def _derived_headers() -> Column:
    is_text = col("warc_type") == "conversion"
    paired_type = when(is_text, "metadata").otherwise("conversion")
    fields = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": _derived_id(col("warc_type")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "Source-Block-Digest": coalesce("block_digest.stated", "block_digest.computed"),
        "Source-Payload-Digest": coalesce(
            "payload_digest.stated", "payload_digest.computed"
        ),
        "Derived-With": when(col("paired"), _derived_id(paired_type)),
        "Content-Type": when(is_text, "text/plain; charset=utf-8").otherwise(
            "application/json"
        ),
    }
    return record_headers(fields, col("block"))
