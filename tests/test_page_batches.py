"""Test that Python workers receive pages in batches of a few MB, regardless of partition size."""

from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from saleyard.functions import html
from saleyard.operators import extraction
from saleyard.plans import end_to_end, scraping, streams, validating
from saleyard.session import small_batches
from tests import builders

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def long_pages(spark):
    """Generate 6 MB of synthetic pages per core."""
    page = builders.make_ad_html() + " " * 200_000
    return [
        builders.make_ad_page(i, i, page)
        for i in range(30 * spark.sparkContext.defaultParallelism)
    ]


@pytest.fixture(scope="module")
def pages_dir(long_pages, tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("long_pages"),
        ad_pages=long_pages,
        listing_pages=[builders.make_listing_page(1, None, *range(len(long_pages)))],
        price_requests=[builders.make_request(1)],
    )


@pytest.fixture(autouse=True)
def large_batches_fail(spark):
    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 3_000_000:
            raise ValueError(f"a batch of {pages.nbytes} bytes")
        return pages

    def checked_page_cells(pages, *layout):
        return html.page_cells(check_batch_size(pages), *layout)

    with mock.patch.object(extraction, "page_cells", checked_page_cells):
        yield
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_small_batches_preserves_existing_session_limit(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    try:
        with small_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_pages_to_quotes(spark, pages_dir, long_pages):
    quotes_df = end_to_end.pages_to_quotes(spark, pages_dir)
    assert quotes_df.first().n_training_ads == len(long_pages)


def test_quarantine_ad_pages(spark, pages_dir):
    assert scraping.quarantine_ad_pages(spark, pages_dir).isEmpty()


def test_listings_to_ads(spark, pages_dir, long_pages):
    stored_df = end_to_end.listings_to_ads(spark, pages_dir)
    assert [row.outcome for row in stored_df.collect()] == ["ad"] * len(long_pages)


def test_stream_extract_ads(spark, pages_dir, long_pages, tmp_path):
    builders.write_rows(tmp_path / "arrived.parquet", "ad_pages", long_pages)
    stored_df = streams.stream_extract_ads(spark, pages_dir, landing_dir=str(tmp_path))
    assert [row.outcome for row in stored_df.collect()] == ["ad"] * len(long_pages)


def test_validate_saved_model(spark, pages_dir, long_pages):
    metrics = validating.validate_saved_model(spark, pages_dir).collect()
    assert {row.dataset: row.n_ads for row in metrics} == {
        "stored": 0,
        "pages": len(long_pages),
    }
