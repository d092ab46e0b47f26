"""Parse raw ad pages into typed records, recording a reason for each parse failure."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from saleyard.functions import ad_fields
from saleyard.functions.html import page_cells
from saleyard.operators.ordering import first_per_key
from saleyard.sources.schemas import AD_FIELDS, EXTRACTED_ADS_SCHEMA, check_schema

# Zero-based cell index of each field in the site's ad table.
FIELD_POSITIONS = {
    "place": 2,
    "breed": 4,
    "birth": 6,
    "gender": 8,
    "height": 10,
    "color": 14,
    "warmblood": 20,
    "temperament": 22,
    "registered": 26,
    "forlease": 32,
    "forsale": 34,
    "price": 36,
    "skills": 38,
    "description": 40,
}


@dataclass(frozen=True)
class PageLayout:
    """Field locations on an ad page. Sold ads have ``sold_shift`` extra leading cells."""

    table_no: int = 3
    status_class: str = "navy"
    sold_shift: int = 1
    positions: dict[str, int] = field(default_factory=FIELD_POSITIONS.copy)


def locate_cells(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Add ``sold``, ``soldhere``, a ``cell`` struct of raw fields and a layout error code ``fault``."""
    parsed_page = page_cells(col("html"), layout.table_no, layout.status_class)
    status = col("_page.status")
    cells = col("_page.cells")
    offset = col("sold").cast("int") * layout.sold_shift
    raw_fields = (
        get(cells, offset + index).alias(name)
        for name, index in layout.positions.items()
    )
    layout_error = (
        when(col("html").isNull(), "no_html")
        .when(cells.isNull(), "no_table")
        .when(status.isNull(), "no_status")
        .when(size(cells) <= offset + max(layout.positions.values()), "short_table")
    )
    return (
        pages.withColumn("_page", parsed_page)
        .withColumn("sold", status.contains("SOLD") | status.contains("SALE PEND"))
        .withColumns(
            {
                "soldhere": status.contains("SOLD HERE"),
                "cell": struct(*raw_fields),
                "fault": layout_error,
            }
        )
        .drop("_page")
    )


def unpivot_field_cells(
    pages: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return one row of raw text per fetch and field, for pages that match the layout."""
    valid_pages = locate_cells(pages, layout).filter(col("fault").isNull())
    fields = (
        struct(lit(name).alias("field_name"), col("cell")[name].alias("cell_text"))
        for name in layout.positions
    )
    return deduplicate_fetches(valid_pages).select(
        "fetch_id", inline(array(*fields)), "sold", "soldhere"
    )


def parse_pages(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Parse each page into ad fields, or return a failure ``reason`` and the raw ``html``.

    Requires no shuffle, so it also works on streaming DataFrames. HTML is dropped from
    successfully parsed pages so that downstream steps don't have to shuffle it.
    """
    fields = _typed_fields()
    reason = coalesce(
        "fault",
        when(~col("cell.place").contains("\n"), "bad_place")
        .when(col("born").isNull(), "bad_birth")
        .when(~col("cell.height").contains("\n"), "bad_height"),
    )
    is_valid = col("reason").isNull()
    return (
        locate_cells(pages, layout)
        .withColumn("born", ad_fields.birth_date(col("cell.birth")))
        .withColumn("reason", reason)
        .select(
            "fetch_id",
            "ad_id",
            "search_key",
            "fetched_at",
            "reason",
            when(~is_valid, col("html")).alias("html"),
            *(when(is_valid, fields[name]).alias(name) for name in AD_FIELDS),
        )
    )


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. Rows with the same ``fetch_id`` are exact duplicates."""
    return first_per_key(df, ["fetch_id"], ["fetch_id"])


def readable_ads(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed ads from the output of :func:`parse_pages`."""
    return check_schema(parsed.filter(col("reason").isNull()), EXTRACTED_ADS_SCHEMA)


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that :func:`parse_pages` rejected, with the reason and raw HTML."""
    failed_pages = parsed.filter(col("reason").isNotNull())
    return failed_pages.select("fetch_id", "ad_id", "search_key", "reason", "html")


def select_best_attempts(parsed: DataFrame) -> DataFrame:
    """Return the first parseable fetch per search and ad, falling back to the first fetch."""
    order_by = [col("reason").isNotNull(), "fetch_id"]
    return first_per_key(parsed.drop("html"), ["search_key", "ad_id"], order_by)


def _typed_fields() -> dict[str, Column]:
    cell = col("cell")
    location = ad_fields.second_line(cell["place"])
    return {
        "id": col("ad_id"),
        "breed": ad_fields.breed(cell["breed"]),
        "breed_str": cell["breed"],
        "price": ad_fields.price(cell["price"]),
        "color": ad_fields.first_line(cell["color"]),
        "place": location,
        "age": ad_fields.age_in_years(col("born"), col("fetched_at")),
        "zip": ad_fields.postal_code(location),
        "height": ad_fields.second_line(cell["height"]),
        "temperament": ad_fields.temperament(cell["temperament"]),
        "warmblood": ad_fields.first_line(cell["warmblood"]) == "Yes",
        "sold": col("sold"),
        "soldhere": col("soldhere"),
        "gender": ad_fields.first_line(cell["gender"]),
        "forsale": ad_fields.first_line(cell["forsale"]) != "No",
        "forlease": ad_fields.first_line(cell["forlease"]) == "Yes",
        "registered": ad_fields.first_line(cell["registered"]) == "Yes",
        "skills": ad_fields.skills(cell["skills"]),
        "description": cell["description"],
    }
