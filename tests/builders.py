"""Builders for test rows, pages and data directories. All names and text are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saleyard.operators.extraction import FIELD_POSITIONS
from saleyard.sources.schemas import AD_FIELDS, TABLE_SCHEMAS

# Just before midnight UTC, so time zones further east are already on the next date.
NOW = datetime(2025, 2, 1, 23, 30, tzinfo=UTC)

BREEDS = [
    "Moor Pony",
    "Trotter",
    "Fell Trotter",
    "Pinto",
    'Côte, "Blue"',
    "Moor Pony",
    "Longear",
]
BREED_GROUPS = {
    "Moor Pony": "Pony",
    "Trotter": "Racer",
    "Fell Trotter": "Racer",
    "Hinny": "Mule",
}
WORDS = {
    "skill": [
        "Cart",
        "Show Cart",
        "Child's Mount",
        "Trek, Guided",
        "Youth",
        "Never Named",
    ],
    "color": ["Russet", "Slate", "Never Seen"],
    "gender": ["Gelding", "Mare", "Stallion"],
    "keyword": [
        "calm",
        "youth",
        "registered",
        "ride",
        "rides",
        "calm",
        "über",
        "never said",
    ],
    "stop": ["and", "the"],
}

SHORT_HEADER = (
    ",id,breed,price,color,location,age,zip,height,temp,warmblood,sold,soldhere,forsale,forlease,"
    "registered,skills"
)
LONG_HEADER = SHORT_HEADER.replace(",breed,", ",breed,breedStr,") + ",desc,gender"

PAGE_CELLS = {
    "place": "<br>\nEast Wick 01234&nbsp;<br>\nShow map",
    "breed": "\nMoor Pony Cross<a href='/'>Related Searches by Breed</a>\n",
    "birth": "Mar 2015\nas told",
    "gender": "Filly\n",
    "height": "\n14.2 hh\n",
    "color": "Russet\nMore",
    "warmblood": "Yes&nbsp;",
    "temperament": "3\nof ten",
    "registered": "No",
    "forlease": "No",
    "forsale": "Yes",
    "price": "<b>$7,500 USD&nbsp;\nfirm</b>",
    "skills": "\n Cart\n abc\n Child&#x27;s Mount \n",
    "description": "Calm &amp; kind.",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_ad(row_no: int, ad_id: int, **overrides) -> dict:
    """Build a ``scraped_ads`` row that passes every filter, then apply ``overrides``."""
    fields = {
        "id": ad_id,
        "breed": "Trotter",
        "breed_str": "\nTrotter\n",
        "price": 5000,
        "color": "Russet",
        "age": 7.5,
        "zip": "01234",
        "height": "15.2 hh",
        "sold": False,
        "gender": "Mare",
        "skills": ["Cart"],
        "description": "Calm and easy to ride",
    }
    return make_shell(row_no, ad_id) | fields | overrides


def make_shell(row_no: int, ad_id: int) -> dict:
    """Build a ``scraped_ads`` row for a failed scrape, with all ad fields null."""
    return dict.fromkeys(AD_FIELDS) | {
        "row_no": row_no,
        "batch_id": row_no // 50,
        "search_key": ("Arena", "Hills")[row_no % 2],
        "scraped_at": NOW - timedelta(seconds=row_no * 7.5),
        "src_id": ad_id,
    }


def make_ad_html(status: str = "Available", **overrides: str) -> str:
    """Build ad page HTML in the site's layout, applying ``overrides`` to the default cell text."""
    cells = ["label"] * 40
    for name, text in (PAGE_CELLS | overrides).items():
        cells[FIELD_POSITIONS[name] - 1] = text
    if "SOLD" in status or "SALE PEND" in status:
        cells.insert(0, "gone")
    rows = "".join(f"<tr><td>{text}</td></tr>" for text in cells)
    return (
        '<table><tr><td class="navy">Notices</td></tr></table><table><tr><td class=navybar>'
        f"<TABLE><TR><TD CLASS='wide navy'>{status}</TD></TR></TABLE></td></tr></table>"
        "<!-- <table><td class=navy>SOLD</td></table> --><script>say('<table><td>')</script>"
        f"<table><tr><td><table>{rows}</table></td></tr></table>"
        '<table><tr><td class="navy">SOLD nearby</td></tr></table>'
    )


def make_ad_page(
    fetch_id: int, ad_id: int, html: str | None, search_key: str = "Arena"
) -> dict:
    """Build an ``ad_pages`` row."""
    return dict(
        zip(TABLE_SCHEMAS["ad_pages"], (fetch_id, ad_id, search_key, NOW, html))
    )


def make_listing_page(
    page_id: int, prev_page_id: int | None, *ad_ids: object, search_key: str = "Arena"
) -> dict:
    """Build a ``listing_pages`` row whose HTML lists the given ad IDs."""
    html = "".join(f'<input name="form_horse_id" value="{ad_id}">' for ad_id in ad_ids)
    return dict(
        zip(
            TABLE_SCHEMAS["listing_pages"],
            (page_id, prev_page_id, search_key, NOW, html),
        )
    )


def make_text_file(name: str, body: str) -> dict:
    """Build a ``csv_files`` or ``bad_id_files`` row."""
    return {"file_name": name, "written_at": NOW, "body": body}


def make_request(request_id: int, **fields: str | None) -> dict:
    """Build a ``price_requests`` row. Omitted fields are written as null."""
    return {"request_id": request_id, "requested_at": NOW, **fields}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables and default lookup tables to ``data_dir``. Other tables are empty."""
    words = [(kind, term) for kind, terms in WORDS.items() for term in terms]
    lookup_tables = {
        "breeds": list(enumerate(BREEDS)),
        "breed_groups": list(BREED_GROUPS.items()),
        "word_lists": [(pos, *word) for pos, word in enumerate(words)],
    }
    for name, schema in TABLE_SCHEMAS.items():
        default_rows = [
            dict(zip(schema, row)) for row in reversed(lookup_tables.get(name, []))
        ]
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, default_rows))
    return str(data_dir)
