"""Extract input values and table cell text from HTML.

Inputs are matched with regular expressions in the JVM. Cells require tracking nested tables and
decoding HTML entities, so they are parsed by a small Python UDF over Arrow batches.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
)

# Keep batches small: pages and cells use several times more memory as Python objects.
PAGES_PER_BATCH = 64

# These patterns behave the same in Java and Python. Unterminated markup matches to end of input.
_END = r"(?!.)"
_NAME_END = r"(?![^\s/>])"
_HIDDEN = (
    rf"!--.*?(?:-->|{_END})"
    rf"|script{_NAME_END}.*?(?:</script{_NAME_END}[^>]*+>|{_END})"
    rf"|style{_NAME_END}.*?(?:</style{_NAME_END}[^>]*+>|{_END})"
    r"|[!?][^>]*+>?"
)
_TAG_NAME = r"/?[a-z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=[^\s>]*+)*+"""
_VALUE = r"""(?>"[^"]*+"|'[^']*+'|\S*+)"""


def _attribute_pattern(name: str) -> str:
    """Build a regex for the first attribute called ``name``; group 1 is its value, with quotes."""
    any_attr = rf"[\s/]*+[^\s/=]++(?:\s*+=\s*+{_VALUE})?+"
    target_attr = rf"[\s/]*+{name}(?![^\s/=])"
    return rf"(?is)\A(?:(?!{target_attr}){any_attr})*+{target_attr}\s*+=\s*+({_VALUE})"


_INPUT = (
    rf"(?is)<(?:{_HIDDEN}|input{_NAME_END}({_ATTRIBUTES})>|{_TAG_NAME}{_ATTRIBUTES})"
)
_MARKUP = re.compile(
    rf"(?ais)<(?:{_HIDDEN}|({_TAG_NAME})({_ATTRIBUTES})>|{_TAG_NAME}.*)"
)
_CLASS = re.compile(_attribute_pattern("class"), re.ASCII)

# Tags that close the current table's open cell, even if the cell has no end tag.
_CELL_END_TAGS = frozenset(
    ["/table"]
    + [
        slash + tag
        for tag in ("td", "th", "tr", "thead", "tbody", "tfoot")
        for slash in ("", "/")
    ]
)


def input_values(html: Column, name: str) -> Column:
    """Extract the raw ``value`` of each input with the given ``name``, in document order."""

    def get_attr(attributes: Column, key: str) -> Column:
        value = regexp_extract(attributes, _attribute_pattern(key), 1)
        return regexp_extract(value, r"""(?s)\A(["']?)(.*)\1\z""", 2)

    inputs = regexp_extract_all(html, lit(_INPUT), 1)
    matches = F.filter(
        inputs, lambda attrs: attrs.contains(name) & (get_attr(attrs, "name") == name)
    )
    return transform(matches, lambda attrs: get_attr(attrs, "value"))


def scan_page(
    html: str, table_index: int, status_class: str
) -> tuple[str | None, list[str] | None]:
    """Extract the page's status text and one table's cell texts; each is None if missing.

    Tables are zero-indexed, and cells are listed in start-tag order, including nested cells. The
    status is the second cell with class ``status_class``, or the first if there is only one.
    """
    parts = _MARKUP.split(html)
    texts = [unescape(text) if "&" in text else text for text in parts[::3]]
    open_tables: list[int] = []
    open_cells: dict[int, list[int]] = {}
    n_tables, cells, statuses = 0, [], []
    for position, (tag, attributes) in enumerate(
        zip(parts[1::3], parts[2::3]), start=1
    ):
        tag = tag and tag.lower()
        if tag in _CELL_END_TAGS and len(open_tables) in open_cells:
            open_cells.pop(len(open_tables))[1] = position
        if tag == "td":
            span = open_cells[len(open_tables)] = [position, len(texts)]
            if table_index in open_tables:
                cells.append(span)
            if len(statuses) < 2 and _has_class(attributes, status_class):
                statuses.append(span)
        elif tag == "table":
            open_tables.append(n_tables)
            n_tables += 1
        elif tag == "/table" and open_tables:
            open_tables.pop()

    def get_text(span: list[int]) -> str:
        return "".join(texts[span[0] : span[1]])

    status = get_text(statuses[-1]) if statuses else None
    return status, (
        [get_text(span) for span in cells] if n_tables > table_index else None
    )


def page_cells(html: Column, table_index: int, status_class: str) -> Column:
    """Apply :func:`scan_page` as an Arrow UDF, returning a ``struct<status, cells>`` column."""
    arrow_type = pa.struct([("status", pa.string()), ("cells", pa.list_(pa.string()))])

    def scan_batch(pages: pa.Array) -> pa.Array:
        results = [
            scan_page(page or "", table_index, status_class)
            for page in pages.to_pylist()
        ]
        return pa.array(results, arrow_type)

    @arrow_udf("status string, cells array<string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for start in range(0, len(pages), PAGES_PER_BATCH):
                yield scan_batch(pages.slice(start, PAGES_PER_BATCH))

    # Prevent the optimizer from inlining the UDF into filters, which would parse each page twice.
    return scan.asNondeterministic()(html)


def _has_class(attributes: str, class_name: str) -> bool:
    classes = _CLASS.match(attributes)
    return (
        classes is not None and class_name in unescape(classes[1].strip("\"'")).split()
    )
