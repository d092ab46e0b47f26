"""Test row-level transformations on synthetic inputs with hand-computed expected values."""

from datetime import date
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from saleyard.functions import ad_fields, html, normalize, pricing, statistics, strings
from saleyard.operators.cleaning import CLEAN_COLUMNS, build_flag_names
from saleyard.sources.tables import local_table, table_path
from tests.builders import BREEDS


@pytest.fixture
def check(spark):
    def assert_transform(transform, cases):
        input_df = local_table(spark, zip(cases), "text string")
        assert dict(input_df.select("text", transform(col("text"))).collect()) == cases

    return assert_transform


def test_height_to_inches(check):
    valid_cases = {"16.3 hh": 67, "15.25hh": 62, " 62.5 Inches ": 62.5}
    invalid_inputs = [
        "15 hh",
        "15. hh",
        "0 Inches",
        "62Inches",
        "1e2 Inches",
        "160 cm",
        "",
        None,
    ]
    check(normalize.height_to_inches, valid_cases | dict.fromkeys(invalid_inputs))


def test_canonical_gender(check):
    cases = {
        "Gelding": "Gelding",
        "Filly": "Mare",
        "Colt": "Stallion",
        "mare": "",
        None: "",
    }
    check(normalize.canonical_gender, cases)


def test_unknown_breed_falls_back_to_first_known_breed_in_raw_cell(check):
    cases = {
        "Fell Trotter": "Trotter",
        "Pinto Cross": "Pinto",
        "pinto": "Unknown",
        None: "Unknown",
    }
    check(lambda cell: normalize.canonical_breed(lit("?"), cell, BREEDS), cases)


def test_parses_breed_cell(check):
    cases = {
        "\nMoor Pony CrossRelated Searches by Breed\n": "Moor Pony",
        "Trotter\n\xa0Fell Trotter \nPony": "Fell Trotter",
        "Pinto": "",
    }
    check(ad_fields.breed, cases)


def test_parses_price_cell(check):
    cases = {
        "$7,500 USD\xa0\n9": 7500,
        "(-$5)": -5,
        "On request": 0,
        "1.5": 0,
        "9" * 19: 0,
    }
    check(ad_fields.price, cases)


def test_parses_birth_date_cell(check):
    valid_cases = {"mAR  2010\nsaid": date(2010, 3, 1), "1000": date(1000, 1, 1)}
    check(
        ad_fields.birth_date,
        valid_cases | dict.fromkeys(["0999", "March 2010", "\n2010", ""]),
    )


def test_tokens(check):
    cases = {
        "über-x2 and a_b, 𝒜 ½½": ["über", "x2", "and", "a_b", "½½"],
        "a b": [],
        "": [],
    }
    check(strings.tokens, cases)


def test_input_values(check):
    cases = {
        "<INPUT VALUE=1 NAME=id><input\nname = 'id' data-value=9 value=' 2 '/>": [
            "1",
            " 2 ",
        ],
        '<input title="name=id > value=9" name="id" value="3" value="4">': ["3"],
        '<a title="<input name=id value=9>"><input name=ID value=9><input name=id2 value=9>': [],
        "<!-- <input name=id value=9> --><script><input name=id value=9></SCRIPT>": [],
        "<script>'<!--'</script><input name=id value=5><!-- <input name=id value=9>": [
            "5"
        ],
        "<!--"
        + "-" * 500_000
        + "--><input name=id value=6><input name=id value=9": ["6"],
    }
    check(lambda page: html.input_values(page, "id"), cases)


def test_estimate_equal_to_price_is_good_deal(spark):
    rows = [(10_000, 8000.0), (10_000, 10_000.0), (0, 0.9), (5, None)]
    deals_df = local_table(spark, rows, "price bigint, estimate double")
    assert deals_df.select(
        pricing.verdict(), pricing.amount(), pricing.rel_error()
    ).collect() == [
        ("bad", 2000, 0.2),
        ("good", 0, 0.0),
        ("good", 0, None),
        (None, None, None),
    ]


def test_statistics_are_null_for_constant_column(spark):
    x, y = lit(0.1), col("id") * 1.0
    metrics = (
        statistics.correlation(x, y),
        statistics.slope(y, x),
        statistics.r2(y, x),
    )
    assert spark.range(1000).agg(*metrics).first() == (None, None, None)


@settings(database=None, deadline=None)
@given(st.sets(st.text("aA_ 2é")) | st.just({"registered", "Registered"}))
def test_flag_names_never_collide(terms):
    names = [
        *build_flag_names("kw_", terms).values(),
        *build_flag_names("sk_", terms).values(),
        *CLEAN_COLUMNS,
    ]
    assert len({name.lower() for name in names}) == 2 * len(terms) + len(CLEAN_COLUMNS)


class ReferencePageParser(HTMLParser):
    """Extract the status and the fourth table's cells with the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.n_tables = 0
        self.tables = []
        self.open = []
        self.cells = []
        self.statuses = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(self.n_tables)
            self.n_tables += 1
        elif tag == "td":
            self.open.append([])
            if 3 in self.tables:
                self.cells.append(self.open[-1])
            if "navy" in (dict(attrs).get("class") or "").split():
                self.statuses.append(self.open[-1])

    def handle_endtag(self, tag):
        if tag == "table":
            self.tables.pop()
        elif tag == "td":
            self.open.pop()

    def handle_data(self, data):
        for cell in [] if self.cdata_elem else self.open:
            cell.append(data)


def test_scan_page_matches_reference_parser(sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        for page in (
            pq.read_table(table_path(data_dir, "ad_pages"))["html"]
            .drop_null()
            .to_pylist()
        ):
            parsed = ReferencePageParser(page)
            status = "".join(parsed.statuses[:2][-1]) if parsed.statuses else None
            cells = (
                ["".join(cell) for cell in parsed.cells]
                if parsed.n_tables > 3
                else None
            )
            assert html.scan_page(page, 3, "navy") == (status, cells)


def test_unclosed_cells_end_at_next_cell():
    page = "<table><tr><td class=navy>a<td>b<table><td>c</table>d<tr><td>e</table>f"
    assert html.scan_page(page, 0, "navy") == ("a", ["a", "bcd", "c", "e"])


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &", "table", "td", "!--", "script", "class=navy"])
    )
)
def test_scan_page_handles_arbitrary_markup(fragments):
    status, cells = html.scan_page("".join(fragments), 0, "navy")
    assert all(isinstance(text, str) for text in [status or "", *(cells or [])])
