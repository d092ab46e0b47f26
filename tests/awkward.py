"""Small edge-case tables: nulls, duplicates, hot keys, boundary values and malformed text.

All data here is synthetic, including the corrupted pages and files.
"""

import math
import random

from tests.builders import (
    BREEDS,
    LONG_HEADER,
    SHORT_HEADER,
    WORDS,
    make_ad,
    make_ad_html,
    make_listing_page,
    make_ad_page,
    make_request,
    make_shell,
    make_text_file,
)

HOT_ID = 77
SPECIAL_CHARS_SEARCH_KEY = "a/b %=é"


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build shuffled rows for every input table except the breed and word lists."""
    rng = random.Random(0)
    tables = {
        "scraped_ads": _typical_ads(rng) + _edge_case_ads() + _duplicate_ads(rng),
        "ad_pages": _ad_pages(),
        "listing_pages": _listing_pages(),
        "seen_ids": [{"ad_id": ad_id} for ad_id in (1, 3, 900, 1000, 8000, 10**17)],
        "csv_files": _csv_files(),
        "bad_id_files": _bad_id_files(),
        "price_requests": _requests(),
        "car_listings": _cars(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _typical_ads(rng: random.Random) -> list[dict]:
    words = [*WORDS["keyword"][:7], *WORDS["stop"], *(f"word{i}" for i in range(25))]
    return [
        make_ad(
            i,
            i,
            breed=rng.choice(["Trotter"] * 4 + BREEDS[:5]),
            gender=rng.choice(["Mare", "Filly", "Gelding"]),
            color=rng.choice(["Russet", "Slate"]),
            price=rng.randrange(1000, 40_000, 250),
            age=rng.uniform(0.5, 25),
            height=f"{rng.randint(13, 17)}.{rng.randint(0, 3)} hh",
            sold=rng.choice([True, False, None]),
            skills=rng.sample(WORDS["skill"][:5], rng.randint(0, 3)),
            description=" ".join(rng.choices(words, k=rng.randint(0, 12))).title(),
        )
        for i in range(1000, 1120)
    ]


def _edge_case_ads() -> list[dict]:
    heights = [
        "15 hh",
        "15.25hh",
        " 15.2 hh ",
        "15. hh",
        "0 Inches",
        "50 Inches",
        "50.5 Inches",
    ]
    edge_cases = {
        "id": [0, -1],
        "price": [None, 0, -5, 999, 1000, 100_000, 100_001, 2**62],
        "age": [None, math.nan, math.inf, -0.5, 0.0, 110.25],
        "height": [None, "", "ask", "1e2 Inches", "NaN Inches", "-60 Inches", *heights],
        "gender": [None, "", "mare", "Colt", "Mare in foal"],
        "color": [None, "", "russet", " Russet", "Écru", "\N{HORSE FACE}", "～"],
        "zip": [None, ""],
        "skills": [
            None,
            [],
            [None],
            ["Cart", None, "Cart"],
            ["Show Cart"],
            ["Trek", "Guided"],
        ],
        "description": [
            None,
            "",
            "a b c",
            "THE and",
            "ÜBER_2 \N{HORSE FACE}½½",
            "rides\t" * 9000,
        ],
    }
    cases = [{name: value} for name, values in edge_cases.items() for value in values]
    cases += [
        {"breed": breed, "breed_str": raw}
        for breed in (None, "", "trotter", "Hinny")
        for raw in (None, "\nFell Trotter Cross\n", "Pinto", "nothing listed")
    ]
    return [make_ad(i, i, **overrides) for i, overrides in enumerate(cases, start=2000)]


def _duplicate_ads(rng: random.Random) -> list[dict]:
    hot_key_rows = [
        make_ad(3000 + i, HOT_ID, price=rng.choice([4000, 4500]), sold=i == 60)
        for i in range(100)
    ]
    return [
        *hot_key_rows,
        *[make_ad(10, 1)] * 30,
        make_ad(11, 2, price=500),
        make_ad(12, 2),
        make_ad(13, 3, price=0),
        make_ad(14, 3, sold=True),
        make_ad(15, 3, sold=True),
        make_shell(16, 4),
        make_ad(17, 4),
        *[make_shell(18, 900)] * 2,
        make_shell(19, 900),
        make_shell(20, 901),
    ]


def _ad_pages() -> list[dict]:
    edge_cases = {
        "birth": [
            "2010",
            "dEC   1000",
            "9999",
            "0999",
            "March 2010",
            "Mar2010",
            "\nMar 2010",
        ],
        "place": ["no line feed", "\n", "\nWick"],
        "height": ["15.2 hh", "\nask"],
        "price": ["On request", "(-$5)", "+1,200", "1.5", "9" * 19, ""],
        "temperament": ["n/a", "-2", "9" * 10],
        "breed": ["Pinto", "\nTrotter\n Fell Trotter Cross \nPony", ""],
        "forsale": ["No", "no"],
        "description": [
            "",
            " 1 &lt; 2 <!-- </td> --><i title='a>b'>caf&eacute;</i>\n\t&amp;lt; ",
        ],
    }
    valid_html = make_ad_html()
    pages = [
        make_ad_html(**{name: text})
        for name, texts in edge_cases.items()
        for text in texts
    ]
    pages += [
        make_ad_html(status) for status in ("SOLD", "SOLD HERE", "SALE PENDING", "sold")
    ]
    pages += [
        None,
        "",
        valid_html[:100],
        valid_html[:900],
        valid_html.replace("navy", "gray"),
    ]
    return [
        *(
            make_ad_page(fetch_id, 5000 + fetch_id, html)
            for fetch_id, html in enumerate(pages, start=100)
        ),
        *[make_ad_page(1, HOT_ID, valid_html, SPECIAL_CHARS_SEARCH_KEY)] * 20,
        make_ad_page(2, 900, None),
        make_ad_page(3, 900, make_ad_html("SOLD", price="$1")),
        make_ad_page(4, 900, valid_html),
        make_ad_page(5, 900, "", ""),
        make_ad_page(6, 901, None, "Hills"),
    ]


def _listing_pages() -> list[dict]:
    markup = (
        "<INPUT VALUE=21 NAME=form_horse_id>"
        "<input data-value=22 name = 'form_horse_id'\nvalue='23'>"
        '<!-- <input name="form_horse_id" value="24"> --><input name="form_horse_id">'
        '<script>say("<input name=form_horse_id value=25>")</script>'
        "<input name=FORM_HORSE_ID value=26><input name=form_horse_id_old value=27>"
    )
    return [
        *(
            make_listing_page(90 - i, 91 - i if i else None, HOT_ID, 100 + i)
            for i in range(20)
        ),
        *[
            make_listing_page(
                1, 85, 1, 900, 901, " 0005 ", "x6", "", "-7", "9" * 18, "9" * 19
            )
        ]
        * 3,
        make_listing_page(2, 85, HOT_ID, 5, 8, search_key=SPECIAL_CHARS_SEARCH_KEY),
        make_listing_page(3, None, 8, search_key="") | {"html": markup},
        make_listing_page(4, 404, search_key="Silent") | {"html": None},
        make_listing_page(5, 6),
        make_listing_page(6, 5),
        make_listing_page(7, 6),
        make_listing_page(8, 8),
    ]


def _csv_files() -> list[dict]:
    short_row = (
        "1,1,,2250,Russet,Wick 00123,3.5,00123,16.0 hh,3,False,True,,,,True,['Cart']"
    )
    invalid_row = "2,+2,,call, Slate ,,aged,,,9999999999,true,1,,,,,['Cart"
    long_row = (
        '6001,6001,Trotter,"\nTrotter\n",900,,"Wick, East",-0.5,,,,,,,,,,'
        '"[\'Trek, Guided\', ""Child\'s Mount""]","Says ""hi""\\\n\nand more\\",Mare'
    )
    return [
        make_text_file(
            "batch/A.csv",
            f"{SHORT_HEADER}\n{short_row}\n\n{short_row}\n3{',' * 16}\n{invalid_row}\n4,4,",
        ),
        make_text_file(
            "backup/A.csv", f"{SHORT_HEADER}\r\n{short_row},extra\r\n{short_row}\r\n"
        ),
        make_text_file(
            "_b c/../é+%[1]*:.csv", f"{LONG_HEADER}\n{long_row}\n7,7{',' * 16}[],,\n"
        ),
        make_text_file(".header only", LONG_HEADER),
        make_text_file("empty.csv", ""),
    ]


def _bad_id_files() -> list[dict]:
    return [
        make_text_file(
            "HillsBadIds0To1000.txt",
            "900\r\n\n 007 \n900\n1\n12 went wrong\n" + "9" * 19,
        ),
        make_text_file("BadIds1000To2000.txt", "-5\n\t8000\t\n"),
        make_text_file("notes", "8001\ncafé"),
        make_text_file("ArenaBadIds0To10.txt", ""),
    ]


def _requests() -> list[dict]:
    edge_cases = {
        "age": ["", " 20 ", "20.01", "-1", "ten", "1.", " ", "7\n"],
        "inches": ["0", "3.75", "1e2", "1" * 10],
        "price": ["0", "999999999.5", "$5"],
        "breed": [*BREEDS, "trotter", "Trotter "],
        "gender": ["Gelding", "Stallion", "Filly"],
        "color": ["Slate", "Never Seen", "x" * 5000],
    }
    cases = [{name: text} for name, texts in edge_cases.items() for text in texts]
    cases += [{"breed": "Longear", "color": "Never Seen"}, {"age": "99", "breed": "?"}]
    return [make_request(0)] * 15 + [
        make_request(i, **fields) for i, fields in enumerate(cases, start=1)
    ]


def _cars(rng: random.Random) -> list[dict]:
    choices = {
        "model_year": [None, *range(2005, 2020)],
        "cylinders": [None, 4, 6],
        "drive": [None, "4wd", "FWD"],
        "extra": [None, "", "coupé"],
        "fuel": [None, "diesel"],
        "odometer": [None, 9, 100, *range(5000, 200_000, 9000)],
        "title_stat": [None, "clean", "Clean"],
        "transmission": [None, "manual"],
        "body_type": [None, "sedan", "Sedan"],
        "price": [None, 0, 80_000, 80_001, *range(2000, 20_000, 1500)],
    }
    cars = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(80)
    ]
    cars += [{"body_type": "bare"}, {"body_type": "dear", "price": 90_000}]
    cars += [
        {"body_type": "alike", "odometer": 7, "price": price} for price in (1, 2, 3)
    ]
    return [car | {"listing_id": listing_id} for listing_id, car in enumerate(cars)]
