"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import product

from saleyard.sources.tables import local_table

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", ["la", "né", "rot", "ßen"])
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "found",
        "key",
        "count",
        "size",
        "group",
        "shard",
        "slot",
        "spans",
        "items",
        "runs",
    ),
    *(
        "fingerprint",
        "component_id",
        "first",
        "stays",
        "kept",
        "n_words",
        "score",
        "toxic",
        "draw",
    ),
    *(
        "n_tokens",
        "length",
        "copy",
        "pool",
        "checksum",
        "rest",
        "doc",
        "_salt",
        "_rank",
    ),
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate reproducible random sentences from synthetic words."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(rng.choices(WORDS, k=n_words), separators)
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long text, unusual characters, ties and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (None, generate_text(40, 9004)),
        (None, None),
        (9005, generate_text(200_000, 9005)),
        *[(9006, generate_text(30, 9006))] * 3,
        (9007, generate_text(30, 9006)),
        (-9008, "\ufeffÉcole\xa0ÜBER İx \x00 \x1c \x85 𝔘𝔫𝔦 🐎🐎 a\u0301 <|endoftext|>"),
        (2**63 - 1, "x" * 5000),
    ]


def table(spark, rows, clashing: bool = True):
    """Build a three-partition documents DataFrame, adding CLASHING_NAMES columns by default."""
    extra_cols = CLASHING_NAMES if clashing else ()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return local_table(
        spark, [(*row, *extra_cols[1:]) for row in rows], schema
    ).coalesce(3)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))
