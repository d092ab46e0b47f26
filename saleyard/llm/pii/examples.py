"""Synthetic sentences with labeled PII spans, for training when no labeled data is available."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from saleyard.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, passes_luhn
from saleyard.llm.spans import let

# Each of these placeholders in a format is replaced by a random character from its alphabet.
ALPHABETS = {
    "#": "0123456789",
    "!": "123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "%": "0123456789abcdef",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
CHECK_DIGIT_PLACEHOLDER = "?"

# Formats labeled as PII unless preceded by a non-PII keyword. Emails and secrets are always PII.
UNAMBIGUOUS_FORMATS = {
    "email": (
        *(
            "~~~~.~~~~~@~~~~~~.com",
            "~~é~~##@~~~~.~~",
            "~~~~ @ ~~~~~.org",
            "~~~~(at)~~~~~~.~~",
        ),
        *(
            "~~~~~ [at] ~~~~~~~ [dot] com",
            "~~~.~~~~ at ~~~~~ dot net",
            "~~~ AT ~~~~ DOT edu",
        ),
    ),
    "ip": (
        *(
            "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2a0#:%%%::%%%%:%%%:%%%%",
            "fe80::#",
        ),
        "%#:%%:%%:%%:%%:%%",
    ),
    "card": (
        *("4" + "#" * 14 + "?", "5" + "#" * 14 + "?", "3" + "#" * 13 + "?"),
        *("#### #### #### ####", "####-####-####-####", "3### ###### #####"),
    ),
    "phone": (
        *(
            "(###) ###-####",
            "(###)###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
        ),
        *(
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
            "00## ### ######",
            "+## ### ####",
        ),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE" + "#" * 20,
        "GB## ^^^^ #### #### #### ##",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": (
        "AKIA^^^#^^^^#^^^^^^^",
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 47,
        "xoxb-####-******",
    ),
}

# Formats labeled as PII only when preceded by a context keyword for their kind.
AMBIGUOUS_FORMATS = {
    "card": tuple("!" + "#" * n for n in (12, 13, 14, 15, 17)),
    "phone": ("!#########", "!##-####", "!## ### ###", "!#######"),
    "national_id": ("!########", "!## ## ####"),
    "secret": (
        "#" + "%" * 31,
        "%" * 39 + "#",
        "#" + "%" * 63,
        "#" + "*" * 23,
        "^~~~~~~##",
        "^#" * 20,
    ),
}

# Formats that are never PII: dates, times, amounts, versions, lists and plain phrases.
NON_PII_FORMATS = (
    *(
        "20##-0!-1#",
        "1#.0!.20##",
        "0!/2#/19##",
        "19##-20##",
        "20##-1#-2# 1#:3#",
        "1#:3#:4#",
    ),
    *("!.###.###", "! ### ###", "#.########", "$!#######", "!##.##", "9##.3##.4##.###"),
    *(
        "978-#-###-#####-#",
        "!.#.####.#####",
        "# # # # # # # # # #",
        "!# !# !# !#",
        "!:#:#",
    ),
    *("~~~~ @ !#.##", "~~~ at ~~~ dot ~~~~~~", "0." + "#" * 16, "^^" + "#" * 9 + "^^"),
    *("%%%%a#########f%%%%%", "!" + "#" * 24),
)

_PREFIXES = (
    "",
    "As it says there, ",
    "Wir haben das ",
    "Il y a ici ",
    "See also\n",
    "It was (",
)
_SEPARATORS = (" ", ": ", " is ", " number ", ' = "', "=", " no. ")
_SUFFIXES = ("", ".", " and so on.", ", then", '" was given', "\nNext line", ")", "!!")


def generate_examples(
    spark: SparkSession, n_texts: int = 6000, seed: int = 1
) -> DataFrame:
    """Generate sentences with one synthetic value each, as ``text`` and its PII ``spans``."""

    def seeded_hash(*salts: Column) -> Column:
        return xxhash64("id", lit(seed), *salts)

    def choose(options: Column, salt: str) -> Column:
        return options[pmod(seeded_hash(lit(salt)), size(options)).cast("int")]

    def fill_placeholder(char: Column, i: Column) -> Column:
        alphabet = try_element_at(_json_literal(ALPHABETS, "map<string,string>"), char)
        position = pmod(seeded_hash(i), length(alphabet)).cast("int") + 1
        return coalesce(substring(alphabet, position, lit(1)), char)

    schema = "array<struct<format string, cues array<string>, kind string>>"
    cases_df = spark.range(n_texts, numPartitions=4).select(
        "id",
        inline(array(choose(_json_literal(_build_labeled_cases(), schema), "case"))),
    )
    keyword_prefix = concat(
        choose(col("cues"), "cue"), choose(lit(list(_SEPARATORS)), "joint")
    )
    parts_df = cases_df.select(
        "kind",
        concat_ws("", choose(lit(list(_PREFIXES)), "lead"), keyword_prefix).alias(
            "lead"
        ),
        let(
            array_join(transform(split("format", ""), fill_placeholder), ""),
            _fill_check_digit,
        ).alias("value"),
        choose(lit(list(_SUFFIXES)), "tail").alias("tail"),
    )
    start = length("lead")
    span = struct(start.alias("start"), (start + length("value")).alias("end"), "kind")
    spans = array_compact(array(when(col("kind").isNotNull(), span)))
    return parts_df.select(
        concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )


def _fill_check_digit(value: Column) -> Column:
    """Replace ``CHECK_DIGIT_PLACEHOLDER``, if present, with the valid Luhn check digit."""
    candidates = transform(
        lit(list(ALPHABETS["#"])),
        lambda d: replace(value, lit(CHECK_DIGIT_PLACEHOLDER), d),
    )
    return when(
        value.contains(CHECK_DIGIT_PLACEHOLDER),
        get(F.filter(candidates, passes_luhn), 0),
    ).otherwise(value)


def _build_labeled_cases() -> list[dict]:
    """Label each format in three contexts: PII keywords, no keyword and non-PII keywords."""
    cases = []
    for kind, keywords in CONTEXT_KEYWORDS.items():
        unconditional_label = kind if kind in ("email", "secret") else None
        for fmt in UNAMBIGUOUS_FORMATS[kind]:
            cases += [
                (fmt, keywords, kind),
                (fmt, None, kind),
                (fmt, NON_PII_KEYWORDS, unconditional_label),
            ]
        for fmt in AMBIGUOUS_FORMATS.get(kind, ()):
            cases += [
                (fmt, keywords, kind),
                (fmt, None, None),
                (fmt, NON_PII_KEYWORDS, None),
            ]
    for fmt in NON_PII_FORMATS:
        cases += [
            (fmt, CONTEXT_KEYWORDS["phone"], None),
            (fmt, None, None),
            (fmt, NON_PII_KEYWORDS, None),
        ]
    return [dict(zip(("format", "cues", "kind"), case)) for case in cases]


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
