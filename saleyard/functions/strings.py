"""Strict string parsing helpers that return null on invalid input instead of raising."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    from_json,
    lit,
    regexp_extract_all,
    when,
)

ASCII_SPACE = " \t\n\r\f\v"

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
AD_ID = r"[0-9]{1,18}"


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_SPACE))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern`` and fits ``data_type``; otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def literal_array(items: Iterable[str]) -> Column:
    """Build a string array that is sent to the JVM in one call and constant-folded to a literal."""
    return from_json(lit(json.dumps(list(items))), "array<string>")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal in the same way as :func:`literal_array`."""
    return from_json(lit(json.dumps(dict(mapping))), "map<string,string>")


def find_terms(text: Column, terms: Iterable[str]) -> Column:
    """Return the terms that are substrings of the text, preserving the order of ``terms``."""
    return F.filter(literal_array(terms), lambda term: contains(text, term))


def tokens(text: Column) -> Column:
    """Extract tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]{2,}"), 0)
