"""Normalize seller-entered fields to canonical values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    get,
    lit,
    regexp_extract,
    replace,
    trim,
    try_element_at,
    when,
)

from saleyard.functions.strings import (
    DECIMAL,
    INTEGER,
    literal_array,
    literal_map,
    null_to_empty,
    cast_if_matches,
    find_terms,
)

UNKNOWN_BREED = "Unknown"
OTHER_GROUP = "Other"
INCHES_PER_HAND = 4

# Canonical adult genders, and a mapping from terms for young horses to their adult equivalents.
GENDERS = ("Gelding", "Mare", "Stallion")
YOUNG_GENDERS = {"Filly": "Mare", "Colt": "Stallion"}

# Default for ads whose source does not record gender at all.
DEFAULT_GENDER = "Gelding"


def height_to_inches(height: Column) -> Column:
    """Convert "15.2 hh" (15 hands, 2 inches) or "62.5 Inches" to inches; null unless positive."""
    hands, extra_inches = (
        regexp_extract(height, rf"\A *({INTEGER}) *\.([0-9])", group).try_cast("double")
        for group in (1, 2)
    )
    raw_inches = cast_if_matches(
        trim(replace(height, lit(" Inches"))), DECIMAL, "double"
    )
    inches = when(height.contains("hh"), hands * INCHES_PER_HAND + extra_inches).when(
        height.contains(" Inches"), raw_inches
    )
    return when((inches > 0) & (inches < math.inf), inches)


def is_listed(value: Column, names: Sequence[str]) -> Column:
    """Check whether the value exactly matches one of ``names``; null input returns null."""
    return array_contains(literal_array(names), value)


def match_breed(breed: Column, raw_cell: Column, names: Sequence[str]) -> Column:
    """Return ``breed`` if listed in ``names``, else the first name found in the cell, else null."""
    return when(is_listed(breed, names), breed).otherwise(
        get(find_terms(raw_cell, names), 0)
    )


def canonical_breed(breed: Column, raw_cell: Column, names: Sequence[str]) -> Column:
    """Return the result of :func:`match_breed`, defaulting to "Unknown"."""
    return coalesce(match_breed(breed, raw_cell, names), lit(UNKNOWN_BREED))


def breed_group(breed: Column, groups: Mapping[str, str]) -> Column:
    """Look up the breed's group, defaulting to "Other"."""
    return coalesce(try_element_at(literal_map(groups), breed), lit(OTHER_GROUP))


def canonical_gender(gender: Column) -> Column:
    """Map a gender to its adult form, or to an empty string if unrecognized."""
    gender_map = {name: name for name in GENDERS} | YOUNG_GENDERS
    return null_to_empty(try_element_at(literal_map(gender_map), gender))


def is_female(gender: Column) -> Column:
    """Return 1 if the raw gender contains "Mare" or "Filly", else 0."""
    return when(gender.contains("Mare") | gender.contains("Filly"), 1).otherwise(0)


def join_skills(skills: Column) -> Column:
    """Concatenate the non-null skills into a comma-separated string."""
    return null_to_empty(array_join(skills, ", "))
