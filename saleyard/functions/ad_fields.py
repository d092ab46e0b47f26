"""Parse typed ad fields from the raw text of HTML table cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    make_date,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    unix_date,
    unix_seconds,
)

from saleyard.functions.strings import (
    INTEGER,
    literal_array,
    null_to_empty,
    cast_if_matches,
    strip,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Site-specific formatting: the link text and suffix in breed cells, the formatting characters
# in prices, and the month abbreviations.
BREED_LINK = "Related Searches by Breed"
CROSS_SUFFIX = " Cross"
PRICE_FORMAT_CHARS = "(),USD$"
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

UNKNOWN_PRICE = 0
UNKNOWN_TEMPERAMENT = 11
DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 86_400

_BIRTH_DATE_PATTERN = rf"(?i)\A(?:({'|'.join(MONTHS)}) +)?([1-9][0-9]{{3}})\z"


def lines(cell: Column) -> Column:
    """Split a cell into lines, removing no-break spaces and surrounding whitespace."""
    return transform(split(cell, "\n"), _clean_line)


def first_line(cell: Column) -> Column:
    """Return the first element of :func:`lines`."""
    return _clean_line(substring_index(cell, "\n", 1))


def second_line(cell: Column) -> Column:
    """Return the second element of :func:`lines`, or null if there is none."""
    return _clean_line(get(split(cell, "\n", 3), 1))


def breed(cell: Column) -> Column:
    """Return the last line longer than five characters after removing the link text and suffix."""

    def strip_boilerplate(line: Column) -> Column:
        return strip(replace(replace(line, lit(BREED_LINK)), lit(CROSS_SUFFIX)))

    names = F.filter(
        transform(lines(cell), strip_boilerplate), lambda name: length(name) > 5
    )
    return null_to_empty(try_element_at(names, lit(-1)))


def price(cell: Column) -> Column:
    """Parse whole dollars from text like "$7,500 USD"; 0 if unparseable, e.g. "On request"."""
    digits = strip(translate(first_line(cell), PRICE_FORMAT_CHARS, ""))
    return coalesce(cast_if_matches(digits, INTEGER, "bigint"), lit(UNKNOWN_PRICE))


def temperament(cell: Column) -> Column:
    """Parse the seller's temperament score, defaulting to 11 (unknown)."""
    return coalesce(
        cast_if_matches(first_line(cell), INTEGER, "int"), lit(UNKNOWN_TEMPERAMENT)
    )


def birth_date(cell: Column) -> Column:
    """Parse "Mar 2010" or "2010" as the first day of that month or year; otherwise return null."""
    month_name, year = (
        regexp_extract(first_line(cell), _BIRTH_DATE_PATTERN, group) for group in (1, 2)
    )
    month = greatest(array_position(literal_array(MONTHS), lower(month_name)), lit(1))
    return make_date(year.try_cast("int"), month.cast("int"), lit(1))


def age_in_years(born_on: Column, as_of: Column) -> Column:
    """Compute the age in years on the UTC date of ``as_of``, regardless of session time zone."""
    return (
        floor(unix_seconds(as_of) / SECONDS_PER_DAY) - unix_date(born_on)
    ) / DAYS_PER_YEAR


def postal_code(location: Column) -> Column:
    """Extract the last word of the location as its postal code."""
    return substring_index(location, " ", -1)


def skills(cell: Column) -> Column:
    """Return the lines longer than three characters."""
    return F.filter(lines(cell), lambda line: length(line) > 3)


def _clean_line(line: Column) -> Column:
    return strip(replace(line, lit(NO_BREAK_SPACE)))
