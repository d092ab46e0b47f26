"""Validate and normalize raw ads, then deduplicate them to one plausible row per ad."""

import math
import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    log10,
    lower,
    min_by,
    struct,
    when,
)

from saleyard.functions import normalize
from saleyard.functions.strings import literal_array, null_to_empty, find_terms
from saleyard.operators.ordering import first_per_key
from saleyard.sources.term_lists import Breeds, WordLists

# Ad sources in load order, and the provenance columns present when sources are combined.
ORIGINS = ("stored", "csv", "pages")
ORIGIN_COLUMNS = ("origin", "file_name")

CLEAN_COLUMNS = (
    "row_no",
    "id",
    "breed",
    "breed_group",
    "price",
    "logprice",
    "color",
    "age",
    "zip",
    "inches",
    "temperament",
    "warmblood",
    "sold",
    "soldhere",
    "gender",
    "forsale",
    "forlease",
    "registered",
    "skills",
    "description",
    "len_desc",
    "keyword_hits",
    "skill_hits",
)
MODEL_FRAME_COLUMNS = (
    "id",
    "row_no",
    "age",
    "gender",
    "inches",
    "color",
    "breed",
    "breed_group",
    "price",
    "logprice",
)


@dataclass(frozen=True)
class PlausibilityBounds:
    """Bounds on model input: an inclusive price range and an exclusive minimum height."""

    min_price: int = 1000
    max_price: int = 100_000
    min_inches: float = 50.0


def usability_checks() -> dict[str, Column]:
    """Return the named checks a raw row must pass to be cleaned. Nulls fail."""
    return {
        "has_id": col("id") >= 0,
        "has_price": col("price") > 0,
        # Spark orders NaN above infinity, so this rejects both.
        "has_age": (col("age") >= 0) & (col("age") < math.inf),
    }


def plausibility_checks(
    bounds: PlausibilityBounds = PlausibilityBounds(),
) -> dict[str, Column]:
    """Return the named checks a cleaned row must pass to be used as model input. Nulls fail."""
    return {
        "age_positive": col("age") > 0,
        "price_band": col("price").between(bounds.min_price, bounds.max_price),
        "tall_enough": col("inches") > bounds.min_inches,
        "known_gender": col("gender") != "",
        "known_breed": col("breed") != normalize.UNKNOWN_BREED,
    }


def is_usable() -> Column:
    """Return whether a raw row passes all :func:`usability_checks`; null counts as failing."""
    return reduce(operator.and_, usability_checks().values())


def is_plausible(bounds: PlausibilityBounds = PlausibilityBounds()) -> Column:
    """Return whether a cleaned row passes all :func:`plausibility_checks`; null counts as failing."""
    return reduce(operator.and_, plausibility_checks(bounds).values())


def normalize_ads(ads: DataFrame, breeds: Breeds) -> DataFrame:
    """Normalize ad fields, preserving other columns. Raw skills are kept as ``skill_list``."""
    gender = col("gender") if "gender" in ads.columns else lit(normalize.DEFAULT_GENDER)
    return ads.withColumns(
        {
            "breed": normalize.canonical_breed(
                col("breed"), col("breed_str"), breeds.names
            ),
            "inches": normalize.height_to_inches(col("height")),
            "gender": normalize.canonical_gender(gender),
            "logprice": log10("price"),
            "skill_list": col("skills"),
            "skills": normalize.join_skills(col("skills")),
            "description": lower(null_to_empty("description")),
        }
    ).withColumns(
        {
            "breed_group": normalize.breed_group(col("breed"), breeds.groups),
            "len_desc": length("description"),
        }
    )


def clean(ads: DataFrame, breeds: Breeds) -> DataFrame:
    """Filter to usable rows and normalize them. Needs no shuffle, so it also works on streams."""
    return normalize_ads(ads.filter(is_usable()), breeds)


def exact_skill_matches(skill_hits: Column) -> Column:
    """Keep skill hits that equal an element of ``skill_list``, dropping substring-only matches."""
    return F.filter(skill_hits, lambda skill: array_contains("skill_list", skill))


def with_term_matches(
    cleaned: DataFrame, word_lists: WordLists, exact_skills: bool = False
) -> DataFrame:
    """Add sorted ``keyword_hits`` from the description and ``skill_hits`` from the skills.

    Terms match as substrings, so a skill also matches any shorter skill it contains. Set
    ``exact_skills`` to match only whole list elements.
    """
    skill_hits = find_terms(col("skills"), sorted(word_lists.skill))
    if exact_skills:
        skill_hits = exact_skill_matches(skill_hits)
    keyword_hits = find_terms(col("description"), sorted(word_lists.keyword))
    return cleaned.withColumns({"keyword_hits": keyword_hits, "skill_hits": skill_hits})


def build_flag_names(prefix: str, terms: Iterable[str]) -> dict[str, str]:
    """Map each term to a sanitized column name that is unique regardless of case.

    The prefix prevents a term such as "registered" from colliding with the ad column of that name.
    """
    used_names, names = set(), {}
    for term in sorted(set(terms)):
        name = base_name = prefix + re.sub(r"[^a-z0-9]+", "_", term.lower()).strip("_")
        suffixes = count(2)
        while name in used_names:
            name = f"{base_name}__{next(suffixes)}"
        used_names.add(name)
        names[term] = name
    return names


def keyword_flag_names(word_lists: WordLists) -> dict[str, str]:
    """Map each keyword to its flag column name."""
    return build_flag_names("kw_", word_lists.keyword)


def skill_flag_names(word_lists: WordLists) -> dict[str, str]:
    """Map each skill to its flag column name."""
    return build_flag_names("sk_", word_lists.skill)


def with_flags(
    df: DataFrame, has_term: Callable[[str], Column], names: dict[str, str]
) -> DataFrame:
    """Add a 0/1 indicator column for each term in ``names``, using the ``has_term`` predicate."""
    return df.withColumns(
        {name: has_term(term).cast("int") for term, name in names.items()}
    )


def first_versions(cleaned: DataFrame) -> DataFrame:
    """Deduplicate ads, keeping the first row by origin and file (if present), then ``row_no``."""
    order_by = [col("row_no")]
    if "origin" in cleaned.columns:
        order_by[:0] = [
            array_position(literal_array(ORIGINS), col("origin")),
            col("file_name"),
        ]
    return first_per_key(cleaned, ["id"], order_by)


def fill_missing_color(cleaned: DataFrame) -> DataFrame:
    """Replace null colors with an empty string, which the models treat as a regular category."""
    return cleaned.withColumn("color", null_to_empty("color"))


def model_ads(
    cleaned: DataFrame, bounds: PlausibilityBounds = PlausibilityBounds()
) -> DataFrame:
    """Return each ad's first version if it is plausible, never falling back to a later version.

    Rows are validated before the shuffle, so columns used only for validation are not shuffled.
    Implausible rows keep only their id and sort keys, which is enough to exclude later versions.
    """
    value_cols = [
        name
        for name in cleaned.columns
        if name not in ("id", "row_no", *ORIGIN_COLUMNS)
    ]
    masked = (
        cleaned.withColumn("_plausible", is_plausible(bounds))
        .withColumns({name: when(col("_plausible"), col(name)) for name in value_cols})
        .drop("_plausible")
    )
    # After masking, price is non-null if and only if the row is plausible.
    return fill_missing_color(first_versions(masked).filter(col("price").isNotNull()))


def count_rows_after_filters(ads: DataFrame) -> DataFrame:
    """Count the raw rows remaining after each usability check, in one scan of three columns."""
    checks = usability_checks()
    return _unpivot_step_counts(
        ads.agg(F.count("*").alias("loaded"), *_cumulative_pass_counts(checks))
    )


def compute_funnel(
    ads: DataFrame, breeds: Breeds, bounds: PlausibilityBounds = PlausibilityBounds()
) -> DataFrame:
    """Count the rows remaining after each step from raw rows to model ads, in one pass.

    Each id is reduced to a few counters and the check results of its first usable row, all of
    which support partial aggregation before the shuffle.
    """
    usability = usability_checks()
    plausibility = plausibility_checks(bounds)
    usable_row_no = when(is_usable(), col("row_no"))
    per_id = (
        normalize_ads(ads, breeds)
        .withColumns(plausibility)
        .groupBy("id")
        .agg(
            F.count("*").alias("loaded"),
            *_cumulative_pass_counts(usability),
            *(min_by(name, usable_row_no).alias(name) for name in plausibility),
        )
    )
    ad_checks = {"first_per_id": col("has_age") > 0} | {
        name: col(name) for name in plausibility
    }
    row_counts = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ["loaded", *usability]
    )
    return _unpivot_step_counts(
        per_id.agg(*row_counts, *_cumulative_pass_counts(ad_checks))
    )


def _cumulative_pass_counts(checks: dict[str, Column]) -> list[Column]:
    cumulative_checks = accumulate(checks.values(), operator.and_)
    return [
        count_if(passed).alias(name) for name, passed in zip(checks, cumulative_checks)
    ]


def _unpivot_step_counts(counts: DataFrame) -> DataFrame:
    names = counts.columns
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            col(name).alias("n_rows"),
            (col(previous) - col(name)).alias("n_dropped"),
        )
        for step_no, (previous, name) in enumerate(
            zip([names[0], *names], names), start=1
        )
    ]
    return counts.select(inline(array(*steps)))
