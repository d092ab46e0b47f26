"""Validate price form submissions and expand them into what-if scenarios."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct, trim, when

from saleyard.functions.normalize import GENDERS, is_listed
from saleyard.functions.strings import cast_if_matches
from saleyard.sources.term_lists import WordLists

STATUS_OK = "ok"
FIELDS = ("breed", "age", "inches", "gender", "color", "price")
NUMBER_FIELDS = ("age", "inches", "price")
NUMBER_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"

SCENARIO_FIELDS = ("age", "gender", "inches")
SCENARIO_AGES = range(1, 20, 2)
SCENARIO_HEIGHT_STEPS = range(-8, 9, 2)


@dataclass(frozen=True)
class Form:
    """Form defaults and maximum age. Breed and color default to the first entry in their lists."""

    age: float = 10
    inches: float = 66
    price: float = 7000
    gender: str = "Mare"
    max_age: float = 20


def validate_requests(
    requests: DataFrame,
    breed_names: Sequence[str],
    word_lists: WordLists,
    config: Form = Form(),
) -> DataFrame:
    """Apply defaults, cast and validate each request, adding its ``status`` and ``raw`` fields."""
    defaults = {
        "breed": next(iter(breed_names), None),
        "age": str(config.age),
        "inches": str(config.inches),
        "gender": config.gender,
        "color": next(iter(word_lists.color), None),
        "price": str(config.price),
    }

    def parse_field(name: str) -> Column:
        text = when(col(name) != "", col(name)).otherwise(defaults[name])
        value = (
            cast_if_matches(trim(text), NUMBER_PATTERN, "double")
            if name in NUMBER_FIELDS
            else text
        )
        return value.alias(name)

    checks = {
        "bad_age": col("age") <= config.max_age,
        "bad_breed": is_listed(col("breed"), breed_names),
        "bad_inches": col("inches").isNotNull(),
        "bad_gender": is_listed(col("gender"), word_lists.gender),
        "bad_color": is_listed(col("color"), word_lists.color),
        "bad_price": col("price").isNotNull(),
    }
    errors = (
        when(~is_valid.eqNullSafe(True), error_code)
        for error_code, is_valid in checks.items()
    )
    parsed = requests.select(
        "request_id", *map(parse_field, FIELDS), struct(*FIELDS).alias("raw")
    )
    status = coalesce(*errors, lit(STATUS_OK)).alias("status")
    return parsed.select("request_id", status, *FIELDS, "raw")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the valid requests with their typed fields."""
    return validated.filter(col("status") == STATUS_OK).select("request_id", *FIELDS)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid requests, with the error code in ``status`` and the input in ``raw``."""
    return validated.filter(col("status") != STATUS_OK)


def scenario_overrides() -> list[tuple[str, dict[str, Column | float | str]]]:
    """Return the kind and field overrides of each what-if scenario, in scenario order."""
    whole_inches = floor("inches").cast("double")
    return [
        ("base", {}),
        *(("age", {"age": float(age)}) for age in SCENARIO_AGES),
        *(("gender", {"gender": gender}) for gender in GENDERS),
        *(
            ("height", {"inches": whole_inches + step})
            for step in SCENARIO_HEIGHT_STEPS
        ),
    ]


def build_scenarios() -> Column:
    """Build a request's scenarios as an array of ``(scenario_no, kind, age, gender, inches)``."""

    def build_scenario(scenario_no: int, kind: str, overrides: dict) -> Column:
        fields = (
            lit(overrides.get(name, col(name))).alias(name) for name in SCENARIO_FIELDS
        )
        return struct(
            lit(scenario_no).alias("scenario_no"), lit(kind).alias("kind"), *fields
        )

    return array(
        *(
            build_scenario(scenario_no, *spec)
            for scenario_no, spec in enumerate(scenario_overrides())
        )
    )
