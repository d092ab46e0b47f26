"""Manually maintained breed and word lists used to clean and validate ads.

Most are configuration rather than data: every keyword and skill becomes a column, and breeds,
colors and genders are the options on the price form. They are compiled into expressions, so
applying them requires no join. Stop words may be generated in bulk, so they remain a DataFrame.
"""

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleyard.functions.normalize import UNKNOWN_BREED, is_listed
from saleyard.sources.tables import read_table


@dataclass(frozen=True)
class Breeds:
    """Listed breeds in priority order, with a breed-to-group mapping for those that have one."""

    names: tuple[str, ...]
    groups: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class WordLists:
    """The distinct terms of each kind, in list order."""

    keyword: tuple[str, ...] = ()
    skill: tuple[str, ...] = ()
    color: tuple[str, ...] = ()
    gender: tuple[str, ...] = ()


def read_breed_names(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the distinct breed names, highest priority first."""
    rows = sorted(read_table(spark, data_dir, "breeds").collect())
    return tuple(dict.fromkeys(row.breed for row in rows))


def read_breeds(spark: SparkSession, data_dir: str) -> Breeds:
    """Read the listed breeds and their groups. Groups of unlisted breeds are not collected."""
    names = read_breed_names(spark, data_dir)
    is_used = is_listed(col("breed"), [*names, UNKNOWN_BREED])
    return Breeds(
        names,
        dict(read_table(spark, data_dir, "breed_groups").filter(is_used).collect()),
    )


def read_words(spark: SparkSession, data_dir: str) -> WordLists:
    """Read the keyword, skill, color and gender lists."""
    kinds = [list_field.name for list_field in fields(WordLists)]
    terms_df = read_table(spark, data_dir, "word_lists").filter(col("kind").isin(kinds))
    rows = sorted(terms_df.collect())
    return WordLists(
        *(
            tuple(dict.fromkeys(r.term for r in rows if r.kind == kind))
            for kind in kinds
        )
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct stop words as a DataFrame with a single ``term`` column."""
    terms_df = read_table(spark, data_dir, "word_lists")
    return terms_df.filter(col("kind") == "stop").select("term").distinct()
