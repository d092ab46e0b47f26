"""Categorical encoding with lookup DataFrames, since free-text columns have unbounded cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saleyard.operators.joins import fits_broadcast, lookup_join
from saleyard.operators.ordering import number_rows

VOCABULARY_SCHEMA = "feature string, value string, code bigint"


def assign_codes(values: DataFrame) -> DataFrame:
    """Add a zero-based ``code`` per feature to distinct ``(feature, value)`` rows, in value order."""
    return number_rows(values, ["feature"], ["value"], name="code").drop("total")


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, value, code)`` for non-null values. ``columns`` must share a data type."""
    values = df.unpivot([], list(columns), "feature", "value").dropna(subset="value")
    return assign_codes(values.distinct())


def encode(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str],
    encoding_col: str = "code",
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Add ``<column>_<encoding_col>`` from a materialized vocabulary; null for unknown values."""
    if can_broadcast is None:
        can_broadcast = fits_broadcast(vocabulary)
    encoded = df
    for column in columns:
        lookup_df = vocabulary.filter(col("feature") == column).select(
            col("value").alias(column),
            col(encoding_col).alias(f"{column}_{encoding_col}"),
        )
        encoded = lookup_join(encoded, lookup_df, [column], small=can_broadcast)
    return encoded.select(
        *df.columns, *(f"{column}_{encoding_col}" for column in columns)
    )


def decode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore each column's original values from ``<column>_code``."""
    can_broadcast = fits_broadcast(vocabulary)
    for column in columns:
        lookup_df = vocabulary.filter(col("feature") == column).select(
            col("code").alias(f"{column}_code"), col("value").alias(column)
        )
        df = lookup_join(df, lookup_df, [f"{column}_code"], small=can_broadcast)
    return df
