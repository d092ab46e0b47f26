"""Reproducible train/test splits and cross-validation folds."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, try_divide, when

from saleyard.functions.draws import md5_hash32, seeded_hash
from saleyard.operators.ordering import number_rows

TRAIN, TEST = "train", "test"


def hash_split(
    df: DataFrame, key: str, test_share: float = 0.1, n_folds: int = 3
) -> DataFrame:
    """Assign ``subset`` and ``fold`` by key hash, so new rows never change existing assignments."""
    test_fraction = _as_fraction(test_share)
    key_hash = md5_hash32(key)
    # Remainders are correlated when their moduli share a factor, which could leave folds without
    # training rows. In that case, derive the fold from the quotient, which the subset doesn't use.
    has_common_factor = (
        math.gcd(_validate_n_folds(n_folds), test_fraction.denominator) > 1
    )
    fold_hash = (
        floor(key_hash / test_fraction.denominator) if has_common_factor else key_hash
    )
    return df.withColumns(
        {
            "subset": _subset_label(
                key_hash % test_fraction.denominator < test_fraction.numerator
            ),
            "fold": (fold_hash % n_folds).cast("int"),
        }
    )


def shuffle_split(
    df: DataFrame, key: str, test_share: float = 0.1, seed: int = 1
) -> DataFrame:
    """Add a one-based ``pos`` in seeded random order and a ``subset``, rounding the test size up."""
    test_fraction = _as_fraction(test_share)
    hashed = df.withColumn("_draw", seeded_hash(key, seed))
    is_test = (col("pos") - 1) * test_fraction.denominator < col(
        "total"
    ) * test_fraction.numerator
    # Hashes are uniform over the signed 64-bit range, so each approximates its row's relative rank.
    share_ahead = col("_draw") / float(2**64) + 0.5
    shuffled = number_rows(hashed, [], ["_draw", key], start=1, share_ahead=share_ahead)
    return shuffled.withColumn("subset", _subset_label(is_test)).drop("_draw", "total")


def assign_contiguous_folds(
    df: DataFrame, order_by: str, n_folds: int = 3
) -> DataFrame:
    """Add a zero-based ``pos`` and contiguous ``fold``. The first folds get one extra row if needed."""
    pos, total = col("pos"), col("total")
    fold_size = floor(total / _validate_n_folds(n_folds))
    n_larger_folds = total % n_folds
    in_larger_fold = pos < n_larger_folds * (fold_size + 1)
    fold = when(in_larger_fold, pos / (fold_size + 1)).otherwise(
        try_divide(pos - n_larger_folds, fold_size)
    )
    return (
        number_rows(df, [], [order_by])
        .withColumn("fold", fold.cast("int"))
        .drop("total")
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the "train" subset."""
    return df.filter(col("subset") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the "test" subset."""
    return df.filter(col("subset") == TEST)


def _subset_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _as_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    return Fraction(test_share).limit_denominator(1_000_000)


def _validate_n_folds(n_folds: int) -> int:
    if n_folds < 2:
        raise ValueError("there must be at least two folds")
    return n_folds
