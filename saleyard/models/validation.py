"""Out-of-fold predictions for cross-validation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saleyard.models.features import FeatureSet, merge_value_counts, value_counts
from saleyard.models.tree_model import Learner, fit_counted
from saleyard.session import materialize, run_concurrently


def predict_out_of_fold(
    df: DataFrame, features: FeatureSet, learner: Learner, n_folds: int
) -> DataFrame:
    """Score each ``fold`` of a materialized DataFrame with a model fitted on the other folds.

    Folds run concurrently. Category encodings and bins are refitted per model to prevent target
    leakage, using value counts computed for all folds in a single pass.
    """
    fold_counts = materialize(
        value_counts(df.dropna(subset=features.label), features, "fold")
    )

    def score_fold(fold: int) -> DataFrame:
        is_test = col("fold") == fold
        counts = merge_value_counts(fold_counts.filter(~is_test))
        return fit_counted(df.filter(~is_test), counts, features, learner).score(
            df.filter(is_test)
        )

    return reduce(
        DataFrame.union, run_concurrently(df.sparkSession, score_fold, range(n_folds))
    )
