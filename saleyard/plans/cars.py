"""Jobs that apply the shared preprocessing, modelling and statistics to used-car listings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleyard.models.boosting import Boosting
from saleyard.models.features import FeatureSet
from saleyard.models.tree_model import fit_model
from saleyard.models.validation import predict_out_of_fold
from saleyard.operators import evaluation, profile
from saleyard.operators.encoding import build_vocabulary, encode
from saleyard.operators.splits import hash_split, held_out_rows, training_rows
from saleyard.plans import inputs
from saleyard.sources import outputs
from saleyard.sources.tables import read_table

# Default values used to impute missing listing fields.
FILL_DEFAULTS = {
    "cylinders": 4,
    "extra": "normal",
    "fuel": "gas",
    "drive": "fwd",
    "transmission": "auto",
    "body_type": "unknown",
}
TEXT_COLUMNS = ("drive", "extra", "fuel", "title_stat", "transmission", "body_type")
NUMERIC_COLUMNS = ("odometer", "model_year", "price")

FEATURES = FeatureSet(
    key="listing_id",
    label="price",
    numbers=("model_year", "cylinders", "odometer_code"),
    categories=tuple(f"{name}_code" for name in TEXT_COLUMNS),
)
BOOSTING_PARAMS = Boosting(
    n_trees=500, depth=6, min_leaf_rows=13, learning_rate=0.02, subsample=0.7
)
TEST_FRACTION = 0.3


def prepare_car_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    defaults: Mapping[str, int | str] = FILL_DEFAULTS,
) -> DataFrame:
    """Impute missing values, encode categories, and write the listings and their vocabularies.

    Returns one row per listing. Categories and the odometer are ordinal-encoded in ascending
    order. Columns without a default keep their nulls.
    """
    output_root = outputs.output_dir(spark, out_dir)
    listings = read_table(spark, data_dir, "car_listings").fillna(dict(defaults))
    category_vocab = build_vocabulary(listings, TEXT_COLUMNS).withColumn(
        "code", col("code").cast("int")
    )
    category_vocab = outputs.overwrite_table(
        category_vocab, f"{output_root}/car_vocabularies", ["feature"]
    )
    odometer_vocab = outputs.overwrite_table(
        build_vocabulary(listings, ["odometer"]), f"{output_root}/odometer_vocabulary"
    )
    encoded = encode(
        encode(listings, category_vocab, TEXT_COLUMNS), odometer_vocab, ["odometer"]
    )
    encoded_columns = (*TEXT_COLUMNS, "odometer")
    columns = (
        f"{name}_code" if name in encoded_columns else name for name in listings.columns
    )
    return outputs.overwrite_table(
        encoded.select(*columns), f"{output_root}/encoded_cars"
    )


def car_holdout_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Boosting = BOOSTING_PARAMS,
) -> DataFrame:
    """Train the car price model on 70% of the listings, score the rest, and report fit metrics.

    Returns one row per priced test listing. Unlike the horse models, this one is trained on raw
    dollar prices. Missing numeric values are treated as lower than any other value.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir, ["car_listings"])
    listings = _split_priced_listings(spark, data_dir, workspace)
    scored = fit_model(training_rows(listings), FEATURES, settings).score(
        held_out_rows(listings)
    )
    estimates = scored.select(
        "listing_id", "price", col("prediction").alias("estimate")
    )
    source_fingerprint = inputs.source_fingerprint(
        spark, data_dir, workspace, ["car_listings"]
    )
    saved_estimates = outputs.overwrite_table(
        estimates, f"{workspace}/car_test_estimates", source=source_fingerprint
    )
    outputs.report_metrics(
        evaluation.summarize_fit(saved_estimates, [], "n_listings"),
        f"{workspace}/car_test_report",
    )
    return saved_estimates


def car_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_folds: int = 3,
    settings: Boosting = BOOSTING_PARAMS,
) -> DataFrame:
    """Cross-validate the car price model on the training set.

    Returns one row per fold, with RMSE and the regression of estimate on price, plus an "all" row
    with the mean RMSE across folds and the regression over the pooled estimates.
    """
    output_root = outputs.output_dir(spark, out_dir)
    listings = training_rows(
        _split_priced_listings(spark, data_dir, output_root, n_folds)
    )
    scored = predict_out_of_fold(listings, FEATURES, settings, n_folds)
    estimates = scored.select(
        "listing_id", "fold", "price", col("prediction").alias("estimate")
    )
    saved_estimates = outputs.overwrite_table(
        estimates, f"{output_root}/car_fold_estimates"
    )
    return evaluation.compute_pooled_fold_metrics(saved_estimates, "n_listings")


def car_estimate_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    high: float = 30_000.0,
    n_bins: int = 30,
) -> DataFrame:
    """Build a 2D histogram of actual vs. estimated test set prices to locate model errors.

    Both axes use equal-width bins from 0 to ``high`` dollars; out-of-range values are clamped to
    the edge bins.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir, ["car_listings"])
    job = car_holdout_validation
    artifact_name = "car_test_estimates"
    path = inputs.ensure_artifact(
        job, spark, data_dir, workspace, artifact_name, ["car_listings"]
    )
    axis = evaluation.PriceAxis(0.0, high, n_bins, logarithmic=False)
    return evaluation.compute_grid_counts(outputs.load(spark, path), axis, "n_listings")


def car_pairwise_stats(
    spark: SparkSession, data_dir: str, *, max_price: int = 80_000
) -> DataFrame:
    """Compute pairwise statistics for mileage, model year and price, excluding price outliers.

    Returns one row per body type and column pair, using listings where both values are non-null.
    """
    listings = _read_listings_without_outliers(spark, data_dir, max_price)
    return profile.compute_pairwise_stats(
        listings, "body_type", NUMERIC_COLUMNS, "n_listings"
    )


def car_pairwise_bins(
    spark: SparkSession, data_dir: str, *, max_price: int = 80_000, n_bins: int = 10
) -> DataFrame:
    """Build pairwise 2D histograms of mileage, model year and price for each body type.

    Returns one row per body type, column pair and non-empty bin, excluding price outliers.
    """
    listings = _read_listings_without_outliers(spark, data_dir, max_price)
    return profile.compute_pairwise_bins(
        listings, "body_type", NUMERIC_COLUMNS, "n_listings", n_bins
    )


def _read_listings_without_outliers(
    spark: SparkSession, data_dir: str, max_price: int
) -> DataFrame:
    listings = read_table(spark, data_dir, "car_listings").fillna(FILL_DEFAULTS)
    return listings.filter(col("price").isNull() | (col("price") <= max_price))


def _split_priced_listings(
    spark: SparkSession, data_dir: str, folder: str, n_folds: int = 3
) -> DataFrame:
    priced = prepare_car_listings(spark, data_dir, out_dir=folder).dropna(
        subset="price"
    )
    # A missing category may be predictive of price, so encode it as a separate value.
    imputed = priced.fillna(-1, list(FEATURES.categories))
    return hash_split(imputed, "listing_id", TEST_FRACTION, n_folds)
