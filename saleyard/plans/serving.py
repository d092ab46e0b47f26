"""Jobs that serve price form requests: validation, quotes and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, isnull, when

from saleyard.models import quoting
from saleyard.models.boosting import Boosting
from saleyard.models.tree_model import AD_FEATURES, TreeModel, fit_model
from saleyard.operators import cleaning, requests
from saleyard.plans import inputs
from saleyard.plans.preparing import (
    ENCODED_FEATURES,
    get_or_create_vocabulary,
    with_category_codes,
)
from saleyard.plans.training import load_or_train_price_model
from saleyard.session import materialize, repartition_small_scan
from saleyard.sources import outputs


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    form: requests.Form = requests.Form(),
) -> DataFrame:
    """Cast and validate price requests, writing accepted and rejected ones to separate tables.

    Returns one row per request. Empty fields use the form's defaults. The status is "ok" or names
    the first field that is non-numeric, out of range or not an allowed value.
    """
    output_root = outputs.output_dir(spark, out_dir)
    validated = materialize(inputs.load_validated_requests(spark, data_dir, form))
    outputs.overwrite_table(
        requests.filter_accepted(validated), f"{output_root}/accepted_requests"
    )
    outputs.overwrite_table(
        requests.filter_rejected(validated), f"{output_root}/rejected_requests"
    )
    return validated.drop("raw")


def encode_requests(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Encode accepted requests with the saved vocabularies and flag unseen categories.

    Returns one row per accepted request. Unseen values get a null code and are never added to a
    vocabulary, so codes stay stable. Affected requests are also written to ``unseen_requests``.
    """
    output_root = outputs.output_dir(spark, out_dir)
    vocabulary = get_or_create_vocabulary(
        inputs.load_model_frame(spark, data_dir, out_dir), output_root
    )
    with_codes = with_category_codes(
        _load_accepted_requests(spark, data_dir), vocabulary
    )
    unseen_cols = (
        when(isnull(f"{name}_code"), name) for name in sorted(AD_FEATURES.categories)
    )
    encoded = materialize(with_codes.withColumn("unseen", concat_ws(",", *unseen_cols)))
    outputs.overwrite_table(
        encoded.filter(col("unseen") != ""), f"{output_root}/unseen_requests"
    )
    return encoded.select("request_id", *ENCODED_FEATURES, "unseen")


def quote_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score accepted requests with the saved model and compare estimates to asking prices.

    Returns one row per accepted request, with the dollar difference and whether it is a good deal
    (estimate at or above the asking price). Requests with a category not seen in training are
    marked "unseen" and get no estimate. Quotes and rejects are written together under ``answers``.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    validated = inputs.load_validated_requests(spark, data_dir)
    path = f"{outputs.output_dir(spark, out_dir)}/answers"
    responses_dir = outputs.replace(
        spark, path, lambda staging_dir: write_responses(model, validated, staging_dir)
    )
    return spark.read.parquet(f"{responses_dir}/quotes")


def refit_and_quote(
    spark: SparkSession, data_dir: str, *, settings: Boosting = Boosting()
) -> DataFrame:
    """Fit a new model and score all accepted requests, including those with unseen categories.

    Returns one row per accepted request. An unseen category is flagged and priced as an average
    category. No saved model is read or modified.
    """
    accepted = materialize(_load_accepted_requests(spark, data_dir))
    train_df = materialize(
        inputs.model_ads(spark, data_dir).select(*cleaning.MODEL_FRAME_COLUMNS)
    )
    model = fit_model(train_df, AD_FEATURES, settings, also_encode=accepted)
    scored = quoting.with_estimates(model, accepted).withColumnRenamed(
        "unseen", "new_category"
    )
    return scored.drop("price", "prediction")


def what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each accepted request into what-if scenarios for age, gender and height.

    Returns 23 rows per request: the baseline, ten ages, three genders and nine heights around the
    requested height. Each scenario varies only one field. The grid can be scored by any model.
    """
    scenarios = inline(requests.build_scenarios())
    grid = _load_accepted_requests(spark, data_dir).select(
        "request_id", "breed", "color", scenarios
    )
    return grid.select(
        "request_id", "scenario_no", "kind", "breed", "age", "inches", "gender", "color"
    )


def what_if_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all scenarios of quotable requests and write one record of price curves per request.

    Returns one row per ``what_if_grid`` scenario, showing a buyer what a younger or taller horse
    would cost. Genders not seen in training get no estimate.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    accepted = repartition_small_scan(
        materialize(_load_accepted_requests(spark, data_dir))
    )
    scored = materialize(quoting.price_scenarios(model, accepted))
    path = f"{outputs.output_dir(spark, out_dir)}/price_curves"
    outputs.overwrite_table(quoting.price_curves(scored), path)
    return scored.select("request_id", inline("scenarios"))


def write_responses(model: TreeModel, validated: DataFrame, folder: str) -> None:
    """Write the ``quotes`` and ``rejects`` tables for validated requests to a new directory."""
    responses = materialize(quoting.answer_requests(model, validated))
    quoting.quotes_of(responses).write.parquet(f"{folder}/quotes")
    quoting.rejects_of(responses).write.parquet(f"{folder}/rejects")


def _load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_accepted(inputs.load_validated_requests(spark, data_dir))
