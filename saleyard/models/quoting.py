"""Score quote requests and ads with a price model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, when, zip_with

from saleyard.functions import pricing
from saleyard.models.tree_model import AD_FEATURES, TreeModel
from saleyard.operators import cleaning
from saleyard.operators.requests import STATUS_OK, scenario_overrides, build_scenarios
from saleyard.sources.term_lists import Breeds

QUOTED = "quoted"
SCORED = "scored"
UNSEEN = "unseen"
QUOTE_COLUMNS = ("request_id", "status", "price", "estimate", "verdict", "amount")


def with_estimates(model: TreeModel, df: DataFrame) -> DataFrame:
    """Score rows with a log-price model and add the ``estimate`` in dollars."""
    return model.score(df).withColumn("estimate", pricing.to_dollars("prediction"))


def answer_requests(model: TreeModel, validated: DataFrame) -> DataFrame:
    """Mark "ok" requests as "quoted" or "unseen"; add estimate, verdict and amount if quoted."""
    return _quote_rows(model, validated, QUOTED).withColumn("amount", pricing.amount())


def quotes_of(answers: DataFrame) -> DataFrame:
    """Return the responses to accepted requests."""
    return answers.filter(col("status").isin(QUOTED, UNSEEN)).select(*QUOTE_COLUMNS)


def rejects_of(answers: DataFrame) -> DataFrame:
    """Return the responses to rejected requests, including the raw payload."""
    rejected_df = answers.filter(~col("status").isin(QUOTED, UNSEEN))
    return rejected_df.select("request_id", "status", "price", "raw")


def price_scenarios(model: TreeModel, requests: DataFrame) -> DataFrame:
    """Return an ordered ``scenarios`` array with price estimates for each quotable request."""

    def add_estimate(scenario: Column, prediction: Column) -> Column:
        return scenario.withField("estimate", pricing.to_dollars(prediction))

    variants = [overrides for _, overrides in scenario_overrides()]
    scored_df = model.score_variants(requests, variants)
    return scored_df.filter(~col("unseen")).select(
        "request_id",
        "price",
        zip_with(build_scenarios(), "predictions", add_estimate).alias("scenarios"),
    )


def price_curves(scenarios_df: DataFrame) -> DataFrame:
    """Build each request's estimate, verdict and price curves from :func:`price_scenarios`."""

    def build_curve(kind: str, field: str) -> Column:
        points = F.filter("scenarios", lambda scenario: scenario["kind"] == kind)
        pairs = arrays_zip(
            points[field].alias(field), points["estimate"].alias("estimate")
        )
        return pairs.alias(f"by_{kind}")

    return scenarios_df.withColumn("estimate", col("scenarios")[0]["estimate"]).select(
        "request_id",
        "price",
        "estimate",
        pricing.verdict().alias("verdict"),
        pricing.amount().alias("amount"),
        build_curve("age", "age"),
        build_curve("gender", "gender"),
        build_curve("height", "inches"),
    )


def screen_ads(ads: DataFrame, breeds: Breeds) -> DataFrame:
    """Extract features from every raw ad and set ``status`` to "unclean", "filtered" or "ok"."""
    status = (
        when(~cleaning.is_usable().eqNullSafe(True), "unclean")
        .when(~cleaning.is_plausible().eqNullSafe(True), "filtered")
        .otherwise(STATUS_OK)
    )
    normalized_df = cleaning.fill_missing_color(cleaning.normalize_ads(ads, breeds))
    return normalized_df.select(
        "row_no", "id", "price", status.alias("status"), *AD_FEATURES.names
    )


def appraise_ads(model: TreeModel, screened: DataFrame) -> DataFrame:
    """Mark "ok" ads as "scored" or "unseen"; add an estimate and verdict if scored."""
    return _quote_rows(model, screened, SCORED).drop(*AD_FEATURES.names)


def _quote_rows(
    model: TreeModel, validated_df: DataFrame, success_status: str
) -> DataFrame:
    status = col("status")
    outcome = (
        when(status != STATUS_OK, status)
        .when(col("unseen"), UNSEEN)
        .otherwise(success_status)
    )
    return (
        with_estimates(model, validated_df)
        .withColumn("status", outcome)
        .withColumn("estimate", when(status == success_status, col("estimate")))
        .withColumn("verdict", pricing.verdict())
        .drop("unseen", "prediction")
    )
