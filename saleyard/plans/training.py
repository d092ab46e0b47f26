"""Jobs that fit price models on all usable ads and save them."""

import operator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, lit

from saleyard.functions import pricing
from saleyard.models import explain
from saleyard.models.boosting import Boosting
from saleyard.models.quoting import with_estimates
from saleyard.models.tree_model import (
    AD_FEATURES,
    TreeModel,
    fit_model,
    load_model,
    read_model,
)
from saleyard.operators import cleaning
from saleyard.plans import inputs
from saleyard.plans.preparing import read_cleaned
from saleyard.session import materialize
from saleyard.sources import outputs


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cleaned_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save the ``price_model``, and write every ad's estimate and error to ``scored_ads``.

    Trains on the ``clean_ads`` output in ``cleaned_dir`` if given, otherwise on the model frame.
    The saved model is reloaded before scoring the ads.
    """
    workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
    if cleaned_dir:
        cleaned = read_cleaned(
            spark, outputs.require_latest_version(spark, cleaned_dir)
        )
        ads = cleaning.model_ads(cleaned)
        fingerprint = None
    else:
        ads = inputs.load_model_frame(spark, data_dir, out_dir)
        fingerprint = inputs.source_fingerprint(spark, data_dir, workspace)
    frame = materialize(ads.select(*cleaning.MODEL_FRAME_COLUMNS))
    model_path = fit_model(frame, AD_FEATURES, settings).save(
        f"{workspace}/price_model", fingerprint
    )
    estimated = with_estimates(read_model(spark, model_path), frame)
    scored = estimated.select(*frame.columns, "estimate", *pricing.error_columns())
    stored = outputs.overwrite_table(
        scored, f"{workspace}/scored_ads", source=fingerprint
    )
    return stored.select("id", "price", "estimate", "abs_error", "rel_error")


def train_skill_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save the ``skill_model``, which adds a binary feature per skill, and score the ads.

    Returns one row per ad in the model frame. This model is separate from the price model because
    the price form does not collect skills. Also writes feature importances, which show the skills
    that affect price.
    """
    workspace = inputs.resolve_workspace(
        spark, data_dir, out_dir, inputs.AD_AND_WORD_TABLES
    )
    fingerprint = inputs.source_fingerprint(
        spark, data_dir, workspace, inputs.AD_AND_WORD_TABLES
    )
    frame, flags = inputs.load_skill_frame(spark, data_dir)
    features = replace(AD_FEATURES, flags=tuple(flags.values()))
    model_path = fit_model(frame, features, settings).save(
        f"{workspace}/skill_model", fingerprint
    )
    model = read_model(spark, model_path)
    outputs.write_ranking(
        explain.importances(model), f"{workspace}/skill_model_importances"
    )
    return with_estimates(model, frame).select(
        "id",
        aggregate(array(*features.flags), lit(0), operator.add).alias("n_skills"),
        "price",
        "estimate",
        pricing.rel_error().alias("rel_error"),
    )


def load_or_train_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model_dir: str | None = None,
) -> TreeModel:
    """Load the model in ``model_dir``, defaulting to the workspace model (trained if missing)."""
    if not model_dir:
        workspace = inputs.resolve_workspace(spark, data_dir, out_dir)
        model_dir = inputs.ensure_artifact(
            train_price_model, spark, data_dir, workspace, "price_model"
        )
    return load_model(spark, model_dir)
