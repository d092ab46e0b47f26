"""Feature importance and partial dependence jobs for the saved price models."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from saleyard.functions.draws import uniform_hash
from saleyard.functions.pricing import to_dollars
from saleyard.models import explain
from saleyard.models.tree_model import load_model
from saleyard.operators.requests import SCENARIO_AGES, SCENARIO_HEIGHT_STEPS, Form
from saleyard.plans import inputs
from saleyard.plans.training import load_or_train_price_model, train_skill_model
from saleyard.session import materialize
from saleyard.sources import outputs
from saleyard.sources.tables import local_table


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the price model's features by importance and write the ranking as text.

    Returns one row per feature, with its share of the squared error reduction across all splits.
    """
    ranking = explain.importances(
        load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    )
    outputs.write_ranking(ranking, f"{outputs.output_dir(spark, out_dir)}/importances")
    return ranking


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    n_features: int = 2,
) -> DataFrame:
    """Compute partial dependence curves over all ads for the most important features.

    Returns one row per feature and grid point: the mean predicted log price with that feature set
    to the grid value and the others unchanged. Categorical features use all their values as a grid.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    top_features = explain.importances(model).filter(col("pos") <= n_features).collect()
    ads = materialize(
        inputs.load_model_frame(spark, data_dir, out_dir).select(*model.features.names)
    )
    curves = explain.dependence_curves(
        model, ads, [row.feature for row in top_features], ads
    )
    return curves.withColumnsRenamed(
        {"n_rows": "n_ads", "mean_prediction": "mean_logprice"}
    )


def sampled_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    sample_size: int = 10_000,
    seed: int = 1,
) -> DataFrame:
    """Approximate partial dependence for all features from a sample of about ``sample_size`` ads.

    The output has the same grain as ``partial_dependence``, and grids are still built from all ads.
    Sampling is deterministic given the ad ids and ``seed``.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    ads = materialize(
        inputs.load_model_frame(spark, data_dir, out_dir).select(
            "id", *model.features.names
        )
    )
    sample = ads.filter(uniform_hash("id", seed) * ads.count() < sample_size)
    curves = explain.dependence_curves(model, ads, model.features.names, sample)
    return curves.withColumnsRenamed(
        {"n_rows": "n_sampled", "mean_prediction": "mean_logprice"}
    )


def partial_dependence_surface(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute two-way partial dependence on age and height, using the form's scenario grid.

    Returns one row per age and height pair, averaged over all ads with gender, color and breed
    unchanged. This is the market-wide equivalent of a request's what-if curves.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    axes = ("age", "inches")
    dependence = explain.PartialDependence(
        model, inputs.load_model_frame(spark, data_dir, out_dir), [axes]
    )
    heights = [int(Form().inches) + step for step in SCENARIO_HEIGHT_STEPS]
    grid_points = product(SCENARIO_AGES, heights) if dependence.n_rows else []
    surface = local_table(spark, grid_points, "age int, inches int").withColumns(
        {
            "n_ads": lit(dependence.n_rows).cast("bigint"),
            "mean_logprice": dependence.at(axes, [col(name) for name in axes]),
        }
    )
    return surface.withColumn("typical_price", to_dollars("mean_logprice"))


def explain_skill_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the saved skill model's features and compute partial dependence for each skill.

    Returns one row per feature, of kind "base" or "skill". Skill rows also include the number of
    ads that list the skill, and the mean predicted log price over all ads with its flag set to 1
    and to 0. The ranking is written as text.
    """
    if not model_dir:
        tables = inputs.AD_AND_WORD_TABLES
        workspace = inputs.resolve_workspace(spark, data_dir, out_dir, tables)
        model_dir = inputs.ensure_artifact(
            train_skill_model, spark, data_dir, workspace, "skill_model", tables
        )
    model, (ads, flag_by_skill) = load_model(spark, model_dir), inputs.load_skill_frame(
        spark, data_dir
    )
    skill_by_flag = {flag: skill for skill, flag in flag_by_skill.items()}
    dependence = explain.PartialDependence(
        model, ads, [(flag,) for flag in model.features.flags]
    )
    flag_counts = ads.agg(
        count("*"), *(F.sum(flag).alias(flag) for flag in skill_by_flag)
    ).first()

    def build_feature_row(name: str, importance: float) -> tuple:
        if name not in skill_by_flag:
            return "base", name, importance, None, None, None
        mean_on, mean_off = dependence.curve((name,))(np.array([[1, 0]])).tolist()
        return (
            "skill",
            skill_by_flag[name],
            importance,
            flag_counts[name],
            mean_on,
            mean_off,
        )

    importances = explain.importances(model).collect() if dependence.n_rows else []
    rows = sorted(
        (build_feature_row(*row[:2]) for row in importances),
        key=lambda row: (-row[2], *row[:2]),
    )
    ranking = local_table(
        spark,
        [(*row[:3], rank, *row[3:]) for rank, row in enumerate(rows, start=1)],
        "kind string, feature string, importance double, pos int, n_flagged bigint, "
        "mean_logprice_on double, mean_logprice_off double",
    )
    path = f"{outputs.output_dir(spark, out_dir)}/skill_ranking"
    outputs.write_ranking(ranking.select("feature", "importance", "pos"), path)
    return ranking
