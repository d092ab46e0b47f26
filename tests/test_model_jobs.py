"""Test the model training and inference jobs with their full settings on the sample tables.

Estimates are checked for accuracy, and every derived metric is compared with a pandas reference.
"""

import re
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, lit
from pytest import approx

from saleyard.cli import discover_jobs
from saleyard.models.boosting import Boosting
from saleyard.models.tree_model import load_model
from saleyard.plans import end_to_end, inputs, preparing, serving, training, validating
from saleyard.sources import outputs
from tests.awkward import make_edge_case_tables
from tests.builders import make_ad, make_request, write_rows, write_tables
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import get_file_mtimes, stopped_at

FEATURES = ["age", "gender", "inches", "color", "breed"]
FAST_BOOSTING = Boosting(n_trees=20)


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return str(tmp_path_factory.mktemp("workspace"))


@pytest.fixture(scope="module")
def run(spark, sample_dir, workspace):
    @cache
    def run_job(name):
        job = discover_jobs()[name]
        options = (
            {"out_dir": workspace} if "out_dir" in (job.__kwdefaults__ or {}) else {}
        )
        return job(spark, sample_dir, **options).toArrow().to_pandas()

    return run_job


@pytest.fixture(scope="module")
def written(spark, workspace):
    return lambda name: outputs.load(spark, f"{workspace}/{name}").toPandas()


@pytest.fixture(scope="module")
def ads(sample_dir):
    model_ads, split_ads = (
        run_reference_sql(sample_dir, name).to_pandas()
        for name in ("model_ads", "split_ads")
    )
    return model_ads.merge(split_ads)


@pytest.fixture(scope="module")
def accepted(sample_dir, ads):
    valid_requests = (
        run_reference_sql(sample_dir, "validate_requests")
        .to_pandas()
        .query("status == 'ok'")
    )
    known_masks = [
        valid_requests[name].isin(ads[name]) for name in ("gender", "color", "breed")
    ]
    return valid_requests.drop(columns="status").assign(
        known=np.all(known_masks, axis=0)
    )


def r2(scored):
    actual = np.log10(scored.price)
    return 1 - np.mean((np.log10(scored.estimate) - actual) ** 2) / np.var(actual)


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def assert_ranking_file(ranking_dir, ranking):
    (path,) = Path(ranking_dir, "v000001").glob("*.csv")
    actual = pd.read_csv(path, names=["feature", "importance"])
    expected = ranking.sort_values("pos")
    assert list(actual.importance) == approx(list(expected.importance))
    return list(actual.feature), list(expected.feature)


def assert_fold_report(report, estimates, least_r2):
    report = report.set_index("fold")
    for fold, scored in estimates.groupby("fold"):
        error = abs(scored.estimate - scored.price)
        row = report.loc[str(fold)]
        assert (row.n_ads, row.rmse, row.r2) == approx(
            (len(scored), rmse(error), r2(scored))
        )
        assert row.median_abs_error == approx(error.median())
        assert row.median_rel_error == approx((error / scored.price).median())
    assert report.n_ads["mean"] == len(estimates)
    assert report.r2["mean"] == approx(report.r2.drop("mean").mean())
    assert len(report) == 4 and report.r2.min() > least_r2


def test_train_price_model(spark, run, ads, workspace):
    scored = run("train_price_model").merge(ads)
    assert len(scored) == len(ads) and r2(scored) > 0.7
    assert np.allclose(
        scored.rel_error, abs(scored.estimate - scored.price) / scored.price
    )
    assert scored.groupby(FEATURES).estimate.nunique().max() == 1
    model = load_model(spark, f"{workspace}/price_model")
    assert len(model.ensemble.trees) == 1000
    breeds = model.vocabulary.where("feature = 'breed'").orderBy("code").collect()
    assert [row.value for row in breeds] == sorted(set(ads.breed))


def test_train_skill_model(run, sample_dir, ads):
    scored = run("train_skill_model")
    assert len(scored) == len(ads) and r2(scored) > r2(run("train_price_model"))
    cleaned = (
        run_reference_sql(sample_dir, "clean_ads").to_pandas().drop_duplicates("row_no")
    )
    skill_counts = (
        cleaned[cleaned.row_no.isin(ads.row_no)].set_index("id").skill_hits.map(len)
    )
    assert list(scored.n_skills) == list(skill_counts[scored.id])


def test_cross_validate_skill_model(run, written):
    report = run("cross_validate_skill_model").set_index("model")
    for name in ("base", "skills"):
        assert_fold_report(
            report.loc[name], written(f"feature_set_estimates/{name}"), least_r2=0.5
        )
    base_estimates = written("feature_set_estimates/base")
    assert len(base_estimates.merge(run("out_of_fold_prices"))) == len(base_estimates)
    mean_r2 = report.query("fold == 'mean'").r2
    assert mean_r2["skills"] > mean_r2["base"] + 0.01


def test_explain_skill_model(spark, run, sample_dir, workspace, ads):
    run("train_skill_model")
    mtimes_before = get_file_mtimes(f"{workspace}/skill_model")
    ranking = run("explain_skill_model")
    assert get_file_mtimes(f"{workspace}/skill_model") == mtimes_before
    assert set(ranking.feature[ranking.kind == "base"]) == set(FEATURES)
    assert ranking.importance.sum() == approx(1)
    saved_features, ranked_features = assert_ranking_file(
        f"{workspace}/skill_ranking", ranking
    )
    assert saved_features == ranked_features
    assert_ranking_file(f"{workspace}/skill_model_importances", ranking)

    skills = ranking.query("n_flagged >= 100").sort_values("pos")
    flags = [ads.skills.str.contains(skill, regex=False) for skill in skills.feature]
    assert list(skills.n_flagged) == [flag.sum() for flag in flags]
    observed_effects = [
        ads.logprice[flag].mean() - ads.logprice[~flag].mean() for flag in flags
    ]
    assert (
        np.corrcoef(
            skills.mean_logprice_on - skills.mean_logprice_off, observed_effects
        )[0, 1]
        > 0.7
    )

    top_skill, (features_df, flag_names) = skills.iloc[0], inputs.load_skill_frame(
        spark, sample_dir
    )
    all_flagged_df = features_df.withColumn(flag_names[top_skill.feature], lit(1))
    scored_df = load_model(spark, f"{workspace}/skill_model").score(all_flagged_df)
    assert top_skill.mean_logprice_on == approx(
        scored_df.agg(avg("prediction")).first()[0]
    )


def test_sources_to_model(spark, sample_dir, out_dir, ads):
    scored = end_to_end.sources_to_model(spark, sample_dir, out_dir=out_dir).toPandas()
    assert (
        set(scored.id[scored.origin == "stored"]) == set(ads.id)
        and scored.origin.nunique() == 3
    )
    assert list(scored.test_estimate.notna()) == list(scored.subset == "test")
    held_out = scored.assign(estimate=scored.test_estimate).dropna()
    assert r2(scored) > r2(held_out) > 0.5
    assert outputs.load(spark, f"{out_dir}/trial_report").first().r2 == approx(
        r2(held_out)
    )
    assert load_model(spark, f"{out_dir}/price_model").n_rows == len(scored)


def test_validate_holdout(run, written, ads):
    scored = run("validate_holdout")
    assert set(scored.id) == set(ads.id[ads.subset == "test"])
    assert r2(scored) > 0.6
    assert written("holdout_report").r2[0] == approx(r2(scored))


def test_boosting_error_curve(run):
    held_out = run("validate_holdout")
    curve = run("boosting_error_curve").set_index("n_trees")
    assert list(curve.index) == list(range(1, 1001))
    assert curve.train_rmse.diff().max() < 1e-9
    assert curve.test_rmse[1000] == approx(
        rmse(held_out.pred_logprice - held_out.logprice)
    )
    assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()] != [1]


def test_validate_saved_model(run, ads, workspace):
    scored = run("train_price_model")
    mtimes_before = get_file_mtimes(f"{workspace}/price_model")
    report = run("validate_saved_model").set_index("dataset")
    expected = [len(ads), 0, r2(scored), rmse(scored.estimate - scored.price)]
    assert list(report.loc["stored"]) == approx(expected)
    assert report.r2["pages"] > 0.5
    assert get_file_mtimes(f"{workspace}/price_model") == mtimes_before


def test_cross_validate_boosting(run, ads):
    estimates = run("out_of_fold_prices")
    assert len(estimates.merge(ads)) == len(estimates) == len(ads)
    assert_fold_report(run("cross_validate_boosting"), estimates, least_r2=0.55)


def test_cross_validate_forest(run, written):
    assert_fold_report(
        run("cross_validate_forest"), written("forest_estimates"), least_r2=0.4
    )


def test_cross_validate_shuffled(run, written):
    report = run("cross_validate_shuffled")
    estimates = written("shuffled_fold_estimates")
    assert_fold_report(report, estimates, least_r2=0.55)
    assert set(estimates.id) == set(run("shuffle_split").query("subset == 'train'").id)
    assert np.ptp(estimates.fold.value_counts()) <= 1


def test_compare_model_settings(run, ads):
    report = run("compare_model_settings").sort_values("pos").set_index("setting")
    held_out = run("validate_holdout")
    assert report.test_rmse.is_monotonic_increasing and len(report) == 3
    assert report.test_rmse.max() < 0.65 * held_out.logprice.std()
    assert report.test_rmse["shallow"] == approx(
        rmse(held_out.pred_logprice - held_out.logprice)
    )
    assert set(report.n_train + report.n_test) == {len(ads)}


def test_model_error_by_feature(run, ads):
    scored = run("train_price_model").merge(ads).astype({"age": int, "inches": int})
    report = run("model_error_by_feature").sort_values("pos")
    assert report.feature.nunique() == 6
    for feature, group in report.groupby("feature"):
        medians = scored.groupby(scored[feature].astype(str)).rel_error.median()
        assert dict(zip(group.feature_value, group.median_rel_error)) == approx(
            dict(medians)
        )
        assert (
            group.median_rel_error.is_monotonic_decreasing
            and group.n_ads.sum() == len(ads)
        )


@pytest.mark.parametrize(
    ("dataset", "job"), [("cv", "out_of_fold_prices"), ("test", "validate_holdout")]
)
def test_model_calibration(run, dataset, job):
    price = run(job).price
    estimate = run(job).estimate
    coefficients, covariance = np.polyfit(price, estimate, 1, cov=True)
    metrics = [
        *coefficients,
        price.corr(estimate) ** 2,
        covariance[0, 0] ** 0.5,
        (estimate > price).mean(),
    ]
    report = run("model_calibration").set_index("dataset")
    assert list(report.loc[dataset]) == approx([len(price), *metrics])


def assert_grid_counts(counts, scored, to_bin):
    is_overestimate = scored.estimate > scored.price
    expected = is_overestimate.groupby(
        [to_bin(scored.price), to_bin(scored.estimate)]
    ).agg(["size", "sum"])
    assert (
        sorted(counts.to_numpy().tolist()) == expected.reset_index().to_numpy().tolist()
    )


def test_estimate_vs_actual_bins(run):
    def to_bin(prices):
        return np.floor(25 * np.log(prices / 200) / np.log(2500)).clip(0, 24)

    assert_grid_counts(
        run("estimate_vs_actual_bins"), run("out_of_fold_prices"), to_bin
    )


def test_model_vs_baseline(run, sample_dir, ads):
    baseline = run_reference_sql(sample_dir, "baseline_estimates").to_pandas()[
        ["id", "rel_error"]
    ]
    joined = run("out_of_fold_prices").merge(ads).merge(baseline)
    report = run("model_vs_baseline").set_index("breed_group")
    for name, group in joined.groupby("breed_group"):
        error = abs(group.estimate - group.price) / group.price
        metrics = [
            (error < group.rel_error).sum(),
            error.median(),
            group.rel_error.median(),
        ]
        assert list(report.loc[name]) == approx([len(group), *metrics])
    assert report.n_model_closer.sum() > len(ads) / 2


def test_best_deals(run, written, ads):
    deals = (
        run("out_of_fold_prices").merge(ads).query("sold != True and estimate >= price")
    )
    deals = deals.assign(saving=(deals.estimate - deals.price).astype(int))
    ranked = deals.sort_values(
        ["breed_group", "saving", "id"], ascending=[True, False, True]
    )
    expected = ranked.groupby("breed_group").head(10)
    actual = run("best_deals").sort_values(["breed_group", "pos"])
    assert list(zip(actual.id, actual.saving)) == list(
        zip(expected.id, expected.saving)
    )
    assert len(written("verdicts")) == len(ads)


def test_feature_importances(run, workspace):
    saved_features, ranked_features = assert_ranking_file(
        f"{workspace}/importances", run("feature_importances")
    )
    assert saved_features == ranked_features
    ranking = run("feature_importances").set_index("feature")
    assert set(ranking.index) == set(FEATURES) and ranking.importance.sum() == approx(1)
    assert max(ranking.pos["age"], ranking.pos["breed"]) < ranking.pos["gender"]


def test_partial_dependence(run, ads):
    curves = run("partial_dependence").sort_values("grid_no")
    assert set(curves.feature) == set(
        run("feature_importances").query("pos <= 2").feature
    )
    ages = np.linspace(*np.quantile(ads.age, [0.05, 0.95]), 100)
    assert list(curves.value_number.dropna()) == approx(ages)
    assert list(curves.value_text.dropna()) == sorted(set(ads.breed))
    assert set(curves.n_ads) == {len(ads)}


def test_sampled_partial_dependence(spark, run, sample_dir, workspace):
    job = discover_jobs()["sampled_partial_dependence"]
    sampled = job(
        spark, sample_dir, out_dir=workspace, sample_size=1500, seed=3
    ).toPandas()
    assert set(sampled.feature) == set(FEATURES)
    assert sampled.n_sampled.unique() == approx([1500], rel=0.1)
    exact_df = discover_jobs()["partial_dependence"](
        spark, sample_dir, out_dir=workspace, n_features=5
    )
    joined = sampled.merge(exact_df.toPandas(), on=["feature", "grid_no"])
    assert len(joined) == len(sampled)
    assert 0 < abs(joined.mean_logprice_x - joined.mean_logprice_y).max() < 0.03


def test_partial_dependence_surface(spark, run, ads, workspace):
    surface = (
        run("partial_dependence_surface").set_index(["age", "inches"]).mean_logprice
    )
    assert len(surface) == 90 and surface[7].mean() > surface[19].mean()
    grid_point_df = spark.createDataFrame(ads[FEATURES].assign(age=5, inches=70))
    scored = (
        load_model(spark, f"{workspace}/price_model").score(grid_point_df).toPandas()
    )
    assert surface[5, 70] == approx(scored.prediction.mean())


def test_quote_requests(run, accepted):
    quotes = run("quote_requests").merge(accepted)
    assert len(quotes) == len(accepted)
    assert list(quotes.status) == list(np.where(quotes.known, "quoted", "unseen"))
    assert (
        quotes.loc[~quotes.known, ["estimate", "verdict", "amount"]]
        .isna()
        .all(axis=None)
    )
    quoted = quotes[quotes.known]
    assert list(quoted.verdict == "good") == list(quoted.estimate >= quoted.price)
    assert list(quoted.amount) == list(np.floor(abs(quoted.estimate - quoted.price)))
    assert quoted.groupby(FEATURES).estimate.nunique().max() == 1


def test_refit_and_quote(run, accepted):
    refit_quotes = run("refit_and_quote").merge(accepted).set_index("request_id")
    assert len(refit_quotes) == len(accepted) and (refit_quotes.estimate > 0).all()
    assert list(refit_quotes.new_category) == list(~refit_quotes.known)
    expected = run("quote_requests").dropna().set_index("request_id").estimate
    assert list(refit_quotes.estimate[expected.index]) == approx(list(expected))


def test_what_if_prices(run, written, sample_dir):
    quoted = run("quote_requests").dropna().set_index("request_id")
    scenarios = run("what_if_prices").merge(
        run_reference_sql(sample_dir, "what_if_grid").to_pandas()
    )
    assert len(scenarios) == 23 * len(quoted)
    assert scenarios.groupby(FEATURES).estimate.nunique().max() == 1
    baseline = scenarios.query("scenario_no == 0")
    assert list(baseline.estimate) == list(quoted.estimate[baseline.request_id])
    record = written("price_curves").iloc[0]
    expected = scenarios[scenarios.request_id == record.request_id].sort_values(
        "scenario_no"
    )
    points = [*record.by_age, *record.by_gender, *record.by_height]
    assert [record.estimate, *(point["estimate"] for point in points)] == list(
        expected.estimate
    )
    assert [point["age"] for point in record.by_age] == list(range(1, 20, 2))
    assert record.verdict == quoted.verdict[record.request_id]


def test_text_price_model(run, sample_dir, ads):
    scored = run("text_price_model")
    assert set(scored.id) == set(ads.id[ads.subset == "test"]) and r2(scored) > 0.2
    n_terms = (
        run_reference_sql(sample_dir, "description_tfidf").to_pandas().id.value_counts()
    )
    assert list(scored.n_terms) == list(n_terms.reindex(scored.id, fill_value=0))


def test_apply_text_model(run, written, sample_dir, workspace):
    run("text_price_model")
    mtimes_before = get_file_mtimes(f"{workspace}/text_model")
    scored = run("apply_text_model").set_index("id")
    assert (
        get_file_mtimes(f"{workspace}/text_model") == mtimes_before
        and r2(scored) > 0.15
    )
    assert len(written("page_description_weights")) == scored.n_terms.sum()

    idf = (
        run_reference_sql(sample_dir, "training_vocabulary")
        .to_pandas()
        .set_index("term")
        .idf
    )
    stop_words = set(
        pd.read_parquet(f"{sample_dir}/word_lists.parquet").query("kind == 'stop'").term
    )
    texts = (
        run_reference_sql(sample_dir, "extract_ads")
        .to_pandas()
        .set_index("fetch_id")
        .description
    )
    for row in scored.itertuples():
        words = re.findall(r"\w{2,}", texts[row.fetch_id].lower())
        counts = pd.Series(
            [word for word in words if word not in stop_words]
        ).value_counts()
        tfidf = (counts * idf.reindex(counts.index)).dropna()
        expected = (
            counts.sum(),
            counts.drop(tfidf.index).sum(),
            len(tfidf),
            (tfidf / np.linalg.norm(tfidf)).sum(),
        )
        assert (row.n_tokens, row.n_unknown, row.n_terms, row.weight_sum) == approx(
            expected
        )


def test_car_holdout_validation(run, written):
    scored = run("car_holdout_validation")
    test_rmse = rmse(scored.estimate - scored.price)
    assert test_rmse**2 < 0.5 * scored.price.var()
    assert written("car_test_report").rmse[0] == approx(test_rmse)
    assert_grid_counts(
        run("car_estimate_bins"), scored, lambda prices: (prices // 1000).clip(0, 29)
    )


def test_car_cross_validation(run, written):
    report = run("car_cross_validation").set_index("fold")
    scored = written("car_fold_estimates")
    held_out = run("car_holdout_validation")
    assert not set(scored.listing_id) & set(held_out.listing_id)
    assert len(held_out) / len(scored) == approx(3 / 7, abs=0.05)
    mean_rmse = (scored.estimate - scored.price).groupby(scored.fold).agg(rmse).mean()
    slope = np.polyfit(scored.price, scored.estimate, 1)[0]
    expected = [len(scored), mean_rmse, slope, scored.price.corr(scored.estimate) ** 2]
    assert list(report.loc["all"]) == approx(expected)
    assert mean_rmse < 0.9 * scored.price.std()


def test_trains_on_cleaned_data_and_quotes_from_saved_model(
    spark, awkward_dir, out_dir
):
    preparing.clean_ads(spark, awkward_dir, out_dir=out_dir)
    options = {"cleaned_dir": f"{out_dir}/cleaned", "settings": FAST_BOOSTING}
    scored_df = training.train_price_model(
        spark, "not read", out_dir=out_dir, **options
    )
    assert scored_df.count() == len(run_reference_sql(awkward_dir, "model_frame"))
    quotes_df = serving.quote_requests(
        spark, awkward_dir, model_dir=f"{out_dir}/price_model"
    )
    unseen = (
        run_reference_sql(awkward_dir, "encode_requests")
        .to_pandas()
        .query("unseen != ''")
    )
    assert set(quotes_df.toPandas().query("status == 'unseen'").request_id) == set(
        unseen.request_id
    )


def test_refits_candidates_only_when_settings_or_data_change(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, **make_edge_case_tables())

    def run_comparison(settings_b=FAST_BOOSTING):
        options = {
            "out_dir": out_dir,
            "candidates": {"b": settings_b, "a": FAST_BOOSTING},
        }
        return validating.compare_model_settings(spark, data_dir, **options)

    with stopped_at("settings/b/v000001"):
        run_comparison()
    mtimes_before = get_file_mtimes(f"{out_dir}/settings/a")
    assert dict(run_comparison().select("setting", "pos").collect()) == {"a": 1, "b": 2}
    assert (
        run_comparison(Boosting(n_trees=1)).select("train_rmse").distinct().count() == 2
    )
    assert get_file_mtimes(f"{out_dir}/settings/a") == mtimes_before
    write_tables(tmp_path)
    assert {row.n_train for row in run_comparison().collect()} == {0}


def test_retrains_saved_model_when_training_data_changes(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, scraped_ads=[make_ad(1, 1)])
    training.train_price_model(spark, data_dir, out_dir=out_dir, settings=FAST_BOOSTING)
    assert training.load_or_train_price_model(spark, data_dir, out_dir).n_rows == 1
    assert outputs.require_latest_version(spark, f"{out_dir}/price_model").endswith(
        "v000001"
    )
    write_tables(tmp_path)
    assert training.load_or_train_price_model(spark, data_dir, out_dir).n_rows == 0


def test_pipeline_reruns_only_stages_affected_by_change(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, price_requests=[make_request(1)])

    def run_and_count_outputs(settings):
        quotes_df = end_to_end.pages_to_quotes(
            spark, data_dir, out_dir=out_dir, settings=settings
        )
        stages = (
            Path(out_dir, "stages", name)
            for name in ("extract", "clean", "train", "quote")
        )
        return quotes_df.count(), [len(list(stage.glob("v*"))) for stage in stages]

    assert run_and_count_outputs(FAST_BOOSTING) == (1, [1, 1, 1, 1])
    write_rows(
        tmp_path / "price_requests.parquet",
        "price_requests",
        [make_request(1), make_request(2)],
    )
    assert run_and_count_outputs(FAST_BOOSTING) == (2, [1, 1, 1, 2])
    assert run_and_count_outputs(Boosting(n_trees=1)) == (2, [1, 1, 2, 3])


def test_pipeline_resumes_from_interrupted_stage(spark, run, sample_dir, out_dir):
    def run_pipeline(target_dir):
        return end_to_end.pages_to_quotes(
            spark, sample_dir, out_dir=target_dir, settings=FAST_BOOSTING
        )

    with stopped_at("stages/train/v000001"):
        run_pipeline(out_dir)
    mtimes_before = get_file_mtimes(f"{out_dir}/stages/clean")
    resumed_df = run_pipeline(out_dir)
    assert get_file_mtimes(f"{out_dir}/stages/clean") == mtimes_before
    assert_same_rows(resumed_df, run_pipeline(None))

    quotes = resumed_df.toPandas().set_index("request_id").sort_index()
    validated = (
        run_reference_sql(sample_dir, "validate_requests")
        .to_pandas()
        .set_index("request_id")
    )
    validation_status = quotes.status.replace({"quoted": "ok", "unseen": "ok"})
    pd.testing.assert_series_equal(validation_status, validated.status.sort_index())
    assert list(quotes.estimate > 0) == list(quotes.status == "quoted")
    n_page_ads = run("validate_saved_model").set_index("dataset").n_ads["pages"]
    assert set(quotes.n_training_ads) == {n_page_ads}
