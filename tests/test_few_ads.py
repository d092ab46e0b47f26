"""Test the model jobs with zero ads or a single ad, where most metrics are undefined."""

import math

import pytest

from saleyard.cli import discover_jobs
from saleyard.session import run_concurrently
from tests.builders import make_ad, make_request, write_tables

# Expected row counts per job as (no ads, one training ad). Both cases have one price request.
N_ROWS = {
    "train_price_model": (0, 1),
    "validate_holdout": (0, 0),
    "out_of_fold_prices": (0, 1),
    "car_holdout_validation": (0, 0),
    "train_skill_model": (0, 1),
    "cross_validate_forest": (1, 1),
    "cross_validate_skill_model": (0, 0),
    "sources_to_model": (0, 1),
    "cross_validate_shuffled": (1, 1),
    "compare_model_settings": (3, 3),
    "refit_and_quote": (1, 1),
    "pages_to_quotes": (1, 1),
    "text_price_model": (0, 0),
    "car_cross_validation": (1, 1),
    "car_estimate_bins": (0, 0),
    "validate_saved_model": (2, 2),
    "cross_validate_boosting": (1, 1),
    "boosting_error_curve": (0, 0),
    "model_error_by_feature": (0, 6),
    "model_calibration": (2, 2),
    "estimate_vs_actual_bins": (0, 0),
    "model_vs_baseline": (0, 0),
    "best_deals": (0, 0),
    "feature_importances": (5, 5),
    "explain_skill_model": (0, 11),
    "apply_text_model": (0, 0),
    "partial_dependence": (0, 2),
    "sampled_partial_dependence": (0, 5),
    "partial_dependence_surface": (0, 90),
    "quote_requests": (1, 1),
    "what_if_prices": (0, 23),
    "stream_score_ads": (0, 1),
    "stream_quotes": (1, 1),
}


@pytest.mark.parametrize("n_ads", [0, 1])
def test_jobs_succeed_with_null_for_undefined_metrics(spark, tmp_path, n_ads):
    data_dir = write_tables(
        tmp_path,
        scraped_ads=[make_ad(1, 2, description="")][:n_ads],
        car_listings=[{"listing_id": 2, "price": 900}][:n_ads],
        price_requests=[make_request(1, breed="Trotter")],
    )

    def count_rows(job):
        rows = discover_jobs()[job](spark, data_dir).collect()
        float_values = (
            value for row in rows for value in row if isinstance(value, float)
        )
        assert all(map(math.isfinite, float_values)), job
        return len(rows)

    row_counts = dict(zip(N_ROWS, run_concurrently(spark, count_rows, N_ROWS)))
    assert row_counts == {job: expected[n_ads] for job, expected in N_ROWS.items()}
