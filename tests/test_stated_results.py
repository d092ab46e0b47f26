"""Compare every job that can be expressed in SQL against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from saleyard.cli import discover_jobs
from saleyard.plans import sql
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import planned_as_if_large

# Batch jobs use the query of the same name; streaming jobs map to the query for their final output.
STATEMENTS = {name: name for name in discover_jobs() if name in sql.names()} | {
    "stream_extract_ads": "page_outcomes",
    "stream_csv_batches": "csv_load_log",
    "stream_model_frame": "model_frame",
    "stream_breed_counts": "breed_summary",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected jobs concurrently for speed; return the data directory and their futures."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)

    def run_job(job):
        return discover_jobs()[job](spark, data_dir).toArrow()

    planner_context = (
        planned_as_if_large(spark) if request.param == "awkward" else nullcontext()
    )
    with planner_context, ThreadPoolExecutor(4) as pool:
        return data_dir, {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    assert_same_rows(
        futures[job].result(), run_reference_sql(data_dir, STATEMENTS[job])
    )
