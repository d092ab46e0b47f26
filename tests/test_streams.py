"""Test that streams match batch results regardless of micro-batching, duplicates and restarts."""

import os
from pathlib import Path

import pytest

from saleyard.models.boosting import Boosting
from saleyard.plans import serving, streams, training
from saleyard.sources import outputs
from saleyard.streaming import arrivals
from tests.awkward import make_edge_case_tables
from tests.builders import SHORT_HEADER, make_ad, make_listing_page, write_rows
from tests.compare import assert_same_rows, run_sql, run_reference_sql
from tests.conditions import stopped_at


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def resume(spark, awkward_dir, landing, out_dir):
    """Run a streaming job on files added to the landing directory since its last run."""

    def run(job, **options):
        return job(
            spark, awkward_dir, landing_dir=str(landing), out_dir=out_dir, **options
        )

    return run


@pytest.fixture
def interrupted(landing, resume):
    """Land half of a table, fail the stream mid-batch, then land the full table and restart."""

    def run(job, table_name, failure_point, **options):
        rows = make_edge_case_tables()[table_name]
        write_rows(landing / "half.parquet", table_name, rows[::2])
        with stopped_at(failure_point):
            resume(job, **options)
        write_rows(landing / "all.parquet", table_name, rows)
        return resume(job, **options)

    return run


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    training_dir = str(tmp_path_factory.mktemp("model"))
    settings = Boosting(n_trees=20)
    scored_df = training.train_price_model(
        spark, awkward_dir, out_dir=training_dir, settings=settings
    )
    return f"{training_dir}/price_model", scored_df.toPandas()


def test_stream_new_ids_matches_batch_after_restart(interrupted, awkward_dir):
    emitted_df = interrupted(streams.stream_new_ids, "listing_pages", "new_ids/part=0")
    expected = run_reference_sql(awkward_dir, "collect_new_ids")
    assert_same_rows(emitted_df.select("ad_id"), expected.select(["ad_id"]))
    listed_rows = run_reference_sql(awkward_dir, "listed_ids").to_pylist()
    assert all(row.asDict() in listed_rows for row in emitted_df.collect())


def test_id_keeps_first_seen_search_key(landing, resume):
    for i, search_key in enumerate(["Hills", "Arena"]):
        page = make_listing_page(i, None, 50, 60 + i, search_key=search_key)
        write_rows(landing / f"{i}.parquet", "listing_pages", [page])
        emitted_df = resume(streams.stream_new_ids)
    assert sorted(emitted_df.collect()) == [(50, "Hills"), (60, "Hills"), (61, "Arena")]


def test_later_micro_batches_do_not_reread_seen_ids(
    awkward_dir, landing, resume, out_dir
):
    write_rows(
        landing / "first.parquet", "listing_pages", [make_listing_page(1, None, 50)]
    )
    resume(streams.stream_new_ids)
    for path in Path(out_dir, "stream_new_ids", "seen_at_start").glob("*.parquet"):
        path.write_text("spoiled on purpose, so that reading it again would fail")
    seen_ids = run_sql(awkward_dir, "SELECT ad_id FROM seen_ids")["ad_id"].to_pylist()
    write_rows(
        landing / "second.parquet",
        "listing_pages",
        [make_listing_page(2, None, 50, 51, *seen_ids)],
    )
    assert sorted(row.ad_id for row in resume(streams.stream_new_ids).collect()) == [
        50,
        51,
    ]


def test_stream_extract_ads_matches_batch_after_restart(interrupted, awkward_dir):
    outcomes_df = interrupted(
        streams.stream_extract_ads, "ad_pages", "quarantine/part=0"
    )
    assert_same_rows(outcomes_df, run_reference_sql(awkward_dir, "page_outcomes"))


def test_csv_files_are_loaded_exactly_once_regardless_of_age(
    spark, landing, resume, out_dir
):
    landing.mkdir()
    (landing / "a.csv").write_text(",id,price,age\n1,1,900,2\n2,,,\n3,3\n")
    with stopped_at("load_log/part=0"):
        resume(streams.stream_csv_batches)
    (landing / "old.csv").write_text(SHORT_HEADER)
    os.utime(landing / "old.csv", (1e9, 1e9))
    load_log = sorted(resume(streams.stream_csv_batches).collect())
    assert load_log == [("a.csv", 2, 1, 1, 1, 900), ("old.csv", 0, 0, 0, 0, None)]
    assert spark.read.parquet(f"{out_dir}/stream_csv_batches/ads").count() == 2


def test_stream_model_frame_matches_batch_after_restart(interrupted, awkward_dir):
    model_df = interrupted(
        streams.stream_model_frame, "scraped_ads", "model_frame/part=0"
    )
    assert_same_rows(model_df, run_reference_sql(awkward_dir, "model_frame"))


def test_late_arriving_earlier_version_updates_model_frame(
    spark, landing, resume, out_dir
):
    def ingest_and_get_prices(name, *rows):
        write_rows(landing / f"{name}.parquet", "scraped_ads", list(rows))
        return dict(resume(streams.stream_model_frame).select("id", "price").collect())

    initial_ads = [
        make_ad(11, 1),
        make_ad(12, 2),
        make_ad(13, 3, price=5),
        make_ad(14, 4),
    ]
    assert ingest_and_get_prices("first", *initial_ads) == {1: 5000, 2: 5000, 4: 5000}
    late_ads = [
        make_ad(1, 1, price=7000),
        make_ad(2, 2, price=5),
        make_ad(23, 3),
        make_ad(4, 4, price=0),
    ]
    assert ingest_and_get_prices("late", *late_ads) == {1: 7000, 4: 5000}
    rejected_df = spark.read.parquet(f"{out_dir}/stream_model_frame/set_aside")
    assert [row.row_no for row in rejected_df.collect()] == [4]


def test_small_micro_batch_with_sparse_ids_writes_only_delta(
    spark, landing, resume, out_dir
):
    write_rows(
        landing / "many.parquet",
        "scraped_ads",
        [make_ad(i + 9, i << 20) for i in range(500)],
    )
    resume(streams.stream_model_frame)
    write_rows(
        landing / "few.parquet",
        "scraped_ads",
        [make_ad(i, i * 200 << 20) for i in range(4)],
    )
    assert resume(streams.stream_model_frame).count() == 501
    assert (
        spark.read.parquet(f"{out_dir}/stream_model_frame/model_frame/part=1").count()
        == 4
    )


def test_stream_deduplication_uses_native_operator(spark, tmp_path, capsys):
    arrivals.deduplicate_stream(
        arrivals.stream_table(spark, str(tmp_path), "scraped_ads"), "row_no"
    ).explain()
    plan = capsys.readouterr().out
    assert "Deduplicate" in plan and "Arrow" not in plan


def test_stream_breed_counts_matches_batch_after_restart(
    spark, interrupted, awkward_dir, out_dir
):
    summary_df = interrupted(
        streams.stream_breed_counts, "scraped_ads", "breed_summary/v000001"
    )
    assert_same_rows(summary_df, run_reference_sql(awkward_dir, "breed_summary"))
    assert_same_rows(
        summary_df, outputs.load(spark, f"{out_dir}/stream_breed_counts/breed_summary")
    )


def test_stream_score_ads_matches_batch_after_restart(
    interrupted, awkward_dir, trained
):
    model_dir, expected_pdf = trained
    job = streams.stream_score_ads
    failure_point = "set_aside/part=0"
    scored_pdf = interrupted(
        job, "scraped_ads", failure_point, model_dir=model_dir
    ).toPandas()
    row_numbers = run_sql(
        awkward_dir, "SELECT DISTINCT row_no FROM scraped_ads ORDER BY 1"
    )
    assert sorted(scored_pdf.row_no) == row_numbers["row_no"].to_pylist()
    clean_row_numbers = run_reference_sql(awkward_dir, "cleaned_rows")[
        "row_no"
    ].to_pylist()
    assert list(scored_pdf.status != "unclean") == list(
        scored_pdf.row_no.isin(clean_row_numbers)
    )
    assert list(scored_pdf.estimate.notna()) == list(scored_pdf.status == "scored")

    scored_pdf = scored_pdf.set_index("row_no")
    assert list(scored_pdf.status[[11, 12]]) == ["filtered", "scored"]
    model_pdf = (
        run_reference_sql(awkward_dir, "model_frame").to_pandas().merge(expected_pdf)
    )
    assert list(scored_pdf.estimate[model_pdf.row_no]) == list(model_pdf.estimate)


def test_ad_with_unseen_category_is_not_scored(landing, resume, trained):
    write_rows(
        landing / "new.parquet",
        "scraped_ads",
        [make_ad(1, 1, color="Mauve"), make_ad(2, 2)],
    )
    results = (
        resume(streams.stream_score_ads, model_dir=trained[0])
        .orderBy("row_no")
        .collect()
    )
    assert [(row.status, row.estimate is None) for row in results] == [
        ("unseen", True),
        ("scored", False),
    ]


def test_stream_quotes_matches_batch_after_restart(
    spark, interrupted, awkward_dir, trained
):
    options = {"model_dir": trained[0]}
    responses_df = interrupted(
        streams.stream_quotes, "price_requests", "rejects/part=0", **options
    )
    is_rejected = responses_df.status.startswith("bad_")
    assert_same_rows(
        responses_df.where(~is_rejected),
        serving.quote_requests(spark, awkward_dir, **options),
    )
    columns = ["request_id", "status", "price"]
    batch_rejects_df = serving.validate_requests(spark, awkward_dir).where(
        "status != 'ok'"
    )
    assert_same_rows(
        responses_df.where(is_rejected).select(columns),
        batch_rejects_df.select(columns),
    )


@pytest.mark.parametrize(
    ("n_files", "at_a_time"), [(0, 1), (9, 3), (9000, 1000), (10**6, 20_000)]
)
def test_backfill_limits_micro_batch_count(n_files, at_a_time):
    assert arrivals.replay_files_per_trigger(n_files) == at_a_time
