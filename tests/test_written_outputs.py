"""Tests for batch job outputs and recovery from interrupted runs."""

import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saleyard.operators import cleaning
from saleyard.operators.cleaning import PlausibilityBounds
from saleyard.operators.extraction import PageLayout
from saleyard.plans import (
    auditing,
    cars,
    crawling,
    describing,
    end_to_end,
    evaluating,
    inputs,
    loading,
    preparing,
    profiling,
    scraping,
    serving,
    sql,
)
from saleyard.sources import ad_store, batch_store, csv_batches, outputs, text_files
from tests.builders import (
    make_ad,
    make_ad_html,
    make_listing_page,
    make_ad_page,
    make_text_file,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, run_reference_sql
from tests.conditions import get_file_mtimes, stopped_at


def read_csv_rows(directory):
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


def test_requests_with_unseen_categories_are_written_separately(
    spark, sample_dir, out_dir
):
    unseen_df = serving.encode_requests(spark, sample_dir, out_dir=out_dir).where(
        "unseen != ''"
    )
    written_df = outputs.load(spark, f"{out_dir}/unseen_requests")
    assert not written_df.isEmpty()
    assert_same_rows(written_df.select(*unseen_df.columns), unseen_df)


def test_collect_new_ids_recovers_from_failure_between_writes(
    spark, awkward_dir, out_dir
):
    def collect_ids(**options):
        return crawling.collect_new_ids(spark, awkward_dir, out_dir=out_dir, **options)

    with stopped_at("seen_ids/part=1"):
        collect_ids()
    expected_new_ids = run_reference_sql(awkward_dir, "collect_new_ids")
    assert_same_rows(collect_ids(), expected_new_ids)
    assert collect_ids().isEmpty()
    listed_ids = run_reference_sql(awkward_dir, "listed_ids")["ad_id"].unique()
    assert collect_ids(ignore_seen=True).count() == len(listed_ids)
    assert spark.read.parquet(f"{out_dir}/seen_ids").count() == 6 + len(
        expected_new_ids
    )


def test_retry_batches_respect_batch_size_and_offset(spark, awkward_dir, out_dir):
    crawling.retry_ids(
        spark, awkward_dir, out_dir=out_dir, batch_size=2, start_offset=1
    )
    batches = dict(outputs.load(spark, f"{out_dir}/retry_batches").collect())
    assert batches == {1: [900, 901], 3: [8000, 8001], 5: [10**17]}


def test_field_positions_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ad_pages=[make_ad_page(1, 1, make_ad_html("SOLD"))]
    )
    cells_df = scraping.ad_page_cells(
        spark, data_dir, layout=PageLayout(positions={"sex": 8})
    )
    assert cells_df.collect() == [(1, "sex", "Filly\n", True, False)]


def test_unparseable_pages_are_quarantined_with_raw_html(spark, tmp_path, out_dir):
    invalid_html = make_ad_html(birth="last spring")
    data_dir = write_tables(
        tmp_path,
        ad_pages=[make_ad_page(1, 5, make_ad_html()), make_ad_page(2, 6, invalid_html)],
    )
    (ad,) = scraping.extract_ads(spark, data_dir, out_dir=out_dir).collect()
    assert (ad.breed, ad.price, ad.zip, ad.age) == (
        "Moor Pony",
        7500,
        "01234",
        3625 / 365,
    )
    assert ad.skills == ["Cart", "Child's Mount"]
    quarantine_df = spark.read.parquet(f"{out_dir}/extracted/v000001/quarantine")
    assert quarantine_df.collect() == [(2, 6, "Arena", "bad_birth", invalid_html)]


def test_scraping_resumes_after_last_committed_batch(spark, tmp_path, out_dir):
    special_chars_html = make_ad_html(description='Says "hi",\nand \\ more ')
    pages = [
        make_ad_page(i, i, None if i == 3 else special_chars_html) for i in range(5)
    ]
    data_dir = write_tables(
        tmp_path, ad_pages=[*pages, make_ad_page(9, 1, make_ad_html("SOLD"), "0/1")]
    )
    path = f"{out_dir}/batches"

    def scrape(**options):
        batch_options = {"batch_size": 2, "batches_per_commit": 1}
        return scraping.scrape_batches(
            spark, data_dir, out_dir=out_dir, **batch_options, **options
        )

    with stopped_at("batches/part=1"):
        scrape(searches=["Arena"])
    committed_mtimes = get_file_mtimes(f"{path}/part=0")
    assert batch_store.read_batches(spark, path).count() == 2
    assert sorted(scrape().collect()) == [
        ("0/1", 0, 1, 1, 1, 1, 0, 1),
        ("Arena", 0, 0, 1, 2, 2, 0, 0),
        ("Arena", 2, 2, 3, 2, 1, 1, 0),
        ("Arena", 4, 4, 4, 1, 1, 0, 0),
    ]
    assert get_file_mtimes(f"{path}/part=0") == committed_mtimes
    assert batch_store.read_batches(spark, path, "0/1").count() == 1
    assert preparing.clean_ads(spark, data_dir, batches_dir=path).count() == 5

    bad_ids_df = spark.read.option("basePath", path).parquet(
        f"{path}/part=*/kind=bad_ids"
    )
    assert bad_ids_df.select("batch", "ad_id", "reason").collect() == [
        (2, 3, "no_html")
    ]
    parsed_csv_df = csv_batches.parse_batches(
        text_files.read_files(spark, path, "*.csv")
    )
    assert_same_rows(
        csv_batches.loaded_records(parsed_csv_df).select(*csv_batches.CSV_FIELDS),
        batch_store.read_batches(spark, path).select(*csv_batches.CSV_FIELDS),
    )


def test_late_page_gets_new_batch_and_batches_per_commit_is_respected(
    spark, tmp_path, out_dir
):
    def scrape(*ad_ids):
        data_dir = write_tables(
            tmp_path / str(len(ad_ids)),
            ad_pages=[make_ad_page(ad_id, ad_id, None) for ad_id in ad_ids],
        )
        batch_options = {"batch_size": 2, "batches_per_commit": 2}
        batches_df = scraping.scrape_batches(
            spark, data_dir, out_dir=out_dir, **batch_options
        )
        return sorted(
            batches_df.select("batch_start", "first_id", "last_id", "n_ids").collect()
        )

    committed_batches = [(0, 10, 11, 2), (2, 12, 13, 2), (4, 14, 14, 1)]
    assert scrape(10, 11, 12, 13, 14) == committed_batches
    assert outputs.next_part_number(spark, f"{out_dir}/batches") == 2
    assert scrape(5, 10, 11, 12, 13, 14) == [*committed_batches, (6, 5, 5, 1)]


def test_listings_to_ads_recovers_ids_marked_seen_before_failure(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        listing_pages=[make_listing_page(1, None, 1, 2, 3, 4)],
        seen_ids=[{"ad_id": 1}],
        ad_pages=[
            make_ad_page(6, 1, make_ad_html()),
            make_ad_page(7, 2, None),
            make_ad_page(8, 2, make_ad_html(), "Hills"),
            make_ad_page(9, 3, None),
        ],
    )

    def run_pipeline():
        batch_options = {"batch_size": 2, "batches_per_commit": 1}
        ads_df = end_to_end.listings_to_ads(
            spark, data_dir, out_dir=out_dir, **batch_options
        )
        return sorted(row[:5] for row in ads_df.collect())

    with stopped_at("batches/part=1"):
        run_pipeline()
    expected = [
        (2, "Arena", 0, "ad", 8),
        (3, "Arena", 0, "no_html", 9),
        (4, "Arena", 2, "no_page", None),
    ]
    assert run_pipeline() == expected
    committed_mtimes = get_file_mtimes(f"{out_dir}/batches")
    assert (
        run_pipeline() == expected
        and get_file_mtimes(f"{out_dir}/batches") == committed_mtimes
    )
    assert (
        preparing.clean_ads(spark, data_dir, batches_dir=f"{out_dir}/batches").count()
        == 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clean_all_sources_matches_cleaning_union_in_load_order(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    union_dir = write_tables(tmp_path)
    source_rows = run_reference_sql(data_dir, "all_source_rows")
    pq.write_table(source_rows, f"{union_dir}/scraped_ads.parquet")
    for name in ("breeds", "breed_groups", "word_lists"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", f"{union_dir}/{name}.parquet")
    actual_df = preparing.clean_all_sources(spark, data_dir)
    query = f"""
        SELECT {", ".join(actual_df.columns)} FROM (
            SELECT DISTINCT ON (id)
                * REPLACE (coalesce(color, '') AS color),
                id IN (SELECT id FROM ({sql.build_statement("model_frame")})) AS in_model
            FROM ({sql.build_statement("clean_ads")})
            JOIN (SELECT row_no, origin, file_name, source_no FROM scraped_ads) USING (row_no)
            ORDER BY row_no
        )"""
    assert_same_rows(actual_df, run_sql(union_dir, query))


def test_builds_model_frame_from_csv_source_only(spark, tmp_path, out_dir):
    header = ",id,breed,price,age,height"
    record = "{0},{0},Trotter,5000,7,15.2 hh"
    files = [
        make_text_file(
            "b.csv", f"{header}\n{record.format(1)}\n{record.format(2)}\n3,cut short"
        ),
        make_text_file(
            "a.csv", f"{header},gender\n{record.format(2)},\n{record.format(4)},Filly"
        ),
    ]
    data_dir = write_tables(tmp_path, csv_files=files, scraped_ads=[make_ad(1, 1)])
    ads_df = preparing.clean_all_sources(
        spark, data_dir, out_dir=out_dir, sources=["csv"]
    )
    assert sorted(ads_df.select("id", "file_name", "gender", "in_model").collect()) == [
        (1, "b.csv", "Gelding", True),
        (2, "a.csv", "", False),
        (4, "a.csv", "Mare", True),
    ]
    assert {
        row.id for row in inputs.load_model_frame(spark, data_dir, out_dir).collect()
    } == {1, 4}
    quarantine_df = spark.read.parquet(f"{out_dir}/cleaned/v000001/csv_quarantine")
    assert quarantine_df.collect() == [("b.csv", 3, "3,cut short")]


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, out_dir):
    def merge():
        return loading.merge_extracted_ads(spark, awkward_dir, out_dir=out_dir)

    def read_merged_ads():
        return ad_store.read_ads(spark, f"{out_dir}/merged_ads").toArrow()

    with stopped_at("merged_ads/part=1"):
        merge()
    assert set(read_merged_ads()["outcome"].to_pylist()) == {"kept", "shell"}
    merge()
    after_first_merge = read_merged_ads()
    assert_same_rows(merge(), run_reference_sql(awkward_dir, "merge_extracted_ads"))
    assert_same_rows(read_merged_ads(), after_first_merge)


def test_cleaned_dataset_has_flag_column_per_term(spark, tmp_path, out_dir):
    ad = make_ad(
        1,
        1,
        registered=False,
        skills=["Show Cart", "Youth"],
        description="REGISTERED, rides",
    )
    data_dir = write_tables(tmp_path, scraped_ads=[ad, make_ad(2, 2, price=0)])

    def clean_and_get_true_flags(version, **options):
        assert (
            preparing.clean_ads(spark, data_dir, out_dir=out_dir, **options).count()
            == 1
        )
        (row,) = preparing.read_cleaned(spark, f"{out_dir}/cleaned/{version}").collect()
        assert len(row) == len(cleaning.CLEAN_COLUMNS) + 7 + 6
        assert row.registered is False
        assert read_csv_rows(f"{out_dir}/cleaned/{version}/csv")[0] == list(
            row.asDict()
        )
        return {
            name for name in row.asDict() if name[:3] in ("kw_", "sk_") and row[name]
        }

    exact_match_flags = {
        "kw_registered",
        "kw_ride",
        "kw_rides",
        "sk_show_cart",
        "sk_youth",
    }
    assert clean_and_get_true_flags("v000001") == exact_match_flags | {"sk_cart"}
    assert clean_and_get_true_flags("v000002", exact_skills=True) == exact_match_flags
    counts_df = spark.read.parquet(f"{out_dir}/cleaned/v000002/row_counts/v000001")
    assert [step.n_rows for step in counts_df.collect()] == [2, 2, 1, 1]


def test_model_jobs_reuse_bounds_of_saved_model_frame(spark, tmp_path, out_dir):
    ads = [
        make_ad(1, 1, price=500),
        make_ad(2, 2, height="40 Inches"),
        make_ad(3, 3, price=9000),
    ]
    data_dir = write_tables(tmp_path, scraped_ads=ads)
    bounds = PlausibilityBounds(100, 6000, 30)
    preparing.model_frame(spark, data_dir, out_dir=out_dir, bounds=bounds)
    assert {
        row.id for row in inputs.load_model_frame(spark, data_dir, out_dir).collect()
    } == {1, 2}
    assert [
        row.id for row in inputs.load_model_frame(spark, data_dir, None).collect()
    ] == [3]
    outliers_df = auditing.price_outliers(spark, data_dir, bounds=bounds)
    assert outliers_df.select("id", "side").collect() == [(3, "high")]
    write_tables(tmp_path, scraped_ads=ads[:1])
    with pytest.raises(inputs.StaleFrame):
        inputs.load_model_frame(spark, data_dir, out_dir)


def test_stored_vocabularies_are_reused_unchanged(spark, tmp_path, out_dir):
    def encode_colors(*colors):
        ads = [make_ad(i, i, color=color) for i, color in enumerate(colors)]
        data_dir = write_tables(tmp_path / colors[0], scraped_ads=ads)
        encoded_df = preparing.encode_features(spark, data_dir, out_dir=out_dir)
        return [row.color_code for row in encoded_df.orderBy("id").collect()]

    assert encode_colors("Slate", "Russet") == [1, 0]
    original_mtimes = get_file_mtimes(out_dir)
    assert encode_colors("Amber", "Slate") == [None, 1]
    assert get_file_mtimes(out_dir) == original_mtimes


def test_breed_counts_are_written_to_single_csv_in_rank_order(
    spark, awkward_dir, out_dir
):
    counts = (
        profiling.breed_counts(spark, awkward_dir, out_dir=out_dir)
        .orderBy("pos")
        .collect()
    )
    expected_rows = [[row.breed, str(row.n_ads)] for row in counts]
    assert read_csv_rows(f"{out_dir}/breed_counts/v000001") == expected_rows


def test_rejected_requests_preserve_raw_input(spark, awkward_dir, out_dir):
    validated_df = serving.validate_requests(spark, awkward_dir, out_dir=out_dir)
    rejects = outputs.load(spark, f"{out_dir}/rejected_requests").collect()
    assert ("bad_age", "ten") in {(row.status, row.raw.age) for row in rejects}
    n_accepted = outputs.load(spark, f"{out_dir}/accepted_requests").count()
    assert n_accepted + len(rejects) == validated_df.count()


def test_selected_term_features_are_partitioned_by_subset(spark, awkward_dir, out_dir):
    options = {"class_bounds": [10_000], "size": 6, "n_selected": 2}
    ranked_terms = describing.select_terms_chi2(
        spark, awkward_dir, out_dir=out_dir, **options
    ).collect()
    assert len(ranked_terms) == 6
    for subset in ("train", "test"):
        features_df = spark.read.parquet(
            f"{out_dir}/selected_term_features/v000001/subset={subset}"
        )
        terms = {row.term for row in features_df.collect()}
        assert terms == {row.term for row in ranked_terms if row.pos <= 2}


def test_text_features_are_written_with_their_vocabulary(spark, awkward_dir, out_dir):
    weights_pdf = describing.description_tfidf(
        spark, awkward_dir, out_dir=out_dir
    ).toPandas()
    vocabulary_df = outputs.load(spark, f"{out_dir}/description_vocabulary").select(
        "term", "idf"
    )
    assert_same_rows(
        vocabulary_df,
        run_reference_sql(awkward_dir, "training_vocabulary").select(["term", "idf"]),
    )
    n_ads = (
        run_reference_sql(awkward_dir, "split_ads").to_pandas().subset.value_counts()
    )
    n_terms = weights_pdf.groupby("subset").term.nunique()
    report = outputs.load(spark, f"{out_dir}/description_report").collect()
    assert sorted(report) == [
        (subset, n_ads[subset], n_terms[subset]) for subset in ("test", "train")
    ]

    columns = describing.top_term_tfidf(spark, awkward_dir, out_dir=out_dir).columns
    features_df = outputs.load(spark, f"{out_dir}/top_term_features").select(columns)
    assert_same_rows(features_df, run_reference_sql(awkward_dir, "top_term_tfidf"))


def test_shuffle_split_output_is_partitioned_by_subset(spark, awkward_dir, out_dir):
    assignments = preparing.shuffle_split(spark, awkward_dir, out_dir=out_dir).collect()
    for subset in ("train", "test"):
        ads = spark.read.parquet(
            f"{out_dir}/shuffled_ads/v000001/subset={subset}"
        ).collect()
        assert {row.id for row in ads} == {
            row.id for row in assignments if row.subset == subset
        }
        assert all(row.breed for row in ads)


def test_car_vocabularies_are_written(spark, tmp_path, out_dir):
    listings = [
        {"listing_id": i, "fuel": fuel}
        for i, fuel in enumerate(["steam", None, "coal"])
    ]
    cars.prepare_car_listings(
        spark, write_tables(tmp_path, car_listings=listings), out_dir=out_dir
    )
    fuels_df = outputs.load(spark, f"{out_dir}/car_vocabularies").where(
        "feature = 'fuel'"
    )
    assert dict(fuels_df.select("value", "code").collect()) == {
        "coal": 0,
        "gas": 1,
        "steam": 2,
    }


def test_evaluation_keeps_null_feature_and_fold_groups(spark, empty_dir, out_dir):
    rows = [
        (None, None, 100, 150.0, 0.5),
        (None, 1, 100, 90.0, 0.1),
        ("Slate", 1, 10, 19.0, 0.9),
    ]
    schema = "color string, fold int, price long, estimate double, rel_error double"
    outputs.overwrite_table(spark.createDataFrame(rows, schema), out_dir)
    errors_df = evaluating.error_by_feature(
        spark, empty_dir, estimates_dir=out_dir, features=["color"]
    )
    assert dict(errors_df.select("feature_value", "n_ads").collect()) == {
        None: 2,
        "Slate": 1,
    }
    metrics_df = evaluating.error_metrics(spark, empty_dir, estimates_dir=out_dir)
    assert dict(metrics_df.select("fold", "n_ads").collect()) == {
        None: 1,
        "1": 2,
        "mean": 3,
    }


def test_evaluates_estimates_table_with_custom_columns(
    spark, empty_dir, tmp_path, out_dir
):
    rows = [
        ("a", 1.9, 100, 150.0, 0.5),
        ("a", 1.2, 1000, 900.0, 0.1),
        ("b", 7.0, 10, 19.0, 0.9),
    ]
    estimates_df = spark.createDataFrame(
        rows, ["run", "size", "price", "estimate", "miss"]
    )
    path = str(tmp_path / "estimates")
    outputs.overwrite_table(estimates_df, path)

    metrics_df = evaluating.error_metrics(
        spark, empty_dir, estimates_dir=path, fold="run"
    )
    metric_rows = (
        metrics_df.select("fold", "n_ads", "median_abs_error", "slope")
        .orderBy("fold")
        .collect()
    )
    expected_slope = pytest.approx(750 / 900)
    assert metric_rows == [
        ("a", 2, 75, expected_slope),
        ("b", 1, 9, None),
        ("mean", 3, 42, expected_slope),
    ]

    options = {"estimates_dir": path, "features": ["size"], "error": "miss"}
    ranked_errors_df = evaluating.error_by_feature(
        spark, empty_dir, out_dir=out_dir, **options
    )
    expected_median = pytest.approx(0.3)
    assert ranked_errors_df.collect() == [
        ("size", "7", 1, 0.9, 1),
        ("size", "1", 2, expected_median, 1),
    ]
