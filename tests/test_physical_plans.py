"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from saleyard.models import quoting
from saleyard.models.boosting import Boosting
from saleyard.models.tree_model import fit_model
from saleyard.operators import cleaning, crawl, requests, text
from saleyard.plans import inputs, preparing
from saleyard.session import materialize
from saleyard.sources import csv_batches
from saleyard.sources.tables import local_table, read_table
from saleyard.sources.term_lists import read_words
from tests.compare import assert_same_rows
from tests.conditions import planned_as_if_large


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_model_frame_prunes_scan_and_limits_groups_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(preparing.split_ads(spark, awkward_dir))
    assert "GreaterThan(price,0)" in re.search("PushedFilters.*", plan)[0]
    assert "description" not in re.search("ReadSchema.*", plan)[0]
    assert get_operator_names(plan).count("Exchange") == 1
    assert get_operator_names(plan).index("WindowGroupLimit") < get_operator_names(
        plan
    ).index("Exchange")


def test_cleaning_and_file_parsers_avoid_python_udfs_and_shuffles(
    spark, awkward_dir, plan_of
):
    words = read_words(spark, awkward_dir)
    for df in (
        cleaning.with_term_matches(inputs.load_cleaned_ads(spark, awkward_dir), words),
        crawl.listed_ids(read_table(spark, awkward_dir, "listing_pages")),
        csv_batches.parse_batches(read_table(spark, awkward_dir, "csv_files")),
    ):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))


def test_funnel_scans_input_once(spark, awkward_dir, plan_of):
    assert (
        get_operator_names(plan_of(preparing.clean_funnel(spark, awkward_dir))).count(
            "Scan"
        )
        == 1
    )


def test_page_parsing_udf_is_evaluated_once(spark, awkward_dir, plan_of):
    valid_df = inputs.load_parsed_pages(spark, awkward_dir).filter(
        "reason IS NULL AND price > 0"
    )
    assert get_operator_names(plan_of(valid_df)).count("ArrowEvalPython") == 1


@pytest.fixture
def weights(spark):
    rows = [(1, ["calm", "kind", "calm"]), (2, []), (3, ["kind"])]
    documents_df = local_table(spark, rows, "id bigint, tokens array<string>")
    return lambda: text.tfidf(documents_df, text.fit_vocabulary(documents_df))


def test_small_vocabulary_tfidf_has_no_shuffle_after_explode(weights, plan_of):
    operators = get_operator_names(plan_of(weights()))
    assert "Exchange" not in operators[operators.index("Generate") :]


def test_large_vocabulary_tfidf_shuffles_only_term_counts_twice(
    spark, weights, plan_of
):
    with planned_as_if_large(spark):
        tfidf_df = weights()
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of(tfidf_df), re.MULTILINE
        )
        actual = tfidf_df.toArrow()
    document_exchanges = [
        columns for columns in exchanges if re.search(r"\bid#", columns)
    ]
    assert len(document_exchanges) == 2 and all(
        "tf#" in columns for columns in document_exchanges
    )
    assert_same_rows(actual, weights())


def test_scenario_pricing_uses_one_udf_without_explode_or_reshuffle(
    spark, awkward_dir, plan_of
):
    ads_df = materialize(inputs.load_model_frame(spark, awkward_dir, None))
    model = fit_model(ads_df, learner=Boosting(n_trees=1))
    accepted_df = requests.filter_accepted(
        inputs.load_validated_requests(spark, awkward_dir)
    )
    operators = get_operator_names(plan_of(quoting.price_scenarios(model, accepted_df)))
    assert "Exchange" not in operators[operators.index("ArrowEvalPython") :]
    assert (operators.count("ArrowEvalPython"), operators.count("Generate")) == (1, 0)
