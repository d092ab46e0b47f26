"""Test that the jobs limit shuffled data while still handling edge cases correctly."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from saleyard.functions.draws import seeded_hash
from saleyard.operators import cleaning, merging, ordering, profile, splits
from saleyard.plans import describing, inputs
from saleyard.sources.tables import local_table
from tests.builders import make_ad, write_tables
from tests.compare import assert_same_rows


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    n_rows: int
    n_bytes: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute ``df`` and return the columns, row count and data size of each shuffle."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().toString()))
            n_rows = node.longMetric("shuffleRecordsWritten").value()
            yield ShuffleMetrics(columns, n_rows, node.longMetric("dataSize").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def test_mark_ignored_shuffles_only_kept_ads(spark, as_if_large):
    outcome = expr("array('kept', 'filled', 'inserted', 'shell')[id % 4]")
    merged_df = spark.range(400).select(
        col("id").alias("ad_id"), outcome.alias("outcome")
    )
    marked_df = merging.mark_ignored(merged_df, spark.range(8))
    assert max(shuffle.n_rows for shuffle in collect_shuffle_metrics(marked_df)) == 100


def test_mark_ignored_preserves_nulls_and_duplicates(spark, as_if_large):
    schema = "ad_id bigint, outcome string, price bigint"
    others = [
        (2, "kept", 7),
        (None, "kept", 7),
        (3, None, 7),
        (4, "filled", 7),
        (5, "shell", None),
    ]
    merged_df = local_table(spark, [(1, "kept", None)] * 2 + others, schema)
    expected_df = local_table(spark, [(1, "ignored", None)] * 2 + others, schema)
    pages_df = local_table(spark, zip([1, 1, 3, 4, 9, None]), "id bigint")
    assert_same_rows(merging.mark_ignored(merged_df, pages_df), expected_df)
    assert_same_rows(merging.mark_ignored(merged_df, pages_df.limit(0)), merged_df)
    assert merging.mark_ignored(merged_df.limit(0), pages_df).isEmpty()


def test_shuffle_split_shuffles_rows_once(spark, as_if_large):
    ads_df = spark.range(1000).withColumn("price", col("id") * 3)
    with mock.patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        split_df = splits.shuffle_split(ads_df, "id")
    dfs = [*(call.args[0] for call in materialize_spy.call_args_list), split_df]
    row_counts = [
        m.n_rows
        for df in dfs
        for m in collect_shuffle_metrics(df)
        if "price" in m.columns
    ]
    assert row_counts == [1000]


@pytest.mark.parametrize("n_partitions", [1, 5])
@pytest.mark.parametrize(
    "ids", [[], [None], [None, None, *[7] * 40, *range(-50, 150), 2**63 - 1]]
)
def test_shuffle_split_matches_global_sort(spark, as_if_large, ids, n_partitions):
    df = local_table(spark, zip(ids), "id bigint").repartition(n_partitions)
    ranked_df = ordering.rank_small_table(df, [seeded_hash("id", 3), "id"])
    subset = when(col("pos") <= (len(ids) + 3) // 4, "test").otherwise("train")
    assert_same_rows(
        splits.shuffle_split(df, "id", 0.25, 3), ranked_df.withColumn("subset", subset)
    )


def test_fraction_based_range_slice_count_scales_with_input(spark):
    def get_max_slice_size(n_partitions):
        df = spark.range(100 * n_partitions, numPartitions=n_partitions)
        sliced_df = ordering.assign_range_slices(
            df, ["id"], col("id") / (100 * n_partitions)
        )
        return (
            sliced_df.groupBy(ordering.SLICE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_slice_size(4) < 100 and get_max_slice_size(64) < 100


def test_skill_prices_prunes_validation_columns_before_shuffle(spark, awkward_dir):
    with mock.patch.object(
        profile, "materialize", wraps=profile.materialize
    ) as materialize_spy:
        describing.skill_prices(spark, awkward_dir)
    (id_shuffle,) = (
        m
        for m in collect_shuffle_metrics(materialize_spy.call_args.args[0])
        if "id" in m.columns
    )
    assert id_shuffle.columns == {"id", "row_no", "price", "skills", "skill_list"}


def test_implausible_rows_are_shuffled_without_payload(spark, tmp_path):
    rows = [make_ad(i, i, price=1, skills=["Show Cart"] * 100) for i in range(1, 50)]
    df = inputs.model_ads(
        spark, write_tables(tmp_path, scraped_ads=[make_ad(0, 0), *rows])
    )
    (id_shuffle,) = collect_shuffle_metrics(df.select("price", "skills"))
    assert id_shuffle.n_rows == 50 and id_shuffle.n_bytes < 50 * 100


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "bounds",
    [cleaning.PlausibilityBounds(), cleaning.PlausibilityBounds(0, 6000, 60.0)],
)
def test_model_ads_match_deduplicating_then_filtering(
    spark, as_if_large, request, tables, bounds
):
    cleaned_df = inputs.load_cleaned_ads(spark, request.getfixturevalue(tables))
    valid_df = cleaning.first_versions(cleaned_df).filter(cleaning.is_plausible(bounds))
    assert_same_rows(
        cleaning.model_ads(cleaned_df, bounds), cleaning.fill_missing_color(valid_df)
    )


def test_implausible_rows_keep_source_precedence_in_deduplication(spark):
    rows = [
        (1, "stored", None, 9, 5000),
        (1, "pages", None, 1, 1),
        (2, "csv", "a.csv", 9, None),
        (2, "csv", "b.csv", 1, 5000),
        *[(3, "csv", "a.csv", 9, 6000)] * 2,
        (3, "csv", "b.csv", 1, 1),
        (None, "stored", None, 1, 7000),
        (None, "stored", None, 2, 1),
    ]
    schema = "id bigint, origin string, file_name string, row_no bigint, price bigint"
    defaults = {
        "age": 5.0,
        "inches": 60.0,
        "gender": "Mare",
        "breed": "Trotter",
        "color": None,
    }
    df = local_table(spark, rows, schema).withColumns(
        {k: lit(v) for k, v in defaults.items()}
    )
    expected_df = local_table(
        spark, [(1, 5000), (3, 6000), (None, 7000)], "id bigint, price bigint"
    )
    assert_same_rows(cleaning.model_ads(df).select("id", "price"), expected_df)
