"""Test the generic DataFrame operators against brute-force results on small, skewed data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from saleyard.operators import cleaning, encoding, joins, ordering, splits, walks
from saleyard.operators.quantiles import exact_quantiles
from saleyard.session import materialize
from saleyard.sources.tables import local_table, read_table
from saleyard.sources.term_lists import Breeds
from tests.conditions import simulate_executor_loss


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 7 + ["single"] + rng.choices("abcdefgh", k=200)
    rows = [
        (i, key, rng.choice([None, 5.0, 5.0, rng.random()]))
        for i, key in enumerate(keys)
    ]
    return local_table(spark, rows, "id bigint, key string, value double").repartition(
        5
    )


def test_row_numbers_are_consecutive_across_range_slices(skewed, as_if_large):
    numbered = ordering.number_rows(skewed, ["key"], [desc("id")], start=1).toPandas()
    for _, group in numbered.sort_values("id", ascending=False).groupby(
        "key", dropna=False
    ):
        assert list(group.pos) == list(range(1, len(group) + 1))
        assert set(group.total) == {len(group)}
    assert len(numbered) == 508


def test_hot_key_spans_multiple_range_slices(skewed, as_if_large):
    hot_key_df = ordering.assign_range_slices(skewed, ["key", "id"]).where(
        "key = 'hot'"
    )
    assert hot_key_df.select(ordering.SLICE_COLUMN).distinct().count() > 1


def test_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    # These keys are nondeterministic, so recomputing them yields different values.
    uuid_df = spark.range(500).select(
        expr("reflect('java.util.UUID', 'randomUUID') AS key")
    )
    numbered_df = ordering.number_rows(uuid_df, [], ["key"])
    before = sorted(numbered_df.collect())
    simulate_executor_loss(spark)
    assert sorted(numbered_df.collect()) == before
    assert [row.pos for row in before] == list(range(500))


def test_rank_lookup_prunes_other_range_slices(spark, as_if_large):
    ranks = [col("total") / 2]
    actual = ordering.with_running_total(
        spark.range(1000), [], ["id"], lit(1), ranks
    ).collect()
    assert (500, 500, 1000) in actual and len(actual) < 400


def test_batches_start_at_offset(spark):
    batches_df = ordering.assign_batches(spark.range(8), [], ["id"], size=3, offset=1)
    starts = dict(batches_df.select("id", "batch_start").collect())
    assert starts == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7}


@pytest.mark.parametrize("broadcast_limit", [-1, joins.MAX_BROADCAST_BYTES])
def test_exact_quantiles_match_numpy(skewed, as_if_large, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    probabilities = {"least": 0.0, "low": 0.05, "middle": 0.5, "most": 1.0}
    values_by_key = skewed.toPandas().fillna({"key": ""}).dropna().groupby("key").value
    actual = exact_quantiles(skewed, ["key"], "value", probabilities).collect()
    assert len(actual) == values_by_key.ngroups
    for key, n_values, *quantiles in actual:
        group = values_by_key.get_group(key or "")
        assert n_values == len(group)
        assert quantiles == pytest.approx(
            np.quantile(group, list(probabilities.values()))
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, skewed, as_if_large, how
):
    dim_df = local_table(
        spark, [("hot", 1), ("a", 2), ("single", 3), ("z", 4)], "key string, n int"
    )
    joined_df = joins.lookup_join(skewed, dim_df, ["key"], how)
    assert set(joined_df.collect()) == set(skewed.join(dim_df, "key", how).collect())
    assert joined_df.count() == skewed.join(dim_df, "key", how).count()
    key_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) > 1


def test_encoding_is_lexicographic_and_round_trips(spark):
    values = ["", " a", "B", "a", "é", "～", "\N{HORSE FACE}"]
    df = local_table(spark, zip([*reversed(values), "a", None]), "color string")
    vocabulary = materialize(encoding.build_vocabulary(df, ["color"]))
    encoded_df = encoding.encode(df, vocabulary, ["color"])
    assert dict(encoded_df.collect()) == dict(zip([*values, None], [*range(7), None]))
    decoded_df = encoding.decode(encoded_df.drop("color"), vocabulary, ["color"])
    assert set(decoded_df.select(*encoded_df.columns).collect()) == set(
        encoded_df.collect()
    )


def test_long_page_chain_is_numbered_in_few_iterations(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        walks, "materialize", lambda df: checkpoints.append(df) or materialize(df)
    )
    links = [(i, i - 1 if i else None, "Arena") for i in range(3000)]
    pages_df = local_table(
        spark, links, "page_id bigint, prev_page_id bigint, search_key string"
    )
    numbered_df = walks.number_pages(pages_df).drop("search_key")
    assert sorted(numbered_df.collect()) == [
        (i, 0, i + 1, i == 2999) for i in range(3000)
    ]
    assert len(checkpoints) < 15


@pytest.mark.parametrize(("n_rows", "n_folds"), [(2, 3), (11, 3), (40, 10)])
def test_contiguous_folds_are_balanced_ranges(spark, n_rows, n_folds):
    folds = (
        splits.assign_contiguous_folds(spark.range(n_rows), "id", n_folds)
        .orderBy("id")
        .collect()
    )
    chunks = np.array_split(range(n_rows), n_folds)
    assert [row.fold for row in folds] == [
        i for i, chunk in enumerate(chunks) for _ in chunk
    ]


def test_hash_split_depends_only_on_key(spark):
    small, large = (
        splits.hash_split(spark.range(n), "id", 0.25, 5).toPandas() for n in (50, 4000)
    )
    pd.testing.assert_frame_equal(small, large.head(50))
    assert (large.subset == "test").mean() == pytest.approx(0.25, abs=0.03)
    assert set(large.fold) == set(range(5))


@pytest.mark.parametrize("n_folds", [2, 3, 5, 10])
def test_training_folds_are_balanced(spark, n_folds):
    training_df = splits.training_rows(
        splits.hash_split(spark.range(20_000), "id", 0.3, n_folds)
    )
    sizes = dict(training_df.groupBy("fold").count().collect())
    assert sizes == pytest.approx(
        dict.fromkeys(range(n_folds), 14_000 / n_folds), rel=0.1
    )


def test_shuffle_split_is_exact_and_deterministic_per_seed(spark, as_if_large):
    def run_split(n_partitions, seed):
        ids_df = spark.range(1001).repartition(n_partitions)
        return splits.shuffle_split(ids_df, "id", 0.1, seed).orderBy("id").toPandas()

    baseline = run_split(1, seed=1)
    pd.testing.assert_frame_equal(baseline, run_split(7, seed=1))
    assert sorted(baseline.pos) == list(range(1, 1002))
    assert sorted(baseline.pos[baseline.subset == "test"]) == list(range(1, 102))
    assert abs(baseline.pos.corr(baseline.id)) < 0.15
    assert abs(baseline.pos.corr(run_split(1, seed=2).pos)) < 0.15


@pytest.mark.parametrize("settings", [{"test_share": 1.5}, {"n_folds": 1}])
def test_hash_split_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        splits.hash_split(spark.range(1), "id", **settings)


def test_missing_gender_column_defaults_to_gelding(spark, awkward_dir):
    ads_df = read_table(spark, awkward_dir, "scraped_ads").drop("gender")
    genders_df = cleaning.clean(ads_df, Breeds(())).select("gender").distinct()
    assert genders_df.collect() == [("Gelding",)]
