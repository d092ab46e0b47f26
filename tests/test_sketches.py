"""Test that the approximate jobs match exact results within their documented error bounds."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, when

from saleyard.operators import profile, text
from saleyard.plans import auditing, describing, evaluating, inputs, profiling
from saleyard.sources.tables import table_path
from tests.compare import run_sql, run_reference_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_price_quantiles(spark, data_dir):
    prices_by_breed = (
        run_reference_sql(data_dir, "model_frame").to_pandas().groupby("breed").price
    )
    rows = profiling.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * prices_by_breed.ngroups
    for row in rows:
        prices = np.sort(prices_by_breed.get_group(row.breed))
        ranks = np.flatnonzero(prices == row.price) + 1
        assert row.n_ads == len(prices)
        assert abs(ranks - row.n_ads * row.pct / 100).min() <= 1 + row.n_ads / 100


def test_median_errors(spark, data_dir):
    ads = (
        run_reference_sql(data_dir, "model_frame")
        .to_pandas()
        .astype({"age": int, "inches": int})
    )
    scored = ads.merge(run_reference_sql(data_dir, "baseline_estimates").to_pandas())
    rows = evaluating.approx_error_by_feature(spark, data_dir).collect()
    assert len(rows) == len(run_reference_sql(data_dir, "error_by_feature"))
    for feature, value, n, median in rows:
        errors = np.sort(scored.rel_error[scored[feature].astype(str) == value])
        min_rank = max(math.floor(0.49 * n), 1)
        max_rank = min(math.ceil(0.51 * n) + 1, n)
        assert n == len(errors)
        assert errors[min_rank - 1] <= median <= errors[max_rank - 1]


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        "SELECT coalesce(search_key, '') AS search, count(*), count(DISTINCT id), "
        "count(DISTINCT zip) FROM scraped_ads WHERE id IS NOT NULL GROUP BY ROLLUP (search_key)",
    )
    approx = {
        row.search_key: row
        for row in auditing.approx_distinct_ads(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for search_key, n_rows, *distinct_counts in (
        row.values() for row in exact.to_pylist()
    ):
        row = approx[search_key]
        assert (row.is_total, row.n_rows) == (search_key == "", n_rows)
        assert [row.n_ids, row.n_zips] == pytest.approx(distinct_counts, rel=0.05)


def test_distinct_counts_ignore_duplicates_and_order(spark):
    def collect_estimates(df):
        counts_df = profile.estimate_distinct_counts(
            df.withColumn("key", lit("a")), "key", {"n": "id"}
        )
        return {row.n for row in counts_df.collect()}

    (estimate,) = collect_estimates(spark.range(0, 60_000, 1, 1))
    assert estimate == pytest.approx(60_000, rel=0.03)
    assert collect_estimates(spark.range(59_999, -1, -1, 1)) == {estimate}
    assert collect_estimates(spark.range(60_000).union(spark.range(20_000))) == {
        estimate
    }


def test_frequent_terms(spark, data_dir):
    word_entries = pq.read_table(table_path(data_dir, "word_lists")).to_pylist()
    stop_words = {entry["term"] for entry in word_entries if entry["kind"] == "stop"}
    descriptions = inputs.model_ads(spark, data_dir).select("description").collect()
    words = (
        word
        for (description,) in descriptions
        for word in re.findall(r"\w{2,}", description)
    )
    counts = Counter(word for word in words if word not in stop_words)
    rows = describing.approx_top_terms(spark, data_dir).collect()
    total = counts.total()
    assert {row.term for row in rows} >= {
        term for term in counts if counts[term] >= 0.005 * total
    }
    for term, n_occurrences, n_tokens in rows:
        assert n_tokens == total
        assert counts[term] >= 0.004 * total
        assert abs(n_occurrences - counts[term]) <= 0.001 * total


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    term = (
        when(bucket < 330, "hot")
        .when(bucket < 335, "enough")
        .when(bucket < 338, "rare")
    )
    tokens = array(term.otherwise(col("id").cast("string"))).alias("tokens")
    frequent_df = text.approx_frequent_terms(
        spark.range(200_000).select(tokens), 0.005, 0.001
    )
    counts = dict(frequent_df.drop("n_tokens").collect())
    assert counts == pytest.approx({"hot": 66_000, "enough": 1000}, abs=200)
