"""Test longest-processing-time (LPT) scheduling against a reference and check shard invariants."""

import random
from zlib import crc32

import pytest

from saleyard.llm import queries
from saleyard.llm.sharding import assign_groups_to_shards, shard_manifest, write_shards
from saleyard.sources.tables import local_table
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table


def get_shard_assignments(spark, sizes, n_shards, **options):
    groups_df = local_table(spark, enumerate(sizes), "group long, size long")
    return dict(assign_groups_to_shards(groups_df, n_shards, **options).collect())


def reference_schedule(sizes, n_shards):
    loads, assignments = [0] * n_shards, {}
    for group, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
        assignments[group] = loads.index(min(loads))
        loads[assignments[group]] += size
    return assignments


def get_shard_loads(assignments, sizes):
    return sorted(
        sum(sizes[group] for group in assignments if assignments[group] == shard)
        for shard in set(assignments.values())
    )


def assert_manifest_invariants(manifest_pdf):
    assert manifest_pdf.groupby("text_crc32").shard.nunique().max() == 1
    for _, slots in manifest_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_assigns_largest_groups_to_least_loaded_shards(spark):
    sizes = random.Random(1).choices(range(1, 40), k=200)
    assert get_shard_assignments(spark, sizes, 7) == reference_schedule(sizes, 7)


def test_partitioned_scheduling_approximates_global_lpt_on_skewed_groups(spark):
    rng = random.Random(2)
    sizes = [round(rng.lognormvariate(5, 1.5)) + 1 for _ in range(6000)]
    sizes += [sum(sizes) // 2, sum(sizes) // 9]
    assignments = get_shard_assignments(spark, sizes, 6, lane_groups=300)
    assert (
        len(assignments) == len(sizes)
        and list(assignments.values()).count(assignments[6000]) == 1
    )
    expected_loads = get_shard_loads(reference_schedule(sizes, 6), sizes)
    assert get_shard_loads(assignments, sizes) == pytest.approx(
        expected_loads, rel=0.001
    )


def test_edge_case_rows_are_all_assigned_and_written(spark, as_if_large, out_dir):
    rows = [
        (i, generate_text(5 + i % 40, i % 40) if i % 3 else "copy") for i in range(300)
    ] + edge_case_rows()
    manifest_df = shard_manifest(table(spark, rows), 4)
    expected = [
        (doc_id, len((text or "").encode()) + 8, crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    manifest_rows = manifest_df.collect()
    assert to_multiset(row[:3] for row in manifest_rows) == to_multiset(expected)
    assert_manifest_invariants(manifest_df.toPandas())

    written_rows = spark.read.parquet(
        write_shards(table(spark, rows), out_dir, 4)
    ).collect()
    assert to_multiset(row.doc for row in written_rows) == to_multiset(
        table(spark, rows).collect()
    )
    assert to_multiset((r.doc.doc_id, r.shard) for r in written_rows) == to_multiset(
        (r.doc_id, r.shard) for r in manifest_rows
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_manifest(table(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        get_shard_assignments(spark, [1], 0)


def test_shard_assignment_job_balances_shards_by_bytes(spark, sample_dir):
    manifest_pdf = queries.shard_assignment(spark, sample_dir).toPandas()
    sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.01 * sizes.min()
    assert_manifest_invariants(manifest_pdf)
