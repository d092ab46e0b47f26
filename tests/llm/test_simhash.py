"""Test SimHash fingerprints, covering tables and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from saleyard.llm import queries
from saleyard.llm.components import connected_components
from saleyard.llm.covering import covering_masks, find_near_duplicate_edges
from saleyard.llm.simhash import drop_near_duplicates, near_duplicate_groups
from saleyard.sources.tables import local_table
from tests.conditions import simulate_executor_loss
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, radius=4):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(fp for _, fp in fingerprints)

    def get_group_id(doc_fp):
        return min(
            (i for i, fp in fingerprints if fp in components[doc_fp] and i is not None),
            default=None,
        )

    return [(doc_id, doc_fp, get_group_id(doc_fp)) for doc_id, doc_fp in fingerprints]


@pytest.fixture(scope="module")
def rows():
    words = generate_text(400, 1).split()
    overlapping_texts = [
        " ".join(["new"] * (i % 3) + words[i : 340 + i]) for i in range(60)
    ]
    return [
        *enumerate(overlapping_texts),
        (70, " ".join(words[:340]).title()),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = np.array(covering_masks(radius, seed=radius)).view(np.uint64)
    flips = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], radius)], "u8"
    )
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([flips & mask == 0 for mask in masks]).all()


def test_groups_match_brute_force_after_executor_loss(spark, rows):
    groups_df = near_duplicate_groups(table(spark, rows))
    simulate_executor_loss(spark)
    actual = [
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_groups(rows))
    assert (
        len({fp for _, fp, _ in actual})
        > len({group_id for *_, group_id in actual}) + 10
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, as_if_large):
    docs_df = table(spark, rows)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert to_multiset((row.doc_id,) for row in deduplicated) == to_multiset(
        {row[2:] for row in expected_groups(rows)}
    )
    assert set(deduplicated) <= set(docs_df.collect())


def test_splitting_skewed_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    base_fp = rng.getrandbits(63) - 2**63
    fingerprints = {
        base_fp ^ sum(1 << n for n in rng.sample(range(30), 4)) for _ in range(500)
    }
    fingerprints_df = local_table(spark, zip(fingerprints), "fingerprint long")
    edges = find_near_duplicate_edges(
        fingerprints_df, radius=2, bucket_size=12
    ).collect()
    assert all(high > low and (high ^ low).bit_count() <= 8 for high, low in edges)
    roots = dict(
        connected_components(local_table(spark, edges, "high long, low long")).collect()
    )
    assert roots == {
        node: min(component)
        for node, component in find_connected_components(fingerprints, 2).items()
        if component - {node}
    }


def test_connected_components_on_long_chain_and_large_star(spark):
    nodes = random.Random(4).sample(range(100), 100)
    edges = [sorted(pair)[::-1] for pair in zip(nodes, nodes[1:])]
    edges += [(999, n) for n in range(500, 999)]
    roots = dict(
        connected_components(local_table(spark, edges, "high long, low long")).collect()
    )
    assert roots == dict.fromkeys(nodes, 0) | dict.fromkeys(range(500, 1000), 500)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    docs = queries.corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(docs)
    ]
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == to_multiset(expected)
