"""Test the FM-index and benchmark contamination search against brute-force references."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saleyard.llm import queries
from saleyard.llm.decontamination import SearchConfig, find_leaks, remove_leaks
from saleyard.llm.fm_index import FmIndex, suffix_array
from saleyard.sources.tables import local_table
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEQUENCES = st.lists(st.integers(1, 3), max_size=40).flatmap(
    lambda pattern: st.integers(1, 6).map(lambda n_repeats: pattern * n_repeats)
)


def find_words(text):
    return list(
        WORD_PATTERN.finditer(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def reference_contamination(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[i : i + window])] |= {str(item_id)} - {"None"}
    for doc_id, text in docs:
        word_matches, hit_indices, item_ids = find_words(text), set(), set()
        words = [match[0] for match in word_matches]
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in item_ids_by_ngram:
                    hit_indices.update(range(i, i + size))
                    item_ids |= item_ids_by_ngram[ngram]
        starts = [
            word_matches[i].start()
            for i in sorted(hit_indices)
            if i - 1 not in hit_indices
        ]
        ends = [
            word_matches[i].end()
            for i in sorted(hit_indices)
            if i + 1 not in hit_indices
        ]
        yield doc_id, len(words), len(hit_indices), tuple(sorted(item_ids)), tuple(
            zip(starts, ends)
        )


def make_benchmark(spark, items):
    return local_table(
        spark, items, "item_id long, text string, spans string"
    ).coalesce(1)


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_sorts_all_suffixes(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert suffix_array(np.array(terminated), n_bits=20).tolist() == expected


@settings(deadline=None)
@given(
    SEQUENCES, st.lists(st.integers(1, 4), min_size=1, max_size=5), st.integers(1, 9)
)
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_rate):
    _, starts = FmIndex(np.array(symbols), 5, sample_rate).find(
        np.array([[*phrase, 0]])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(starts) == expected


@pytest.mark.parametrize(
    "search",
    [SearchConfig(4), SearchConfig(4, shard_bytes=200, benchmark_block_bytes=250)],
)
def test_find_leaks_matches_reference_regardless_of_sharding(spark, search):
    rng = random.Random(2)

    def random_text(n_words):
        words = rng.choices(["a", "A", "b", "é1", "É1", "🐎"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i, random_text(rng.randint(3, 7))) for i in range(12)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "b b b"),
        (101, None),
        (102, "?!"),
        (103, "𝔘𝔫𝔦"),
    ]
    items.append((104, generate_text(200_000, 9005)[-60:]))
    docs = [(i, random_text(i)) for i in range(80)] + edge_case_rows()
    leaks = find_leaks(
        table(spark, docs), make_benchmark(spark, items), search
    ).collect()
    actual = [
        (*row[:3], tuple(row["items"]), tuple(map(tuple, row.spans))) for row in leaks
    ]
    assert to_multiset(actual) == to_multiset(
        reference_contamination(docs, items, window=4)
    )


def test_remove_leaks_removes_all_matching_spans(spark):
    benchmark_df = make_benchmark(spark, [(1, "one two three four")])
    texts = {
        1: "\ufeffÜber 🐎: ONE, two three four!\ufeff And one two three.",
        2: "one two three",
        3: "two three one two three four four",
        4: "one two",
        5: "three four",
    }
    docs_df = table(spark, [*texts.items(), *edge_case_rows()])
    cleaned_df = remove_leaks(docs_df, benchmark_df, SearchConfig(window=3))
    expected = [
        (1, "\ufeffÜber 🐎: \n!\ufeff And \n."),
        (4, texts[4]),
        (5, texts[5]),
        *edge_case_rows(),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        table(spark, expected).collect()
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=1, benchmark_block_bytes=10)]
)
def test_remove_leaks_removes_matches_created_by_earlier_removals(spark, search):
    benchmark_df = make_benchmark(
        spark, [(1, "one two three four"), (2, "red green blue")]
    )
    nested = "red green blue"
    for _ in range(6):
        nested = f"red one two {nested} three four green blue"
    docs_df = table(
        spark,
        [(1, f"Clean 🐎 start. {nested}. Clean end."), (2, f"({nested})"), (3, "!")],
    )
    actual = (
        remove_leaks(docs_df, benchmark_df, search).select("doc_id", "text").collect()
    )
    assert to_multiset(actual) == to_multiset(
        [(1, "Clean 🐎 start. \n. Clean end."), (3, "!")]
    )


def test_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [(i, generate_text(30, i)) for i in range(200)]
    docs = [
        (i, f"{generate_text(20, 500 + i)} {items[i][1]}") for i in range(0, 200, 20)
    ]
    benchmark_df = make_benchmark(spark, items)
    collected_rows = []
    original_collect = type(benchmark_df).collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_df), "collect", collect_spy)
        patch.setattr(type(benchmark_df), "toLocalIterator", collect_spy)
        leaks_df = find_leaks(
            table(spark, docs), benchmark_df, SearchConfig(benchmark_block_bytes=10_000)
        )
    assert len(collected_rows) < 10
    actual = [
        (*row[:3], tuple(row["items"]), tuple(map(tuple, row.spans)))
        for row in leaks_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_contamination(docs, items))


def test_find_leaks_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(table(spark, []), make_benchmark(spark, [(1, "a")])).collect() == []
    )
    assert find_leaks(
        table(spark, [(1, "a")]), make_benchmark(spark, [])
    ).collect() == [(1, 1, 0, [], [])]


def test_benchmark_leaks_job_matches_reference(spark, sample_dir):
    docs = queries.corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    items = queries.corpus_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids, _ in reference_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_leaks(spark, sample_dir).drop("spans").collect()
    ) == to_multiset(expected)
