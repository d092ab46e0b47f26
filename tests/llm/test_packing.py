"""Test best-fit packing against a reference and round-trip documents through packed sequences."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from saleyard.llm import queries
from saleyard.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    training_costs,
)
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def reference_best_fit(sizes):
    bins = []
    for i, size in enumerate(sizes):
        candidate_bins = [bin_ for bin_ in bins if bin_["room"] >= size]
        if not candidate_bins:
            valid_capacities = [n for n in COSTS if n >= size]
            capacity = min(
                valid_capacities, key=lambda n: COSTS[n] / min(n, sum(sizes[i:]))
            )
            bins += (candidate_bins := [{"no": len(bins), "room": capacity}])
        best_bin = min(candidate_bins, key=lambda bin_: bin_["room"])
        best_bin["room"] -= size
        yield best_bin["no"]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)).map(lambda sizes: sorted(sizes, reverse=True)))
def test_best_fit_decreasing_matches_reference(sizes):
    assert [placement[0] for placement in best_fit_decreasing(sizes, COSTS)] == list(
        reference_best_fit(sizes)
    )


def test_bins_use_cheapest_capacity_and_shrink_to_fit():
    assert [placement[2] for placement in best_fit_decreasing([8] * 5, COSTS)] == [
        16,
        16,
        16,
        16,
        8,
    ]
    assert best_fit_decreasing([6, 6], {6: 7.0, 10: 10.0}) == [
        (0, 0, 6, 6),
        (1, 0, 6, 6),
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(i, generate_text(i * 7 % 150, i)) for i in range(120)] + [
        (5, "other text"),
        *edge_case_rows(),
    ]
    docs_df = table(spark, rows)
    costs = training_costs([64, 256, 1024], overhead=16)
    plan_df = pack_documents(docs_df, tokenizer, costs, pool_pieces=200)
    chunks = plan_df.orderBy("first_token").collect()
    assert to_multiset(chunks) == to_multiset(
        pack_documents(docs_df.repartition(2), tokenizer, costs, 200).collect()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(docs_df, plan_df, tokenizer).collect()
    }
    restored = defaultdict(list)
    token_counts = defaultdict(int)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        min_capacity = min(n for n in costs if n >= chunk.filled)
        assert len(sequence.input_ids) == chunk.capacity == min_capacity
        assert chunk.position in sequence.starts
        restored[chunk[:3]] += sequence.input_ids[
            chunk.position : chunk.position + chunk.n_tokens
        ]
        token_counts[chunk.sequence_id] += chunk.n_tokens
    assert token_counts == {chunk.sequence_id: chunk.filled for chunk in chunks}
    encode = tokenizer.encoder()
    expected = to_multiset((doc_id, *encode(text)) for doc_id, text in rows)
    assert (
        to_multiset((key[0], *token_ids) for key, token_ids in restored.items())
        == expected
    )


def test_packs_all_duplicates_when_they_exceed_pool_size(spark, tokenizer):
    docs_df = table(spark, [(None, "the same")] * 250 + [(1, "the same")] * 100)
    chunks_df = pack_documents(docs_df, tokenizer, COSTS, pool_pieces=50).select(
        "doc_id", "copy"
    )
    expected = [
        (doc_id, copy_index)
        for doc_id, n in ((None, 250), (1, 100))
        for copy_index in range(n)
    ]
    assert to_multiset(chunks_df.collect()) == to_multiset(expected)


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, tokenizer):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        lit(b"caf\xe9 au lait").cast("string").alias("text")
    )
    (token_ids,) = invalid_df.select(tokenizer.ids("text")).first()
    assert token_ids == tokenizer.encoder()("caf\ufffd au lait")


def test_tokenizer_handles_edge_case_text(tokenizer):
    encode = tokenizer.encoder()
    eod_id = tokenizer.end_of_document
    assert encode(None) == encode("") == [eod_id]
    assert (
        encode("<|endoftext|>").count(eod_id)
        == encode(" " * 2_000_000 + "a").count(eod_id)
        == 1
    )


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark, tokenizer):
    assert pack_documents(table(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError):
        pack_documents(table(spark, []), tokenizer, costs={})


def test_packing_job_uses_multiple_lengths_with_low_padding(spark, sample_dir):
    chunks_pdf = queries.packed_sequences(spark, sample_dir).toPandas()
    sequences_pdf = chunks_pdf.groupby("sequence_id").first()
    assert sequences_pdf.capacity.nunique() > 2
    assert sequences_pdf.filled.sum() > 0.995 * sequences_pdf.capacity.sum()
