"""Test quality rules against a brute-force reference, and filtering by compression-ratio bands."""

import base64
import random
import re
from collections import Counter

import pytest
import zstandard

import corpus_pipeline
from saleyard.llm import queries
from saleyard.llm.quality import (
    QualityRules,
    fit_bands,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    )


def random_base64(n_bytes):
    return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "#<",
        "é",
        "\n",
        "\n",
        " ",
        " ",
        " ",
        "\r",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i * 3))) for i in range(150)
    ] + edge_case_rows()
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows += [
        (200, boundary_text),
        (201, boundary_text[:-3]),
        (202, "a " * 6),
        (203, "a " * 5),
    ]
    actual = (
        evaluate_quality(table(spark, rows)).select("doc_id", *METRIC_COLUMNS).collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_rejects_low_quality_text_with_expected_reason(spark):
    text_by_reason = {
        None: generate_text(3000, 1),
        "few_words": "too short",
        "repeated_words": "the same five words again " * 20,
        "repetitive": " ".join(
            f"cheapest-offer-of-the-day-number-{i}" for i in range(300)
        ),
        "incompressible": random_base64(3000),
        "repetitive_chunks": generate_text(1000, 2) + " " + "=" * 4000,
        "incompressible_chunks": generate_text(1000, 3) + "\n" + random_base64(3000),
    }
    docs_df = table(spark, list(enumerate(text_by_reason.values())))
    results = evaluate_quality(docs_df).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in results] == [
        (reason, reason is None) for reason in text_by_reason
    ]
    good_bytes = text_by_reason[None].encode()
    assert results[0].ratio == pytest.approx(
        len(zstandard.compress(good_bytes, 3)) / len(good_bytes), abs=0.01
    )
    assert filter_by_quality(docs_df).collect() == docs_df.where("doc_id = 0").collect()


def test_band_bounds_depend_on_text_length():
    lower_bounds, upper_bounds = QualityRules().band([0, 100, 1000, 10**4, 10**9])
    assert list(lower_bounds) == sorted(set(lower_bounds), reverse=True) and all(
        lower_bounds < upper_bounds
    )


def test_fitted_bands_accept_held_out_text_similar_to_trusted_corpus(spark):
    def generate_xml_listing(n_lines, seed):
        numbers = random.Random(seed).choices(range(10_000), k=n_lines)
        return "\n".join(
            f"<entry><stock-number>{number}</stock-number></entry>"
            for number in numbers
        )

    trusted_rows = [(i, generate_xml_listing(20 + i, i)) for i in range(300)]
    rules = fit_bands(
        table(spark, [*trusted_rows, (None, None), (300, ""), (301, "buy now " * 500)])
    )
    held_out_rows = [
        (n_lines, generate_xml_listing(n_lines, 999))
        for n_lines in (25, 100, 300, 3000)
    ]
    docs_df = table(
        spark,
        [
            *held_out_rows,
            (0, random_base64(3000)),
            (1, generate_xml_listing(12, 0) + "=" * 8000),
        ],
    )
    assert filter_by_quality(docs_df).isEmpty()
    assert to_multiset(
        filter_by_quality(docs_df, rules).select("doc_id", "text").collect()
    ) == to_multiset(held_out_rows)
    assert (
        fit_bands(table(spark, trusted_rows[:5]))
        == fit_bands(table(spark, []))
        == QualityRules()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(table(spark, [])).collect()
        == filter_by_quality(table(spark, [])).collect()
        == []
    )


def test_bands_accept_documents_labelled_high_quality(spark, sample_dir):
    labels_df = queries.corpus_table(spark, sample_dir, "labels").where("quality = 1")
    good_pdf = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert good_pdf.kept[~good_pdf.base_failed].all() and good_pdf.kept.mean() > 0.9


def test_calibrated_bands_separate_held_out_documents_by_quality(
    spark, sample_dir, tmp_path
):
    labels_df = queries.corpus_table(spark, sample_dir, "labels")
    docs_df = queries.corpus_table(spark, sample_dir).select("doc_id", "text", "lang")
    held_out_df = (
        filter_by_quality(docs_df)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .orderBy("doc_id")
    )
    good_rows, bad_rows = (
        held_out_df.where(f"quality = {label}").collect() for label in (1, 0)
    )
    # Build a very long synthetic document by concatenating high-quality ones.
    long_text = "\n".join(
        {row.text[:40]: row.text for row in good_rows if row.lang == "en"}.values()
    )
    docs_df = docs_df.drop("lang").union(
        table(spark, [(-1, long_text)], clashing=False)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")

    results_df = queries.quality_verdicts(spark, str(tmp_path))
    accepted_ids = {row.doc_id for row in results_df.where("kept").collect()}
    long_bad_ids = {row.doc_id for row in bad_rows if len(row.text.encode()) >= 4096}
    assert long_bad_ids and not long_bad_ids & accepted_ids
    assert sum(row.doc_id in accepted_ids for row in bad_rows) < 0.6 * len(bad_rows)
    assert sum(row.doc_id in accepted_ids for row in good_rows) > 0.98 * len(good_rows)
    assert len(long_text) > 2**16 and -1 in accepted_ids
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in filtered_df.collect()} == accepted_ids
