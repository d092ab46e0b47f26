"""Test PII detection against a brute-force reference. All addresses, numbers and keys are fake."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from saleyard.llm import queries
from saleyard.llm.pii.examples import generate_examples
from saleyard.llm.pii.model import fit_span_model
from saleyard.llm.pii.redaction import find_pii, detect_pii_spans, redact
from saleyard.session import materialize
from tests.llm.corpus import to_multiset, edge_case_rows, table

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_strict_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def detect_strict_spans(spark, rows, model):
    return [
        (doc_id, tuple((s.kind, s.start, s.end) for s in spans if s.strict))
        for doc_id, spans in find_pii(table(spark, rows), model).collect()
    ]


def test_strict_spans_match_reference(spark, span_model):
    rng = random.Random(5)
    fragments = [
        *(
            "a@b.c",
            "_d@e-f.g",
            "@",
            ".",
            " ",
            "-",
            "+",
            "(",
            "\n",
            "é",
            "🐎",
            "x",
            "٣",
            "0",
            "256",
        ),
        *(
            "10.0.0.1",
            "0000255.1",
            "4111 1111 1111 1111",
            "4111111111111111",
            "+1 (202) 555-0143",
        ),
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 25))) for i in range(500)
    ] + edge_case_rows()
    expected = [(doc_id, reference_strict_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(STRICT_PATTERNS)
    assert to_multiset(detect_strict_spans(spark, rows, span_model)) == to_multiset(
        expected
    )


def test_long_repeats_and_many_spans_do_not_overflow_or_hang(spark, span_model):
    texts = ["7" * 100_000, "1 " * 50_000, "a" * 100_000 + " 1@", "a@" + "b." * 50_000]
    texts.append("1.2.3.4, " * 5000)
    rows = list(enumerate(texts))
    assert [
        len(spans) for _, spans in detect_strict_spans(spark, rows, span_model)
    ] == [0, 0, 0, 1, 5000]
    assert redact(table(spark, rows[-1:]), span_model).first().text == "[IP], " * 5000


def test_redaction_depends_on_format_and_context(spark, span_model):
    pii_cases = {
        "🐎 Call (202) 555-0143 or jo@example.com.": "🐎 Call [PHONE] or [EMAIL].",
        "Write to ann [at] example [dot] com today": "Write to [EMAIL] today",
        "From rené.dupont@example.org": "From [EMAIL]",
        "My card 4111 1111 1111 1112 expired": "My card [CARD] expired",
        "Her SSN is 078-05-1120": "Her SSN is [NATIONAL_ID]",
        "IBAN DE89370400440532013001, thanks": "IBAN [IBAN], thanks",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': 'token = "[SECRET]"',
        "Phone: 2025550143": "Phone: [PHONE]",
        "We saw 4111111111111111 8294846167456848 there": "We saw [CARD] 8294846167456848 there",
    }
    non_pii_texts = [
        "Order 4111 1111 1111 1112 has left",
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962",
        "They counted 2025550143 grains",
        "They counted 4111111111111112 grains",
        "On 2024-03-15 at 10:30:45 it was 3.14159265, as in 1914-1918",
    ]
    cases = pii_cases | dict(zip(non_pii_texts, non_pii_texts))
    docs_df = table(spark, [*enumerate(cases), *edge_case_rows()])
    expected_df = table(spark, [*enumerate(cases.values()), *edge_case_rows()])
    actual = redact(docs_df, span_model).collect()
    assert [row.text for row in actual[: len(cases)]] == list(cases.values())
    assert actual == expected_df.collect()


def test_model_is_accurate_on_held_out_examples_without_python_udfs_or_shuffle(
    spark, span_model, capsys
):
    examples_df = materialize(generate_examples(spark, 600, seed=77))
    predictions_df = examples_df.select(
        "spans", detect_pii_spans(col("text"), span_model)
    )
    predictions_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)

    def get_offsets(spans):
        return {offset for span in spans for offset in range(span.start, span.end)}

    rows = predictions_df.collect()
    is_true_positive = [
        get_offsets(labelled) <= get_offsets(predicted)
        for labelled, predicted in rows
        if labelled
    ]
    is_true_negative = [
        all(span.strict for span in predicted)
        for labelled, predicted in rows
        if not labelled
    ]
    assert sum(is_true_positive) > 0.97 * len(is_true_positive) and sum(
        is_true_negative
    ) > 0.95 * len(is_true_negative)


def test_empty_tables(spark, span_model):
    assert find_pii(table(spark, []), span_model).collect() == []
    with pytest.raises(ValueError, match="no candidates"):
        fit_span_model(generate_examples(spark, 0))


def test_personal_data_job_matches_reference(spark, sample_dir):
    texts = dict(
        queries.corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_strict_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in STRICT_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search(r"\d", texts[row.doc_id]) or not row.spans
