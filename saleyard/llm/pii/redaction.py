"""Select and redact PII spans. Each row is processed independently, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from saleyard.llm.pii.candidates import KINDS, features, find_candidates
from saleyard.llm.pii.model import SpanModel
from saleyard.llm.spans import (
    filter_by_prior_max_end,
    group_overlapping_spans,
    replace_spans,
)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return PII spans: ``start`` and ``end`` in code points, ``kind``, ``strict`` and ``score``.

    Strict spans (well-formed email addresses, IPv4 addresses, card numbers and international phone
    numbers) are always kept and score 1. Other candidates are kept if they meet their kind's
    threshold and are not contained in another span. Spans are sorted by start, then by kind in
    ``KINDS`` order.
    """

    def score_match(match: Column) -> Column:
        score = when(match["strict"], 1.0).otherwise(model.probability(features(match)))
        return match.dropFields("value", "before", "after").withField("score", score)

    scored = transform(find_candidates(text), score_match)
    accepted = F.filter(
        scored, lambda span: span["score"] >= model.threshold(span["kind"])
    )
    sorted_spans = _sort_spans(
        accepted, lambda s: [s["start"], -s["end"], ~s["strict"], -s["score"]]
    )
    pruned = filter_by_prior_max_end(
        sorted_spans, lambda s, max_end: s["strict"] | (s["end"] > max_end)
    )
    kinds = lit(list(KINDS))
    return _sort_spans(pruned, lambda s: [s["start"], array_position(kinds, s["kind"])])


def find_pii(
    docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the ``spans`` that :func:`detect_pii_spans` finds in its full text.

    Null and empty texts have no spans. Ids may be null or duplicated; other columns are ignored.
    """
    spans = explode(array(detect_pii_spans(col(text_col), model)))
    return docs.select(id_col, spans.alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping or adjacent spans are merged and take the first span's kind. A null text stays null.
    """
    text = col(text_col)
    merged = transform(
        group_overlapping_spans(detect_pii_spans(text, model)),
        lambda group: group[0].withField("end", array_max(group["end"])),
    )

    def make_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    return docs.withColumn(text_col, replace_spans(text, merged, make_placeholder))


def _sort_spans(spans: Column, key) -> Column:
    keyed = transform(spans, lambda span: struct(*key(span), span.alias("span")))
    return transform(sort_array(keyed), lambda entry: entry["span"])
