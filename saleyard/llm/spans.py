"""Column expressions on arrays of spans: structs with a ``start`` and an exclusive ``end``.

All operations run in roughly linear time, so they scale to long texts with many spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan by stride doubling. ``combine`` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan_array(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan_array)


def filter_by_prior_max_end(
    sorted_spans: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Filter spans by ``predicate(span, max_end)``, where ``max_end`` is the largest prior end or -1."""

    def filter_spans(spans: Column) -> Column:
        return let(
            _prior_max_ends(spans),
            lambda max_ends: F.filter(spans, lambda s, i: predicate(s, max_ends[i])),
        )

    return let(sorted_spans, filter_spans)


def group_overlapping_spans(spans: Column) -> Column:
    """Group overlapping or adjacent spans into arrays. The first struct field must be ``start``."""

    def split_into_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return coalesce(get(sorted_spans, i)["start"] > max_ends[i], lit(True))

        return let(
            F.filter(sequence(lit(0), size(sorted_spans)), is_boundary),
            lambda boundaries: transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda stop, k: F.slice(
                    sorted_spans, boundaries[k] + 1, stop - boundaries[k]
                ),
            ),
        )

    return let(
        sort_array(spans),
        lambda arr: let(
            _prior_max_ends(arr), lambda ends: split_into_groups(arr, ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Spans must be sorted, disjoint code point ranges."""

    def apply_replacements(sorted_spans: Column, utf32: Column) -> Column:
        def text_before_span(i: Column) -> Column:
            start = coalesce(get(sorted_spans, i - 1)["end"] * 4, lit(0))
            stop = coalesce(get(sorted_spans, i)["start"] * 4, length(utf32))
            segment = substring(utf32, start + 1, stop - start)
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        segments = transform(
            sorted_spans, lambda span, i: concat(text_before_span(i), replacement(span))
        )
        return concat(array_join(segments, ""), text_before_span(size(sorted_spans)))

    # UTF-32 is fixed-width, so indexing is O(1); UTF-8 would require a scan from the start.
    return let(
        spans,
        lambda sorted_spans: when(
            size(sorted_spans) > 0,
            let(
                encode(text, "UTF-32"),
                lambda utf32: apply_replacements(sorted_spans, utf32),
            ),
        ).otherwise(text),
    )


def _prior_max_ends(sorted_spans: Column) -> Column:
    return prefix_scan(
        array_prepend(transform(sorted_spans, lambda span: span["end"]), -1), greatest
    )
