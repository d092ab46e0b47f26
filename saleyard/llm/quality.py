"""Quality filters based on word statistics and Zstandard compression ratio bands.

Prose has a predictable compression ratio. Repetitive text falls below the expected band, and
encoded or random text falls above it. The band narrows with length and is applied to both whole
documents and their chunks, so good prose can't mask a long low-quality section. Texts are shuffled
only during calibration, and only if the labels are too large to broadcast.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    floor,
    get,
    inline,
    log2,
    octet_length,
    posexplode,
    reverse,
    size,
    sort_array,
    when,
)

from saleyard.llm.compression import build_headerless_compressor, compressed_sizes
from saleyard.llm.texts import (
    NON_BLANK,
    TokenizedBatch,
    wrap_with_result,
    map_text_batches,
    split_words,
    segment_sums,
)
from saleyard.operators.joins import lookup_join
from saleyard.session import materialize

# (text length in bytes, min ratio, max ratio) for prose in an alphabetic script.
# These only reject obvious junk. Separating prose from tables requires bands fitted to the corpus.
PROSE_BANDS = (
    (32, 0.65, 1.40),
    (64, 0.50, 1.20),
    (128, 0.42, 1.03),
    (256, 0.36, 0.91),
    (512, 0.31, 0.82),
    (1024, 0.27, 0.76),
    (4096, 0.21, 0.70),
    (16384, 0.17, 0.66),
    (65536, 0.14, 0.63),
)

# Minimum sample size for the median to be robust to one mislabelled text.
_MIN_TEXTS_FOR_MEDIAN = 3

_SYMBOL_BYTES = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between ``bands`` entries by log length."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text lengths."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, min_ratios), np.interp(
            log_bytes, log_lengths, max_ratios
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, quality metrics, ``kept`` flag and rejection reason for each input row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by repeated n-grams. Too few words or
    too many repeated words set ``base_failed``; other documents are checked against the bands.

    Null text is treated as empty, so it fails the word count and has a null ``ratio``. Texts are
    never truncated. Ids may be null or duplicated, and other columns are ignored.
    """
    return docs.select(id_col, _quality_struct(text_col, rules).alias("found")).select(
        id_col, "found.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return (
        wrap_with_result(docs, _quality_struct(text_col, rules))
        .filter("found.kept")
        .select("row.*")
    )


def fit_bands(
    trusted_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail_fraction: float = 0.005,
    margin: float = 0.1,
    min_texts: int = 30,
    text_col: str = "text",
) -> QualityRules:
    """Return ``rules`` with bands fitted to ``trusted_docs``, e.g. code or prose in another script.

    Builds a histogram by compression ratio and length, rounded to the nearest power of two. Each
    text that passes the word rules contributes its own ratio and those of the low and high chunks
    that determine whether it passes the chunk checks.

    A length bucket with at least ``min_texts`` samples gets a band that excludes ``tail_fraction``
    at each end, widened by the relative ``margin``. Ratio variance decreases with length, so a
    sparse bucket of longer texts reuses the previous band, rescaled to its own median, while the
    input bands are never narrowed below the shortest fitted length. Other lengths follow the shape
    of the input bands, scaled to match the fitted ones.

    Texts are not deduplicated, and nulls are ignored. If there are too few texts, ``rules`` is
    returned unchanged.
    """
    chunk_ratios = map_text_batches(
        text_col,
        lambda texts: [_chunk_compression_ratios(rules, texts)],
        "each array<double>",
    )
    metrics = trusted_docs.select(
        octet_length(text_col).alias("n_bytes"),
        sort_array(chunk_ratios["each"]).alias("chunk_ratios"),
        inline(array(_quality_struct(text_col, rules))),
    )
    # Weighting all chunks equally would let long texts set a bound that rejects a short text on one chunk.
    sorted_ratios = col("chunk_ratios")
    max_outliers = floor(rules.max_odd_chunk_share * size(sorted_ratios)).cast("int")
    cutoff_ratios = array(
        get(sorted_ratios, max_outliers), get(reverse(sorted_ratios), max_outliers)
    )
    samples = metrics.filter(~col("base_failed") & (col("n_bytes") > 0)).select(
        "n_bytes", posexplode(array_prepend(array_compact(cutoff_ratios), col("ratio")))
    )
    length = when(col("pos") == 0, col("n_bytes")).otherwise(rules.chunk_bytes)
    histogram = (
        samples.groupBy(F.round(log2(length)), F.round("col", 3)).count().collect()
    )
    exponents, ratios, counts = np.reshape(histogram, (-1, 3)).T
    fitted_bands, relative_band = {}, None
    for exponent in np.unique(exponents):
        weights = counts * (exponents == exponent)
        quantiles = np.quantile(
            ratios,
            [tail_fraction, 1 - tail_fraction, 0.5],
            weights=weights,
            method="inverted_cdf",
        )
        if weights.sum() >= min_texts:
            fitted_bands[int(2**exponent)], relative_band = (
                quantiles[:2],
                quantiles[:2] / quantiles[2],
            )
        elif fitted_bands and weights.sum() >= _MIN_TEXTS_FOR_MEDIAN:
            fitted_bands[int(2**exponent)] = relative_band * quantiles[2]
    if not fitted_bands:
        return rules

    fitted_lengths = list(fitted_bands)
    lengths = sorted({*fitted_bands, *(n_bytes for n_bytes, _, _ in rules.bands)})
    widened_bounds = np.multiply(
        list(fitted_bands.values()), [1 - margin, 1 + margin]
    ).T
    below_fitted_range = np.less(lengths, fitted_lengths[0])
    bounds = []
    adjustments = zip(
        rules.band(lengths),
        widened_bounds / rules.band(fitted_lengths),
        (np.minimum, np.maximum),
    )
    for baseline, scale, pick_wider in adjustments:
        scaled = baseline * np.interp(np.log(lengths), np.log(fitted_lengths), scale)
        bounds.append(
            np.where(below_fitted_range, pick_wider(baseline, scaled), scaled).tolist()
        )
    return replace(rules, bands=tuple(zip(lengths, *bounds)))


def calibrate_bands(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityRules:
    """Run :func:`fit_bands` on the documents with ``quality`` equal to 1 in ``labels``.

    These documents come from the corpus being evaluated, so a small ``margin`` is enough. Labels
    are deduplicated, and those with no matching document are ignored.
    """
    trusted_ids = materialize(
        labels.filter(col("quality") == 1).select(id_col).distinct()
    )
    trusted_docs = lookup_join(
        docs.select(id_col, text_col), trusted_ids, [id_col], "inner"
    )
    return fit_bands(trusted_docs, rules, margin=margin, text_col=text_col)


def _quality_struct(text_col: str, rules: QualityRules) -> Column:
    return map_text_batches(text_col, partial(_evaluate_batch, rules), _QUALITY_SCHEMA)


def _evaluate_batch(rules: QualityRules, texts: list[bytes]) -> list:
    words = split_words(texts, NON_BLANK, lower=False)
    n_words = words.counts
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    sizes = np.array([len(text) for text in texts])
    compressor = build_headerless_compressor(rules.level)
    ratios = np.array([len(compressor.compress(text)) for text in texts]) / np.maximum(
        sizes, 1
    )

    chunk_ratios_by_text = _chunk_compression_ratios(rules, texts)
    chunk_ratios = chunk_ratios_by_text.values.to_numpy()
    offsets = chunk_ratios_by_text.offsets.to_numpy()
    n_chunks = np.diff(offsets)
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = rules.band(
        sizes
    ), rules.band(rules.chunk_bytes)
    n_repetitive_chunks = segment_sums(chunk_ratios < min_chunk_ratio, offsets)
    n_incompressible_chunks = segment_sums(chunk_ratios > max_chunk_ratio, offsets)

    failure_masks = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeat_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "repetitive_chunks": n_repetitive_chunks > rules.max_odd_chunk_share * n_chunks,
        "incompressible_chunks": n_incompressible_chunks
        > rules.max_odd_chunk_share * n_chunks,
    }
    return [
        n_words,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOL_BYTES)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        n_repeated,
        failure_masks["few_words"] | failure_masks["repeated_words"],
        ~np.any(list(failure_masks.values()), axis=0),
        np.select(list(failure_masks.values()), list(failure_masks), None),
        np.ma.masked_where(sizes == 0, ratios),
        n_chunks,
        n_repetitive_chunks,
        n_incompressible_chunks,
    ]


def _chunk_compression_ratios(rules: QualityRules, texts: list[bytes]) -> pa.ListArray:
    chunk_bytes = rules.chunk_bytes
    n_chunks = [len(text) // chunk_bytes for text in texts]
    buffer = b"".join(text[: n * chunk_bytes] for text, n in zip(texts, n_chunks))
    starts = np.arange(0, len(buffer), chunk_bytes)
    sizes = compressed_sizes(
        build_headerless_compressor(rules.level), buffer, starts, chunk_bytes
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *n_chunks]), sizes / chunk_bytes)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedBatch, ngram_size: int) -> np.ndarray:
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    text_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + ngram_size <= words.bounds[1:][text_indices]
    )
    keys = np.empty((len(starts), ngram_size + 1), np.int32)
    keys[:, ngram_size] = text_indices[starts]
    for offset in range(ngram_size):
        keys[:, offset] = word_ids[starts + offset]
    key_type = pa.binary(keys.itemsize * (ngram_size + 1))
    packed_keys = pa.Array.from_buffers(key_type, len(keys), [None, pa.py_buffer(keys)])
    ngram_ids = packed_keys.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
    ] = True
    return segment_sums(is_repeated, words.bounds)
