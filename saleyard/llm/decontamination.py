"""Detect and remove benchmark contamination using one FM-index per training shard.

Each task splits its documents into shards, indexes each shard's words, and runs a backward search
for every benchmark phrase. The documents are not shuffled. Spark deduplicates the phrases and
writes them to shared storage in blocks, which each task loads one at a time.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from saleyard.llm.files import create_file, open_file
from saleyard.llm.fm_index import FmIndex
from saleyard.llm.texts import (
    ALPHANUMERIC,
    TokenizedBatch,
    wrap_with_result,
    map_text_batches,
    split_words,
)
from saleyard.sources import outputs

# Symbol 0 is the index terminator. Symbol 1 marks document boundaries and out-of-vocabulary words.
_OTHER = 1
_FIRST_WORD = 2

_HITS_SCHEMA = "n_words long, items array<string>, runs array<struct<start int, end int, n_words int>>"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``window`` is the word n-gram size; the rest only trade time for memory."""

    window: int = 10
    shard_bytes: int = 2**21
    sample_rate: int = 16
    benchmark_block_bytes: int = 2**23


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of distinct phrases, with one ``symbols`` row and one ``items`` list per phrase."""

    vocabulary: pa.Array
    symbols: np.ndarray
    items: pa.ListArray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``n_hit``, ``items`` and ``spans`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. A phrase is ``config.window`` consecutive words of a
    benchmark item, or the whole item if it is shorter. ``n_hit`` counts the words covered by matches,
    ``items`` holds the sorted ids of the matched items as strings, and ``spans`` holds the ``start``
    and ``end`` code point offsets of each contiguous run of matched words.

    Null texts in either input are treated as empty. Items with a null id produce matches but are
    not listed, and duplicate items are listed once. Document ids may be null or duplicated. Texts
    larger than a shard are indexed without splitting, and other columns are ignored.
    """
    rows = docs.select(struct(id_col, text_col).alias("row"))
    runs = col("runs")
    n_hit = aggregate(
        runs, lit(0).cast("long"), lambda total, run: total + run["n_words"]
    )
    return _add_matches(
        rows, text_col, _write_phrase_blocks(benchmark, config), config
    ).select(
        col("row")[id_col].alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        "items",
        transform(runs, lambda run: run.dropFields("n_words")).alias("spans"),
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`find_leaks` with a newline, preserving all columns.

    Removing a span can join the surrounding text into a new match, so removal repeats until no
    matches remain. A document is dropped only if all its words are removed. Documents without
    matches, including null and empty ones, are unchanged.
    """
    block_uris = _write_phrase_blocks(benchmark, config)
    result_col = map_text_batches(
        text_col,
        lambda texts: _decontaminate_shard(texts, block_uris, config.sample_rate),
        "rest binary, emptied boolean",
        config.shard_bytes,
    )
    filtered = wrap_with_result(docs, result_col).filter(~col("found.emptied"))
    new_text = coalesce(col("found.rest").cast("string"), col("row")[text_col])
    return filtered.select(
        col("row").withField(text_col, new_text).alias("doc")
    ).select("doc.*")


def _add_matches(
    rows: DataFrame, field: str, block_uris: Sequence[str], config: SearchConfig
) -> DataFrame:
    """Add ``n_words``, ``items`` and ``runs`` for a text field of the ``row`` struct."""
    matches = map_text_batches(
        col("row")[field],
        lambda texts: _search_shard(texts, block_uris, config.sample_rate),
        _HITS_SCHEMA,
        config.shard_bytes,
    )
    return rows.select("row", inline(array(matches)))


def _write_phrase_blocks(benchmark: DataFrame, config: SearchConfig) -> list[str]:
    """Write distinct phrases in evenly sized blocks, one per ``benchmark_block_bytes`` of item text."""
    spark = benchmark.sparkSession
    words = col("words")
    block_dir = outputs.make_folder(spark, outputs.scratch_dir(spark))

    def tokenize(texts: list[bytes]) -> list:
        tokenized = split_words(texts, ALPHANUMERIC)
        return [
            pa.ListArray.from_arrays(
                tokenized.bounds, tokenized.values.cast(pa.binary())
            )
        ]

    def write_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            phrases, items = pa.concat_batches(batch_list).columns
            encoded = pa.ListArray.from_arrays(
                phrases.offsets, phrases.values.dictionary_encode()
            )
            block = pa.table({"phrase": encoded, "items": items})
            uri = f"{block_dir}/{uuid4().hex}"
            with create_file(uri) as stream, pa.ipc.new_file(
                stream, block.schema
            ) as writer:
                writer.write(block)
            yield pa.record_batch({"uri": [uri]})

    texts = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    n_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 1
    words_expr = inline(
        array(map_text_batches("text", tokenize, "words array<binary>"))
    )
    starts = sequence(lit(1), greatest(size(words) - config.window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice(words, start, config.window))
    distinct_phrases = (
        texts.select("item_id", words_expr)
        .filter(size(words) > 0)
        .select("item_id", explode(ngrams).alias("phrase"))
        .groupBy("phrase")
        .agg(collect_set("item_id").alias("items"))
        .repartition(ceil(n_bytes / config.benchmark_block_bytes))
    )
    return [
        row.uri
        for row in distinct_phrases.mapInArrow(write_block, "uri string").collect()
    ]


def _read_phrases(uri: str) -> _PhraseBlock:
    with open_file(uri) as stream:
        phrases, items = pa.ipc.open_file(stream).get_batch(0).columns
    lengths = phrases.value_lengths().to_numpy()
    word_mask = np.arange(lengths.max()) < lengths[:, None]
    symbols = np.zeros(word_mask.shape, np.int32)
    symbols[word_mask] = phrases.values.indices.to_numpy() + _FIRST_WORD
    return _PhraseBlock(phrases.values.dictionary, symbols, items)


def _search_shard(
    texts: list[bytes], block_uris: Sequence[str], sample_rate: int
) -> list:
    words = split_words(texts, ALPHANUMERIC)
    items, runs = _find_runs(words, block_uris, sample_rate)
    return [
        words.counts,
        [sorted(items.get(i, ())) for i in range(len(texts))],
        [
            _runs_to_spans(text, words, runs[i]) if i in runs else []
            for i, text in enumerate(texts)
        ],
    ]


def _decontaminate_shard(
    texts: list[bytes], block_uris: Sequence[str], sample_rate: int
) -> list:
    """Return each cleaned text (null if unchanged) and whether all its words were removed."""
    cleaned = [None] * len(texts)
    emptied = np.zeros(len(texts), bool)
    pending = list(range(len(texts)))
    while pending:
        words = split_words(texts, ALPHANUMERIC)
        _, runs = _find_runs(words, block_uris, sample_rate)
        word_counts = words.counts
        for i, doc_runs in runs.items():
            offsets = [0, *_run_byte_offsets(words, doc_runs), None]
            cleaned[pending[i]] = b"\n".join(
                texts[i][a:b] for a, b in zip(offsets[::2], offsets[1::2])
            )
            emptied[pending[i]] = np.diff(doc_runs).sum() == word_counts[i]
        pending = [pending[i] for i in runs]
        texts = [cleaned[i] for i in pending]
    return [cleaned, emptied]


def _find_runs(
    words: TokenizedBatch, block_uris: Sequence[str], sample_rate: int
) -> tuple[dict[int, set[str]], dict[int, np.ndarray]]:
    """Return each matching text's item ids and the start and end of its runs in ``words``."""
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    items = defaultdict(set)
    coverage_deltas = np.zeros(doc_offsets[-1], np.int64)
    for phrases in map(_read_phrases, block_uris):
        word_ids = pc.index_in(words.values, phrases.vocabulary).fill_null(
            _OTHER - _FIRST_WORD
        )
        symbols = np.insert(word_ids.to_numpy() + _FIRST_WORD, words.bounds[1:], _OTHER)
        index = FmIndex(symbols, len(phrases.vocabulary) + _FIRST_WORD, sample_rate)
        phrase_ids, positions = index.find(phrases.symbols)

        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        for doc_index, phrase_id in np.unique(
            np.c_[doc_indices, phrase_ids], axis=0
        ).tolist():
            items[doc_index].update(phrases.items[phrase_id].as_py())
        np.add.at(coverage_deltas, positions, 1)
        np.add.at(
            coverage_deltas,
            positions + np.count_nonzero(phrases.symbols, axis=1)[phrase_ids],
            -1,
        )

    run_bounds = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    runs = {}
    for doc_index in items:
        start, stop = np.searchsorted(
            run_bounds, doc_offsets[doc_index : doc_index + 2]
        )
        runs[doc_index] = run_bounds[start:stop].reshape(-1, 2) - doc_index
    return items, runs


def _run_byte_offsets(words: TokenizedBatch, runs: np.ndarray) -> list[int]:
    """Return the alternating start and end byte offsets of a text's runs."""
    first_words = runs[:, 0]
    last_words = runs[:, 1] - 1
    ends = (
        words.byte_starts[last_words]
        + pc.binary_length(words.values.take(last_words)).to_numpy()
    )
    return np.c_[words.byte_starts[first_words], ends].ravel().tolist()


def _runs_to_spans(text: bytes, words: TokenizedBatch, runs: np.ndarray) -> list[tuple]:
    """Convert word runs to ``(start, end, n_words)`` spans with code point offsets."""
    byte_offsets = [0, *_run_byte_offsets(words, runs)]
    char_offsets = np.cumsum(
        [len(text[a:b].decode(errors="replace")) for a, b in pairwise(byte_offsets)]
    )
    return list(map(tuple, np.c_[char_offsets.reshape(-1, 2), np.diff(runs)].tolist()))
