"""Exact token counts for a corpus, and the mapping from tokens to network symbols.

Tokens are words and punctuation sequences, identified by a 64-bit hash. The vocabulary grows with
the corpus, so it stays in a DataFrame and tasks hold only a shortlist of frequent tokens. The most
frequent get their own symbol, and the rest share one symbol per log-frequency bucket. All tokens
outside the shortlist map to ``RARE``. A symbol's probability is split among its tokens by count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from saleyard.llm.texts import WORDS_AND_SIGNS, TokenizedBatch, chunk_texts, split_words
from saleyard.llm.window_network import PAD_ID, Network
from saleyard.session import materialize

RARE = PAD_ID + 1

# An out-of-vocabulary token is assumed to be half as likely as a token seen once.
UNSEEN_COUNT = 0.5

_COUNT_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class Shortlist:
    """Sorted tokens, with each token's symbol and its log-probability given that symbol.

    ``symbols`` and ``log_shares`` have an extra last entry representing a rare token with count 1.
    """

    tokens: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    def find(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token hash and shortlist index."""
        hashes, inverse = words.distinct()
        tokens = hashes.view(np.int64)
        indices = np.searchsorted(self.tokens, tokens)
        in_bounds = np.flatnonzero(indices < len(self.tokens))
        indices[in_bounds[self.tokens[indices[in_bounds]] != tokens[in_bounds]]] = len(
            self.tokens
        )
        return tokens[inverse], indices[inverse]


def tokenize(texts: list[bytes]) -> TokenizedBatch:
    """Split texts into words and punctuation sequences, lowercasing ASCII letters."""
    return split_words(texts, WORDS_AND_SIGNS)


def count_vocabulary(texts: DataFrame) -> DataFrame:
    """Return a materialized table of each ``token`` in the ``text`` column and its ``count``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES):
                hashes, inverse = tokenize(chunk).distinct()
                yield pa.record_batch(
                    {"token": hashes.view(np.int64), "count": np.bincount(inverse)}
                )

    partial_counts = texts.mapInArrow(count_tokens, "token long, count long")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def build_shortlist(
    vocabulary: DataFrame, network: Network, capacity: int
) -> tuple[Shortlist, np.ndarray]:
    """Return a shortlist of at most ``capacity`` tokens and the count of each network symbol.

    Selecting whole log-frequency buckets avoids sorting the vocabulary.
    """
    count = col("count")
    bucket_stats = vocabulary.groupBy(floor(log2(count))).agg(
        F.count("*"), F.max(count), F.sum(count)
    )
    max_rare_count, rare_total = 0, 1
    for bucket, n_tokens, max_count, total in sorted(
        bucket_stats.collect(), reverse=True
    ):
        if (capacity := capacity - n_tokens) < 0:
            max_rare_count = max(max_rare_count, max_count)
            rare_total = rare_total + total
        # Good-Turing estimate: unseen tokens have about the same total mass as tokens seen once.
        rare_total += total if bucket == 0 else 0

    shortlisted = vocabulary.filter(count > max_rare_count).toArrow().sort_by("token")
    tokens = shortlisted["token"].to_numpy()
    counts = shortlisted["count"].to_numpy()
    # The first class holds the shared symbols. The remaining classes are ordered by frequency.
    log_counts = np.log2(counts / (max_rare_count + 1))
    symbols = np.r_[np.minimum(RARE + 1 + log_counts, network.class_size - 1), RARE]
    top_indices = np.argsort(-counts, kind="stable")[
        : network.n_symbols - network.class_size
    ]
    symbols[top_indices] = network.class_size + np.arange(len(top_indices))
    symbols = symbols.astype(np.min_scalar_type(network.n_symbols))

    symbol_counts = np.bincount(symbols, np.r_[counts, rare_total], network.n_symbols)
    log_shares = np.log(np.r_[counts, 1] / symbol_counts[symbols]).astype(np.float32)
    return Shortlist(tokens, symbols, log_shares), symbol_counts
