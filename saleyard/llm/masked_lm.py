"""Score documents by masked pseudo-likelihood, using a model trained on the corpus itself.

A window network predicts each token's symbol from its left and right context, and vocabulary counts
give the token's probability within that symbol. Rare-token counts do not fit in task memory, so
they are looked up with a join; the texts themselves are never shuffled.

Training is data-parallel. In each round, every task trains on its own partition starting from the
broadcast weights, and Spark averages the weight deltas. Rounds grow within an epoch so that tasks
share a descent direction before taking many local steps. Each epoch uses every document once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from saleyard.functions.statistics import quantize
from saleyard.llm.model_files import load_fields, save_fields
from saleyard.llm.texts import TokenizedBatch, chunk_texts, map_text_batches
from saleyard.llm.vocabulary import (
    RARE,
    UNSEEN_COUNT,
    Shortlist,
    count_vocabulary,
    build_shortlist,
    tokenize,
)
from saleyard.llm.window_network import PAD_ID, Network
from saleyard.operators.joins import lookup_join
from saleyard.session import materialize

_SCORING_BATCH_SIZE = 4096
# Sum weight deltas as integers so the result does not depend on task completion order.
_DELTA_QUANTIZATION_STEP = 2.0**-12


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture, maximum shortlist size, Adagrad settings and round schedule."""

    network: Network = Network()
    shortlist: int = 2**20
    epochs: int = 1
    round_sizes: tuple[int, ...] = (1, 3, 12)
    batch_tokens: int = 4096
    rate: float = 0.1
    seed: int = 1


@dataclass(frozen=True)
class Predictor:
    """The model state broadcast to tasks. Its size is bounded by the training config."""

    network: Network
    weights: np.ndarray
    shortlist: Shortlist


@dataclass(frozen=True)
class MaskedModel:
    """A trained predictor and its full corpus vocabulary (``token`` and ``count`` columns)."""

    predictor: Predictor
    vocabulary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        """Load the latest model version from ``path``."""
        fields = load_fields(spark, path, "vocabulary")
        network = Network(**fields["network"])
        vocabulary = fields["vocabulary"]
        shortlist, _ = build_shortlist(vocabulary, network, fields["shortlist"])
        weights = np.array(fields["weights"], np.float32)
        return cls(Predictor(network, weights, shortlist), vocabulary)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save to ``path``. The shortlist is rebuilt on load from its size and the token counts."""
        fields = {
            "network": vars(self.predictor.network),
            "weights": self.predictor.weights.tolist(),
            "shortlist": len(self.predictor.shortlist.tokens),
        }
        return save_fields(spark, path, fields, vocabulary=self.vocabulary)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` of each row.

        ``log_likelihood`` sums the natural log probability of each token given its context, over
        the full text. Null or empty texts get a log-likelihood of 0 and a null perplexity.
        Identical texts get the same score, up to float32 rounding. Ids may be null or duplicated,
        and other columns are ignored.
        """
        predictor_bc = docs.sparkSession.sparkContext.broadcast(self.predictor)
        schema = "n_tokens long, known double, rare array<long>"
        partial_scores = map_text_batches(
            text_col, lambda texts: _score(predictor_bc.value, texts), schema
        )
        scores_df = docs.select(col(id_col).alias("id"), inline(array(partial_scores)))
        scores_df = materialize(
            scores_df.withColumn("row", monotonically_increasing_id())
        )

        rare_tokens_df = scores_df.select("row", explode("rare").alias("token"))
        rare_counts_df = lookup_join(
            rare_tokens_df, self.vocabulary, ["token"], small=False
        )
        log_count = quantize(log(coalesce("count", lit(UNSEEN_COUNT))))
        rare_scores_df = rare_counts_df.groupBy("row").agg(
            F.sum(log_count).alias("rest")
        )
        log_likelihood = col("known") + coalesce("rest", lit(0.0))
        return scores_df.join(rare_scores_df, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text_col: str = "text"
) -> MaskedModel:
    """Build the vocabulary and train a model on every token in ``docs``.

    If there are no tokens, the model keeps its initial weights. Training is deterministic for a
    given input and partitioning.
    """
    texts_df = docs.select(col(text_col).alias("text"))
    network = config.network
    vocabulary = count_vocabulary(texts_df)
    shortlist, symbol_counts = build_shortlist(vocabulary, network, config.shortlist)
    weights = network.initial_weights(
        symbol_counts + 1e-9 * symbol_counts.sum(), config.seed
    )
    predictor = Predictor(network, weights, shortlist)
    round_bounds = np.cumsum([0, *config.round_sizes])
    for epoch in range(config.epochs):
        bucket = pmod(xxhash64("text", lit(config.seed + epoch)), int(round_bounds[-1]))
        for start, stop in zip(round_bounds.tolist(), round_bounds[1:].tolist()):
            predictor = _train_round(
                texts_df.filter(bucket.between(start, stop - 1)), predictor, config
            )
    return MaskedModel(predictor, vocabulary)


def _train_round(
    texts_df: DataFrame, predictor: Predictor, config: TrainingConfig
) -> Predictor:
    """Update the weights by the mean of the per-task deltas, weighted by step count."""
    predictor_bc = texts_df.sparkSession.sparkContext.broadcast(predictor)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial, n_steps = predictor_bc.value, 0
        weights = initial.weights.copy()
        gradient = np.empty_like(initial.weights)
        squared_grad_sum = np.ones_like(weights)
        for tokenized in (
            tokenize(chunk) for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            symbols = initial.shortlist.symbols[initial.shortlist.find(tokenized)[1]]
            stream, _ = _pad_sequences(symbols, tokenized, initial.network.reach)
            for minibatch in _split_stream(
                stream, config.batch_tokens, initial.network.reach
            ):
                initial.network.log_probabilities(weights, minibatch, gradient)
                squared_grad_sum += gradient * gradient
                gradient /= np.sqrt(squared_grad_sum)
                gradient *= config.rate
                weights -= gradient
                n_steps += 1
        delta = np.rint((weights - initial.weights) / _DELTA_QUANTIZATION_STEP).astype(
            np.int64
        )
        values = np.append(delta, 1) * n_steps
        nonzero_idx = np.flatnonzero(values)
        yield pa.record_batch({"at": nonzero_idx, "value": values[nonzero_idx]})

    sparse_sums = (
        texts_df.mapInArrow(train_partition, "at long, value long")
        .groupBy("at")
        .sum("value")
        .toArrow()
    )
    predictor_bc.destroy()
    sums = np.zeros(len(predictor.weights) + 1, np.int64)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    mean_delta = sums[:-1] * _DELTA_QUANTIZATION_STEP / max(sums[-1], 1)
    return replace(predictor, weights=predictor.weights + mean_delta.astype(np.float32))


def _pad_sequences(
    symbols: np.ndarray, tokenized: TokenizedBatch, window_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol stream with ``PAD_ID`` around each text, and each token's position."""
    positions = np.arange(len(symbols)) + (tokenized.owners + 1) * window_radius
    stream = np.full(
        len(symbols) + len(tokenized.bounds) * window_radius, PAD_ID, symbols.dtype
    )
    stream[positions] = symbols
    return stream, positions


def _split_stream(
    stream: np.ndarray, size: int, window_radius: int
) -> Iterator[np.ndarray]:
    return (
        stream[i : i + size + 2 * window_radius]
        for i in range(0, len(stream) - 2 * window_radius, size)
    )


def _score(predictor: Predictor, texts: list[bytes]) -> list:
    """Return each text's token count, partial log-likelihood and rare tokens.

    The partial log-likelihood assumes a count of 1 for every rare token.
    """
    network = predictor.network
    shortlist = predictor.shortlist
    tokenized = tokenize(texts)
    tokens, entries = shortlist.find(tokenized)
    symbols = shortlist.symbols[entries]
    stream, positions = _pad_sequences(symbols, tokenized, network.reach)
    minibatches = _split_stream(stream, _SCORING_BATCH_SIZE, network.reach)
    batch_log_probs = (
        network.log_probabilities(predictor.weights, minibatch)
        for minibatch in minibatches
    )
    log_probs = (
        np.concatenate([np.zeros(network.reach), *batch_log_probs])[positions]
        + shortlist.log_shares[entries]
    )
    rare_idx = np.flatnonzero(symbols == RARE)
    rare_tokens = pa.ListArray.from_arrays(
        np.searchsorted(rare_idx, tokenized.bounds), tokens[rare_idx]
    )
    return [
        tokenized.counts,
        np.bincount(tokenized.owners, log_probs, len(texts)),
        rare_tokens,
    ]
