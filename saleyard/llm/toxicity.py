"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a
document is compressed with both, and is flagged as toxic if the toxic dictionary saves at least a
calibrated number of bytes. Logistic regression maps the flagged window count to a probability.

Toxic documents consist mostly of non-toxic words, so two steps reduce noise from chance matches:
each dictionary is trained only on words representative of its class, and every word is replaced by
an 8-byte hash, so that only whole words match and short words carry the same weight as long ones.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    inline,
    lit,
    log1p,
    octet_length,
    posexplode,
    xxhash64,
)

from saleyard.llm.compression import build_headerless_compressor, compressed_sizes
from saleyard.llm.model_files import load_fields, save_fields
from saleyard.llm.texts import (
    ALPHANUMERIC,
    chunk_texts,
    concat_ranges,
    map_text_batches,
    split_words,
    segment_sums,
)
from saleyard.session import materialize

# Candidate thresholds for calibration, in bytes saved per window.
THRESHOLDS = (2, 3, 4, 6, 9, 14)

_SKETCH_SIZE = 16
# Zero padding keeps a window compressible; otherwise Zstandard stores it raw, hiding the savings.
_PADDING_WORDS = 4
# Disable entropy coding of literals so that compressed sizes differ only by dictionary matches.
_COMPRESSION_PARAMS = {"level": -1, "min_match": 7, "hash_log": 16}
_RIDGE_PENALTY = 0.02
_PRIOR_WEIGHTS = (-3.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class Training:
    """Dictionary training parameters and size limits for the labeled sample.

    Texts are assigned to ``n_folds`` folds by content hash and scored with out-of-fold
    dictionaries. This treats labeled and unseen texts alike and avoids leakage into calibration.
    A word is representative of a class if its odds ratio is at least ``min_odds`` and the
    log-likelihood ratio of its document counts exceeds ``min_evidence``.
    """

    toxic_rows: int = 2000
    ordinary_rows: int = 6000
    sample_bytes: int = 2**25
    dictionary_bytes: int = 2**15
    window_words: int = 16
    n_folds: int = 10
    min_odds: float = 10.0
    min_evidence: float = 6.0


@dataclass(frozen=True)
class Dictionaries:
    """One (non-toxic, toxic) pair of compression dictionaries per fold."""

    pairs: list[tuple[bytes, bytes]]
    window_words: int

    def measure(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_windows`` and toxic window count for each of ``THRESHOLDS``."""
        window_counts = map_text_batches(
            text_col,
            partial(_count_toxic_windows, self),
            "n_windows long, reached array<long>",
        )
        return docs.select(id_col, inline(array(window_counts)))


@dataclass(frozen=True)
class Calibration:
    """The byte savings threshold for a toxic window, and the logistic regression weights."""

    threshold: int
    weights: tuple[float, ...]

    def score(self, window_counts: DataFrame) -> DataFrame:
        """Compute ``n_toxic_windows`` and ``score`` from :meth:`Dictionaries.measure` output."""
        n_toxic = col("reached")[THRESHOLDS.index(self.threshold)]
        features = _features(n_toxic, col("n_windows"))
        logit = sum(weight * feature for weight, feature in zip(self.weights, features))
        score_cols = {"n_toxic_windows": n_toxic, "score": 1 / (1 + exp(-logit))}
        return window_counts.withColumns(score_cols).drop("reached")


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and their calibration, used to score unlabeled documents."""

    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the latest model saved at ``path``."""
        fields = load_fields(spark, path)
        pairs = [tuple(map(b64decode, pair)) for pair in fields["pairs"]]
        calibration = Calibration(fields["threshold"], tuple(fields["weights"]))
        return cls(Dictionaries(pairs, fields["window_words"]), calibration)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save this model as the current model at ``path``."""
        pairs = [
            [b64encode(dictionary).decode() for dictionary in pair]
            for pair in self.dictionaries.pairs
        ]
        fields = vars(self.dictionaries) | vars(self.calibration) | {"pairs": pairs}
        return save_fields(spark, path, fields)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents as :func:`score_toxicity` does, in one pass and without a shuffle."""
        return self.calibration.score(self.dictionaries.measure(docs, id_col, text_col))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
    model_path: str | None = None,
) -> DataFrame:
    """Train on ``labels`` (id and ``toxic``, 0 or 1) and assign every row a ``score`` from 0 to 1.

    Returns the id, ``n_windows``, ``n_toxic_windows`` and ``score``. The score depends only on the
    row's full text. Null and empty texts have no windows and score low; all texts score low if no
    label is toxic. Null labels and labels without a document are ignored, and an id with conflicting
    labels is treated as toxic. Ids may be null or duplicated, and other columns are ignored. If
    ``model_path`` is set, the trained :class:`ToxicityModel` is saved there.
    """
    dictionaries = train_dictionaries(docs, labels, config, id_col, text_col)
    window_counts = materialize(dictionaries.measure(docs, id_col, text_col))
    calibration = calibrate(window_counts, labels, id_col)
    if model_path:
        ToxicityModel(dictionaries, calibration).save(docs.sparkSession, model_path)
    return calibration.score(window_counts)


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Dictionaries:
    """Train the dictionaries on a sample of the labeled documents, dropping near-duplicates."""
    sample = _sample_labeled_docs(
        docs, _deduplicate_labels(labels, id_col), config, id_col, text_col
    )
    table = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    classes = iter(table["toxic"].to_pylist())
    examples, seen = [], set()
    for chunk in chunk_texts(table["text"]):
        words = split_words(chunk, ALPHANUMERIC)
        for text, hashes in zip(chunk, np.split(words.hashes(), words.bounds[1:-1])):
            shingles = np.unique(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:])
            sketch = set(shingles[:_SKETCH_SIZE].tolist())
            is_toxic = next(classes)
            if 2 * len(sketch & seen) <= len(sketch):
                first_indices = np.sort(np.unique(hashes, return_index=True)[1])
                examples.append(
                    (hashes[first_indices], is_toxic, crc32(text) % config.n_folds)
                )
            seen |= sketch
    return Dictionaries(_train_dictionary_pairs(examples, config), config.window_words)


def calibrate(
    window_counts: DataFrame, labels: DataFrame, id_col: str = "doc_id"
) -> Calibration:
    """Select the threshold and weights with the lowest loss on binned counts of all labeled rows."""
    labeled = window_counts.join(_deduplicate_labels(labels, id_col), id_col)
    trials = labeled.select(
        "toxic", "n_windows", posexplode("reached").alias("trial", "n")
    )
    binned_features = array(
        *(F.round(value, 1) for value in _features(col("n"), col("n_windows")))
    )
    bin_counts = sorted(
        trials.groupBy("trial", binned_features, "toxic").count().collect()
    )
    fits = []
    for trial, threshold in enumerate(THRESHOLDS):
        rows = [
            [*features, is_toxic, n]
            for row_trial, features, is_toxic, n in bin_counts
            if row_trial == trial
        ]
        data = np.reshape(rows, (-1, len(_PRIOR_WEIGHTS) + 2))
        loss, weights = _fit_logistic(data[:, :-2], data[:, -2], data[:, -1])
        fits.append((loss, threshold, weights))
    return Calibration(*min(fits)[1:])


def _deduplicate_labels(labels: DataFrame, id_col: str) -> DataFrame:
    valid_labels = labels.select(id_col, col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy(id_col).agg(F.max("toxic").alias("toxic"))


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, config: Training, id_col: str, text_col: str
) -> DataFrame:
    hashed_labels = labels.withColumn("draw", xxhash64(id_col))
    toxic = hashed_labels.filter(col("toxic")).orderBy("draw").limit(config.toxic_rows)
    non_toxic = (
        hashed_labels.filter(~col("toxic")).orderBy("draw").limit(config.ordinary_rows)
    )
    texts = docs.select(id_col, col(text_col).alias("text")).dropna()
    labeled_texts = texts.join(broadcast(toxic.union(non_toxic)), id_col)
    sample = materialize(
        labeled_texts.groupBy("draw", "toxic").agg(F.min("text").alias("text"))
    )
    remaining_bytes = config.sample_bytes
    for id_hash, size in sorted(sample.select("draw", octet_length("text")).collect()):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return sample.filter(col("draw") < id_hash)
    return sample


def _train_dictionary_pairs(
    examples: list[tuple], config: Training
) -> list[tuple[bytes, bytes]]:
    """Train one dictionary pair per fold from (distinct word hashes, class, fold) examples."""
    sizes = [len(hashes) for hashes, _, _ in examples]
    hashes = np.concatenate(
        [np.zeros(0, np.uint64), *(hashes for hashes, _, _ in examples)]
    )
    doc_indices = np.repeat(np.arange(len(examples), dtype=np.int32), sizes)
    classes, folds = (
        np.array([example[i] for example in examples], np.int16)[doc_indices]
        for i in (1, 2)
    )
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)

    def train_out_of_fold(fold: int) -> tuple[bytes, bytes]:
        class_masks = [(classes == label) & (folds != fold) for label in (0, 1)]
        counts = [
            np.bincount(word_ids[mask], minlength=len(vocabulary))
            for mask in class_masks
        ]
        pair = []
        for mask, class_counts, other_counts in zip(class_masks, counts, counts[::-1]):
            indices = np.flatnonzero(
                mask
                & _select_representative(class_counts, other_counts, config)[word_ids]
            )
            excerpts = np.split(
                hashes[indices], np.flatnonzero(np.diff(doc_indices[indices])) + 1
            )
            pair.append(
                _train_dictionary([excerpt.tobytes() for excerpt in excerpts], config)
            )
        return tuple(pair)

    return [train_out_of_fold(fold) for fold in range(config.n_folds)]


def _select_representative(
    class_counts: np.ndarray, other_counts: np.ndarray, config: Training
) -> np.ndarray:
    expected = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    mask = (class_counts > 1) & (
        class_counts * (1 - expected) >= config.min_odds * other_counts * expected
    )
    n_class = class_counts[mask]
    n_other = other_counts[mask]
    observed = n_class / (n_class + n_other)
    other_llr = n_other * np.log(
        np.where(n_other > 0, 1 - observed, 1) / (1 - expected)
    )
    mask[mask] = n_class * np.log(observed / expected) + other_llr > config.min_evidence
    return mask


def _train_dictionary(excerpts: list[bytes], config: Training) -> bytes:
    """Train a Zstandard dictionary, or use the raw excerpts if they fit within the size limit."""
    size = config.dictionary_bytes
    content = b"".join(excerpts)
    if len(content) > size:
        step = size // 8
        samples = [
            excerpt[i : i + step]
            for excerpt in excerpts
            for i in range(0, len(excerpt), step)
        ]
        content = zstandard.train_dictionary(
            size, samples, k=32, d=8, split_point=1.0
        ).as_bytes()
    return content.rjust(size, b"\xff")


def _count_toxic_windows(dictionaries: Dictionaries, texts: list[bytes]) -> list:
    words = split_words(texts, ALPHANUMERIC)
    window_words = dictionaries.window_words
    n_windows = -(-words.counts // window_words)
    offsets = np.r_[0, np.cumsum(n_windows)]
    windows = np.zeros((offsets[-1], window_words + _PADDING_WORDS), np.uint64)
    windows[
        divmod(concat_ranges(offsets[:-1] * window_words, words.counts), window_words)
    ] = words.hashes()
    data = windows.tobytes()
    stride = windows.itemsize * windows.shape[1]

    folds = np.repeat(
        [crc32(text) % len(dictionaries.pairs) for text in texts], n_windows
    )
    savings = np.zeros(len(windows), np.int64)
    for fold, pair in enumerate(dictionaries.pairs):
        rows = np.flatnonzero(folds == fold)
        compressors = (
            build_headerless_compressor(dictionary=dictionary, **_COMPRESSION_PARAMS)
            for dictionary in pair
        )
        non_toxic_sizes, toxic_sizes = (
            compressed_sizes(compressor, data, rows * stride, stride)
            for compressor in compressors
        )
        savings[rows] = non_toxic_sizes - toxic_sizes
    toxic_counts = [
        segment_sums(savings >= threshold, offsets) for threshold in THRESHOLDS
    ]
    return [n_windows, np.transpose(toxic_counts).tolist()]


def _features(n_toxic: Column, n_windows: Column) -> list[Column]:
    """Build the logistic regression features.

    Length only contributes if there are toxic windows, since one in a long text is likely noise.
    """
    any_toxic = (n_toxic > 0).cast("double")
    log_counts = (any_toxic * log1p(n) for n in (n_toxic, n_windows))
    return [lit(1.0), any_toxic, *log_counts]


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with damped Newton steps and return the loss and weights."""
    weights = prior = np.array(_PRIOR_WEIGHTS)
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (counts * p * (1 - p))) @ x + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, x.T @ (counts * (p - y)) + _RIDGE_PENALTY * (weights - prior)
        )
        weights = weights - step / max(1.0, np.abs(x @ step).max(initial=0.0))
    logits = x @ weights
    return float(counts @ (np.logaddexp(0, logits) - y * logits)), tuple(
        weights.tolist()
    )
