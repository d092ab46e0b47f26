"""Ridge regression of log price on the hashed TF-IDF weights of the description."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from saleyard.functions.statistics import quantize
from saleyard.models.sums import sum_over_batches
from saleyard.operators.text import fit_vocabulary, tfidf
from saleyard.session import materialize
from saleyard.sources import outputs
from saleyard.sources.tables import local_table

logger = logging.getLogger(__name__)

MAX_SLOTS = 2**22

# Round coefficients for reproducibility; further digits depend on task completion order.
DECIMALS = 5


@dataclass(frozen=True)
class RidgeConfig:
    """Ridge hyperparameters. ``penalty`` is the L2 weight relative to the sum of squared errors.

    Terms are hashed into ``n_slots`` slots, so the number of coefficients does not depend on the
    vocabulary size. Fitting stops when a pass reduces the loss by less than ``tolerance`` times the
    cumulative reduction, and logs a warning if it has not converged after ``max_passes``.
    """

    penalty: float = 3.0
    n_slots: int = 2**18
    tolerance: float = 1e-6
    max_passes: int = 200

    def __post_init__(self):
        if not 1 <= self.n_slots <= MAX_SLOTS:
            raise ValueError(f"n_slots must be from 1 to {MAX_SLOTS}")


@dataclass(frozen=True)
class TextModel:
    """Terms with their ``idf`` and ``coefficient``. Predicts null if fitted on no labeled rows."""

    terms: DataFrame
    intercept: float | None
    n_passes: int = 0
    converged: bool = True

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return ``tf``, ``weight`` and ``coefficient`` per document and in-vocabulary term."""
        return tfidf(
            documents.select("id", "tokens"), self.terms, carry=["coefficient"]
        )

    def score(
        self, documents: DataFrame, weights: DataFrame | None = None
    ) -> DataFrame:
        """Add ``prediction``, plus ``n_terms``, ``n_known`` and ``weight_sum`` over known terms.

        Pass a materialized result of :meth:`weigh` as ``weights`` to avoid recomputing it.
        """
        aggregations = {
            "n_terms": count("*"),
            "n_known": F.sum("tf"),
            "weight_sum": F.sum("weight"),
            "effect": F.sum(quantize(col("weight") * col("coefficient"))),
        }
        by_document = (self.weigh(documents) if weights is None else weights).groupBy(
            "id"
        )
        totals = by_document.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        scored = documents.join(totals, "id", "left").fillna(0, list(aggregations))
        return scored.withColumn("prediction", col("effect") + self.intercept).drop(
            "effect"
        )

    def write(self, directory: str) -> None:
        """Write the terms as Parquet and the other fields as JSON to a new directory."""
        self.terms.write.parquet(f"{directory}/terms")
        metadata = {
            name: value for name, value in vars(self).items() if name != "terms"
        }
        outputs.write_json(self.terms.sparkSession, f"{directory}/model.json", metadata)


def read_text_model(spark: SparkSession, directory: str) -> TextModel:
    """Read a model from a directory written by :meth:`TextModel.write`."""
    metadata = outputs.read_json(spark, f"{directory}/model.json")
    return TextModel(spark.read.parquet(f"{directory}/terms"), **metadata)


def fit_text_model(
    documents: DataFrame, label_col: str, config: RidgeConfig = RidgeConfig()
) -> TextModel:
    """Fit the vocabulary, IDF weights and coefficients on materialized documents."""
    slot = pmod(xxhash64("term"), config.n_slots).cast("int").alias("slot")
    vocabulary = fit_vocabulary(documents).select("term", "idf", slot)
    mean_label = documents.agg(avg(quantize(col(label_col)))).first()[0]
    if mean_label is None:
        return TextModel(
            vocabulary.select("term", "idf", lit(0.0).alias("coefficient")), None
        )

    centered = documents.select(
        "id", "tokens", (col(label_col) - mean_label).alias("label")
    )
    design_matrix = materialize(_sparse_rows(centered, vocabulary, config.n_slots))
    solution, n_passes, converged = _solve_normal_equations(design_matrix, config)
    if not converged:
        logger.warning("the text model has not converged after %d passes", n_passes)

    values = solution[:-1].round(DECIMALS)
    intercept = round(mean_label + solution[-1], DECIMALS)
    by_slot = ((int(index), values[index]) for index in np.flatnonzero(values))
    coefficients = local_table(
        documents.sparkSession, by_slot, "slot int, coefficient double"
    )
    terms = (
        vocabulary.join(broadcast(coefficients), "slot", "left")
        .drop("slot")
        .fillna(0.0)
    )
    return TextModel(materialize(terms), float(intercept), n_passes, converged)


def _sparse_rows(
    documents: DataFrame, vocabulary: DataFrame, n_slots: int
) -> DataFrame:
    """Return ``label``, ``slots`` and ``weights`` per document; the last slot is the intercept."""
    weights = tfidf(documents.select("id", "tokens"), vocabulary, carry=["slot"])
    entries = sort_array(collect_list(struct("slot", "weight"))).alias("entries")
    return documents.join(weights.groupBy("id").agg(entries), "id", "left").select(
        "label",
        array_append(coalesce("entries.slot", array()), n_slots).alias("slots"),
        array_append(coalesce("entries.weight", array()), 1.0).alias("weights"),
    )


def _solve_normal_equations(
    df: DataFrame, config: RidgeConfig
) -> tuple[np.ndarray, int, bool]:
    """Solve the normal equations by conjugate gradient, with one pass over ``df`` per iteration.

    A Jacobi (diagonal) preconditioner makes frequent and rare terms converge at a similar rate,
    so the number of passes is nearly independent of the number of documents.
    """
    size = config.n_slots + 1
    penalties = np.r_[np.full(config.n_slots, config.penalty), 0]
    residual, gram_diag = sum_over_batches(
        df, partial(_moments, size), 2 * size
    ).reshape(2, size)
    precond = np.where(gram_diag > 0, gram_diag + penalties, 1)
    solution = np.zeros(size)
    direction = residual / precond
    total_gain = 0.0
    for n_passes in range(1, config.max_passes + 1):
        if (norm_sq := residual @ (residual / precond)) == 0:
            return solution, n_passes - 1, True
        product = sum_over_batches(df, partial(_gram_product, direction), size)
        ridge_product = product + penalties * direction
        step_size = norm_sq / (direction @ ridge_product)
        solution = solution + step_size * direction
        residual = residual - step_size * ridge_product
        total_gain += step_size * norm_sq
        if step_size * norm_sq < config.tolerance * total_gain:
            return solution, n_passes, True
        direction = (
            residual / precond + direction * (residual @ (residual / precond)) / norm_sq
        )
    return solution, config.max_passes, False


def _coo_entries(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the batch in sparse COO format: row indices, slots and weights."""
    slots, weights = batch["slots"], batch["weights"]
    columns = slots.value_parent_indices(), slots.flatten(), weights.flatten()
    return [column.to_numpy() for column in columns]


def _moments(size: int, batch: pa.RecordBatch) -> np.ndarray:
    row_indices, slots, weights = _coo_entries(batch)
    factors = (batch["label"].to_numpy()[row_indices], weights)
    return np.array([np.bincount(slots, weights * factor, size) for factor in factors])


def _gram_product(direction: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    row_indices, slots, weights = _coo_entries(batch)
    predicted = np.bincount(row_indices, weights * direction[slots])
    return np.bincount(slots, weights * predicted[row_indices], len(direction))
