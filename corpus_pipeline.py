"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. The first stage drops null and empty texts and the second drops duplicate rows, but every
stage also handles such rows, and an empty DataFrame, when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from saleyard.llm.decontamination import remove_leaks
from saleyard.llm.packing import assemble_sequences, pack_documents
from saleyard.llm.pii.model import default_model
from saleyard.llm.pii.redaction import redact
from saleyard.llm.quality import filter_by_quality
from saleyard.llm.queries import corpus_rules, corpus_table
from saleyard.llm.simhash import drop_near_duplicates
from saleyard.llm.tokenizer import Tokenizer
from saleyard.session import repartition_small_scan
from saleyard.sources import outputs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated on the labels in ``sf_dir``."""
    docs = repartition_small_scan(docs)
    return filter_by_quality(docs, corpus_rules(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the ``benchmark`` table in ``sf_dir`` from the documents."""
    return _update_char_counts(
        remove_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders that identify the entity type."""
    return _update_char_counts(redact(docs, default_model(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document segment."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output under ``out_dir`` for the next to read.

    Returns the packing plan. If ``out_dir`` is set, the plan is also applied to the cleaned texts
    and the token ids are written to ``sequences``.
    """
    result = corpus_table(spark, sf_dir)
    base_dir = outputs.output_dir(spark, out_dir)
    for name, stage in STAGES:
        docs = result
        result = outputs.overwrite_table(
            stage(spark, docs, sf_dir), f"{base_dir}/{name}"
        )
    if out_dir:
        outputs.overwrite_table(
            assemble_sequences(docs, result, Tokenizer.load()), f"{out_dir}/sequences"
        )
    return result


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
