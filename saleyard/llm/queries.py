"""Corpus jobs, each of which applies one operator to a data directory.

The directory contains the ``documents``, ``benchmark`` and ``labels`` tables or, for the last two
jobs, raw token files or crawl archives. Jobs that train a model save it under ``out_dir`` if set.
If ``model_dir`` is set, they load a saved model instead of training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from saleyard.llm import masked_lm, toxicity
from saleyard.llm.decontamination import SearchConfig, find_leaks
from saleyard.llm.derivatives import write_derivatives
from saleyard.llm.files import list_files
from saleyard.llm.packing import (
    LENGTHS,
    assemble_sequences,
    pack_documents,
    training_costs,
)
from saleyard.llm.pii.model import SpanModel, default_model
from saleyard.llm.pii.redaction import find_pii
from saleyard.llm.quality import (
    QualityRules,
    calibrate_bands,
    fit_bands,
    evaluate_quality,
)
from saleyard.llm.sharding import shard_manifest, write_shards
from saleyard.llm.simhash import SimHashConfig, near_duplicate_groups
from saleyard.llm.token_counts import count_tokens
from saleyard.llm.tokenizer import Tokenizer
from saleyard.llm.warc import read_warc
from saleyard.session import repartition_small_scan
from saleyard.sources import outputs
from saleyard.sources.tables import local_table, table_path


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def corpus_rules(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    rules: QualityRules = QualityRules(),
) -> QualityRules:
    """Return quality rules for ``docs``, calibrated on any ``quality`` labels in ``data_dir``."""
    if not outputs.exists(spark, table_path(data_dir, "labels")):
        return rules
    labels = corpus_table(spark, data_dir, "labels")
    return (
        calibrate_bands(docs, labels, rules) if "quality" in labels.columns else rules
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    lengths: Sequence[int] = LENGTHS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return a packing plan mapping each document segment to its position in a training sequence.

    If ``out_dir`` is set, also assemble the sequences and write their token ids to ``sequences``.
    """
    docs = _read_texts(spark, data_dir)
    tokenizer = Tokenizer.load(vocabulary)
    plan = pack_documents(docs, tokenizer, training_costs(lengths))
    if out_dir:
        outputs.overwrite_table(
            assemble_sequences(docs, plan, tokenizer), f"{out_dir}/sequences"
        )
    return plan


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    training: toxicity.Training = toxicity.Training(),
    toxic_from: float = 0.3,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels from training.

    The model is saved as ``toxicity_model``. Labels are not required when using a saved model.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_texts(spark, data_dir)
    if model_dir:
        scores = toxicity.ToxicityModel.load(spark, model_dir).score(docs)
    else:
        train_labels = corpus_table(spark, data_dir, "labels").filter(~is_held_out)
        model_path = out_dir and f"{out_dir}/toxicity_model"
        scores = toxicity.score_toxicity(
            docs, train_labels, training, model_path=model_path
        )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxic_from).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def shard_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    n_shards: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    If ``out_dir`` is set, also write the documents to ``shards``.
    """
    docs = corpus_table(spark, data_dir)
    if out_dir:
        write_shards(docs, f"{out_dir}/shards", n_shards)
    return shard_manifest(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the strict spans.

    The model is saved as ``span_model``.
    """
    model = SpanModel.load(spark, model_dir) if model_dir else default_model(spark)
    if out_dir and not model_dir:
        model.save(spark, f"{out_dir}/span_model")

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_pii(corpus_table(spark, data_dir), model).select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QualityRules = QualityRules(),
    trusted_dir: str | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules.

    The compression bands are first fitted to the documents in ``trusted_dir`` if set, or else to
    the documents labelled high quality. If neither is available, ``rules`` is applied unchanged.
    """
    docs = _read_texts(spark, data_dir)
    if trusted_dir:
        return evaluate_quality(docs, fit_bands(_read_texts(spark, trusted_dir), rules))
    return evaluate_quality(docs, corpus_rules(spark, docs, data_dir, rules))


def pseudo_likelihoods(
    spark: SparkSession,
    data_dir: str,
    *,
    training: masked_lm.TrainingConfig = masked_lm.TrainingConfig(),
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the masked language model on all documents, then score each document.

    The model is saved as ``language_model``.
    """
    docs = _read_texts(spark, data_dir)
    if model_dir:
        return masked_lm.MaskedModel.load(spark, model_dir).score(docs)
    model = masked_lm.train_masked_model(docs, training)
    if out_dir:
        model.save(spark, f"{out_dir}/language_model")
    return model.score(docs)


def near_duplicates(
    spark: SparkSession, data_dir: str, *, method: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir), method)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and spans."""
    leaks = find_leaks(
        _read_texts(spark, data_dir), corpus_table(spark, data_dir, "benchmark"), search
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def token_file_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: int = 50256,
    dtype: str = "<u2",
    pattern: str = "*.bin",
) -> DataFrame:
    """Count tokens per document in a directory of flat token files."""
    return count_tokens(list_files(spark, data_dir, pattern), separator, dtype)


def archive_derivatives(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pattern: str = "*.warc*",
) -> DataFrame:
    """Write metadata and text files for a directory of WARC files and return the output paths."""
    records = read_warc(list_files(spark, data_dir, pattern))
    output_dirs = write_derivatives(records, outputs.output_dir(spark, out_dir))
    return local_table(spark, output_dirs.items(), "warc_type string, folder string")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        corpus_table(spark, data_dir).select("doc_id", "text")
    )
