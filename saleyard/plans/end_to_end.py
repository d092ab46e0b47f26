"""End-to-end pipelines that each run several jobs from a single entry point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, log10, when

from saleyard.functions import statistics
from saleyard.models.boosting import Boosting
from saleyard.models.quoting import with_estimates
from saleyard.models.tree_model import AD_FEATURES, fit_model, read_model
from saleyard.operators import cleaning
from saleyard.operators.joins import lookup_join
from saleyard.operators.splits import TEST, hash_split, training_rows
from saleyard.plans import inputs
from saleyard.plans.crawling import collect_new_ids
from saleyard.plans.preparing import clean_all_sources, read_cleaned, write_cleaned
from saleyard.plans.scraping import (
    AD_KEYS,
    plan_batches,
    read_extracted_ads,
    write_batches,
    write_extraction,
)
from saleyard.plans.serving import write_responses
from saleyard.session import materialize, run_concurrently, repartition_small_scan
from saleyard.sources import batch_store, outputs
from saleyard.sources.tables import fingerprint, read_table
from saleyard.sources.term_lists import read_breeds, read_words


def listings_to_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_size: int = 1000,
    batches_per_commit: int = 100,
) -> DataFrame:
    """Ingest ads incrementally: collect new ids from search pages and write their ads in batches.

    Returns one row per ad stored by any run in ``out_dir``. ``outcome`` is "ad", or the reason the
    row is only a placeholder. Any downloaded page for an ad is eligible, regardless of which search
    fetched it. Batches are planned from the saved id lists, so a restart picks up all ids that are
    marked as seen but not yet stored.
    """
    output_root = outputs.output_dir(spark, out_dir)
    batches_path = f"{output_root}/batches"
    new_ids = collect_new_ids(spark, data_dir, out_dir=output_root)
    listed_ids = outputs.read_parts(spark, f"{output_root}/id_lists", new_ids.schema)
    batch_plan = plan_batches(
        listed_ids.select(*AD_KEYS).distinct(), batches_path, batch_size
    )
    pages = repartition_small_scan(read_table(spark, data_dir, "ad_pages")).drop(
        "search_key"
    )
    matched_pages = lookup_join(pages, batch_plan.select(*AD_KEYS), ["ad_id"], "inner")
    write_batches(
        batch_plan, matched_pages, batches_path, batch_size * batches_per_commit
    )

    saved_ads = batch_store.read_batches(spark, batches_path).withColumnRenamed(
        "src_id", "ad_id"
    )
    return saved_ads.join(
        batch_store.read_bad_ids(spark, batches_path), AD_KEYS, "left"
    ).select(
        "ad_id",
        "search_key",
        col("batch_id").alias("batch_start"),
        coalesce("reason", lit("ad")).alias("outcome"),
        col("row_no").alias("fetch_id"),
        *("breed", "price", "age", "height", "sold"),
    )


def sources_to_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sources: Sequence[str] = cleaning.ORIGINS,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Clean and combine any of the three sources, evaluate a price model, and save a final model.

    Returns one row per ad in the combined frame from ``clean_all_sources``. An evaluation model is
    fitted on the training ads to produce ``test_estimate`` for the test ads, and its R2 is reported.
    The final model is fitted on all ads, saved as ``price_model``, and produces ``estimate``. A
    rerun recomputes everything.
    """
    output_root = outputs.output_dir(spark, out_dir)
    clean_all_sources(spark, data_dir, out_dir=output_root, sources=sources)
    model_frame = hash_split(outputs.load(spark, f"{output_root}/model_frame"), "id")
    eval_model, final_model = run_concurrently(
        spark,
        lambda ads: fit_model(ads, AD_FEATURES, settings),
        [training_rows(model_frame), model_frame],
    )
    saved_model = read_model(spark, final_model.save(f"{output_root}/price_model"))

    test_estimate = when(col("subset") == TEST, col("estimate")).alias("test_estimate")
    eval_scored = with_estimates(eval_model, model_frame).select(
        *model_frame.columns, test_estimate
    )
    columns = ("id", "origin", "subset", "price", "test_estimate", "estimate")
    scored = outputs.overwrite_table(
        with_estimates(saved_model, eval_scored).select(*columns),
        f"{output_root}/source_estimates",
    )
    r2 = statistics.r2(log10("test_estimate"), log10("price")).alias("r2")
    test_metrics = scored.dropna(subset="test_estimate").agg(
        count("*").alias("n_ads"), r2
    )
    outputs.report_metrics(test_metrics, f"{output_root}/trial_report")
    return scored


def pages_to_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Extract and clean ads from pages, train a model on them, and respond to all price requests.

    Each stage reads the previous stage's output under ``stages``. A rerun with the same ``out_dir``
    resumes at the first stage that is missing or whose input tables or settings have changed, so
    new requests are served without retraining.
    """
    stages_dir = f"{outputs.output_dir(spark, out_dir)}/stages"
    stage_paths = {}

    def extract(stage_dir: str) -> None:
        write_extraction(inputs.load_parsed_pages(spark, data_dir), stage_dir)

    def clean(stage_dir: str) -> None:
        ads = read_extracted_ads(spark, stage_paths[extract]).withColumnRenamed(
            "fetch_id", "row_no"
        )
        write_cleaned(
            ads, read_breeds(spark, data_dir), read_words(spark, data_dir), stage_dir
        )

    def train(stage_dir: str) -> None:
        ads = cleaning.model_ads(read_cleaned(spark, stage_paths[clean]))
        model_frame = materialize(ads.select(*cleaning.MODEL_FRAME_COLUMNS))
        fit_model(model_frame, AD_FEATURES, settings).write(stage_dir)

    def quote(stage_dir: str) -> None:
        model = read_model(spark, stage_paths[train])
        write_responses(
            model, inputs.load_validated_requests(spark, data_dir), stage_dir
        )

    stage_inputs = {
        extract: fingerprint(spark, data_dir, ["ad_pages"]),
        clean: fingerprint(spark, data_dir, ["breeds", "breed_groups", "word_lists"]),
        train: settings,
        quote: fingerprint(spark, data_dir, ["price_requests"]),
    }
    cumulative_fingerprint = ""
    for stage, stage_input in stage_inputs.items():
        cumulative_fingerprint += f"{stage_input};"
        stage_paths[stage] = outputs.refresh_if_stale(
            spark, f"{stages_dir}/{stage.__name__}", stage, cumulative_fingerprint
        )

    quotes, rejects = (
        spark.read.parquet(f"{stage_paths[quote]}/{name}")
        for name in ("quotes", "rejects")
    )
    n_ads = lit(read_model(spark, stage_paths[train]).n_rows).cast("bigint")
    return quotes.unionByName(rejects, allowMissingColumns=True).select(
        "request_id", "status", n_ads.alias("n_training_ads"), "estimate", "verdict"
    )
