"""Loaders for common job inputs, and helpers for the shared artifact workspace."""

import json
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleyard.operators import cleaning, extraction, requests
from saleyard.operators.splits import hash_split
from saleyard.session import materialize, shared_dir, repartition_small_scan
from saleyard.sources import outputs
from saleyard.sources.tables import fingerprint, read_table
from saleyard.sources.term_lists import read_breed_names, read_breeds, read_words

logger = logging.getLogger(__name__)

AD_TABLES = ("scraped_ads", "breeds", "breed_groups")
AD_AND_WORD_TABLES = (*AD_TABLES, "word_lists")

# ``sold`` is not a model feature; it identifies which ads are still available as deals.
STORED_FRAME_COLUMNS = (*cleaning.MODEL_FRAME_COLUMNS, "sold")


class StaleFrame(RuntimeError):
    """Raised when a saved model frame no longer matches its source tables."""


def resolve_workspace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tables: Sequence[str] = AD_TABLES,
) -> str:
    """Return the directory where jobs publish models and estimates for downstream jobs.

    Without ``out_dir``, use an application-scoped directory keyed by the input tables' file
    fingerprint, so a model is never accidentally applied to different data.
    """
    if out_dir:
        return out_dir
    return f"{shared_dir(spark)}/workspace-{fingerprint(spark, data_dir, tables) % 2**64:x}"


def source_fingerprint(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    tables: Sequence[str] = AD_TABLES,
) -> str:
    """Return a fingerprint of a model job's input files and saved model frame version, if any."""
    version_path = workspace and outputs.find_latest_version(
        spark, f"{workspace}/model_frame"
    )
    return f"{fingerprint(spark, data_dir, tables)} {posixpath.basename(version_path or '')}"


def ensure_artifact(
    job: Callable,
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    name: str,
    tables: Sequence[str] = AD_TABLES,
) -> str:
    """Return a workspace artifact's path, running ``job`` first if it is missing or stale.

    An artifact is stale if it records a fingerprint that differs from :func:`source_fingerprint`.
    """
    path = f"{workspace}/{name}"
    version_path = outputs.find_latest_version(spark, path)
    saved_fingerprint = version_path and outputs.read_source_fingerprint(
        spark, version_path
    )
    if not version_path or (
        saved_fingerprint
        and saved_fingerprint != source_fingerprint(spark, data_dir, workspace, tables)
    ):
        logger.info("there is no current %s, so %s runs first", path, job.__name__)
        job(spark, data_dir, out_dir=workspace)
    return path


def load_cleaned_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the valid rows from the stored batches."""
    return cleaning.clean(
        read_table(spark, data_dir, "scraped_ads"), read_breeds(spark, data_dir)
    )


def model_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, plausible ads. Columns not used downstream are pruned from the scan."""
    return cleaning.model_ads(load_cleaned_ads(spark, data_dir))


def write_model_frame(
    ads: DataFrame, data_dir: str, workspace: str, tables: Sequence[str]
) -> DataFrame:
    """Publish the ads as the workspace's ``model_frame``, recording the source fingerprint."""
    lineage = [list(tables), fingerprint(ads.sparkSession, data_dir, tables)]
    return outputs.overwrite_table(
        ads, f"{workspace}/model_frame", source=json.dumps(lineage)
    )


def load_model_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Load ``model_frame`` from ``out_dir``, or compute it from the stored ads if none is saved.

    Raises :class:`StaleFrame` if the saved frame's source tables have changed.
    """
    version_path = out_dir and outputs.find_latest_version(
        spark, f"{out_dir}/model_frame"
    )
    if not version_path:
        return model_ads(spark, data_dir).select(*STORED_FRAME_COLUMNS)
    if lineage := outputs.read_source_fingerprint(spark, version_path):
        tables, saved_fingerprint = json.loads(lineage)
        if saved_fingerprint != fingerprint(spark, data_dir, tables):
            raise StaleFrame(
                f"{version_path} was made from other data; run its job again"
            )
    return spark.read.parquet(version_path).select(*STORED_FRAME_COLUMNS)


def load_skill_frame(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the stored ads' checkpointed model frame with skill flags, and a skill-to-flag map."""
    flag_by_skill = cleaning.skill_flag_names(read_words(spark, data_dir))
    ads = cleaning.with_flags(
        model_ads(spark, data_dir), col("skills").contains, flag_by_skill
    )
    return (
        materialize(ads.select(*cleaning.MODEL_FRAME_COLUMNS, *flag_by_skill.values())),
        flag_by_skill,
    )


def load_page_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, plausible ads from downloaded pages, using ``fetch_id`` as ``row_no``."""
    extracted = extraction.readable_ads(load_parsed_pages(spark, data_dir))
    ads = extracted.withColumnRenamed("fetch_id", "row_no")
    return cleaning.model_ads(cleaning.clean(ads, read_breeds(spark, data_dir)))


def load_split_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None, n_folds: int = 3
) -> DataFrame:
    """Return :func:`load_model_frame` with ``subset`` and ``fold``, checkpointed for reuse."""
    return materialize(
        hash_split(load_model_frame(spark, data_dir, out_dir), "id", n_folds=n_folds)
    )


def load_parsed_pages(
    spark: SparkSession,
    data_dir: str,
    layout: extraction.PageLayout = extraction.PageLayout(),
) -> DataFrame:
    """Parse and deduplicate downloaded ad pages. Each row holds an ad or a failure reason."""
    pages = repartition_small_scan(read_table(spark, data_dir, "ad_pages"))
    return extraction.deduplicate_fetches(extraction.parse_pages(pages, layout))


def load_validated_requests(
    spark: SparkSession, data_dir: str, form: requests.Form = requests.Form()
) -> DataFrame:
    """Load deduplicated price requests with typed fields and a validation status."""
    raw_requests = (
        read_table(spark, data_dir, "price_requests").drop("requested_at").distinct()
    )
    breed_names = read_breed_names(spark, data_dir)
    word_lists = read_words(spark, data_dir)
    return requests.validate_requests(raw_requests, breed_names, word_lists, form)
