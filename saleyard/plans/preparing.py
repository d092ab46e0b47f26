"""Jobs that clean the stored ads and prepare them for modelling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from saleyard.functions.normalize import DEFAULT_GENDER
from saleyard.models.tree_model import AD_FEATURES
from saleyard.operators import cleaning, encoding, extraction, merging, splits
from saleyard.operators.cleaning import PlausibilityBounds
from saleyard.plans import inputs
from saleyard.session import materialize, small_batches, repartition_small_scan
from saleyard.sources import csv_batches, outputs
from saleyard.sources.batch_store import read_ad_batches
from saleyard.sources.tables import read_table, table_path
from saleyard.sources.term_lists import (
    Breeds,
    WordLists,
    read_breed_names,
    read_breeds,
    read_words,
)

ENCODED_FEATURES = ("age", "gender_code", "inches", "color_code", "breed_code")

# Maps each ad origin to its input table.
SOURCE_TABLES = dict(zip(cleaning.ORIGINS, ("scraped_ads", "csv_files", "ad_pages")))


def clean_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches_dir: str | None = None,
    exact_skills: bool = False,
) -> DataFrame:
    """Clean a directory of stored batches (default ``scraped_ads``) into the ``cleaned`` dataset.

    Rows missing an id, price or age are dropped. Height, breed, gender and text are normalized,
    and keywords and skills are flagged. Duplicates are retained. A rerun overwrites the entire
    dataset.
    """
    ads = repartition_small_scan(
        read_ad_batches(spark, batches_dir or table_path(data_dir, "scraped_ads"))
    )
    breeds = read_breeds(spark, data_dir)
    word_lists = read_words(spark, data_dir)
    cleaned_dir = outputs.replace(
        spark,
        f"{outputs.output_dir(spark, out_dir)}/cleaned",
        lambda staging_dir: write_cleaned(
            ads, breeds, word_lists, staging_dir, exact_skills
        ),
    )
    return read_cleaned(spark, cleaned_dir).select(*cleaning.CLEAN_COLUMNS)


def clean_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sources: Sequence[str] = cleaning.ORIGINS,
    bounds: PlausibilityBounds = PlausibilityBounds(),
) -> DataFrame:
    """Union and clean stored batches, CSV batches and raw pages, keeping each ad's first version.

    ``sources`` selects from "stored", "csv" and "pages", which take precedence in that order. Their
    rows are ordered by ``row_no``, by file name and record number, and by ``fetch_id``,
    respectively; that number becomes ``source_no``. Gender defaults to gelding for files with no
    gender column. Returns one row per ad, with the origin of its first valid row and an
    ``in_model`` flag indicating whether that row passes the plausibility checks.

    The ``cleaned`` dataset is fully overwritten and includes the quarantine tables. Plausible ads
    are written to ``model_frame``, the input for downstream jobs with the same ``out_dir``.
    """
    if not sources or not set(sources) <= set(SOURCE_TABLES):
        raise ValueError(f"sources must be one or more of {', '.join(SOURCE_TABLES)}")
    output_root = outputs.output_dir(spark, out_dir)
    breeds = read_breeds(spark, data_dir)
    word_lists = read_words(spark, data_dir)
    lineage_cols = (*cleaning.ORIGIN_COLUMNS, col("row_no").alias("source_no"))
    detail_cols = ("len_desc", "keyword_hits", "skill_hits")

    def write_dataset(staging_dir: str) -> None:
        ads_by_origin = {
            name: _load_source(spark, data_dir, name, staging_dir)
            for name in set(sources)
        }
        write_cleaned(
            merging.union_sources(ads_by_origin), breeds, word_lists, staging_dir
        )
        deduplicated = cleaning.fill_missing_color(
            cleaning.first_versions(read_cleaned(spark, staging_dir))
        )
        in_model = cleaning.is_plausible(bounds).eqNullSafe(True).alias("in_model")
        ads = deduplicated.select(
            *lineage_cols, *inputs.STORED_FRAME_COLUMNS, *detail_cols, in_model
        )
        ads.write.parquet(f"{staging_dir}/first_versions")

    cleaned_dir = outputs.replace(spark, f"{output_root}/cleaned", write_dataset)
    ads = spark.read.parquet(f"{cleaned_dir}/first_versions")
    tables = sorted(
        {"breeds", "breed_groups", *(SOURCE_TABLES[name] for name in sources)}
    )
    inputs.write_model_frame(
        ads.filter("in_model").drop(*detail_cols, "in_model"),
        data_dir,
        output_root,
        tables,
    )
    value_cols = (
        name for name in cleaning.MODEL_FRAME_COLUMNS if name not in ("id", "row_no")
    )
    return ads.select("id", *lineage_cols, *value_cols, *detail_cols, "in_model")


def clean_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: PlausibilityBounds = PlausibilityBounds(),
) -> DataFrame:
    """Count the rows remaining after each cleaning step from stored batches to model frame.

    Returns one row per step, in order, with remaining and dropped row counts. A sudden drop at one
    step indicates which field the crawler has started parsing incorrectly.
    """
    breeds = Breeds(read_breed_names(spark, data_dir))
    return cleaning.compute_funnel(
        read_table(spark, data_dir, "scraped_ads"), breeds, bounds
    )


def model_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bounds: PlausibilityBounds = PlausibilityBounds(),
) -> DataFrame:
    """Deduplicate the stored ads, drop implausible ones and write the ``model_frame`` table.

    Only an ad's first valid row is considered, with no fallback to later rows. Price model jobs
    with the same ``out_dir`` read this table and therefore inherit its bounds.
    """
    ads = cleaning.model_ads(inputs.load_cleaned_ads(spark, data_dir), bounds)
    model_df = ads.select(*inputs.STORED_FRAME_COLUMNS)
    output_root = outputs.output_dir(spark, out_dir)
    saved_df = inputs.write_model_frame(
        model_df, data_dir, output_root, inputs.AD_TABLES
    )
    return saved_df.select(*cleaning.MODEL_FRAME_COLUMNS)


def encode_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the model ads' categorical features alphabetically, reusing saved vocabularies.

    Returns one row per ad. Saved vocabularies are immutable, so codes are stable across runs.
    Unseen values get a null code.
    """
    ads = inputs.load_model_frame(spark, data_dir, out_dir)
    model_df = materialize(ads.select("id", *AD_FEATURES.names, "logprice"))
    vocabulary = get_or_create_vocabulary(model_df, outputs.output_dir(spark, out_dir))
    return with_category_codes(model_df, vocabulary).select(
        "id", *ENCODED_FEATURES, "logprice"
    )


def split_ads(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.1, n_folds: int = 3
) -> DataFrame:
    """Deterministically assign each model ad to the training or test set and to a fold.

    Assignments are based on a hash of the ad id, so they stay stable as the data grows and results
    are comparable across runs. Split proportions are approximate.
    """
    ads = inputs.model_ads(spark, data_dir).select("id")
    return splits.hash_split(ads, "id", test_share, n_folds)


def shuffle_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_share: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Shuffle the model ads into an exact train/test split and write them partitioned by subset.

    Returns one row per ad, with its 1-based position in an order that depends only on the ids and
    ``seed``. The first positions form the test set.
    """
    shuffled = splits.shuffle_split(
        inputs.load_model_frame(spark, data_dir, out_dir), "id", test_share, seed
    )
    path = f"{outputs.output_dir(spark, out_dir)}/shuffled_ads"
    return outputs.overwrite_table(shuffled, path, ["subset"]).select(
        "id", "pos", "subset", "price"
    )


def contiguous_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 3
) -> DataFrame:
    """Split the model ads, in load order, into contiguous folds of nearly equal size.

    Returns one row per ad, with its 0-based position and fold. Unlike random folds, these test
    whether a model generalizes from one part of the crawl to another.
    """
    ads = inputs.model_ads(spark, data_dir).select("id", "row_no")
    return splits.assign_contiguous_folds(ads, "row_no", n_folds).drop("row_no")


def write_cleaned(
    ads: DataFrame,
    breeds: Breeds,
    word_lists: WordLists,
    folder: str,
    exact_skills: bool = False,
) -> None:
    """Clean the ads and write ``table`` (Parquet), ``csv`` and ``row_counts`` to a new directory.

    Both formats have a 0/1 column per keyword (``kw_...``) and per skill (``sk_...``).
    """
    spark = ads.sparkSession
    cleaned = cleaning.with_term_matches(
        cleaning.clean(ads, breeds), word_lists, exact_skills
    )
    origin_cols = [name for name in cleaning.ORIGIN_COLUMNS if name in ads.columns]
    flagged = cleaned.select(*origin_cols, *cleaning.CLEAN_COLUMNS)
    for hits_col, flag_names in (
        ("keyword_hits", cleaning.keyword_flag_names(word_lists)),
        ("skill_hits", cleaning.skill_flag_names(word_lists)),
    ):
        flagged = cleaning.with_flags(
            flagged, partial(array_contains, hits_col), flag_names
        )
    flagged.write.parquet(f"{folder}/table")
    serialized = csv_batches.serialize_csv_columns(read_cleaned(spark, folder))
    serialized.write.csv(f"{folder}/csv", header=True, **outputs.CSV_DIALECT)
    outputs.report_metrics(
        cleaning.count_rows_after_filters(ads), f"{folder}/row_counts"
    )


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet table written by :func:`write_cleaned`."""
    return spark.read.parquet(f"{folder}/table")


def get_or_create_vocabulary(df: DataFrame, folder: str) -> DataFrame:
    """Load the per-feature ``vocabularies`` in ``folder``, building them from ``df`` if missing."""
    spark = df.sparkSession

    def write_vocabulary(staging_dir: str) -> None:
        vocabulary = encoding.build_vocabulary(df, AD_FEATURES.categories)
        vocabulary.write.partitionBy("feature").parquet(staging_dir)

    path = outputs.publish(spark, f"{folder}/vocabularies", write_vocabulary)
    return spark.read.schema(encoding.VOCABULARY_SCHEMA).parquet(path)


def with_category_codes(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``gender_code``, ``color_code`` and ``breed_code``."""
    codes = vocabulary.withColumn("code", col("code").cast("int"))
    return encoding.encode(df, codes, AD_FEATURES.categories)


def _load_source(
    spark: SparkSession, data_dir: str, origin: str, folder: str
) -> DataFrame:
    """Load ads with their source position as ``row_no``; quarantine bad records in ``folder``."""
    source_df = repartition_small_scan(
        read_table(spark, data_dir, SOURCE_TABLES[origin])
    )
    if origin == "csv":
        parsed = materialize(
            csv_batches.parse_batches(source_df, {"gender": DEFAULT_GENDER})
        )
        csv_batches.malformed_records(parsed).write.parquet(f"{folder}/csv_quarantine")
        return csv_batches.loaded_records(parsed).withColumnRenamed(
            "record_no", "row_no"
        )
    if origin == "pages":
        with small_batches(source_df.sparkSession):
            parsed = materialize(
                extraction.deduplicate_fetches(extraction.parse_pages(source_df))
            )
        extraction.quarantined_pages(parsed).write.parquet(f"{folder}/page_quarantine")
        return extraction.readable_ads(parsed).withColumnRenamed("fetch_id", "row_no")
    return source_df
