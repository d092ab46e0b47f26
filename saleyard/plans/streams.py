"""Streaming jobs.

Each job monitors ``landing_dir`` for new files. If it is not set, the job replays its stored input
table in micro-batches, which backfills a new deployment. A job stops once all available data is
processed, unless ``every`` sets a trigger interval, and resumes from ``out_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from saleyard.operators import requests
from saleyard.plans.training import load_or_train_price_model
from saleyard.sources import outputs, text_files
from saleyard.sources.tables import read_table
from saleyard.sources.term_lists import read_breed_names, read_breeds, read_words
from saleyard.streaming import arrivals, ingest, scoring, upkeep
from saleyard.streaming.delivery import StreamSink


def stream_new_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit new ad ids from a stream of search pages, deduplicating across restarts.

    The ``seen_ids`` table provides the initial state. Each ad is attributed to a search from the
    first micro-batch that lists it. Returns all ids emitted so far.
    """
    sink = _create_sink(spark, out_dir, "stream_new_ids", every)
    pages = _read_input_stream(spark, data_dir, "listing_pages", landing_dir, sink)
    return ingest.emit_new_ids(pages, read_table(spark, data_dir, "seen_ids"), sink)


def stream_extract_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse a stream of ad pages into an ads table, quarantining pages that fail to parse.

    Returns the union of both tables, with one row per fetch even if it is redelivered. The
    ``outcome`` column is "ad" or the quarantine reason.
    """
    sink = _create_sink(spark, out_dir, "stream_extract_ads", every)
    pages = _read_input_stream(spark, data_dir, "ad_pages", landing_dir, sink)
    ads, quarantine = ingest.extract_pages(pages, sink)
    parsed = ads.withColumns({"ad_id": col("id"), "outcome": lit("ad")})
    failed = quarantine.withColumnRenamed("reason", "outcome")
    return parsed.unionByName(failed, allowMissingColumns=True).select(
        "fetch_id", "ad_id", "outcome", "breed", "price", "age", "height", "sold"
    )


def stream_csv_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each incoming CSV batch file exactly once and return the load log.

    The log has one row per file, with counts of loaded, malformed, shell and usable records. A copy
    with a different name is treated as a new file.
    """
    sink = _create_sink(spark, out_dir, "stream_csv_batches", every)
    if landing_dir:
        files = text_files.stream_files(
            spark, landing_dir, "*.csv", arrivals.FILES_PER_TRIGGER
        )
    else:
        archive = read_table(spark, data_dir, "csv_files")
        replay_dir = text_files.unpack(archive, sink.table("replay"), ".csv")
        files_per_trigger = arrivals.replay_files_per_trigger(archive.count())
        files = text_files.restore_file_names(
            text_files.stream_files(spark, replay_dir, "*.csv", files_per_trigger)
        )
    return ingest.load_csv_files(files, sink)


def stream_model_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the model frame from a stream of ads, handling late-arriving versions.

    After each micro-batch, the stored table matches the output of ``model_frame`` for all rows
    received so far, so it can be used for training at any time.
    """
    sink = _create_sink(spark, out_dir, "stream_model_frame", every)
    ads = _read_input_stream(spark, data_dir, "scraped_ads", landing_dir, sink)
    return upkeep.maintain_model_frame(ads, read_breeds(spark, data_dir), sink)


def stream_breed_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts and price statistics per breed from a stream of ads.

    Returns one row per cleaned breed. Every scrape of an ad is counted, but redelivered rows are
    ignored.
    """
    sink = _create_sink(spark, out_dir, "stream_breed_counts", every)
    ads = _read_input_stream(spark, data_dir, "scraped_ads", landing_dir, sink)
    return upkeep.maintain_breed_summary(ads, read_breeds(spark, data_dir), sink)


def stream_score_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Clean a stream of ads and score it with the saved model, flagging unusable rows.

    Returns one row per ``row_no``. The status is "unclean" if cleaning drops the row, "filtered" if
    it is implausible, "unseen" if it has a category unknown to the model, and "scored" otherwise.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    sink = _create_sink(spark, out_dir, "stream_score_ads", every)
    ads = _read_input_stream(spark, data_dir, "scraped_ads", landing_dir, sink)
    return scoring.score_ads(ads, read_breeds(spark, data_dir), model, sink)


def stream_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate incoming price requests and score them with the saved model, exactly once each.

    Returns one row per request, with the ``quote_requests`` result or a rejection status.
    Invalid requests never fail the stream.
    """
    model = load_or_train_price_model(spark, data_dir, out_dir, model_dir)
    sink = _create_sink(spark, out_dir, "stream_quotes", every)
    raw_requests = _read_input_stream(
        spark, data_dir, "price_requests", landing_dir, sink
    )
    breed_names = read_breed_names(spark, data_dir)
    words = read_words(spark, data_dir)
    validated = requests.validate_requests(raw_requests, breed_names, words)
    return scoring.answer_requests(validated, model, sink)


def _create_sink(
    spark: SparkSession, out_dir: str | None, job: str, every: str | None
) -> StreamSink:
    return StreamSink(f"{outputs.output_dir(spark, out_dir)}/{job}", every)


def _read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str | None,
    delivery: StreamSink,
) -> DataFrame:
    if landing_dir:
        return arrivals.stream_table(spark, landing_dir, table)
    return arrivals.replay_table(spark, data_dir, table, delivery.table("replay"))
