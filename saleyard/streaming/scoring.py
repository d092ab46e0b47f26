"""Score streams of ads and price requests with a previously saved model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saleyard.models import quoting
from saleyard.models.tree_model import TreeModel
from saleyard.sources.term_lists import Breeds
from saleyard.streaming.arrivals import deduplicate_stream
from saleyard.streaming.delivery import StreamSink


def score_ads(
    ads_df: DataFrame, breeds: Breeds, model: TreeModel, sink: StreamSink
) -> DataFrame:
    """Append each ``row_no`` once to ``scored`` or ``set_aside``, and return their union."""
    screened_df = deduplicate_stream(quoting.screen_ads(ads_df, breeds), "row_no")
    is_scored = col("status") == quoting.SCORED
    transforms = {
        "scored": lambda df: df.filter(is_scored),
        "set_aside": lambda df: df.filter(~is_scored).drop("estimate", "verdict"),
    }
    tables = sink.route(screened_df, transforms, partial(quoting.appraise_ads, model))
    return tables["scored"].unionByName(tables["set_aside"], allowMissingColumns=True)


def answer_requests(
    validated_df: DataFrame, model: TreeModel, sink: StreamSink
) -> DataFrame:
    """Append each request once to ``quotes`` or ``rejects``, and return their union."""
    deduped_df = deduplicate_stream(validated_df, "request_id")
    transforms = {"quotes": quoting.quotes_of, "rejects": quoting.rejects_of}
    tables = sink.route(deduped_df, transforms, partial(quoting.answer_requests, model))
    return tables["quotes"].unionByName(
        tables["rejects"].drop("raw"), allowMissingColumns=True
    )
