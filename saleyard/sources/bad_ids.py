"""Parser for the text files listing ads that earlier crawls failed to read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, regexp_extract, split, when

from saleyard.functions.strings import AD_ID, cast_if_matches, strip

_FILE_NAME_PATTERN = r"(?s)\A(.*)BadIds([0-9]{1,18})To([0-9]{1,18})\.txt\z"


def parse_bad_ids(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into a row with an ``ad_id``, or else its text as ``reason``.

    The search key and batch range come from the file name if it matches the expected pattern.
    """
    search_key, batch_from, batch_to = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    with_metadata = files.withColumns(
        {
            "search_key": when(search_key != "", search_key),
            "batch_from": batch_from.try_cast("bigint"),
            "batch_to": batch_to.try_cast("bigint"),
        }
    )
    lines = with_metadata.select(
        "*", posexplode(split("body", "\n")).alias("index", "line")
    )
    text = strip(col("line"))
    return (
        lines.filter(text != "")
        .withColumn("ad_id", cast_if_matches(text, AD_ID, "bigint"))
        .select(
            "file_name",
            (col("index") + 1).cast("bigint").alias("line_no"),
            "search_key",
            "batch_from",
            "batch_to",
            "ad_id",
            when(col("ad_id").isNull(), text).alias("reason"),
        )
    )
