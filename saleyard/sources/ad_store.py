"""Ad table with one row per ad, partitioned as ``part=N/outcome=...``.

Populated rows are immutable, so a merge does not rewrite the table. It appends one part containing
the new rows and the remaining shell (placeholder) rows. The current table consists of the populated
rows from all parts and the shell rows from the latest part.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleyard.sources import outputs
from saleyard.sources.schemas import AD_FIELDS, Schema, check_schema, to_ddl

SHELL = "shell"
STORED_ADS_SCHEMA: Schema = {"ad_id": "bigint", "outcome": "string", **AD_FIELDS}


def append_part(df: DataFrame, path: str, part: int) -> None:
    """Append a part containing the newly populated rows and all remaining shell rows."""
    outputs.append_idempotent(
        check_schema(df, STORED_ADS_SCHEMA), path, part, partition_by=["outcome"]
    )


def read_ads(spark: SparkSession, path: str) -> DataFrame:
    """Read the table as of its latest part."""
    latest_part = outputs.next_part_number(spark, path) - 1
    parts = spark.read.schema(to_ddl(STORED_ADS_SCHEMA | {"part": "int"})).parquet(path)
    still_valid = (col("part") < latest_part) & (col("outcome") != SHELL)
    return parts.filter(still_valid | (col("part") == latest_part)).select(
        *STORED_ADS_SCHEMA
    )
