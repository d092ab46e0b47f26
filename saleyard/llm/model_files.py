"""Save and load fitted models for reuse on later batches of documents.

A model is a versioned output: small fields are stored as JSON, and data that grows with the corpus
as Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession

from saleyard.sources import outputs


def save_fields(
    spark: SparkSession, path: str, fields: dict, **tables: DataFrame
) -> str:
    """Save a new model version at ``path``. If interrupted, the previous version stays current."""

    def write_version(version_dir: str) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{version_dir}/{name}")
        outputs.write_json(spark, f"{version_dir}/model.json", fields)

    return outputs.replace(spark, path, write_version)


def load_fields(spark: SparkSession, path: str, *table_names: str) -> dict:
    """Load the fields and the named tables of the latest model version at ``path``."""
    version_dir = outputs.require_latest_version(spark, path)
    tables = {name: spark.read.parquet(f"{version_dir}/{name}") for name in table_names}
    return outputs.read_json(spark, f"{version_dir}/model.json") | tables
