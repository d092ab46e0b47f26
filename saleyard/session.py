"""Spark session setup, the shared checkpoint directory, and job execution helpers."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 4

SMALL_BATCH_BYTES = 2 * 2**20

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("saleyard").config(
        map=DEFAULT_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_conf(spark, {})
    return spark


def apply_default_conf(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys.

    Local sessions also default to one shuffle partition per core instead of Spark's 200.
    """
    if _is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = defaults | {"spark.sql.shuffle.partitions": cores}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, visible to all executors.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="saleyard-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block. Lineage is kept so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for wide rows such as pages.

    Python workers hold each batch in memory in full. The limit applies to jobs and streams started
    within the block, unless the session already sets one.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if was_unset := spark.conf.get(key, None) is None:
        spark.conf.set(key, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Skips the shuffle if there is already at least one partition per core, as in any large scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition stored rows by a unique key before a step that fans them out.

    The partition count is explicit because Spark would otherwise coalesce based on input size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()), key)


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run ``job`` concurrently for each argument and return the results in input order."""
    shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
