"""Conditions of a real deployment that tests bring about: large tables, stops and losses."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from saleyard.operators import joins
from saleyard.sources import outputs

# Without these Spark would treat the small test tables as small: one partition, broadcast joins.
_LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def planned_as_if_large(spark):
    """Make small tables take the paths of large ones: several slices, shuffled and salted joins."""
    for key, value in _LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    try:
        with mock.patch.multiple(joins, MAX_BROADCAST_BYTES=-1, HOT_KEYS=3, SALTS=4):
            yield
    finally:
        for key in _LARGE_DATA_CONF:
            spark.conf.unset(key)


@contextmanager
def stopped_at(folder: str):
    """Expect the block to fail as by a crash, just before it would publish a folder so named."""
    move = outputs._move_into_place

    def move_or_stop(spark, staging, path):
        if path.endswith(folder):
            raise RuntimeError("stopped on purpose")
        move(spark, staging, path)

    with (
        mock.patch.object(outputs, "_move_into_place", move_or_stop),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield


def simulate_executor_loss(spark) -> None:
    """Forget what an executor takes with it when it is lost: shuffle output and cached rows."""
    context = spark.sparkContext._jsc
    env = context.sc().env()
    env.mapOutputTracker().removeOutputsOnHost(
        env.blockManager().blockManagerId().host()
    )
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """When each file under a folder was last written, to tell that none has been touched."""
    files = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert files
    return files
