"""Merge-on-read upserts on plain Parquet: a snapshot and subsequent deltas, each in a ``part=N``.

A delta contains only the upserted rows, and readers deduplicate by key. Once the deltas hold as
many rows as the snapshot, the next write compacts them into a new snapshot. Total rows written to
snapshots are therefore at most twice the rows ingested, regardless of table or delta size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleyard.sources import outputs
from saleyard.sources.tables import local_table


class _SnapshotStats(NamedTuple):
    """Per-part metadata: the latest snapshot's part number, its row count, and delta rows since."""

    snapshot: int = 0
    snapshot_rows: int = 0
    changed_rows: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path`` with upserts. ``choose`` deduplicates to one row per key."""

    spark: SparkSession
    path: str
    schema: StructType
    choose: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first merge."""
        return self.choose(self._versions())

    def merge(self, updates: DataFrame, part: int) -> None:
        """Atomically upsert ``updates`` as the next part (0-based). Replaying a part is a no-op."""

        def write_part(part_dir: str) -> None:
            stats = self._tally()
            is_snapshot = stats.changed_rows >= stats.snapshot_rows
            df = self._versions().unionByName(updates) if is_snapshot else updates
            self.choose(df).write.parquet(part_dir)
            n_rows = self.spark.read.schema(self.schema).parquet(part_dir).count()
            delta_stats = stats._replace(changed_rows=stats.changed_rows + n_rows)
            stats = _SnapshotStats(part, n_rows) if is_snapshot else delta_stats
            outputs.write_json(self.spark, f"{part_dir}/_tally.json", stats._asdict())

        outputs.publish(self.spark, f"{self.path}/part={part}", write_part)

    def _tally(self) -> _SnapshotStats:
        latest_part = outputs.next_part_number(self.spark, self.path) - 1
        if latest_part < 0:
            return _SnapshotStats()
        return _SnapshotStats(
            **outputs.read_json(
                self.spark, f"{self.path}/part={latest_part}/_tally.json"
            )
        )

    def _versions(self) -> DataFrame:
        parts = range(
            self._tally().snapshot, outputs.next_part_number(self.spark, self.path)
        )
        if not parts:
            return local_table(self.spark, [], self.schema)
        part_dirs = (f"{self.path}/part={part}" for part in parts)
        return self.spark.read.schema(self.schema).parquet(*part_dirs)
