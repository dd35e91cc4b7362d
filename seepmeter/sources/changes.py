"""Change data capture (CDC): apply feeds of full-row upserts and deletes to tables.

The latest version of a row is determined by ``event_time``, with ties broken by the highest
``event_id``. Any event takes precedence over the snapshot. The first column is the primary key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from seepmeter.functions.dates import month_partition
from seepmeter.plans.keyed import latest_per_key
from seepmeter.plans.membership import KeySet
from seepmeter.plans.staging import checkpoint
from seepmeter.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, build_schema
from seepmeter.sources.partitioned import PartitionedTable, get_partition_names

DELETE = "delete"
VERSION_SCHEMA = build_schema(
    last_event_time=TIMESTAMP_NTZ, last_event_id=LONG, is_current=BOOLEAN
)

_SNAPSHOT_BATCH_ID = 0


def latest_version_ordering() -> list[Column]:
    """Return sort expressions that put the latest version of a row first."""
    return [desc_nulls_last("last_event_time"), desc_nulls_last("last_event_id")]


def snapshot_to_versions(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a snapshot and mark its rows as current versions with null event metadata."""
    return (
        snapshot.select(*columns)
        .distinct()
        .withColumn("last_event_time", lit(None).cast(TIMESTAMP_NTZ))
        .withColumn("last_event_id", lit(None).cast(LONG))
        .withColumn("is_current", lit(True))
    )


def get_latest_versions(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each key in the feed, with ``is_current`` false for deletes."""
    versions = feed.select(
        *columns,
        col("event_time").alias("last_event_time"),
        col("event_id").alias("last_event_id"),
        (col("op") != DELETE).alias("is_current"),
    )
    return latest_per_key(versions, columns[:1], ["last_event_time", "last_event_id"])


class CurrentStateTable:
    """A snapshot with a change feed merged in, partitioned by the month of ``date_col``.

    A delete leaves a tombstone: the row's key and version, with ``is_current`` false. Merges are
    therefore idempotent and order-independent, and a late-arriving event cannot undo a delete.

    Only the changes are shuffled. Stored keys and versions are scanned to discard stale changes,
    and each affected partition is rewritten once, filtering out the superseded rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ) -> None:
        self.spark = spark
        self.columns = schema.names
        self._month = month_partition(date_col)
        self._table = PartitionedTable(
            spark, path, build_schema(schema, VERSION_SCHEMA, month=TEXT)
        )

    def read(self, pending_events: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their ``last_event_id``, which is null for snapshot rows.

        ``pending_events`` are merged on read, without modifying the stored table.
        """
        df = self._table.read()
        if pending_events is not None:
            df = self._updated(df, self._updates(pending_events))
        return df.where("is_current").select(*self.columns, "last_event_id")

    def size(self) -> int:
        """Return the table size in bytes."""
        return self._table.size()

    def seed(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op if the table is already seeded."""
        if not self._table.has_batch(_SNAPSHOT_BATCH_ID):
            partitions = get_partition_names(
                snapshot.withColumn("month", self._month), self._table.schema
            )
            versions = snapshot_to_versions(snapshot, self.columns).withColumn(
                "month", self._month
            )
            self._table.append(partitions, versions, _SNAPSHOT_BATCH_ID)

    def merge(self, feed: DataFrame) -> list[str]:
        """Merge the feed, rewriting only the affected month partitions, and return their names."""
        if not self._table.has_batch(_SNAPSHOT_BATCH_ID):
            raise RuntimeError("seed the table with a snapshot first")
        updates = self._updates(feed)
        affected_months = updates.select(
            explode(array("month", "was_in")).alias("month")
        ).dropna()
        partitions = get_partition_names(affected_months, self._table.schema)
        self._table.rewrite(
            partitions, lambda existing: self._updated(existing, updates)
        )
        return partitions

    def _updates(self, feed: DataFrame) -> DataFrame:
        """Return new or newer versions, with the stored row's partition (if any) in ``was_in``."""
        key = self.columns[0]
        version = struct("last_event_time", "last_event_id")
        existing = (
            self._table.read().select(key, version, "month").toDF(key, "was", "was_in")
        )
        return checkpoint(
            get_latest_versions(feed, self.columns)
            .join(KeySet(feed, key).matching(existing), key, "left")
            .where(isnull("was") | (version > col("was")))
            .withColumn("month", self._month)
            .drop("was")
        )

    def _updated(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = KeySet(updates, self.columns[0]).others(existing)
        return unchanged.unionByName(self._table.gathered(updates.drop("was_in")))
