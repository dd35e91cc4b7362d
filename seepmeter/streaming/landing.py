"""Deduplicate a stream with arbitrarily late duplicates, without keeping every ID in its state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from seepmeter.plans.membership import KeySet
from seepmeter.schemas import LONG
from seepmeter.sources.partitioned import PartitionedTable, get_partition_names


class LandingTable:
    """A deduplicated table of stream rows, each tagged with the ``batch_id`` that inserted it.

    The first schema column is the ID and the last is the partition column. Duplicates share a
    partition, so a batch is deduplicated only against the partitions it touches.
    Small files from recent batches are compacted incrementally.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.schema = schema
        *data_fields, partition_field = schema.fields
        storage_schema = StructType(
            [*data_fields, StructField("batch_id", LONG), partition_field]
        )
        self._table = PartitionedTable(spark, folder, storage_schema)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). The table is empty before the first batch."""
        return self._table.read(partitions)

    def brought_by(self, batch_id: int, partitions: Sequence[str]) -> DataFrame:
        """Return the rows that the batch inserted into the given partitions."""
        return self.read(partitions).where(col("batch_id") == batch_id).drop("batch_id")

    def land(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Append the rows not seen in earlier batches and return the batch's partitions."""
        partitions = get_partition_names(batch_df, self.schema)
        if partitions and not self._table.has_batch(batch_id):
            key = self.schema.names[0]
            new_df = batch_df.select(*self.schema.names).distinct()
            if set(partitions) & set(self._table.partitions()):
                # Filter the stored IDs to those in the batch so they are only scanned, not shuffled.
                existing_ids_df = KeySet(batch_df, key).matching(
                    self.read(partitions).select(key)
                )
                new_df = new_df.join(existing_ids_df, key, "left_anti")
            self._table.append(
                partitions, new_df.withColumn("batch_id", lit(batch_id)), batch_id
            )
        return partitions
