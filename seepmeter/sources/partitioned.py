"""Partitioned Parquet tables with atomic partition-level updates.

A table is partitioned by the last column of its schema, which must be non-null and low-cardinality,
such as a month. Rows are stored in numbered slots, ``data/<column>=<value>/slot=<n>``, and a
manifest lists the active slots. An update writes its rows once, to unused slots, and then commits
a new manifest. Unused slots are recycled, so stale files do not accumulate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, raise_error
from pyspark.sql.types import StructType

from seepmeter.plans.membership import KeySet
from seepmeter.plans.staging import checkpoint
from seepmeter.schemas import INT, build_schema
from seepmeter.sources.files import list_dir, read_metadata, get_size_bytes, write_note
from seepmeter.sources.tables import empty_df

COMPACTION_SLOT_THRESHOLD = 4

_SAFE_NAME_PATTERN = re.compile(r"[\w+-]+")

Transform = Callable[[DataFrame], DataFrame]
# Maps each partition to (slot number, size in bytes) pairs for a subset of its slots, oldest first.
PartitionSlots = Mapping[str, Sequence[Sequence[int]]]


def get_partition_names(df: DataFrame, schema: StructType) -> list[str]:
    """Return the distinct partition values in ``df`` as sorted strings."""
    partitions_df = (
        df.select(schema.names[-1])
        .distinct()
        .select(col(schema.names[-1]).cast("string"))
    )
    return sorted(row[0] for row in partitions_df.collect())


class PartitionedTable:
    """A single-writer table in ``folder`` that stays consistent if the writer is interrupted.

    An update may include a streaming batch ID. It is committed atomically with the data, so
    replaying that batch is a no-op. A DataFrame returned by :meth:`read` remains
    readable through the next update.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = folder
        self._column = schema.names[-1]

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._manifest()["slots"])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), listing only their files."""
        return self._read(self._live(partitions))

    def size(self) -> int:
        """Return the total size of the active slots in bytes."""
        return sum(size for slots in self._live().values() for _, size in slots)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this is the last committed batch. Streams never replay earlier ones."""
        last_batch_id = self._manifest()["batch_id"]
        if batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._folder} is at batch {last_batch_id}; was the checkpoint reset?"
            )
        return batch_id == last_batch_id

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files and split large partitions."""
        return df.hint("rebalance", self._column)

    def rewrite(
        self, partitions: Sequence[str], change: Transform, batch_id: int | None = None
    ) -> None:
        """Overwrite only the given partitions with the result of applying ``change`` to them."""
        self._replace(self._live(partitions), change, batch_id)

    def append(
        self,
        partitions: Sequence[str],
        df: DataFrame,
        batch_id: int | None = None,
        compact: Transform = lambda df: df,
    ) -> None:
        """Append rows that belong to the given partitions.

        A partition's newest slots are compacted with the new rows once their combined size reaches
        that of the preceding slot. Slot sizes thus double from newest to oldest, which keeps the
        slot count and write amplification low. Rows written together pass through ``compact``,
        which may drop outdated ones.
        """
        slots_to_compact = {
            name: _select_slots_to_compact(slots)
            for name, slots in self._live(partitions).items()
        }
        new_df = df.select(*self.schema.names)
        self._replace(
            slots_to_compact,
            lambda old_df: self.gathered(compact(old_df.unionByName(new_df))),
            batch_id,
        )

    def recompute(
        self,
        partitions: Sequence[str],
        keys: KeySet,
        derive: Callable[..., DataFrame],
        *sources: DataFrame,
    ) -> None:
        """Refresh partitions that hold ``derive(*sources)`` after the sources changed for ``keys``.

        A small key set is applied as a filter while scanning the sources. Filtering on a large one
        would require an extra shuffle, so the partitions are fully recomputed instead.
        """

        def refresh(existing_df: DataFrame) -> DataFrame:
            if not keys.is_small:
                return self.gathered(derive(*sources))
            derived_df = derive(
                *(checkpoint(keys.matching(source_df)) for source_df in sources)
            )
            return self.gathered(
                keys.others(existing_df).unionByName(
                    derived_df.select(*existing_df.columns)
                )
            )

        self.rewrite(partitions, refresh)

    def _replace(
        self, old_slots: PartitionSlots, change: Transform, batch_id: int | None
    ) -> None:
        """Replace each partition's ``old_slots`` with one new slot and commit the manifest."""
        if not all(map(_SAFE_NAME_PATTERN.fullmatch, old_slots)):
            raise ValueError(f"partitions must have plain names, not {list(old_slots)}")
        if self.has_batch(batch_id) or (not old_slots and batch_id is None):
            return
        manifest = self._manifest()
        active_slots = {name: manifest["slots"].pop(name, []) for name in old_slots}
        free_slots = {
            name: next(n for n in count() if n not in dict(active_slots[name]))
            for name in old_slots
        }
        new_slots = (
            self._write(change(self._read(old_slots)), free_slots) if old_slots else {}
        )
        for name, slots in active_slots.items():
            retained_slots = [slot for slot in slots if slot not in old_slots[name]]
            if updated_slots := [*retained_slots, *new_slots.get(name, [])]:
                manifest["slots"][name] = updated_slots
        manifest["version"] += 1
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        write_note(self.spark, self._manifest_path(manifest["version"]), manifest)

    def _write(self, df: DataFrame, target_slots: Mapping[str, int]) -> PartitionSlots:
        """Write each partition to its target slot and return the slots that received rows."""
        paths = {
            name: self._slot_path(name, slot_id)
            for name, slot_id in target_slots.items()
        }
        stale_files = {name: list_dir(self.spark, path) for name, path in paths.items()}
        slot_by_partition = map_from_arrays(
            lit(list(target_slots)), lit(list(target_slots.values()))
        )
        slot = coalesce(
            slot_by_partition[col(self._column).cast("string")],
            raise_error("a row falls outside the partitions that are being written"),
        )
        typed_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        writer = df.select(*typed_cols, slot.alias("slot")).write.partitionBy(
            self._column, "slot"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._data, mode="overwrite"
        )
        # Every write generates new file names, so a changed listing means the slot was written.
        return {
            name: [[target_slots[name], get_size_bytes(self.spark, path)]]
            for name, path in paths.items()
            if list_dir(self.spark, path) != stale_files[name]
        }

    def _read(self, slots: PartitionSlots) -> DataFrame:
        paths = [
            self._slot_path(name, slot_id)
            for name in slots
            for slot_id, _ in slots[name]
        ]
        if not paths:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(build_schema(self.schema, slot=INT))
        return reader.option("basePath", self._data).parquet(*paths).drop("slot")

    def _live(self, partitions: Sequence[str] | None = None) -> PartitionSlots:
        slots = self._manifest()["slots"]
        return (
            slots
            if partitions is None
            else {name: slots.get(name, []) for name in partitions}
        )

    def _manifest(self) -> dict:
        """Read the latest manifest. Writes alternate between two files, so one is always intact."""
        empty_manifest = {"version": 0, "batch_id": -1, "slots": {}}
        manifests = (
            read_metadata(self.spark, self._manifest_path(n), empty_manifest)
            for n in range(2)
        )
        return max(manifests, key=lambda manifest: manifest["version"])

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/manifest-{version % 2}.json"

    def _slot_path(self, partition: str, slot_id: int) -> str:
        return f"{self._data}/{self._column}={partition}/slot={slot_id}"

    @property
    def _data(self) -> str:
        return f"{self._folder}/data"


def _select_slots_to_compact(slots: Sequence[Sequence[int]]) -> Sequence[Sequence[int]]:
    """Return the slots starting at the oldest one no larger than all newer slots combined."""
    sizes = [size for _, size in slots]
    start_indices = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return (
        slots[next(start_indices, len(slots)) :]
        if len(slots) >= COMPACTION_SLOT_THRESHOLD
        else []
    )
