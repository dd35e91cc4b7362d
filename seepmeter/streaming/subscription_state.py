"""Maintain the current state of the subscription table from its CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seepmeter.schemas import SUBSCRIPTION_FEED, SUBSCRIPTIONS
from seepmeter.sources.changes import CurrentStateTable
from seepmeter.sources.files import get_size_bytes
from seepmeter.sources.tables import read_parquet_or_empty, replace_table
from seepmeter.streaming.base import StreamJob

MAX_BACKLOG_RATIO = 0.05


class SubscriptionStateJob(StreamJob):
    """Apply upserts and deletes to the subscription snapshot, regardless of arrival order.

    Subscriptions of any age can change, so even a small batch touches every monthly partition.
    Batches are therefore appended to a backlog, which :meth:`read` merges on read, and the table
    is rewritten only when the backlog reaches ``backlog_share`` of the table size. This keeps the
    bytes written proportional to the feed volume. Set ``backlog_share`` to 0 to merge every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        backlog_share: float = MAX_BACKLOG_RATIO,
    ) -> None:
        super().__init__(spark, base_dir)
        self.backlog_share = backlog_share
        self._backlog = f"{base_dir}/backlog"
        self._table = CurrentStateTable(
            spark, f"{base_dir}/subscriptions", SUBSCRIPTIONS, "start_date"
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot that the feed applies to. No-op if already seeded."""
        self._table.seed(snapshot_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(self._backlog, mode="append")
        if (
            get_size_bytes(self.spark, self._backlog)
            >= self.backlog_share * self._table.size()
        ):
            self._table.merge(self._waiting())
            replace_table(batch_df.limit(0), self._backlog)

    def read(self) -> DataFrame:
        backlog_df = self._waiting()
        return self._table.read(None if backlog_df.isEmpty() else backlog_df)

    def _waiting(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._backlog, SUBSCRIPTION_FEED)
