"""Track consecutive unrecovered payment failures, a leading indicator of involuntary churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from seepmeter.functions.dates import month_partition
from seepmeter.operators.arrears import failure_streaks, settled_payments
from seepmeter.plans.keyed import latest_per_key, union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.plans.staging import checkpoint
from seepmeter.schemas import BOOLEAN, DATE, LONG, MONEY, MONEY_SUM, TEXT, build_schema
from seepmeter.sources.partitioned import PartitionedTable, get_partition_names
from seepmeter.streaming.base import StreamJob
from seepmeter.streaming.landing import LandingTable

_OPEN, _ALL = "open", "all"
_PAYMENT_ORDER = ("payment_date", "payment_id")
_PAYMENT_SCHEMA = build_schema(
    payment_id=TEXT,
    subscription_id=TEXT,
    payment_date=DATE,
    is_miss=BOOLEAN,
    missed_amount=MONEY,
)
_STREAK_SCHEMA = build_schema(
    subscription_id=TEXT,
    first_payment_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    misses=LONG,
    amount_at_risk=MONEY_SUM,
    is_open=BOOLEAN,
    ended=TEXT,
)


class FailureStreakJob(StreamJob):
    """Maintains failure streaks per subscription as payments arrive in any order.

    Landed payments are partitioned by month, so deduplication scans only the batch's months. If a
    subscription's new payments all follow its latest one, its streaks are updated incrementally
    from that payment and its open streak. An out-of-order payment may extend, split or close any
    streak, so that subscription's streaks are recomputed from its full payment history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._payments = LandingTable(
            spark, f"{folder}/payments", build_schema(_PAYMENT_SCHEMA, month=TEXT)
        )
        self._latest = PartitionedTable(
            spark, f"{folder}/latest", build_schema(_PAYMENT_SCHEMA, part=TEXT)
        )
        self._streaks = PartitionedTable(spark, f"{folder}/streaks", _STREAK_SCHEMA)

    def prepare(self, payments: DataFrame) -> DataFrame:
        return settled_payments(payments).withColumn(
            "month", month_partition("payment_date")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        months = self._payments.land(batch_df, batch_id)
        new_df = self._payments.brought_by(batch_id, months).select(
            *_PAYMENT_SCHEMA.names
        )
        # Update the streaks first, because they depend on the latest payments before this batch.
        if not self._streaks.has_batch(batch_id):
            self._update_streaks(new_df, batch_id)
        self._latest.append(
            [_ALL],
            new_df.withColumn("part", lit(_ALL)),
            batch_id,
            _latest_payment_per_subscription,
        )

    def read(self) -> DataFrame:
        return self._streaks.read().drop("ended")

    def _update_streaks(self, new_df: DataFrame, batch_id: int) -> None:
        if not self._latest.partitions():
            self._store(failure_streaks(new_df), self._streaks.read([]), batch_id)
            return
        affected_keys = KeySet(new_df, "subscription_id", may_be_hot=True)
        latest_df = checkpoint(
            _latest_payment_per_subscription(
                affected_keys.matching(self._latest.read().drop("part"))
            )
        )
        earliest_df = new_df.groupBy("subscription_id").agg(
            F.min(struct(*_PAYMENT_ORDER)).alias("earliest")
        )
        out_of_order_df = latest_df.join(earliest_df, "subscription_id").where(
            col("earliest") < struct(*_PAYMENT_ORDER)
        )
        late_keys = KeySet(out_of_order_df, "subscription_id", may_be_hot=True)

        superseded_df = affected_keys.matching(self._streaks.read([_OPEN]))
        streak_state = struct(
            "first_payment_id", "first_date", "misses", "amount_at_risk"
        )
        state_df = superseded_df.select(
            "subscription_id", streak_state.alias("streak_so_far")
        )
        payments_df = late_keys.others(
            union_by_name([latest_df.join(state_df, "subscription_id", "left"), new_df])
        )
        if not late_keys.is_empty:
            history_df = late_keys.matching(
                self._payments.read().select(*_PAYMENT_SCHEMA.names)
            )
            payments_df = union_by_name([payments_df, history_df])
            superseded_df = union_by_name(
                [superseded_df, late_keys.matching(self._streaks.read())]
            )
        self._store(
            failure_streaks(checkpoint(payments_df)),
            checkpoint(superseded_df),
            batch_id,
        )

    def _store(
        self, streaks_df: DataFrame, superseded_df: DataFrame, batch_id: int
    ) -> None:
        """Replace streaks atomically. Closed ones go in monthly partitions, which rarely change."""
        partition_col = when(col("is_open"), _OPEN).otherwise(
            month_partition("last_date")
        )
        streaks_df = checkpoint(streaks_df.withColumn("ended", partition_col))

        def merge(existing_df: DataFrame) -> DataFrame:
            retained_df = KeySet(superseded_df, "first_payment_id").others(existing_df)
            return self._streaks.gathered(union_by_name([retained_df, streaks_df]))

        self._streaks.rewrite(
            get_partition_names(
                union_by_name([streaks_df, superseded_df]), _STREAK_SCHEMA
            ),
            merge,
            batch_id,
        )


def _latest_payment_per_subscription(payments: DataFrame) -> DataFrame:
    return latest_per_key(payments, ["subscription_id"], _PAYMENT_ORDER)
