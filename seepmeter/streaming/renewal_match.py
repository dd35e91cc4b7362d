"""Match renewals to payments to find renewals that were granted but not paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, date_add, date_sub, explode, last_day

from seepmeter.functions.dates import month_partition
from seepmeter.operators.arrears import (
    GRACE_DAYS,
    granted_renewals,
    payment_attempts,
    unpaid_renewals,
)
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.plans.staging import run_concurrently
from seepmeter.schemas import (
    BOOLEAN,
    LONG,
    PAYMENTS,
    RENEWALS,
    TEXT,
    build_schema,
    select_fields,
)
from seepmeter.sources.partitioned import PartitionedTable
from seepmeter.streaming.base import StreamJob
from seepmeter.streaming.landing import LandingTable

_RENEWAL_SCHEMA = select_fields(
    RENEWALS, "renewal_id", "subscription_id", "renewal_date", "mrr"
)
_ATTEMPT_SCHEMA = select_fields(
    PAYMENTS, "payment_id", "subscription_id", "payment_date"
)


class RenewalMatchJob(StreamJob):
    """Maintains a table of unpaid renewals from the renewal and payment streams.

    Either side may arrive arbitrarily late. A stream-stream outer join requires watermarks, which
    would drop late rows and delay results for recent days. Instead, both sides are landed by month,
    and each batch recomputes the matches for its subscriptions in the affected months.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._renewals = LandingTable(
            spark, f"{folder}/renewals", build_schema(_RENEWAL_SCHEMA, month=TEXT)
        )
        self._attempts = LandingTable(
            spark,
            f"{folder}/payments",
            build_schema(_ATTEMPT_SCHEMA, is_paid=BOOLEAN, month=TEXT),
        )
        self._unpaid = PartitionedTable(
            spark,
            f"{folder}/unpaid",
            build_schema(_RENEWAL_SCHEMA, attempts=LONG, month=TEXT),
        )

    def prepare(self, renewals_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        combined_df = union_by_name(
            [granted_renewals(renewals_df), payment_attempts(payments_df)]
        )
        return combined_df.withColumn(
            "month", month_partition(coalesce("renewal_date", "payment_date"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        *_, (renewal_months, payment_months), affected_keys = run_concurrently(
            self.spark,
            [
                lambda: self._renewals.land(
                    batch_df.dropna(subset="renewal_id"), batch_id
                ),
                lambda: self._attempts.land(
                    batch_df.dropna(subset="payment_id"), batch_id
                ),
                lambda: _get_affected_months(batch_df),
                lambda: KeySet(batch_df, "subscription_id"),
            ],
        )
        sources = self._renewals.read(renewal_months), self._attempts.read(
            payment_months
        )
        self._unpaid.recompute(renewal_months, affected_keys, unpaid_renewals, *sources)

    def read(self) -> DataFrame:
        return self._unpaid.read().drop("month")


def _get_affected_months(batch_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the renewal months the batch can affect and the months that may hold their payments."""
    dates = array("renewal_date", "payment_date", date_sub("payment_date", GRACE_DAYS))
    month_pairs = (
        batch_df.select(explode(dates).alias("day"))
        .dropna()
        .select(last_day("day").alias("last_day"))
        .distinct()
        .select(
            month_partition("last_day"),
            month_partition(date_add("last_day", GRACE_DAYS)),
        )
        .collect()
    )
    return sorted(month for month, _ in month_pairs), sorted(
        {month for pair in month_pairs for month in pair}
    )
