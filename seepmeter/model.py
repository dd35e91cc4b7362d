"""The star schema used by reports, measures and audits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.tables import TableCatalog

DEFAULT_AS_OF = date(2024, 12, 31)
DEFAULT_GROSS_MARGIN = Decimal("0.80")


@dataclass(frozen=True)
class BillingModel:
    """Two dimension tables and four fact tables, plus the reporting assumptions.

    ``as_of`` is the snapshot date, used as the cutoff for open subscriptions.
    ``gross_margin`` is the share of revenue that counts towards customer lifetime value.
    """

    tables: Mapping[str, DataFrame]
    as_of: date = DEFAULT_AS_OF
    gross_margin: Decimal = DEFAULT_GROSS_MARGIN

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, **assumptions
    ) -> BillingModel:
        """Load the model from ``<folder>/<table>.parquet`` or ``<folder>/<table>.csv``."""
        return cls(TableCatalog(spark, folder), **assumptions)

    def register_tables(self) -> None:
        """Register the six tables as temporary views of the same name for ``spark.sql``."""
        for name in STAR_TABLES:
            self.tables[name].createOrReplaceTempView(name)

    @property
    def spark(self) -> SparkSession:
        return self.plans.sparkSession

    @property
    def plans(self) -> DataFrame:
        return self.tables["dim_plans"]

    @property
    def customers(self) -> DataFrame:
        return self.tables["dim_customers"]

    @property
    def subscriptions(self) -> DataFrame:
        return self.tables["fact_subscriptions"]

    @property
    def payments(self) -> DataFrame:
        return self.tables["fact_payments"]

    @property
    def downgrades(self) -> DataFrame:
        return self.tables["fact_downgrades"]

    @property
    def renewals(self) -> DataFrame:
        return self.tables["fact_renewals"]
