"""Recurring-billing analytics on Spark: subscription revenue and revenue leakage."""

from seepmeter.model import BillingModel
from seepmeter.session import build_session

__all__ = ["BillingModel", "build_session"]
