"""Readers for billing exports and stored tables."""
from billing_audit.sources.tables import BillingTables, read_table

__all__ = [
    "BillingTables",
    "read_table",
]
