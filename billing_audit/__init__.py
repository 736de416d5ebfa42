"""Billing audit and data-quality jobs on Spark.

The package turns raw delimited billing exports (invoice lines, invoices and
the publisher list) into typed tables, validates them, measures revenue
attribution problems, keeps an issue ledger and publishes a labelled revenue
view.  Every operator is a function from DataFrames to DataFrames; only the
modules in ``plans`` and ``streaming`` write to storage.
"""

from billing_audit.config import MISSING_TOKENS, PLACEHOLDER_MEDIA_ID

__all__ = ["MISSING_TOKENS", "PLACEHOLDER_MEDIA_ID"]
