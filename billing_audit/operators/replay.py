"""Replaying deliveries day by day, without looping over days.

The replay reconciles an initially empty ledger after each export day ``d``
against the issues detectable from all rows exported on or before ``d``.
Each check's detection over time has a simple shape, so the whole history
follows from a few aggregations instead of one job per day:

* ``placeholder_media`` and ``missing_payment`` only ever gain detections
  (rows accumulate and none are withdrawn), so each triple has one episode,
  opened after the first day it is detectable and never resolved.  A line is
  first detectable as missing payment on the later of its own export day and
  the first export day of an unpaid row of its invoice.
* ``empty_invoice`` holds from the first day the invoice number is exported
  until the day its first line arrives, so it has at most one episode,
  resolved after that day (or still open).

Episodes open and close at midnight after the export day they follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.operators.audit import is_placeholder, lacks_payment


def _after(day_col: str):
    return F.col(day_col).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")


def replay_episodes(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every issue episode after replaying all export days: triple, opened, resolved."""
    lines = positions.withColumn("_day", F.to_date("exported_at"))
    inv = invoices.where(F.col("invoice_id").isNotNull()).withColumn("_day", F.to_date("exported_at"))

    placeholder = (
        lines.where(is_placeholder())
        .groupBy(F.col("position_id").alias("record_id"))
        .agg(F.min("_day").alias("_open"))
        .select(
            F.lit("positions").alias("table_name"),
            "record_id",
            F.lit("placeholder_media").alias("issue_type"),
            _after("_open").alias("opened"),
            F.lit(None).cast("timestamp_ntz").alias("resolved"),
        )
    )

    first_unpaid = (
        inv.where(lacks_payment())
        .groupBy(F.col("invoice_id").alias("_inv"))
        .agg(F.min("_day").alias("_unpaid_day"))
    )
    missing = (
        lines.where(F.col("invoice_id").isNotNull())
        .join(first_unpaid, F.col("invoice_id") == F.col("_inv"))
        .groupBy(F.col("position_id").alias("record_id"))
        .agg(F.min(F.greatest("_day", "_unpaid_day")).alias("_open"))
        .select(
            F.lit("positions").alias("table_name"),
            "record_id",
            F.lit("missing_payment").alias("issue_type"),
            _after("_open").alias("opened"),
            F.lit(None).cast("timestamp_ntz").alias("resolved"),
        )
    )

    first_invoice = inv.groupBy(F.col("invoice_id").alias("record_id")).agg(
        F.min("_day").alias("_open")
    )
    first_line = (
        lines.where(F.col("invoice_id").isNotNull())
        .groupBy(F.col("invoice_id").alias("_inv"))
        .agg(F.min("_day").alias("_close"))
    )
    empty = (
        first_invoice.join(first_line, F.col("record_id") == F.col("_inv"), "left")
        .where(F.col("_close").isNull() | (F.col("_close") > F.col("_open")))
        .select(
            F.lit("invoices").alias("table_name"),
            "record_id",
            F.lit("empty_invoice").alias("issue_type"),
            _after("_open").alias("opened"),
            _after("_close").alias("resolved"),
        )
    )
    return missing.unionByName(placeholder).unionByName(empty)
