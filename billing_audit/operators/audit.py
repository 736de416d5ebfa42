"""The three-figure billing audit and its breakdown by invoice month.

Figures, over typed tables taken as given (repeated rows count again):

* missing positions: (line, invoice row) pairs with equal non-null
  ``invoice_id`` whose invoice lacks ``payment_date`` or ``paid_gross``;
* placeholder revenue: ``net_amount`` summed over lines billed against the
  placeholder media number, orphan lines and credits included; null, not 0,
  when no such line has an amount;
* empty invoices: invoice rows whose ``invoice_id`` no line refers to; rows
  with a null ``invoice_id`` match nothing and count.

Lines are first reduced to one row per ``invoice_id`` (map-side partial
aggregation), so the join to invoices moves per-invoice counts rather than
lines, and the join reuses the aggregation's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_audit.config import PLACEHOLDER_MEDIA_ID
from billing_audit.operators.joins import join_spreading_nulls

MONEY_SUM = "decimal(29,4)"


def is_placeholder(media_id: Column | str = "media_id") -> Column:
    c = F.col(media_id) if isinstance(media_id, str) else media_id
    return c == F.lit(PLACEHOLDER_MEDIA_ID)


def lacks_payment(prefix: str = "") -> Column:
    """The audit's notion of unpaid: payment date or paid amount missing (0 is paid)."""
    return F.col(f"{prefix}payment_date").isNull() | F.col(f"{prefix}paid_gross").isNull()


def lines_per_invoice(positions: DataFrame) -> DataFrame:
    """One row per line ``invoice_id`` (null included): lines, placeholder lines and amount."""
    return positions.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_placeholder()).alias("placeholder_lines"),
        F.sum(F.when(is_placeholder(), F.col("net_amount"))).alias("placeholder_amount"),
    )


def invoice_rows_per_id(invoices: DataFrame) -> DataFrame:
    """One row per ``invoice_id`` (null included): invoice rows and unpaid rows."""
    return invoices.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.count_if(lacks_payment()).alias("unpaid_rows"),
    )


def invoice_line_summary(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Full outer join of the per-invoice line and invoice-row counts.

    Null ``invoice_id`` groups never match, so each side's null group stays a
    row of its own.
    """
    lines = lines_per_invoice(positions).withColumnRenamed("invoice_id", "line_invoice_id")
    rows = invoice_rows_per_id(invoices)
    return rows.join(lines, rows.invoice_id == lines.line_invoice_id, "full_outer")


def audit_figures(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Exactly one row: missing_positions, placeholder_revenue, empty_invoices."""
    s = invoice_line_summary(positions, invoices)
    return s.agg(
        F.coalesce(F.sum(F.col("lines") * F.col("unpaid_rows")), F.lit(0)).cast("bigint").alias(
            "missing_positions"
        ),
        F.sum("placeholder_amount").cast(MONEY_SUM).alias("placeholder_revenue"),
        F.coalesce(
            F.sum(F.when(F.col("line_invoice_id").isNull(), F.col("invoice_rows"))), F.lit(0)
        ).cast("bigint").alias("empty_invoices"),
    )


def missing_payment_count(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row: the number of (line, unpaid invoice row) pairs."""
    lines = lines_per_invoice(positions.where(F.col("invoice_id").isNotNull())).select(
        "invoice_id", "lines"
    )
    unpaid = (
        invoices.where(F.col("invoice_id").isNotNull() & lacks_payment())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("unpaid_rows"))
    )
    return lines.join(unpaid, "invoice_id").agg(
        F.coalesce(F.sum(F.col("lines") * F.col("unpaid_rows")), F.lit(0))
        .cast("bigint")
        .alias("missing_positions")
    )


def placeholder_revenue(positions: DataFrame) -> DataFrame:
    """One row: the summed amount of placeholder lines; null when none has an amount."""
    return positions.where(is_placeholder()).agg(
        F.sum("net_amount").cast(MONEY_SUM).alias("placeholder_revenue")
    )


def referenced_invoice_ids(positions: DataFrame) -> DataFrame:
    """Distinct non-null invoice ids that lines refer to (partially aggregated map-side)."""
    return positions.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()


def empty_invoice_rows(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice rows that no line refers to; rows with a null id are kept.

    Rows with a null id are spread over the join's partitions by their file
    and record number.
    """
    referenced = referenced_invoice_ids(positions).select(F.col("invoice_id").alias("_ref_invoice_id"))
    return join_spreading_nulls(
        invoices, referenced, "invoice_id", "_ref_invoice_id", "left_anti", ("source_file", "row_index")
    )


def empty_invoice_count(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row: invoice rows that no line refers to."""
    return empty_invoice_rows(positions, invoices).agg(
        F.count(F.lit(1)).cast("bigint").alias("empty_invoices")
    )


def month_of(c: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def audit_by_month(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """The audit figures per invoice month; orphan lines count nowhere."""
    lines = (
        lines_per_invoice(positions.where(F.col("invoice_id").isNotNull()))
        .withColumnRenamed("invoice_id", "line_invoice_id")
    )
    inv = invoices.select(
        "invoice_id",
        "source_file",
        "row_index",
        month_of("invoice_date").alias("month"),
        lacks_payment().alias("unpaid"),
    )
    pairs = join_spreading_nulls(inv, lines, "invoice_id", "line_invoice_id", "left", ("source_file", "row_index"))
    return pairs.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("unpaid"), F.col("lines"))), F.lit(0))
        .cast("bigint")
        .alias("missing_positions"),
        F.count_if(F.col("line_invoice_id").isNull()).cast("bigint").alias("empty_invoices"),
        F.sum("placeholder_amount").cast(MONEY_SUM).alias("placeholder_revenue"),
    )
