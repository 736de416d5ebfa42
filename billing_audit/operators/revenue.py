"""The labelled revenue view and the reports built on it.

The view pairs every line with every invoice row of equal ``invoice_id``
(lines without an invoice drop out), then looks up the publisher by the
*line's* customer number.  Customer numbers are not unique, so a shared number
repeats a line and its revenue; reports over the view keep that on purpose.

Payment status follows the view's own rule (payment date only), which differs
from the audit's rule (date or amount): an invoice with a date and no amount
is ``Paid`` here and still counts as missing payment in the audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billing_audit.config import PLACEHOLDER_MEDIA_ID
from billing_audit.functions import joined_sorted_distinct
from billing_audit.operators.audit import MONEY_SUM, is_placeholder, month_of
from billing_audit.operators.joins import join_spreading_nulls

VIEW_COLUMNS = (
    "position_id",
    "invoice_id",
    "customer_id",
    "net_amount",
    "media_id",
    "publication_date",
    "invoice_date",
    "payment_date",
    "payment_status",
    "media_type",
    "customer_name",
    "customer_region",
)


def payment_status(payment_date: str = "payment_date"):
    return F.when(F.col(payment_date).isNull(), "Pending").otherwise("Paid")


def media_type(media_id: str = "media_id"):
    # A null media number is not the placeholder, so it is 'Actual'.
    return F.when(is_placeholder(media_id), "Placeholder").otherwise("Actual")


def revenue_view(
    positions: DataFrame, invoices: DataFrame, customers: DataFrame, more: Sequence[str] = ()
) -> DataFrame:
    """Lines joined to invoices (inner) and to the line's publisher (left).

    The publisher table is small and does not grow with deliveries, so
    Spark's size estimate lets it broadcast; the two fact tables meet in a
    shuffled hash join on ``invoice_id``, which holds a partition's invoices
    and streams its lines (an invoice with very many lines is split by the
    adaptive planner's skew handling).  Lines without a
    customer number are spread over the partitions of the publisher join.
    ``more`` names further columns of the lines to keep.
    """
    lines = positions.select(
        "position_id", "invoice_id", "customer_id", "net_amount", "media_id", "publication_date", *more
    )
    inv = invoices.select(
        F.col("invoice_id").alias("inv_invoice_id"), "invoice_date", "payment_date"
    )
    pubs = customers.select(
        F.col("customer_id").alias("pub_customer_id"),
        "customer_name",
        F.col("region").alias("customer_region"),
    )
    joined = join_spreading_nulls(
        lines.join(inv.hint("shuffle_hash"), lines.invoice_id == inv.inv_invoice_id, "inner"),
        pubs,
        "customer_id",
        "pub_customer_id",
        "left",
        ("position_id", "invoice_id"),
    )
    return joined.select(
        "position_id",
        "invoice_id",
        "customer_id",
        "net_amount",
        "media_id",
        "publication_date",
        "invoice_date",
        "payment_date",
        payment_status().alias("payment_status"),
        media_type().alias("media_type"),
        "customer_name",
        "customer_region",
        *more,
    )


def publish_revenue_view(
    positions: DataFrame, invoices: DataFrame, customers: DataFrame, name: str = "revenue_view"
) -> DataFrame:
    """Publish the view under ``name`` for this session; it is planned afresh with every query against it."""
    view = revenue_view(positions, invoices, customers)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def create_revenue_view(spark: SparkSession, name: str) -> DataFrame:
    """The same view as ``revenue_view`` in the database ``name``, over the tables there.

    A view that outlives its session has to be SQL text.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {name}.revenue_view AS
        SELECT p.position_id, p.invoice_id, p.customer_id, p.net_amount, p.media_id, p.publication_date,
               i.invoice_date, i.payment_date,
               IF(i.payment_date IS NULL, 'Pending', 'Paid') AS payment_status,
               IF(p.media_id <=> {int(PLACEHOLDER_MEDIA_ID)}, 'Placeholder', 'Actual') AS media_type,
               c.customer_name, c.region AS customer_region
        FROM {name}.positions p
        JOIN {name}.invoices i ON p.invoice_id = i.invoice_id
        LEFT JOIN {name}.customers c ON p.customer_id = c.customer_id
        """
    )
    return spark.table(f"{name}.revenue_view")


def revenue_breakdown(view: DataFrame) -> DataFrame:
    """Revenue per (payment_status, media_type) present in the view."""
    return view.groupBy("payment_status", "media_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.countDistinct("position_id").alias("distinct_positions"),
    )


def revenue_by_region(view: DataFrame) -> DataFrame:
    """Revenue per publisher region exactly as stored; no publisher is the null region."""
    return view.groupBy("customer_region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.sum(F.when(F.col("media_type") == "Placeholder", F.col("net_amount")))
        .cast(MONEY_SUM)
        .alias("placeholder_revenue"),
    )


def revenue_by_month(view: DataFrame) -> DataFrame:
    """Revenue per invoice month and payment status, with the month's pending share."""
    per = view.groupBy(month_of("invoice_date").alias("month"), "payment_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
    )
    # The per-month totals are a handful of rows per month, so this window
    # works on the already aggregated table only.
    w = Window.partitionBy("month")
    pending = F.sum(F.when(F.col("payment_status") == "Pending", F.col("lines")).otherwise(0)).over(w)
    return per.withColumn(
        "pending_share", (pending / F.sum("lines").over(w)).cast("double")
    )


def revenue_with_open_issues(
    positions: DataFrame, invoices: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """View rows with the count and kinds of their line's open ledger issues.

    Lines meet their issues before the view adds dates, labels and names, so less is moved.
    """
    open_issues = (
        ledger.where((F.col("table_name") == "positions") & F.col("resolved_date").isNull())
        .groupBy(F.col("record_id").alias("issue_position_id"))
        .agg(
            F.count(F.lit(1)).alias("open_issues"),
            joined_sorted_distinct("issue_type").alias("open_issue_types"),
        )
    )
    lines = positions.join(open_issues, positions.position_id == open_issues.issue_position_id, "left")
    return revenue_view(lines, invoices, customers, more=("open_issues", "open_issue_types")).select(
        *VIEW_COLUMNS,
        F.coalesce(F.col("open_issues"), F.lit(0)).cast("bigint").alias("open_issues"),
        "open_issue_types",
    )
