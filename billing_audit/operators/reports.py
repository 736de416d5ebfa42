"""Revenue, publisher and media reports over typed tables.

Reports group after reducing lines to per-invoice or per-key aggregates where
they can, so shuffles carry partial aggregates rather than lines.  Hot keys
(the placeholder media number, one large publisher) are safe here: every
grouping is an aggregation with a map-side partial step, and rankings keep
only the top rows per task before the final window.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.functions import is_missing
from billing_audit.functions.times import days_between
from billing_audit.operators import typing as typed
from billing_audit.operators.audit import MONEY_SUM, is_placeholder, lacks_payment, month_of
from billing_audit.operators.joins import join_spreading_nulls


def _lines_per_invoice(positions: DataFrame) -> DataFrame:
    """Lines and their summed amount per non-null line ``invoice_id``."""
    return (
        positions.where(F.col("invoice_id").isNotNull())
        .groupBy(F.col("invoice_id").alias("line_invoice_id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("amount"))
    )


def top_publishers_by_revenue(positions: DataFrame, top: int = 10) -> DataFrame:
    """Publishers ranked by line revenue (SQL rank, ties included), ranks up to ``top``."""
    per = (
        positions.where(F.col("customer_id").isNotNull() & F.col("net_amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("net_amount").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(is_placeholder(), F.col("net_amount"))).cast(MONEY_SUM).alias(
                "placeholder_revenue"
            ),
        )
    )
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
    return ranked.where(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "revenue", "lines", "placeholder_revenue"
    )


def top_media_items(positions: DataFrame, top: int = 20) -> DataFrame:
    """Real media items ranked by billed lines (ties included), ranks up to ``top``."""
    per = (
        positions.where(F.col("media_id").isNotNull() & ~is_placeholder())
        .groupBy("media_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_amount").cast(MONEY_SUM).alias("revenue"),
            F.countDistinct("customer_id").alias("publishers"),
        )
    )
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.col("lines").desc())))
    return ranked.where(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"), "media_id", "lines", "revenue", "publishers"
    )


def frequent_media(positions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Media numbers on at least ``min_share`` of lines with a media number, with line counts.

    Counts are exact: a grouped count has a map-side partial step, so the hot
    placeholder costs one partial row per task, and at most ``1/min_share``
    rows pass the filter.
    """
    with_media = positions.where(F.col("media_id").isNotNull())
    n = with_media.agg(F.count(F.lit(1)).alias("_n"))
    counts = with_media.groupBy("media_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return (
        counts.crossJoin(n)
        .where(F.col("est_lines") >= F.col("_n") * F.lit(min_share))
        .select("media_id", F.col("est_lines").cast("bigint").alias("est_lines"))
    )


def payment_field_conflicts(invoices: DataFrame, positions: DataFrame) -> DataFrame:
    """Invoice rows with exactly one of payment date and paid amount, with their line count."""
    conflicts = invoices.where(
        F.col("payment_date").isNull() != F.col("paid_gross").isNull()
    ).select(
        "invoice_id",
        "source_file",
        "row_index",
        F.when(F.col("paid_gross").isNull(), "date_without_amount")
        .otherwise("amount_without_date")
        .alias("conflict"),
        F.when(F.col("payment_date").isNull(), "Pending").otherwise("Paid").alias("view_status"),
    )
    lines = _lines_per_invoice(positions).select("line_invoice_id", "lines")
    joined = join_spreading_nulls(
        conflicts, lines, "invoice_id", "line_invoice_id", "left", ("source_file", "row_index")
    )
    return joined.select(
        "invoice_id",
        "source_file",
        "row_index",
        "conflict",
        "view_status",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def line_invoice_customer_mismatch(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """(line, invoice row) pairs whose non-null customer numbers differ."""
    lines = positions.where(
        F.col("invoice_id").isNotNull() & F.col("customer_id").isNotNull()
    ).select("position_id", "invoice_id", F.col("customer_id").alias("line_customer_id"), "net_amount")
    inv = invoices.where(
        F.col("invoice_id").isNotNull() & F.col("customer_id").isNotNull()
    ).select(
        F.col("invoice_id").alias("inv_id"),
        F.col("customer_id").alias("invoice_customer_id"),
        F.col("source_file").alias("invoice_file"),
    )
    return (
        lines.join(inv, lines.invoice_id == inv.inv_id)
        .where(F.col("line_customer_id") != F.col("invoice_customer_id"))
        .select(
            "position_id",
            "invoice_id",
            "line_customer_id",
            "invoice_customer_id",
            "net_amount",
            "invoice_file",
        )
    )


def publisher_monthly_statement(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per invoice customer and invoice month: invoices, lines, revenue and unpaid lines."""
    lines = _lines_per_invoice(positions)
    inv = invoices.select(
        "invoice_id",
        "customer_id",
        "source_file",
        "row_index",
        month_of("invoice_date").alias("month"),
        lacks_payment().alias("unpaid"),
    )
    pairs = join_spreading_nulls(inv, lines, "invoice_id", "line_invoice_id", "left", ("source_file", "row_index"))
    return pairs.groupBy("customer_id", "month").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("amount").cast(MONEY_SUM).alias("net_revenue"),
        F.coalesce(F.sum(F.when(F.col("unpaid"), F.col("lines"))), F.lit(0))
        .cast("bigint")
        .alias("unpaid_lines"),
    )


def publisher_running_revenue(statement: DataFrame) -> DataFrame:
    """Monthly revenue per publisher with running total, previous month and months active.

    The window runs over the monthly statement (one row per publisher and
    month), so even the largest publisher's partition is a few dozen rows.
    """
    rows = statement.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("net_revenue").over(w)
    return rows.select(
        "customer_id",
        "month",
        "net_revenue",
        F.sum("net_revenue").over(upto).cast("decimal(38,4)").alias("cumulative_revenue"),
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev)
        .cast(MONEY_SUM)
        .alias("prev_month_revenue"),
        F.count(F.lit(1)).over(upto).cast("bigint").alias("months_active"),
    )


# Raw source columns per table with the typed column that reads them
# (None for text kept as is).
_PROFILE = {
    "positions": {raw: (name, rd) for name, (raw, rd) in typed.POSITION_FIELDS.items() if rd},
    "invoices": {raw: (name, rd) for name, (raw, rd) in typed.INVOICE_FIELDS.items() if rd},
    "customers": {"customer_no": ("customer_id", typed.CUSTOMER_FIELDS["customer_id"][1]),
                  "publisher_name": ("customer_name", None),
                  "region": ("region", None)},
}


def raw_column_profile(positions_raw: DataFrame, invoices_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Per raw source column: rows, real nulls, missing tokens, unreadable values, distinct texts."""
    parts = []
    for table, raw in (("positions", positions_raw), ("invoices", invoices_raw), ("customers", customers_raw)):
        cells = []
        for col, (_name, reader) in _PROFILE[table].items():
            unreadable = F.lit(False) if reader is None else (~is_missing(col) & reader(col).isNull())
            cells.append(
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("value"),
                    (F.col(col).isNotNull() & is_missing(col)).alias("token"),
                    unreadable.alias("unreadable"),
                )
            )
        parts.append(raw.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells))))
    cells = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("token")).alias("tokens"),
        F.count_if(F.col("unreadable")).alias("unreadable"),
        F.countDistinct("value").alias("distinct_texts"),
    )


def placeholder_revenue_by_publisher(positions: DataFrame) -> DataFrame:
    """Per line customer (null a group) with placeholder lines: placeholder vs total revenue."""
    per = positions.groupBy("customer_id").agg(
        F.count_if(is_placeholder()).alias("placeholder_lines"),
        F.sum(F.when(is_placeholder(), F.col("net_amount"))).cast(MONEY_SUM).alias("placeholder_revenue"),
        F.sum("net_amount").cast(MONEY_SUM).alias("total_revenue"),
    )
    return per.where(F.col("placeholder_lines") > 0).select(
        "customer_id",
        F.col("placeholder_lines").cast("bigint").alias("placeholder_lines"),
        "placeholder_revenue",
        "total_revenue",
        F.when(
            F.col("total_revenue") != 0,
            F.col("placeholder_revenue").cast("double") / F.col("total_revenue").cast("double"),
        ).alias("share"),
    )


def unpaid_exposure_by_publisher(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per invoice customer: lines and amount on invoices lacking payment data."""
    unpaid = invoices.where(F.col("invoice_id").isNotNull() & lacks_payment()).select(
        "invoice_id", "customer_id"
    )
    lines = _lines_per_invoice(positions)
    pairs = unpaid.join(lines, unpaid.invoice_id == lines.line_invoice_id)
    return pairs.groupBy("customer_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").cast(MONEY_SUM).alias("exposure"),
        F.countDistinct("invoice_id").alias("invoices"),
    )


def duplicate_customer_numbers(customers: DataFrame, positions: DataFrame) -> DataFrame:
    """Customer numbers held by several publisher rows, with names and affected lines."""
    shared = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.array_join(F.array_sort(F.collect_list("customer_name")), " | ").alias("names"),
        )
        .where(F.col("holders") > 1)
    )
    lines = (
        positions.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("line_customer_id"))
        .agg(F.count(F.lit(1)).alias("affected_lines"))
    )
    return shared.join(lines, shared.customer_id == lines.line_customer_id, "left").select(
        "customer_id",
        F.col("holders").cast("bigint").alias("holders"),
        "names",
        F.coalesce(F.col("affected_lines"), F.lit(0)).cast("bigint").alias("affected_lines"),
    )


def invoice_total_mismatch(invoices: DataFrame, positions: DataFrame) -> DataFrame:
    """Invoice rows with lines whose stated net total differs from the sum of the lines."""
    lines = _lines_per_invoice(positions)
    inv = invoices.where(F.col("invoice_id").isNotNull())
    joined = inv.join(lines, inv.invoice_id == lines.line_invoice_id)
    lines_total = F.col("amount").cast(MONEY_SUM)
    differs = F.when(
        F.col("net_total").isNull() & lines_total.isNull(), F.lit(False)
    ).otherwise(~F.col("net_total").eqNullSafe(lines_total))
    return joined.where(differs).select(
        "invoice_id",
        "source_file",
        "row_index",
        "net_total",
        lines_total.alias("lines_total"),
        (F.col("net_total") - lines_total).cast("decimal(30,4)").alias("difference"),
    )


def orphan_position_revenue(spark, positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Line revenue the revenue view drops: reference missing, or naming no invoice.

    Lines with a null reference never enter the join, so they cannot pile up
    in the one shuffle partition that null keys would hash to.
    """
    def summary(rows: DataFrame, reason: str) -> DataFrame:
        return rows.agg(
            F.lit(reason).alias("reason"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
            F.count_if(is_placeholder()).cast("bigint").alias("placeholder_lines"),
        )

    missing = positions.where(F.col("invoice_id").isNull())
    known = invoices.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    unknown = positions.where(F.col("invoice_id").isNotNull()).join(known, "invoice_id", "left_anti")
    return summary(missing, "missing").unionByName(summary(unknown, "unknown"))


def distinct_media_by_publisher(positions: DataFrame) -> DataFrame:
    """Per line customer (null a group): lines and distinct media numbers.

    The count is exact: lines first reduce to distinct pairs where they lie, so it costs little more than a sketch,
    and the sketch's error would exceed 5% for some of several thousand publishers.
    """
    return positions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("media_id").cast("double").alias("distinct_media"),
    )


def amount_quantiles(positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts for placeholder and actual media."""
    rows = positions.where(F.col("net_amount").isNotNull()).withColumn(
        "media_type", F.when(is_placeholder(), "Placeholder").otherwise("Actual")
    )
    q = F.percentile_approx(F.col("net_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("media_type").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "media_type",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def payment_lag_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per invoice month: invoices with both dates and the median and 90th percentile lag in days."""
    lag = days_between("invoice_date", "payment_date")
    rows = invoices.where(F.col("payment_date").isNotNull() & F.col("invoice_date").isNotNull())
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return rows.groupBy(month_of("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("_q")
    ).select("month", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def lines_for_media(positions: DataFrame, media_id) -> DataFrame:
    """Lines of one media number; the number is bound as a literal value, never as query text."""
    return positions.where(F.col("media_id") == F.lit(media_id).cast("bigint")).select(
        "position_id", "invoice_id", "customer_id", "net_amount", "publication_date", "source_file", "row_index"
    )


def invoice_vat_check(invoices: DataFrame) -> DataFrame:
    """Invoices paid more than half a cent off the net total plus VAT, and whether extra costs explain it."""

    def gross(net: Column) -> Column:
        return (net * (100 + F.col("vat_rate")) / 100).cast("decimal(38,6)")

    expected = gross(F.col("net_total"))
    with_costs = gross(F.col("net_total") + F.coalesce("extra_costs", F.lit(0)))
    tolerance = F.lit("0.005").cast("decimal(4,3)")
    return (
        invoices.withColumn("expected_gross", expected)
        .withColumn("difference", (F.col("paid_gross") - F.col("expected_gross")).cast("decimal(38,6)"))
        .where(F.abs("difference") > tolerance)
        .select(
            "invoice_id", "source_file", "row_index", "net_total", "vat_rate", "extra_costs", "paid_gross",
            "expected_gross", "difference",
            (F.abs(F.col("paid_gross") - with_costs) <= tolerance).alias("extra_costs_explain"),
        )
    )


LINE_CONTENT = ("invoice_ref", "customer_ref", "net_amount", "media_ref", "published_at")


def duplicate_position_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Records whose line id repeats with other content in the same file, and the fields that differ.

    Contents are compared by their smallest and largest hash per line id, which needs no grouping of texts; only the
    conflicting ids then meet their records.
    """
    found = []
    for name, raw in tables.items():
        differs = [
            F.when(F.min(F.xxhash64(c)) != F.max(F.xxhash64(c)), c) for c in LINE_CONTENT
        ]
        conflicts = (
            raw.groupBy("source_file", "position_id")
            .agg(F.concat_ws(",", *differs).alias("differs_in"), F.count_distinct("row_index").alias("records"))
            .where(F.col("differs_in") != "")
        )
        found.append(
            raw.select("source_file", "position_id", "row_index")
            .join(conflicts, ["source_file", "position_id"])
            .distinct()
            .select(F.lit(name).alias("table_name"), "source_file", "row_index", "position_id", "records", "differs_in")
        )
    return functools.reduce(DataFrame.unionByName, found)
