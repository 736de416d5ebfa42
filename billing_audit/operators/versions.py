"""Re-sent rows: latest versions, corrections, repeats and file completeness.

Exports re-send lines and invoices: identical copies (same file and record
number) and corrected versions (a later file with other content).  The
latest version of a key is the one with the greatest
(``exported_at``, ``source_file``, ``row_index``).

"Keep the latest per key" is a grouped maximum rather than a ranking
window: the aggregation has a map-side partial step, so repeated copies
collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.functions.times import moment
from billing_audit.operators.audit import lacks_payment

VERSION_ORDER = ("exported_at", "source_file", "row_index")


def latest_by_key(rows: DataFrame, key: str, version_order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest version order."""
    others = [c for c in rows.columns if c != key]
    # The version order comes first, so it decides the maximum, and no column is moved twice.
    version = F.struct(*version_order, *[c for c in others if c not in version_order])
    latest = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("_row"))
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def one_copy_each(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """Every record of every export file once: rows with the same file and record number are copies.

    Rows go by the columns ``dealt_by`` (equal for copies) to the partitions, where a single sort brings copies together and
    leaves the rows in that order.  So unlike with ``dropDuplicates``, all that follows by these columns moves and sorts
    nothing again.
    """
    record = dict.fromkeys([*dealt_by, "source_file", "row_index"])
    copy = F.row_number().over(Window.partitionBy(*record).orderBy("exported_at"))
    return rows.repartition(*dealt_by).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def version_spans(rows: DataFrame, key: str) -> DataFrame:
    """Each version with ``until``, the moment at which a later one replaced it (null: never).

    A version was the latest at every moment from its ``exported_at`` until just before ``until``.  Versions that others of
    the same moment replaced never were, and are left out, as are rows without the key.
    """
    until = F.lead("exported_at").over(Window.partitionBy(key).orderBy(*VERSION_ORDER))
    spans = rows.where(F.col(key).isNotNull()).withColumn("until", until)
    return spans.where(F.col("until").isNull() | (F.col("until") > F.col("exported_at")))


def state_as_of(invoices: DataFrame, as_of) -> DataFrame:
    """Each invoice as exported by ``as_of``: its latest version then, with payment status."""
    ts = moment(as_of)
    latest = latest_by_key(invoices.where(F.col("exported_at") <= ts), "invoice_id")
    return latest.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "payment_date",
        "paid_gross",
        F.when(F.col("payment_date").isNull(), "Pending").otherwise("Paid").alias("payment_status"),
        "source_file",
        "exported_at",
    )


def _versions(distinct_rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows of keys that have more than one, numbered in version order."""
    corrected = (
        distinct_rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select(key)
    )
    rows = distinct_rows.join(corrected, key, "left_semi")
    w = Window.partitionBy(key).orderBy(*VERSION_ORDER)
    return rows.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "is_latest", F.col("version") == F.max("version").over(Window.partitionBy(key))
    )


def invoice_corrections(invoices_typed: DataFrame) -> DataFrame:
    """Every version of invoices re-sent with other content, and whether payment arrived later.

    Copies share file and record number, so distinct rows are distinct
    (``source_file``, ``row_index``) pairs.
    """
    rows = invoices_typed.where(F.col("invoice_id").isNotNull()).dropDuplicates(
        ["source_file", "row_index"]
    )
    v = _versions(rows, "invoice_id")
    paid = ~lacks_payment()
    prev_paid = F.lag(paid).over(Window.partitionBy("invoice_id").orderBy("version"))
    payment_added = F.coalesce((F.col("version") > 1) & paid & ~prev_paid, F.lit(False))
    return v.select(
        "invoice_id",
        "version",
        "source_file",
        "row_index",
        "exported_at",
        "payment_date",
        "paid_gross",
        "is_latest",
        payment_added.alias("payment_added"),
    )


def position_corrections(positions_typed: DataFrame) -> DataFrame:
    """Every version of invoice lines re-sent with other content."""
    rows = positions_typed.dropDuplicates(["source_file", "row_index"])
    v = _versions(rows, "position_id")
    return v.select(
        "position_id", "version", "source_file", "row_index", "exported_at", "net_amount", "is_latest"
    )


def repeated_export_lines(positions_raw: DataFrame, invoices_raw: DataFrame) -> DataFrame:
    """Rows delivered more than once identically (all columns equal, nulls equal)."""
    def repeats(raw: DataFrame, table: str) -> DataFrame:
        return (
            raw.groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "source_file", "row_index", "copies")
        )

    return repeats(positions_raw, "positions").unionByName(repeats(invoices_raw, "invoices"))


def file_completeness(positions_raw: DataFrame, invoices_raw: DataFrame) -> DataFrame:
    """Per export file: rows, distinct records, index range, gaps and repeats."""
    def per_file(raw: DataFrame, table: str) -> DataFrame:
        return raw.groupBy("source_file").agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("row_index").alias("records"),
            F.min("row_index").alias("first_index"),
            F.max("row_index").alias("last_index"),
            F.min("exported_at").alias("exported_at_min"),
            F.max("exported_at").alias("exported_at_max"),
        )

    files = per_file(positions_raw, "positions").unionByName(per_file(invoices_raw, "invoices"))
    return files.select(
        "table_name",
        "source_file",
        "rows",
        "records",
        "first_index",
        "last_index",
        (F.col("last_index") + 1 - F.col("records")).alias("gaps"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "exported_at_min",
        "exported_at_max",
    )
