"""Issue detection and the issue ledger's reports.

Three checks run on typed tables and produce ledger issues:

===================  =========  ==========================================
issue_type           table      detected for
===================  =========  ==========================================
missing_payment      positions  each (line, invoice row) pair whose invoice
                                lacks payment date or paid amount
placeholder_media    positions  each line billed against the placeholder
empty_invoice        invoices   each invoice row with a non-null id that no
                                line refers to
===================  =========  ==========================================

The ledger (``issue_id``, ``table_name``, ``record_id``, ``issue_type``,
``issue_date``, ``resolved_date``, ``notes``) is written by
``billing_audit.plans.ledger``; this module only computes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.functions.times import days_between, moment
from billing_audit.operators.audit import (
    invoice_line_summary,
    is_placeholder,
    lacks_payment,
    referenced_invoice_ids,
)

# issue_type -> (check_order, table_name, note)
CHECKS = {
    "missing_payment": (1, "positions", "Line belongs to an invoice without payment date or amount"),
    "placeholder_media": (2, "positions", "Line is billed against the placeholder media number"),
    "empty_invoice": (3, "invoices", "Invoice has no lines"),
}

ISSUE_COLUMNS = ("table_name", "record_id", "issue_type", "notes")
LEDGER_COLUMNS = (
    "issue_id",
    "table_name",
    "record_id",
    "issue_type",
    "issue_date",
    "resolved_date",
    "notes",
)
TRIPLE = ("table_name", "record_id", "issue_type")


def _issue(record_id: str, issue_type: str):
    _order, table, note = CHECKS[issue_type]
    return [
        F.lit(table).alias("table_name"),
        F.col(record_id).cast("bigint").alias("record_id"),
        F.lit(issue_type).alias("issue_type"),
        F.lit(note).alias("notes"),
    ]


def missing_payment_issues(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """One issue per (line, unpaid invoice row) pair.

    The unpaid invoices of a partition are few beside its lines, so they are hashed and the lines are not sorted.
    """
    unpaid = invoices.where(F.col("invoice_id").isNotNull() & lacks_payment()).select(
        F.col("invoice_id").alias("unpaid_invoice_id")
    )
    lines = positions.where(F.col("invoice_id").isNotNull()).select("position_id", "invoice_id")
    pairs = lines.join(unpaid.hint("shuffle_hash"), lines.invoice_id == unpaid.unpaid_invoice_id)
    return pairs.select(*_issue("position_id", "missing_payment"))


def placeholder_media_issues(positions: DataFrame) -> DataFrame:
    """One issue per line billed against the placeholder, orphans included."""
    return positions.where(is_placeholder()).select(*_issue("position_id", "placeholder_media"))


def empty_invoice_issues(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """One issue per invoice row with a non-null id that no line refers to."""
    inv = invoices.where(F.col("invoice_id").isNotNull()).select("invoice_id")
    return inv.join(referenced_invoice_ids(positions).hint("shuffle_hash"), "invoice_id", "left_anti").select(
        *_issue("invoice_id", "empty_invoice")
    )


def detect_issues(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """All detections of one run, duplicates kept."""
    return (
        missing_payment_issues(positions, invoices)
        .unionByName(placeholder_media_issues(positions))
        .unionByName(empty_invoice_issues(positions, invoices))
    )


def detected_triples(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (table_name, record_id, issue_type) of one run."""
    return detect_issues(positions, invoices).select(*TRIPLE).distinct()


def issue_counts(spark, positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Issues per check (always three rows) plus a 'total' row with order 0.

    Counts come from per-invoice aggregates, so the line/invoice pairs are
    never materialised.
    """
    s = invoice_line_summary(positions, invoices)
    figures = s.agg(
        F.coalesce(F.sum(F.col("lines") * F.col("unpaid_rows")), F.lit(0)).alias("missing_payment"),
        F.coalesce(F.sum("placeholder_lines"), F.lit(0)).alias("placeholder_media"),
        F.coalesce(
            F.sum(
                F.when(
                    F.col("line_invoice_id").isNull() & F.col("invoice_id").isNotNull(),
                    F.col("invoice_rows"),
                )
            ),
            F.lit(0),
        ).alias("empty_invoice"),
    )
    stacked = figures.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("issue_type"),
                        F.lit(order).cast("int").alias("check_order"),
                        F.col(name).cast("bigint").alias("issues"),
                    )
                    for name, (order, _t, _n) in CHECKS.items()
                ],
                F.struct(
                    F.lit("total").alias("issue_type"),
                    F.lit(0).cast("int").alias("check_order"),
                    (F.col("missing_payment") + F.col("placeholder_media") + F.col("empty_invoice"))
                    .cast("bigint")
                    .alias("issues"),
                ),
            )
        )
    )
    return stacked


def reconcile(ledger: DataFrame, detected: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Idempotent ledger update: (existing rows updated, new triples without ids).

    Open rows whose triple is no longer detected are closed at ``as_of``;
    detected triples without an open row become new issues.  Several open
    rows of one detected triple all stay open.
    """
    ts = moment(as_of)
    hit = detected.select(*TRIPLE).distinct().withColumn("_detected", F.lit(True))
    marked = ledger.join(hit, list(TRIPLE), "left")
    close = F.col("resolved_date").isNull() & F.col("_detected").isNull()
    resolved = F.when(close, ts).otherwise(F.col("resolved_date"))
    existing = marked.withColumn("resolved_date", resolved).select(*ledger.columns)
    open_triples = ledger.where(F.col("resolved_date").isNull()).select(*TRIPLE).distinct()
    new = (
        detected.select(*TRIPLE)
        .distinct()
        .join(open_triples, list(TRIPLE), "left_anti")
        .select(
            *TRIPLE,
            F.element_at(
                F.create_map(*[x for k, v in CHECKS.items() for x in (F.lit(k), F.lit(v[2]))]),
                F.col("issue_type"),
            ).alias("notes"),
        )
    )
    return existing, new


# --- reports over the ledger -----------------------------------------------


def open_issue_backlog(ledger: DataFrame, as_of) -> DataFrame:
    """Each open (table, record, type) once, with first/last detection and age in days."""
    ts = moment(as_of)
    return (
        ledger.where(F.col("resolved_date").isNull())
        .groupBy(*TRIPLE)
        .agg(
            F.min("issue_date").alias("first_detected"),
            F.max("issue_date").alias("last_detected"),
            F.count(F.lit(1)).alias("detections"),
            F.min("issue_id").alias("first_issue_id"),
        )
        .withColumn(
            "age_days",
            F.datediff(ts.cast("date"), F.col("first_detected").cast("date")).cast("int"),
        )
    )


def issue_resolution_times(ledger: DataFrame) -> DataFrame:
    """Per issue type: logged, resolved, open, and mean/max/lower-median resolution days."""
    days = days_between("issue_date", "resolved_date")
    return ledger.withColumn("_days", days).groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("logged"),
        F.count("resolved_date").alias("resolved"),
        F.count_if(F.col("resolved_date").isNull()).alias("open"),
        F.avg("_days").cast("double").alias("mean_days"),
        F.max("_days").cast("double").alias("max_days"),
        # percentile_disc(0.5) is the value at place ceil(n/2): the lower median.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("double").alias("median_days"),
    )


def issue_summary_by_day(ledger: DataFrame) -> DataFrame:
    """Issues opened per (table, type, day), split into still open and resolved."""
    return ledger.groupBy(
        "table_name", "issue_type", F.col("issue_date").cast("date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(F.col("resolved_date").isNull()).alias("still_open"),
        F.count("resolved_date").alias("resolved"),
        F.countDistinct("record_id").alias("distinct_records"),
    )


def snapshot_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Issues that two snapshots of the ledger do not hold alike: added, removed, closed or altered.

    ``closed`` are issues that only gained a resolved date.  A reconciliation adds and closes; anything else was done by
    hand.
    """
    fields = LEDGER_COLUMNS[1:]

    def side(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select("issue_id", F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in fields])

    both = side(earlier, "old").join(side(later, "new"), "issue_id", "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), c) for c in fields])
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when((differing == "resolved_date") & F.col("old_resolved_date").isNull(), "closed")
        .when(differing != "", "altered")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "issue_id",
        "change",
        F.when(F.col("change").isin("closed", "altered"), differing).alias("changed_columns"),
        *[f"{name}_{c}" for c in fields for name in ("old", "new")],
    )
