"""Ready-to-run jobs over one delivery folder.

Each job takes a ``SparkSession`` and the folder holding the delivery's
Parquet tables (``positions``, ``invoices``, ``customers``, ``issue_log``)
and returns a DataFrame.  Jobs only compose operators; jobs that write
(loads, ledger runs, streams) live in ``billing_audit.plans`` and
``billing_audit.streaming`` and take their storage locations from the
session (see ``billing_audit.storage``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit.config import PLACEHOLDER_MEDIA_ID
from billing_audit import storage
from billing_audit.operators import (
    audit,
    constraints,
    history,
    ledger,
    models,
    replay,
    reports,
    revenue,
    settlement,
    validation,
    versions,
)
from billing_audit.plans import delivery, load, refresh, repair
from billing_audit.plans.ledger import IssueLedger
from billing_audit.operators.typing import CUSTOMER_FIELDS, INVOICE_FIELDS, POSITION_FIELDS
from billing_audit.sources import BillingTables
from billing_audit.sources.tables import read_table
from billing_audit.storage import PartTable

# Moment at which the ledger jobs stamp and age issues unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)


def _t(spark: SparkSession, folder: str) -> BillingTables:
    return BillingTables(spark, folder)


# --- typed tables ------------------------------------------------------------


def typed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).typed_positions.select(*POSITION_FIELDS, "source_file", "row_index")


def typed_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).typed_invoices.select(*INVOICE_FIELDS, "source_file", "row_index")


def typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).typed_customers.select(*CUSTOMER_FIELDS, "source_file", "row_index")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return constraints.constraint_violations(t.positions, t.invoices, t.customers)


# --- audit -------------------------------------------------------------------


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.audit_figures(t.typed_positions, t.typed_invoices)


def missing_payment_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.missing_payment_count(t.typed_positions, t.typed_invoices)


def placeholder_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return audit.placeholder_revenue(_t(spark, folder).typed_positions)


def empty_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.empty_invoice_count(t.typed_positions, t.typed_invoices)


def audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.audit_by_month(t.typed_positions, t.typed_invoices)


# --- revenue view --------------------------------------------------------------


def revenue_view(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled revenue view, published as the temporary view ``revenue_view``."""
    t = _t(spark, folder)
    return revenue.publish_revenue_view(t.typed_positions, t.typed_invoices, t.typed_customers)


def _view(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.revenue_view(t.typed_positions, t.typed_invoices, t.typed_customers)


def revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_breakdown(_view(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_region(_view(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_month(_view(spark, folder))


def revenue_with_open_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.revenue_with_open_issues(t.typed_positions, t.typed_invoices, t.typed_customers, t.issue_log)


# --- issues ----------------------------------------------------------------------


def missing_payment_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.missing_payment_issues(t.typed_positions, t.typed_invoices)


def placeholder_media_issues(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.placeholder_media_issues(_t(spark, folder).typed_positions)


def empty_invoice_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.empty_invoice_issues(t.typed_positions, t.typed_invoices)


def issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ledger.issue_counts(spark, t.typed_positions, t.typed_invoices)


def open_issue_backlog(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ledger.open_issue_backlog(_t(spark, folder).issue_log, as_of)


def issue_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.issue_resolution_times(_t(spark, folder).issue_log)


def issue_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.issue_summary_by_day(_t(spark, folder).issue_log)


# --- validation --------------------------------------------------------------------


def valid_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_customer_keys(_t(spark, folder).customers)


def valid_invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_invoice_keys(_t(spark, folder).invoices)


def invoice_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validation.invoice_missing_keys(_t(spark, folder).invoices)


def invoice_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.invoice_unknown_customer(t.invoices, validation.valid_customer_keys(t.customers))


def position_missing_invoice(spark: SparkSession, folder: str) -> DataFrame:
    return validation.position_missing_invoice(_t(spark, folder).positions)


def position_unknown_invoice(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.position_unknown_invoice(t.positions, validation.valid_invoice_keys(t.invoices))


def position_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.position_unknown_customer(
        t.positions, validation.valid_customer_keys(t.customers)
    )


def position_placeholder_media(spark: SparkSession, folder: str) -> DataFrame:
    return validation.position_placeholder_media(_t(spark, folder).positions)


def _findings(t: BillingTables) -> DataFrame:
    return validation.validation_findings(t.invoices, t.positions, t.customers)


def _stored_findings(t: BillingTables) -> DataFrame:
    return delivery.stored_findings(_findings(t), f"{storage.new_folder(t.invoices.sparkSession, 'validation')}/findings")


def validation_findings(spark: SparkSession, folder: str) -> DataFrame:
    """All findings; their number and the first ten are logged."""
    findings = _stored_findings(_t(spark, folder))
    delivery.report_findings(findings)
    return findings


def validation_report_top(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_report_top(_stored_findings(_t(spark, folder)))


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_counts(spark, _findings(_t(spark, folder)))


def findings_by_file(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return validation.findings_by_file(t.invoices, t.positions, _stored_findings(t))


def findings_review_sample(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    return validation.findings_review_sample(_findings(_t(spark, folder)), 100, seed)


# --- reports -------------------------------------------------------------------------


def top_publishers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_publishers_by_revenue(_t(spark, folder).typed_positions, 10)


def top_media_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_media_items(_t(spark, folder).typed_positions, 20)


def approx_frequent_media(spark: SparkSession, folder: str) -> DataFrame:
    return reports.frequent_media(_t(spark, folder).typed_positions, 0.001)


def payment_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.payment_field_conflicts(t.typed_invoices, t.typed_positions)


def line_invoice_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.line_invoice_customer_mismatch(t.typed_positions, t.typed_invoices)


def publisher_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.publisher_monthly_statement(t.typed_positions, t.typed_invoices)


def publisher_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_running_revenue(publisher_monthly_statement(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.raw_column_profile(t.positions, t.invoices, t.customers)


def placeholder_revenue_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return reports.placeholder_revenue_by_publisher(_t(spark, folder).typed_positions)


def unpaid_exposure_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.unpaid_exposure_by_publisher(t.typed_positions, t.typed_invoices)


def duplicate_customer_numbers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.duplicate_customer_numbers(t.typed_customers, t.typed_positions)


def invoice_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.invoice_total_mismatch(t.typed_invoices, t.typed_positions)


def invoice_vat_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose payment differs from the net total plus VAT."""
    return reports.invoice_vat_check(_t(spark, folder).typed_invoices)


def duplicate_position_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids that stand for different lines within one export file, which a load refuses."""
    return reports.duplicate_position_ids({n: read_table(spark, folder, n) for n in ("positions", "manual_positions")})


def orphan_position_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.orphan_position_revenue(spark, t.typed_positions, t.typed_invoices)


def approx_distinct_media_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_media_by_publisher(_t(spark, folder).typed_positions)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.amount_quantiles(_t(spark, folder).typed_positions)


def approx_payment_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_lag_quantiles(_t(spark, folder).typed_invoices)


def lines_for_media(spark: SparkSession, folder: str, media_id=PLACEHOLDER_MEDIA_ID) -> DataFrame:
    return reports.lines_for_media(_t(spark, folder).typed_positions, media_id)


# --- versions ------------------------------------------------------------------------


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_by_key(_t(spark, folder).typed_positions, "position_id")


def latest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_by_key(_t(spark, folder).typed_invoices, "invoice_id")


def invoice_state_as_of(
    spark: SparkSession, folder: str, as_of=dt.datetime(2024, 6, 30, 23, 59, 59)
) -> DataFrame:
    return versions.state_as_of(_t(spark, folder).typed_invoices, as_of)


def invoice_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return versions.invoice_corrections(_t(spark, folder).typed_invoices)


def position_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return versions.position_corrections(_t(spark, folder).typed_positions)


def repeated_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return versions.repeated_export_lines(t.positions, t.invoices)


def file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return versions.file_completeness(t.positions, t.invoices)


# --- settlement ----------------------------------------------------------------------


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return settlement.revenue_bridge(t.typed_positions, t.typed_invoices)


def allocate_payments_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return settlement.allocated_payments(t.typed_positions, t.typed_invoices)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return settlement.revenue_restatements(t.typed_positions, t.typed_invoices)


def recover_publisher_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per publisher, with lines that name no publisher under that of their invoice."""
    lines, invoices = latest_positions(spark, folder), latest_invoices(spark, folder)
    return settlement.recovered_revenue(lines, invoices, _t(spark, folder).typed_customers)


def month_end_receivables(
    spark: SparkSession, folder: str, first: str = "2022-01-01", last: str = "2024-12-01"
) -> DataFrame:
    """What each publisher owed at the end of every month, by age of the invoices."""
    return settlement.month_end_receivables(latest_invoices(spark, folder), first, last)


def ledger_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.snapshot_changes(_t(spark, folder).issue_log, read_table(spark, folder, "issue_log_later"))


def verify_issue_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Was each issue true when it was logged, when it was closed, and after all exports?"""
    t = _t(spark, folder)
    return history.verified_issues(t.issue_log, t.typed_positions, t.typed_invoices)


# --- jobs that write (under the session's shared checkpoint folder) -------------------


def _ledger(spark: SparkSession, folder: str) -> IssueLedger:
    """A fresh ledger that starts from the delivery's issue_log."""
    return IssueLedger.start(spark, f"{storage.new_database(spark, 'ledger')}.issues", _t(spark, folder).issue_log)


def log_quality_issues(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One ledger run over the delivery; returns the ledger after the run."""
    t = _t(spark, folder)
    book = _ledger(spark, folder)
    book.append_run(ledger.detect_issues(t.typed_positions, t.typed_invoices), as_of)
    return book.read()


def resume_issue_logging(
    spark: SparkSession, folder: str, run_id: str = "r-20250115", as_of=DEFAULT_AS_OF, name: str | None = None
) -> DataFrame:
    """A ledger run that happens exactly once per ``run_id``, however often it is started.

    ``name`` is the catalog table of the ledger; without it, a fresh ledger starts from the delivery's issue_log.
    """
    t = _t(spark, folder)
    book = IssueLedger.start(spark, name, t.issue_log) if name else _ledger(spark, folder)
    detections = ledger.detect_issues(t.typed_positions, t.typed_invoices)
    book.append_run(detections, as_of, run_id=run_id)
    # Starting the same run again after it completed appends nothing.
    book.append_run(detections, as_of, run_id=run_id)
    return book.read()


def reconcile_issue_ledger(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Idempotent ledger update; returns the new ledger snapshot."""
    t = _t(spark, folder)
    book = _ledger(spark, folder)
    book.reconcile(ledger.detected_triples(t.typed_positions, t.typed_invoices), as_of)
    return book.read()


def replay_ledger_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replay.replay_episodes(t.typed_positions, t.typed_invoices)


def load_billing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three exports into a fresh database; returns the load report."""
    t = _t(spark, folder)
    raw = {"positions": t.positions, "invoices": t.invoices, "customers": t.customers}
    return load.load_tables(spark, raw, storage.new_database(spark, "load"))


def incremental_position_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load line export files, each exactly once, into a fresh table."""
    database = storage.new_database(spark, "files")
    load.load_new_files(_t(spark, folder).positions, database)
    return spark.table(f"{database}.lines_by_file").drop("part")


def repair_billing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Mend the exports so that they load, load them into a fresh database, and report every repair."""
    t = _t(spark, folder)
    raw = {"positions": t.positions, "invoices": t.invoices, "customers": t.customers}
    return repair.repair_exports(spark, raw, storage.new_folder(spark, "repair"), storage.new_database(spark, "repaired"))


def revenue_change_feed(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Rows added to, changed in or removed from published revenue, month by month.

    They are stored in the catalog table ``name`` (by default in a fresh database) with one part per month, such as
    ``2024-03-01``, so that a dashboard reads only the months it lacks.
    """
    t = _t(spark, folder)
    changes = history.revenue_changes(t.typed_positions, t.typed_invoices)
    feed = PartTable(spark, name or f"{storage.new_database(spark, 'feed')}.revenue_changes", changes.schema)
    feed.write_parts(changes.withColumn("part", F.col("month").cast("string")).hint("rebalance", "part"))
    return feed.read()


def _gate(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    t = _t(spark, folder)
    out = storage.new_folder(spark, f"gate-{mode}")
    return delivery.write_gate(t.invoices, t.positions, _findings(t), mode, out)


def gate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict gate: rows written as accepted or quarantined with reasons; returns the verdicts."""
    return _gate(spark, folder, "strict")


def gate_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Advisory gate: every row written for loading with its flags; returns the verdicts."""
    return _gate(spark, folder, "advisory")


def run_billing_delivery(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate, quarantine, load, log issues and publish the view for one delivery."""
    t = _t(spark, folder)
    database = storage.new_database(spark, "delivery")
    return delivery.run_delivery(spark, t, database, t.issue_log, as_of, f"delivery-{as_of:%Y-%m-%d}")


def refresh_billing_tables(
    spark: SparkSession, folder: str, name: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Bring lasting tables, ledger and view up to date from the exports in ``folder``; returns the view.

    ``name`` is the catalog database of the tables; without it, each folder of exports has a database of its own.
    """
    source = folder.rstrip("/")
    name = name or f"billing_{hashlib.sha256(source.encode()).hexdigest()[:10]}"
    t = _t(spark, folder)
    return refresh.refresh(spark, t, t.issue_log, name, as_of)


# --- learned estimates -----------------------------------------------------------------


def payment_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.payment_delay_forecast(t.typed_invoices, t.typed_positions, t.typed_customers).drop(
        "actual_delay_days"
    )


def unpaid_invoice_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.unpaid_invoice_risk(t.typed_invoices, t.typed_positions, t.typed_customers)


def placeholder_media_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.placeholder_media_suggestion(t.typed_positions, t.typed_customers)
