"""Every batch query with a plain SQL statement agrees with it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from billing_audit import jobs
from billing_audit import sql as expected
from tests.compare import assert_same, duck

CASES = {
    "typed_positions": expected.TYPED_POSITIONS,
    "typed_invoices": expected.TYPED_INVOICES,
    "typed_customers": expected.TYPED_CUSTOMERS,
    "audit_summary": expected.AUDIT_SUMMARY,
    "missing_payment_count": expected.MISSING_PAYMENT_COUNT,
    "placeholder_revenue": expected.PLACEHOLDER_REVENUE,
    "empty_invoice_count": expected.EMPTY_INVOICE_COUNT,
    "audit_by_month": expected.AUDIT_BY_MONTH,
    "revenue_view": expected.REVENUE_VIEW,
    "revenue_breakdown": expected.REVENUE_BREAKDOWN,
    "revenue_by_region": expected.REVENUE_BY_REGION,
    "revenue_by_month": expected.REVENUE_BY_MONTH,
    "issue_counts": expected.ISSUE_COUNTS,
    "valid_customer_keys": expected.VALID_CUSTOMER_KEYS,
    "valid_invoice_keys": expected.VALID_INVOICE_KEYS,
    "invoice_missing_keys": expected.INVOICE_MISSING_KEYS,
    "invoice_unknown_customer": expected.INVOICE_UNKNOWN_CUSTOMER,
    "position_missing_invoice": expected.POSITION_MISSING_INVOICE,
    "position_unknown_invoice": expected.POSITION_UNKNOWN_INVOICE,
    "position_unknown_customer": expected.POSITION_UNKNOWN_CUSTOMER,
    "position_placeholder_media": expected.POSITION_PLACEHOLDER_MEDIA,
    "open_issue_backlog": expected.OPEN_ISSUE_BACKLOG,
    "issue_summary_by_day": expected.ISSUE_SUMMARY_BY_DAY,
    "issue_resolution_times": expected.ISSUE_RESOLUTION_TIMES,
    "top_publishers_by_revenue": expected.TOP_PUBLISHERS_BY_REVENUE,
    "top_media_items": expected.TOP_MEDIA_ITEMS,
    "approx_frequent_media": expected.APPROX_FREQUENT_MEDIA,
    "payment_field_conflicts": expected.PAYMENT_FIELD_CONFLICTS,
    "line_invoice_customer_mismatch": expected.LINE_INVOICE_CUSTOMER_MISMATCH,
    "publisher_monthly_statement": expected.PUBLISHER_MONTHLY_STATEMENT,
    "publisher_running_revenue": expected.PUBLISHER_RUNNING_REVENUE,
    "raw_column_profile": expected.RAW_COLUMN_PROFILE,
    "placeholder_revenue_by_publisher": expected.PLACEHOLDER_REVENUE_BY_PUBLISHER,
    "unpaid_exposure_by_publisher": expected.UNPAID_EXPOSURE_BY_PUBLISHER,
    "duplicate_customer_numbers": expected.DUPLICATE_CUSTOMER_NUMBERS,
    "invoice_total_mismatch": expected.INVOICE_TOTAL_MISMATCH,
    "invoice_vat_check": expected.INVOICE_VAT_CHECK,
    "duplicate_position_ids": expected.DUPLICATE_POSITION_IDS,
    "revenue_bridge": expected.REVENUE_BRIDGE,
    "revenue_restatements": expected.REVENUE_RESTATEMENTS,
    "recover_publisher_revenue": expected.RECOVER_PUBLISHER_REVENUE,
    "month_end_receivables": expected.MONTH_END_RECEIVABLES,
    "verify_issue_ledger": expected.VERIFY_ISSUE_LEDGER,
    "repair_billing_exports": expected.REPAIR_BILLING_EXPORTS,
    "revenue_change_feed": expected.REVENUE_CHANGE_FEED,
    "ledger_snapshot_diff": expected.LEDGER_SNAPSHOT_DIFF,
    "orphan_position_revenue": expected.ORPHAN_POSITION_REVENUE,
    "lines_for_media": expected.LINES_FOR_MEDIA,
    "latest_positions": expected.LATEST_POSITIONS,
    "latest_invoices": expected.LATEST_INVOICES,
    "invoice_state_as_of": expected.INVOICE_STATE_AS_OF,
    "invoice_corrections": expected.INVOICE_CORRECTIONS,
    "position_corrections": expected.POSITION_CORRECTIONS,
    "repeated_export_lines": expected.REPEATED_EXPORT_LINES,
    "file_completeness": expected.FILE_COMPLETENESS,
    "validation_counts": expected.VALIDATION_COUNTS,
    "validation_report_top": expected.VALIDATION_REPORT_TOP,
    "gate_strict": expected.GATE_STRICT,
    "gate_advisory": expected.GATE_ADVISORY,
    "findings_by_file": expected.FINDINGS_BY_FILE,
    "constraint_violations": expected.CONSTRAINT_VIOLATIONS,
    "revenue_with_open_issues": expected.REVENUE_WITH_OPEN_ISSUES,
}

ISSUE_CASES = {
    "missing_payment_issues": expected.MISSING_PAYMENT_ISSUES,
    "placeholder_media_issues": expected.PLACEHOLDER_MEDIA_ISSUES,
    "empty_invoice_issues": expected.EMPTY_INVOICE_ISSUES,
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf01, con, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, con, CASES[name])


@pytest.mark.parametrize("name", sorted(ISSUE_CASES))
def test_issue_rows_match_sql(spark, sf01, con, name):
    # Notes are free text; the ledger identity is (table, record, type).
    df = getattr(jobs, name)(spark, sf01).select("table_name", "record_id", "issue_type")
    assert assert_same(df, con, ISSUE_CASES[name]) > 0


def test_findings_match_sql(spark, sf01, con):
    # Messages are free wording; every other field is compared.
    df = jobs.validation_findings(spark, sf01).drop("message")
    assert assert_same(df, con, expected.VALIDATION_FINDING_FIELDS) > 0


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_tables(spark, odd_dir, odd_con, name):
    # The odd tables hold nulls, repeated rows and repeated keys in every column.
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_con, CASES[name])


def test_findings_match_sql_on_odd_tables(spark, odd_dir, odd_con):
    df = jobs.validation_findings(spark, odd_dir).drop("message")
    assert assert_same(df, odd_con, expected.VALIDATION_FINDING_FIELDS) > 0
