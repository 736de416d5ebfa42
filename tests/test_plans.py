"""Jobs move no more than they need: what their plans shuffle."""

from __future__ import annotations

from billing_audit import storage
from billing_audit.operators import history, ledger, revenue
from billing_audit.plans import refresh
from billing_audit.sources import BillingTables
from billing_audit.streaming import jobs as streams


def _plan(rows, capsys) -> str:
    rows.explain()
    return capsys.readouterr().out


def test_refused_rows_are_found_in_one_pass_over_the_exports(spark, sf001, capsys, monkeypatch):
    written = []
    monkeypatch.setattr(storage.PartTable, "write", lambda table, part, rows: written.append(rows))
    database = storage.new_database(spark, "plans")
    refresh.hold_back(BillingTables(spark, sf001).positions, "positions", f"{database}.held_back", storage.WHOLE)
    plan = _plan(written[0], capsys)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_lines_meet_their_issues_before_names_are_added(spark, sf001, capsys):
    t = BillingTables(spark, sf001)
    rows = revenue.revenue_with_open_issues(t.typed_positions, t.typed_invoices, t.typed_customers, t.issue_log)
    joins = [line for line in _plan(rows, capsys).splitlines() if "Join" in line]
    assert "_jn_key" in joins[0] and "issue_position_id" in joins[-1]


def test_labels_of_changed_lines_are_added_last(spark, sf001, capsys):
    t = BillingTables(spark, sf001)
    plan = _plan(history.revenue_changes(t.typed_positions, t.typed_invoices), capsys)
    assert plan.index("Pending") < plan.index("Window")


def test_lines_meet_invoices_unsorted(spark, sf001, capsys):
    t = BillingTables(spark, sf001)
    view = revenue.revenue_view(t.typed_positions, t.typed_invoices, t.typed_customers)
    plan = _plan(revenue.revenue_breakdown(view), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")


def test_invoices_meet_the_numbers_of_lines_unsorted(spark, sf001, capsys):
    t = BillingTables(spark, sf001)
    plan = _plan(ledger.empty_invoice_issues(t.typed_positions, t.typed_invoices), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_lines_meet_unpaid_invoices_unsorted(spark, sf001, capsys):
    t = BillingTables(spark, sf001)
    plan = _plan(ledger.missing_payment_issues(t.typed_positions, t.typed_invoices), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_arriving_lines_are_sorted_once(spark, sf001, capsys, monkeypatch, scratch_dir):
    monkeypatch.setattr(storage.PartTable, "write", lambda table, part, rows: rows.explain())
    raw = BillingTables(spark, sf001).positions
    raw.write.parquet(f"{scratch_dir}/landing")
    table = f"{storage.new_database(spark, 'plans')}.kept"
    streams.ingest_positions(spark, f"{scratch_dir}/landing", raw.schema, table, f"{scratch_dir}/progress")
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan
