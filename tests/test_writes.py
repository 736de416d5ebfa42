"""Jobs that write: ledger runs, reconciliation, replay, loads and the gate."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from billing_audit import jobs, storage
from billing_audit.operators import ledger as issues
from billing_audit.operators.ordinals import with_consecutive_ids
from billing_audit.operators.revenue import revenue_view
from billing_audit.plans import delivery, refresh
from billing_audit.plans.ledger import IssueLedger
from billing_audit.sources import BillingTables

AS_OF = dt.datetime(2025, 1, 15)


def _issue_total(spark, folder):
    return {r["issue_type"]: r["issues"] for r in jobs.issue_counts(spark, folder).collect()}["total"]


def test_ledger_run_appends_every_detection_with_gapless_ids(spark, sf001):
    prior = spark.read.parquet(f"{sf001}/issue_log.parquet")
    out = jobs.log_quality_issues(spark, sf001)
    total = _issue_total(spark, sf001)
    assert out.count() == prior.count() + total
    top = prior.agg(F.max("issue_id")).first()[0]
    new = out.where(F.col("issue_id") > top)
    ids = sorted(r[0] for r in new.select("issue_id").collect())
    assert ids == list(range(top + 1, top + 1 + total))
    assert new.where(F.col("issue_date") != F.lit(AS_OF)).count() == 0
    assert new.where(F.col("resolved_date").isNotNull()).count() == 0
    # Existing rows are unchanged.
    assert out.where(F.col("issue_id") <= top).exceptAll(prior).count() == 0


def _book(spark, sf001, label):
    issue_log = BillingTables(spark, sf001).issue_log
    return IssueLedger.start(spark, f"{storage.new_database(spark, label)}.issues", issue_log)


def _detections(spark, sf001):
    t = BillingTables(spark, sf001)
    return issues.detect_issues(t.typed_positions, t.typed_invoices)


def test_a_run_counts_its_issues_while_it_writes_them(spark, sf001, monkeypatch):
    book, d = _book(spark, sf001, "counted"), _detections(spark, sf001)
    want = {r["issue_type"]: r["issues"] for r in jobs.issue_counts(spark, sf001).collect()}
    write = storage.PartTable.write

    def last(table, part, rows):
        total = write(table, part, rows)
        monkeypatch.setattr(storage.PartTable, "with_parts", lambda _: pytest.fail("the run was read again"))
        return total

    monkeypatch.setattr(storage.PartTable, "write", last)
    assert book.append_run(d, AS_OF).counts == want


def test_second_run_appends_again(spark, sf001):
    book, d = _book(spark, sf001, "again"), _detections(spark, sf001)
    first = book.append_run(d, AS_OF)
    book.append_run(d, AS_OF)
    assert book.read().count() == 450 + 2 * first.counts["total"]
    assert book.read().select("issue_id").distinct().count() == book.read().count()


def test_resumed_run_is_applied_exactly_once(spark, sf001):
    book = _book(spark, sf001, "resume")
    # A run that stops while it writes leaves nothing behind.
    broken = _detections(spark, sf001).withColumn("notes", F.expr("IF(record_id % 97 = 1, raise_error('stopped'), notes)"))
    with pytest.raises(Exception, match="stopped"):
        book.append_run(broken, AS_OF, "r-1")
    assert book.read().count() == 450 and "r-1" not in book.completed_runs()
    for _ in range(2):
        out = jobs.resume_issue_logging(spark, sf001, run_id="r-1", name=book.table.name)
        assert out.count() == 450 + _issue_total(spark, sf001)


def test_a_run_without_issues_is_complete_too(spark, sf001):
    book, d = _book(spark, sf001, "none"), _detections(spark, sf001)
    assert book.append_run(d.limit(0), AS_OF, "r-1").counts["total"] == 0
    assert not book.append_run(d, AS_OF, "r-1").appended and book.read().count() == 450


def test_reconcile_is_idempotent(spark, sf001):
    t = BillingTables(spark, sf001)
    book = _book(spark, sf001, "reconcile")
    detected = issues.detected_triples(t.typed_positions, t.typed_invoices)
    book.reconcile(detected, AS_OF)
    once = book.read()
    rows_once = sorted(once.collect())
    files = set(once.inputFiles())
    book.reconcile(detected, AS_OF)
    assert sorted(book.read().collect()) == rows_once and set(book.read().inputFiles()) == files
    # Every detected triple has an open row; no open row lacks a detection.
    open_triples = once.where(F.col("resolved_date").isNull()).select(*issues.TRIPLE).distinct()
    assert open_triples.exceptAll(detected.distinct()).count() == 0
    assert detected.distinct().exceptAll(open_triples).count() == 0
    prior = spark.read.parquet(f"{sf001}/issue_log.parquet")
    assert once.where(F.col("issue_id") <= 450).count() == prior.count()
    # One more issue adds a file, and one that is gone rewrites its own part only.
    one = spark.createDataFrame([("positions", -1, "placeholder_media")], list(issues.TRIPLE))
    book.reconcile(detected.unionByName(one), AS_OF)
    more = set(book.read().inputFiles())
    assert files < more and book.read().count() == len(rows_once) + 1
    book.reconcile(detected, AS_OF)
    assert len(more - set(book.read().inputFiles())) == 1


@pytest.mark.parametrize("piece", [2_000, 128 << 20])
def test_ids_do_not_depend_on_how_files_are_cut(spark, scratch_dir, piece):
    """The ids stay consecutive when the numbering's two scans cut the files differently."""
    spark.range(5000).repartition(3).write.option("parquet.block.size", 4096).parquet(f"{scratch_dir}/rows")
    numbered = with_consecutive_ids(spark.read.parquet(f"{scratch_dir}/rows"), 11, "issue_id")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(piece))
    try:
        rows = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["issue_id"] for r in rows) == list(range(11, 5011)) and len({r["id"] for r in rows}) == 5000


def test_replay_matches_a_day_by_day_loop(spark, sf001):
    """Brute force: reconcile after every export day with plain SQL."""
    con = duckdb.connect()
    from billing_audit import sql as expected

    for name in ("positions", "invoices", "customers"):
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    con.execute("CREATE VIEW customers AS SELECT * FROM all_customers")
    days = [r[0] for r in con.execute(
        "SELECT DISTINCT CAST(exported_at AS DATE) d FROM (SELECT exported_at FROM all_positions UNION ALL "
        "SELECT exported_at FROM all_invoices) ORDER BY d").fetchall()]
    detect = expected.TYPED_TABLES + f"""
      SELECT 'positions' t, p.position_id r, 'missing_payment' k FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
        WHERE i.payment_date IS NULL OR i.paid_gross IS NULL
      UNION SELECT 'positions', position_id, 'placeholder_media' FROM tp WHERE media_id = {expected.P}
      UNION SELECT 'invoices', i.invoice_id, 'empty_invoice' FROM ti i WHERE i.invoice_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id)"""
    open_eps: dict = {}
    done = []
    for d in days:
        for name in ("positions", "invoices"):
            con.execute(
                f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} "
                f"WHERE CAST(exported_at AS DATE) <= DATE '{d.isoformat()}'"
            )
        found = {tuple(r) for r in con.execute(detect).fetchall()}
        stamp = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)
        for k in list(open_eps):
            if k not in found:
                done.append((*k, open_eps.pop(k), stamp))
        for k in found:
            open_eps.setdefault(k, stamp)
    want = sorted(done + [(*k, v, None) for k, v in open_eps.items()], key=str)
    got = sorted((tuple(r) for r in jobs.replay_ledger_by_day(spark, sf001).collect()), key=str)
    assert got == want


def test_load_refuses_first_table_with_violations_and_stops(spark, sf001):
    report = {r["table_name"]: r for r in jobs.load_billing_files(spark, sf001).collect()}
    assert report["positions"]["status"] == "refused"
    assert report["positions"]["violations"] == jobs.constraint_violations(spark, sf001).where(
        "table_name = 'positions'"
    ).count()
    assert report["invoices"]["status"] == "skipped" and report["invoices"]["rows_read"] is None
    assert report["customers"]["status"] == "skipped"


def clean_lines(rows):
    return rows.dropDuplicates(["position_id"]).where(
        F.col("invoice_ref").rlike(r"^\d+$") & F.col("customer_ref").rlike(r"^\d{5}$")
        & F.col("net_amount").rlike(r"^-?\d+\.\d+$") & F.col("media_ref").rlike(r"^\d+$")
        & F.col("published_at").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    )


def test_gate_strict_partitions_the_rows(spark, sf001):
    v = jobs.gate_strict(spark, sf001)
    t = BillingTables(spark, sf001)
    assert v.count() == t.positions.count() + t.invoices.count()
    rejected = v.where(~F.col("accepted"))
    assert rejected.where(F.col("reasons").isNull()).count() == 0
    assert rejected.where(F.col("reasons").contains("P4")).count() == 0
    assert v.where(F.col("accepted") & F.col("reasons").isNotNull()).count() == 0


def test_delivery_publishes_view_over_loaded_rows(spark, sf001):
    view = jobs.run_billing_delivery(spark, sf001)
    assert view.columns == list(jobs.revenue.VIEW_COLUMNS)
    n = view.count()
    full = jobs.revenue_view(spark, sf001).count()
    assert 0 < n < full


@pytest.mark.parametrize("step", ["held_back_rows", "create_revenue_view"])
def test_a_stopped_delivery_is_simply_started_again(spark, sf001, monkeypatch, step):
    t = BillingTables(spark, sf001)

    def deliver(database):
        view = delivery.run_delivery(spark, t, database, t.issue_log, AS_OF, "d-1")
        return Counter(view.collect()), Counter(spark.table(f"{database}.issues").drop("issue_id").collect())

    database = storage.new_database(spark, "stopped")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(delivery, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            deliver(database)
    first = deliver(database)
    assert deliver(database) == first == deliver(storage.new_database(spark, "whole"))


def test_validation_run_reports_total_and_first_findings(spark, sf001):
    findings = jobs.validation_findings(spark, sf001)
    lines = delivery.report_findings(findings)
    top = jobs.validation_report_top(spark, sf001).orderBy("rank").collect()
    assert lines[0].startswith(f"{findings.count()} validation findings: I1 ")
    assert [line.split(":")[0] for line in lines[1:]] == [r["rule_id"] for r in top]
    assert all(f"{r['source_file']}, row {r['row_index']})" in line for line, r in zip(lines[1:], top, strict=True))


def test_refused_rows_are_held_back_with_all_their_copies(spark):
    # Made-up customers: the name of Long has too many characters, and Odd also has an unreadable number.
    names = {"Good": "1", "Long" * 30: "2", "Odd" * 40: "x"}
    sent = [("Good", 0), ("Long" * 30, 1), ("Long" * 30, 1), ("Odd" * 40, 2), ("Odd" * 40, None)]
    rows = [(place, names[name], name, None, "f", place) for name, place in sent]
    raw = spark.createDataFrame(
        rows, "row_id bigint, customer_no string, publisher_name string, region string, source_file string, row_index bigint"
    )
    table = f"{storage.new_database(spark, 'held')}.customers"
    good = refresh.hold_back(raw, "customers", table, storage.WHOLE)
    held = spark.table(table).select("row_index", "publisher_name", "violations").collect()
    long, odd = "customer_name:length", "customer_id:type,customer_name:length"
    assert Counter(map(tuple, held)) == {(1, "Long" * 30, long): 2, (2, "Odd" * 40, odd): 1}
    # A row without a record number can't be named in a report, so it stays.
    assert Counter(r["customer_name"] for r in good.collect()) == {"Good": 1, "Odd" * 40: 1}
    assert refresh.hold_back(raw.limit(0), "customers", table, storage.WHOLE).count() == 0
    assert spark.table(table).count() == 0


def test_refresh_merges_parts_in_any_order_and_repeats_change_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    whole = BillingTables(spark, folder)
    ledger = whole.issue_log

    def part(odd: bool) -> BillingTables:
        half = BillingTables(spark, folder)
        mine = (F.col("row_index") % 2 == 1) == F.lit(odd)
        half.positions, half.invoices = whole.positions.where(mine), whole.invoices.where(mine)
        return half

    def rows(table: str):
        return Counter(tuple(r) for r in spark.newSession().table(table).collect())

    refresh.refresh(spark, whole, ledger, "refresh_once", AS_OF)
    first = {t: rows(f"refresh_once.{t}") for t in ("positions", "invoices", "customers", "issues", "revenue_view")}
    refresh.refresh(spark, whole, ledger, "refresh_once", AS_OF)
    for table, before in first.items():
        assert before and rows(f"refresh_once.{table}") == before
    for odd in (True, False):
        refresh.refresh(spark, part(odd), ledger, "refresh_parts", AS_OF)
    for table in ("positions", "invoices", "customers", "revenue_view"):
        assert rows(f"refresh_parts.{table}") == first[table]
    stored = [spark.table(f"refresh_once.{t}") for t in ("positions", "invoices", "customers")]
    assert Counter(tuple(r) for r in revenue_view(*stored).collect()) == first["revenue_view"]
