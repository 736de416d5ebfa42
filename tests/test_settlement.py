"""Payments spread over lines: shares add up exactly and lie close to the exact proportion."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from billing_audit import jobs
from billing_audit.operators.settlement import allocated_payments


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payments_add_up_and_follow_amounts(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    paid = {r["invoice_id"]: r["paid_gross"] for r in jobs.latest_invoices(spark, path).collect()}
    lines = defaultdict(dict)
    for r in jobs.latest_positions(spark, path).collect():
        if r["invoice_id"] in paid:
            lines[r["invoice_id"]][r["position_id"]] = r["net_amount"] or Decimal(0)
    got = defaultdict(dict)
    for r in jobs.allocate_payments_to_lines(spark, path).collect():
        assert r["position_id"] not in got[r["invoice_id"]]
        got[r["invoice_id"]][r["position_id"]] = r["received_gross"]

    assert paid and lines
    for invoice, gross in paid.items():
        total, shares = sum(lines[invoice].values()), got[invoice]
        whole = gross is not None and total == 0
        assert set(shares) == set(lines[invoice]) | ({None} if whole else set())
        if gross is None:
            assert set(shares.values()) <= {None}
            continue
        assert sum(shares.values()) == gross
        for line, amount in lines[invoice].items():
            exact = Fraction(gross) * Fraction(amount) / Fraction(total) if total else 0
            assert abs(Fraction(shares[line]) - exact) <= Fraction(1, 10000)


def test_payments_of_the_largest_amounts_and_of_many_lines_add_up(spark):
    # Made-up invoices: amounts as large as the tables hold, refunds and credits, and one with very many lines.
    largest = Decimal("999999999999999.9999")
    amounts = {1: [largest, largest, Decimal("0.0001")], 2: [largest, -largest, Decimal(7)], 3: [Decimal(i % 90) for i in range(5000)]}
    paid = {1: largest, 2: Decimal("-12.3456"), 3: Decimal("1000.0001")}
    version = "exported_at timestamp_ntz, source_file string, row_index long"
    rows = [(k, a) for k, values in amounts.items() for a in values]
    lines = spark.createDataFrame(
        [(i, k, 1, 1, a, None, "f", i) for i, (k, a) in enumerate(rows)],
        f"position_id long, invoice_id long, customer_id long, media_id long, net_amount decimal(19,4), {version}",
    )
    bills = spark.createDataFrame(
        [(k, a, None, "f", k) for k, a in paid.items()], f"invoice_id long, paid_gross decimal(19,4), {version}"
    )
    got = allocated_payments(lines, bills).collect()
    assert len(got) == len(rows)
    for invoice, gross in paid.items():
        shares = [r for r in got if r["invoice_id"] == invoice]
        assert sum(r["received_gross"] for r in shares) == gross
        total = sum(map(Fraction, amounts[invoice]))
        assert all(abs(Fraction(r["received_gross"]) - Fraction(gross) * Fraction(r["net_amount"]) / total) <= Fraction(1, 10000) for r in shares)


def test_payments_are_spread_by_code_small_enough_to_be_compiled(spark, data_dir, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.allocate_payments_to_lines(spark, f"{data_dir}/sf0.001").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8000 bytes for ever, which made each line take a hundred times as long.
    assert sizes and max(sizes) < 8000
