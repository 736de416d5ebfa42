"""Learned estimates: held-out accuracy on rows the tests build, and an exact brute force for media suggestions.

All publishers, invoices and lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from billing_audit.config import PLACEHOLDER_MEDIA_ID
from billing_audit.operators import models

POSITIONS = (
    "position_id bigint, invoice_id bigint, customer_id bigint, net_amount decimal(19,4), media_id bigint, "
    "publication_date timestamp_ntz, source_file string, row_index bigint, exported_at timestamp_ntz"
)
INVOICES = (
    "invoice_id bigint, net_total decimal(19,4), vat_rate int, paid_gross decimal(19,4), customer_id bigint, "
    "extra_costs decimal(19,4), invoice_date timestamp_ntz, payment_date timestamp_ntz, source_file string, "
    "row_index bigint, exported_at timestamp_ntz"
)
CUSTOMERS = "customer_row_id bigint, customer_id bigint, customer_name string, region string, source_file string, row_index bigint"

START = dt.datetime(2023, 1, 1)
EXPORT = dt.datetime(2024, 12, 31)

# Days each publisher takes to pay; publisher 4 never pays.
DELAYS = {1: 10, 2: 60, 3: 30}


def _customers(spark):
    rows = [
        (1, 1, "Nordlicht Verlag", "north", "c.csv", 0),
        (2, 2, "Suedwind Medien", " South ", "c.csv", 1),
        (3, 3, "Ostblick Presse", None, "c.csv", 2),
        (4, 4, "Westufer Anzeiger", "west", "c.csv", 3),
        # A customer number held by two publisher rows.
        (5, 3, "Ostblick Presse Zweig", "east", "c.csv", 4),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def _invoices(spark, n=240):
    rows = []
    for i in range(n):
        pub = i % 4 + 1
        day = START + dt.timedelta(days=(i * 7) % 700)
        net = Decimal(100 + (i * 37) % 400)
        if pub in DELAYS:
            paid_on, gross = day + dt.timedelta(days=DELAYS[pub]), net * Decimal("1.19")
        else:
            paid_on, gross = None, None
        rows.append((i, net, 19, gross, pub, Decimal(0), day, paid_on, "i1.csv", i, START))
        if i % 9 == 0:
            # A re-sent version; the later export is the one that counts.
            rows.append((i, net, 19, gross, pub, Decimal(0), day, paid_on, "i2.csv", i, START + dt.timedelta(days=1)))
    # Odd rows: no invoice date, no invoice number, no publisher, and a publisher with no customer row.
    rows.append((900, Decimal(50), 19, None, 1, None, None, None, "i1.csv", 900, EXPORT))
    rows.append((None, Decimal(50), 19, None, 1, None, START, None, "i1.csv", 901, EXPORT))
    rows.append((902, None, None, None, None, None, START, None, "i1.csv", 902, EXPORT))
    rows.append((903, Decimal(80), 7, Decimal("85.6"), 77, None, START, START + dt.timedelta(days=30), "i1.csv", 903, EXPORT))
    return spark.createDataFrame(rows, INVOICES)


def _positions(spark, invoice_ids):
    rows, pid = [], 0
    for inv in invoice_ids:
        for k in range(inv % 3 + 1):
            media = PLACEHOLDER_MEDIA_ID if (inv + k) % 5 == 0 else 3000 + (inv + k) % 7
            rows.append((pid, inv, inv % 4 + 1, Decimal(10 + k), media, START, "p.csv", pid, START))
            pid += 1
    rows.append((pid, None, None, Decimal(5), None, None, "p.csv", pid, START))
    return spark.createDataFrame(rows, POSITIONS)


def test_payment_delay_forecast_beats_the_mean_on_held_out_invoices(spark):
    invoices, customers = _invoices(spark), _customers(spark)
    positions = _positions(spark, range(240))
    held_out = spark.createDataFrame([(i,) for i in range(0, 240, 5) if i % 4 + 1 in DELAYS], "invoice_id bigint")
    out = models.payment_delay_forecast(invoices, positions, customers, held_out=held_out).cache()

    scored = out.where(F.col("actual_delay_days").isNotNull()).collect()
    assert {r["invoice_id"] for r in scored} == {r[0] for r in held_out.collect()}
    assert {r["basis"] for r in scored} == {"model"}
    errors = [abs(r["predicted_delay_days"] - r["actual_delay_days"]) for r in scored]
    train = [DELAYS[i % 4 + 1] for i in range(240) if i % 4 + 1 in DELAYS and i % 5 != 0] + [30]
    mean = sum(train) / len(train)
    baseline = [abs(mean - r["actual_delay_days"]) for r in scored]
    assert sum(errors) / len(errors) < 0.25 * sum(baseline) / len(baseline)

    # Every dated unpaid invoice is forecast once, never to be paid before the last export.
    unpaid = {r["invoice_id"]: r for r in out.where(F.col("actual_delay_days").isNull()).collect()}
    assert set(unpaid) == {i for i in range(240) if i % 4 + 1 not in DELAYS} | {902}
    late = {i for i, r in unpaid.items() if (EXPORT - r["invoice_date"]).days >= max(DELAYS.values())}
    assert late and late != set(unpaid)
    for i, r in unpaid.items():
        assert (r["basis"] == "not expected") == (i in late) == (r["predicted_delay_days"] is None)
        if i not in late:
            assert r["expected_payment_date"] > EXPORT.date()
    out.unpersist()


def test_payment_delay_forecast_falls_back_to_the_median_without_signal(spark):
    # Delays drawn at random, unrelated to publisher, amount or date.
    draw = random.Random(11)
    rows = []
    for i in range(300):
        day = START + dt.timedelta(days=i % 365)
        paid = i % 6 != 0
        rows.append(
            (
                i, Decimal(100 + i % 50), 19, Decimal(119) if paid else None, i % 5 + 1, Decimal(0), day,
                day + dt.timedelta(days=draw.randint(1, 90)) if paid else None, "i.csv", i, START,
            )
        )
    invoices = spark.createDataFrame(rows, INVOICES)
    out = models.payment_delay_forecast(invoices, _positions(spark, range(300)), _customers(spark)).collect()
    assert len(out) == 50
    assert {r["basis"] for r in out} == {"median"}
    assert len({r["predicted_delay_days"] for r in out}) == 1
    assert 30 <= out[0]["predicted_delay_days"] <= 60


def test_unpaid_invoice_risk_separates_held_out_invoices(spark):
    # An observation used earlier in the session must not stop scoring.
    seen = Observation("rows_seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    invoices, customers = _invoices(spark), _customers(spark)
    positions = _positions(spark, range(240))
    held_out = spark.createDataFrame([(i,) for i in range(0, 240, 3)], "invoice_id bigint")
    out = models.unpaid_invoice_risk(invoices, positions, customers, settle_days=120, held_out=held_out).cache()

    rows = {r["invoice_id"]: r for r in out.collect()}
    # One row per dated invoice number, the odd rows included.
    assert set(rows) == set(range(240)) | {902, 903}
    horizon = EXPORT - dt.timedelta(days=120)
    for i, r in rows.items():
        assert r["outcome_known"] == (r["invoice_date"] <= horizon)
        assert 0.0 <= r["risk"] <= 1.0
    assert {r["basis"] for r in rows.values()} == {"model"}
    never = [rows[i]["risk"] for i in range(0, 240, 3) if i % 4 + 1 == 4]
    always = [rows[i]["risk"] for i in range(0, 240, 3) if i % 4 + 1 != 4]
    assert min(never) > max(always)
    assert sum(never) / len(never) > 0.7
    assert sum(always) / len(always) < 0.3
    out.unpersist()


def test_unpaid_invoice_risk_falls_back_to_the_rate_without_signal(spark):
    # Whether an invoice is paid is drawn at random, unrelated to anything else.
    draw = random.Random(5)
    rows = []
    for i in range(300):
        day = START + dt.timedelta(days=i % 365)
        paid = draw.random() < 0.7
        rows.append(
            (
                i, Decimal(100 + i % 50), 19, Decimal(119) if paid else None, i % 5 + 1, Decimal(0), day,
                day + dt.timedelta(days=20) if paid else None, "i.csv", i, EXPORT,
            )
        )
    invoices = spark.createDataFrame(rows, INVOICES)
    out = models.unpaid_invoice_risk(invoices, _positions(spark, range(300)), _customers(spark)).collect()
    assert len(out) == 300
    assert {r["basis"] for r in out} == {"unpaid_rate"}
    assert len({r["risk"] for r in out}) == 1
    assert 0.15 <= out[0]["risk"] <= 0.45


def _brute_force_suggestions(lines, prior=3):
    """Likeliest real media per publisher, with shares drawn toward the overall ones (ties to the smaller number)."""
    real = [(c, m) for (_, _, c, _, m, *_rest) in lines if m is not None and m != PLACEHOLDER_MEDIA_ID]
    overall = Counter(m for _, m in real)
    top_overall = min(overall, key=lambda m: (-overall[m], m))
    out = {}
    for pid, _, c, _, m, *_rest in lines:
        if m != PLACEHOLDER_MEDIA_ID:
            continue
        own = Counter(x for p, x in real if p == c and c is not None)
        weight = {x: own[x] + prior * overall[x] / len(real) for x in {*own, top_overall}}
        best = min(weight, key=lambda x: (-weight[x], x not in own, x))
        out[pid] = (best, weight[best] / (sum(own.values()) + prior), "publisher" if best in own else "overall")
    return out


def test_placeholder_media_suggestion_matches_brute_force(spark):
    ph = PLACEHOLDER_MEDIA_ID
    lines = [
        # Publisher 1: media 7 twice, 5 twice (tie goes to 5), then a placeholder line.
        (1, 10, 1, Decimal(1), 7, START, "p.csv", 1, START),
        (2, 10, 1, Decimal(1), 7, START, "p.csv", 2, START),
        (3, 10, 1, Decimal(1), 5, START, "p.csv", 3, START),
        (4, 10, 1, Decimal(1), 5, START, "p.csv", 4, START),
        (5, 10, 1, Decimal(9), ph, START, "p.csv", 5, START),
        # Publisher 2: a single real line weighs less than the overall favourite.
        (6, 11, 2, Decimal(1), 8, START, "p.csv", 6, START),
        (7, 11, 2, Decimal(2), ph, START, "p.csv", 7, START),
        # Publisher 3: only placeholder lines.
        (8, 12, 3, Decimal(3), ph, START, "p.csv", 8, START),
        # A placeholder line without publisher, and a line without media.
        (9, 13, None, Decimal(4), ph, START, "p.csv", 9, START),
        (10, 13, 1, Decimal(4), None, START, "p.csv", 10, START),
        # Publisher 4 bills media 6 on many lines, which makes 6 the overall favourite.
        *[(20 + k, 14, 4, Decimal(1), 6, START, "p.csv", 20 + k, START) for k in range(6)],
        (30, 14, 4, Decimal(1), 9, START, "p.csv", 30, START),
        (31, 14, 4, Decimal(5), ph, START, "p.csv", 31, START),
        # The same placeholder line delivered twice.
        (32, 14, 4, Decimal(5), ph, START, "p.csv", 32, START),
        (32, 14, 4, Decimal(5), ph, START, "p.csv", 32, START),
    ]
    positions = spark.createDataFrame(lines, POSITIONS)
    out = models.placeholder_media_suggestion(positions, _customers(spark)).collect()
    expected = _brute_force_suggestions(lines)
    assert len(out) == sum(1 for r in lines if r[4] == ph)
    for r in out:
        media, share, basis = expected[r["position_id"]]
        assert (r["suggested_media_id"], r["basis"]) == (media, basis)
        assert abs(r["confidence"] - share) < 1e-12
    names = {r["position_id"]: r["publisher_name"] for r in out}
    assert names[5] == "Nordlicht Verlag" and names[9] is None
    assert names[8] == "Ostblick Presse"


def test_placeholder_media_suggestion_recovers_held_out_media(spark):
    # Each publisher bills mostly one media number; hide some of those lines behind the placeholder.
    rows, held = [], {}
    for pid in range(400):
        pub = pid % 8
        media = 5000 + pub if pid % 10 else 6000 + pid % 3
        if pid % 7 == 0 and media == 5000 + pub:
            held[pid] = media
            media = PLACEHOLDER_MEDIA_ID
        rows.append((pid, pid // 4, pub, Decimal(1), media, START, "p.csv", pid, START))
    out = models.placeholder_media_suggestion(spark.createDataFrame(rows, POSITIONS), _customers(spark)).collect()
    hits = sum(1 for r in out if held.get(r["position_id"]) == r["suggested_media_id"])
    assert hits / len(held) > 0.95


def test_rows_of_a_large_publisher_stay_spread_when_they_meet_its_mean(spark, capsys):
    rows = spark.range(1000).selectExpr("id AS invoice_id", "IF(id < 900, 7L, id) AS customer_id", "CAST(id % 10 AS double) AS label")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        got = models._with_publisher_stats(rows, rows, "label", "mean")
        got.explain()
        assert got.where("abs(mean - 4.5) < 1e-9 AND mean_n = 900").count() == 900
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
