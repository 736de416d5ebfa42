"""Texts, time zones and empty tables at the edges of what the readers, reports and stored tables accept."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from billing_audit import jobs, storage
from billing_audit.functions import parsing
from billing_audit.functions.times import days_between, moment
from billing_audit.operators.validation import FINDING_COLUMNS, findings_review_sample
from billing_audit.sources import BillingTables
from billing_audit.streaming import jobs as streams


@pytest.fixture()
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_are_whole_before_they_are_rounded(spark):
    texts = {
        "5": (5, 5), "5.0": (5, 5), " 7. ": (7, 7), "-0.5": (None, 0), ".0": (0, 0), "1e3": (1000, 1000), "-12.9": (None, -12),
        "5.00000000001": (None, 5), "4.99999999999": (None, 4), "9223372036854775808": (None, None), "1234a": (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", parsing.as_whole("t").alias("whole"), parsing.as_truncated("t").alias("cut")).collect()
    assert {r.t: (r.whole, r.cut) for r in found} == texts


def test_only_exact_timestamps_are_read(spark):
    texts = ["2024-01-02 03:04:05", "2024-01-02 03:04:05\n", "2024-01-02 03:04:60", "2024-02-30 00:00:00"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parsing.as_timestamp("t")).collect()
    assert [r[0] for r in found] == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None]


def test_days_and_moments_ignore_the_session_zone(spark, berlin):
    row = spark.range(1).select(moment(dt.datetime(2024, 3, 1)).alias("a"), moment("2024-04-10 12:00:00").alias("b"))
    found = row.select("a", days_between("a", "b").alias("days")).first()
    assert found.a == dt.datetime(2024, 3, 1) and found.days == 40.5


def test_equal_findings_are_drawn_one_by_one(spark, sf001):
    one = jobs.validation_findings(spark, sf001).select(*FINDING_COLUMNS).limit(40)
    drawn = findings_review_sample(one.unionAll(one).withColumn("rule_id", F.lit("P1")), per_rule=30)
    copies = [r["count"] for r in drawn.groupBy(*FINDING_COLUMNS).count().collect()]
    assert sum(copies) == 30 and 1 in copies


def test_distinct_media_are_exact(spark, sf001):
    found = {r.customer_id: r.distinct_media for r in jobs.approx_distinct_media_by_publisher(spark, sf001).collect()}
    seen: dict = {}
    for r in BillingTables(spark, sf001).typed_positions.select("customer_id", "media_id").collect():
        seen.setdefault(r.customer_id, set()).update({r.media_id} - {None})
    assert found == {c: len(m) for c, m in seen.items()}


def test_a_landed_file_may_arrive_again(spark, sf001, scratch_dir):
    raw = BillingTables(spark, sf001).positions
    name = raw.agg(F.min("source_file")).first()[0]
    raw = raw.where(F.col("source_file") == name)
    table = f"{storage.new_database(spark, 'again')}.lines"
    landing = os.path.join(scratch_dir, "landing")
    counts = []
    for _ in range(2):
        raw.coalesce(1).write.mode("append").parquet(landing)
        streams.ingest_positions(spark, landing, raw.schema, table, os.path.join(scratch_dir, "progress"))
        counts.append(streams.ingested_positions(spark, table).count())
    assert counts[0] == counts[1] == raw.select("source_file", "row_index").distinct().count()


def test_gate_without_invoices(spark, sf001, scratch_dir):
    t = BillingTables(spark, sf001)
    t.positions.write.parquet(f"{scratch_dir}/positions.parquet")
    t.invoices.limit(0).write.parquet(f"{scratch_dir}/invoices.parquet")
    t.customers.write.parquet(f"{scratch_dir}/customers.parquet")
    for gate in (jobs.gate_strict, jobs.gate_advisory):
        assert gate(spark, scratch_dir).count() == t.positions.count()
