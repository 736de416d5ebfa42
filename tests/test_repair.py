"""Repaired exports: what is mended, held back, written and loaded."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billing_audit import jobs, storage


def test_single_months_of_the_change_feed_can_be_read(spark, sf001):
    name = f"{storage.new_database(spark, 'feed_test')}.changes"
    changes = jobs.revenue_change_feed(spark, sf001, name)
    month = changes.agg({"month": "max"}).first()[0]
    part = spark.table(name).where(f"part = '{month}'")
    assert 0 < part.count() == changes.where(changes["month"] == month).count()
