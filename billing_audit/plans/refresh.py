"""Lasting billing tables: kept in the session's catalog and brought up to date by every batch of exports.

``refresh`` keeps the tables ``positions``, ``invoices``, ``customers`` and ``issues`` and the view ``revenue_view`` in a
catalog database, so any later session that shares the catalog can query them by name.

A table's new content replaces the old one when it is complete, so a stopped run can simply be started again.

Re-sent lines and invoices replace older versions, whatever the order in which exports are processed.  Rows with fields
that the typed tables refuse are held back and written apart with their violations; they never replace good versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit import storage
from billing_audit.functions import joined_sorted_distinct
from billing_audit.operators import constraints, validation
from billing_audit.operators import ledger as issues
from billing_audit.operators.revenue import create_revenue_view
from billing_audit.operators.versions import latest_by_key
from billing_audit.plans.delivery import report_findings, stored_findings
from billing_audit.plans.ledger import IssueLedger
from billing_audit.plans.load import TYPERS
from billing_audit.sources import BillingTables

_RECORD = ["source_file", "row_index"]


def merged(stored: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """Stored and new rows together.

    Of lines and invoices the latest version of each key stays.  Publishers have no versions: the new rows of a key
    replace the stored ones, and a key may have several rows.
    """
    key = constraints.TABLES[table][1]
    if table == "customers":
        return stored.join(rows.select(key).distinct(), key, "left_anti").unionByName(rows)
    return latest_by_key(stored.unionByName(rows), key)


def hold_back(raw: DataFrame, table: str, held_back: str, part: str) -> DataFrame:
    """Store the rows that the typed table refuses, with their violations, and return the others, typed.

    Violations bring their whole rows along, so the exports are not read again to look these up.  Copies of a record are
    told apart by ``_copy`` and all stored.  Rows that lack their file or record number are never held back.
    """
    others = [c for c in raw.columns if c not in _RECORD]
    numbered = raw.dropna(subset=_RECORD).withColumn("_copy", F.monotonically_increasing_id())
    faults = constraints.field_violations(numbered, table, more=[*others, "_copy"])
    reason = F.concat_ws(":", "column_name", "violation")
    rows = faults.groupBy(*_RECORD, *others, "_copy").agg(joined_sorted_distinct(reason).alias("violations")).drop("_copy")
    stored = storage.PartTable(raw.sparkSession, held_back, rows.schema)
    stored.write(part, rows)
    held = stored.with_parts().where(F.col("part") == part).select(*_RECORD)
    return TYPERS[table](raw.join(held, _RECORD, "left_anti"))


def refresh(spark: SparkSession, exports: BillingTables, first_ledger: DataFrame, name: str, as_of) -> DataFrame:
    """Merge exports into the tables of the database ``name``, reconcile their ledger and return the published view.

    A new ledger starts with the issues of ``first_ledger``.  Running again with the same exports changes nothing.
    """
    storage.open_database(spark, name)
    findings = validation.validation_findings(exports.invoices, exports.positions, exports.customers)
    report_findings(stored_findings(findings, f"{storage.new_folder(spark, f'refresh-{name}')}/findings"))

    current = {}
    for table in TYPERS:
        good = hold_back(getattr(exports, table), table, f"{name}.held_back_{table}", storage.WHOLE)
        stored = storage.PartTable(spark, f"{name}.{table}", good.schema)
        stored.write(storage.WHOLE, merged(stored.read(), good, table))
        current[table] = stored.read()

    book = IssueLedger.start(spark, f"{name}.issues", first_ledger)
    book.reconcile(issues.detected_triples(current["positions"], current["invoices"]), as_of)
    return create_revenue_view(spark, name)
