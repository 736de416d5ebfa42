"""One delivery end to end: validate, quarantine, load, log issues, publish.

The steps form one Spark application over one delivery folder:

1. the six validation rules run on the raw exports; their findings are stored,
   counted and the first ten logged;
2. the gate holds back rows: in strict mode every invoice or line row with
   an error finding, and in any mode every row of the three tables with a
   constraint violation (all copies of a repeated key);
3. held-back rows are written with their reasons; the remaining rows, typed,
   replace the stored tables;
4. the issue ledger gets one run over the loaded tables;
5. the revenue view is published over the loaded tables.

Held-back keys are (``source_file``, ``row_index``) per table; copies share
them, so an anti join removes every copy.  The held-back set is a small share
of a delivery, so the adaptive planner can broadcast it.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit import storage
from billing_audit.functions import joined_sorted_distinct
from billing_audit.operators import constraints, validation
from billing_audit.operators import ledger as issues
from billing_audit.operators.revenue import create_revenue_view
from billing_audit.plans.ledger import IssueLedger
from billing_audit.plans.load import TYPERS
from billing_audit.sources import BillingTables
from billing_audit.storage import WHOLE, PartTable

log = logging.getLogger(__name__)

_KEY = ["table_name", "source_file", "row_index"]


def stored_findings(findings: DataFrame, path: str) -> DataFrame:
    """Run the rules once, into a new folder, and return their findings from there."""
    findings.write.parquet(path)
    return findings.sparkSession.read.schema(findings.schema).parquet(path)


def report_findings(findings: DataFrame) -> list[str]:
    """Log how many findings there are, in all and per rule, and the first ten; returns the logged lines."""
    counts = validation.validation_counts(findings.sparkSession, findings).orderBy("rule_order").collect()
    per_rule = ", ".join(f"{r['rule_id']} {r['findings']}" for r in counts[1:])
    first = findings.orderBy("rule_order", "source_file", "row_index", F.col("record_id").asc_nulls_first())
    lines = [f"{counts[0]['findings']} validation findings: {per_rule}"]
    lines += [r["message"] for r in first.select("message").limit(10).collect()]
    for line in lines:
        log.info(line)
    return lines


def write_gate(
    invoices_raw: DataFrame, positions_raw: DataFrame, findings: DataFrame, mode: str, out: str
) -> DataFrame:
    """Write every raw fact row with its verdict, split into ``accepted=true/false`` folders.

    Returns the written verdicts (table_name, source_file, row_index,
    accepted, and ``reasons`` in strict mode or ``flags`` in advisory mode).

    Each raw table meets the per-row flags (one row per flagged record, far
    fewer than the rows) in one left join; rows without flags are accepted.
    The findings are stored beside the rows and reported, so the rules run
    once; the flags are kept for the second table's write.
    """
    if mode not in ("strict", "advisory"):
        raise ValueError(f"unknown gate mode {mode!r}")
    note = "reasons" if mode == "strict" else "flags"
    spark = invoices_raw.sparkSession
    findings = stored_findings(findings, f"{out}/findings")
    report_findings(findings)
    flags = validation.flags_per_row(findings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        schemas = {}
        for table, raw in (("invoices", invoices_raw), ("positions", positions_raw)):
            per_row = flags.where(F.col("table_name") == table).select("source_file", "row_index", "errors", "flags")
            # Copies share (source_file, row_index); the flags have one row per
            # key, so the join keeps every copy.
            rows = raw.join(per_row, ["source_file", "row_index"], "left")
            if mode == "strict":
                rows = rows.withColumn("accepted", F.col("errors").isNull()).withColumnRenamed("errors", "reasons")
                rows = rows.drop("flags")
            else:
                rows = rows.withColumn("accepted", F.lit(True)).drop("errors")
            rows.write.partitionBy("accepted").parquet(f"{out}/{table}")
            schemas[table] = rows.schema  # a table without rows leaves no file to take it from
    finally:
        flags.unpersist()
    # Partition values come back as text; the verdict is restored as boolean.
    accepted = F.col("accepted").cast("boolean").alias("accepted")
    return spark.read.schema(schemas["invoices"]).parquet(f"{out}/invoices").select(
        F.lit("invoices").alias("table_name"), "source_file", "row_index", accepted, note
    ).unionByName(
        spark.read.schema(schemas["positions"]).parquet(f"{out}/positions").select(
            F.lit("positions").alias("table_name"), "source_file", "row_index", accepted, note
        )
    )


def held_back_rows(t: BillingTables, findings: DataFrame, mode: str) -> DataFrame:
    """(table_name, source_file, row_index, reasons) of rows that must not be loaded."""
    blocked = findings.where(F.col("severity") == "error") if mode == "strict" else findings.limit(0)
    gate_rows = blocked.select(*_KEY, F.col("rule_id").alias("reason"))
    violating = constraints.constraint_violations(t.positions, t.invoices, t.customers).select(
        *_KEY, F.concat(F.col("column_name"), F.lit(":"), F.col("violation")).alias("reason")
    )
    return (
        gate_rows.unionByName(violating)
        .groupBy(*_KEY)
        .agg(joined_sorted_distinct("reason").alias("reasons"))
    )


def run_delivery(
    spark: SparkSession,
    t: BillingTables,
    database: str,
    first_ledger: DataFrame,
    as_of,
    delivery: str,
    mode: str = "strict",
) -> DataFrame:
    """Bring one delivery into the tables of ``database``; returns the published revenue view.

    Every step writes a part named after ``delivery`` or replaces a table as a whole, and the ledger knows the runs that it
    has.  So a delivery that stopped anywhere, or is delivered twice, is simply run again.
    """
    storage.open_database(spark, database)

    def stored(name: str, rows: DataFrame, part: str = delivery) -> DataFrame:
        table = PartTable(spark, f"{database}.{name}", rows.schema)
        table.write(part, rows)
        return table.with_parts().where(F.col("part") == part).drop("part")

    findings = stored("findings", validation.validation_findings(t.invoices, t.positions, t.customers))
    report_findings(findings)
    held = stored("held_back_keys", held_back_rows(t, findings, mode))
    loaded = {}
    for table, to_typed in TYPERS.items():
        rows = getattr(t, table)
        keys = held.where(F.col("table_name") == table).select("source_file", "row_index", "reasons")
        stored(f"quarantined_{table}", rows.join(keys, ["source_file", "row_index"]))
        accepted = rows.join(keys, ["source_file", "row_index"], "left_anti")
        loaded[table] = stored(table, to_typed(accepted, landing=()), part=WHOLE)

    ledger = IssueLedger.start(spark, f"{database}.issues", first_ledger)
    report = ledger.append_run(issues.detect_issues(loaded["positions"], loaded["invoices"]), as_of, run_id=delivery)
    log.info("ledger run appended issues: %s", report.counts)
    return create_revenue_view(spark, database)
