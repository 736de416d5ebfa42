"""The issue ledger as a lasting table: runs, resumable runs and reconciliation.

The ledger starts from an existing ledger (for example the delivered
``issue_log``) and grows by runs.  A run appends every detection of the three
checks with new ids that continue the largest existing id without gaps.  Its
rows are one part of the table, which appears whole, so readers never see part of
a run; starting a completed run again appends nothing, and a stopped one is redone.

Reconciliation closes open issues no longer detected and adds only new problems.
It rewrites the parts in which an issue is closed; the starting ledger is cut into
``SLICES`` parts by record, so a few closed issues do not rewrite all of it.  The
old rows stay readable until the new ones are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from billing_audit.functions.times import moment
from billing_audit.operators import ledger as issues
from billing_audit.operators.ordinals import with_consecutive_ids
from billing_audit.storage import PartTable, new_folder

LEDGER_SCHEMA = StructType(
    [
        StructField("issue_id", LongType()),
        StructField("table_name", StringType()),
        StructField("record_id", LongType()),
        StructField("issue_type", StringType()),
        StructField("issue_date", TimestampNTZType()),
        StructField("resolved_date", TimestampNTZType()),
        StructField("notes", StringType()),
    ]
)
SLICES = 16
_STARTED = "started"


@dataclass
class RunReport:
    """What one ledger run did: its id, whether it wrote, and issues per check and in total."""

    run_id: str
    appended: bool
    counts: dict


class IssueLedger:
    """The issue ledger in the catalog table ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.table = PartTable(spark, name, LEDGER_SCHEMA)

    @classmethod
    def start(cls, spark: SparkSession, name: str, existing: DataFrame | None = None) -> "IssueLedger":
        """The ledger ``name``; a new one begins with the ``existing`` issues."""
        ledger = cls(spark, name)
        if _STARTED not in ledger.table.parts():
            if existing is not None:
                part = F.format_string("start-%02d", F.pmod(F.xxhash64("record_id"), F.lit(SLICES)))
                ledger.table.write_parts(existing.withColumn("part", part).hint("rebalance", "part"))
            ledger.table.write(_STARTED, spark.createDataFrame([], LEDGER_SCHEMA))
        return ledger

    def read(self) -> DataFrame:
        return self.table.read().select(*issues.LEDGER_COLUMNS)

    def max_issue_id(self) -> int:
        return self.read().agg(F.max("issue_id")).first()[0] or 0

    def completed_runs(self) -> set[str]:
        return self.table.parts()

    def _numbered(self, detections: DataFrame, as_of, start: int) -> DataFrame:
        # Numbering needs stored rows: files tell each row's place, and the rules do not run twice.
        staged = new_folder(self.spark, "detections")
        detections = detections.select(*issues.ISSUE_COLUMNS)
        detections.write.parquet(staged)
        stored = self.spark.read.schema(detections.schema).parquet(staged)
        return with_consecutive_ids(stored, start, "issue_id").select(
            "issue_id",
            "table_name",
            "record_id",
            "issue_type",
            moment(as_of).alias("issue_date"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_date"),
            "notes",
        )

    def append_run(self, detections: DataFrame, as_of, run_id: str | None = None) -> RunReport:
        """Append one run's detections in one write, exactly once per run id."""
        if run_id is not None and run_id in self.completed_runs():
            return RunReport(run_id, False, {})
        first = self.max_issue_id() + 1
        run_id = run_id or f"run-{first}"
        counted = Observation()
        per_check = [F.count_if(F.col("issue_type") == t).alias(t) for t in issues.CHECKS]
        total = self.table.write(run_id, self._numbered(detections, as_of, first).observe(counted, *per_check))
        return RunReport(run_id, True, counted.get | {"total": total})

    def reconcile(self, detected: DataFrame, as_of) -> None:
        """Close open issues no longer detected and add only new ones; without any, nothing is written.

        The distinct detected triples serve both the closing and the new
        issues, so they are kept (memory, spilling to disk) rather than
        detected twice; a lost block is rebuilt from the lineage.
        """
        current = self.table.with_parts()
        triples = detected.select(*issues.TRIPLE).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _, new = issues.reconcile(current, triples, as_of)
            first = self.max_issue_id() + 1
            added = self._numbered(new, as_of, first).withColumn("part", F.lit(f"reconciled-{first}"))
            outdated = current.where(F.col("resolved_date").isNull()).join(triples, list(issues.TRIPLE), "left_anti")
            changed = [r["part"] for r in outdated.select("part").distinct().collect()]  # as many as parts at most
            closed, _ = issues.reconcile(current.where(F.col("part").isin(changed)), triples, as_of)
            rows = closed.unionByName(added) if changed else added
            self.table.write_parts(rows.hint("rebalance", "part"))
        finally:
            triples.unpersist()
