"""The streaming jobs: ingest, current invoices, findings, audit figures, issues, monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billing_audit.functions import as_money
from billing_audit.operators import typing as typed
from billing_audit.operators import validation
from billing_audit.operators.audit import MONEY_SUM, is_placeholder, lacks_payment, month_of
from billing_audit.operators.versions import latest_by_key, one_copy_each
from billing_audit.storage import PartTable
from billing_audit.streaming.common import batch_part, landed_files, run

_KEY = ["source_file", "row_index"]


# --- exactly-once ingest of lines --------------------------------------------------------


def ingest_positions(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Type arriving lines and store each (source_file, row_index) once in the catalog table ``table``.

    Copies within a batch collapse; copies that arrive in later batches are
    removed by an anti join against the stored rows of the same export files
    only.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = one_copy_each(typed.type_positions(batch), *_KEY)
        stored = PartTable(batch.sparkSession, table, rows.schema)
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        known = stored.read(but=batch_part(batch_id)).where(F.col("source_file").isin(files)).select(*_KEY)
        stored.write(batch_part(batch_id), rows.join(known, _KEY, "left_anti"))

    run(landed_files(spark, landing, schema, max_files_per_trigger), handle, checkpoint, until_idle)


def ingested_positions(spark: SparkSession, table: str) -> DataFrame:
    return PartTable(spark, table).read().select(
        "position_id", "invoice_id", "customer_id", "net_amount", "media_id", "publication_date",
        "source_file", "row_index", "exported_at",
    )


# --- current invoice table -------------------------------------------------------------


def merge_invoices(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Keep the versions of invoices that are the latest of their batch.

    :func:`current_invoices` is the current table: the latest of these, so order, batching and replays do not matter, and
    a batch never rewrites what earlier ones brought.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(typed.type_invoices(batch), "invoice_id")
        PartTable(batch.sparkSession, table, latest.schema).write(batch_part(batch_id), latest)

    run(landed_files(spark, landing, schema, max_files_per_trigger), handle, checkpoint, until_idle)


def current_invoices(spark: SparkSession, table: str) -> DataFrame:
    """Per invoice_id the latest version by (exported_at, source_file, row_index)."""
    return latest_by_key(PartTable(spark, table).read(), "invoice_id")


# --- findings on arriving lines ------------------------------------------------------------


def line_findings(
    spark: SparkSession, landing: str, schema: StructType, invoices_raw: DataFrame,
    customers_raw: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Check arriving lines once with rules P1 to P4 against the current key sets.

    The rules are stream-static anti joins against the invoice and publisher
    keys; findings go to a Parquet file sink, whose own log makes them
    exactly once.
    """
    stream = landed_files(spark, landing, schema, max_files_per_trigger)
    findings = validation.position_findings(
        stream, validation.valid_invoice_keys(invoices_raw), validation.valid_customer_keys(customers_raw)
    )
    writer = (
        findings.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if until_idle else writer.start()
    if until_idle:
        query.awaitTermination()


# --- audit figures and issues from two streams -------------------------------------------


def _facts(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Both streams as per-row facts keyed by invoice number.

    Null invoice numbers on either side must never meet, so they are keyed
    apart by the side they come from.
    """
    tl = typed.type_positions(lines)
    ti = typed.type_invoices(invoices)
    line_facts = tl.select(
        "invoice_id",
        F.when(F.col("invoice_id").isNull(), F.lit("line")).alias("null_side"),
        F.lit(1).cast("bigint").alias("lines"),
        F.when(is_placeholder(), F.col("net_amount")).alias("placeholder_amount"),
        F.lit(0).cast("bigint").alias("invoice_rows"),
        F.lit(0).cast("bigint").alias("unpaid_rows"),
    )
    invoice_facts = ti.select(
        "invoice_id",
        F.when(F.col("invoice_id").isNull(), F.lit("invoice")).alias("null_side"),
        F.lit(0).cast("bigint").alias("lines"),
        F.lit(None).cast("decimal(19,4)").alias("placeholder_amount"),
        F.lit(1).cast("bigint").alias("invoice_rows"),
        lacks_payment().cast("bigint").alias("unpaid_rows"),
    )
    return line_facts.unionByName(invoice_facts)


def _per_invoice(facts: DataFrame) -> DataFrame:
    return facts.groupBy("invoice_id", "null_side").agg(
        F.sum("lines").alias("lines"),
        F.sum("placeholder_amount").cast(MONEY_SUM).alias("placeholder_amount"),
        F.sum("invoice_rows").alias("invoice_rows"),
        F.sum("unpaid_rows").alias("unpaid_rows"),
    )


def track_audit_figures(
    spark: SparkSession, line_landing: str, line_schema: StructType, invoice_landing: str,
    invoice_schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Keep per-invoice partial counts current as lines and invoices arrive in any order."""
    lines = landed_files(spark, line_landing, line_schema, max_files_per_trigger)
    invoices = landed_files(spark, invoice_landing, invoice_schema, max_files_per_trigger)

    _keep_partials(_facts(lines, invoices), _per_invoice, table, checkpoint, until_idle)


def current_audit_figures(spark: SparkSession, table: str) -> DataFrame:
    """The three audit figures from the partial counts so far (one row)."""
    per = _per_invoice(PartTable(spark, table).read())
    return per.agg(
        F.coalesce(
            F.sum(F.when(F.col("invoice_id").isNotNull(), F.col("lines") * F.col("unpaid_rows"))), F.lit(0)
        ).cast("bigint").alias("missing_positions"),
        F.sum("placeholder_amount").cast(MONEY_SUM).alias("placeholder_revenue"),
        F.coalesce(F.sum(F.when(F.col("lines") == 0, F.col("invoice_rows"))), F.lit(0))
        .cast("bigint")
        .alias("empty_invoices"),
    )


def _issue(rows: DataFrame, table: str, record: str, issue: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.col(record).cast("bigint").alias("record_id"), F.lit(issue).alias("issue_type")
    )


def detect_issues_once(
    spark: SparkSession, line_landing: str, line_schema: StructType, invoice_landing: str,
    invoice_schema: StructType, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Emit each missing-payment and placeholder issue once, as soon as it is detectable, to Parquet files in ``output``.

    Spark's own state, partitioned by invoice number and by issue, keeps the lines and unpaid invoices that still wait
    for each other and the issues emitted; so a batch costs what it brings.
    """
    def lines() -> DataFrame:
        return typed.type_positions(landed_files(spark, line_landing, line_schema, max_files_per_trigger))

    invoices = typed.type_invoices(landed_files(spark, invoice_landing, invoice_schema, max_files_per_trigger))
    unpaid = invoices.where(F.col("invoice_id").isNotNull() & lacks_payment()).select("invoice_id")
    missing = lines().where(F.col("invoice_id").isNotNull()).select("position_id", "invoice_id").join(unpaid, "invoice_id")
    found = _issue(missing, "positions", "position_id", "missing_payment").unionByName(
        _issue(lines().where(is_placeholder()), "positions", "position_id", "placeholder_media")
    )
    writer = found.dropDuplicates().writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_idle else writer.start()
    if until_idle:
        query.awaitTermination()


def issues_after_the_streams(
    spark: SparkSession, line_landing: str, line_schema: StructType, invoice_landing: str, invoice_schema: StructType
) -> DataFrame:
    """Once both streams have ended: the invoices that no landed line refers to."""
    lines = typed.type_positions(spark.read.schema(line_schema).parquet(line_landing))
    invoices = typed.type_invoices(spark.read.schema(invoice_schema).parquet(invoice_landing))
    numbers = invoices.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    return _issue(numbers.join(lines.select("invoice_id"), "invoice_id", "left_anti"), "invoices", "invoice_id", "empty_invoice")


# --- monitors -----------------------------------------------------------------------------


def _keep_partials(stream: DataFrame, partial, table: str, checkpoint: str, until_idle: bool) -> None:
    """Store ``partial`` counts of every batch; readers add them up."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = partial(batch)
        PartTable(batch.sparkSession, table, counts.schema).write(batch_part(batch_id), counts)

    run(stream, handle, checkpoint, until_idle)


def _late_partial(batch: DataFrame, late_after_days: int = 30) -> DataFrame:
    rows = typed.type_positions(batch).where(F.col("publication_date").isNotNull())
    late = F.col("exported_at") > F.col("publication_date") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return rows.groupBy(month_of("publication_date").alias("month")).agg(
        F.count_if(~late).alias("on_time_lines"),
        F.sum(F.when(~late, F.col("net_amount"))).cast(MONEY_SUM).alias("on_time_revenue"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("net_amount"))).cast(MONEY_SUM).alias("late_revenue"),
    )


def monitor_late_lines(
    spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Per publication month, lines on time and more than 30 days late, as partial counts per batch."""
    stream = landed_files(spark, landing, schema, max_files_per_trigger)
    _keep_partials(stream, _late_partial, table, checkpoint, until_idle)


def late_lines(spark: SparkSession, table: str) -> DataFrame:
    return PartTable(spark, table).read().groupBy("month").agg(
        F.sum("on_time_lines").cast("bigint").alias("on_time_lines"),
        F.sum("on_time_revenue").cast(MONEY_SUM).alias("on_time_revenue"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
        F.sum("late_revenue").cast(MONEY_SUM).alias("late_revenue"),
    )


def _volume_rows(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    return lines.select(
        F.lit("positions").alias("table_name"), "source_file", "exported_at",
        as_money("net_amount").alias("amount"),
    ).unionByName(
        invoices.select(
            F.lit("invoices").alias("table_name"), "source_file", "exported_at",
            as_money("net_total").alias("amount"),
        )
    )


def _volume_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("table_name", F.to_date("exported_at").alias("day"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("source_file").endswith("_resend.csv")).alias("resent_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )


def monitor_export_volume(
    spark: SparkSession, line_landing: str, line_schema: StructType, invoice_landing: str,
    invoice_schema: StructType, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, until_idle: bool = True,
) -> None:
    """Per export day and table, files, rows, re-sent rows and amount, as partials per batch."""
    lines = landed_files(spark, line_landing, line_schema, max_files_per_trigger)
    invoices = landed_files(spark, invoice_landing, invoice_schema, max_files_per_trigger)
    _keep_partials(_volume_rows(lines, invoices), _volume_partial, table, checkpoint, until_idle)


def export_volume(spark: SparkSession, table: str) -> DataFrame:
    return PartTable(spark, table).read().groupBy("table_name", "day").agg(
        F.countDistinct("source_file").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("resent_rows").cast("bigint").alias("resent_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )

