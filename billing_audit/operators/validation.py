"""Validation of raw exports before loading.

Six independent rules run on the raw text of invoices and lines; one row can
fail several.  Each rule yields *findings* with one schema, so they union into
one table that can be counted, ranked, sampled or joined back to the rows.

=====  =====  ========  =================================================
rule   order  severity  what it finds
=====  =====  ========  =================================================
I1     1      error     invoice lacks its own number or its customer number
I2     2      error     invoice names a customer number no publisher holds
P1     3      error     line lacks an invoice number
P2     4      error     line names an invoice number no invoice holds
P3     5      error     line names a customer number no publisher holds
P4     6      warning   line is billed against the placeholder media number
=====  =====  ========  =================================================

Missing is not invalid: a missing reference is reported only by I1/P1, and a
line's missing customer number raises nothing.  A non-missing reference is
read as a decimal number without cutting decimals, so ``'13496.0'`` matches
publisher 13496 and ``'13496.5'`` or ``'k.A.'`` match nothing.  Invoices that
fail a rule still count as valid parents.

Key sets are DataFrames, never collected.  All findings come from one pass per
table: its rows look up both key sets (the publishers' is small enough to
broadcast) and then unfold into one finding per failed rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.config import PLACEHOLDER_MEDIA_ID
from billing_audit.functions import (
    as_number,
    as_truncated,
    as_whole,
    is_missing,
    joined_sorted_distinct,
    key_text,
)
from billing_audit.operators.joins import join_spreading_nulls

# rule_id -> (rule_order, severity, table_name)
RULES = {
    "I1": (1, "error", "invoices"),
    "I2": (2, "error", "invoices"),
    "P1": (3, "error", "positions"),
    "P2": (4, "error", "positions"),
    "P3": (5, "error", "positions"),
    "P4": (6, "warning", "positions"),
}

FINDING_COLUMNS = (
    "rule_order",
    "rule_id",
    "severity",
    "table_name",
    "record_id",
    "source_file",
    "row_index",
    "bad_value",
    "message",
)


def valid_customer_keys(customers_raw: DataFrame) -> DataFrame:
    """Distinct customer numbers that references may point to (cut toward zero)."""
    return (
        customers_raw.select(as_truncated("customer_no").alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )


def valid_invoice_keys(invoices_raw: DataFrame) -> DataFrame:
    """Distinct invoice numbers that lines may point to (cut toward zero)."""
    return (
        invoices_raw.select(as_truncated("invoice_no").alias("invoice_id"))
        .where(F.col("invoice_id").isNotNull())
        .distinct()
    )


def _finding(rule_id: str, record_id: Column, bad_value: Column, message: Column) -> list[Column]:
    order, severity, table = RULES[rule_id]
    return [
        F.lit(order).cast("int").alias("rule_order"),
        F.lit(rule_id).alias("rule_id"),
        F.lit(severity).alias("severity"),
        F.lit(table).alias("table_name"),
        record_id.cast("bigint").alias("record_id"),
        F.col("source_file"),
        F.col("row_index").cast("bigint").alias("row_index"),
        bad_value.cast("string").alias("bad_value"),
        message.alias("message"),
    ]


def _dangling(rows: DataFrame, ref: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose non-missing ``ref`` is unreadable, fractional or not in ``keys``.

    A reference that is not a whole number gets a null join key, which the
    anti join never matches, so it is reported without a separate pass; such
    rows are spread over the join's partitions by their file and record
    number rather than gathered in the null key's one partition.
    """
    cand = rows.where(~is_missing(ref)).withColumn("_ref_key", as_whole(ref))
    right = keys.select(F.col(key).alias("_key"))
    return join_spreading_nulls(
        cand, right, "_ref_key", "_key", "left_anti", ("source_file", "row_index")
    ).drop("_ref_key")


# --- invoice rules ---------------------------------------------------------


def invoice_missing_keys(invoices_raw: DataFrame) -> DataFrame:
    """I1 rows: source_file, row_index, invoice_id, missing ('invoice_no', 'customer_ref', 'both')."""
    no_id, no_cust = is_missing("invoice_no"), is_missing("customer_ref")
    return invoices_raw.where(no_id | no_cust).select(
        "source_file",
        "row_index",
        as_whole("invoice_no").alias("invoice_id"),
        F.when(no_id & no_cust, "both").when(no_id, "invoice_no").otherwise("customer_ref").alias(
            "missing"
        ),
    )


def invoice_unknown_customer(invoices_raw: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """I2 rows: source_file, row_index, invoice_id, bad_value."""
    return _dangling(invoices_raw, "customer_ref", customer_keys, "customer_id").select(
        "source_file",
        "row_index",
        as_whole("invoice_no").alias("invoice_id"),
        F.col("customer_ref").alias("bad_value"),
    )


# --- line rules ------------------------------------------------------------


def position_missing_invoice(positions_raw: DataFrame) -> DataFrame:
    """P1 rows: position_id, source_file, row_index."""
    return positions_raw.where(is_missing("invoice_ref")).select(
        "position_id", "source_file", "row_index"
    )


def position_unknown_invoice(positions_raw: DataFrame, invoice_keys: DataFrame) -> DataFrame:
    """P2 rows: position_id, source_file, row_index, bad_value."""
    return _dangling(positions_raw, "invoice_ref", invoice_keys, "invoice_id").select(
        "position_id", "source_file", "row_index", F.col("invoice_ref").alias("bad_value")
    )


def position_unknown_customer(positions_raw: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """P3 rows: position_id, source_file, row_index, bad_value."""
    return _dangling(positions_raw, "customer_ref", customer_keys, "customer_id").select(
        "position_id", "source_file", "row_index", F.col("customer_ref").alias("bad_value")
    )


def position_placeholder_media(positions_raw: DataFrame) -> DataFrame:
    """P4 rows: position_id, source_file, row_index, bad_value (the media text)."""
    return positions_raw.where(as_number("media_ref") == F.lit(PLACEHOLDER_MEDIA_ID)).select(
        "position_id", "source_file", "row_index", F.col("media_ref").alias("bad_value")
    )


# --- findings --------------------------------------------------------------


def _loc(record: Column) -> Column:
    return F.format_string(
        "%s (%s, row %s)", key_text(record), F.col("source_file"), F.col("row_index")
    )


def _with_known(rows: DataFrame, ref: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``<ref>_unknown``: the reference is not missing, yet no whole number in ``keys``."""
    marked = keys.select(F.col(key).alias("_key"), F.lit(True).alias("_known"))
    looked_up = join_spreading_nulls(
        rows.withColumn("_ref_key", as_whole(ref)), marked, "_ref_key", "_key", "left", ("source_file", "row_index")
    )
    return looked_up.withColumn(f"{ref}_unknown", ~is_missing(ref) & F.col("_known").isNull()).drop(
        "_ref_key", "_key", "_known"
    )


def _unfolded(rows: DataFrame, rules: dict[str, tuple[Column, Column, Column, Column]]) -> DataFrame:
    """One finding per row and failed rule; ``rules`` give condition, record id, bad value and message."""
    found = [F.when(fails, F.struct(*_finding(rule, *parts))) for rule, (fails, *parts) in rules.items()]
    return rows.select(F.inline(F.array(*found))).where(F.col("rule_id").isNotNull())


def validation_findings(
    invoices_raw: DataFrame, positions_raw: DataFrame, customers_raw: DataFrame
) -> DataFrame:
    """All findings of the six rules in one table (duplicates kept)."""
    customer_keys = valid_customer_keys(customers_raw)
    return invoice_findings(invoices_raw, customer_keys).unionByName(
        position_findings(positions_raw, valid_invoice_keys(invoices_raw), customer_keys)
    )


def invoice_findings(invoices_raw: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Findings of the invoice rules I1 and I2, in one pass over the invoices."""
    rows = invoices_raw.select("source_file", "row_index", "invoice_no", "customer_ref")
    rows = _with_known(rows, "customer_ref", customer_keys, "customer_id").withColumn("_id", as_whole("invoice_no"))
    no_id, no_cust, record = is_missing("invoice_no"), is_missing("customer_ref"), F.col("_id")
    lacks = (
        F.when(no_id & no_cust, "invoice and customer number")
        .when(no_id, "its invoice number")
        .otherwise("its customer number")
    )
    customer = F.col("customer_ref")
    return _unfolded(rows, {
        "I1": (no_id | no_cust, record, F.lit(None), F.format_string("I1: invoice %s lacks %s", _loc(record), lacks)),
        "I2": (
            F.col("customer_ref_unknown"), record, customer,
            F.format_string("I2: invoice %s names unknown customer '%s'", _loc(record), customer),
        ),
    })


def position_findings(
    positions_raw: DataFrame, invoice_keys: DataFrame, customer_keys: DataFrame
) -> DataFrame:
    """Findings of the line rules P1 to P4 against the given key sets, in one pass over the lines."""
    rows = positions_raw.select("source_file", "row_index", "position_id", "invoice_ref", "customer_ref", "media_ref")
    rows = _with_known(rows, "customer_ref", customer_keys, "customer_id")
    rows = _with_known(rows, "invoice_ref", invoice_keys, "invoice_id")
    record = F.col("position_id")

    def names(rule: str, what: str, value: str) -> tuple[Column, Column, Column]:
        return record, F.col(value), F.format_string(f"{rule}: line %s {what} '%s'", _loc(record), F.col(value))

    return _unfolded(rows, {
        "P1": (
            is_missing("invoice_ref"), record, F.lit(None),
            F.format_string("P1: line %s lacks its invoice number", _loc(record)),
        ),
        "P2": (F.col("invoice_ref_unknown"), *names("P2", "names unknown invoice", "invoice_ref")),
        "P3": (F.col("customer_ref_unknown"), *names("P3", "names unknown customer", "customer_ref")),
        "P4": (
            as_number("media_ref") == F.lit(PLACEHOLDER_MEDIA_ID),
            *names("P4", "is billed against placeholder media", "media_ref"),
        ),
    })


def validation_report_top(findings: DataFrame, top: int = 10) -> DataFrame:
    """The first ``top`` findings numbered from 1, each with the total finding count.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    ``top`` rows), and the total is a separate global count.
    """
    first = findings.orderBy(
        "rule_order", "source_file", "row_index", F.col("record_id").asc_nulls_first()
    ).limit(top)
    total = findings.agg(F.count(F.lit(1)).alias("total_findings"))
    # Numbering runs over at most ``top`` rows.
    w = Window.orderBy(
        "rule_order", "source_file", "row_index", F.col("record_id").asc_nulls_first()
    )
    return first.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "rule_id",
        "severity",
        "source_file",
        "row_index",
        "record_id",
        "bad_value",
        "total_findings",
    )


def rule_catalog(spark) -> DataFrame:
    """The six rules as a six-row table."""
    return spark.createDataFrame(
        [(order, rule_id, severity) for rule_id, (order, severity, _t) in RULES.items()],
        "rule_order int, rule_id string, severity string",
    )


def validation_counts(spark, findings: DataFrame) -> DataFrame:
    """Findings per rule (zero for clean rules) plus a 'total' row with order 0."""
    per_rule = findings.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n"))
    rows = rule_catalog(spark).join(F.broadcast(per_rule), "rule_id", "left").select(
        "rule_order",
        "rule_id",
        "severity",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("findings"),
    )
    total = rows.agg(F.sum("findings").cast("bigint").alias("findings")).select(
        F.lit(0).cast("int").alias("rule_order"),
        F.lit("total").alias("rule_id"),
        F.lit(None).cast("string").alias("severity"),
        "findings",
    )
    return rows.unionByName(total)


def raw_rows(invoices_raw: DataFrame, positions_raw: DataFrame) -> DataFrame:
    """The raw rows of both fact exports as (table_name, source_file, row_index)."""
    return invoices_raw.select(
        F.lit("invoices").alias("table_name"), "source_file", "row_index"
    ).unionByName(
        positions_raw.select(F.lit("positions").alias("table_name"), "source_file", "row_index")
    )


def flags_per_row(findings: DataFrame) -> DataFrame:
    """One row per flagged (table, file, row): error and warning rule ids, sorted."""
    return findings.groupBy("table_name", "source_file", "row_index").agg(
        joined_sorted_distinct(F.when(F.col("severity") == "error", F.col("rule_id"))).alias("errors"),
        joined_sorted_distinct("rule_id").alias("flags"),
        F.max(F.col("severity") == "error").alias("has_error"),
        F.max(F.col("severity") == "warning").alias("has_warning"),
        F.count(F.lit(1)).alias("findings"),
    )


def findings_by_file(invoices_raw: DataFrame, positions_raw: DataFrame, findings: DataFrame) -> DataFrame:
    """Per export file: rows, rows with errors, rows with warnings, findings and error share."""
    record = ["table_name", "source_file", "row_index"]
    file = record[:2]
    rows = raw_rows(invoices_raw, positions_raw)
    # Every copy of a flagged record counts; rows without findings are only counted per file.
    flagged = rows.join(flags_per_row(findings).select(*record, "has_error", "has_warning"), record)
    flagged = flagged.groupBy(*file).agg(
        F.count_if("has_error").alias("error_rows"), F.count_if("has_warning").alias("warning_rows")
    )
    found = findings.where(F.col("row_index").isNotNull()).groupBy(*file).agg(F.count(F.lit(1)).alias("findings"))
    per_file = (
        rows.groupBy(*file)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(flagged, file, "left")
        .join(found, file, "left")
        .fillna(0, ["error_rows", "warning_rows", "findings"])
    )
    return per_file.withColumn("error_share", (F.col("error_rows") / F.col("rows")).cast("double"))


def findings_review_sample(findings: DataFrame, per_rule: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``per_rule`` findings per rule, drawn uniformly without replacement.

    Each finding gets a pseudo-random priority from a hash of the seed, its
    own content and its number among equal findings, so equal findings are
    drawn one by one, the draw does not depend on partitioning and the same
    input and seed give the same rows.  The ``row_number() <= k`` filter is
    planned as a per-task group limit before the shuffle, so even a rule with
    a third of all rows sends only ``k`` candidates per task.
    """
    copy = F.row_number().over(Window.partitionBy(*FINDING_COLUMNS).orderBy(F.lit(0)))
    prio = F.xxhash64(F.lit(seed), "_copy", *[F.col(c) for c in FINDING_COLUMNS])
    w = Window.partitionBy("rule_id").orderBy("_prio")
    return (
        findings.withColumn("_copy", copy)
        .withColumn("_prio", prio)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_rule)
        .select(*FINDING_COLUMNS)
    )
