"""What the exports showed at earlier moments: was an issue true then, and how did published revenue change.

Both jobs read the versions of lines and invoices as spans of time in which each was the latest.  Whatever held at a moment
follows from the spans that cover it, so no state is ever rebuilt as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.functions.times import moment
from billing_audit.operators.audit import is_placeholder, lacks_payment, month_of
from billing_audit.operators.revenue import media_type, payment_status
from billing_audit.operators.versions import VERSION_ORDER, version_spans

#: Later than any export.
_END = "9999-12-31 00:00:00"

#: What a published line shows, in the order of the feed's columns; its two labels follow from these.
PUBLISHED = (
    "invoice_id", "customer_id", "net_amount", "media_id", "publication_date", "invoice_date", "payment_date",
)


def _covers(since: str, until: str) -> Column:
    return (F.col("asked_at") >= F.col(since)) & (F.col(until).isNull() | (F.col("asked_at") < F.col(until)))


def _referenced_spans(lines: DataFrame) -> DataFrame:
    """When each invoice had lines: ``referenced_id``, ``had_lines`` and ``no_lines`` (null: it still has).

    Lines that come and go are summed per invoice and moment first, so an invoice with very many lines is one row per
    export by the time its moments are put in order.
    """
    steps = lines.where(F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("referenced_id"),
        F.inline(
            F.array(
                F.struct(F.col("exported_at").alias("had_lines"), F.lit(1).alias("n")),
                F.struct(F.col("until").alias("had_lines"), F.lit(-1).alias("n")),
            )
        ),
    )
    moments = steps.where(F.col("had_lines").isNotNull()).groupBy("referenced_id", "had_lines").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("referenced_id").orderBy("had_lines")
    return (
        moments.withColumn("n", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("no_lines", F.lead("had_lines").over(in_order))
        .where(F.col("n") > 0)
        .drop("n")
    )


def verified_issues(issues: DataFrame, positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Whether each ledger issue was true when it was logged, when it was closed, and after all exports.

    An answer is null if the exports of that moment do not hold the issue's record, and ``true_when_closed`` also while the
    issue is open.
    """
    times = (("logged", F.col("issue_date")), ("closed", F.col("resolved_date")), ("now", moment(_END)))
    asked = issues.select(
        "issue_id",
        "table_name",
        "record_id",
        "issue_type",
        F.inline(F.array(*[F.struct(F.lit(when).alias("when"), at.alias("asked_at")) for when, at in times])),
    ).where(F.col("asked_at").isNotNull())
    lines = version_spans(positions.select("position_id", "invoice_id", "media_id", *VERSION_ORDER), "position_id")
    bills = version_spans(invoices.select("invoice_id", "payment_date", "paid_gross", *VERSION_ORDER), "invoice_id").select(
        F.col("invoice_id").alias("bill_id"),
        F.col("exported_at").alias("bill_since"),
        F.col("until").alias("bill_until"),
        lacks_payment().alias("unpaid"),
    )

    about_lines = asked.where(F.col("table_name") == "positions").join(
        lines, (F.col("record_id") == F.col("position_id")) & _covers("exported_at", "until")
    )
    placeholder = (F.col("issue_type") == "placeholder_media") & F.coalesce(is_placeholder(), F.lit(False))
    # Only lines of unpaid invoices make a payment issue true; all others have their answer from the line itself.
    unpaid = about_lines.where(F.col("issue_type") == "missing_payment").join(
        bills.where("unpaid"), (F.col("invoice_id") == F.col("bill_id")) & _covers("bill_since", "bill_until")
    )
    about_bills = (
        asked.where(F.col("table_name") == "invoices")
        .join(bills, (F.col("record_id") == F.col("bill_id")) & _covers("bill_since", "bill_until"))
        .join(_referenced_spans(lines), (F.col("bill_id") == F.col("referenced_id")) & _covers("had_lines", "no_lines"), "left")
    )
    empty = (F.col("issue_type") == "empty_invoice") & F.col("referenced_id").isNull()
    answers = (
        issues.select("issue_id", F.lit(None).cast("string").alias("when"), F.lit(None).cast("boolean").alias("holds"))
        .unionByName(about_lines.select("issue_id", "when", placeholder.alias("holds")))
        .unionByName(unpaid.select("issue_id", "when", F.lit(True).alias("holds")))
        .unionByName(about_bills.select("issue_id", "when", empty.alias("holds")))
    )

    def answer(when: str) -> Column:
        return F.max(F.when(F.col("when") == when, F.col("holds")))

    return answers.groupBy("issue_id").agg(
        answer("logged").alias("true_when_logged"),
        answer("closed").alias("true_when_closed"),
        answer("now").alias("true_now"),
    )


def _monthly(rows: DataFrame, key: str) -> DataFrame:
    """Versions that were the latest at the end of a month: ``since`` the first such month, ``until`` the first after."""
    spans = version_spans(rows, key)
    months = spans.withColumn("since", month_of("exported_at")).withColumn("until", month_of("until"))
    return months.where(F.col("until").isNull() | (F.col("until") > F.col("since"))).drop(*VERSION_ORDER)


def revenue_changes(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Published lines added, changed or removed from one month's end to the next.

    A published line is the latest version of a line with the latest version of its invoice.  Applying the changes of all
    months in order to an empty table gives what was published at the end of the last of them.
    """
    lines = _monthly(positions, "position_id").where(F.col("invoice_id").isNotNull())
    bills = _monthly(invoices.select("invoice_id", "invoice_date", "payment_date", *VERSION_ORDER), "invoice_id")
    bills = bills.withColumnsRenamed({"since": "bill_since", "until": "bill_until"})
    begin, end = F.greatest("since", "bill_since"), F.least("until", "bill_until")  # nulls are left out
    published = (
        lines.join(bills, "invoice_id")
        .select("position_id", begin.alias("begin"), end.alias("end"), F.struct(*PUBLISHED).alias("new"))
        .where(F.col("end").isNull() | (F.col("begin") < F.col("end")))
    )
    in_order = Window.partitionBy("position_id").orderBy("begin")
    follows = F.coalesce(F.lag("end").over(in_order) == F.col("begin"), F.lit(False))
    followed = F.coalesce(F.lead("begin").over(in_order) == F.col("end"), F.lit(False))
    same = F.lag("new").over(in_order).eqNullSafe(F.col("new"))
    steps = published.select(
        "position_id",
        "begin",
        F.when(~follows, "added").when(~same, "changed").alias("arrival"),
        F.when(~followed, F.col("end")).alias("removal"),
        "new",
    )
    nothing = F.when(F.lit(False), F.col("new"))
    changes = steps.select(
        "position_id",
        F.inline(
            F.array(
                F.struct(F.col("begin").alias("month"), F.col("arrival").alias("change"), F.col("new")),
                F.struct(F.col("removal").alias("month"), F.lit("removed").alias("change"), nothing.alias("new")),
            )
        ),
    ).where(F.col("month").isNotNull() & F.col("change").isNotNull())
    there = F.col("change") != "removed"
    return changes.select("month", "position_id", "change", *[F.col("new")[c].alias(c) for c in PUBLISHED]).select(
        "*", F.when(there, payment_status()).alias("payment_status"), F.when(there, media_type()).alias("media_type")
    )
