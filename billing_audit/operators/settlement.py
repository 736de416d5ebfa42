"""What billed revenue became: from export lines to received money, and how months were restated.

* ``revenue_bridge`` puts every exported line under exactly one outcome, from repeated rows to paid revenue of a real
  media item, so the steps add up to all that was billed;
* ``allocated_payments`` spreads each invoice's payment over its lines, to the last fraction of a cent;
* ``revenue_restatements`` shows how an invoice month's revenue changed as late and corrected exports came in;
* ``recovered_revenue`` puts every line under one publisher, if need be that of its invoice;
* ``month_end_receivables`` shows what each publisher owed at every month end.

Lines meet invoices after their versions are settled; running figures are windows that read their rows in order, one by
one, so no task holds a whole group in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.operators.audit import MONEY_SUM, is_placeholder, lacks_payment, month_of
from billing_audit.operators.joins import join_spreading_nulls
from billing_audit.operators.versions import VERSION_ORDER, latest_by_key

#: Outcomes of an exported line in the order in which they are decided.
OUTCOMES = (
    "repeated", "superseded", "no_amount", "no_invoice_number", "unknown_invoice", "missing_payment", "placeholder",
    "attributed",
)


def revenue_bridge(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines and net amount per outcome; all outcomes are present and add up to all exported lines.

    Lines are summed per invoice number before they meet the invoices, so those without a number are one row by then.
    """
    newest_first = Window.partitionBy("position_id").orderBy(*[F.desc(c) for c in VERSION_ORDER])
    same_record = (F.lag("source_file").over(newest_first) == F.col("source_file")) & (
        F.lag("row_index").over(newest_first) == F.col("row_index")
    )
    lines = positions.select("position_id", "invoice_id", "net_amount", "media_id", *VERSION_ORDER)
    settled = lines.select(
        F.when(same_record, "repeated")
        .when(F.row_number().over(newest_first) > 1, "superseded")
        .when(F.col("net_amount").isNull(), "no_amount")
        .when(F.col("invoice_id").isNull(), "no_invoice_number")
        .alias("early"),
        "invoice_id",
        F.coalesce(is_placeholder(), F.lit(False)).alias("placeholder"),
        "net_amount",
    )
    open_only = F.col("early").isNull()
    sums = (
        settled.groupBy(
            "early",
            F.when(open_only, F.col("invoice_id")).alias("invoice_id"),
            (open_only & F.col("placeholder")).alias("placeholder"),
        )
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"))
    )
    known = latest_by_key(invoices, "invoice_id").select("invoice_id", lacks_payment().alias("unpaid"))
    outcome = (
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(F.col("unpaid").isNull(), "unknown_invoice")
        .when(F.col("unpaid"), "missing_payment")
        .when(F.col("placeholder"), "placeholder")
        .otherwise("attributed")
    )
    decided = sums.join(known, "invoice_id", "left").withColumn("outcome", outcome)

    def step(number: int, name: str) -> Column:
        here = F.col("outcome") == name
        amount = F.coalesce(F.sum(F.when(here, F.col("net_amount"))), F.lit(0)).cast(MONEY_SUM)
        return F.struct(
            F.lit(number).alias("step"),
            F.lit(name).alias("outcome"),
            F.coalesce(F.sum(F.when(here, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
            amount.alias("net_amount"),
        )

    steps = decided.agg(F.array(*[step(i, name) for i, name in enumerate(OUTCOMES, 1)]).alias("steps"))
    return steps.select(F.inline("steps"))


#: Lines of one invoice are summed in this many blocks, so that an invoice with very many lines spreads over tasks.
_BLOCKS = 64

#: Whole numbers below this fit a long integer, also when they were compared as doubles.
_LONG = 9e18


def _share(paid: Column, upto: Column, total: Column) -> Column:
    """``paid * upto / total`` cut down to a whole number, for whole decimals.

    Where the product fits a long integer, as nearly always, longs are divided.  Otherwise a long division takes seven
    digits of ``paid`` at a time, so that no product outgrows 38 digits; it is a loop over an array, which keeps the
    generated code small enough to be compiled.
    """
    turn = (F.signum(total.cast("double")) * F.signum(paid.cast("double"))).cast("int")
    part, size, whole_paid = (upto * turn).cast("decimal(29,0)"), F.abs(total).cast("decimal(29,0)"), F.abs(paid)

    def at_least_1(amount: Column) -> Column:
        return F.greatest(F.abs(amount.cast("double")), F.lit(1.0))

    fits = (at_least_1(paid) * at_least_1(upto) < _LONG) & (at_least_1(total) < _LONG)
    product, divisor = whole_paid.cast("bigint") * part.cast("bigint"), size.cast("bigint")
    short = F.call_function("div", product - F.pmod(product, divisor), divisor)

    ten_million = F.lit(10_000_000).cast("decimal(8,0)")
    digits = F.lpad(whole_paid.cast("string"), 21, "0")

    def next_digits(done: Column, seven: Column) -> Column:
        value = (done["rest"] * ten_million + seven * part).cast("decimal(38,0)")
        rest = F.pmod(value, size).cast("decimal(29,0)")
        quotient = ((value - rest).cast("decimal(38,0)") / size).cast("decimal(32,0)")
        return F.struct((done["share"] * ten_million + quotient).cast("decimal(30,0)").alias("share"), rest.alias("rest"))

    nothing = F.struct(F.lit(0).cast("decimal(30,0)").alias("share"), F.lit(0).cast("decimal(29,0)").alias("rest"))
    sevens = F.array(*[F.substring(digits, start, 7).cast("decimal(7,0)") for start in (1, 8, 15)])
    long = F.aggregate(sevens, nothing, next_digits)["share"]
    return F.when(fits, short.cast("decimal(30,0)")).otherwise(long)


def allocated_payments(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each latest line of a known invoice with its share of the payment, in proportion to its net amount.

    A line gets the difference of two running shares, each cut down to 0.0001, so shares are exact to 0.0001 and add up
    to the payment.  A payment without lines, or whose lines add up to 0, stays whole in a row of its own.  Amounts run up
    within blocks of an invoice's lines, which start from the sums of the blocks before them.
    """

    def units(amount: Column) -> Column:
        return (amount * 10000).cast("decimal(29,0)")

    lines = (
        latest_by_key(positions, "position_id")
        .where(F.col("invoice_id").isNotNull())
        .select("invoice_id", "position_id", "customer_id", "media_id", "net_amount")
        .withColumn("_block", F.pmod(F.xxhash64("position_id"), F.lit(_BLOCKS)))
        .withColumn("_amount", units(F.coalesce("net_amount", F.lit(0).cast("decimal(19,4)"))))
    )
    paid = latest_by_key(invoices, "invoice_id").select("invoice_id", "paid_gross")
    invoice = Window.partitionBy("invoice_id")
    sums = lines.groupBy("invoice_id", "_block").agg(F.sum("_amount").cast("decimal(29,0)").alias("_sum"))
    blocks = (
        paid.join(sums, "invoice_id", "left")
        .withColumn("_upto_block", F.sum("_sum").over(invoice.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_all", F.coalesce(F.sum("_sum").over(invoice), F.lit(0)))
        .withColumn("_first", F.row_number().over(invoice.orderBy("_block")) == 1)
    )
    in_block = Window.partitionBy("invoice_id", "_block").orderBy("position_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("_upto_block") - F.col("_sum") + F.col("_run")
    gross = units(F.col("paid_gross"))
    share = _share(gross, upto, F.col("_all")) - _share(gross, upto - F.col("_amount"), F.col("_all"))
    received = (
        F.when(F.col("paid_gross").isNull(), None)
        .when(F.col("_all") == 0, F.lit(0).cast("decimal(38,4)"))
        .otherwise((share * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(38,4)"))
    )
    columns = ("position_id", "invoice_id", "customer_id", "media_id", "net_amount")
    spread = (
        lines.join(blocks, ["invoice_id", "_block"])
        .withColumn("_run", F.sum("_amount").over(in_block))
        .select(*columns, received.alias("received_gross"))
    )
    types = dict(lines.dtypes)
    whole = blocks.where(F.col("_first") & (F.col("_all") == 0) & F.col("paid_gross").isNotNull()).select(
        *[F.col(c) if c == "invoice_id" else F.lit(None).cast(types[c]).alias(c) for c in columns],
        F.col("paid_gross").cast("decimal(38,4)").alias("received_gross"),
    )
    return spread.unionByName(whole)


def _spans(rows: DataFrame, key: str) -> DataFrame:
    """Versions that were the latest at the end of some month, with the months they first were (``since``) and no
    longer were (``until``, null if they still are)."""
    versions = Window.partitionBy(key).orderBy(*VERSION_ORDER)
    since = month_of("exported_at")
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("since", since)
        .withColumn("until", F.lead("since").over(versions))
        .where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    )


def revenue_restatements(positions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each invoice month's lines and revenue as known at the ends of the months in which they changed.

    A line counts from the month in which both its version and its invoice's are known until either is replaced; these
    beginnings and ends are summed per month and then run up.
    """
    lines = _spans(positions, "position_id").where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", "net_amount", "since", "until"
    )
    dated = _spans(invoices, "invoice_id").where(F.col("invoice_date").isNotNull()).select(
        "invoice_id",
        month_of("invoice_date").alias("invoice_month"),
        F.col("since").alias("invoice_since"),
        F.col("until").alias("invoice_until"),
    )
    begin, end = F.greatest("since", "invoice_since"), F.least("until", "invoice_until")  # nulls are left out
    amount = F.coalesce("net_amount", F.lit(0).cast("decimal(19,4)"))
    counted = lines.join(dated, "invoice_id").where(end.isNull() | (begin < end))
    steps = counted.select(
        "invoice_month",
        F.inline(
            F.array(
                F.struct(begin.alias("known_month"), F.lit(1).alias("n"), amount.alias("amount")),
                F.struct(end.alias("known_month"), F.lit(-1).alias("n"), (-amount).alias("amount")),
            )
        ),
    ).where(F.col("known_month").isNotNull())
    changes = (
        steps.groupBy("invoice_month", "known_month")
        .agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY_SUM).alias("change"))
        .where((F.col("n") != 0) | (F.col("change") != 0))
    )
    so_far = Window.partitionBy("invoice_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "invoice_month",
        "known_month",
        F.sum("n").over(so_far).cast("bigint").alias("lines"),
        F.sum("change").over(so_far).cast(MONEY_SUM).alias("revenue"),
        F.col("change").cast("decimal(30,4)").alias("change"),
    )


def recovered_revenue(lines: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and revenue per publisher number, with each line under one known number or none.

    ``lines`` and ``invoices`` have each key once.  A line whose own number is missing or names no publisher goes to the
    publisher of its invoice; ``recovered_lines`` and ``recovered_revenue`` tell how much a publisher gains that way.
    """
    known = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_known")).distinct()
    own = lines.join(known, lines["customer_id"] == known["_known"], "left").select(
        "position_id", "net_amount", "_known", F.when(F.col("_known").isNull(), F.col("invoice_id")).alias("_ask")
    )
    billed = invoices.join(known, invoices["customer_id"] == known["_known"]).select(
        F.col("invoice_id").alias("_invoice"), F.col("_known").alias("_billed")
    )
    # Most lines need no invoice; they are spread instead of meeting under a null key.
    found = join_spreading_nulls(own, billed, "_ask", "_invoice", "left", ("position_id",))
    amount = F.coalesce("net_amount", F.lit(0))
    recovered = F.col("_known").isNull() & F.col("_billed").isNotNull()
    return found.groupBy(F.coalesce("_known", "_billed").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount).cast(MONEY_SUM).alias("revenue"),
        F.count_if(recovered).alias("recovered_lines"),
        F.sum(F.when(recovered, amount).otherwise(0)).cast(MONEY_SUM).alias("recovered_revenue"),
    )


def month_end_receivables(invoices: DataFrame, first: str, last: str) -> DataFrame:
    """What each publisher owed at the end of every month from ``first`` to ``last`` (first days of months), by age.

    An invoice is open from the month of its date until the month before its payment, so it unfolds into those months
    only, and partial sums are formed before anything is shuffled.
    """
    billed, paid = F.col("invoice_date").cast("date"), F.col("payment_date").cast("date")
    until = F.when(~lacks_payment(), F.add_months(F.trunc(paid, "month"), -1)).otherwise(F.lit(last).cast("date"))
    open_months = invoices.where(billed.isNotNull()).select(
        "customer_id",
        billed.alias("_billed"),
        F.coalesce("net_total", F.lit(0)).alias("_total"),
        F.greatest(F.trunc(billed, "month"), F.lit(first).cast("date")).alias("_from"),
        F.least(until, F.lit(last).cast("date")).alias("_until"),
    )
    months = F.explode(F.sequence("_from", "_until", F.expr("INTERVAL 1 MONTH")))
    owed = open_months.where("_from <= _until").select("customer_id", "_billed", "_total", months.alias("_month"))
    owed = owed.withColumn("month_end", F.last_day("_month"))
    age = F.datediff("month_end", "_billed")

    def total(oldest: int | None, youngest: int):
        within = age >= youngest if oldest is None else age.between(youngest, oldest)
        return F.sum(F.when(within, F.col("_total")).otherwise(0)).cast(MONEY_SUM)

    return owed.groupBy("month_end", "customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        total(30, 0).alias("up_to_30"),
        total(60, 31).alias("up_to_60"),
        total(90, 61).alias("up_to_90"),
        total(None, 91).alias("over_90"),
    )
