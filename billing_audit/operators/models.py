"""Learned estimates on billing data, trained with Spark ML on the delivery itself.

* ``payment_delay_forecast``: days from invoice to payment for unpaid invoices,
  a gradient-boosted regression learned from paid invoices, used only where it
  beats the median delay on paid invoices kept back for the check.
* ``unpaid_invoice_risk``: the chance that an invoice ends without payment
  data, a logistic regression learned from invoices old enough for their
  outcome to be known, used only where it beats the overall unpaid rate on
  invoices kept back for the check.
* ``placeholder_media_suggestion``: a real media number for lines billed
  against the placeholder, the media number the same publisher bills most
  on lines with real media.

Features are per-invoice aggregates, per-publisher statistics and the
publisher's region, computed with grouped aggregations (partial steps
map-side) and joined back on keys.  Overall figures (means, the horizon, the
most billed media number) are scalar subqueries, so they reach the rows as
values instead of through a join.  Training and scoring run distributed;
nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_audit.functions.times import days_between
from billing_audit.operators.audit import is_placeholder, lacks_payment
from billing_audit.operators.joins import join_spreading_nulls
from billing_audit.operators.versions import latest_by_key

# Publishers with fewer training rows than this lean on the overall mean.
_SHRINK_ROWS = 5

# Share of the training invoices kept back to check a learned model against the median.
_CHECK_SHARE = 0.2
# A learned model is used only if its mean gain over the median on the checked invoices is
# this many standard errors above zero, so a model that learned nothing never wins by luck.
_REQUIRED_Z = 2.0
# Steps in which the delays of paid invoices are kept for invoices that have been open for a while.
_DELAY_STEPS = 200


def _clearly_positive(mean: float | None, sd: float | None, n: int) -> bool:
    """True when a mean of ``n`` paired gains is positive beyond ``_REQUIRED_Z`` standard errors."""
    if mean is None or n < 2 or mean <= 0:
        return False
    return mean > _REQUIRED_Z * (sd or 0.0) / n**0.5


def publisher_regions(customers: DataFrame) -> DataFrame:
    """One row per customer number with its region, upper-cased and trimmed.

    A number shared by two publishers takes the greater region, so the join
    back stays one row per invoice.
    """
    region = F.upper(F.trim(F.col("region")))
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.when(region != "", region)).alias("region"))
    )


def invoice_features(invoices: DataFrame, positions: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest version of each dated invoice with numeric features from its lines, itself and its publisher."""
    latest = latest_by_key(invoices, "invoice_id").where(F.col("invoice_date").isNotNull())
    lines = (
        positions.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_amount").cast("double").alias("lines_amount"),
            F.count_if(is_placeholder()).alias("placeholder_lines"),
            F.countDistinct("customer_id").alias("line_publishers"),
        )
    )
    return (
        join_spreading_nulls(
            latest.join(lines, "invoice_id", "left"),
            publisher_regions(customers).withColumnRenamed("customer_id", "_region_customer_id"),
            "customer_id",
            "_region_customer_id",
            "left",
            ("invoice_id",),
        )
        .select(
            "invoice_id",
            "customer_id",
            "invoice_date",
            "payment_date",
            "paid_gross",
            lacks_payment().alias("unpaid"),
            F.coalesce(F.col("region"), F.lit("")).alias("region"),
            F.coalesce(F.col("net_total").cast("double"), F.lit(0.0)).alias("f_net_total"),
            F.coalesce(F.col("vat_rate").cast("double"), F.lit(0.0)).alias("f_vat_rate"),
            F.coalesce(F.col("extra_costs").cast("double"), F.lit(0.0)).alias("f_extra_costs"),
            F.coalesce(F.col("lines").cast("double"), F.lit(0.0)).alias("f_lines"),
            F.coalesce(F.col("lines_amount"), F.lit(0.0)).alias("f_lines_amount"),
            F.coalesce(F.col("placeholder_lines").cast("double"), F.lit(0.0)).alias("f_placeholder_lines"),
            F.coalesce(F.col("line_publishers").cast("double"), F.lit(0.0)).alias("f_line_publishers"),
            F.month("invoice_date").cast("double").alias("f_month"),
            F.year("invoice_date").cast("double").alias("f_year"),
            F.dayofweek("invoice_date").cast("double").alias("f_weekday"),
            F.col("customer_id").isNull().cast("double").alias("f_no_customer"),
        )
    )


_BASE_FEATURES = [
    "f_net_total", "f_vat_rate", "f_extra_costs", "f_lines", "f_lines_amount", "f_placeholder_lines",
    "f_line_publishers", "f_month", "f_year", "f_weekday", "f_no_customer", "f_region",
]


def _with_publisher_stats(rows: DataFrame, train: DataFrame, label: str, name: str, own: bool = False) -> DataFrame:
    """Add each row's publisher mean of ``label`` over ``train`` and its training row count.

    The mean is shrunk toward the overall training mean by ``_SHRINK_ROWS``
    pseudo-rows; publishers unseen in training get the overall mean.  With
    ``own``, the rows are the training rows, and each leaves itself out.

    The means are broadcast: customer numbers have five digits, so there are few
    of them, while a single publisher may have a tenth of all rows, which a
    shuffle by customer number would send to one task.
    """
    overall = train.agg(F.avg(label)).scalar()
    per = (
        train.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    others = F.col("_n") - F.lit(int(own))
    total = F.col("_s") - F.col(label) if own else F.col("_s")
    shrunk = (total + overall * _SHRINK_ROWS) / (others + _SHRINK_ROWS)
    return (
        join_spreading_nulls(
            rows, F.broadcast(per.withColumnRenamed("customer_id", "_stat_customer_id")), "customer_id",
            "_stat_customer_id", "left", ("invoice_id",),
        )
        .drop("_stat_customer_id")
        .withColumn(name, F.coalesce(shrunk, overall))
        .withColumn(f"{name}_n", F.coalesce(others.cast("double"), F.lit(0.0)))
        .drop("_s", "_n")
    )


def _split(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Rows for fitting and for the check, told apart by a hash of the invoice, so each stays where it is."""
    for_check = F.pmod(F.xxhash64(F.lit(seed), "invoice_id"), F.lit(1000)) < 1000 * _CHECK_SHARE
    return rows.where(~for_check), rows.where(for_check)


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on ``train`` kept for the fit's passes (memory, spilling to disk).

    Iterative learners read their input once per iteration; keeping it saves
    recomputing the features' shuffles each time.  A lost block is rebuilt
    from the lineage.
    """
    kept = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def _region_indexer() -> StringIndexer:
    return StringIndexer(inputCol="region", outputCol="f_region", handleInvalid="keep", stringOrderType="alphabetAsc")


def payment_delay_forecast(
    invoices: DataFrame,
    positions: DataFrame,
    customers: DataFrame,
    held_out: DataFrame | None = None,
    seed: int = 7,
) -> DataFrame:
    """For each invoice without a payment date: predicted days until payment and the expected payment date.

    An invoice that has been open for some days by the last export can only be paid later than that: where the forecast
    for a new invoice has passed, it gets the median of the longer delays, and where it has been open longer than any
    paid invoice was, no payment is expected (null, basis ``not expected``).

    Learned from paid invoices (payment date and amount present).  A share
    of them, drawn at random with ``seed``, is kept back to check the
    learned model: unless it comes closer to the true delays there than the
    median delay of the others does, by more than chance explains, the
    median is forecast (``basis`` says which).  Publisher statistics come from the fitting part alone, so the
    check never sees its own labels.  With ``held_out`` given (a frame of
    ``invoice_id``), those paid invoices are left out of training and scored
    too, with their true delay in ``actual_delay_days``, so accuracy can be
    measured on them.
    """
    feats = invoice_features(invoices, positions, customers)
    paid = feats.where(~F.col("unpaid")).withColumn("label", days_between("invoice_date", "payment_date"))
    train = paid if held_out is None else paid.join(held_out, "invoice_id", "left_anti")
    last_export = invoices.agg(F.max("exported_at").alias("last_export"))
    targets = (
        feats.where(F.col("payment_date").isNull())
        .withColumn("label", F.lit(None).cast("double"))
        .crossJoin(last_export)  # one row
        .withColumn("open_days", F.greatest(days_between("invoice_date", "last_export"), F.lit(0.0)))
        .drop("last_export")
    )
    if held_out is not None:
        # Forecast as on the day of the invoice.
        targets = targets.unionByName(
            paid.join(held_out, "invoice_id", "left_semi").withColumn("open_days", F.lit(0.0))
        )
    name = "f_publisher_delay"
    assembler = VectorAssembler(inputCols=_BASE_FEATURES + [name, f"{name}_n"], outputCol="features")
    learner = GBTRegressor(
        labelCol="label",
        lossType="absolute",
        maxIter=40,
        maxDepth=3,
        stepSize=0.1,
        subsamplingRate=0.8,
        minInstancesPerNode=20,
        seed=seed,
    )
    days = F.greatest(F.col("prediction"), F.lit(0.0))
    kept = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows, check_rows = _split(kept, seed)

        def with_stats(rows: DataFrame, own: bool = False) -> DataFrame:
            return _with_publisher_stats(rows, fit_rows, "label", name, own)

        model = _fit(Pipeline(stages=[_region_indexer(), assembler, learner]), with_stats(fit_rows, own=True))
        shares = [i / _DELAY_STEPS for i in range(_DELAY_STEPS + 1)]
        delays = fit_rows.agg(F.percentile_approx("label", shares, 10000)).first()[0] or []
        median = delays[len(delays) // 2] if delays else None
        # Per checked invoice: how many days closer the model comes than the median.
        gain = F.abs(F.lit(median) - F.col("label")) - F.abs(days - F.col("label"))
        check = (
            model.transform(with_stats(check_rows))
            .agg(F.avg(gain).alias("mean"), F.stddev(gain).alias("sd"), F.count(gain).alias("n"))
            .first()
        )
    finally:
        kept.unpersist()
    if _clearly_positive(check["mean"], check["sd"], check["n"]):
        scored, basis = model.transform(with_stats(targets)), "model"
    else:
        scored, basis = targets.withColumn("prediction", F.lit(median).cast("double")), "median"
    seen = F.array(*[F.lit(float(d)) for d in delays]).cast("array<double>")
    longer = F.filter(seen, lambda d: d > F.col("open_days"))
    in_time = (days > F.col("open_days")) | (F.col("open_days") == 0)
    expected = F.when(in_time, days).otherwise(F.get(longer, F.floor(F.size(longer) / 2).cast("int")))
    return scored.withColumn("_days", F.when(F.size(longer) > 0, expected)).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "open_days",
        F.col("_days").alias("predicted_delay_days"),
        F.date_add(F.col("invoice_date").cast("date"), F.round("_days").cast("int")).alias("expected_payment_date"),
        F.when(F.col("_days").isNull(), "not expected").when(in_time, basis).otherwise("median").alias("basis"),
        F.col("label").alias("actual_delay_days"),
    )


def unpaid_invoice_risk(
    invoices: DataFrame,
    positions: DataFrame,
    customers: DataFrame,
    settle_days: int = 120,
    held_out: DataFrame | None = None,
    seed: int = 7,
) -> DataFrame:
    """Each invoice's chance of ending without payment data.

    An invoice's outcome is known once ``settle_days`` have passed between its
    invoice date and the delivery's latest export; those invoices train a
    logistic regression and every invoice is scored.  A share of them, drawn
    at random with ``seed``, is kept back to check the model: unless its log
    loss there is lower than that of the overall unpaid rate of the others,
    by more than chance explains, every invoice gets that rate (``basis``
    says which).  With ``held_out`` given (a frame of ``invoice_id``), those
    invoices are left out of training.
    """
    feats = invoice_features(invoices, positions, customers)
    horizon = invoices.agg(F.max("exported_at")).scalar()
    feats = feats.withColumn(
        "outcome_known", F.col("invoice_date") <= horizon - F.expr(f"INTERVAL {int(settle_days)} DAYS")
    ).withColumn("label", F.col("unpaid").cast("double"))
    known = feats.where("outcome_known")
    train = known if held_out is None else known.join(held_out, "invoice_id", "left_anti")
    name = "f_publisher_unpaid"
    inputs = _BASE_FEATURES + [name, f"{name}_n"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    learner = LogisticRegression(labelCol="label", maxIter=50, regParam=0.01)
    prob = F.col("_probability")
    kept = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows, check_rows = _split(kept, seed)

        def with_stats(rows: DataFrame, own: bool = False) -> DataFrame:
            return _with_publisher_stats(rows, fit_rows, "label", name, own)

        model = _fit(Pipeline(stages=[_region_indexer(), assembler, learner]), with_stats(fit_rows, own=True))
        rate = fit_rows.agg(F.avg("label")).scalar()
        # Per checked invoice: how much lower the model's log loss is than the rate's.
        gain = _log_loss(F.lit(rate)) - _log_loss(prob)
        check = (
            _logistic_scores(model, with_stats(check_rows), inputs)
            .agg(F.avg(gain).alias("mean"), F.stddev(gain).alias("sd"), F.count(gain).alias("n"))
            .first()
        )
    finally:
        kept.unpersist()
    if _clearly_positive(check["mean"], check["sd"], check["n"]):
        scored, risk, basis = _logistic_scores(model, with_stats(feats), inputs), prob, "model"
    else:
        scored, risk, basis = feats, F.lit(rate).cast("double"), "unpaid_rate"
    return scored.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "outcome_known",
        F.col("unpaid").alias("currently_unpaid"),
        risk.alias("risk"),
        F.lit(basis).alias("basis"),
    )


def _logistic_scores(model: PipelineModel, rows: DataFrame, inputs: list[str]) -> DataFrame:
    """``rows`` with ``_probability`` from the pipeline's fitted logistic regression.

    The region index comes from the fitted indexer; the regression itself is
    applied as a column expression, its intercept and one coefficient per
    feature reaching the plan as literals.  Scoring so stays in generated
    code, and no task has to carry the fitted model (whose training summary
    holds the session).
    """
    indexed = model.stages[0].transform(rows)
    regression = model.stages[-1]
    margin = F.lit(float(regression.intercept))
    for column, weight in zip(inputs, regression.coefficients.toArray()):
        margin = margin + F.lit(float(weight)) * F.col(column).cast("double")
    return indexed.withColumn("_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def _log_loss(p: Column, eps: float = 1e-6) -> Column:
    """Log loss of probability ``p`` (kept inside [eps, 1 - eps]) for the 0/1 ``label``."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(F.col("label") * F.log(q) + (F.lit(1.0) - F.col("label")) * F.log(F.lit(1.0) - q))


def suggest_media(real_lines: DataFrame, targets: DataFrame, prior_lines: float = 3.0) -> DataFrame:
    """For each target line: the media number its publisher most likely bills, learned from ``real_lines``.

    A publisher's shares are drawn toward the overall ones, as if it had ``prior_lines`` more lines that follow them, so
    a publisher with few lines leans on all others.  Counts per (publisher, media) are a grouped aggregation with a
    map-side partial step; the top media per publisher is a ``max_by`` over those counts (ties to the smaller number),
    so no publisher's lines are gathered in one task.  Lines without a publisher get the overall favourite.
    """
    per_pair = real_lines.groupBy("customer_id", "media_id").agg(F.count(F.lit(1)).alias("n"))
    per_media = per_pair.groupBy("media_id").agg(F.sum("n").alias("media_lines"))
    total = per_media.agg(F.sum("media_lines")).scalar()
    global_media = per_media.agg(F.max_by("media_id", F.struct("media_lines", -F.col("media_id")))).scalar()
    global_share = per_media.agg(F.max("media_lines") / F.sum("media_lines")).scalar()
    weight = F.col("n") + F.lit(prior_lines) * F.col("media_lines") / total
    per_pub = (
        per_pair.where(F.col("customer_id").isNotNull())
        .join(per_media, "media_id")
        .withColumn("weight", weight)
        .groupBy("customer_id")
        .agg(
            F.max_by("media_id", F.struct("weight", -F.col("media_id"))).alias("pub_media"),
            F.max("weight").alias("pub_top"),
            F.sum("n").alias("pub_lines"),
        )
    )
    lines = F.coalesce("pub_lines", F.lit(0)) + F.lit(prior_lines)
    from_pub = F.coalesce(F.col("pub_top") >= F.lit(prior_lines) * global_share, F.lit(False))
    spread = [c for c in targets.columns if c != "customer_id"]
    joined = join_spreading_nulls(
        targets, per_pub.withColumnRenamed("customer_id", "_pub_customer_id"), "customer_id", "_pub_customer_id",
        "left", spread,
    )
    return joined.select(
        *targets.columns,
        F.when(from_pub, F.col("pub_media")).otherwise(global_media).alias("suggested_media_id"),
        F.when(from_pub, F.col("pub_top") / lines)
        .otherwise(F.lit(prior_lines) * global_share / lines)
        .alias("confidence"),
        F.when(from_pub, "publisher").otherwise("overall").alias("basis"),
    )


def placeholder_media_suggestion(positions: DataFrame, customers: DataFrame) -> DataFrame:
    """For each line billed against the placeholder: a suggested real media number.

    Learned from lines with a real media number; the publisher's name is
    attached so a reviewer can check the suggestion.
    """
    real = positions.where(F.col("media_id").isNotNull() & ~is_placeholder())
    lines = positions.where(is_placeholder()).select("position_id", "invoice_id", "customer_id", "net_amount")
    names = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("customer_name").alias("publisher_name"))
    )
    return join_spreading_nulls(
        suggest_media(real.select("customer_id", "media_id"), lines),
        names.withColumnRenamed("customer_id", "_name_customer_id"),
        "customer_id",
        "_name_customer_id",
        "left",
        ("position_id", "invoice_id"),
    ).drop("_name_customer_id")
