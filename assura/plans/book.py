"""Actuarial reports: the book in force at each month's end, premium earned against claims paid, and reserves for open claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assura.functions.rounding import DEC
from assura.functions.timefns import month_start
from assura.plans.reports import is_ended

MICROS_PER_YEAR = 365 * 86_400_000_000


def monthly_in_force_book(policy_history: DataFrame, product_catalog: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Policies in force at the end of each month from ``first`` to ``last``, with cover and premium, by product type.

    A policy's latest event in a month holds until its next month with an
    event.  Only the changes are summed up, by month and product type, and
    run on from month to month, so no policy is repeated for each month.
    """
    start, end = F.lit(first), F.lit(last) + F.expr("INTERVAL 1 MONTH")
    month = F.greatest(month_start(F.col("event_timestamp")), start)
    latest = F.max(F.struct("event_timestamp", "event_id", "event_type", "product_code", "coverage_amount", "annual_premium"))
    states = (policy_history.where(F.col("event_timestamp") < end).groupBy("policy_number", month.alias("month")).agg(latest.alias("e"))
              .withColumn("until", F.lead("month").over(Window.partitionBy("policy_number").orderBy("month"))))
    held = (states.where(~is_ended(F.col("e.event_type")))
            .join(product_catalog.select(F.col("product_code").alias("code"), "product_type"), F.col("e.product_code") == F.col("code"), "left"))
    change = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("sign"))
    signed = held.select("product_type", "e.coverage_amount", "e.annual_premium", F.inline(F.array(change("month", 1), change("until", -1)))).where("month is not null")
    changes = signed.groupBy("product_type", "month").agg(
        F.sum("sign").alias("policies"), F.sum(F.col("sign") * F.col("coverage_amount")).alias("coverage"),
        F.sum(F.col("sign") * F.col("annual_premium")).alias("annual_premium"))
    by_month = Window.partitionBy("product_type").orderBy("month")
    running = changes.select("product_type", "month", F.coalesce(F.lead("month").over(by_month), end).alias("next"),
                             *[F.sum(c).over(by_month).alias(c) for c in ("policies", "coverage", "annual_premium")])
    months = F.sequence(F.col("month"), F.col("next") - F.expr("INTERVAL 1 MONTH"), F.expr("INTERVAL 1 MONTH"))
    return running.where("policies > 0").select(F.explode(months).alias("report_month"), "product_type", "policies", "coverage", "annual_premium")


def earned_loss_ratio(policy_history: DataFrame, claim_history: DataFrame, product_catalog: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Premium earned and claims paid in each month from ``first`` to ``last``, by product type.

    Policy events and payments are put in order once for each policy: every
    row holds the terms of the latest policy event, which last until the next
    row.  Where a policy starts or stops to earn, only the change is kept, with
    what it adds to the rest of that month; changes are summed up by product and
    month before they are carried on to later months.
    """
    start, month = F.lit(first), F.expr("INTERVAL 1 MONTH")
    end = F.lit(last) + month
    terms = policy_history.where(F.col("event_timestamp") < end).select(
        "policy_number", "event_timestamp", "event_id", F.struct("product_code", "annual_premium", (~is_ended(F.col("event_type"))).alias("in_force")).alias("terms"))
    payments = claim_history.where((F.col("event_type") == F.lit("CLAIM_PAID")) & (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end)).select(
        "policy_number", "event_timestamp", "event_id", F.col("approved_amount").alias("paid"))
    # At the same instant payments follow policy events.
    in_time = Window.partitionBy("policy_number").orderBy("event_timestamp", F.col("paid").isNotNull(), "event_id")
    until = F.lead("event_timestamp").over(in_time)
    spans = terms.unionByName(payments, allowMissingColumns=True).select(
        F.last("terms", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("terms"), "paid",
        F.greatest("event_timestamp", start).alias("from"), F.when(until.isNotNull(), F.greatest(until, start)).alias("until"))

    earning = F.coalesce(F.col("terms.in_force"), F.lit(False)).cast("int")
    change = lambda at, sign, paid: F.struct(F.col(at).alias("at"), (sign * earning).alias("sign"), paid.alias("paid"))
    changes = spans.select("terms.product_code", "terms.annual_premium", F.inline(F.array(
        change("from", F.lit(1), F.col("paid")), change("until", F.lit(-1), F.lit(None).cast("long"))))).where("at is not null")
    rest = F.col("sign") * (F.unix_micros(month_start(F.col("at")) + month) - F.unix_micros("at"))
    premium = F.coalesce("annual_premium", F.lit(0)).cast("decimal(19,0)")
    by_product = changes.groupBy("product_code", month_start(F.col("at")).alias("month")).agg(
        F.sum(rest.cast(DEC)).alias("rest"), F.sum((rest.cast("decimal(18,0)") * premium).cast(DEC)).alias("premium_rest"),
        F.sum("sign").alias("policies"), F.sum(F.col("sign") * premium).cast("decimal(19,0)").alias("premium"), F.count("paid").alias("payments"), F.sum("paid").alias("paid"))

    here = F.col("report_month") == F.col("month")
    length = (F.unix_micros(F.col("report_month") + month) - F.unix_micros("report_month")).cast("decimal(18,0)")
    months = (by_product.select("*", F.explode(F.sequence(F.col("month"), F.lit(last), month)).alias("report_month"))
              .join(product_catalog.select("product_code", "product_type"), "product_code", "left")
              .groupBy("report_month", "product_type").agg(
                  F.sum(F.when(here, F.col("rest")).otherwise(F.col("policies") * length)).alias("held"),
                  (F.sum(F.when(here, F.col("premium_rest")).otherwise((F.col("premium") * length).cast(DEC))).cast("double") / MICROS_PER_YEAR).alias("earned_premium"),
                  F.sum(F.when(here, F.col("payments"))).alias("payments"), F.coalesce(F.sum(F.when(here, F.col("paid"))), F.lit(0)).alias("claims_paid")))
    return months.where("held > 0 or payments > 0").select(
        "report_month", "product_type", "earned_premium", "claims_paid",
        F.when(F.col("earned_premium") != 0, F.col("claims_paid") / F.col("earned_premium")).alias("loss_ratio"))


def claim_reserve_estimate(claim_history: DataFrame, valuation: dt.datetime) -> DataFrame:
    """Expected final payments and open reserve by the month in which claims began, by the chain ladder.

    Payments are reduced to one row for each claim and month first; the
    triangle over them has one row for each pair of months.
    """
    month = month_start(F.col("event_timestamp"))
    paid = F.sum(F.when(F.col("event_type") == F.lit("CLAIM_PAID"), F.col("approved_amount")).otherwise(0))
    months = claim_history.where(F.col("event_timestamp") < F.lit(valuation)).groupBy("claim_id", month.alias("month")).agg(paid.alias("paid"))
    months = months.withColumn("origin_month", F.min("month").over(Window.partitionBy("claim_id")))
    between = lambda a, b: ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
    steps = months.groupBy("origin_month", between(F.col("origin_month"), F.col("month")).alias("age")).agg(
        F.count_if(F.col("month") == F.col("origin_month")).alias("claims"), F.sum("paid").alias("paid"))

    origins = steps.groupBy("origin_month").agg(F.sum("claims").alias("claims")).withColumn("last_age", between(F.col("origin_month"), F.lit(valuation)) - 1)
    by_age = Window.partitionBy("origin_month").orderBy("age")
    triangle = (origins.select("*", F.explode(F.sequence(F.lit(0), F.col("last_age"))).alias("age"))
                .join(steps.select("origin_month", "age", "paid"), ["origin_month", "age"], "left")
                .withColumn("total", F.sum(F.coalesce("paid", F.lit(0))).over(by_age)).withColumn("later", F.lead("total").over(by_age)))
    factors = triangle.where("later is not null").groupBy("age").agg(F.sum("total").alias("now"), F.sum("later").alias("then")).select(
        "age", F.when(F.col("now") == 0, 1.0).otherwise(F.col("then") / F.col("now")).alias("factor"))
    # One row for each age in months: what is still to come from there to the greatest age.
    chained = factors.select("age", F.product("factor").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("age"))).alias("growth"))
    ultimate = F.col("total") * F.coalesce("growth", F.lit(1.0))
    return (triangle.where("age = last_age").join(chained, "age", "left")
            .select("origin_month", "claims", F.col("total").alias("paid"), ultimate.alias("ultimate"), (ultimate - F.col("total")).alias("reserve")))
