"""Operational analytics over the stored histories.

Each function takes DataFrames and returns a DataFrame plan; nothing is
collected to the driver.  Per-customer and per-policy work is an
aggregation with map-side partial aggregation, joins happen between
sides already reduced to one row per key, and lookups are filters that
reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assura.functions.rounding import round_pct, round_ratio
from assura.functions.timefns import day_start, floor_days, lag_ms, month_start, utc_instant
from assura.operators import specs as S
from assura.plans.reports import is_ended, latest_by


def _sources(policy: DataFrame, claim: DataFrame, premium: DataFrame, cols: list[str]) -> DataFrame:
    """The three histories stacked with a ``source`` column, projected to ``cols``."""
    parts = [df.select(F.lit(name).alias("source"), *cols)
             for name, df in (("policy", policy), ("claim", claim), ("premium", premium))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def claim_lifecycle_summary(claim_history: DataFrame) -> DataFrame:
    submitted = F.col("event_type") == F.lit("CLAIM_SUBMITTED")
    paid = F.col("event_type") == F.lit("CLAIM_PAID")
    agg = claim_history.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("event_timestamp", "event_id", "event_type", "customer_id", "claim_amount")).alias("_l"),
        F.min(F.when(submitted, F.col("event_timestamp"))).alias("submitted_at"),
        F.min(F.when(paid, F.col("event_timestamp"))).alias("paid_at"),
        F.max(F.when(paid, F.col("approved_amount"))).alias("paid_amount"),
    )
    return agg.select(
        "claim_id", F.col("_l.customer_id").alias("customer_id"), "events",
        F.col("_l.event_type").alias("final_status"), F.col("_l.claim_amount").alias("claim_amount"),
        "submitted_at", "paid_at", "paid_amount",
        floor_days(lag_ms(F.col("paid_at"), F.col("submitted_at"))).alias("days_to_payment"),
    )


def policy_lifecycle_duration(policy_history: DataFrame) -> DataFrame:
    issued = F.col("event_type") == F.lit("POLICY_ISSUED")
    agg = policy_history.groupBy("policy_number").agg(
        F.max(F.struct("event_timestamp", "event_id", "event_type", "product_code")).alias("_l"),
        F.min(F.when(issued, F.col("event_timestamp"))).alias("issued_at"),
    )
    ended = agg.where(is_ended(F.col("_l.event_type")))
    return ended.select(
        "policy_number", F.col("_l.product_code").alias("product_code"),
        F.col("_l.event_type").alias("end_status"), "issued_at",
        F.col("_l.event_timestamp").alias("ended_at"),
        floor_days(lag_ms(F.col("_l.event_timestamp"), F.col("issued_at"))).alias("days_in_force"),
    )


def agent_monthly_performance(policy_history: DataFrame) -> DataFrame:
    issued = F.col("event_type") == F.lit("POLICY_ISSUED")
    return policy_history.groupBy(
        "agent_id", month_start(F.col("event_timestamp")).alias("report_month"),
    ).agg(
        F.count_if(issued).alias("issued"),
        F.count_if(F.col("event_type") == F.lit("POLICY_RENEWED")).alias("renewed"),
        F.count_if(is_ended(F.col("event_type"))).alias("ended"),
        F.coalesce(F.sum(F.when(issued, F.col("annual_premium"))), F.lit(0)).cast("long").alias("issued_premium"),
    )


def channel_product_monthly_mix(policy_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    issued = (policy_history.where(F.col("event_type") == F.lit("POLICY_ISSUED"))
              .select("event_timestamp", "channel", "product_code", "annual_premium")
              .join(product_catalog.select("product_code", "product_type"), "product_code", "left"))
    cells = issued.groupBy(
        month_start(F.col("event_timestamp")).alias("report_month"), "channel", "product_type",
    ).agg(F.count(F.lit(1)).alias("policies"), F.sum("annual_premium").alias("premium"))
    # Cells are few per month; the month total is a window over them.
    month_total = F.sum("premium").over(Window.partitionBy("report_month"))
    return cells.select("report_month", "channel", "product_type", "policies", "premium",
                        round_pct(F.col("premium"), month_total).alias("share_pct"))


def loss_ratio_by_product_type(claim_history: DataFrame, policy_history: DataFrame,
                               product_catalog: DataFrame) -> DataFrame:
    latest = latest_by(policy_history, "policy_number", ["event_timestamp", "event_id"], ["product_code"])
    claims = (claim_history.select("policy_number", "claim_type", "event_type", "claim_amount", "approved_amount")
              .join(latest, "policy_number", "left")
              .join(product_catalog.select("product_code", "product_type"), "product_code", "left"))
    agg = claims.groupBy("product_type", "claim_type").agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == F.lit("CLAIM_SUBMITTED"), F.col("claim_amount"))),
                   F.lit(0)).cast("long").alias("claimed"),
        F.coalesce(F.sum(F.when(F.col("event_type") == F.lit("CLAIM_APPROVED"), F.col("approved_amount"))),
                   F.lit(0)).cast("long").alias("approved"),
    )
    return agg.select("product_type", "claim_type", "claimed", "approved",
                      round_ratio(F.col("approved"), F.col("claimed"), 4).alias("ratio"))


def orphan_claims(claim_history: DataFrame, policy_history: DataFrame) -> DataFrame:
    known = policy_history.select("policy_number")
    orphans = claim_history.join(known, "policy_number", "left_anti")
    agg = orphans.groupBy("claim_id", "policy_number").agg(
        F.max(F.struct("event_timestamp", "event_id", "customer_id")).alias("_l"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event_at"),
    )
    return agg.select("claim_id", "policy_number", F.col("_l.customer_id").alias("customer_id"),
                      "events", "first_event_at")


def unknown_product_events(policy_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    unknown = policy_history.join(product_catalog.select("product_code"), "product_code", "left_anti")
    return unknown.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("policy_number").alias("policies"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def customer_mismatch_events(policy_history: DataFrame, claim_history: DataFrame,
                             premium_history: DataFrame) -> DataFrame:
    owner = latest_by(policy_history, "policy_number", ["event_timestamp", "event_id"], ["customer_id"]) \
        .withColumnRenamed("customer_id", "policy_customer_id")
    events = (claim_history.select(F.lit("claim").alias("source"), "event_id", "policy_number", "customer_id")
              .unionByName(premium_history.select(F.lit("premium").alias("source"), "event_id",
                                                   "policy_number", "customer_id")))
    joined = events.join(owner, "policy_number", "inner")
    return (joined.where(~F.col("customer_id").eqNullSafe(F.col("policy_customer_id")))
            .select("source", "event_id", "policy_number",
                    F.col("customer_id").alias("event_customer_id"), "policy_customer_id"))


def premium_overdue_aging(premium_history: DataFrame) -> DataFrame:
    d = F.col("days_overdue")
    return premium_history.groupBy(month_start(F.col("event_timestamp")).alias("report_month")).agg(
        F.count_if(d <= 0).alias("on_time"),
        F.count_if((d >= 1) & (d <= 29)).alias("d1_29"),
        F.count_if((d >= 30) & (d <= 59)).alias("d30_59"),
        F.count_if(d >= 60).alias("d60_plus"),
        F.coalesce(F.sum(F.when(d > 0, F.col("amount"))), F.lit(0)).cast("long").alias("overdue_amount"),
    )


def event_type_contract(policy: DataFrame, claim: DataFrame, premium: DataFrame,
                        specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Whether each stored event's type is one its topic publishes."""
    frames = {"policy": policy, "claim": claim, "premium": premium}
    out = None
    for spec in specs:
        df = frames[spec.kind].select(
            F.lit(spec.topic).alias("topic"), "event_id",
            F.coalesce(F.col("event_type").isin(*spec.published_types), F.lit(False)).alias("allowed"))
        out = df if out is None else out.unionByName(df)
    return out


def event_type_drift(policy: DataFrame, claim: DataFrame, premium: DataFrame,
                     specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    frames = {"policy": policy, "claim": claim, "premium": premium}
    out = None
    for spec in specs:
        df = (frames[spec.kind]
              .where(~F.coalesce(F.col("event_type").isin(*spec.published_types), F.lit(False)))
              .select(F.lit(spec.kind).alias("source"), "event_type", "event_timestamp"))
        out = df if out is None else out.unionByName(df)
    return out.groupBy("source", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def renewal_premium_change(policy_history: DataFrame) -> DataFrame:
    issue = (policy_history.where(F.col("event_type") == F.lit("POLICY_ISSUED"))
             .groupBy("policy_number")
             .agg(F.min(F.struct("event_timestamp", "event_id", "annual_premium")).alias("_i"))
             .select("policy_number", F.col("_i.annual_premium").alias("issue_premium")))
    renewals = (policy_history.where(F.col("event_type") == F.lit("POLICY_RENEWED"))
                .select("event_id", "policy_number", F.col("annual_premium").alias("renewal_premium")))
    joined = renewals.join(issue, "policy_number", "inner")
    return joined.select(
        "event_id", "policy_number", "issue_premium", "renewal_premium",
        round_pct(F.col("renewal_premium") - F.col("issue_premium"), F.col("issue_premium")).alias("change_pct"))


def premium_payment_timeliness(premium_history: DataFrame) -> DataFrame:
    paid = premium_history.where(
        (F.col("event_type") == F.lit("PREMIUM_PAID"))
        & F.col("due_date").isNotNull() & F.col("payment_date").isNotNull())
    days = F.datediff(F.col("payment_date"), F.col("due_date"))
    agg = paid.groupBy(month_start(F.col("payment_date")).alias("report_month"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(days).alias("_days"),
        F.count_if(F.col("payment_date") > F.col("due_date")).alias("late"),
        F.sum("amount").alias("paid_amount"),
    )
    return agg.select("report_month", "payment_method", "payments",
                      round_ratio(F.col("_days"), F.col("payments"), 2).alias("avg_days"),
                      "late", "paid_amount")


def top_customers_by_premium(premium_history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most collected premium (top-k is the feature).

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its
    best ``n`` and only those reach the final merge.
    """
    per_customer = (premium_history.where(F.col("event_type") == F.lit("PREMIUM_PAID"))
                    .groupBy("customer_id")
                    .agg(F.sum("amount").alias("collected"), F.count(F.lit(1)).alias("paid_events")))
    top = per_customer.orderBy(F.desc("collected"), F.asc("customer_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("collected"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "collected", "paid_events")


def policy_cohort_retention(policy_history: DataFrame, horizon: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Per issue-month cohort, policies not yet ended month by month up to ``horizon``'s month."""
    issued = F.col("event_type") == F.lit("POLICY_ISSUED")
    per_policy = policy_history.groupBy("policy_number").agg(
        F.min(F.when(issued, F.col("event_timestamp"))).alias("first_issue"),
        F.min(F.when(is_ended(F.col("event_type")), F.col("event_timestamp"))).alias("first_end"),
    ).where(F.col("first_issue").isNotNull())
    cohort = month_start(F.col("first_issue"))
    # An ended policy stops counting from the month its end falls in.
    end_index = F.months_between(month_start(F.col("first_end")), cohort).cast("int")
    # ``greatest`` skips nulls, so keep "never ended" null explicitly.
    per_policy = per_policy.select(cohort.alias("cohort_month"),
                                   F.when(end_index.isNotNull(), F.greatest(end_index, F.lit(0))).alias("end_index"))
    horizon_ts = utc_instant(dt.datetime(horizon.year, horizon.month, 1))
    sizes = per_policy.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    ends = (per_policy.where(F.col("end_index").isNotNull())
            .groupBy("cohort_month", F.col("end_index").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("ended_now")))
    months = sizes.where(F.col("cohort_month") <= horizon_ts).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(horizon_ts, F.col("cohort_month")).cast("int")))
        .alias("months_since"))
    grid = months.join(ends, ["cohort_month", "months_since"], "left")
    ended_so_far = F.sum(F.coalesce(F.col("ended_now"), F.lit(0))).over(
        Window.partitionBy("cohort_month").orderBy("months_since")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = grid.select("cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                      (F.col("cohort_size") - ended_so_far).alias("active"))
    return out.select("cohort_month", "months_since", "cohort_size", "active",
                      round_pct(F.col("active"), F.col("cohort_size")).alias("retention_pct"))


def customer_activity_summary(policy: DataFrame, claim: DataFrame, premium: DataFrame) -> DataFrame:
    rows = _sources(policy, claim, premium, ["customer_id", "policy_number", "event_timestamp"])
    return rows.groupBy("customer_id").agg(
        F.count_if(F.col("source") == F.lit("policy")).alias("policy_events"),
        F.count_if(F.col("source") == F.lit("claim")).alias("claim_events"),
        F.count_if(F.col("source") == F.lit("premium")).alias("premium_events"),
        F.count_distinct("policy_number").alias("policies"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def late_arrival_report(policy: DataFrame, claim: DataFrame, premium: DataFrame) -> DataFrame:
    rows = _sources(policy, claim, premium, ["event_timestamp", "ingested_at"])
    lag = lag_ms(F.col("ingested_at"), F.col("event_timestamp"))
    agg = rows.groupBy("source", month_start(F.col("event_timestamp")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > F.lit(86_400_000)).alias("late_events"),
        F.max(lag).alias("max_lag_ms"),
    )
    return agg.select("source", "report_month", "events", "late_events", "max_lag_ms",
                      round_pct(F.col("late_events"), F.col("events")).alias("late_share_pct"))


def dead_letter_reason_summary(dead_letter_log: DataFrame) -> DataFrame:
    stage = F.substring_index(F.col("reason"), ":", 1)
    return dead_letter_log.groupBy("original_topic", stage.alias("stage")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("raw").alias("distinct_payloads"),
        F.min("dlq_timestamp").alias("first_seen"),
        F.max("dlq_timestamp").alias("last_seen"),
    )


def approx_distinct_customers_daily(policy: DataFrame, claim: DataFrame, premium: DataFrame) -> DataFrame:
    """Distinct customers per UTC day, counted over distinct (day, customer) pairs.

    A pair is collapsed before the shuffle, so a customer with a large share
    of the events costs one row per day and task.
    """
    rows = _sources(policy, claim, premium, ["customer_id", "event_timestamp"]).select(
        day_start(F.col("event_timestamp")).alias("report_date"), "customer_id").distinct()
    return rows.groupBy("report_date").agg(F.count("customer_id").cast("double").alias("approx_customers"))


def approx_claim_amount_quantiles(claim_history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of submitted claim amounts (Greenwald-Khanna sketches per group)."""
    sub = claim_history.where(F.col("event_type") == F.lit("CLAIM_SUBMITTED"))
    agg = sub.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("claim_type", "submitted", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_ingest_lag_percentiles(policy: DataFrame, claim: DataFrame, premium: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    rows = _sources(policy, claim, premium, ["event_timestamp", "ingested_at"]).select(
        "source", lag_ms(F.col("ingested_at"), F.col("event_timestamp")).alias("lag"))
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag_ms"),
    )
    return agg.select("source", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"), "max_lag_ms")


def filtered_event_scan(policy_history: DataFrame, event_type: str | None = None,
                        product_code: str | None = None, channel: str | None = None,
                        customer_id: str | None = None, start: dt.datetime | None = None,
                        end: dt.datetime | None = None) -> DataFrame:
    """Policy events matching every given filter; ``[start, end)`` on event time.

    Each predicate is a plain comparison on a column, so it is pushed into
    the Parquet scan (row-group statistics skip what cannot match).
    """
    df = policy_history
    for col, value in (("event_type", event_type), ("product_code", product_code),
                       ("channel", channel), ("customer_id", customer_id)):
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    if start is not None:
        df = df.where(F.col("event_timestamp") >= utc_instant(start))
    if end is not None:
        df = df.where(F.col("event_timestamp") < utc_instant(end))
    return df.drop("ingested_at")


def lapse_risk_premium_scan(premium_history: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return (premium_history
            .where(F.col("is_lapse_risk") & (F.col("event_timestamp") >= utc_instant(start))
                   & (F.col("event_timestamp") < utc_instant(end)))
            .select("event_id", "customer_id", "policy_number", "event_type", "event_timestamp",
                    "days_overdue", "amount"))


def customer_event_lookup(policy: DataFrame, claim: DataFrame, premium: DataFrame, customer_id: str,
                          claim_type: str | None = None) -> DataFrame:
    who = F.col("customer_id") == F.lit(customer_id)
    claims = claim.where(who)
    if claim_type is not None:
        claims = claims.where(F.col("claim_type") == F.lit(claim_type))
    cols = ["event_id", "event_type", "event_timestamp", "policy_number"]
    return (policy.where(who).select(F.lit("policy").alias("source"), *cols,
                                     F.col("annual_premium").alias("amount"))
            .unionByName(claims.select(F.lit("claim").alias("source"), *cols,
                                       F.col("claim_amount").alias("amount")))
            .unionByName(premium.where(who).select(F.lit("premium").alias("source"), *cols,
                                                   F.col("amount").alias("amount"))))

