"""The five standing reports and the policy selections they rest on.

All reports are declarative DataFrame plans over the history tables:
Catalyst prunes columns and pushes the event-type filters into the Parquet
scans, aggregations run with map-side partial aggregation (so a customer
or policy holding a large share of the rows is collapsed before the
shuffle), and the product catalog join is left to Spark's size-checked
broadcast (``spark.sql.autoBroadcastJoinThreshold``; adaptive execution
re-plans on actual sizes, and falls back to a sort-merge join otherwise).

Selecting a policy's latest event is an aggregation, not a window:
``max(struct(event_timestamp, event_id, ...))`` is partially aggregated per
map task, so even a hot policy number costs one row per task in the
shuffle.  Ties on the timestamp go to the greater ``event_id`` (byte order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.functions.rounding import round_pct, round_ratio, scaled_quotient
from assura.functions.timefns import day_start, month_start
from assura.operators.specs import ENDED_TYPES

ISSUED = "POLICY_ISSUED"


def latest_by(df: DataFrame, key: str | list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, with ``carry`` columns.

    Implemented as a partially aggregated ``max`` over a struct, which is
    skew-safe and needs a single shuffle on ``key``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(dict.fromkeys(order + carry))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in carry])


def latest_policy(policy_history: DataFrame) -> DataFrame:
    """Each policy's latest stored event (ended policies included)."""
    return latest_by(
        policy_history, "policy_number", ["event_timestamp", "event_id"],
        ["customer_id", "coverage_amount", "annual_premium", "event_type", "event_timestamp"],
    )


def policy_status_snapshot(policy_history: DataFrame) -> DataFrame:
    """Current status per policy from its latest event."""
    latest = latest_by(
        policy_history, "policy_number", ["event_timestamp", "event_id"],
        ["customer_id", "product_code", "channel", "event_type", "coverage_amount",
         "annual_premium", "event_timestamp"],
    )
    return latest.select(
        "policy_number", "customer_id", "product_code", "channel",
        F.col("event_type").alias("current_status"), "coverage_amount", "annual_premium",
        F.col("event_timestamp").alias("last_event_at"),
    )


def is_ended(event_type: Column) -> Column:
    return F.coalesce(event_type.isin(*ENDED_TYPES), F.lit(False))


def active_policies(policy_history: DataFrame) -> DataFrame:
    """Policies whose latest event does not end them.

    The status filter sits above the latest-event selection: an ended
    policy must not come back through an earlier event.
    """
    return latest_policy(policy_history).where(~is_ended(F.col("event_type")))


def issued_policies(policy_history: DataFrame) -> DataFrame:
    return (policy_history.where(F.col("event_type") == F.lit(ISSUED))
            .select("event_id", "policy_number", "customer_id", "product_code", "channel",
                    "coverage_amount", "annual_premium", "event_timestamp"))


def policy_product_join(policy_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Policy events with their catalog product type; unknown products drop out."""
    return (policy_history.select("event_id", "product_code")
            .join(product_catalog.select("product_code", "product_type"), "product_code", "inner")
            .select("event_id", "product_code", "product_type"))


def daily_new_policy_sums(policy_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Additive figures of the daily report; also over a stream."""
    issued = policy_history.where(F.col("event_type") == F.lit(ISSUED)).select(
        "event_timestamp", "product_code", "channel", "coverage_amount", "annual_premium")
    joined = issued.join(product_catalog.select("product_code", "product_type"), "product_code", "inner")
    return joined.groupBy(
        day_start(F.col("event_timestamp")).alias("report_date"), "product_code", "product_type", "channel",
    ).agg(
        F.count(F.lit(1)).alias("new_policies"),
        F.sum("coverage_amount").alias("total_coverage"),
        F.sum("annual_premium").alias("total_premium"),
    )


def with_average_premium(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "avg_premium", scaled_quotient(F.col("total_premium"), F.col("new_policies"), 0).cast("long"))


def daily_new_policies(policy_history: DataFrame, product_catalog: DataFrame) -> DataFrame:
    return with_average_premium(daily_new_policy_sums(policy_history, product_catalog))


def monthly_claim_sums(claim_history: DataFrame) -> DataFrame:
    """Additive figures of the monthly claim report; also over a stream."""
    positive_ratio = F.col("loss_ratio") > 0
    return claim_history.groupBy(
        month_start(F.col("event_timestamp")).alias("report_month"), "claim_type",
    ).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("event_type") == F.lit("CLAIM_APPROVED")).alias("approved_claims"),
        F.count_if(F.col("event_type") == F.lit("CLAIM_REJECTED")).alias("rejected_claims"),
        F.sum("approved_amount").alias("total_paid_amount"),
        F.sum("days_to_process").alias("_days_sum"),
        F.count("days_to_process").alias("_days_n"),
        F.sum(F.when(positive_ratio, (F.col("loss_ratio") * 10000).cast("long"))).alias("_ratio_units"),
        F.count_if(positive_ratio).alias("_ratio_n"),
    )


def with_claim_rates(sums: DataFrame) -> DataFrame:
    return sums.select(
        "report_month", "claim_type", "total_claims", "approved_claims", "rejected_claims",
        round_pct(F.col("approved_claims"), F.col("total_claims")).alias("approval_rate_pct"),
        "total_paid_amount",
        round_ratio(F.col("_days_sum"), F.col("_days_n"), 1).alias("avg_process_days"),
        (scaled_quotient(F.col("_ratio_units"), F.col("_ratio_n"), 0).cast("double")
         / F.lit(10000.0)).alias("avg_loss_ratio"),
    )


def monthly_claim_analysis(claim_history: DataFrame) -> DataFrame:
    return with_claim_rates(monthly_claim_sums(claim_history))


def premium_collection_sums(premium_history: DataFrame) -> DataFrame:
    """Additive figures of the monthly premium report; also over a stream."""
    paid = F.col("event_type") == F.lit("PREMIUM_PAID")
    return premium_history.groupBy(month_start(F.col("event_timestamp")).alias("report_month")).agg(
        F.count_if(F.col("event_type") == F.lit("PREMIUM_DUE")).alias("total_due"),
        F.count_if(paid).alias("total_paid"),
        F.count_if(F.col("event_type") == F.lit("PREMIUM_OVERDUE")).alias("overdue_count"),
        F.count_if(F.col("is_lapse_risk")).alias("lapse_risk_count"),
        F.sum(F.when(paid, F.col("amount"))).alias("collected_amount"),
    )


def with_collection_rate(sums: DataFrame) -> DataFrame:
    return sums.select(
        "report_month", "total_due", "total_paid",
        round_pct(F.col("total_paid"), F.col("total_due")).alias("collection_rate_pct"),
        "overdue_count", "lapse_risk_count", "collected_amount",
    )


def premium_collection_rate(premium_history: DataFrame) -> DataFrame:
    return with_collection_rate(premium_collection_sums(premium_history))


def customer_claim_counts(claim_history: DataFrame) -> DataFrame:
    return claim_history.groupBy("customer_id").agg(
        F.count_if(F.col("event_type") == F.lit("CLAIM_SUBMITTED")).alias("claim_count"))


def customer_lapse_counts(premium_history: DataFrame) -> DataFrame:
    return premium_history.groupBy("customer_id").agg(
        F.count_if(F.col("is_lapse_risk")).alias("lapse_risk_count"))


def _active_customers(policy_history: DataFrame) -> DataFrame:
    return active_policies(policy_history).select("customer_id").distinct()


def customer_claims_join(policy_history: DataFrame, claim_history: DataFrame) -> DataFrame:
    """Active-policy customers with their submitted-claim count (0 when none).

    Both sides are reduced to one row per customer before the join, so a
    customer with many events cannot skew it.
    """
    return (_active_customers(policy_history)
            .join(customer_claim_counts(claim_history), "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("claim_count"), F.lit(0)).alias("claim_count")))


def customer_premiums_join(policy_history: DataFrame, premium_history: DataFrame) -> DataFrame:
    return (_active_customers(policy_history)
            .join(customer_lapse_counts(premium_history), "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("lapse_risk_count"), F.lit(0)).alias("lapse_risk_count")))


def tier(total_annual_premium: Column) -> Column:
    """Customer tier by total active annual premium."""
    return (F.when(total_annual_premium >= 500000, F.lit("PLATINUM"))
            .when(total_annual_premium >= 200000, F.lit("GOLD"))
            .when(total_annual_premium >= 50000, F.lit("SILVER"))
            .otherwise(F.lit("STANDARD")))


def customer_tier(policy_history: DataFrame) -> DataFrame:
    per_customer = active_policies(policy_history).groupBy("customer_id").agg(
        F.sum("annual_premium").alias("total_annual_premium"))
    return per_customer.select("customer_id", "total_annual_premium",
                               tier(F.col("total_annual_premium")).alias("customer_tier"))


def summarise_customers(active: DataFrame, claim_counts: DataFrame, lapse_counts: DataFrame) -> DataFrame:
    """One row per customer of ``active``, the latest events of unended policies, with counts of one row per customer."""
    per_customer = active.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.sum("coverage_amount").alias("total_coverage"),
        F.sum("annual_premium").alias("total_annual_premium"),
        F.min("event_timestamp").alias("first_policy_date"),
        F.max("event_timestamp").alias("latest_policy_date"),
    )
    joined = per_customer.join(claim_counts, "customer_id", "left").join(lapse_counts, "customer_id", "left")
    return joined.select(*per_customer.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("claim_count", "lapse_risk_count")],
                         tier(F.col("total_annual_premium")).alias("customer_tier"))


def customer_360(policy_history: DataFrame, claim_history: DataFrame, premium_history: DataFrame) -> DataFrame:
    """Per customer with an active policy: cover, premium, dates, claims, lapse risk and tier.

    Policies are aggregated per customer before the joins with the claim
    and premium summaries, which are themselves one row per customer.
    """
    return summarise_customers(active_policies(policy_history), customer_claim_counts(claim_history), customer_lapse_counts(premium_history))


def policy_status_distribution(policy_history: DataFrame) -> DataFrame:
    """Policies and their share by current status.

    The per-status counts are tiny; the grand total is taken from them
    with a single-partition window over those few rows.
    """
    from pyspark.sql import Window
    counts = policy_status_snapshot(policy_history).groupBy("current_status").agg(
        F.count(F.lit(1)).alias("policy_count"))
    total = F.sum("policy_count").over(Window.partitionBy(F.lit(1)))
    return counts.select("current_status", "policy_count",
                         round_pct(F.col("policy_count"), total).alias("share_pct"))
