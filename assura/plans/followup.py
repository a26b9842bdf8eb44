"""Work lists for people: premiums to collect and claims to look into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BILLING_TYPES = ("PREMIUM_DUE", "PREMIUM_OVERDUE", "PREMIUM_GRACE_PERIOD", "LAPSE_WARNING", "PREMIUM_PAID")
ENDING_TYPES = ("POLICY_LAPSED", "POLICY_SURRENDERED", "POLICY_CANCELLED")
APPROVAL_TYPES = ("CLAIM_APPROVED", "CLAIM_PAID")


def premium_arrears_by_customer(premium_history: DataFrame) -> DataFrame:
    """Instalments whose latest billing event is not a payment, summed per customer and policy.

    An instalment is a policy's due date; events without one form one
    instalment of their policy.  Ties on time go to the greater event id.
    """
    latest = F.max(F.struct("event_timestamp", "event_id", "event_type", "customer_id", "amount", "days_overdue"))
    instalments = (premium_history.where(F.col("event_type").isin(*BILLING_TYPES))
                   .groupBy("policy_number", "due_date").agg(latest.alias("latest"))
                   .select("policy_number", "due_date", "latest.*").where(F.col("event_type") != "PREMIUM_PAID"))
    return instalments.groupBy("customer_id", "policy_number").agg(
        F.count(F.lit(1)).alias("instalments"), F.sum("amount").alias("outstanding_amount"),
        F.min("due_date").alias("oldest_due_date"), F.max("days_overdue").alias("max_days_overdue"))


def claim_fraud_signals(claim_history: DataFrame, branch_claims: DataFrame, policy_history: DataFrame) -> DataFrame:
    """One row per claim and rule that fires: approved above the claim, policy ended before, claim id shared.

    A claim is a claim id, policy and customer.  Events are reduced to one
    row per claim before they meet the policies.
    """
    key = ["claim_id", "policy_number", "customer_id"]
    columns = [*key, "event_type", "event_timestamp", "claim_amount", "approved_amount"]
    approval = F.col("event_type").isin(*APPROVAL_TYPES)
    claims = claim_history.select(*columns).unionByName(branch_claims.select(*columns)).groupBy(*key).agg(
        F.min("event_timestamp").alias("first_event_at"), F.max(F.when(approval, F.col("approved_amount"))).alias("approved_amount"),
        F.bool_or(approval).alias("approved"), F.bool_or(approval & (F.col("approved_amount") > F.col("claim_amount"))).alias("above"))
    shared = (claims.groupBy("claim_id").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
              .where("low < high").select("claim_id", F.lit(True).alias("shared")))
    before = policy_history.select(F.col("policy_number").alias("policy"), "event_id", "event_type", "event_timestamp")
    ended = (claims.where("approved").join(before, (F.col("policy_number") == F.col("policy")) & (F.col("event_timestamp") < F.col("first_event_at")))
             .groupBy(*key, "first_event_at", "approved_amount").agg(F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("last"))
             .where(F.col("last.event_type").isin(*ENDING_TYPES)))
    result = lambda rows, rule: rows.select(*key, F.lit(rule).alias("rule"), "first_event_at", "approved_amount")
    return (result(claims.where("above"), "approval_above_claim").unionByName(result(ended, "policy_ended"))
            .unionByName(result(claims.join(shared, "claim_id", "left_semi"), "shared_claim_id")))
