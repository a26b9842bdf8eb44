"""The per-customer summary, kept current while policy, claim and premium events stream in.

The three histories are one stream.  Kept between micro-batches are each
policy's latest event and each customer's counts, so earlier events are never
read again, and a late event cannot replace a newer status.  Micro-batch n
turns version n of that state into version n + 1; repeated after a
restart it starts from version n again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.plans import reports as R
from assura.session import configure
from assura.sources.tables import HISTORY_SCHEMAS
from assura.sources.versioned import VersionedTable
from assura.streaming.ingest import file_stream

LATEST = ["event_timestamp", "event_id", "customer_id", "event_type", "coverage_amount", "annual_premium"]
COUNTS = ["claim_count", "lapse_risk_count"]


def events_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The three histories as one stream: the columns of policy events, and what a claim or premium event counts for."""
    def part(name: str) -> DataFrame:
        events = file_stream(spark, sources[name], HISTORY_SCHEMAS[name], max_files_per_trigger)
        policy = [F.col(c) if name == "policy_history" else F.lit(None).cast(HISTORY_SCHEMAS["policy_history"][c].dataType).alias(c)
                  for c in ("event_timestamp", "event_id", "policy_number", "event_type", "coverage_amount", "annual_premium")]
        claim = (F.col("event_type") == "CLAIM_SUBMITTED") if name == "claim_history" else F.lit(False)
        lapse = F.col("is_lapse_risk") if name == "premium_history" else F.lit(False)
        return events.select("customer_id", *policy, *[F.coalesce(c, F.lit(False)).cast("long").alias(n) for c, n in zip((claim, lapse), COUNTS)])
    return reduce(DataFrame.unionByName, [part(name) for name in HISTORY_SCHEMAS])


class CustomerSummary:
    """State and summary below ``root``; ``read`` gives the summary after the last complete micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.policies, self.counts, self.summary = (VersionedTable(spark, f"{root}/{name}") for name in ("policies", "counts", "summary"))

    def read(self) -> DataFrame | None:
        return self.summary.read()

    def merge(self, events: DataFrame, batch_id: int) -> None:
        policies = events.where("policy_number is not null").select("policy_number", *LATEST)
        counts = events.select("customer_id", *COUNTS)
        if batch_id:
            policies, counts = policies.unionByName(self.policies.read(batch_id)), counts.unionByName(self.counts.read(batch_id))
        version = batch_id + 1
        self.policies.advance(R.latest_by(policies, "policy_number", LATEST[:2], LATEST), version)
        self.counts.advance(counts.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in COUNTS]), version)
        kept = self.counts.read(version)
        latest = self.policies.read(version)
        self.summary.advance(R.summarise_customers(latest.where(~R.is_ended(F.col("event_type"))), *[kept.select("customer_id", c) for c in COUNTS]), version)


def run_customer_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, after_batch=None) -> DataFrame:
    """Process all events available in ``sources`` (a path for each history) and return the summary.

    ``after_batch(summary, batch_id)`` is called after each micro-batch.
    """
    configure(spark)
    kept = CustomerSummary(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        kept.merge(batch, batch_id)
        if after_batch is not None:
            after_batch(kept.read(), batch_id)
    (events_stream(spark, sources, max_files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return kept.read()
