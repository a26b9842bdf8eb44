"""Keeping derived tables current after an ingest, and re-ingesting dead letters.

Incremental upkeep touches only keys that new events reach:

* the policy status table (one row per policy, its latest event) is merged
  with newly stored policy events: only the touched policies are
  re-selected, everything else is carried over unchanged;
* the customer summary is recomputed for touched customers only (those on
  new events, and the previous owners of touched policies) and spliced
  into the last version; claims and lapse risks are kept as counts per
  customer, to which new events are added, so the histories are not read.

Both write a complete new version (see :mod:`assura.sources.versioned`),
so rerunning a merge with the same events yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.operators import specs as S
from assura.operators.classify import distinct_messages
from assura.plans import reports as R
from assura.plans.ingest_job import run_backlog
from assura.sources.store import DEAD_LETTERS, EventStore, path_exists
from assura.sources.versioned import VersionedTable

STATUS_COLUMNS = ["policy_number", "customer_id", "product_code", "channel", "current_status",
                  "coverage_amount", "annual_premium", "last_event_at"]


def status_rows(policy_events: DataFrame) -> DataFrame:
    """Latest event per policy, keeping ``event_id`` for later tie-breaks."""
    latest = R.latest_by(policy_events, "policy_number", ["event_timestamp", "event_id"],
                         ["event_id", "customer_id", "product_code", "channel", "event_type",
                          "coverage_amount", "annual_premium", "event_timestamp"])
    return latest.select("policy_number", "customer_id", "product_code", "channel",
                         F.col("event_type").alias("current_status"), "coverage_amount", "annual_premium",
                         F.col("event_timestamp").alias("last_event_at"), "event_id")


def _as_events(status: DataFrame) -> DataFrame:
    return status.select("policy_number", "customer_id", "product_code", "channel",
                         F.col("current_status").alias("event_type"), "coverage_amount", "annual_premium",
                         F.col("last_event_at").alias("event_timestamp"), "event_id")


def merge_policy_status(table: VersionedTable, new_policy_events: DataFrame,
                        initial_history: DataFrame | None = None) -> DataFrame:
    """Upsert newly stored policy events into the status table; returns the new version."""
    current = table.read()
    if current is None:
        if initial_history is None:
            raise ValueError("the status table is empty; pass the history to start from")
        table.write(status_rows(initial_history), 0)
        current = table.read()
    cols = ["policy_number", "customer_id", "product_code", "channel", "event_type", "coverage_amount",
            "annual_premium", "event_timestamp", "event_id"]
    new_events = new_policy_events.select(*cols)
    touched = new_events.select("policy_number").distinct()
    carried = current.join(touched, "policy_number", "left_anti")
    reselected = status_rows(_as_events(current.join(touched, "policy_number", "left_semi"))
                              .unionByName(new_events))
    version = table.write(carried.unionByName(reselected))
    return table.read(version)


def event_counts(claims: DataFrame, premiums: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Submitted claims and lapse risks of each customer, added to the counts ``before`` where given."""
    none = F.lit(0).cast("long")
    counts = (R.customer_claim_counts(claims).withColumn("lapse_risk_count", none)
              .unionByName(R.customer_lapse_counts(premiums).withColumn("claim_count", none)))
    if before is not None:
        counts = counts.unionByName(before)
    return counts.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in ("claim_count", "lapse_risk_count")])


def customer_summary_for(customers: DataFrame, status: DataFrame, counts: DataFrame) -> DataFrame:
    """``customer_360`` restricted to ``customers`` (one column, ``customer_id``)."""
    active = _as_events(status).where(~R.is_ended(F.col("event_type"))).join(customers, "customer_id", "left_semi")
    mine = counts.join(customers, "customer_id", "left_semi")
    return R.summarise_customers(active, mine.select("customer_id", "claim_count"), mine.select("customer_id", "lapse_risk_count"))


def refresh_customer_summary(summary: VersionedTable, counts: VersionedTable, old_status: DataFrame, new_status: DataFrame,
                             new_events: dict[str, DataFrame]) -> DataFrame:
    """Recompute the summary for customers touched by ``new_events`` and write a new version.

    ``old_status``/``new_status`` are the policy status table before and
    after merging the new policy events.  ``counts`` holds
    :func:`event_counts` under the summary's version numbers: a refresh that
    stopped starts again from the last complete summary and counts nothing twice.
    """
    version = summary.current_version()
    counts.write(event_counts(new_events["claim"], new_events["premium"], counts.read(version)), version + 1)
    touched_policies = new_events["policy"].select("policy_number").distinct()
    touched = (new_events["policy"].select("customer_id")
               .unionByName(new_events["claim"].select("customer_id"))
               .unionByName(new_events["premium"].select("customer_id"))
               .unionByName(old_status.join(touched_policies, "policy_number", "left_semi").select("customer_id"))
               .distinct())
    carried = summary.read(version).join(touched, "customer_id", "left_anti")
    recomputed = customer_summary_for(touched, new_status, counts.read(version + 1))
    return summary.read(summary.write(carried.unionByName(recomputed), version + 1))


def dead_letter_envelopes(dead_letter_log: DataFrame) -> DataFrame:
    """Dead letters as envelopes on their original topic (one per dead-letter message)."""
    return (dead_letter_log.dropDuplicates(["dlq_partition", "dlq_offset"])
            .select(F.col("original_topic").alias("topic"), F.col("dlq_partition").alias("partition"),
                    F.col("dlq_offset").alias("offset"), F.lit(None).cast("binary").alias("key"),
                    F.col("raw").cast("binary").alias("value"), F.col("dlq_timestamp").alias("msg_timestamp")))


def replay_dead_letters(store: EventStore, dead_letter_log: DataFrame, run: str = "dead-letters",
                        specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Re-ingest dead-lettered payloads; store those that now pass, once each.

    The earliest accepted copy of an event id (by arrival time, then
    position) is stored when the topic's history lacks it.  Rejected
    payloads are reported but not dead-lettered again.  Every replay is a
    batch of its own, committed by the replay log, with ``run`` as its rows'
    origin.
    """
    status = run_backlog(store.spark, dead_letter_envelopes(dead_letter_log), store, specs, run, DEAD_LETTERS)
    return status.select(F.col("partition").alias("dlq_partition"), F.col("offset").alias("dlq_offset"),
                         F.col("topic").alias("original_topic"), "status", "stage", "reason", "stored")


def archive_envelopes(envelopes: DataFrame, archive_root: str) -> None:
    """Append unseen messages to a Parquet archive partitioned by topic and UTC day.

    The anti-join includes the partition columns, so only the archive
    partitions the input touches are read (dynamic partition pruning).
    """
    spark = envelopes.sparkSession
    messages = distinct_messages(envelopes).withColumn("archive_date", F.to_date(F.col("msg_timestamp")))
    if path_exists(spark, archive_root):
        existing = spark.read.parquet(archive_root).select("topic", "archive_date", "partition", "offset")
        messages = messages.join(existing, ["topic", "archive_date", "partition", "offset"], "left_anti")
    # Rebalance on the folder columns: adaptive execution gathers each topic-day into few files and
    # splits a day holding a large share of the feed across tasks, instead of every task writing a
    # small file into every folder.
    (messages.select("topic", "partition", "offset", "key", "value", "msg_timestamp", "archive_date")
     .hint("rebalance", "topic", "archive_date")
     .write.mode("append").partitionBy("topic", "archive_date").parquet(archive_root))
