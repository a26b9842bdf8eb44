"""Every version of each policy's terms, with the time for which it was valid."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assura.plans.reports import is_ended
from assura.sources.versioned import VersionedTable

TERMS = ["customer_id", "product_code", "coverage_amount", "annual_premium", "agent_id", "channel", "in_force"]


def policy_versions(policy_events: DataFrame) -> DataFrame:
    """Join successive events of a policy with equal terms into versions, numbered from 1.

    Events follow each other by time, then event id; a version lasts until the next one begins.
    """
    in_time = Window.partitionBy("policy_number").orderBy("event_timestamp", "event_id")
    events = policy_events.withColumn("in_force", ~is_ended(F.col("event_type")))
    begins = F.row_number().over(in_time) == 1
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in TERMS])
    numbered = events.select("policy_number", "event_timestamp", "event_id", *TERMS, (begins | changed).cast("long").alias("new")).withColumn(
        "version", F.sum("new").over(in_time))
    versions = numbered.groupBy("policy_number", "version", *TERMS).agg(F.min("event_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    until = F.lead("valid_from").over(Window.partitionBy("policy_number").orderBy("version"))
    return versions.select("policy_number", "version", "valid_from", until.alias("valid_to"), *TERMS, "events")


def merge_policy_versions(table: VersionedTable, policy_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Renew the versions of policies that ``new_events`` touch and carry over all others.

    ``policy_events`` holds all stored events, the new ones too: a late one may split or join earlier versions.
    """
    touched = new_events.select("policy_number").distinct()
    renewed = policy_versions(policy_events.join(touched, "policy_number", "left_semi"))
    version = table.write(table.read().join(touched, "policy_number", "left_anti").unionByName(renewed))
    return table.read(version)
