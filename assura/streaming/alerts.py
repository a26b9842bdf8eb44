"""Lapse alerts for collections, kept current while premium events stream in.

A flagged event opens an alert on its policy, later ones join it, and the next
payment closes it.  As a late event may split, join or move alerts, the events
that can matter (flagged ones and payments) are kept, a part for each micro-batch,
and the alerts of the policies in a micro-batch are made anew from them.
Micro-batch n turns version n of the alerts into version n + 1; repeated after a
restart it replaces its own part and starts from version n again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assura.session import configure
from assura.sources.tables import PREMIUM_HISTORY_SCHEMA
from assura.sources.versioned import VersionedTable
from assura.streaming.ingest import file_stream

KEPT = ["policy_number", "event_timestamp", "event_id", "customer_id", "days_overdue", "payment"]


def alert_events(premium_events: DataFrame) -> DataFrame:
    """The events that open, join or close alerts."""
    payment = F.col("event_type") == F.lit("PREMIUM_PAID")
    return premium_events.where(payment | F.col("is_lapse_risk")).withColumn("payment", payment).select(*KEPT)


def lapse_alerts(events: DataFrame) -> DataFrame:
    """One row for each alert: what opened it, the payment that closed it (or null), and its warnings.

    ``events`` come from ``alert_events``; they follow each other by time, then event id.
    """
    before = Window.partitionBy("policy_number").orderBy("event_timestamp", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = events.withColumn("paid_before", F.coalesce(F.sum(F.col("payment").cast("long")).over(before), F.lit(0)))
    warning = ~F.col("payment")
    return (numbered.groupBy("policy_number", "paid_before").agg(
        F.min(F.when(warning, F.struct("event_timestamp", "event_id", "customer_id"))).alias("opened"),
        F.max(F.when(F.col("payment"), F.col("event_timestamp"))).alias("closed_at"),
        F.count_if(warning).alias("warnings"), F.max(F.when(warning, F.col("days_overdue"))).alias("max_days_overdue"))
        .where("warnings > 0")
        .select("opened.event_id", "policy_number", "opened.customer_id", F.col("opened.event_timestamp").alias("opened_at"),
                "closed_at", "warnings", "max_days_overdue"))


class AlertTable:
    """Events and alerts below ``root``; ``read`` gives the alerts after the last complete micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events = f"{root}/events"
        self.alerts = VersionedTable(spark, f"{root}/alerts")

    def read(self) -> DataFrame | None:
        return self.alerts.read()

    def merge(self, premium_events: DataFrame, batch_id: int) -> None:
        part = f"{self.events}/batch={batch_id}"
        alert_events(premium_events).write.mode("overwrite").parquet(part)
        touched = self.spark.read.parquet(part).select("policy_number").distinct()
        kept = self.spark.read.parquet(self.events).where(F.col("batch") <= batch_id).select(*KEPT)
        alerts = lapse_alerts(kept.join(touched, "policy_number", "left_semi"))
        if batch_id:
            alerts = alerts.unionByName(self.alerts.read(batch_id).join(touched, "policy_number", "left_anti"))
        self.alerts.advance(alerts, batch_id + 1)


def run_alert_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     after_batch=None) -> DataFrame:
    """Process all premium events available in ``source`` and return the alerts.

    ``after_batch(alerts, batch_id)`` is called after each micro-batch.
    """
    configure(spark)
    table = AlertTable(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)
        if after_batch is not None:
            after_batch(table.read(), batch_id)
    (file_stream(spark, source, PREMIUM_HISTORY_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return table.read()
