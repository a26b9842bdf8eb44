"""A history table rewritten by event month, so that lookups read few files.

Loads append small parts in arrival order.  ``compact`` moves them into one
folder for each event month, sorted by event type and customer and with
Bloom filters on the columns that lookups name.  Only months that new
parts touch are written again, beside the old folder::

    <root>/<table>_monthly/data/run=<n>/event_month=<yyyy-MM>/part-*.parquet
    <root>/<table>_monthly/snapshot/version=<n>/        month and run of each current folder
    <root>/<table>_monthly/merged/version=<n>/          names of the parts that are in it

The list of merged parts is written last and makes a snapshot current.  Readers
take the newest complete one with all parts that it does not name, so they
see every row once at any time, and later appends at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.sources.store import EventStore
from assura.sources.versioned import VersionedTable

LOOKUP_COLUMNS = ("customer_id", "policy_number", "product_code", "channel", "claim_type")
MONTH = "yyyy-MM"


class MonthlyTable:
    def __init__(self, store: EventStore, name: str):
        self.store, self.name, self.spark = store, name, store.spark
        self.root = f"{store.table_dir(name)}_monthly"
        self.snapshots = VersionedTable(self.spark, f"{self.root}/snapshot")
        self.merged = VersionedTable(self.spark, f"{self.root}/merged")

    def _current(self) -> tuple[int, dict[str, int], list[str]]:
        """Version, run of each month's folder, and merged parts; the first two grow with time, not with rows."""
        version = self.merged.current_version()
        if version is None:
            return -1, {}, []
        return version, {r.event_month: r.run for r in self.snapshots.read(version).collect()}, [r.batch for r in self.merged.read(version).collect()]

    def _months(self, months: dict[str, int]) -> DataFrame:
        """Rows in the folders of ``months``, with ``event_month``."""
        schema = self.store.schemas[self.name]
        if not months:
            return self.spark.createDataFrame([], schema).withColumn("event_month", F.lit(""))
        paths = [f"{self.root}/data/run={run}/event_month={month}" for month, run in months.items()]
        folder = F.regexp_extract(F.col("_metadata.file_path"), "event_month=([0-9-]+)", 1)
        return self.spark.read.schema(schema).parquet(*paths).withColumn("event_month", folder)

    def read(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """All rows, or those with event time in ``[start, end)``, of which only the months are read."""
        _, months, merged = self._current()
        low, high = (t and t.astimezone(dt.timezone.utc) for t in (start, end))
        wanted = {m: run for m, run in months.items() if (low is None or m >= f"{low:%Y-%m}") and (high is None or m <= f"{high:%Y-%m}")}
        rows = self._months(wanted).drop("event_month").unionByName(self.store.parts(self.name).where(~F.col("batch").isin(merged)).drop("batch"))
        if start is not None:
            rows = rows.where(F.col("event_timestamp") >= F.lit(start))
        return rows if end is None else rows.where(F.col("event_timestamp") < F.lit(end))

    def compact(self) -> int:
        """Move parts that came since the last time into their months; the version that is current then."""
        version, months, merged = self._current()
        parts = self.store.parts(self.name)
        fresh = [r.batch for r in parts.select("batch").distinct().collect() if r.batch not in set(merged)]
        if not fresh:
            return version
        new = parts.where(F.col("batch").isin(fresh)).drop("batch").withColumn("event_month", F.date_format("event_timestamp", MONTH))
        touched = {r.event_month for r in new.select("event_month").distinct().collect()}
        rows = self._months({m: run for m, run in months.items() if m in touched}).unionByName(new)
        writer = rows.hint("rebalance", "event_month").sortWithinPartitions("event_month", "event_type", "customer_id").write.mode("overwrite")
        for column in LOOKUP_COLUMNS:
            if column in rows.columns:
                writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        version += 1
        writer.partitionBy("event_month").parquet(f"{self.root}/data/run={version}")
        current = months | dict.fromkeys(touched, version)
        self.snapshots.write(self.spark.createDataFrame(sorted(current.items()), "event_month string, run int").coalesce(1), version)
        self.merged.write(self.spark.createDataFrame([(b,) for b in [*merged, *fresh]], "batch string").coalesce(1), version)
        return version


def month_figures(rows: DataFrame, source: str, amount: str) -> DataFrame:
    """Events, customers, amount and first and last event of each month."""
    return rows.groupBy(F.lit(source).alias("source"), F.date_trunc("MONTH", "event_timestamp").alias("event_month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"), F.sum(amount).alias("amount"),
        F.min("event_timestamp").alias("first_event_at"), F.max("event_timestamp").alias("last_event_at"))
