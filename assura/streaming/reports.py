"""Reports maintained continuously from a stream of stored events.

Each report keeps only additive state per group (counts and sums) in the
streaming aggregation; rounded columns are derived when a micro-batch is
written.  The output mode is ``complete``: report groups are calendar
buckets times a few dimensions, so the full table is small, and every
micro-batch writes it whole as a new version, which makes a restart from the
checkpoint exact (no double counting), lets a late event revise its old
bucket, and never leaves readers without a table.  No watermark is set, so no
late event is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assura.plans import reports as R
from assura.session import configure
from assura.sources.tables import HISTORY_SCHEMAS
from assura.sources.versioned import VersionedTable
from assura.streaming.ingest import file_stream

#: History, additive figures and derived columns of each report; the first also takes the product catalog.
REPORTS = {
    "daily_new_policies": ("policy_history", R.daily_new_policy_sums, R.with_average_premium),
    "monthly_claim_analysis": ("claim_history", R.monthly_claim_sums, R.with_claim_rates),
    "premium_collection_rate": ("premium_history", R.premium_collection_sums, R.with_collection_rate),
}


def run_report_stream(spark: SparkSession, kind: str, history_source: str, table: str, checkpoint: str,
                      product_catalog: DataFrame | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in a history source into ``table`` and return its latest version."""
    configure(spark)
    history, sums, finish = REPORTS[kind]
    events = file_stream(spark, history_source, HISTORY_SCHEMAS[history], max_files_per_trigger)
    kept = VersionedTable(spark, table)
    aggregated = sums(events) if product_catalog is None else sums(events, product_catalog)
    (aggregated.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: kept.advance(finish(batch), batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return kept.read()
