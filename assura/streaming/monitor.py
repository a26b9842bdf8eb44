"""Rejected-message monitoring on the live envelope stream.

Messages are classified as they arrive (the same stateless projection the
ingest uses); copies are dropped by message key.  The state keeps every key:
a watermark would leave messages out that arrive after it.  Each
one-hour UTC window of ``msg_timestamp`` keeps, per topic, the number of
distinct messages and the rejects per stage; the rows of the monitoring
table are derived from those counts at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assura.functions.rounding import round_pct
from assura.operators import specs as S
from assura.operators.classify import MESSAGE_KEY, STAGES, classify
from assura.session import configure, wide_projection_settings
from assura.sources.tables import ENVELOPE_SCHEMA
from assura.sources.versioned import VersionedTable
from assura.streaming.ingest import file_stream


def hourly_reject_counts(envelopes: DataFrame, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    distinct = envelopes.dropDuplicates(MESSAGE_KEY)
    classified = classify(distinct, specs).select("topic", "msg_timestamp", "stage")
    return classified.groupBy(F.window("msg_timestamp", "1 hour").alias("w"), "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("stage") == F.lit(s)).alias(f"rejected_{s}") for s in STAGES])


def reject_rows(counts: DataFrame) -> DataFrame:
    """One row per (window, topic, stage) with at least one reject."""
    stacked = counts.select(
        F.col("w.start").alias("window_start"), "topic", "messages",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"rejected_{s}").alias("rejected"))
                            for s in STAGES])).alias("s"))
    return (stacked.where(F.col("s.rejected") > 0)
            .select("window_start", "topic", F.col("s.stage").alias("stage"), F.col("s.rejected").alias("rejected"),
                    round_pct(F.col("s.rejected"), F.col("messages")).alias("share_pct")))


def run_reject_monitor(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in ``source`` into the monitoring table and return its latest version."""
    configure(spark)
    stream = file_stream(spark, source, ENVELOPE_SCHEMA, max_files_per_trigger)
    counts = hourly_reject_counts(stream)

    kept = VersionedTable(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept.advance(reject_rows(batch), batch_id)

    with wide_projection_settings(spark):
        query: StreamingQuery = (counts.writeStream.outputMode("complete").foreachBatch(write)
                                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return kept.read()
