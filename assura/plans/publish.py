"""Encoding stored events as keyed JSON topic messages.

Only events whose type is one of their topic's published types go out;
the rest are held back and reported.  The value is one JSON object with
every payload field in the topic's field order, nulls written as
``null``, event time as epoch milliseconds and dates as ``yyyy-MM-dd``.
Decoding a published value through ingest gives back the stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.operators import specs as S


def _wire_value(spec: S.EventSpec) -> Column:
    parts = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.stored == S.EPOCH_MS:
            c = F.unix_millis(c)
        elif f.stored == S.DATE:
            c = F.date_format(c, "yyyy-MM-dd")
        elif f.stored in (S.INT32, S.INT64):
            c = c.cast("long")
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def published_messages(histories: dict[str, DataFrame],
                       specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """``topic, event_id, key, value`` for every publishable stored event."""
    out = None
    for spec in specs:
        rows = histories[spec.history].where(
            F.coalesce(F.col("event_type").isin(*spec.published_types), F.lit(False)))
        msgs = rows.select(F.lit(spec.topic).alias("topic"), "event_id",
                           F.col("customer_id").alias("key"), _wire_value(spec).alias("value"))
        out = msgs if out is None else out.unionByName(msgs)
    return out


def dead_letter_messages(dead_letters: DataFrame, topic: str = "dead_letter_events") -> DataFrame:
    """Each stored dead letter as a JSON message without a key, with the position of the message it came from."""
    value = F.to_json(F.struct("original_topic", "reason", "raw"), {"ignoreNullFields": "false"})
    return dead_letters.select("original_topic", "partition", "offset", F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"))


def held_back(histories: dict[str, DataFrame], specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Stored events not published, counted by topic and event type."""
    out = None
    for spec in specs:
        rows = histories[spec.history].where(
            ~F.coalesce(F.col("event_type").isin(*spec.published_types), F.lit(False)))
        counts = rows.groupBy(F.lit(spec.topic).alias("topic"), "event_type").agg(F.count(F.lit(1)).alias("events"))
        out = counts if out is None else out.unionByName(counts)
    return out


def write_topic_files(messages: DataFrame, root: str) -> None:
    """Files standing in for the topics: one folder per topic, key and value as UTF-8 bytes, other columns as they are."""
    (messages.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
     .write.mode("overwrite").partitionBy("topic").parquet(root))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, **kafka_options: str) -> None:
    """Publish to the topics (needs the ``spark-sql-kafka`` connector on the classpath)."""
    writer = (messages.select("topic", F.col("key").cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"))
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in kafka_options.items():
        writer = writer.option(k, v)
    writer.save()
