"""Global shuffle into shards in two external passes.

The first pass scatters documents uniformly into buckets that fit in a
task's memory.  The second permutes each bucket (``shuffle`` is a
Fisher-Yates shuffle) and writes it.  The buckets one after the other are
one random order of all documents, which is cut into shards whose row counts
differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assura.llm.staging import free_name, staged

BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 200_000


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text (0 for null) plus 8 for the record's length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def permuted_buckets(docs: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Scatter all rows over ``buckets``, each in a task of its own, and shuffle every bucket: bucket, nth, document."""
    scattered = (docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("place"))
                 .select("document", F.xxhash64(F.lit(seed), F.col("place")).alias("draw"))
                 .withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "draw"))
    return staged(scattered.groupBy("bucket").agg(F.collect_list("document").alias("documents"))
                  .select("bucket", F.posexplode(F.shuffle("documents", seed)).alias("nth", "document")), "buckets")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 11, bucket_bytes: int = BUCKET_BYTES,
                 text_col: str = "text") -> DataFrame:
    """Write all rows of ``docs`` in random order as ``shards`` folders below ``path``; returns them.

    Columns: document (struct of all columns of ``docs``, whatever their
    names), slot (0, 1, ... within the shard), shard.  Nulls, empty texts and
    repeated rows are records like any other.  With fewer rows than shards
    some shards are empty.

    ``bucket_bytes`` of text must fit several times into a task's memory;
    raise it on large executors to have fewer buckets.  ``docs`` should be a
    stored table: rows are scattered by their place in it, so that equal rows
    part and a repeated task scatters alike.
    """
    spark = docs.sparkSession
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(record_size(F.col(text_col))).alias("bytes")).first()
    buckets = max(1, math.ceil((total["bytes"] or 0) / bucket_bytes), math.ceil(total["n"] / BUCKET_ROWS))
    permuted = permuted_buckets(docs, buckets, seed)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and need not shuffle the documents to join it.
    offsets = staged(permuted.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_bucket")).select(
        "bucket", F.coalesce(F.sum("n_bucket").over(before), F.lit(0)).alias("offset")), "bucket-offsets")
    n = max(total["n"], 1)
    at = F.col("offset") + F.col("nth")
    placed = (permuted.join(offsets, "bucket").select("document", at.alias("at"))
              .withColumn("shard", F.expr(f"((at + 1) * {shards} - 1) div {n}").cast("int"))
              .select("document", (F.col("at") - F.expr(f"shard * {n}L div {shards}")).alias("slot"), "shard"))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def flat_shards(written: DataFrame) -> DataFrame:
    """Written shards with the documents' own columns at top level, then shard and slot."""
    own = written.schema["document"].dataType.names
    return written.select("document.*", F.col("shard").alias(free_name("shard", own)),
                          F.col("slot").alias(free_name("slot", own)))
