"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  Each batch of
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that does not shuffle the index, and what is new is appended.
As every batch adds files to the buckets, each bucket is sorted again where it
is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.llm.staging import staged


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8; null counts as empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


class DigestIndex:
    """Digests of all texts seen so far: digest, keep_id, batch and keep_row of the document that stayed."""

    def __init__(self, spark: SparkSession, table: str, path: str, id_type: str = "bigint", buckets: int = 64):
        """Open the index stored at ``path``, or start one; ``table`` is its catalog name in this session.

        ``buckets`` is fixed by the first use: choose it so that a bucket of
        the grown index can be merged by one task.
        """
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id {id_type}, batch STRING, keep_row BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, new: DataFrame) -> None:
        (new.select("digest", "keep_id", "batch", "keep_row").repartition(self.buckets, "digest")
         .write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Decide which documents stay, and add their texts to the index.

    Returns one row per input row: id, keep_id (id of the document that
    stays), group_size (rows of this batch with the text), kept, digest.
    Texts are equal when identical.  A text the index knows keeps its earlier
    document; of new equal texts the largest id stays, null ids last, and one
    row where id and text repeat.  Null and empty texts are equal.

    Running a batch again under the same name and on the same stored table
    returns the same decisions and appends nothing.
    """
    keyed = staged(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                               text_digest(F.col(text_col)).alias("digest")), "digests")
    groups = keyed.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(groups.select("digest", "group_size", F.col("last.id").alias("keep_id"),
                                  F.lit(batch).alias("batch"), F.col("last.row").alias("keep_row")), "digest-groups")
    index.append(groups.join(index.rows().hint("merge"), "digest", "left_anti"))
    verdicts = groups.select("digest", "group_size").join(index.rows().hint("merge"), "digest")
    return keyed.join(verdicts, "digest").select(
        "id", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))).alias("kept"), "digest")
