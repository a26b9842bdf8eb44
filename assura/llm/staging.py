"""Intermediate tables in the cluster's shared folder, and row identity for joins back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assura.session import work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps read the shared files, so a lost executor never causes the
    steps before to run again.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(text: Column) -> Column:
    """64-bit hash of a text; together with the document id it names a row by its content."""
    return F.xxhash64(text)


def drawn_texts(rows: DataFrame, share: Column, by: tuple[str, ...] = (), texts: DataFrame | None = None) -> DataFrame:
    """Draw about ``share`` of the rows by their ``text_hash``: the columns ``by``, text and text_hash.

    The texts are read from ``texts``, or else from ``rows``.
    ``share`` is above 0 and may depend on ``by``.  A text with n copies is
    drawn ``n * share`` times, rounded up or down by its hash.  So the number
    of drawn rows holds however many copies there are, and every run draws
    the same texts.
    """
    keys = [*by, "text_hash"]
    part = F.col("text_hash") / 2.0 ** 64 + 0.5
    times = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, F.ceil(F.col("n") * share - part).cast("int").alias("times"))
    return ((rows if texts is None else texts).select(*keys, "text").join(F.broadcast(times.where("times > 0")), keys).dropDuplicates(keys)
            .select(*by, "text", "text_hash", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy")).drop("copy"))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores appended until no column in ``taken`` has it."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name += "_"
    return name


def with_copies(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Emit each document as often as ``copies`` (id, text_hash, n) says; documents without an entry go.

    Rows that repeat both id and text share one entry per row in ``copies``;
    the sum of their ``n`` is spread over them.
    """
    totals = copies.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_rows")).where("_n > 0")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_doc"), fingerprint(F.col(text_col)).alias("_text"))
    same = Window.partitionBy("_doc", "_text").orderBy("_doc")
    nth = F.row_number().over(same)
    spread = F.floor(F.col("_n") * F.col("_nth") / F.col("_rows")) - F.floor(F.col("_n") * (F.col("_nth") - 1) / F.col("_rows"))
    return (rows.join(totals, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
            .withColumn("_nth", nth)
            .withColumn("_times", spread.cast("int")).where("_times > 0")
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy"))
            .select("_row.*"))
