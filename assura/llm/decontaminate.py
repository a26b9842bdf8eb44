"""Find passages of benchmark items in documents: a prefix-filtered set join.

An item is read as windows of ten consecutive words, and a window as the set
of its word shingles with their places.  A document can hold a window only
if it holds all of its shingles, so it is enough to join on one: the rarest
in the documents (the necessary prefix at full containment).  Candidates must
fit between the document's ends, and the shingles at both ends of the window
must stand at their exact places; together these cover every word of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assura.llm.staging import fingerprint, staged, with_copies

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of digits, ASCII letters and all characters beyond ASCII; only A-Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), SEPARATORS), "")


def shingles(word: str, length: int) -> Column:
    """Array of (at, hash) for each run of ``length`` words in the array column ``word``."""
    run = ", ".join(f"{word}[i + {k}]" for k in range(length))
    return F.expr(f"transform(sequence(0, greatest(size({word}) - {length}, 0)), i -> "
                  f"named_struct('at', i, 'hash', xxhash64({length}, {run})))")


def benchmark_windows(items: DataFrame, window: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """One row per item and distinct window: item, window (hash), length, marks (its shingles: at, hash)."""
    worded = items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    spans = worded.select("item", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(w) - {window}, 0)), i -> slice(w, i + 1, {window}))")).alias("w"))
    marks = reduce(lambda rest, k: F.when(F.size("w") == k, shingles("w", k)).otherwise(rest),
                   range(1, shingle), shingles("w", shingle))
    return spans.select("item", F.xxhash64("w").alias("window"), F.size("w").alias("length"),
                        F.least(F.size("w"), F.lit(shingle)).alias("step"), marks.alias("marks")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Returns one row per input row: id, text_hash, n_words, n_hit, items (ids
    of items with an occurring window, as sorted strings).  An item with
    fewer words than ``window`` is one window; one without words never
    occurs.  Null texts have no words.  Words of an item without an id are
    hit, but the item is not listed.  ``shingle`` is at least half of
    ``window``.

    Benchmark shingles are joined to the documents' by whatever join Spark
    finds fit for their stored size.
    """
    if 2 * shingle < window:
        raise ValueError("two shingles must cover a window")
    spans = staged(benchmark_windows(items, window, shingle, item_id_col, item_text_col), "benchmark-windows")
    marks = staged(spans.select(F.explode("marks.hash").alias("hash")).distinct(), "benchmark-shingles")
    steps = sorted(r[0] for r in spans.select("step").distinct().collect()) or [shingle]

    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         fingerprint(F.col(text_col)).alias("text_hash"), words(F.col(text_col)).alias("w"))
    end = F.array(F.struct(F.size("w").alias("at"), F.lit(None).cast("long").alias("hash")))
    found = worded.select("row", "id", "text_hash", F.size("w").alias("n_words"), F.explode(F.concat(
        *[F.when(F.size("w") >= k, shingles("w", k)).otherwise(F.expr("array()").cast("array<struct<at:int,hash:bigint>>"))
          for k in steps], end)).alias("s")).select("row", "id", "text_hash", "n_words", "s.at", "s.hash")
    known = marks.select("hash", F.lit(True).alias("known"))
    found = staged(found.join(known, "hash", "left").where("known or hash is null")
                   .select("row", F.when(F.col("hash").isNull(), F.struct("id", "text_hash")).alias("doc"),
                           "n_words", "at", "hash"), "shingle-places")
    places = found.where("hash is not null").select("row", "n_words", "at", "hash")

    rarity = places.groupBy("hash").agg(F.count(F.lit(1)).alias("places"))
    window_marks = spans.dropDuplicates(["window"]).select(
        "window", "length", F.size("marks").alias("n_marks"), F.element_at("marks", 1)["hash"].alias("first"),
        F.element_at("marks", -1).alias("last"), F.explode("marks").alias("mark"))
    prefix = (window_marks.join(rarity, F.col("mark.hash") == F.col("hash"))
              .groupBy("window", "length", "n_marks", "first", "last")
              .agg(F.min(F.struct("places", "mark")).alias("rarest"), F.count(F.lit(1)).alias("n_present"))
              .where("n_present = n_marks")
              .select("window", "length", "first", "last", F.col("rarest.mark.hash").alias("hash"),
                      F.col("rarest.mark.at").alias("shift")))
    candidates = (places.join(prefix, "hash").withColumn("start", F.col("at") - F.col("shift"))
                  .where("start >= 0 and start + length <= n_words")
                  .select("row", "start", "length", "window", "first", F.col("start").alias("first_at"),
                          F.col("last.hash").alias("last_hash"), (F.col("start") + F.col("last.at")).alias("last_at")))
    exactly = places.select("row", "at", "hash")
    hits = staged(candidates.alias("c")
                  .join(exactly.alias("f"), F.expr("c.row = f.row and c.first_at = f.at and c.first = f.hash"), "left_semi")
                  .join(exactly.alias("l"), F.expr("c.row = l.row and c.last_at = l.at and c.last_hash = l.hash"), "left_semi")
                  .select("row", "start", "length", "window"), "passages")

    stop = F.col("start") + F.col("length")
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max(stop).over(earlier), F.lit(0)))
    hit_words = hits.withColumn("new", F.greatest(stop - reached, F.lit(0))).groupBy("row").agg(F.sum("new").alias("n_hit"))
    listed = (hits.select("row", "window").join(spans.select("window", F.col("item").cast("string").alias("item")), "window")
              .where("item is not null").select("row", "item").distinct()
              .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (found.where("hash is null").join(hit_words, "row", "left").join(listed, "row", "left")
            .select("doc.id", "doc.text_hash", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """The documents of ``docs`` that hold no window of any item, all columns and repeated rows kept."""
    report = find_passages(docs, items, id_col=id_col, text_col=text_col, **options)
    clean = report.select("id", "text_hash", F.when(F.col("n_hit") == 0, 1).otherwise(0).alias("n"))
    return with_copies(docs, clean, id_col, text_col)
