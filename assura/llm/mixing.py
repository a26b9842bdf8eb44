"""Mix document sources to target weights by systematic sampling.

Every source gets a target in words.  Within a source each document expects
``target / source size`` copies; the running sum of these expectations plus
one random offset crosses an integer boundary once for each copy taken.
Documents are summed in order of size, so the words taken stay close to the
target even where a few documents are very long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assura.llm.staging import fingerprint, staged, with_copies

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the given weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    return sources.select("source", pick.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Split ``share`` of all words over the sources by weight, none above ``most`` times its size.

    What a capped source leaves is shared again by weight.  With sources
    ordered by how soon they reach their cap, the level that the others
    reach is the largest of (words left / weight left) over the prefixes.
    Both inputs have one row per source.
    """
    order = (F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    weighted = (sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                .select("s.*", "w.weight", (F.col("source_size") * most).alias("cap")))
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .drop("level", "cap", "weight"))


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17,
             weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """Copies that the mix takes of every document.

    Returns id, text_hash, size (words), source_size, target, n (copies), one
    row per input row.  ``weights`` (source, weight above 0) must name every
    source; by default 3, 1 and 2 are dealt in turn.  A null text has no
    words; a null source is a source of its own; repeated rows each count.
    Empty input gives an empty plan.  The same rows give the same plan.

    A source is ranked in blocks of about ``BLOCK_ROWS`` rows whose offsets
    are summed first, so a source with most of the rows is no single task.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("text_hash"),
                              F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = source_targets(sizes, weights or cyclic_weights(sizes.select("source")), share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("r.source")), F.lit(1_000_003)) / 1_000_003.0
    blocks = F.ceil(F.col("source_rows") / BLOCK_ROWS)
    placed = (rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
              .select("r.*", "source_size", "target", rate.alias("rate"),
                      start.alias("start"), F.floor(F.log2(F.col("size") + 1.0) * 4).alias("size_class"),
                      F.pmod(F.xxhash64("id", "text_hash"), blocks).alias("block")))
    block = ("source", "size_class", "block")
    counts = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("n_block"))
    earlier = Window.partitionBy("source").orderBy("size_class", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("n_block").over(earlier), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy(*block).orderBy("size", "text_hash", "id")
    ranked = (placed.withColumn("nth", F.row_number().over(in_block)).alias("p")
              .join(offsets.alias("o"), F.col("p.source").eqNullSafe(F.col("o.source"))
                    & (F.col("p.size_class") == F.col("o.size_class")) & (F.col("p.block") == F.col("o.block")))
              .select("p.*", (F.col("offset") + F.col("nth")).alias("rank")))
    boundary = lambda rank: F.floor(F.col("start") + F.col("rate") * rank)
    return ranked.select("id", "text_hash", "size", "source_size", "target",
                         (boundary(F.col("rank")) - boundary(F.col("rank") - 1)).alias("n"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as :func:`plan_mix` takes it."""
    return with_copies(docs, plan_mix(docs, **options), options.get("id_col", "doc_id"), options.get("text_col", "text"))
