"""Near-duplicate documents by MinHash with banding, confirmed on full shingle sets.

Texts with the same shingle set form a class and are handled once.  Classes
that share a bucket are compared in two steps that together lose no link
between classes that would stay apart:

1. Every member of a bucket is compared with two of its members, first by
   signature, then on full sets.  Confirmed links give first components.
2. Only buckets whose members still lie in several components need more:
   members outside a bucket's main component are compared with all others,
   in blocks of bounded size that Spark spreads over tasks.  Signatures and set
   sizes are compared first; full sets go only to blocks where they may link,
   for the members that may.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.llm import minhash
from assura.llm.components import connected_components
from assura.llm.staging import fingerprint, staged, with_copies

SKETCH = "struct<n:bigint,digest:binary,bands:array<bigint>,signature:binary>"
BLOCK = 128
COLUMNS = 8192
#: A bucket's member in one pair of blocks.
MEMBER = ["key", "row", "column", "node", "component", "outside"]
#: Signatures of 144 minima estimate a similarity with a deviation of about 0.03; this is five of them.
SLACK = 0.15


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``."""
    values = np.unique(np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), np.float32)
    places = [[at[values[np.minimum(at, len(values) - 1)] == s] for s in side for at in [np.searchsorted(values, s)]]
              for side in (left, right)]
    for start in range(0, len(values), COLUMNS):
        marks = []
        for side in places:
            mark = np.zeros((len(side), COLUMNS), np.float32)
            for row, at in zip(mark, side):
                row[at[np.searchsorted(at, start):np.searchsorted(at, start + COLUMNS)] - start] = 1
            marks.append(mark)
        sizes += marks[0] @ marks[1].T
    return sizes


def candidates_in_block(percent: int):
    """A function that keeps those members of one block pair that may be linked to another component, by signature and set size."""
    def find(block: pa.Table) -> pa.Table:
        component, outside, n = (block[c].to_numpy() for c in ("component", "outside", "n"))
        signatures = minhash.signature_bytes(block["signature"])
        right = np.flatnonzero(~outside)
        near = np.zeros(len(block), bool)
        for i in np.flatnonzero(outside):
            fit = right[(component[right] != component[i]) & (100 * np.minimum(n[i], n[right]) >= percent * np.maximum(n[i], n[right]))]
            fit = fit[minhash.similarity(signatures[i], signatures[fit]) >= percent / 100 - SLACK]
            near[fit] = True
            near[i] = len(fit) > 0
        return block.filter(pa.array(near)).select(MEMBER)
    return find


def links_in_block(percent: int):
    """A function that finds links between components among the members of one block pair."""
    def find(block: pa.Table) -> pa.Table:
        node, component, outside = (block[c].to_numpy() for c in ("node", "component", "outside"))
        sets = [s.values.to_numpy().view(np.uint64) for s in block["shingles"]]
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        found = []
        if len(left) and len(right):
            common = common_sizes([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(s) for s in sets])
            union = size[left][:, None] + size[right][None, :] - common
            linked = (100 * common >= percent * union) & (component[left][:, None] != component[right][None, :])
            for i, row in zip(left, linked):
                others = right[row]
                found += [(node[i], node[j]) for j in others[np.unique(component[others], return_index=True)[1]]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return find


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose signatures agree enough and whose full sets are similar."""
    near = F.arrow_udf(minhash.agreement, "double")
    signed = (pairs.join(classes.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a")
              .join(classes.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b")
              .where(near("of_a", "of_b") >= percent / 100 - SLACK).select("a", "b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (signed.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
            .where(100 * common >= percent * (F.size("in_a") + F.size("in_b") - common)).select("a", "b"))


def remaining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Links between first components that share a bucket, found by comparing what lies outside its main one."""
    placed = members.join(first, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (parts.groupBy("key").agg(F.sum("n").alias("n_all"), F.max(F.struct("n", "component")).alias("main"))
             .where("n_all > 3 and main.n < n_all"))
    rows = (placed.join(mixed, "key")
            .withColumn("blocks", F.ceil(F.col("n_all") / BLOCK)).withColumn("out_blocks", F.ceil((F.col("n_all") - F.col("main.n")) / BLOCK))
            .withColumn("draw", F.xxhash64("node")))
    column = F.pmod("draw", "blocks")
    row = F.pmod("draw", "out_blocks")
    across = rows.select("key", F.explode(F.expr("sequence(0, out_blocks - 1)")).alias("row"), column.alias("column"),
                         "node", "component", F.lit(False).alias("outside"))
    down = rows.where("component != main.component").select(
        "key", row.alias("row"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("column"),
        "node", "component", F.lit(True).alias("outside"))
    candidates = staged(across.union(down).join(classes.select("node", "n", "signature"), "node").groupBy("key", "row", "column").applyInArrow(
        candidates_in_block(percent), "key long, row long, column long, node long, component long, outside boolean"), "near-candidates")
    return (candidates.join(sets, "node").groupBy("key", "row", "column")
            .applyInArrow(links_in_block(percent), "a long, b long").distinct())


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents connected through word shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: id, text_hash, n_shingles, component_id
    (smallest id in the group, null ids last) and kept (true for one row of
    each group).  A text with fewer words than a shingle is one shingle; null
    texts and texts without words have none and are a group each.  Equal
    texts, and rows that repeat an id, are grouped like any others.
    """
    sketch = F.arrow_udf(lambda texts: minhash.sketch(texts, words), SKETCH)
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              fingerprint(F.col(text_col)).alias("text_hash"), sketch(F.col(text_col)).alias("s"))
                  .select("row", "id", "text_hash", "s.*"), "sketches")
    first_id = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    classes = staged(rows.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("node"), first_id, F.first(F.struct("n", "bands", "signature")).alias("s"))
        .select("digest", "node", "first", "s.*"), "shingle-classes")

    members = classes.select("node", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = staged(members.join(buckets, "key"), "bucket-members")
    pairs = members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    wanted = rows.select("row", "id", "text_hash").join(members.select(F.col("node").alias("row")).distinct(), "row", "left_semi")
    shingle_set = F.arrow_udf(lambda texts: pa.array([s.view(np.int64) for s in minhash.shingle_sets(texts, words)],
                                                     pa.list_(pa.int64())), "array<bigint>")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), fingerprint(F.col(text_col)).alias("_hash"))
    sets = staged(wanted.join(texts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
                  .dropDuplicates(["row"]).select(F.col("row").alias("node"), shingle_set("_text").alias("shingles")), "shingle-sets")

    links = staged(confirmed(pairs, classes, sets, percent), "near-copies")
    first = connected_components(links)
    more = staged(remaining_links(members.select("key", "node"), classes, sets, first, percent), "more-near-copies")
    joined = connected_components(links.union(more)) if more.take(1) else first

    labelled = classes.join(joined, "node", "left").select("digest", F.coalesce("component", "node").alias("component"), "first")
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    found = rows.join(labelled.join(heads, "component").select("digest", "head"), "digest", "left")
    alone = F.col("n") == 0
    return found.select("id", "text_hash", F.col("n").alias("n_shingles"),
                        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
                        (alone | (F.col("row") == F.col("head.row"))).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    groups = group_near_copies(docs, id_col=id_col, text_col=text_col, **options)
    return with_copies(docs, groups.select("id", "text_hash", F.col("kept").cast("int").alias("n")), id_col, text_col)
