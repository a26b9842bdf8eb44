"""Merkle manifest of a dataset: one root for all rows, and for each row a proof that leads to it.

Every group of rows has a tree of its own over its rows in order; the roots of
the groups, in order, are the leaves of one more tree.  Nodes are built from
runs of neighbours, many levels in one pass.  Proofs come from pointer
jumping: a node holds the siblings on its way to an ancestor, and each join
with the ancestor's own segment doubles that way until it ends at the root.

A proof is binary, with 33 bytes for each level from the leaf up: the side of
the sibling (0: none, 1: left, 2: right) and its SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assura.llm.staging import staged

#: Levels that are built in one pass, from runs of 2 ** LEVELS nodes.
LEVELS = 10
#: Name of the tree over the roots of all groups; names of groups are empty or begin with "=".
TOP = "^"
ENTRY = 33
FEW_GROUPS = 100_000
NODE = ("tree", "level", "place")


def hash_of(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row: each field as its size in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return hash_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: from 0 and without gaps in ``order`` within each ``tree``.

    Rows are sorted in ranges over many tasks; only one count for each range and tree is summed up in order.
    """
    ordered = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("_row", 33)
    runs = ordered.groupBy("tree", task.alias("_task")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = runs.select("tree", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (ordered.withColumn("_task", task).join(shift, ["tree", "_task"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift"))


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join ``rows`` with a table of one row for each tree.

    Up to FEW_GROUPS rows are broadcast, so that no task gets all rows of a large tree.
    """
    few = groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, "tree")


def parents(nodes: Column) -> Column:
    """Hashes of every two neighbours in an array of hashes; a last one alone is hashed alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
                       lambda i: hash_of(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def next_levels(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of up to LEVELS + 1 levels from ``level`` on, with their siblings: tree, height, level, place, hash, sibling.

    ``nodes`` has tree, height, place and hash of one level.  The highest of the new levels has no siblings yet.
    """
    runs = nodes.groupBy("tree", "height", F.shiftright("place", LEVELS).alias("run")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda n: n["hash"]).alias("hashes"))
    steps = F.least(F.lit(LEVELS), F.col("height") - level)
    grown = F.when(steps > 0, F.reduce(F.sequence(F.lit(1), steps), F.array("hashes"),
                                       lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))).otherwise(F.array("hashes"))
    each = runs.select("tree", "height", "run", steps.alias("steps"), F.posexplode(grown).alias("up", "hashes"))
    sibling = F.when(F.col("up") < F.col("steps"), F.expr("get(hashes, at ^ 1)"))
    return (each.select("*", F.posexplode("hashes").alias("at", "hash"))
            .select("tree", "height", (F.col("up") + level).alias("level"),
                    (F.col("run") * F.expr(f"shiftleft(1L, {LEVELS} - up)") + F.col("at")).alias("place"), "hash", sibling.alias("sibling"),
                    (F.col("up") == F.col("steps")).alias("last")))


def build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots (tree, level, place, hash, sibling), and each tree's height and root.

    ``leaves`` has tree, place and hash.
    """
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    heights = sizes.select("tree", F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0).alias("height"))
    nodes, links, roots, level = with_groups(leaves, heights), None, None, 0
    while True:
        grown = staged(next_levels(nodes, level), "tree-levels")
        below, done = grown.where("not last"), grown.where("last and level = height")
        links = below if links is None else links.union(below)
        roots = done if roots is None else roots.union(done)
        level += LEVELS
        nodes = grown.where(f"last and height > {level}")
        if nodes.isEmpty():
            return links.select(*NODE, "height", "hash", "sibling"), roots.select("tree", "height", F.col("hash").alias("root"))


def entry(place: Column, sibling: Column) -> Column:
    """A proof's 33 bytes for a node and its sibling."""
    side = F.when(sibling.isNull(), F.lit("00")).when(place % 2 == 1, F.lit("01")).otherwise(F.lit("02"))
    return F.unhex(F.concat(side, F.coalesce(sibling, F.lit("0" * 64))))


def jump(ways: DataFrame, hops: DataFrame) -> DataFrame:
    """Lengthen each way by the segment of the ancestor at which it ends."""
    ends = [F.col(f"to_{c}") for c in NODE]
    ahead = hops.select(*[F.col(c).alias(f"at_{c}") for c in NODE], *[F.col(f"to_{c}").alias(f"next_{c}") for c in NODE], F.col("segment").alias("more"))
    on = [end == F.col(f"at_{c}") for end, c in zip(ends, NODE)]
    kept = [c for c in ways.columns if c != "segment" and not c.startswith("to_")]
    return ways.join(ahead, on, "left").select(*kept, F.concat("segment", F.coalesce("more", F.lit(b""))).alias("segment"),
                                               *[F.col(f"next_{c}").alias(f"to_{c}") for c in NODE])


def prove(leaves: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """Build the trees over ``leaves`` and return its rows with subroot, root and proof.

    ``leaves`` has a column ``leaf`` (see :func:`leaf_hash`); its rows are
    ordered by ``order`` within each value of ``group``, where null is a value
    of its own and comes first.  Rows that are equal in ``order`` follow their
    leaf hashes.  A group with one row has that row's leaf as its subroot, and
    one group alone has its subroot as root.  An empty table gives no rows.
    """
    name = F.lit("") if group is None else F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    rows = numbered(leaves.select(F.struct("*").alias("row"), name.alias("tree"), F.col("leaf").alias("hash"),
                                  *[F.col(c).alias(f"by_{k}") for k, c in enumerate(order)]),
                    [*[f"by_{k}" for k in range(len(order))], "hash"])
    rows = staged(rows.select("row", "tree", "place", "hash"), "leaves")
    links, roots = build(rows.select("tree", "place", "hash"))
    ranked = numbered(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), F.col("height").alias("below"), F.col("root").alias("hash")), ["group"])
    ranked = staged(ranked, "subroots")
    top_links, top_root = build(ranked.select("tree", "place", "hash"))
    top, deepest = top_root.first(), ranked.agg(F.max("below")).first()[0]
    root, height = (top["root"], top["height"] + deepest) if top else (None, 0)

    # The root of a group is a leaf of the top tree, so ways that reach it go on there.
    rank = ranked.select(F.col("group").alias("tree"), F.col("place").alias("rank"), F.col("hash").alias("subroot"), F.col("below").alias("height"))
    enters = F.col("level") + 1 == F.col("height")
    up = [F.when(enters, F.lit(TOP)).otherwise(F.col("tree")).alias("to_tree"), F.when(enters, 0).otherwise(F.col("level") + 1).alias("to_level"),
          F.when(enters, F.col("rank")).otherwise(F.shiftright("place", 1)).alias("to_place")]
    segment = entry(F.col("place"), F.col("sibling")).alias("segment")
    first = with_groups(links.drop("height"), rank).select(*NODE, segment, *up)
    above = top_links.select(*NODE, segment, F.col("tree").alias("to_tree"), (F.col("level") + 1).alias("to_level"), F.shiftright("place", 1).alias("to_place"))
    hops = staged(first.union(above), "segments")

    start = hops.where((F.col("level") == 0) & (F.col("tree") != TOP)).select("tree", "place", "segment", *[f"to_{c}" for c in NODE])
    alone = rank.where("height = 0").select("tree", F.lit(0).cast("long").alias("place"), F.lit(b"").alias("segment"), F.lit(TOP).alias("to_tree"),
                                            F.lit(0).alias("to_level"), F.col("rank").alias("to_place"))
    ways = start.union(alone)
    reach = 1
    hops = hops.where((F.col("tree") == TOP) | (F.col("level") > 0))
    while reach <= height:
        ways = staged(jump(ways, hops), "ways")
        reach *= 2
        # Ways end at every reach-th level now; in the small top tree they may end anywhere.
        hops = staged(jump(hops.where((F.col("tree") == TOP) | (F.col("level") % reach == 0)), hops), "segments")
    proven = rows.join(ways.select("tree", "place", F.col("segment").alias("proof")), ["tree", "place"])
    return (with_groups(proven, rank.select("tree", "subroot"))
            .select("row.*", "subroot", F.lit(root).alias("root"), "proof"))


def _levels(proof: Column) -> Column:
    count = F.floor(F.octet_length(proof) / ENTRY).cast("int")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _side(proof: Column, level: Column) -> Column:
    return F.hex(F.substring(proof, level * ENTRY + 1, F.lit(1)))


def _sibling(proof: Column, level: Column) -> Column:
    return F.lower(F.hex(F.substring(proof, level * ENTRY + 2, F.lit(32))))


def siblings(proof: Column) -> Column:
    """The sibling hashes of a proof as text, from the leaf up."""
    return F.transform(F.filter(_levels(proof), lambda k: _side(proof, k) != "00"), lambda k: _sibling(proof, k))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to; it differs from the manifest's if the row was changed."""
    return F.reduce(_levels(proof), leaf, lambda node, k: F.when(_side(proof, k) == "00", hash_of(node))
                    .when(_side(proof, k) == "01", hash_of(_sibling(proof, k), node)).otherwise(hash_of(node, _sibling(proof, k))))
