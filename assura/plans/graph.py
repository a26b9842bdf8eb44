"""Customers linked through shared policy numbers (connected components).

The graph is bipartite: customers and policy numbers, with an edge for
every distinct (policy_number, customer_id) pair in any history.  Every
customer points to a customer of its group, at first to itself.  A step finds
the smallest customer that those on the same policies point to by two hops;
both the customer and the one it pointed to then point there.  Paths
halve with each step, so a chain of n customers takes about log(n) steps
and not n.  Grouped minimums with partial aggregation keep a customer or
policy with very many edges cheap.

Each step's pointers are written below the checkpoint root and read back,
so lineage stays one step deep and a lost executor only costs that
step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.session import materialize


def policy_edges(histories: list[DataFrame]) -> DataFrame:
    out = None
    for h in histories:
        part = h.select("policy_number", "customer_id")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("policy_number").isNotNull() & F.col("customer_id").isNotNull()).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``customer_id, group_id`` where ``group_id`` is the smallest customer id of the component."""
    edges = materialize(edges, "graph-edges")
    labels = materialize(edges.select("customer_id").distinct().withColumn("label", F.col("customer_id")), "graph-labels")
    while True:
        heads = labels.select(F.col("customer_id").alias("label"), F.col("label").alias("head"))
        ahead = labels.join(heads, "label")
        lowest = edges.join(ahead, "customer_id").groupBy("policy_number").agg(F.min("head").alias("offered"))
        offered = edges.join(lowest, "policy_number").groupBy("customer_id").agg(F.min("offered").alias("offered"))
        found = labels.join(offered, "customer_id")
        offers = (found.select("customer_id", F.col("offered").alias("label"), F.col("label").alias("before"))
                  .unionByName(found.groupBy(F.col("label").alias("customer_id"))
                               .agg(F.min("offered").alias("label")).withColumn("before", F.lit(None).cast("string"))))
        labels = materialize(offers.groupBy("customer_id").agg(F.min("label").alias("label"), F.max("before").alias("before")), "graph-labels")
        if labels.where("label < before").isEmpty():
            return labels.select("customer_id", F.col("label").alias("group_id"))
        labels = labels.drop("before")


def linked_customer_groups(policy_history: DataFrame, claim_history: DataFrame,
                           premium_history: DataFrame) -> DataFrame:
    edges = policy_edges([policy_history, claim_history, premium_history])
    groups = components(edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    policies = (edges.join(groups, "customer_id").groupBy("group_id")
                .agg(F.count_distinct("policy_number").alias("policies")))
    # One row per group on this side, so that a giant group's customers are shuffled once.
    return (groups.join(sizes.join(policies, "group_id"), "group_id")
            .select("customer_id", "group_id", "group_size", "policies"))
