"""Propensity models (hold-out quality) and linked customer groups (brute force)."""

from __future__ import annotations

import pyarrow.parquet as pq

from assura import jobs
from assura.models.propensity import approval_features, lapse_features
from assura.plans import graph
from assura.session import materialize
from assura.sources.tables import table_path


def _auc(scores: dict, labels: dict) -> float:
    pos = [scores[k] for k in scores if labels[k] == 1.0]
    neg = [scores[k] for k in scores if labels[k] == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_lapse_model_beats_chance_on_holdout(spark, sf001):
    t = jobs._tables(spark, sf001)
    scores = {r.policy_number: r.lapse_probability for r in jobs.lapse_propensity_model(spark, sf001).collect()}
    labels = {r.policy_number: r.label for r in
              lapse_features(t.policy_history, t.premium_history, t.product_catalog).collect()}
    assert scores and all(k[-1] in "01" for k in scores)
    assert all(0.0 <= v <= 1.0 for v in scores.values())
    assert _auc(scores, labels) >= 0.62


def test_approval_model_beats_chance_on_holdout(spark, sf001):
    t = jobs._tables(spark, sf001)
    scores = {r.claim_id: r.approval_probability for r in jobs.claim_approval_model(spark, sf001).collect()}
    labels = {r.claim_id: r.label for r in
              approval_features(t.claim_history).collect()}
    assert scores and all(k[-1] in "01" for k in scores)
    assert _auc(scores, labels) >= 0.62


def test_linked_groups_match_union_find(spark, sf001):
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners: dict[str, str] = {}
    for name in ("policy_history", "claim_history", "premium_history"):
        for r in pq.read_table(table_path(sf001, name), columns=["policy_number", "customer_id"]).to_pylist():
            find(r["customer_id"])
            first = owners.setdefault(r["policy_number"], r["customer_id"])
            a, b = find(first), find(r["customer_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = {c: min(members) for members in groups.values() for c in members}
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.linked_customer_groups(spark, sf001).collect()}
    assert {c: g for c, (g, _) in got.items()} == want
    assert all(size == len(groups[find(c)]) for c, (_, size) in got.items())


def test_long_chain_takes_few_steps(spark, monkeypatch):
    """Made-up customers in a chain of 400, in mixed order, and one with two policies of their own."""
    written = []
    monkeypatch.setattr(graph, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    names = [f"C{n * 237 % 400:03}" for n in range(400)]
    rows = [(f"P{n}", names[n + side]) for n in range(399) for side in (0, 1)] + [("Q1", "alone"), ("Q2", "alone")]
    groups = graph.components(spark.createDataFrame(rows, "policy_number string, customer_id string")).collect()
    assert {r.customer_id: r.group_id for r in groups} == dict.fromkeys(names, "C000") | {"alone": "alone"}
    assert len(written) <= 14
