"""Whitening, context-tree scores and Merkle proofs against plain versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from assura.llm import context_trees, merkle, whitening

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, learn boolean, hash string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    made = [" ".join(rng.choices(["one", "two", "Three", "é", "\t", "x1"], k=rng.randint(1, 40))) for _ in range(40)]
    return [None, "", " ", "A", "a", made[0], made[0], "long " * 5000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls in every column and columns whose names the operators use themselves."""
    rows = [(i, t, (None, "en", "en", "en", "fr")[i % 5] if i else "lone", None if i % 7 == 3 else "web", len(t or "") if i % 3 else None, "clash", i % 4 != 1, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


# ---- whitening -------------------------------------------------------------------

def matrices():
    rng = np.random.default_rng(1)
    square = rng.normal(size=(12, 12))
    yield "random", square
    yield "equal", 3 * np.eye(7)
    yield "nearly equal", np.linalg.qr(square)[0] * (1 + 1e-10 * rng.normal(size=12))
    yield "lower rank", rng.normal(size=(9, 4)) @ rng.normal(size=(4, 9))
    yield "graded", square * 10.0 ** -np.arange(12)
    yield "one column", np.ones((1, 1))


@pytest.mark.parametrize("name,matrix", list(matrices()))
def test_singular_values_and_directions(name, matrix):
    diagonal, above, v = whitening.bidiagonal(matrix)
    found = whitening.squared_singular_values(diagonal, above)
    want = np.linalg.svd(matrix)[1]
    kept = want > 1e-11 * want[0]
    assert np.sqrt(found[kept]) == pytest.approx(want[kept], rel=1e-9)
    axes = v @ whitening.directions(diagonal, above, found[kept])
    assert np.abs(axes.T @ axes - np.eye(kept.sum())).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ axes) - axes * found[kept]).max() < 1e-12 * found[0]


def test_whitened_rows_equal_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(90, 6)) * [900, 400, 90, 30, 9, 0]).astype(int) + 1_000_000
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, [1, 2]), (903, [])]
    rows = [*((i, r.tolist()) for i, r in enumerate(x)), (3, x[3].tolist()), (None, x[4].tolist()), *odd]
    found = whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>").repartition(4), components=4).toPandas()
    fit = np.vstack([x, x[3], x[4]])
    n, sums = len(fit), fit.sum(axis=0)
    assert len(found) == 4 * n and set(found.n) == {n}
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    for k in (0, 17, 89):
        mine = found[found.id == k].sort_values("component")
        assert np.abs(mine.whitened.to_numpy()) == pytest.approx(np.abs((x[k] - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])), rel=1e-8)
        assert mine.explained.to_numpy() == pytest.approx(values[:4] / values.sum(), rel=1e-10)
        assert set(mine.deviation) == {int(((n * x[k] - sums) ** 2).sum())}
    assert found.identity_error.max() < 1e-10


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])]):
        found = whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>"))
        assert found.columns[:2] == ["id", "component"] and found.count() == 0


# ---- context trees -----------------------------------------------------------------

def plain_scores(texts, learn, depth):
    """The same model with a dictionary per node, bit by bit."""
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    coded = [b"\xff" * depth + (t or "").translate(low).encode() + b"\xff" for t in texts]
    counts: dict = {}
    for raw, some in zip(coded, learn):
        for at in range(depth, len(raw)):
            for k in range(depth + 1):
                node = 1
                for bit in map(int, f"{raw[at]:08b}"):
                    counts.setdefault((raw[at - k:at], node), [0, 0])[bit] += bool(some)
                    node = 2 * node + bit
    log_kt = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)
    longer: dict = {}
    share, weighted = {}, {}
    for context, node in sorted(counts, key=lambda c: -len(c[0])):
        own = log_kt(*counts[context, node])
        if len(context) == depth:
            share[context, node], weighted[context, node] = 1.0, own
        else:
            rest = longer[context, node]
            share[context, node] = 1 / (1 + math.exp(min(700, rest - own)))
            weighted[context, node] = np.logaddexp(own, rest) - math.log(2)
        if context:
            longer[context[1:], node] = longer.get((context[1:], node), 0.0) + weighted[context, node]
    for raw in coded:
        total = 0.0
        for at in range(depth, len(raw)):
            node = 1
            for bit in map(int, f"{raw[at]:08b}"):
                chance = 0.5
                for k in range(depth, -1, -1):
                    c = counts[raw[at - k:at], node]
                    w = share[raw[at - k:at], node]
                    chance = w * (c[bit] + .5) / (sum(c) + 1) + (1 - w) * chance
                total += math.log10(chance)
                node = 2 * node + bit
        yield total


@pytest.mark.parametrize("depth,size", [(5, 1 << 20), (3, 200)])
def test_scores_equal_plain_context_trees(docs, texts, monkeypatch, depth, size):
    monkeypatch.setattr(context_trees, "SLICE_BYTES", size)
    learn = [i % 4 != 1 for i in range(len(texts))]
    found = {r.id: r for r in context_trees.score_texts(docs, "learn", depth=depth).collect()}
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    split = [[*re.findall("[^\x20\x09-\x0d]+", (t or "").translate(low)), None] for t in texts]
    seen = Counter(w for ws, some in zip(split, learn) if some for w in ws)
    n, distinct = sum(seen.values()), len(seen)
    for i, score in enumerate(plain_scores(texts, learn, depth)):
        row = found[i]
        assert row.score == pytest.approx(score, rel=1e-5)
        assert (row.n_bytes, row.n_tokens, row.n_known, row.train_tokens) == (len((texts[i] or "").encode()), len(split[i]), sum(seen[w] > 0 for w in split[i]), n)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + distinct + 1)) for w in split[i]))


def test_scores_without_training_texts(spark, docs):
    for row in context_trees.score_texts(docs.withColumn("learn", F.lit(None).cast("boolean")), "learn").collect():
        assert row.bits_per_byte == pytest.approx(8) and row.train_tokens == 0
    assert context_trees.score_texts(spark.createDataFrame([], SCHEMA), "learn").count() == 0


# ---- Merkle manifest ------------------------------------------------------------------

def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root over (hash, members) nodes; each member gets (place in the pair, sibling or None) for each level."""
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            pair = nodes[k:k + 2]
            for j, (_, members) in enumerate(pair):
                for proof in members:
                    proof.append((j, pair[1 - j][0] if len(pair) == 2 else None))
            above.append((sha(*(h for h, _ in pair)), [proof for _, members in pair for proof in members]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("levels", [10, 2])
def test_proofs_equal_plain_tree(docs, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    fields = ["doc_id", "lang", "n_chars", "text"]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = {r.doc_id: sha(*(text(r[f]) for f in fields)) for r in docs.collect()}
    langs = {r.doc_id: r.lang for r in docs.collect()}
    proofs, subroots = {i: [] for i in rows}, {}
    for lang in sorted(set(langs.values()), key=lambda v: (v is not None, v or "")):
        subroots[lang] = plain_tree([(rows[i], [proofs[i]]) for i in sorted(rows) if langs[i] == lang])
    root = plain_tree(list(subroots.values()))[0]
    leaves = docs.withColumn("leaf", merkle.leaf_hash(*[F.col(f) for f in fields]))
    proven = merkle.prove(leaves, ["doc_id"], group="lang")
    assert proven.columns == [*leaves.columns, "subroot", "root", "proof"]
    found = proven.select("*", merkle.siblings(F.col("proof")).alias("siblings"), merkle.folded_root(F.col("leaf"), F.col("proof")).alias("same"),
                          merkle.folded_root(F.sha2(F.lit(b"changed"), 256), F.col("proof")).alias("other")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root) == (rows[r.doc_id], subroots[r.lang][0], root)
        assert r.siblings == [s for _, s in proofs[r.doc_id] if s]
        assert r.same == root and r.other != root


def test_small_manifests(spark):
    schema = "doc_id long, leaf string"
    one = merkle.prove(spark.createDataFrame([(1, sha("a"))], schema), ["doc_id"]).first()
    assert (one.subroot, one.root, bytes(one.proof)) == (sha("a"), sha("a"), b"")
    twins = merkle.prove(spark.createDataFrame([(1, sha("a")), (1, sha("a")), (None, sha("b"))], schema), ["doc_id"]).collect()
    assert {r.root for r in twins} == {sha(sha(sha("b"), sha("a")), sha(sha("a")))} and len(twins) == 3
    assert merkle.prove(spark.createDataFrame([], schema), ["doc_id"]).count() == 0
