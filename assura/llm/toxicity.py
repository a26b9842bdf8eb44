"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label; all other text is unlabelled and
holds some toxic texts too.  The risk of calling toxic text clean is taken
from the positives, and the risk on clean text from the unlabelled texts less
what the class prior says the toxic ones among them add.  Where that estimate
falls below zero, the step undoes the overfitting instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.llm.staging import drawn_texts, fingerprint
from assura.llm.text_batches import distinct_words, text_slices

FEATURES = 1 << 18


def word_features(texts: pa.Array):
    """For slices of ``texts``: the hashed distinct words of all rows one after the other, and row ends."""
    for part in text_slices(texts):
        words, at, ends = distinct_words(pc.split_pattern_regex(pc.utf8_lower(part), r"[^\p{L}\p{N}]+"))
        hashed = np.fromiter((xxhash.xxh32_intdigest(w) % FEATURES for w in words), np.int64, len(words))
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        pairs = np.unique(row * FEATURES + hashed[at])
        yield pairs % FEATURES, np.searchsorted(pairs, (np.arange(len(ends)) + 1) * FEATURES)


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]]).astype(np.int64)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        found = [sigmoid(row_sums(self.weights[at], ends) + self.bias) for at, ends in word_features(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    def column(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get the score of a text without words."""
        return F.arrow_udf(self.score, "double")(text)


class Sample:
    """Feature lists of a set of texts, from which random rows can be drawn."""

    def __init__(self, rows: list[np.ndarray]):
        self.rows = rows

    def draw(self, rng: np.random.Generator, n: int) -> tuple[np.ndarray, np.ndarray]:
        some = [self.rows[i] for i in rng.integers(0, len(self.rows), n)]
        return np.concatenate(some), np.cumsum([len(r) for r in some])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, balance: float = 0.5, steps: int = 1000,
        batch: int = 256, least_texts: int = 10, rate: float = 0.02, decay: float = 1e-3, seed: int = 5) -> ToxicityModel:
    """Minimise the non-negative risk of a linear model over word presence with Adam.

    ``prior`` is the share of toxic texts among the unlabelled; in the risk
    they weigh ``balance`` instead, as toxic texts are rare.  Words in fewer
    than ``least_texts`` of the positive texts get no weight.
    """
    seen = np.bincount(np.concatenate(positive), minlength=FEATURES)
    used = np.flatnonzero(seen >= min(least_texts, max(1, len(positive) // 10)))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    samples = [Sample([at[at >= 0] for at in (place[r] for r in rows)]) for rows in (positive, unlabelled)]
    rng = np.random.default_rng(seed)
    theta = np.zeros(len(used) + 1)
    theta[-1] = np.log(balance / (1 - balance))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    clean = (1 - balance) / (1 - prior)
    for step in range(1, steps + 1):
        drawn = [s.draw(rng, n) for s, n in zip(samples, (batch, 4 * batch))]
        score_p, score_u = (sigmoid(row_sums(theta[at], ends) + theta[-1]) for at, ends in drawn)
        loss_p, loss_u = (-np.log1p(-np.minimum(s, 1 - 1e-12)).mean() for s in (score_p, score_u))
        slope_p, slope_u = -clean * prior * score_p / len(score_p), clean * score_u / len(score_u)
        if loss_u - prior * loss_p >= 0:
            slope_p = slope_p - balance * (1 - score_p) / len(score_p)
        else:
            slope_p, slope_u = -slope_p, -slope_u
        slope = decay * theta
        slope[-1] = slope_p.sum() + slope_u.sum()
        for (at, ends), by_row in zip(drawn, (slope_p, slope_u)):
            slope[:-1] += np.bincount(at, np.repeat(by_row, np.diff(ends, prepend=0)), len(used))
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[used] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def featured(texts: pa.Array) -> pa.Array:
    rows = [part for at, ends in word_features(texts) for part in np.split(at.astype(np.int32), ends[:-1])] if len(texts) else []
    return pa.array(rows, pa.list_(pa.int32()))


def train(labelled: DataFrame, most_positive: int = 5000, most_unlabelled: int = 20_000, text_col: str = "text",
          toxic_col: str = "toxic", hash_col: str | None = None) -> ToxicityModel:
    """Fit a model on rows with a text and a label that is 1 for confirmed toxic, 0 for checked, null for unknown.

    The class prior is the share of 1 among the non-null labels; apart from
    that a 0 is never used.  About ``most_positive`` toxic rows and
    ``most_unlabelled`` of all rows, copies of a text in proportion, are read
    whole and reduced to word hashes.  Without a toxic row every score is 0.
    ``hash_col`` may name a column with the ``fingerprint`` of the text: taken
    before labels are joined, it spares that join the texts.
    """
    text_hash = F.col(hash_col) if hash_col else fingerprint(F.col(text_col))
    rows = labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).alias("toxic"), text_hash.alias("text_hash")).where("text is not null")
    n, checked, toxic = rows.agg(F.count(F.lit(1)), F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel(np.zeros(FEATURES), -40.0)
    features = F.arrow_udf(featured, "array<int>")

    def read(some: DataFrame, share: float) -> list[np.ndarray]:
        found = drawn_texts(some, F.lit(min(1.0, share)), texts=rows).select("text_hash", features("text").alias("f")).toArrow()
        found = found.sort_by("text_hash")["f"].combine_chunks()
        return np.split(found.values.to_numpy(), found.offsets.to_numpy()[1:-1]) if len(found) else []

    positive = read(rows.where("toxic = 1"), most_positive / toxic)
    unlabelled = read(rows, most_unlabelled / n)
    return fit(positive, unlabelled, min(0.9, toxic / checked))
