"""Exactness of the rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from assura.functions.rounding import round4_binary_half_even, round_ratio, scaled_quotient


def test_loss_ratio_matches_python_round_on_every_twenty_thousandth(spark):
    df = spark.range(1, 20001).select(F.col("id").alias("k"),
                                      round4_binary_half_even(F.col("id") / F.lit(20000.0)).alias("u"))
    got = {r.k: r.u for r in df.collect()}
    bad = [k for k in range(1, 20001) if got[k] != int(round(round(k / 20000, 4) * 10000))]
    assert not bad, bad[:10]


def test_loss_ratio_matches_python_round_on_small_fractions(spark):
    pairs = [(a, b) for b in range(1, 160) for a in range(0, 3 * b)]
    df = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", round4_binary_half_even(F.col("a") / F.col("b")).alias("u"))
    bad = [(r.a, r.b) for r in df.collect() if r.u != int(round(round(r.a / r.b, 4) * 10000))]
    assert not bad, bad[:10]


def _half_away(n: int, d: int, places: int) -> decimal.Decimal:
    q = decimal.Decimal(n) / decimal.Decimal(d)
    return q.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def test_scaled_quotient_rounds_half_away_from_zero(spark):
    cases = [(n, d) for n in range(-60, 61) for d in (-7, -3, 1, 2, 3, 4, 6, 7, 8, 16, 40)]
    cases += [(10000, 20001), (250001, 2), (5, 2), (-5, 2), (10 ** 17, 3)]
    df = spark.createDataFrame(cases, "n long, d long").select(
        "n", "d", scaled_quotient(F.col("n"), F.col("d"), 2).alias("q"), round_ratio(F.col("n"), F.col("d"), 2).alias("r"))
    for r in df.collect():
        want = _half_away(r.n, r.d, 2)
        assert decimal.Decimal(r.q) == want * 100, (r.n, r.d, r.q, want)
        assert r.r == float(want), (r.n, r.d, r.r, want)


def test_scaled_quotient_is_null_on_zero_denominator(spark):
    row = spark.range(1).select(scaled_quotient(F.lit(5), F.lit(0), 2).alias("q")).first()
    assert row.q is None
