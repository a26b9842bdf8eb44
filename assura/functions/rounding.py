"""Exact rounding helpers.

Reports divide integers and round half away from zero on the exact
quotient, the way a SQL ``numeric`` division followed by ``ROUND`` does.
Spark's ``avg`` works in doubles and its decimal ``round`` can round
twice, so the quotient is formed with integer arithmetic instead.

The claim loss ratio follows a different rule: the ratio is an IEEE
double and is rounded to four places on that double's exact binary
value, ties to even.  :func:`round4_binary_half_even` reproduces it with
an error-free product (Dekker's split), so no Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"


def exact_int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integers, exactly.

    ``a - a mod b`` is a multiple of ``b``, so the decimal division is exact.
    """
    a = a.cast(DEC)
    b = b.cast(DEC)
    return ((a - F.pmod(a, b)) / b).cast(DEC)


def scaled_quotient(num: Column, den: Column, places: int) -> Column:
    """``num / den`` times ``10**places``, rounded half away from zero.

    Returned as decimal(38,0); null when ``den`` is 0 or null.
    """
    scale = 10 ** places
    n = num.cast(DEC)
    d = den.cast(DEC)
    an = F.abs(n)
    ad = F.abs(d)
    q = exact_int_div(an * F.lit(2 * scale) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d.isNotNull() & (d != 0), signed)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    # Exact decimal division by 10**places, then one correctly rounded cast.
    scaled = scaled_quotient(num, den, places).cast(f"decimal(38,{places})") / F.lit(10 ** places)
    return scaled.cast("double")


def round_pct(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero, as a double; null when den is 0."""
    return round_ratio(num.cast(DEC) * F.lit(100), den, places)


def round4_binary_half_even(x: Column) -> Column:
    """Ten-thousandths of double ``x`` rounded on its exact value, ties to even.

    ``p = 10000 * x`` is rounded; ``e`` recovers the rounding error exactly
    (Dekker split of ``x`` into 26-bit halves), so ``p + e`` equals the exact
    product.  Only when ``p`` lands on a half does the error decide the
    direction.  Returns a long count of ten-thousandths.
    """
    p = x * F.lit(10000.0)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    e = (hi * F.lit(10000.0) - p) + (x - hi) * F.lit(10000.0)
    frac = p - F.floor(p).cast("double")
    at_half = frac == F.lit(0.5)
    rounded = (
        F.when(at_half & (e > 0), F.ceil(p).cast("double"))
        .when(at_half & (e < 0), F.floor(p).cast("double"))
        .otherwise(F.rint(p))
    )
    return rounded.cast("long")
