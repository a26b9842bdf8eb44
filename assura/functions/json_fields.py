"""JSON payload decoding and field coercion on Spark's Variant type.

Everything here is a built-in Column expression, so decoding stays on the
JVM inside generated code and never ships rows to Python.

Parsing rules (one JSON object per payload):

* the bytes must be valid UTF-8 and the text one JSON object, optionally
  surrounded by JSON white space, with nothing after it;
* standard syntax only: double quotes, no ``NaN``;
* a repeated key keeps its last value (``spark.sql.variant.allowDuplicateKeys``).

``try_parse_json`` stops after the first complete document, so the text is
wrapped as ``[payload, h]`` where ``h`` is a 64-bit hash of the payload; the
parse counts only if the array has exactly those two elements and the
second is ``h``.  Trailing text either breaks the array or changes its shape.

Field coercion follows lax typed-record rules.  Each field is looked up
once and rendered back to its JSON token (``to_json``), and the token
decides:

* a string field accepts only a JSON string (empty included);
* an integer field accepts a JSON integer of any size, a whole-valued
  number (``12.0``, ``1e3``), a string holding an integer optionally
  followed by a zero fraction (``"12"``, ``"12.0"``; surrounding white
  space is ignored), and ``true``/``false`` as 1/0.  Fractions, null,
  other strings, arrays and objects fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, then an opening brace: the payload is an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
# JSON number tokens written without an exponent, whole-valued.
_PLAIN_WHOLE = r"^-?[0-9]+(\.0+)?$"
# JSON number tokens with an exponent (doubles).
_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"
# A JSON string token holding an integer with an optional zero fraction.
_QUOTED_INT = r'^"\s*[+-]?[0-9]+(\.0*)?\s*"$'
_INT_LEAD = r'^"?\s*([+-]?[0-9]+)'


def payload_text(value: Column) -> Column:
    """The payload bytes read as a string (no validation)."""
    return value.cast("string")


def utf8_ok(text: Column) -> Column:
    """True when the text is valid UTF-8; null for a null payload."""
    return F.is_valid_utf8(text)


def parse_object(text: Column) -> Column:
    """Variant of the payload object, or null when it is not exactly one object."""
    h = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), h.cast("string"), F.lit("]")))
    whole = (
        wrapped.isNotNull()
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == h)
        & text.rlike(_OBJECT_START)
    )
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def field_token(obj: Column, name: str) -> Column:
    """JSON token of a top-level key (``"abc"``, ``12``, ``null``, ...); SQL null when missing."""
    return F.to_json(F.try_variant_get(obj, f"$.{name}", "variant"))


def field_string(obj: Column, name: str) -> Column:
    """Value of a top-level key read as a string (meaningful when the token is a JSON string)."""
    return F.try_variant_get(obj, f"$.{name}", "string")


@dataclass(frozen=True)
class Coerced:
    """A coerced field: ``ok`` says the field passed, ``value`` its typed value.

    For integer fields ``value`` is a long (null when the integer lies
    outside the 64-bit range) and ``approx`` is the same number as a
    double, always set when ``ok``; rule thresholds compare against
    ``approx``, which is exact in sign and for small magnitudes.
    """

    ok: Column
    value: Column
    approx: Column | None = None


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def coerce_string(token: str, text: str, nullable: bool = False, optional: bool = False) -> Coerced:
    """Coerce a string field given the column names of its token and its value, which is null unless a JSON string.

    A ``nullable`` field may be JSON null, an ``optional`` one may be missing.
    """
    is_str = f"{text} IS NOT NULL"
    ok = f"({is_str} OR {token} = 'null')" if nullable else is_str
    if optional:
        ok = f"({ok} OR {token} IS NULL)"
    return Coerced(F.expr(f"coalesce({ok}, false)"), F.expr(f"CASE WHEN {is_str} THEN {text} END"))


def coerce_integer(token: str) -> Coerced:
    """Coerce an integer field given the column name of its JSON token.

    Fast path: ``to_json`` renders JSON integers as plain digits, which
    ``try_cast`` reads exactly (it rejects fractions and exponents).  Built
    as SQL text so that a field costs three expressions, not dozens of
    Column calls.
    """
    t = token
    fast = f"try_cast({t} AS BIGINT)"
    dbl = f"try_cast({t} AS DOUBLE)"
    is_bool = f"{t} IN ('true', 'false')"
    quoted = f"{t} RLIKE {sql_literal(_QUOTED_INT)}"
    plain = f"{t} RLIKE {sql_literal(_PLAIN_WHOLE)}"
    expo_whole = f"({t} RLIKE {sql_literal(_EXPONENT)} AND {dbl} % 1.0 = 0.0)"
    lead = f"regexp_extract({t}, {sql_literal(_INT_LEAD)}, 1)"
    ok = (f"coalesce(CASE WHEN {fast} IS NOT NULL THEN true WHEN {is_bool} OR {quoted} OR {plain} THEN true "
          f"WHEN {expo_whole} THEN true ELSE false END, false)")
    value = (f"CASE WHEN NOT {ok} THEN NULL WHEN {fast} IS NOT NULL THEN {fast} "
             f"WHEN {is_bool} THEN CASE WHEN {t} = 'true' THEN 1L ELSE 0L END "
             f"WHEN {quoted} OR {plain} THEN try_cast({lead} AS BIGINT) "
             f"WHEN {dbl} >= -9223372036854775808D AND {dbl} < 9223372036854775808D THEN cast({dbl} AS BIGINT) END")
    approx = (f"CASE WHEN NOT {ok} THEN NULL WHEN {fast} IS NOT NULL THEN cast({fast} AS DOUBLE) "
              f"WHEN {is_bool} THEN CASE WHEN {t} = 'true' THEN 1.0D ELSE 0.0D END "
              f"WHEN {quoted} OR {plain} THEN try_cast({lead} AS DOUBLE) ELSE {dbl} END")
    return Coerced(F.expr(ok), F.expr(value), F.expr(approx))


# Stored-type bounds.
EPOCH_MS_MIN = -62135596800000   # 0001-01-01T00:00:00Z
EPOCH_MS_MAX = 253402300799999   # 9999-12-31T23:59:59.999Z
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def in_range(value: Column, lo: int, hi: int) -> Column:
    """True when a coerced integer lies in [lo, hi]; false when null (beyond 64 bits)."""
    return F.coalesce(value.between(F.lit(lo), F.lit(hi)), F.lit(False))


def strict_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` string naming a real calendar day (year 1 or later), else null."""
    shaped = text.rlike(_DATE_TEXT) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
