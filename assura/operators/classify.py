"""Classify envelope messages: decode, route, schema check, rules, storage check.

Each message passes five stages in order and the first failure decides:

``parse``    the payload is one UTF-8 JSON object (``json_parse_error: ...``)
``topic``    the topic names a known event spec (``unknown_topic: <topic>``)
``schema``   every field is present with an acceptable JSON type
             (``schema_validation: <n> error(s)``)
``rules``    the spec's business rules (``business_validation: a; b``)
``storage``  coerced values fit the stored column types
             (``storage_validation: field, field``)

The classification is a few narrow projections: no shuffle, no Python.
Every distinct field name of all specs is looked up and coerced once per
message; per-spec expressions (error counts, rules, storage checks) are
small and read those shared columns.  Every expression is non-throwing
under ANSI mode (``try_*`` functions and range guards), so one bad message
cannot fail a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.functions import json_fields as J
from assura.operators import specs as S

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "msg_timestamp"]
MESSAGE_KEY = ["topic", "partition", "offset"]

STAGES = ("parse", "topic", "schema", "rules", "storage")

PARSE_EMPTY = "json_parse_error: empty payload"
PARSE_UTF8 = "json_parse_error: payload is not valid UTF-8"
PARSE_SHAPE = "json_parse_error: payload is not exactly one JSON object"


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message ``(topic, partition, offset)``.

    Rows sharing a position are byte-identical copies (an archive
    overlap), so a plain ``distinct`` over the envelope columns removes
    them.  That is a hash aggregate with map-side partial deduplication;
    keeping "any one row per key" instead (``dropDuplicates`` on the key)
    would need ``first()`` over the binary payload, which Spark can only
    run as a sort-based aggregate over the whole feed.
    """
    return envelopes.select(*ENVELOPE_COLUMNS).distinct()


def spread(envelopes: DataFrame) -> DataFrame:
    """Deal envelopes over all cores where the input has fewer partitions than that.

    Decoding is the costly part.  A large feed has partitions enough and is decoded where it is read.
    """
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    return envelopes if envelopes.rdd.getNumPartitions() >= cores else envelopes.repartition(cores)


def classify_distinct(envelopes: DataFrame, specs: tuple[S.EventSpec, ...], columns: list, wanted: DataFrame | None = None) -> DataFrame:
    """Each message's key and the given ``columns`` of its classification, once.

    With ``wanted``, message keys, other messages are dropped before they are decoded.

    Messages are decoded first and copies removed after: copies are
    byte-identical, so their results are too, and the shuffle that brings
    them together carries these columns instead of payloads.
    """
    messages = spread(envelopes.select(*ENVELOPE_COLUMNS))
    if wanted is not None:
        messages = messages.join(wanted, MESSAGE_KEY, "left_semi")
    return classify(messages, specs).select(*MESSAGE_KEY, *columns).distinct()


def _stored_types(specs: tuple[S.EventSpec, ...]) -> dict[str, str]:
    stored: dict[str, str] = {}
    for spec in specs:
        cols = [(f.name, f.stored) for f in spec.fields] + [(e.name, e.stored) for e in spec.enrichments]
        for name, typ in cols:
            if stored.setdefault(name, typ) != typ:
                raise ValueError(f"column {name!r} is stored as {stored[name]} and {typ} by different specs")
    return stored


def _spark_type(stored: str) -> str:
    return {S.TEXT: "string", S.DATE: "date", S.EPOCH_MS: "timestamp",
            S.INT32: "int", S.INT64: "bigint"}.get(stored, stored)


def _kind_key(kind: str) -> str:
    return {S.INTEGER: "i", S.NULLABLE_STRING: "n", S.OPTIONAL_STRING: "o"}.get(kind, "s")


def _cols(f: S.Field) -> tuple[str, str, str]:
    k = _kind_key(f.kind)
    return f"_ok_{k}_{f.name}", f"_v_{k}_{f.name}", f"_n_{k}_{f.name}"


_VALUES_CACHE: dict[int, S.FieldValues] = {}


def _values(spec: S.EventSpec) -> S.FieldValues:
    cached = _VALUES_CACHE.get(id(spec))
    if cached is not None and cached.spec is spec:
        return cached
    texts, nums, exacts = {}, {}, {}
    for f in spec.fields:
        _, v, n = _cols(f)
        if f.kind == S.INTEGER:
            nums[f.name], exacts[f.name] = F.col(n), F.col(v)
        else:
            texts[f.name] = F.col(v)
    values = S.FieldValues(texts, nums, exacts)
    values.spec = spec
    _VALUES_CACHE[id(spec)] = values
    return values


def _storage_checks(spec: S.EventSpec, v: S.FieldValues) -> list[tuple[str, Column]]:
    """(field name, fails) pairs in payload order, enrichments last."""
    checks = []
    for f in spec.fields:
        if f.stored == S.EPOCH_MS:
            checks.append((f.name, ~J.in_range(v.exact(f.name), J.EPOCH_MS_MIN, J.EPOCH_MS_MAX)))
        elif f.stored == S.INT32:
            checks.append((f.name, ~J.in_range(v.exact(f.name), J.INT32_MIN, J.INT32_MAX)))
        elif f.stored == S.INT64 and f.kind == S.INTEGER:
            checks.append((f.name, v.exact(f.name).isNull()))
        elif f.stored == S.DATE:
            text = v.text(f.name)
            checks.append((f.name, text.isNotNull() & J.strict_date(text).isNull()))
    for e in spec.enrichments:
        if e.storable is not None:
            checks.append((e.name, ~e.storable(v)))
    return checks


def _stored_value(f: S.Field, v: S.FieldValues) -> Column:
    if f.stored == S.EPOCH_MS:
        ok = J.in_range(v.exact(f.name), J.EPOCH_MS_MIN, J.EPOCH_MS_MAX)
        return F.when(ok, F.timestamp_millis(v.exact(f.name)))
    if f.stored == S.INT32:
        return F.when(J.in_range(v.exact(f.name), J.INT32_MIN, J.INT32_MAX), v.exact(f.name).cast("int"))
    if f.stored == S.INT64 and f.kind == S.INTEGER:
        return v.exact(f.name)
    if f.stored == S.DATE:
        return J.strict_date(v.text(f.name))
    return v.text(f.name)


def _by_kind(specs, build, default=None) -> Column:
    """``CASE kind WHEN spec.kind THEN build(spec) ... END``."""
    out = F.lit(default) if default is not None else None
    expr = None
    for spec in specs:
        value = build(spec)
        cond = F.col("kind") == F.lit(spec.kind)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None)
    return expr.otherwise(out) if out is not None else expr


class _Steps:
    """Records the column lists of successive selects."""

    def __init__(self):
        self.steps: list[tuple] = []

    def select(self, *cols) -> "_Steps":
        self.steps.append(cols)
        return self


_STEPS_CACHE: dict[tuple, tuple] = {}


def classify(messages: DataFrame, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Classify distinct messages.

    Returns the envelope columns plus ``kind`` (spec kind or null),
    ``parsed``, ``schema_errors``, ``rule_failures``, ``rule_reason``,
    ``storage_reason``, ``stage``, ``reason``, ``accepted`` and every stored
    column of every spec (null where it does not apply to the row's kind).

    The column expressions are built once per spec tuple and session and
    reused, so classifying each streaming micro-batch costs only analysis.

    Filter on the derived columns (``accepted``, ``stage``, ...) only after
    materialising the result (see
    :func:`assura.plans.ingest.classified_messages`): the optimizer would
    otherwise push such filters back through every projection, inlining
    the whole decode into the predicate.
    """
    key = (id(messages.sparkSession.sparkContext), *[id(s) for s in specs])
    cached = _STEPS_CACHE.get(key)
    if cached is None or cached[0] is not specs:
        cached = (specs, _build_steps(specs))
        _STEPS_CACHE[key] = cached
    df = messages
    for cols in cached[1]:
        df = df.select(*cols)
    return df


def _build_steps(specs: tuple[S.EventSpec, ...]) -> list[tuple]:
    stored_types = _stored_types(specs)
    all_fields: dict[tuple[str, str], S.Field] = {}
    for spec in specs:
        for f in spec.fields:
            all_fields.setdefault((f.name, _kind_key(f.kind)), f)
    names = sorted({f.name for f in all_fields.values()})

    # Few, wide projections: every DataFrame step re-analyses the plan, so
    # the classifier is assembled in five selects.
    text = J.payload_text(F.col("value"))
    kind = None
    for spec in specs:
        cond = F.col("topic") == F.lit(spec.topic)
        kind = F.when(cond, F.lit(spec.kind)) if kind is None else kind.when(cond, F.lit(spec.kind))
    df = _Steps().select(*ENVELOPE_COLUMNS, kind.alias("kind"), J.utf8_ok(text).alias("_utf8"))
    df = df.select("*", F.when(F.col("_utf8"), J.parse_object(text)).alias("_obj"))

    # One pass over the object: cast it to a struct of sub-variants holding
    # every field name any spec uses, then render each field the row's kind
    # needs as its JSON token (string fields also as their string value).
    struct_type = "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"
    df = df.select("*", F.try_variant_get(F.col("_obj"), "$", struct_type).alias("_fields"))
    users = {n: [s.kind for s in specs if n in s.field_names] for n in names}
    tokens = []
    for n in names:
        sub = f"_fields.`{n}`"
        needed = "kind IN (" + ", ".join(J.sql_literal(k) for k in users[n]) + ")"
        tokens.append(F.expr(f"CASE WHEN {needed} THEN to_json({sub}) END").alias(f"_tok_{n}"))
        if any(k != "i" for (nm, k) in all_fields if nm == n):
            tokens.append(F.expr(f"CASE WHEN {needed} AND schema_of_variant({sub}) = 'STRING' THEN try_variant_get({sub}, '$', 'string') END")
                          .alias(f"_str_{n}"))
    # The event id of any parsed object, whatever its topic (for audits).
    eid = F.try_variant_get(F.col("_obj"), "$.event_id", "variant")
    payload_event_id = F.when(F.schema_of_variant(eid) == "STRING", F.try_variant_get(eid, "$", "string"))
    df = df.select(*ENVELOPE_COLUMNS, "_utf8", "_obj", "kind", *tokens,
                   payload_event_id.alias("payload_event_id"))

    # Coerce each (field, kind) once.
    coerced = []
    for (name, _), f in sorted(all_fields.items()):
        ok, v, n = _cols(f)
        tok = f"`_tok_{name}`"
        if f.kind == S.INTEGER:
            c = J.coerce_integer(tok)
            coerced += [c.ok.alias(ok), c.value.alias(v), c.approx.alias(n)]
        else:
            c = J.coerce_string(tok, f"`_str_{name}`", nullable=f.kind in (S.NULLABLE_STRING, S.OPTIONAL_STRING),
                                optional=f.kind == S.OPTIONAL_STRING)
            coerced += [c.ok.alias(ok), c.value.alias(v)]
    keep = ENVELOPE_COLUMNS + ["_utf8", "_obj", "kind", "payload_event_id"]
    df = df.select(*keep, *coerced)

    # Per-spec error counts, rule failures and reasons, storage reasons.
    def errors_of(spec):
        return sum((F.when(F.col(_cols(f)[0]), 0).otherwise(1) for f in spec.fields), F.lit(0))

    flag_cache: dict[str, list] = {}

    def rule_flags(spec):
        if spec.kind not in flag_cache:
            v = _values(spec)
            flag_cache[spec.kind] = [(F.coalesce(r.fails(v), F.lit(False)), r.message(v)) for r in spec.rules]
        return flag_cache[spec.kind]

    def failures_of(spec):
        return sum((F.when(flag, 1).otherwise(0) for flag, _ in rule_flags(spec)), F.lit(0))

    def rule_reason_of(spec):
        flags = rule_flags(spec)
        if not flags:
            return F.lit(None).cast("string")
        return F.concat(F.lit("business_validation: "),
                        F.concat_ws("; ", *[F.when(flag, msg) for flag, msg in flags]))

    def storage_reason_of(spec):
        checks = [(name, F.coalesce(fails, F.lit(False))) for name, fails in _storage_checks(spec, _values(spec))]
        if not checks:
            return F.lit(None).cast("string")
        any_fail = checks[0][1]
        for _, flag in checks[1:]:
            any_fail = any_fail | flag
        return F.when(any_fail, F.concat(F.lit("storage_validation: "),
                                         F.concat_ws(", ", *[F.when(flag, F.lit(name)) for name, flag in checks])))

    errors = _by_kind(specs, errors_of)
    failures = F.when(errors == 0, _by_kind(specs, failures_of))
    df = df.select("*", errors.alias("_errors"), failures.alias("_failures"),
                   F.when(failures > 0, _by_kind(specs, rule_reason_of)).alias("_rule_reason"),
                   F.when(failures == 0, _by_kind(specs, storage_reason_of)).alias("_storage_reason"))

    parsed = F.col("_obj").isNotNull()
    stage = (
        F.when(~parsed, F.lit("parse"))
        .when(F.col("kind").isNull(), F.lit("topic"))
        .when(F.col("_errors") > 0, F.lit("schema"))
        .when(F.col("_failures") > 0, F.lit("rules"))
        .when(F.col("_storage_reason").isNotNull(), F.lit("storage"))
    )
    parse_reason = (
        F.when(F.col("value").isNull(), F.lit(PARSE_EMPTY))
        .when(~F.col("_utf8"), F.lit(PARSE_UTF8))
        .otherwise(F.lit(PARSE_SHAPE))
    )
    reason = (
        F.when(~parsed, parse_reason)
        .when(F.col("kind").isNull(), F.concat(F.lit("unknown_topic: "), F.col("topic")))
        .when(F.col("_errors") > 0,
              F.concat(F.lit("schema_validation: "), F.col("_errors").cast("string"), F.lit(" error(s)")))
        .when(F.col("_failures") > 0, F.col("_rule_reason"))
        .otherwise(F.col("_storage_reason"))
    )

    # Stored values: a payload field's stored form depends only on its
    # coerced columns, so it is built once; enrichments are per spec.
    stored_cols = []
    for name, typ in stored_types.items():
        users = [s for s in specs if name in s.stored_columns]
        field_defs = [f for s in users for f in s.fields if f.name == name]
        if field_defs:
            f = field_defs[0]
            value = _stored_value(f, _values(next(s for s in users if f in s.fields)))
            in_use = F.col("kind").isin(*[s.kind for s in users])
            stored_cols.append(F.when(in_use, value).cast(_spark_type(typ)).alias(name))
        else:
            def build(spec, name=name):
                e = next(e for e in spec.enrichments if e.name == name)
                return e.compute(_values(spec))
            stored_cols.append(_by_kind(users, build).cast(_spark_type(typ)).alias(name))

    out = [F.col(c) for c in ENVELOPE_COLUMNS] + [
        F.col("kind"),
        parsed.alias("parsed"),
        F.col("payload_event_id"),
        F.when(parsed, F.col("_errors")).cast("int").alias("schema_errors"),
        F.when(parsed, F.col("_failures")).cast("int").alias("rule_failures"),
        F.col("_rule_reason").alias("rule_reason"),
        F.col("_storage_reason").alias("storage_reason"),
        stage.alias("stage"),
        reason.alias("reason"),
        stage.isNull().alias("accepted"),
    ] + stored_cols
    return df.select(*out).steps


def typed_events(classified: DataFrame, spec: S.EventSpec) -> DataFrame:
    """Accepted messages of one spec, as stored rows plus their position."""
    cols = [F.col(c) for c in spec.stored_columns]
    return (classified.where((F.col("kind") == F.lit(spec.kind)) & F.col("accepted"))
            .select("topic", "partition", "offset", *cols))
