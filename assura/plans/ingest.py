"""Ingest plans: everything derived from classified envelope messages.

``classify`` (see :mod:`assura.operators.classify`) marks each distinct
message with its first failing stage.  This module turns that into the
per-stage views, first-copy deduplication, the anti-join against what the
histories already hold, and the typed rows each sink appends.

Shuffles, in order: one to collapse copies of a message after it is decoded
(the columns a job needs, no payloads), one on ``(topic, event_id)`` to find each event's first accepted copy
(a partially aggregated ``min``, so a hot event id costs one row per map
task), one for the anti-join against stored event ids, and a join back on
the unique message key (no skew possible there).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.operators import specs as S
from assura.operators.classify import MESSAGE_KEY, classify, classify_distinct, distinct_messages
from assura.session import materialize as materialize_frame
from assura.sources.store import EventStore


def classified_messages(envelopes: DataFrame, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS,
                        materialize: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Distinct messages with their classification, or their key and ``columns`` only.

    With ``materialize`` the result is written once below the shared
    checkpoint folder and read back.  Views that filter on derived columns (``accepted``,
    ``stage``) then read the frozen rows: the optimizer would otherwise
    push those filters back through every classification projection,
    inlining the whole decode into each predicate.
    """
    if columns is not None:
        classified = classify_distinct(envelopes, specs, columns)
    else:
        classified = classify(distinct_messages(envelopes), specs)
    if not materialize:
        return classified
    return materialize_frame(classified, "classified")


# ---- per-stage views -------------------------------------------------------

def json_decode(classified: DataFrame) -> DataFrame:
    return classified.select(*MESSAGE_KEY, "parsed",
                             F.when(~F.col("parsed"), F.col("reason")).alias("reason"))


def topic_route(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("parsed"))
            .select(*MESSAGE_KEY, F.col("kind").alias("contract"),
                    F.when(F.col("kind").isNull(), F.col("reason")).alias("reason")))


def schema_check(classified: DataFrame, spec: S.EventSpec) -> DataFrame:
    mine = classified.where(F.col("parsed") & (F.col("kind") == F.lit(spec.kind)))
    return mine.select(*MESSAGE_KEY, F.col("schema_errors").alias("errors"),
                       F.when(F.col("schema_errors") > 0, F.col("reason")).alias("reason"))


def business_rules(classified: DataFrame, spec: S.EventSpec) -> DataFrame:
    mine = classified.where(F.col("parsed") & (F.col("kind") == F.lit(spec.kind)) & (F.col("schema_errors") == 0))
    return mine.select(*MESSAGE_KEY, F.col("rule_failures").alias("failures"),
                       F.col("rule_reason").alias("reason"))


def storage_validation(classified: DataFrame) -> DataFrame:
    ok = F.col("parsed") & F.col("kind").isNotNull() & (F.col("schema_errors") == 0) & (F.col("rule_failures") == 0)
    return classified.where(ok).select(*MESSAGE_KEY, F.col("storage_reason").alias("reason"))


def accept_reject_split(classified: DataFrame) -> DataFrame:
    return classified.select(*MESSAGE_KEY, "accepted", "stage")


def storage_projection(classified: DataFrame) -> DataFrame:
    """Accepted messages in stored types: timestamps, dates, 32-bit day counts."""
    kind = F.col("kind")
    date_a = F.when(kind == "policy", F.col("policy_start_date")).when(kind == "premium", F.col("due_date"))
    date_b = F.when(kind == "policy", F.col("policy_end_date")).when(kind == "premium", F.col("payment_date"))
    day_count = F.when(kind == "claim", F.col("days_to_process")).when(kind == "premium", F.col("days_overdue"))
    return classified.where(F.col("accepted")).select(
        *MESSAGE_KEY, "event_id", "event_timestamp",
        date_a.alias("date_a"), date_b.alias("date_b"), day_count.cast("int").alias("day_count"))


def claim_loss_ratio(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("accepted") & (F.col("kind") == "claim"))
            .select(*MESSAGE_KEY, "event_id", "loss_ratio"))


def premium_lapse_risk(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("accepted") & (F.col("kind") == "premium"))
            .select(*MESSAGE_KEY, "event_id", "is_lapse_risk"))


def ingest_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("topic").agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))


# ---- deduplication ----------------------------------------------------------

def amount_column(specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS):
    expr = None
    for spec in specs:
        if spec.amount_field is None:
            continue
        cond = F.col("kind") == F.lit(spec.kind)
        value = F.col(spec.amount_field).cast("long")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("long")


#: More than any offset; partition and offset as one number allow a hash aggregate, a struct does not.
OFFSETS = 10 ** 19


def position() -> Column:
    """Partition and offset as one decimal number with the same order."""
    return F.col("partition").cast("decimal(10,0)") * F.expr(f"{OFFSETS}BD") + F.col("offset").cast("decimal(19,0)")


def earliest_copies(classified: DataFrame) -> DataFrame:
    """Per ``(topic, event_id)`` of accepted messages, the position of the one that arrived first."""
    return (classified.where(F.col("accepted")).groupBy("topic", "event_id")
            .agg(F.min(F.struct("msg_timestamp", "partition", "offset")).alias("_first"))
            .select("topic", "event_id", "_first.partition", "_first.offset"))


def first_copies(classified: DataFrame) -> DataFrame:
    """Per ``(topic, event_id)`` of accepted messages, the lowest ``(partition, offset)``."""
    accepted = classified.where(F.col("accepted")).select("topic", "event_id", "partition", "offset")
    return (accepted.groupBy("topic", "event_id")
            .agg(F.min(position()).alias("_first"))
            .select("topic", "event_id", F.expr(f"_first div {OFFSETS}BD").cast("int").alias("partition"),
                    (F.col("_first") % F.expr(f"{OFFSETS}BD")).cast("long").alias("offset")))


def dedup_event_id(classified: DataFrame, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    first = first_copies(classified)
    amounts = classified.where(F.col("accepted")).select(*MESSAGE_KEY, amount_column(specs).alias("amount"))
    return first.join(amounts, MESSAGE_KEY, "inner").select("topic", "event_id", "partition", "offset", "amount")


def stored_event_ids(histories: dict[str, DataFrame], specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """``(topic, event_id)`` already held by each spec's history table."""
    out = None
    for spec in specs:
        hist = histories.get(spec.history)
        if hist is None:
            continue
        part = hist.select(F.lit(spec.topic).alias("topic"), "event_id")
        out = part if out is None else out.unionByName(part)
    return out


def new_event_ids(classified: DataFrame, histories: dict[str, DataFrame],
                  specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Accepted ``(topic, event_id)`` that the topic's history does not hold yet."""
    accepted = classified.where(F.col("accepted")).select("topic", "event_id").distinct()
    stored = stored_event_ids(histories, specs)
    return accepted if stored is None else accepted.join(stored, ["topic", "event_id"], "left_anti")


def with_stored_flag(classified: DataFrame, histories: dict[str, DataFrame],
                     specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Adds ``stored``: accepted, first copy of its event id, and not yet in the history."""
    first = first_copies(classified)
    stored = stored_event_ids(histories, specs)
    if stored is not None:
        first = first.join(stored, ["topic", "event_id"], "left_anti")
    marks = first.select(*MESSAGE_KEY, F.lit(True).alias("stored"))
    return (classified.join(marks, MESSAGE_KEY, "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))


def ingest_status(flagged: DataFrame, *more: str) -> DataFrame:
    return flagged.select(
        *MESSAGE_KEY,
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "stage", "reason", "stored", *more)


def history_rows(flagged: DataFrame, spec: S.EventSpec) -> DataFrame:
    """The typed rows a spec's history receives (without ``ingested_at``)."""
    return (flagged.where(F.col("stored") & (F.col("kind") == F.lit(spec.kind)))
            .select(*[F.col(c) for c in spec.stored_columns]))


def origins(store: EventStore, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Every event in the histories of ``store``: its topic, id, the run that added it and its amount."""
    parts = [store.with_origin(s.history).select(F.lit(s.topic).alias("topic"), "event_id", "origin", F.col(s.amount_field).alias("amount")) for s in specs]
    return reduce(DataFrame.unionByName, parts)


def dead_letters(flagged: DataFrame) -> DataFrame:
    """Rejected messages with their reason and lossy-decoded payload text."""
    return (flagged.where(~F.col("accepted"))
            .select(F.col("topic").alias("original_topic"), "partition", "offset", "reason",
                    F.make_valid_utf8(F.col("value").cast("string")).alias("raw")))


# ---- envelope audits --------------------------------------------------------

def envelope_scan(envelopes: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """Envelopes of the subscribed topics, one row per message, bytes untouched."""
    return distinct_messages(envelopes.where(F.col("topic").isin(*topics))).select(
        "topic", "partition", "offset", "key", "value", "msg_timestamp")


def envelope_duplicate_audit(classified: DataFrame) -> DataFrame:
    """Event ids seen in two or more messages of a topic: replays versus re-sends.

    ``value`` may hold digests in place of the payloads, which are only told apart.
    """
    rows = classified.where(F.col("payload_event_id").isNotNull())
    agg = rows.groupBy("topic", F.col("payload_event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_payloads"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "topic", "event_id", "copies", "distinct_payloads",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))
