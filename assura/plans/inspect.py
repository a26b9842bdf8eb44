"""Looking into the topics: which fields payloads really hold, and how the histories differ from the messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.functions import json_fields as J
from assura.functions.rounding import round_pct
from assura.operators import specs as S
from assura.operators.classify import MESSAGE_KEY, spread
from assura.session import materialize

JSON_TYPES = ("string", "integer", "fraction", "boolean", "null", "nested")


def json_type(value: Column) -> Column:
    """Type of a variant value; a number is an integer when its value is whole, however it is written."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    whole = F.when(kind.startswith("DECIMAL"), text.rlike(r"^-?\d+(\.0*)?$")).otherwise(F.abs(number).isin(float("inf")) | (number % 1 == 0))
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), "nested").when(whole, "integer").otherwise("fraction"))


def payload_field_profile(envelopes: DataFrame) -> DataFrame:
    """Each top-level key of each topic's payloads: how often it occurs, with which JSON types, and when.

    Messages are reduced to the names and types of their fields before copies are removed.
    """
    text = J.payload_text(F.col("value"))
    parsed = (spread(envelopes.select(*MESSAGE_KEY, "msg_timestamp", "value")).select(*MESSAGE_KEY, "msg_timestamp", F.when(J.utf8_ok(text), J.parse_object(text)).alias("o"))
              .where("o is not null"))
    entries = F.map_entries(F.try_variant_get("o", "$", "map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("kind")))
    messages = materialize(parsed.select(*MESSAGE_KEY, "msg_timestamp", F.array_sort(named).alias("fields")).distinct(), "payload-fields")
    totals = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("parsed"))
    plural = dict(zip(JSON_TYPES, ("strings", "integers", "fractions", "booleans", "nulls", "nested")))
    fields = messages.select("topic", "msg_timestamp", F.inline("fields")).groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("kind") == k).alias(name) for k, name in plural.items()],
        F.min("msg_timestamp").alias("first_seen"), F.max("msg_timestamp").alias("last_seen"))
    return fields.join(totals, "topic").select("topic", "field", "messages", round_pct(F.col("messages"), F.col("parsed")).alias("presence_pct"),
                                               *plural.values(), "first_seen", "last_seen")


def reconcile_histories(classified: DataFrame, histories: dict[str, DataFrame], specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> DataFrame:
    """Events that the topics and the histories disagree on, one row for each topic and event id.

    ``classified`` holds distinct messages with ``accepted``, ``msg_timestamp``
    and all stored columns.  An event is ``missing`` from its history,
    ``changed`` if any accepted copy differs from the stored row, or has
    ``no_message`` although it was stored since the topic's first message.
    """
    def compare(spec: S.EventSpec) -> DataFrame:
        mine = classified.where(F.col("topic") == F.lit(spec.topic))
        names = [f for f in spec.field_names if f != "event_id"]
        stored = histories[spec.history].select(F.col("event_id").alias("_id"), "ingested_at", *[F.col(f).alias(f"_{f}") for f in names])
        copies = mine.where("accepted").select("event_id", *names).join(stored, F.col("event_id") == F.col("_id"), "full")
        differs = [F.coalesce(F.bool_or(~F.col(f).eqNullSafe(F.col(f"_{f}"))), F.lit(False)).alias(f) for f in names]
        events = copies.groupBy(F.coalesce("event_id", "_id").alias("event_id")).agg(
            F.count("event_id").alias("messages"), F.count("_id").alias("rows"), F.max("ingested_at").alias("ingested_at"), *differs)
        changed = F.concat_ws(", ", *[F.when(F.col(f), F.lit(f)) for f in names])
        since = mine.agg(F.min("msg_timestamp").alias("t")).first()["t"]
        kind = (F.when(F.col("rows") == 0, "missing").when((F.col("messages") > 0) & (changed != ""), "changed")
                .when((F.col("messages") == 0) & (F.col("ingested_at") >= F.lit(since).cast("timestamp")), "no_message"))
        return events.select(F.lit(spec.topic).alias("topic"), "event_id", kind.alias("discrepancy"), "messages",
                             F.when(kind == "changed", changed).alias("changed_fields")).where("discrepancy is not null")
    return reduce(DataFrame.unionByName, [compare(spec) for spec in specs])
