"""New payload fields for histories that are already stored.

Producers agree on a new optional field while years of events are stored
without it, and part of those events' messages are still on the topics.
:func:`extend_histories` builds a store with the field beside the old one:
the stored events are written again with the field filled in from their
messages, then messages that bring new events are ingested under the extended
contract.  All other columns of stored events stay as they are, so queries on
them give the same answers on both stores, and the old one can serve until
readers have moved.

Messages are decoded once, for both steps.  Each step is skipped where its
result is complete, so a stopped run can be repeated, and a finished one
changes nothing when repeated.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assura.operators import specs as S
from assura.operators.classify import MESSAGE_KEY
from assura.plans.ingest import first_copies
from assura.plans.ingest_job import classify_batch, ingest_batch
from assura.sources.store import EventStore, is_complete

BATCH = "payload-fields"


def with_fields(specs: tuple[S.EventSpec, ...], fields: tuple[str, ...]) -> tuple[S.EventSpec, ...]:
    """``specs`` that also take the given text fields, which may be missing or null."""
    taken = {name for spec in specs for name in [*spec.stored_columns, "ingested_at"]} & set(fields)
    if taken:
        raise ValueError(f"already stored: {', '.join(sorted(taken))}")
    return tuple(replace(spec, fields=spec.fields + tuple(S.Field(f, S.OPTIONAL_STRING, S.TEXT) for f in fields)) for spec in specs)


def first_values(classified: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Topic, event id and ``fields`` of each event's first accepted message, where that one has any of them."""
    filled = classified.where(F.col("accepted") & reduce(or_, [F.col(f).isNotNull() for f in fields]))
    return filled.select(*MESSAGE_KEY, "event_id", *fields).join(first_copies(classified), [*MESSAGE_KEY, "event_id"], "left_semi")


def extend_histories(store: EventStore, envelopes: DataFrame, fields: tuple[str, ...], root: str,
                     specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> EventStore:
    """A store at ``root`` that holds the events of ``store`` and of ``envelopes`` with the new ``fields``.

    A stored event gets the values of its accepted message with the lowest
    partition and offset, and nulls if no message is left.  Dead letters of
    ``store`` are not taken over; messages that are still there are judged anew.
    """
    extended = with_fields(specs, fields)
    schemas = {s.history: T.StructType(store.schemas[s.history].fields + [T.StructField(f, T.StringType()) for f in fields]) for s in specs}
    target = EventStore(store.spark, root, {s.history: f"{root}/_filled/{s.history}" for s in specs}, schemas)
    if target.is_committed(BATCH):
        return target
    values = first_values(classify_batch(target, envelopes, BATCH, extended), fields)
    for spec in specs:
        if not is_complete(store.spark, target.base[spec.history]):
            mine = values.where(F.col("topic") == F.lit(spec.topic)).select("event_id", *fields)
            store.table(spec.history).join(mine, "event_id", "left").write.mode("overwrite").parquet(target.base[spec.history])
    ingest_batch(target, envelopes, BATCH, extended)
    return target
