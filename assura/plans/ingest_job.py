"""Running an ingest batch against an :class:`~assura.sources.store.EventStore`.

One batch (a whole backlog, or one streaming micro-batch) goes through:

1. drop messages the message log already holds (a repeat that arrives in
   a later batch counts once), comparing keys only; decode and classify the
   others, collapse copies, and persist them (Parquet, below the store
   root); only rejected messages keep their payload;
2. find first copies and anti-join the histories → which events are new;
3. persist the keys of the other accepted messages, the repeats.  They are
   few as a rule, so that the messages themselves are neither moved nor
   written again to mark them.  Every later write reads the same frozen rows
   and keys, so a restart after a partial write rewrites identical files;
4. write the history parts and the dead letters, each as this batch's
   folder, as concurrent jobs;
5. write the message log, which commits the batch.  A batch that is
   committed is never written again, however often it is repeated.

Batch names are never used for other messages: a stream's batches carry its
checkpoint's id, and every run over a backlog or over dead letters gets a name
of its own.  A run first finishes batches that an earlier run classified but
did not commit.

The two "already seen?" checks are semi-joins from the big stored side to
the batch's keys, then an anti-join against those few hits, so the batch
is never sorted against the whole history when Spark can broadcast the
batch keys (sized by ``spark.sql.autoBroadcastJoinThreshold``).  Of the message
log only files whose offsets overlap the batch's are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.operators import specs as S
from assura.operators.classify import MESSAGE_KEY, classify_distinct
from assura.plans import ingest as P
from assura.session import wide_projection_settings
from assura.sources.store import DEAD_LETTER, DEAD_LETTERS, MESSAGE_LOG, TOPICS, EventStore, Feed, is_complete


def _unseen(envelopes: DataFrame, log: DataFrame, path: str) -> DataFrame | None:
    """Keys of the messages that ``log`` does not hold; None if it holds none of these offsets.

    They are written to ``path``: Spark then knows how few they are before it plans the decoding.
    """
    low, high = envelopes.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return None
    seen = log.where(F.col("offset").between(low, high)).select(*MESSAGE_KEY)
    if seen.isEmpty():
        return None
    keys = envelopes.select(*MESSAGE_KEY)
    keys.join(seen, MESSAGE_KEY, "left_anti").distinct().write.mode("overwrite").parquet(path)
    return envelopes.sparkSession.read.schema(keys.schema).parquet(path)


def _stored_columns(specs: tuple[S.EventSpec, ...]) -> list[str]:
    return list(dict.fromkeys(c for spec in specs for c in spec.stored_columns))


def classify_batch(store: EventStore, envelopes: DataFrame | None, batch_id: str, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS,
                   feed: Feed = TOPICS) -> DataFrame:
    """Step 1: the persisted batch of distinct messages; complete records are reused and need no ``envelopes``."""
    work = store.work_dir(batch_id, feed)
    path = f"{work}/classified"
    if not is_complete(store.spark, path):
        rejected_payload = F.when(~F.col("accepted"), F.col("value")).alias("value")
        unseen = _unseen(envelopes, store.table(MESSAGE_LOG), f"{work}/unseen") if feed is TOPICS else None
        with wide_projection_settings(store.spark):
            messages = classify_distinct(envelopes, specs, ["msg_timestamp", "kind", "accepted", "stage", "reason", rejected_payload, *_stored_columns(specs)],
                                         unseen)
            messages.withColumn("ingested_at", F.current_timestamp()).write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


def flag_batch(store: EventStore, envelopes: DataFrame | None, batch_id: str, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS,
               feed: Feed = TOPICS) -> DataFrame:
    """Steps 1-3: the persisted batch with its classification and ``stored``.

    A rerun finds complete records and reuses them; it needs no ``envelopes``.
    """
    spark = store.spark
    repeats_path = f"{store.work_dir(batch_id, feed)}/repeats"
    classified = classify_batch(store, envelopes, batch_id, specs, feed)
    for spec in specs:
        store.schemas.setdefault(spec.history, classified.select(*spec.stored_columns, "ingested_at").schema)
    keys = classified.where(F.col("accepted")).select(*MESSAGE_KEY)
    if not is_complete(spark, repeats_path):
        wanted = classified.where(F.col("accepted")).select("event_id")
        held = {spec.history: store.table(spec.history, exclude_batch=batch_id).select("event_id").join(wanted, "event_id", "left_semi") for spec in specs}
        first = P.first_copies(classified) if feed is TOPICS else P.earliest_copies(classified)
        new = first.join(P.stored_event_ids(held, specs), ["topic", "event_id"], "left_anti")
        keys.join(new, MESSAGE_KEY, "left_anti").write.mode("overwrite").parquet(repeats_path)
    repeats = spark.read.schema(keys.schema).parquet(repeats_path).withColumn("_repeat", F.lit(True))
    return (classified.join(repeats, MESSAGE_KEY, "left")
            .withColumn("stored", F.col("accepted") & F.col("_repeat").isNull()).drop("_repeat"))


def _write_outputs(store: EventStore, flagged: DataFrame, batch_id: str, specs: tuple[S.EventSpec, ...], feed: Feed,
                   after_write: Callable[[str, str], None] | None) -> None:
    outputs = {spec.history: (flagged.where(F.col("stored") & (F.col("kind") == F.lit(spec.kind)))
                              .select(*spec.stored_columns, "ingested_at")) for spec in specs}
    if feed is TOPICS:
        outputs[DEAD_LETTER] = P.dead_letters(flagged)
    log = P.ingest_status(flagged, "event_id")
    if after_write is None:
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            for done in [pool.submit(store.write_batch, table, rows, batch_id) for table, rows in outputs.items()]:
                done.result()
        store.write_batch(feed.log, log, batch_id)
        return
    for table, rows in (outputs | {feed.log: log}).items():
        store.write_batch(table, rows, batch_id)
        after_write(table, batch_id)


def finish_open_batches(store: EventStore, specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS) -> None:
    """Write all outputs of batches that a stopped run left without a log."""
    for feed in (TOPICS, DEAD_LETTERS):
        for name in store.open_batches(feed):
            _write_outputs(store, flag_batch(store, None, name, specs, feed), name, specs, feed, None)


def ingest_batch(store: EventStore, envelopes: DataFrame, batch_id: str,
                 specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS,
                 after_write: Callable[[str, str], None] | None = None, feed: Feed = TOPICS) -> DataFrame:
    """Ingest ``envelopes`` as batch ``batch_id`` and return its per-message status.

    Use a name again only to repeat the same messages; once it is committed
    that writes nothing.  With ``after_write(table, batch_id)`` the tables are
    written one after another, and it is called after each.
    """
    if not store.is_committed(batch_id, feed):
        own = not is_complete(store.spark, f"{store.work_dir(batch_id, feed)}/classified")
        _write_outputs(store, flag_batch(store, envelopes, batch_id, specs, feed), batch_id, specs, feed, after_write)
        if own:
            store.drop_work(batch_id, feed)
    return store.batch(feed.log, batch_id).drop("event_id")


def run_backlog(spark: SparkSession, envelopes: DataFrame, store: EventStore,
                specs: tuple[S.EventSpec, ...] = S.DEFAULT_SPECS, run: str = "backlog", feed: Feed = TOPICS) -> DataFrame:
    """Ingest all ``envelopes`` as one batch with a name of its own; the store remembers ``run`` as the rows' origin."""
    finish_open_batches(store, specs)
    return ingest_batch(store, envelopes, f"{run}-{uuid.uuid4().hex}", specs, feed=feed)
