"""Ingest, streaming, replay and upkeep jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assura import jobs
from assura.operators import specs as S
from assura.plans.ingest_job import ingest_batch, run_backlog
from assura.plans.maintain import replay_dead_letters
from assura.session import work_dir
from assura.sources.store import DEAD_LETTER, MESSAGE_LOG, EventStore
from assura.sources.tables import table_path

ENVELOPE_DDL = "topic string, partition int, offset long, key binary, value binary, msg_timestamp timestamp"


def _premium(event_id, amount=12000, **kw):
    event = {"event_id": event_id, "event_type": "PREMIUM_DUE", "event_timestamp": 1717200000000,
             "policy_number": "PN-1", "customer_id": "C-1", "due_date": "2024-06-01", "payment_date": None,
             "amount": amount, "payment_method": "AUTO_DEBIT", "days_overdue": 0}
    event.update(kw)
    return json.dumps(event).encode()


@pytest.fixture(scope="module")
def batch_status(spark, sf001):
    """Per-message status of one batch ingest of the sf0.01 envelopes."""
    return {(r.topic, r.partition, r.offset): r for r in jobs.ingest_batch(spark, sf001).collect()}


def _empty_store(spark, label):
    return EventStore(spark, work_dir(spark, label))


def test_first_accepted_copy_is_stored_once(spark):
    # Made-up messages: a re-send with a changed amount, a byte-identical repeat, an invalid copy first.
    rows = [
        ("premium_events", 0, 10, None, _premium("m1", 0), None),        # rejected copy (rule) comes first
        ("premium_events", 0, 11, None, _premium("m1", 100), None),      # first accepted copy
        ("premium_events", 1, 3, None, _premium("m1", 101), None),       # re-sent, changed
        ("premium_events", 0, 12, None, _premium("m2"), None),
        ("premium_events", 0, 12, None, _premium("m2"), None),           # byte-identical repeat
        ("policy_events", 0, 1, None, b"{not json", None),
    ]
    store = _empty_store(spark, "t-first-copy")
    envelopes = spark.createDataFrame(rows, ENVELOPE_DDL)
    status = {(r.topic, r.partition, r.offset): r for r in ingest_batch(store, envelopes, 0).collect()}
    assert len(status) == 5
    assert status[("premium_events", 0, 10)].stage == "rules"
    assert status[("premium_events", 0, 11)].stored and not status[("premium_events", 1, 3)].stored
    assert status[("premium_events", 0, 12)].stored
    assert status[("policy_events", 0, 1)].stage == "parse"
    stored = {r.event_id: r.amount for r in store.table("premium_history").collect()}
    assert stored == {"m1": 100, "m2": 12000}
    assert store.table(DEAD_LETTER).count() == 2
    # A second run over the same input adds nothing anywhere.
    again = {(r.topic, r.partition, r.offset) for r in ingest_batch(store, envelopes, 1).collect()}
    assert again == set()
    assert store.table("premium_history").count() == 2
    assert store.table(DEAD_LETTER).count() == 2


def test_batch_ingest_counts_and_idempotence(spark, sf001, batch_status):
    distinct = spark.read.parquet(table_path(sf001, "event_envelopes")).select("topic", "partition", "offset") \
        .distinct().count()
    assert len(batch_status) == distinct
    assert all(r.status in ("accepted", "rejected") for r in batch_status.values())
    assert not any(r.stored and r.status != "accepted" for r in batch_status.values())
    stored_ids = sum(1 for r in batch_status.values() if r.stored)
    accepted_new = jobs.new_events_anti_join(spark, sf001).count()
    assert stored_ids == accepted_new


def _split_by_time(spark, folder, parts):
    """Write the envelope table as ``parts`` files ordered by msg_timestamp, for a multi-batch stream."""
    table = pq.read_table(table_path(folder, "event_envelopes")).sort_by("msg_timestamp")
    out = tempfile.mkdtemp(prefix="run-stream-src-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(out, f"part-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def test_replay_after_stop_adds_nothing_twice(spark, sf001, batch_status):
    out = jobs.stream_replay_safe(spark, sf001).collect()
    keys = [(r.target, r.topic, r.partition, r.offset) for r in out]
    assert len(keys) == len(set(keys))
    hist = [(r.target, r.event_id) for r in out if r.target != "dead_letter"]
    assert len(hist) == len(set(hist))
    stored = {k for k, r in batch_status.items() if r.stored}
    assert {(r.topic, r.partition, r.offset) for r in out if r.target != "dead_letter"} == stored
    rejected = {k for k, r in batch_status.items() if r.status == "rejected"}
    assert {(r.topic, r.partition, r.offset) for r in out if r.target == "dead_letter"} == rejected


def test_published_messages_decode_back_to_stored_rows(spark, sf001):
    from assura.plans.ingest import classified_messages
    published = jobs.publish_events(spark, sf001)
    envelopes = published.select("topic", F.lit(0).alias("partition"),
                                 F.monotonically_increasing_id().alias("offset"),
                                 F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                 F.lit(None).cast("timestamp").alias("msg_timestamp"))
    decoded = classified_messages(envelopes)
    assert decoded.where(~F.col("accepted") & (F.col("stage") != "storage")).count() == 0
    policies = spark.read.parquet(table_path(sf001, "policy_history"))
    back = decoded.where(F.col("kind") == "policy").select(*S.POLICY.field_names)
    original = policies.where(F.col("event_type").isin(*S.POLICY_TYPES)).select(*S.POLICY.field_names)
    assert back.exceptAll(original).count() == 0


def test_status_merge_and_summary_refresh_equal_full_recomputation(spark, sf001):
    from assura.plans import reports as R
    merged = jobs.policy_status_merge(spark, sf001)
    refreshed = jobs.customer_360_refresh(spark, sf001)
    store = jobs._ingested(spark, sf001, "t-extended")
    policy = store.table("policy_history")
    full_status = R.policy_status_snapshot(policy)
    assert merged.exceptAll(full_status).count() == 0 and full_status.exceptAll(merged).count() == 0
    full = R.customer_360(policy, store.table("claim_history"), store.table("premium_history"))
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_stopped_refresh_counts_nothing_twice(spark, monkeypatch):
    """Made-up events: a customer with a policy and a claim files one more claim and misses a payment."""
    from assura.plans.maintain import event_counts, refresh_customer_summary, status_rows
    from assura.plans.reports import customer_360
    from assura.sources.tables import HISTORY_SCHEMAS
    from assura.sources.versioned import VersionedTable

    def rows(name, *events):
        schema = HISTORY_SCHEMAS[name]
        return spark.createDataFrame([tuple(e.get(f.name) for f in schema) for e in events], schema)
    first = {"event_id": "1", "event_timestamp": dt.datetime(2024, 1, 1), "policy_number": "P", "customer_id": "C"}
    policies = rows("policy_history", first | {"event_type": "POLICY_ISSUED", "coverage_amount": 9, "annual_premium": 1})
    claims, premiums = rows("claim_history", first | {"event_type": "CLAIM_SUBMITTED"}), rows("premium_history")
    root = work_dir(spark, "t-refresh")
    summary, counts = VersionedTable(spark, f"{root}/summary"), VersionedTable(spark, f"{root}/counts")
    summary.write(customer_360(policies, claims, premiums), 0)
    counts.write(event_counts(claims, premiums), 0)
    new = {"policy": policies.limit(0), "claim": claims, "premium": rows("premium_history", first | {"is_lapse_risk": True})}
    status = status_rows(policies)
    with monkeypatch.context() as stopped:
        stopped.setattr(summary, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_customer_summary(summary, counts, status, status, new)
    found = refresh_customer_summary(summary, counts, status, status, new).collect()
    assert [(r.customer_id, r.total_coverage, r.claim_count, r.lapse_risk_count) for r in found] == [("C", 9, 2, 1)]


def test_dead_letter_replay_stores_once(spark, sf001):
    from assura.plans.maintain import replay_dead_letters
    store = jobs.new_store(spark, sf001, "t-dlq")
    log = spark.read.parquet(table_path(sf001, "dead_letter_log"))
    first = replay_dead_letters(store, log, 0)
    assert first.count() == log.select("dlq_partition", "dlq_offset").distinct().count()
    stored = first.where("stored").count()
    second = replay_dead_letters(store, log, 1)
    assert second.where("stored").count() == 0
    assert sum(store.appended(s.history).count() for s in S.DEFAULT_SPECS) == stored


def test_archive_twice_adds_nothing(spark, sf001):
    from assura.plans.maintain import archive_envelopes
    root = work_dir(spark, "t-archive")
    env = spark.read.parquet(table_path(sf001, "event_envelopes"))
    archive_envelopes(env, root)
    n = spark.read.parquet(root).count()
    archive_envelopes(env, root)
    assert spark.read.parquet(root).count() == n == env.select("topic", "partition", "offset").distinct().count()


def test_jdbc_tables_hold_histories_and_stored_events_once(spark, sf0001):
    got = jobs.jdbc_sink(spark, sf0001)
    store = jobs.new_store(spark, sf0001, "jdbc-want")
    run_backlog(spark, spark.read.parquet(table_path(sf0001, "event_envelopes")), store)
    want = None
    for spec in S.DEFAULT_SPECS:
        rows = spark.read.parquet(table_path(sf0001, spec.history)).select("event_id", "event_type", "event_timestamp").unionByName(
            store.appended(spec.history).select("event_id", "event_type", "event_timestamp")).select(F.lit(spec.kind).alias("target"), "*")
        want = rows if want is None else want.unionByName(rows)
    got, want = ([tuple(r) for r in df.collect()] for df in (got, want))
    assert got and sorted(got) == sorted(want)


def test_stage_views_write_no_payloads(spark, sf0001):
    for view in (jobs.json_decode, jobs.topic_route, jobs.policy_schema_check, jobs.claim_rules, jobs.storage_validation, jobs.storage_projection,
                 jobs.accept_reject_split, jobs.claim_loss_ratio, jobs.premium_lapse_risk, jobs.dedup_event_id, jobs.ingest_counts):
        written = spark.read.parquet(*view(spark, sf0001).inputFiles()).columns
        assert "value" not in written and len(written) <= 13, view.__name__


def test_first_copy_of_an_event_id_is_the_lowest_position(spark, sf0001):
    from assura.plans.ingest import classified_messages
    rows = classified_messages(spark.read.parquet(table_path(sf0001, "event_envelopes"))).where("accepted").collect()
    want = {}
    for r in rows:
        want[r.topic, r.event_id] = min(want.get((r.topic, r.event_id), (r.partition, r.offset)), (r.partition, r.offset))
    got = {(r.topic, r.event_id): (r.partition, r.offset) for r in jobs.dedup_event_id(spark, sf0001).collect()}
    assert got == want


def test_streaming_reports_equal_batch_reports(spark, sf001):
    for stream_job, batch_job in [(jobs.stream_daily_new_policies, jobs.daily_new_policies),
                                  (jobs.stream_monthly_claim_analysis, jobs.monthly_claim_analysis),
                                  (jobs.stream_premium_collection_rate, jobs.premium_collection_rate)]:
        got = stream_job(spark, sf001)
        want = batch_job(spark, sf001).select(*got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reject_monitor_matches_batch_counts(spark, sf001):
    from assura.functions.rounding import round_pct
    from assura.plans.ingest import classified_messages
    got = jobs.stream_reject_monitor(spark, sf001)
    c = classified_messages(spark.read.parquet(table_path(sf001, "event_envelopes")))
    w = F.window("msg_timestamp", "1 hour").start
    totals = c.groupBy(w.alias("window_start"), "topic").agg(F.count(F.lit(1)).alias("n"))
    rejects = c.where(~F.col("accepted")).groupBy(w.alias("window_start"), "topic", "stage") \
        .agg(F.count(F.lit(1)).alias("rejected"))
    want = rejects.join(totals, ["window_start", "topic"]).select(
        "window_start", "topic", "stage", "rejected", round_pct(F.col("rejected"), F.col("n")).alias("share_pct"))
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _outputs(store):
    stored = {(s.history, r.event_id) for s in S.DEFAULT_SPECS for r in store.appended(s.history).collect()}
    return stored, sorted((r.original_topic, r.partition, r.offset) for r in store.appended(DEAD_LETTER).collect())


def _messages(spark, *offsets):
    """Made-up messages of all topics: one good premium event and one broken policy payload per offset."""
    rows = [("premium_events", 0, n, None, _premium(f"e{n}"), None) for n in offsets]
    return spark.createDataFrame(rows + [("policy_events", 0, n, None, b"{broken", None) for n in offsets], ENVELOPE_DDL)


def test_backlogs_and_replays_in_one_store_keep_everything(spark):
    store = _empty_store(spark, "t-two-backlogs")
    run_backlog(spark, _messages(spark, 1), store)
    run_backlog(spark, _messages(spark, 1, 2), store)
    log = spark.createDataFrame([("premium_events", "db_write_error: made up", _premium("dead").decode(), 0, 1, None)],
                                "original_topic string, reason string, raw string, dlq_partition int, dlq_offset long, dlq_timestamp timestamp")
    replay_dead_letters(store, log, "0")
    stored, dead = _outputs(store)
    assert stored == {("premium_history", e) for e in ("e1", "e2", "dead")}
    assert dead == [("policy_events", 0, 1), ("policy_events", 0, 2)]


@pytest.mark.parametrize("same_name", [True, False])
def test_stop_between_writes_is_finished_by_the_next_run(spark, same_name):
    store = _empty_store(spark, "t-stop")

    def stop(table, batch_id):
        if table == "premium_history":
            raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        ingest_batch(store, _messages(spark, 1, 2), "first", after_write=stop)
    assert store.appended("premium_history").count() == 2
    assert store.appended(DEAD_LETTER).count() == 0 and store.appended(MESSAGE_LOG).count() == 0
    if same_name:
        ingest_batch(store, _messages(spark, 1, 2), "first")
    else:
        run_backlog(spark, _messages(spark, 2, 3), store)
        ingest_batch(store, _messages(spark, 1), "again")
    offsets = (1, 2) if same_name else (1, 2, 3)
    assert _outputs(store) == ({("premium_history", f"e{n}") for n in offsets}, [("policy_events", 0, n) for n in offsets])


def test_repeated_batches_are_not_written_again(spark):
    """A restarted stream repeats its last batch; a stop during that must not cost stored events."""
    store = _empty_store(spark, "t-repeat")
    first = ingest_batch(store, _messages(spark, 1, 2), "stream-0").collect()

    def stop(table, batch_id):
        raise RuntimeError("a committed batch was written again")

    assert sorted(map(str, ingest_batch(store, _messages(spark, 1, 2), "stream-0", after_write=stop).collect())) == sorted(map(str, first))
    run_backlog(spark, _messages(spark, 1, 2), store)
    assert _outputs(store) == ({("premium_history", "e1"), ("premium_history", "e2")}, [("policy_events", 0, 1), ("policy_events", 0, 2)])


def test_only_unseen_messages_are_decoded(spark, monkeypatch):
    from assura.operators import classify as C
    store, decoded, real = _empty_store(spark, "t-unseen"), [], C.classify
    run_backlog(spark, _messages(spark, 1, 2, 3), store)
    monkeypatch.setattr(C, "classify", lambda messages, specs: decoded.append(messages.count()) or real(messages, specs))
    run_backlog(spark, _messages(spark, 1, 2, 3), store)
    run_backlog(spark, _messages(spark, 2, 3, 4), store)
    assert decoded == [0, 2]
    assert _outputs(store) == ({("premium_history", f"e{n}") for n in (1, 2, 3, 4)}, [("policy_events", 0, n) for n in (1, 2, 3, 4)])


def test_open_batch_keeps_its_messages_once(spark):
    """Beside the messages, the records of a stopped batch have only the keys of repeated events."""
    store = _empty_store(spark, "t-records")
    again = spark.createDataFrame([("premium_events", 0, 9, None, _premium("e1"), None)], ENVELOPE_DDL)

    def stop(table, batch_id):
        raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        ingest_batch(store, _messages(spark, 1, 2).union(again), "first", after_write=stop)
    records = {name: spark.read.parquet(f"{store.work_dir('first')}/{name}") for name in os.listdir(store.work_dir("first").removeprefix("file:"))}
    assert [name for name, rows in records.items() if "event_id" in rows.columns] == ["classified"]
    assert [tuple(r) for name, rows in records.items() if name != "classified" for r in rows.collect()] == [("premium_events", 0, 9)]
    status = ingest_batch(store, again, "first")
    assert {(r.topic, r.offset) for r in status.where("stored").collect()} == {("premium_events", 1), ("premium_events", 2)} and status.count() == 5


def _dead_letter_log(spark, *event_ids):
    """Made-up dead letters, each with a good premium event, at the same positions."""
    rows = [("premium_events", "db_write_error: made up", _premium(e).decode(), 0, n, None) for n, e in enumerate(event_ids)]
    return spark.createDataFrame(rows, "original_topic string, reason string, raw string, dlq_partition int, dlq_offset long, dlq_timestamp timestamp")


def test_replays_of_different_logs_keep_all_events(spark):
    store = _empty_store(spark, "t-replays")
    assert replay_dead_letters(store, _dead_letter_log(spark, "a", "b")).where("stored").count() == 2
    assert replay_dead_letters(store, _dead_letter_log(spark, "c", "b")).where("stored").count() == 1
    assert replay_dead_letters(store, _dead_letter_log(spark, "a", "b")).where("stored").count() == 0
    assert {r.event_id for r in store.appended("premium_history").collect()} == {"a", "b", "c"}


def test_runs_over_one_store_keep_the_origin_of_each_event(spark, sf0001):
    """Against dictionaries: each run adds the accepted event ids that its topic lacks."""
    from assura.plans.ingest import classified_messages
    from assura.plans.maintain import dead_letter_envelopes
    want = {(s.topic, r.event_id): ("start", r[s.amount_field]) for s in S.DEFAULT_SPECS for r in spark.read.parquet(table_path(sf0001, s.history)).collect()}
    topics = {s.topic: s for s in S.DEFAULT_SPECS}
    rows = classified_messages(spark.read.parquet(table_path(sf0001, "event_envelopes"))).where("accepted").collect()
    dead = classified_messages(dead_letter_envelopes(spark.read.parquet(table_path(sf0001, "dead_letter_log")))).where("accepted").collect()
    place = lambda r: (r.partition, r.offset)
    for run, some in (("first", sorted((r for r in rows if r.msg_timestamp.year < 2025 or r.msg_timestamp.month < 7 and r.msg_timestamp.year == 2025), key=place)),
                      ("replay", sorted(dead, key=lambda r: (r.msg_timestamp, place(r)))), ("second", sorted(rows, key=place))):
        for r in some:
            want.setdefault((r.topic, r.event_id), (run, r[topics[r.topic].amount_field]))
    found = jobs.store_across_runs(spark, sf0001).collect()
    assert {(r.topic, r.event_id): (r.origin, r.amount) for r in found} == want and len(found) == len(want)
    assert {"first", "second"} <= {r.origin for r in found}


def test_no_payload_is_shuffled(spark, sf0001):
    """With as many input files as cores, copies are brought together without their payloads."""
    source = work_dir(spark, "t-many-files")
    spark.read.parquet(table_path(sf0001, "event_envelopes")).repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(source)
    from assura.plans.ingest import classified_messages
    plan = classified_messages(spark.read.parquet(source), columns=["accepted", "stage"], materialize=False)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("value#" in line for line in exchanges) and "RoundRobin" not in plan


def test_reject_monitor_counts_late_messages(spark):
    from datetime import datetime
    from assura.streaming.monitor import run_reject_monitor
    source = work_dir(spark, "t-late")
    for offset, day in enumerate((20, 21, 28, 2)):
        rows = [("policy_events", 0, offset, None, b"{broken", datetime(2024, 6, day, 10))]
        spark.createDataFrame(rows, ENVELOPE_DDL).coalesce(1).write.mode("append").parquet(source)
    out = work_dir(spark, "t-monitor")
    found = run_reject_monitor(spark, source, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=1)
    assert found.agg(F.sum("rejected")).first()[0] == 4


def test_numbers_are_no_strings_and_large_exponents_are_integers(spark):
    store = _empty_store(spark, "t-types")
    number = _premium("n1").replace(b'"C-1"', b"1e999")
    large = _premium("n2").replace(b"12000", b"9.21e18")
    envelopes = spark.createDataFrame([("premium_events", 0, n, None, v, None) for n, v in enumerate((number, large))], ENVELOPE_DDL)
    run_backlog(spark, envelopes, store)
    assert [(r.event_id, r.amount) for r in store.table("premium_history").collect()] == [("n2", 9_210_000_000_000_000_000)]


def test_cohorts_after_the_horizon_have_no_months(spark):
    from datetime import datetime
    from assura.plans.analytics import policy_cohort_retention
    rows = [("P1", "POLICY_ISSUED", datetime(2025, 11, 5)), ("P2", "POLICY_ISSUED", datetime(2026, 3, 5))]
    found = policy_cohort_retention(spark.createDataFrame(rows, "policy_number string, event_type string, event_timestamp timestamp"))
    assert sorted(r.months_since for r in found.collect()) == [0, 1]
