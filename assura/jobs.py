"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

The table folder holds one Parquet dataset per table
(``event_envelopes``, ``policy_history``, ``claim_history``,
``premium_history``, ``product_catalog``, ``dead_letter_log``).  Jobs
that write (ingest, sinks, archives, merges) write below the session's
``spark.checkpoint.dir`` in a fresh folder per run and return what they
wrote; the input folder is only read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.operators import specs as S
from assura.plans import analytics as A
from assura.plans import book as B
from assura.plans import ingest as P
from assura.plans import inspect as I
from assura.plans import reports as R
from assura.plans.ingest_job import ingest_batch as _run_ingest
from assura.session import configure, work_dir
from assura.sources.jdbc import JdbcTarget, deliver_from_store, deliver_missing, delivered_rows
from assura.sources.store import DEAD_LETTER, EventStore
from assura.sources.tables import Tables, table_path


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(configure(spark), root)


# ---- reports -----------------------------------------------------------------

def daily_new_policies(spark: SparkSession, root: str) -> DataFrame:
    """Issued policy volume by UTC day, product, product type and channel."""
    t = _tables(spark, root)
    return R.daily_new_policies(t.policy_history, t.product_catalog)


def policy_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each policy's current status from its latest event, ended policies included."""
    return R.policy_status_snapshot(_tables(spark, root).policy_history)


def monthly_claim_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Claim outcomes by UTC month and claim type."""
    return R.monthly_claim_analysis(_tables(spark, root).claim_history)


def premium_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Premium collection and arrears by UTC month."""
    return R.premium_collection_rate(_tables(spark, root).premium_history)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with an active policy: cover, premium, policy dates, claims, lapse risk, tier."""
    t = _tables(spark, root)
    return R.customer_360(t.policy_history, t.claim_history, t.premium_history)


def customer_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Submitted claim events per customer over all claim history."""
    return R.customer_claim_counts(_tables(spark, root).claim_history)


def customer_lapse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lapse-risk premium events per customer over all premium history."""
    return R.customer_lapse_counts(_tables(spark, root).premium_history)


def latest_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each policy's latest stored event."""
    return R.latest_policy(_tables(spark, root).policy_history)


def active_policies(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose latest event does not end them."""
    return R.active_policies(_tables(spark, root).policy_history)


def customer_tier(spark: SparkSession, root: str) -> DataFrame:
    """Tier of each customer with active policies, by total active annual premium."""
    return R.customer_tier(_tables(spark, root).policy_history)


def policy_product_join(spark: SparkSession, root: str) -> DataFrame:
    """Policy events with their catalog product type; unknown products drop out."""
    t = _tables(spark, root)
    return R.policy_product_join(t.policy_history, t.product_catalog)


def customer_claims_join(spark: SparkSession, root: str) -> DataFrame:
    """Active-policy customers with their submitted-claim count."""
    t = _tables(spark, root)
    return R.customer_claims_join(t.policy_history, t.claim_history)


def customer_premiums_join(spark: SparkSession, root: str) -> DataFrame:
    """Active-policy customers with their lapse-risk premium count."""
    t = _tables(spark, root)
    return R.customer_premiums_join(t.policy_history, t.premium_history)


def issued_policies(spark: SparkSession, root: str) -> DataFrame:
    """Stored policy events of type POLICY_ISSUED."""
    return R.issued_policies(_tables(spark, root).policy_history)


def policy_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Policies and their share by current status."""
    return R.policy_status_distribution(_tables(spark, root).policy_history)


# ---- analytics -------------------------------------------------------------

def claim_lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each claim's final status, key dates, amounts and days to payment."""
    return A.claim_lifecycle_summary(_tables(spark, root).claim_history)


def policy_lifecycle_duration(spark: SparkSession, root: str) -> DataFrame:
    """Ended policies with their days in force."""
    return A.policy_lifecycle_duration(_tables(spark, root).policy_history)


def agent_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and month: issued, renewed and ended events and issued premium."""
    return A.agent_monthly_performance(_tables(spark, root).policy_history)


def channel_product_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Issued premium per month, channel and product type, with its share of the month."""
    t = _tables(spark, root)
    return A.channel_product_monthly_mix(t.policy_history, t.product_catalog)


def loss_ratio_by_product_type(spark: SparkSession, root: str) -> DataFrame:
    """Approved versus submitted claim amounts by product type and claim type."""
    t = _tables(spark, root)
    return A.loss_ratio_by_product_type(t.claim_history, t.policy_history, t.product_catalog)


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims filed against policy numbers with no stored policy event."""
    t = _tables(spark, root)
    return A.orphan_claims(t.claim_history, t.policy_history)


def unknown_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Product codes used by policy events but missing from the catalog."""
    t = _tables(spark, root)
    return A.unknown_product_events(t.policy_history, t.product_catalog)


def customer_mismatch_events(spark: SparkSession, root: str) -> DataFrame:
    """Claim and premium events naming another customer than the policy's latest event."""
    t = _tables(spark, root)
    return A.customer_mismatch_events(t.policy_history, t.claim_history, t.premium_history)


def premium_overdue_aging(spark: SparkSession, root: str) -> DataFrame:
    """Premium events by month and overdue band, with the amount overdue."""
    return A.premium_overdue_aging(_tables(spark, root).premium_history)


def premium_arrears_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding instalments per customer and policy, for collections."""
    from assura.plans.followup import premium_arrears_by_customer as arrears
    return arrears(_tables(spark, root).premium_history)


def claim_fraud_signals(spark: SparkSession, root: str) -> DataFrame:
    """Claims of both loaders that deserve a second look, with the rule that fired."""
    from assura.plans.followup import claim_fraud_signals as signals
    t = _tables(spark, root)
    return signals(t.claim_history, t.read("branch_claims"), t.policy_history)


def event_type_contract(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored event's type is one its topic publishes."""
    t = _tables(spark, root)
    return A.event_type_contract(t.policy_history, t.claim_history, t.premium_history)


def event_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored event types outside their topic's published set, with volumes and sightings."""
    t = _tables(spark, root)
    return A.event_type_drift(t.policy_history, t.claim_history, t.premium_history)


def renewal_premium_change(spark: SparkSession, root: str) -> DataFrame:
    """Each renewal's premium against the premium at the policy's first issue."""
    return A.renewal_premium_change(_tables(spark, root).policy_history)


def premium_payment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Days from due date to payment by payment month and method."""
    return A.premium_payment_timeliness(_tables(spark, root).premium_history)


def top_customers_by_premium(spark: SparkSession, root: str) -> DataFrame:
    """The 20 customers with the most collected premium."""
    return A.top_customers_by_premium(_tables(spark, root).premium_history)


def policy_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per issue-month cohort, policies not yet ended, month by month."""
    return A.policy_cohort_retention(_tables(spark, root).policy_history)


def customer_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's stored activity across the three histories."""
    t = _tables(spark, root)
    return A.customer_activity_summary(t.policy_history, t.claim_history, t.premium_history)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest lag by history and month, with events more than a day late."""
    t = _tables(spark, root)
    return A.late_arrival_report(t.policy_history, t.claim_history, t.premium_history)


def dead_letter_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters by original topic and rejection stage."""
    return A.dead_letter_reason_summary(_tables(spark, root).dead_letter_log)


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active customers per UTC day (exact on small days)."""
    t = _tables(spark, root)
    return A.approx_distinct_customers_daily(t.policy_history, t.claim_history, t.premium_history)


def approx_claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of submitted claim amounts."""
    return A.approx_claim_amount_quantiles(_tables(spark, root).claim_history)


def approx_ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ingest-lag percentiles per history, with exact counts and maximum."""
    t = _tables(spark, root)
    return A.approx_ingest_lag_percentiles(t.policy_history, t.claim_history, t.premium_history)


def monthly_in_force_book(spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                          last: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Policies in force at each month's end, with cover and premium, by product type."""
    t = _tables(spark, root)
    return B.monthly_in_force_book(t.policy_history, t.product_catalog, first, last)


def earned_loss_ratio(spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                      last: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Premium earned and claims paid by month and product type."""
    t = _tables(spark, root)
    return B.earned_loss_ratio(t.policy_history, t.claim_history, t.product_catalog, first, last)


def claim_reserve_estimate(spark: SparkSession, root: str, valuation: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Expected final claim payments and open reserve by the month in which claims began."""
    return B.claim_reserve_estimate(_tables(spark, root).claim_history, valuation)


def filtered_event_scan(spark: SparkSession, root: str, event_type: str | None = None,
                        product_code: str | None = None, channel: str | None = None,
                        customer_id: str | None = None, start: dt.datetime | None = None,
                        end: dt.datetime | None = None) -> DataFrame:
    """Policy events matching the given filters; ``[start, end)`` on event time."""
    return A.filtered_event_scan(_tables(spark, root).policy_history, event_type, product_code,
                                 channel, customer_id, start, end)


def lapse_risk_premium_scan(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lapse-risk premium events with event time in ``[start, end)``."""
    return A.lapse_risk_premium_scan(_tables(spark, root).premium_history, start, end)


def customer_event_lookup(spark: SparkSession, root: str, customer_id: str,
                          claim_type: str | None = None) -> DataFrame:
    """Every stored event of one customer, claims optionally narrowed by claim type."""
    t = _tables(spark, root)
    return A.customer_event_lookup(t.policy_history, t.claim_history, t.premium_history, customer_id, claim_type)


# ---- ingest views ------------------------------------------------------------

def _classified(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    return P.classified_messages(_tables(spark, root).envelopes, columns=list(columns))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message payload is one JSON object, with the parse reason."""
    return P.json_decode(_classified(spark, root, "parsed", "reason"))


def topic_route(spark: SparkSession, root: str) -> DataFrame:
    """The event contract chosen by topic for each parsed message."""
    return P.topic_route(_classified(spark, root, "parsed", "kind", "reason"))


def policy_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema errors of each parsed policy message."""
    return P.schema_check(_classified(spark, root, "parsed", "kind", "schema_errors", "reason"), S.POLICY)


def claim_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema errors of each parsed claim message."""
    return P.schema_check(_classified(spark, root, "parsed", "kind", "schema_errors", "reason"), S.CLAIM)


def premium_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema errors of each parsed premium message."""
    return P.schema_check(_classified(spark, root, "parsed", "kind", "schema_errors", "reason"), S.PREMIUM)


def policy_rules(spark: SparkSession, root: str) -> DataFrame:
    """Business-rule failures of each schema-valid policy message."""
    return P.business_rules(_classified(spark, root, "parsed", "kind", "schema_errors", "rule_failures", "rule_reason"), S.POLICY)


def claim_rules(spark: SparkSession, root: str) -> DataFrame:
    """Business-rule failures of each schema-valid claim message."""
    return P.business_rules(_classified(spark, root, "parsed", "kind", "schema_errors", "rule_failures", "rule_reason"), S.CLAIM)


def premium_rules(spark: SparkSession, root: str) -> DataFrame:
    """Business-rule failures of each schema-valid premium message."""
    return P.business_rules(_classified(spark, root, "parsed", "kind", "schema_errors", "rule_failures", "rule_reason"), S.PREMIUM)


def storage_validation(spark: SparkSession, root: str) -> DataFrame:
    """Fields of rule-valid messages that the stored types cannot hold."""
    return P.storage_validation(_classified(spark, root, "parsed", "kind", "schema_errors", "rule_failures", "storage_reason"))


def storage_projection(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages converted to stored column types."""
    return P.storage_projection(_classified(
        spark, root, "accepted", "kind", "event_id", "event_timestamp", "policy_start_date", "policy_end_date", "due_date",
        "payment_date", "days_to_process", "days_overdue"))


def accept_reject_split(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or rejected, and the first failing stage, per message."""
    return P.accept_reject_split(_classified(spark, root, "accepted", "stage"))


def claim_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Loss ratio of each accepted claim message."""
    return P.claim_loss_ratio(_classified(spark, root, "accepted", "kind", "event_id", "loss_ratio"))


def premium_lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """Lapse-risk flag of each accepted premium message."""
    return P.premium_lapse_risk(_classified(spark, root, "accepted", "kind", "event_id", "is_lapse_risk"))


def dedup_event_id(spark: SparkSession, root: str) -> DataFrame:
    """First accepted copy of each event id per topic."""
    amounts = [spec.amount_field for spec in S.DEFAULT_SPECS if spec.amount_field]
    return P.dedup_event_id(_classified(spark, root, "accepted", "kind", "event_id", *dict.fromkeys(amounts)))


def new_events_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Accepted event ids their topic's history does not hold yet."""
    t = _tables(spark, root)
    histories = {s.history: t.history(s.history) for s in S.DEFAULT_SPECS}
    return P.new_event_ids(_classified(spark, root, "accepted", "event_id"), histories)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected messages per topic (accepted counted before dedup)."""
    return P.ingest_counts(_classified(spark, root, "accepted"))


def envelope_scan(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the three event topics, one row per message, bytes untouched."""
    return P.envelope_scan(_tables(spark, root).envelopes, tuple(s.topic for s in S.DEFAULT_SPECS))


def envelope_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event ids seen in several messages of a topic: replays versus re-sends."""
    return P.envelope_duplicate_audit(_classified(spark, root, "payload_event_id", F.sha2("value", 256).alias("value")))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each topic's payloads really hold, with their JSON types."""
    return I.payload_field_profile(_tables(spark, root).envelopes)


def reconcile_histories(spark: SparkSession, root: str) -> DataFrame:
    """Events never stored, stored with other values, or stored without a message."""
    t = _tables(spark, root)
    columns = dict.fromkeys(f for s in S.DEFAULT_SPECS for f in s.field_names)
    return I.reconcile_histories(_classified(spark, root, "accepted", "msg_timestamp", *columns), {s.history: t.history(s.history) for s in S.DEFAULT_SPECS})


# ---- ingest with writes ----------------------------------------------------

def new_store(spark: SparkSession, root: str, label: str = "store") -> EventStore:
    """A fresh store whose histories start from the folder's history tables."""
    configure(spark)
    base = {s.history: table_path(root, s.history) for s in S.DEFAULT_SPECS}
    return EventStore(spark, work_dir(spark, label), base)


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every envelope into a fresh store; per-message status."""
    store = new_store(spark, root, "ingest")
    return _run_ingest(store, _tables(spark, root).envelopes, 0)


def _sink(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    store = new_store(spark, root, "ingest")
    _run_ingest(store, _tables(spark, root).envelopes, 0)
    return store.appended(table).select(*columns)


def policy_sink(spark: SparkSession, root: str) -> DataFrame:
    """Policy rows an ingest of all envelopes appends."""
    return _sink(spark, root, S.POLICY.history, S.POLICY.stored_columns)


def claim_sink(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows (with loss ratio) an ingest of all envelopes appends."""
    return _sink(spark, root, S.CLAIM.history, S.CLAIM.stored_columns)


def premium_sink(spark: SparkSession, root: str) -> DataFrame:
    """Premium rows (with lapse-risk flag) an ingest of all envelopes appends."""
    return _sink(spark, root, S.PREMIUM.history, S.PREMIUM.stored_columns)


def dead_letter_sink(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters an ingest of all envelopes writes."""
    return _sink(spark, root, DEAD_LETTER, ["original_topic", "partition", "offset", "reason", "raw"])


# ---- streaming -----------------------------------------------------------------

def stream_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the envelope files as a stream into a fresh store; per-message status of all micro-batches."""
    from assura.sources.store import MESSAGE_LOG
    from assura.streaming.ingest import run_ingest_stream
    store = new_store(spark, root, "stream-ingest")
    run_ingest_stream(spark, table_path(root, "event_envelopes"), store, f"{store.root}/_checkpoint",
                      max_files_per_trigger)
    return store.table(MESSAGE_LOG).select("topic", "partition", "offset", "status", "stage", "reason", "stored")


class _StopBetweenWrites(RuntimeError):
    pass


def stream_replay_safe(spark: SparkSession, root: str) -> DataFrame:
    """Stop the stream between two writes, restart it, then replay everything with a new checkpoint.

    Returns every row the run added to the four outputs (histories and
    dead letters), keyed by where it came from.
    """
    from assura.streaming.ingest import run_ingest_stream
    store = new_store(spark, root, "stream-replay")
    source = table_path(root, "event_envelopes")
    checkpoint = f"{store.root}/_checkpoint"
    state = {"stopped": False}

    def stop_once(table: str, batch_id: str) -> None:
        if table == S.CLAIM.history and not state["stopped"]:
            state["stopped"] = True
            raise _StopBetweenWrites(f"stopped after writing {table} in batch {batch_id}")

    try:
        run_ingest_stream(spark, source, store, checkpoint, after_write=stop_once)
    except Exception:
        if not state["stopped"]:
            raise
    run_ingest_stream(spark, source, store, checkpoint)
    run_ingest_stream(spark, source, store, f"{store.root}/_checkpoint_replay")
    return replay_outputs(store)


def replay_outputs(store: EventStore) -> DataFrame:
    from assura.sources.store import DEAD_LETTER, MESSAGE_LOG
    log = store.table(MESSAGE_LOG).where(F.col("stored")).select("topic", "partition", "offset", "event_id")
    parts = []
    for spec in S.DEFAULT_SPECS:
        added = store.appended(spec.history).select("event_id")
        positions = log.where(F.col("topic") == F.lit(spec.topic))
        parts.append(added.join(positions, "event_id", "left")
                     .select(F.lit(spec.history).alias("target"), "topic", "partition", "offset", "event_id"))
    parts.append(store.appended(DEAD_LETTER).select(
        F.lit("dead_letter").alias("target"), F.col("original_topic").alias("topic"), "partition", "offset",
        F.lit(None).cast("string").alias("event_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_reject_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rejected messages per topic and stage, from the envelope stream."""
    from assura.streaming.monitor import run_reject_monitor
    out = work_dir(configure(spark), "reject-monitor")
    return run_reject_monitor(spark, table_path(root, "event_envelopes"), f"{out}/table", f"{out}/_checkpoint")


def _report_stream(spark: SparkSession, root: str, kind: str, history: str) -> DataFrame:
    from assura.streaming.reports import run_report_stream
    out = work_dir(configure(spark), f"stream-{kind}")
    catalog = _tables(spark, root).product_catalog if kind == "daily_new_policies" else None
    return run_report_stream(spark, kind, table_path(root, history), f"{out}/table", f"{out}/_checkpoint",
                             product_catalog=catalog)


def stream_daily_new_policies(spark: SparkSession, root: str) -> DataFrame:
    """The daily new-policy report maintained from the policy history stream."""
    return _report_stream(spark, root, "daily_new_policies", "policy_history")


def stream_monthly_claim_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The monthly claim report maintained from the claim history stream."""
    return _report_stream(spark, root, "monthly_claim_analysis", "claim_history")


def stream_premium_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """The monthly premium collection report maintained from the premium history stream."""
    return _report_stream(spark, root, "premium_collection_rate", "premium_history")


def stream_customer_360(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-customer summary maintained from the streams of all three histories."""
    from assura.streaming.customers import run_customer_stream
    out = work_dir(configure(spark), "stream-customers")
    return run_customer_stream(spark, {s.history: table_path(root, s.history) for s in S.DEFAULT_SPECS}, out, f"{out}/_checkpoint", max_files_per_trigger)


def stream_lapse_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Policies at risk of lapsing, since when and until which payment, maintained from the premium history stream."""
    from assura.streaming.alerts import run_alert_stream
    out = work_dir(configure(spark), "stream-alerts")
    return run_alert_stream(spark, table_path(root, "premium_history"), out, f"{out}/_checkpoint", max_files_per_trigger)


# ---- upkeep after an ingest ---------------------------------------------------

def _ingested(spark: SparkSession, root: str, label: str) -> EventStore:
    store = new_store(spark, root, label)
    _run_ingest(store, _tables(spark, root).envelopes, 0)
    return store


def policy_status_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the status table from the history, then merge the newly ingested policy events."""
    from assura.plans.maintain import STATUS_COLUMNS, merge_policy_status
    from assura.sources.versioned import VersionedTable
    store = _ingested(spark, root, "status-merge")
    table = VersionedTable(spark, f"{store.root}/policy_status")
    merged = merge_policy_status(table, store.appended(S.POLICY.history),
                                 initial_history=_tables(spark, root).policy_history)
    return merged.select(*STATUS_COLUMNS)


def policy_terms_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Build the versions of all policies' terms from the history, then merge the newly ingested policy events."""
    from assura.plans.terms import merge_policy_versions, policy_versions
    from assura.sources.versioned import VersionedTable
    store = _ingested(spark, root, "policy-terms")
    table = VersionedTable(spark, f"{store.root}/policy_terms")
    table.write(policy_versions(_tables(spark, root).policy_history))
    return merge_policy_versions(table, store.table(S.POLICY.history), store.appended(S.POLICY.history))


def customer_360_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the histories, ingest the envelopes, then refresh only the touched customers."""
    from assura.plans.maintain import event_counts, merge_policy_status, refresh_customer_summary, status_rows
    from assura.sources.versioned import VersionedTable
    t = _tables(spark, root)
    store = _ingested(spark, root, "customer-refresh")
    summary = VersionedTable(spark, f"{store.root}/customer_360")
    summary.write(R.customer_360(t.policy_history, t.claim_history, t.premium_history), 0)
    counts = VersionedTable(spark, f"{store.root}/customer_counts")
    counts.write(event_counts(t.claim_history, t.premium_history), 0)
    status = VersionedTable(spark, f"{store.root}/policy_status")
    status.write(status_rows(t.policy_history), 0)
    old_status = status.read(0)
    new_events = {s.kind: store.appended(s.history) for s in S.DEFAULT_SPECS}
    new_status = merge_policy_status(status, new_events["policy"])
    return refresh_customer_summary(summary, counts, old_status, new_status, new_events)


def dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    """Re-ingest dead-lettered payloads; those that now pass are stored once."""
    from assura.plans.maintain import replay_dead_letters
    store = new_store(spark, root, "dlq-replay")
    return replay_dead_letters(store, _tables(spark, root).dead_letter_log)


def store_across_runs(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load one store in three runs and tell which run added each event.

    The first takes the messages before ``split``, the next replays the dead
    letters, and the last takes all messages again with those since.
    """
    from assura.plans.ingest_job import run_backlog
    from assura.plans.maintain import replay_dead_letters
    t = _tables(spark, root)
    store = new_store(spark, root, "runs")
    run_backlog(spark, t.envelopes.where(F.col("msg_timestamp") < F.lit(split)), store, run="first")
    replay_dead_letters(store, t.dead_letter_log, "replay")
    run_backlog(spark, t.envelopes, store, run="second")
    return P.origins(store)


def raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every envelope to Parquet by topic and UTC day; returns the archive."""
    from assura.plans.maintain import archive_envelopes
    archive = work_dir(configure(spark), "raw-archive")
    archive_envelopes(_tables(spark, root).envelopes, archive)
    return spark.read.parquet(archive).select("topic", "partition", "offset", "key", "value",
                                              "msg_timestamp", "archive_date")


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish stored events to files standing in for the topics; returns what was written."""
    from assura.plans.publish import held_back, published_messages, write_topic_files
    t = _tables(spark, root)
    histories = {s.history: t.history(s.history) for s in S.DEFAULT_SPECS}
    out = work_dir(spark, "publish")
    write_topic_files(published_messages(histories), f"{out}/topics")
    held_back(histories).write.mode("overwrite").parquet(f"{out}/held_back")
    written = spark.read.parquet(f"{out}/topics")
    return written.select("topic", "event_id", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def _database(spark: SparkSession, url: str | None, properties: dict[str, str] | None) -> JdbcTarget:
    """The database at ``url``, or an embedded one in memory that only this Spark process can reach (local mode)."""
    if url is None:
        url = f"jdbc:derby:memory:assura_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(properties or {})}
    target = JdbcTarget(spark, url, properties)
    target.create_tables()
    return target


def dead_letter_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish each rejected message as JSON on the dead-letter topic, with files standing in for it."""
    from assura.plans.publish import dead_letter_messages, write_topic_files
    out = work_dir(configure(spark), "dead-letter-topic")
    write_topic_files(dead_letter_messages(_ingested(spark, root, "dead-letters").table(DEAD_LETTER)), out)
    written = spark.read.parquet(out)
    return written.select("original_topic", "partition", "offset", "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def jdbc_sink(spark: SparkSession, root: str, url: str | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Deliver the histories, then the newly stored events, to database tables."""
    target = _database(spark, url, properties)
    t = _tables(spark, root)
    store = _ingested(spark, root, "jdbc")
    target.deliver_batch("histories", {s.kind: t.history(s.history) for s in S.DEFAULT_SPECS})
    deliver_missing(store, target)
    return delivered_rows(target).select("target", "event_id", "event_type", "event_timestamp")


def stream_database_delivery(spark: SparkSession, root: str, url: str | None = None, properties: dict[str, str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the envelope stream and deliver each micro-batch to database tables once it is stored."""
    from assura.streaming.ingest import run_ingest_stream
    target = _database(configure(spark), url, properties)
    store = EventStore(spark, work_dir(spark, "database-stream"))
    deliver_missing(store, target)
    run_ingest_stream(spark, table_path(root, "event_envelopes"), store, f"{store.root}/_checkpoint", max_files_per_trigger,
                      after_batch=lambda batch: deliver_from_store(store, target, batch))
    return delivered_rows(target)


def customer_erasure(spark: SparkSession, root: str, ids: str = "CUST-[0-9]{8}77") -> DataFrame:
    """Store all tables without the records of the customers whose ids match, and list what was erased."""
    from assura.plans.erasure import erase_customers
    return erase_customers(configure(spark), root, work_dir(spark, "erasure"), ids)


def add_payload_fields(spark: SparkSession, root: str, fields: tuple[str, ...] = ("source_system", "remarks")) -> DataFrame:
    """Store the histories with new optional text fields, filled back from the messages, and return these for each event."""
    from functools import reduce
    from assura.plans.fields import extend_histories
    store = extend_histories(new_store(spark, root, "before-fields"), _tables(spark, root).envelopes, fields, work_dir(spark, "payload-fields"))
    return reduce(DataFrame.unionByName, [store.table(s.history).select(F.lit(s.topic).alias("topic"), "event_id", *fields) for s in S.DEFAULT_SPECS])


def compact_histories(spark: SparkSession, root: str) -> DataFrame:
    """Append each history to a store by month of arrival, rewrite it by month of event, and sum up each month."""
    from functools import reduce
    from assura.sources.monthly import MONTH, MonthlyTable, month_figures
    t = _tables(spark, root)
    store = EventStore(spark, work_dir(spark, "monthly"))
    months = []
    for spec in S.DEFAULT_SPECS:
        arrivals = t.history(spec.history).withColumn("batch", F.date_format("ingested_at", MONTH))
        arrivals.hint("rebalance", "batch").write.partitionBy("batch").parquet(store.table_dir(spec.history))
        table = MonthlyTable(store, spec.history)
        table.compact()
        months.append(month_figures(table.read(), spec.kind, spec.amount_field))
    return reduce(DataFrame.unionByName, months)


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the tables and five reports as SQL views; row count of each name."""
    from assura.plans.catalog import register_views, view_row_counts
    t = _tables(spark, root)
    tables = {n: t.read(n) for n in ("policy_history", "claim_history", "premium_history", "product_catalog")}
    return view_row_counts(spark, register_views(tables))


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the five reports, register them with the tables as views; returns row counts."""
    from assura.plans.catalog import materialize_reports, view_row_counts, TABLE_NAMES
    t = _tables(spark, root)
    tables = {n: t.read(n) for n in TABLE_NAMES}
    paths = materialize_reports(tables, work_dir(spark, "reports"))
    return view_row_counts(spark, list(TABLE_NAMES) + list(paths))


def product_dimension_seed(spark: SparkSession, root: str, seed: DataFrame) -> DataFrame:
    """Add the products of ``seed`` that the dimension lacks, and write it."""
    from assura.plans.catalog import seed_products
    seeded = seed_products(_tables(spark, root).product_catalog, seed)
    out = work_dir(spark, "product-dimension")
    seeded.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def custom_event_spec(spark: SparkSession, root: str) -> DataFrame:
    """Ingest a fourth event kind, added by configuration alone, into its own history."""
    from assura.plans.custom import AGENT_ACTIVITY
    from assura.plans.ingest_job import run_backlog
    specs = S.DEFAULT_SPECS + (AGENT_ACTIVITY,)
    envelopes = _tables(spark, root).envelopes.where(F.col("topic") == F.lit(AGENT_ACTIVITY.topic))
    run_backlog(spark, envelopes, new_store(spark, root, "custom-events"), specs)
    return P.classified_messages(envelopes, specs, columns=[
        "kind", "stage", "reason", "event_id", "event_type", "event_timestamp", "policy_number", "customer_id"])


def custom_event_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store agent activity, a fourth event kind, in a history of its own that its spec alone describes."""
    from assura.plans.custom import DATED_AGENT_ACTIVITY as spec
    from assura.plans.ingest_job import run_backlog
    store = new_store(spark, root, "agent-events")
    run_backlog(spark, _tables(spark, root).envelopes.where(F.col("topic") == F.lit(spec.topic)), store, S.DEFAULT_SPECS + (spec,))
    return store.table(spec.history).drop("ingested_at")


# ---- models and graph ------------------------------------------------------------

def lapse_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on non-hold-out policies, save the model, score the hold-out policies."""
    from assura.models.propensity import lapse_propensity
    t = _tables(spark, root)
    return lapse_propensity(t.policy_history, t.premium_history, t.product_catalog,
                            work_dir(spark, "lapse-model"))


def claim_approval_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on non-hold-out decided claims, save the model, score the hold-out claims."""
    from assura.models.propensity import claim_approval
    t = _tables(spark, root)
    return claim_approval(t.claim_history, work_dir(spark, "approval-model"))


def linked_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers connected through shared policy numbers, with group sizes."""
    from assura.plans.graph import linked_customer_groups as groups
    t = _tables(spark, root)
    return groups(t.policy_history, t.claim_history, t.premium_history)
