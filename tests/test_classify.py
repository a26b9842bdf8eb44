"""Message classification against an independent plain-Python model."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assura.operators.classify import classify, distinct_messages
from assura.plans import ingest as P
from tests import python_model as M

ENVELOPE_DDL = "topic string, partition int, offset long, key binary, value binary, msg_timestamp timestamp"


def _compare_folder(spark, folder):
    env = spark.read.parquet(os.path.join(folder, "event_envelopes.parquet"))
    got = {(r.topic, r.partition, r.offset): (r.stage, r.reason)
           for r in classify(distinct_messages(env)).select("topic", "partition", "offset", "stage", "reason").collect()}
    rows = pq.read_table(os.path.join(folder, "event_envelopes.parquet")).to_pylist()
    want = {}
    for r in rows:
        want[(r["topic"], r["partition"], r["offset"])] = M.classify(r["topic"], r["value"])
    assert set(got) == set(want)
    mismatches = []
    for k, (stage, reason) in want.items():
        g_stage, g_reason = got[k]
        if stage == "parse":
            ok = g_stage == "parse" and g_reason.startswith("json_parse_error")
        else:
            ok = (g_stage, g_reason) == (stage, reason)
        if not ok:
            mismatches.append((k, (stage, reason), got[k]))
    assert not mismatches, mismatches[:5]


def test_matches_model_on_generated_envelopes(spark, sf001):
    _compare_folder(spark, sf001)


def test_matches_model_on_odd_envelopes(spark, odd_dir):
    _compare_folder(spark, odd_dir)


def _policy(**overrides):
    event = {"event_id": "e1", "event_type": "POLICY_ISSUED", "event_timestamp": 1717200000000,
             "policy_number": "PN-1", "customer_id": "C-1", "product_code": "TERM-10", "product_name": "Term",
             "coverage_amount": 1000000, "annual_premium": 12000, "policy_start_date": "2024-06-01",
             "policy_end_date": "2034-06-01", "agent_id": "", "channel": "AGENT"}
    event.update(overrides)
    return event


def _claim(**overrides):
    event = {"event_id": "c1", "event_type": "CLAIM_SUBMITTED", "event_timestamp": 1717200000000, "claim_id": "CL-1",
             "policy_number": "PN-1", "customer_id": "C-1", "claim_type": "DEATH", "claim_amount": 100000,
             "approved_amount": 0, "rejection_reason": None, "days_to_process": 3}
    event.update(overrides)
    return event


def _premium(**overrides):
    event = {"event_id": "m1", "event_type": "PREMIUM_DUE", "event_timestamp": 1717200000000,
             "policy_number": "PN-1", "customer_id": "C-1", "due_date": "2024-06-01", "payment_date": None,
             "amount": 12000, "payment_method": "AUTO_DEBIT", "days_overdue": 0}
    event.update(overrides)
    return event


def _drop(event, key):
    event = dict(event)
    del event[key]
    return event


# Made-up messages covering each rule, coercion and malformed payload.
EDGE_CASES = [
    ("policy_events", b"", "parse"),
    ("policy_events", None, "parse"),
    ("policy_events", b'{"event_id": "x"', "parse"),
    ("policy_events", b"{'event_id': 'x'}", "parse"),
    ("policy_events", json.dumps(_policy()).encode() + b" trailing", "parse"),
    ("policy_events", b"[1]", "parse"),
    ("policy_events", b"5", "parse"),
    ("policy_events", b"null", "parse"),
    ("policy_events", b'{"a": NaN}', "parse"),
    ("policy_events", b'\xff\xfe{"a": 1}', "parse"),
    ("other_events", b'{"a": 1', "parse"),
    ("other_events", json.dumps(_policy()).encode(), "topic"),
    ("policy_events", b"{}", "schema"),
    ("claim_events", b"{}", "schema"),
    ("premium_events", b"{}", "schema"),
    ("claim_events", json.dumps(_drop(_claim(), "rejection_reason")).encode(), "schema"),
    ("claim_events", json.dumps(_claim(rejection_reason=None)).encode(), None),
    ("premium_events", json.dumps(_premium(amount="12")).encode(), None),
    ("premium_events", json.dumps(_premium(amount=12.0)).encode(), None),
    ("premium_events", json.dumps(_premium(amount=True)).encode(), None),
    ("premium_events", json.dumps(_premium(amount=" 12.00 ")).encode(), None),
    ("premium_events", json.dumps(_premium(amount=12.5)).encode(), "schema"),
    ("premium_events", json.dumps(_premium(amount="abc")).encode(), "schema"),
    ("premium_events", json.dumps(_premium(amount=None)).encode(), "schema"),
    ("premium_events", json.dumps(_premium(amount="12.5")).encode(), "schema"),
    ("policy_events", json.dumps(_policy(customer_id=7)).encode(), "schema"),
    ("policy_events", json.dumps(_policy(extra="x" * 5000, event_type="SOMETHING")).encode(), None),
    ("policy_events", json.dumps(_policy(channel="agent", coverage_amount=0, annual_premium=-1)).encode(), "rules"),
    ("policy_events", json.dumps(_policy(channel="Direct ")).encode(), "rules"),
    ("claim_events", json.dumps(_claim(claim_amount=0)).encode(), "rules"),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_APPROVED", approved_amount=0)).encode(), "rules"),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_PAID", approved_amount=0)).encode(), None),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_REJECTED", rejection_reason=None)).encode(), "rules"),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_REJECTED", rejection_reason="")).encode(), "rules"),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_REJECTED", rejection_reason=" ")).encode(), None),
    ("premium_events", json.dumps(_premium(event_type="PREMIUM_PAID", amount=0, payment_date="",
                                           days_overdue=-1)).encode(), "rules"),
    ("claim_events", json.dumps(_claim(event_type="CLAIM_APPROVED", claim_amount=100000,
                                       approved_amount=9999996)).encode(), "storage"),
    ("premium_events", json.dumps(_premium(due_date="2024-02-30")).encode(), "storage"),
    ("premium_events", json.dumps(_premium(due_date="2024/03/01")).encode(), "storage"),
    ("premium_events", json.dumps(_premium(payment_date="")).encode(), "storage"),
    ("premium_events", json.dumps(_premium(days_overdue=2 ** 31)).encode(), "storage"),
    ("policy_events", json.dumps(_policy(event_timestamp=2 ** 63 - 1)).encode(), "storage"),
    ("policy_events", json.dumps(_policy(event_timestamp=10 ** 30)).encode(), "storage"),
    ("policy_events", b'{"event_id": "a", "event_id": "b"}', "schema"),
]


def test_edge_cases(spark):
    rows = [(topic, 0, i, None, value, None) for i, (topic, value, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, ENVELOPE_DDL)
    got = {r.offset: (r.stage, r.reason) for r in classify(df).collect()}
    for i, (topic, value, stage) in enumerate(EDGE_CASES):
        assert got[i][0] == stage, (i, topic, value[:80] if value else value, got[i])
        m_stage, m_reason = M.classify(topic, value)
        assert m_stage == stage, (i, "model disagrees", m_stage)
        if stage not in (None, "parse"):
            assert got[i][1] == m_reason, (i, got[i][1], m_reason)


def test_rules_reason_lists_every_failure_in_order(spark):
    value = json.dumps(_policy(channel="agent", coverage_amount=0, annual_premium=-1)).encode()
    df = spark.createDataFrame([("policy_events", 0, 1, None, value, None)], ENVELOPE_DDL)
    (row,) = classify(df).collect()
    assert row.reason == ("business_validation: unknown channel: agent; coverage_amount must be positive; "
                          "annual_premium must be positive")


def test_coerced_values_and_enrichment(spark):
    rows = [
        ("premium_events", 0, 1, None, json.dumps(_premium(amount="12", days_overdue=29)).encode(), None),
        ("premium_events", 0, 2, None, json.dumps(_premium(amount=True, days_overdue=30)).encode(), None),
        ("claim_events", 0, 3, None, json.dumps(_claim(claim_amount=32, approved_amount=1)).encode(), None),
        ("claim_events", 0, 4, None, json.dumps(_claim(claim_amount=32, approved_amount=3)).encode(), None),
        ("claim_events", 0, 5, None, json.dumps(_claim(claim_amount=20000, approved_amount=3)).encode(), None),
        ("claim_events", 0, 6, None, json.dumps(_claim(claim_amount=3, approved_amount=2)).encode(), None),
    ]
    out = {r.offset: r for r in classify(spark.createDataFrame(rows, ENVELOPE_DDL)).collect()}
    assert out[1].amount == 12 and out[1].is_lapse_risk is False
    assert out[2].amount == 1 and out[2].is_lapse_risk is True
    assert [str(out[i].loss_ratio) for i in (3, 4, 5, 6)] == ["0.0312", "0.0938", "0.0001", "0.6667"]


def test_envelope_duplicate_audit_counts_copies(spark):
    same = json.dumps(_policy(event_id="dup")).encode()
    changed = json.dumps(_policy(event_id="dup", annual_premium=12001)).encode()
    rows = [("policy_events", 0, 1, None, same, None), ("policy_events", 0, 1, None, same, None),
            ("policy_events", 1, 7, None, same, None), ("policy_events", 0, 9, None, changed, None)]
    audit = P.envelope_duplicate_audit(classify(distinct_messages(spark.createDataFrame(rows, ENVELOPE_DDL))))
    (row,) = audit.collect()
    assert (row.copies, row.distinct_payloads, row.first_partition, row.first_offset) == (3, 2, 0, 1)


@pytest.mark.parametrize("k", [1, 3, 625, 1875, 9999, 12345, 19999])
def test_loss_ratio_rounds_like_binary_half_even(spark, k):
    from assura.functions.rounding import round4_binary_half_even
    got = spark.range(1).select(round4_binary_half_even(F.lit(k / 20000.0)).alias("u")).first().u
    assert got == M.loss_ratio_units(k, 20000)


def test_stored_values_match_model(spark, sf001):
    import datetime as dt
    from assura.operators import specs as S
    env = spark.read.parquet(os.path.join(sf001, "event_envelopes.parquet"))
    accepted = classify(distinct_messages(env)).where("accepted").collect()
    assert accepted
    by_kind = {"policy": S.POLICY, "claim": S.CLAIM, "premium": S.PREMIUM}
    for row in accepted:
        want = M.stored_values(row.topic, row.value)
        for col in by_kind[row.kind].stored_columns:
            got = row[col]
            if col == "event_timestamp":
                got = int(got.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            elif col == "loss_ratio":
                got = int(got * 10000)
            assert got == want[col], (row.topic, row.partition, row.offset, col, got, want[col])
