"""New payload fields: filled back for stored events, checked in new messages, other columns untouched."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from assura import jobs
from assura.plans.fields import extend_histories, with_fields
from assura.operators import specs as S
from assura.plans import reports as R
from assura.session import work_dir
from assura.sources.store import DEAD_LETTER, EventStore
from assura.sources.tables import ENVELOPE_SCHEMA, table_path
from tests import python_model as M

FIELDS = ("source_system", "remarks")


def test_stored_and_new_events_get_their_fields(spark):
    """Made-up premium messages; events s1 to s5 are stored before the fields exist."""
    base = {"event_type": "PREMIUM_DUE", "event_timestamp": 0, "policy_number": "P", "customer_id": "C", "due_date": "2024-01-01",
            "payment_date": None, "amount": 5, "payment_method": "CARD", "days_overdue": 0}

    def envelopes(messages):
        return spark.createDataFrame([("premium_events", p, o, None, json.dumps(base | m).encode(), dt.datetime(2024, 1, 1)) for p, o, m in messages], ENVELOPE_SCHEMA)

    old = EventStore(spark, work_dir(spark, "t-old"))
    jobs._run_ingest(old, envelopes([(9, n, {"event_id": f"s{n}"}) for n in range(1, 6)]), "old")
    messages = envelopes([
        (1, 0, {"event_id": "s1", "remarks": "later"}), (0, 7, {"event_id": "s1", "remarks": " é\n", "amount": 99}),
        (0, 1, {"event_id": "s2"}), (0, 2, {"event_id": "s2", "remarks": "second"}),
        (0, 3, {"event_id": "s3", "remarks": 3}), (0, 4, {"event_id": "s3", "remarks": "", "source_system": None}),
        (0, 5, {"event_id": "s4", "amount": 0, "remarks": "rejected"}),
        (0, 8, {"event_id": "n1", "source_system": "web"}), (0, 9, {"event_id": "n1", "source_system": "copy"}),
        (0, 10, {"event_id": "n2", "source_system": ["web"], "remarks": False}), (0, 11, {"event_id": "n3"}),
        (0, 11, {"event_id": "n3"})])
    root = work_dir(spark, "t-new")
    want = {"s1": (None, " é\n", 5), "s2": (None, None, 5), "s3": (None, "", 5), "s4": (None, None, 5), "s5": (None, None, 5),
            "n1": ("web", None, 5), "n3": (None, None, 5)}
    for _ in range(2):
        new = extend_histories(old, messages, FIELDS, root)
        rows = new.table("premium_history").collect()
        assert len(rows) == len(want) and {r.event_id: (r.source_system, r.remarks, r.amount) for r in rows} == want
        reasons = {r.offset: r.reason for r in new.table(DEAD_LETTER).collect()}
        assert reasons == {3: "schema_validation: 1 error(s)", 5: "business_validation: amount must be positive", 10: "schema_validation: 2 error(s)"}
        assert new.table("policy_history").columns[-2:] == list(FIELDS) and new.table("policy_history").count() == 0


def test_name_that_is_taken_is_refused():
    with pytest.raises(ValueError, match="amount"):
        with_fields(S.DEFAULT_SPECS, ("amount", "remarks"))


def test_all_histories_match_a_plain_model(spark, sf001):
    before = jobs.new_store(spark, sf001, "t-before")
    after = extend_histories(before, jobs._tables(spark, sf001).envelopes, FIELDS, work_dir(spark, "t-after"))
    first = {}
    for r in pq.read_table(table_path(sf001, "event_envelopes"), columns=["topic", "partition", "offset", "value"]).to_pylist():
        if M.classify(r["topic"], r["value"])[0] is None:
            values = [M.parse(r["value"]).get(f) for f in FIELDS]
            if all(v is None or isinstance(v, str) for v in values):
                event = (r["topic"], M.parse(r["value"])["event_id"])
                first[event] = min(first.get(event, (10 ** 9,)), (r["partition"], r["offset"], values))
    filled = 0
    for spec in S.DEFAULT_SPECS:
        stored = before.table(spec.history)
        kept = after.table(spec.history).join(stored.select("event_id"), "event_id", "left_semi").select(*stored.columns)
        assert kept.exceptAll(stored).count() == 0 and stored.exceptAll(kept).count() == 0
        rows = after.table(spec.history).select("event_id", *FIELDS).collect()
        assert {r.event_id for r in rows} >= {event_id for topic, event_id in first if topic == spec.topic}
        for r in rows:
            want = first.get((spec.topic, r.event_id), (None, None, [None, None]))[2]
            assert [r.source_system, r.remarks] == want
            filled += want != [None, None]
    assert filled > 0
    assert R.customer_360(*[after.table(s.history) for s in S.DEFAULT_SPECS]).count() > 0
