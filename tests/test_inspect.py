"""Payload profiles and reconciliation against plain Python over the same messages."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from assura import jobs
from assura.operators import specs as S
from assura.plans.ingest import classified_messages
from assura.sources.tables import table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.fixture(scope="module")
def messages(spark, folder):
    return classified_messages(spark.read.parquet(table_path(folder, "event_envelopes"))).collect()


def kind_of(value) -> str:
    if value is None:
        return "nulls"
    if isinstance(value, bool):
        return "booleans"
    if isinstance(value, (dict, list)):
        return "nested"
    if isinstance(value, str):
        return "strings"
    return "integers" if value == value.to_integral_value() else "fractions"


def test_profile_equals_json_module(spark, folder, messages):
    seen, parsed = defaultdict(list), Counter(r.topic for r in messages if r.parsed)
    for r in messages:
        if r.parsed:
            for field, value in json.loads(r.value, parse_int=Decimal, parse_float=Decimal).items():
                seen[r.topic, field].append((kind_of(value), r.msg_timestamp))
    want = {}
    for (topic, field), uses in seen.items():
        kinds = Counter(k for k, _ in uses)
        share = (Decimal(100 * len(uses)) / parsed[topic]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[topic, field] = (len(uses), float(share), *(kinds[k] for k in ("strings", "integers", "fractions", "booleans", "nulls", "nested")),
                              min(t for _, t in uses), max(t for _, t in uses))
    found = jobs.payload_field_profile(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == want and len(found) == len(want)


def test_reconciliation_equals_dictionaries(spark, folder, messages):
    want = {}
    for spec in S.DEFAULT_SPECS:
        stored = {r.event_id: r for r in spark.read.parquet(table_path(folder, spec.history)).collect()}
        mine, copies = [r for r in messages if r.topic == spec.topic], defaultdict(list)
        for r in mine:
            if r.accepted:
                copies[r.event_id].append(r)
        for event_id, rows in copies.items():
            row = stored.get(event_id)
            changed = [f for f in spec.field_names if row and any(r[f] != row[f] for r in rows)]
            if row is None or changed:
                want[spec.topic, event_id] = ("changed" if row else "missing", len(rows), ", ".join(changed) or None)
        for event_id, row in stored.items():
            if event_id not in copies and row.ingested_at >= min(r.msg_timestamp for r in mine):
                want[spec.topic, event_id] = ("no_message", 0, None)
    found = jobs.reconcile_histories(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == want and len(found) == len(want)
