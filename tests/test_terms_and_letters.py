"""Policy terms by version, dead letters as messages, and the refreshed report views."""

from __future__ import annotations

import json
from itertools import groupby

from assura import jobs
from assura.plans.terms import TERMS, merge_policy_versions
from assura.sources.store import DEAD_LETTER
from assura.sources.versioned import VersionedTable
from assura.session import work_dir

ENDED = ("POLICY_LAPSED", "POLICY_SURRENDERED", "POLICY_CANCELLED")


def test_policy_versions_equal_runs_of_events(spark, sf0001):
    store = jobs._ingested(spark, sf0001, "t-terms")
    events = store.table("policy_history")
    rows = sorted(events.collect(), key=lambda r: (r.policy_number, r.event_timestamp, r.event_id.encode()))
    want = set()
    for policy, own in groupby(rows, key=lambda r: r.policy_number):
        runs = [(terms, list(run)) for terms, run in groupby(own, key=lambda r: (*(r[c] for c in TERMS[:-1]), r.event_type not in ENDED))]
        for k, (terms, run) in enumerate(runs):
            until = runs[k + 1][1][0].event_timestamp if k + 1 < len(runs) else None
            want.add((policy, k + 1, run[0].event_timestamp, until, *terms, len(run)))
    found = jobs.policy_terms_dimension(spark, sf0001)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    table = VersionedTable(spark, work_dir(spark, "t-terms-again"))
    table.write(found)
    again = merge_policy_versions(table, events, store.appended("policy_history"))
    assert {tuple(r) for r in again.collect()} == want and again.count() == len(want)


def test_dead_letters_read_back_from_their_messages(spark, sf0001):
    found = {(r.original_topic, r.partition, r.offset): r for r in jobs.dead_letter_publish(spark, sf0001).collect()}
    stored = jobs._ingested(spark, sf0001, "t-letters").table(DEAD_LETTER).collect()
    assert len(found) == len(stored)
    for r in stored:
        message = found[r.original_topic, r.partition, r.offset]
        assert (message.topic, message.key) == ("dead_letter_events", None)
        assert json.loads(message.value) == {"original_topic": r.original_topic, "reason": r.reason, "raw": r.raw}


def test_refreshed_reports_have_the_rows_of_the_views(spark, sf0001):
    assert sorted(map(tuple, jobs.report_refresh(spark, sf0001).collect())) == sorted(map(tuple, jobs.sql_views(spark, sf0001).collect()))
