"""Plan shape: work stays on the JVM, filters reach the scan, the catalog is broadcast."""

from __future__ import annotations

import datetime as dt

from assura import jobs
from assura.operators.classify import classify, distinct_messages
from assura.sources.tables import Tables

UTC = dt.timezone.utc


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_classifier_runs_no_python(spark, sf0001):
    plan = _plan(classify(distinct_messages(Tables(spark, sf0001).envelopes)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_envelope_copies_collapse_in_a_hash_aggregate(spark, sf0001):
    plan = _plan(distinct_messages(Tables(spark, sf0001).envelopes))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_catalog_join_is_broadcast(spark, sf0001):
    df = jobs.daily_new_policies(spark, sf0001)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_lookup_filters_reach_the_scan(spark, sf0001):
    df = jobs.filtered_event_scan(spark, sf0001, event_type="POLICY_ISSUED", channel="DIGITAL",
                                  start=dt.datetime(2024, 3, 1, tzinfo=UTC), end=dt.datetime(2024, 7, 1, tzinfo=UTC))
    plan = _plan(df)
    assert "EqualTo(event_type,POLICY_ISSUED)" in plan and "EqualTo(channel,DIGITAL)" in plan
    assert "GreaterThanOrEqual(event_timestamp" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.premium_collection_rate(spark, sf0001))
    assert "ReadSchema: struct<event_type:string,event_timestamp:timestamp,amount:bigint,is_lapse_risk:boolean>" \
        in plan or ("ReadSchema" in plan and "payment_method" not in plan)
