"""Lapse alerts from the premium stream, against a plain walk over each policy's events."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from assura import jobs
from assura.session import work_dir
from assura.sources.tables import table_path
from assura.streaming.alerts import run_alert_stream


def _walked(rows) -> set[tuple]:
    found = set()
    in_time = sorted(rows, key=lambda r: (r.policy_number, r.event_timestamp, r.event_id.encode()))
    for policy, events in groupby(in_time, key=lambda r: r.policy_number):
        alert = []
        for e in [*events, None]:
            if e is not None and e.event_type != "PREMIUM_PAID":
                alert += [e] if e.is_lapse_risk else []
                continue
            if alert:
                found.add((alert[0].event_id, policy, alert[0].customer_id, alert[0].event_timestamp, e and e.event_timestamp,
                           len(alert), max(a.days_overdue for a in alert)))
            alert = []
    return found


def test_alerts_equal_events_read_so_far(spark, sf0001):
    """Events come in an order that has nothing to do with their time, and the stream is stopped once."""
    history = spark.read.parquet(table_path(sf0001, "premium_history"))
    source, root = work_dir(spark, "t-premiums"), work_dir(spark, "t-alerts")
    for part in range(3):
        history.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(source)
    seen = []

    def stop_once(alerts, batch_id):
        seen.append((batch_id, {tuple(r) for r in alerts.collect()}))
        if len(seen) == 2:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_alert_stream(spark, source, root, f"{root}/_checkpoint", 1, stop_once)
    found = run_alert_stream(spark, source, root, f"{root}/_checkpoint", 1, stop_once)
    want = _walked(history.collect())
    assert [b for b, _ in seen] == [0, 1, 1, 2] and seen[1] == seen[2] and seen[0][1] != seen[1][1]
    assert found.count() == len(want) and {tuple(r) for r in found.collect()} == want
    assert {tuple(r) for r in jobs.stream_lapse_alerts(spark, sf0001).collect()} == want
