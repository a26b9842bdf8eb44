"""Erased customers leave every table and do not return; a fourth event kind fills its own history."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from assura import jobs
from assura.plans.erasure import RECORDS, allowed, erase_customers, names_customer
from assura.plans.ingest_job import run_backlog
from assura.session import work_dir
from assura.sources.tables import HISTORY_SCHEMAS, table_path

IDS = "CUST-[0-9]{8}77"


def test_payload_names_whole_ids_only(spark):
    """Made-up payloads, some of them broken."""
    rows = [(b'{"customer_id": "CUST-0000000177"}', True), (b"\xffCUST-0000000177\n", True), ("éCUST-0000000177é".encode(), True), (b"_CUST-0000000177_", True),
            (b"xCUST-0000000177", False), (b"CUST-00000001770", False), (b"cust-0000000177", False), (b"CUST-0000000178", False), (None, False), (b"", False)]
    found = spark.createDataFrame(rows, "value binary, want boolean").select("want", names_customer(F.col("value"), IDS).alias("found"))
    assert [r.found for r in found.collect()] == [want for _, want in rows]


def test_erased_customers_stay_away(spark, sf0001, odd_dir):
    for folder in (odd_dir, sf0001):
        out = work_dir(spark, "t-erased")
        found = erase_customers(spark, folder, out, IDS)
        want = set()
        for name in RECORDS:
            before, after = spark.read.parquet(table_path(folder, name)), spark.read.parquet(table_path(out, name))
            gone = []
            for r in before.collect():
                if name.endswith(("history", "claims")):
                    hit, record = re.fullmatch(IDS, r.customer_id or ""), r.event_id
                else:
                    payload = r.raw if name == "dead_letter_log" else bytes(r.value or b"").decode("utf-8", "replace")
                    hit = re.search(f"(?<![A-Za-z0-9]){IDS}(?![A-Za-z0-9])", payload or "")
                    record = f"{r.dlq_partition}/{r.dlq_offset}" if name == "dead_letter_log" else f"{r.topic}/{r.partition}/{r.offset}"
                    hit = hit or (name == "event_envelopes" and re.fullmatch(IDS.encode(), bytes(r.key or b"")))
                gone += [(name, record)] if hit else []
            want |= set(gone)
            assert after.schema == before.schema and after.count() == before.count() - len(gone)
            assert after.exceptAll(before).count() == 0
        assert want and sorted(map(tuple, found.collect())) == sorted(want)
    again = work_dir(spark, "t-erased-again")
    assert erase_customers(spark, out, again, IDS).count() == 0

    store = jobs.new_store(spark, again, "t-replayed")
    run_backlog(spark, allowed(spark, spark.read.parquet(table_path(sf0001, "event_envelopes")), again), store)
    histories = [store.table(name) for name in ("policy_history", "claim_history", "premium_history")]
    assert all(h.where(F.col("customer_id").rlike(IDS)).count() == 0 for h in histories)
    assert store.appended("policy_history").count() > 0


def test_fourth_kind_fills_its_history(spark):
    """Made-up agent messages: a copy with another type, one without a customer, one too late for a timestamp."""
    message = {"event_id": "a1", "event_type": "VISIT", "event_timestamp": -1, "policy_number": "P", "customer_id": "C ", "extra": 1}
    changes = [{}, {"event_type": "CALL"}, {"event_id": "a2", "customer_id": ""}, {"event_id": "a3", "event_timestamp": 10 ** 18}]
    rows = [("agent_events", 0, n, None, json.dumps(message | c).encode(), None) for n, c in enumerate(changes)]
    root = work_dir(spark, "t-agents")
    spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, msg_timestamp timestamp").write.parquet(
        table_path(root, "event_envelopes"))
    for name, schema in HISTORY_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(root, name))
    found = jobs.custom_event_sink(spark, root)
    assert found.columns == ["event_id", "event_type", "event_timestamp", "policy_number", "customer_id", "event_date"]
    assert [(r.event_id, r.event_type, r.customer_id, r.event_date) for r in found.collect()] == [("a1", "VISIT", "C ", dt.date(1969, 12, 31))]
