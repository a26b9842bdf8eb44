"""Database delivery from the stream, the monthly layout, and the streamed customer summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assura import jobs
from assura.operators import specs as S
from assura.plans import reports as R
from assura.session import work_dir
from assura.sources.monthly import MonthlyTable
from assura.sources.store import EventStore
from assura.sources.tables import table_path
from assura.streaming.customers import run_customer_stream


def _by_time(spark, folder, name, column, parts):
    """Copy a table to ``parts`` files that follow each other in time."""
    out = work_dir(spark, f"t-{name}")
    rows = spark.read.parquet(table_path(folder, name)).withColumn("_part", F.ntile(parts).over(Window.partitionBy(F.lit(1)).orderBy(column)))
    for part in range(1, parts + 1):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(out)
    return out


def test_time_range_reads_only_its_months_and_new_parts(spark, sf001):
    history = spark.read.parquet(table_path(sf001, "claim_history"))
    store = EventStore(spark, work_dir(spark, "t-monthly"))
    table = MonthlyTable(store, "claim_history")
    early, late = history.where("ingested_at < '2024-09-01'"), history.where("ingested_at >= '2024-09-01'")
    store.write_batch("claim_history", early, "a")
    assert table.read().exceptAll(early).count() == 0
    assert [table.compact(), table.compact()] == [0, 0]
    store.write_batch("claim_history", late, "b")
    same = lambda a, b: a.count() == b.count() and a.exceptAll(b).count() == 0
    assert same(table.read(), history)
    assert table.compact() == 1 and same(table.read(), history)
    start, end = dt.datetime(2024, 5, 10, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    some = table.read(start, end)
    assert {f.split("event_month=")[1][:7] for f in some.inputFiles() if "event_month=" in f} == {"2024-05", "2024-06"}
    assert same(some, history.where((F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") < F.lit(end))))


def test_summary_equals_events_read_so_far(spark, sf0001):
    sources = {s.history: _by_time(spark, sf0001, s.history, "ingested_at", 3) for s in S.DEFAULT_SPECS}
    root, seen = work_dir(spark, "t-customers"), []

    def stop_once(summary, batch_id):
        seen.append((batch_id, summary.count()))
        if len(seen) == 2:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_customer_stream(spark, sources, root, f"{root}/_checkpoint", 1, stop_once)
    found = run_customer_stream(spark, sources, root, f"{root}/_checkpoint", 1, stop_once)
    assert [b for b, _ in seen] == [0, 1, 1, 2] and seen[1] == seen[2]
    want = R.customer_360(*[spark.read.parquet(table_path(sf0001, s.history)) for s in S.DEFAULT_SPECS])
    assert found.columns == want.columns and found.exceptAll(want).count() == 0 == want.exceptAll(found).count()
    assert jobs.stream_customer_360(spark, sf0001).exceptAll(want).count() == 0
