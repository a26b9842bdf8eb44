"""The Parquet event store and versioned tables."""

from __future__ import annotations

import datetime as dt

from assura.session import work_dir
from assura.sources.store import DEAD_LETTER, EventStore
from assura.sources.versioned import VersionedTable


def _dead_letters(spark, rows):
    return spark.createDataFrame(rows, "original_topic string, partition int, offset long, reason string, raw string")


def test_rewriting_a_batch_replaces_it(spark):
    store = EventStore(spark, work_dir(spark, "t-store"))
    assert store.table(DEAD_LETTER).count() == 0
    first = _dead_letters(spark, [("t", 0, 1, "json_parse_error: x", "{"), ("t", 0, 2, "json_parse_error: x", "[")])
    store.write_batch(DEAD_LETTER, first, 0)
    store.write_batch(DEAD_LETTER, first, 0)
    assert store.table(DEAD_LETTER).count() == 2
    store.write_batch(DEAD_LETTER, _dead_letters(spark, [("t", 0, 3, "unknown_topic: t", "{}")]), 1)
    assert store.table(DEAD_LETTER).count() == 3
    assert store.table(DEAD_LETTER, exclude_batch=1).count() == 2
    assert store.batch(DEAD_LETTER, 1).count() == 1


def test_versions_advance_and_read_latest(spark):
    table = VersionedTable(spark, work_dir(spark, "t-versioned"))
    assert table.read() is None
    table.write(spark.createDataFrame([(1,)], "x int"))
    table.write(spark.createDataFrame([(1,), (2,)], "x int"))
    assert table.versions() == [0, 1]
    assert table.read().count() == 2
    assert table.read(0).count() == 1


def test_history_tables_combine_base_and_appended_rows(spark, sf0001):
    import os
    base = {"premium_history": os.path.join(sf0001, "premium_history.parquet")}
    store = EventStore(spark, work_dir(spark, "t-base"), base)
    before = store.table("premium_history").count()
    row = spark.createDataFrame(
        [("m-new", "PREMIUM_DUE", dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), "PN-1", "C-1",
          dt.date(2024, 6, 1), None, 100, "AUTO_DEBIT", 0, False, dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc))],
        store.schemas["premium_history"])
    store.write_batch("premium_history", row, 0)
    assert store.table("premium_history").count() == before + 1
