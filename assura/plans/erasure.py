"""Erasing customers' personal data from stored tables, archived messages and dead letters.

Customers are given as a regular expression for whole ids (``"|".join(map(re.escape, ids))`` for a list).
The expression is kept in a register next to the cleaned tables: topics may
still hold the old messages, and what is read from them has to pass ``allowed``
before it is ingested again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.sources.store import path_exists
from assura.sources.tables import table_path

REGISTER = "erased_customers"


def is_customer(value: Column, ids: str) -> Column:
    return F.coalesce(value.cast("string").rlike(rf"\A(?:{ids})\z"), F.lit(False))


def names_customer(payload: Column, ids: str) -> Column:
    """Whether a payload, valid JSON or not, holds an id that is not part of a longer run of ASCII letters and digits."""
    return F.coalesce(payload.cast("string").rlike(rf"(?<![A-Za-z0-9])(?:{ids})(?![A-Za-z0-9])"), F.lit(False))


def _history(ids: str) -> tuple[Column, Column]:
    return is_customer(F.col("customer_id"), ids), F.col("event_id")


#: For each table: which rows are erased, and what names a row in the report.
RECORDS = {
    "event_envelopes": lambda ids: (is_customer(F.col("key"), ids) | names_customer(F.col("value"), ids), F.concat_ws("/", "topic", "partition", "offset")),
    "dead_letter_log": lambda ids: (names_customer(F.col("raw"), ids), F.concat_ws("/", "dlq_partition", "dlq_offset")),
    "policy_history": _history,
    "claim_history": _history,
    "branch_claims": _history,
    "premium_history": _history,
}


def erase_customers(spark: SparkSession, root: str, out: str, ids: str) -> DataFrame:
    """Write all tables of ``root`` to ``out`` without the customers' records; returns source and record of each erased one.

    Every table is read once for the report and once to be written; nothing but the report's keys is shuffled.
    """
    found = []
    for name in RECORDS:
        rows = spark.read.parquet(table_path(root, name))
        erased, record = RECORDS[name](ids)
        rows.where(~erased).write.parquet(table_path(out, name))
        found.append(rows.where(erased).select(F.lit(name).alias("source"), record.alias("record")))
    earlier = table_path(root, REGISTER)
    register = spark.createDataFrame([(ids,)], "ids string")
    if path_exists(spark, earlier):
        register = register.union(spark.read.parquet(earlier)).distinct()
    register.write.parquet(table_path(out, REGISTER))
    return reduce(DataFrame.union, found).distinct()


def allowed(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """The messages that concern none of the customers in the register of ``root``."""
    for row in spark.read.parquet(table_path(root, REGISTER)).collect():
        envelopes = envelopes.where(~RECORDS["event_envelopes"](row["ids"])[0])
    return envelopes
