"""Reading the stored tables and the envelope feed.

A table set is a folder holding one Parquet dataset per table name
(``<root>/<name>.parquet``).  Reads are lazy and declare only the table;
column pruning and filter pushdown reach the Parquet scan through
Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])

POLICY_HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("policy_number", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("coverage_amount", T.LongType()),
    T.StructField("annual_premium", T.LongType()),
    T.StructField("policy_start_date", T.DateType()),
    T.StructField("policy_end_date", T.DateType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CLAIM_HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("claim_id", T.StringType()),
    T.StructField("policy_number", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("claim_type", T.StringType()),
    T.StructField("claim_amount", T.LongType()),
    T.StructField("approved_amount", T.LongType()),
    T.StructField("rejection_reason", T.StringType()),
    T.StructField("days_to_process", T.IntegerType()),
    T.StructField("loss_ratio", T.DecimalType(6, 4)),
    T.StructField("ingested_at", T.TimestampType()),
])

PREMIUM_HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("policy_number", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("days_overdue", T.IntegerType()),
    T.StructField("is_lapse_risk", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

DEAD_LETTER_LOG_SCHEMA = T.StructType([
    T.StructField("original_topic", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("dlq_partition", T.IntegerType()),
    T.StructField("dlq_offset", T.LongType()),
    T.StructField("dlq_timestamp", T.TimestampType()),
])

HISTORY_SCHEMAS = {
    "policy_history": POLICY_HISTORY_SCHEMA,
    "claim_history": CLAIM_HISTORY_SCHEMA,
    "premium_history": PREMIUM_HISTORY_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    @property
    def envelopes(self) -> DataFrame:
        return self.read("event_envelopes")

    @property
    def policy_history(self) -> DataFrame:
        return self.read("policy_history")

    @property
    def claim_history(self) -> DataFrame:
        return self.read("claim_history")

    @property
    def premium_history(self) -> DataFrame:
        return self.read("premium_history")

    @property
    def product_catalog(self) -> DataFrame:
        return self.read("product_catalog")

    @property
    def dead_letter_log(self) -> DataFrame:
        return self.read("dead_letter_log")

    def history(self, name: str) -> DataFrame:
        return self.read(name)
