"""Lookups with parameters the oracle SQL files do not fix."""

from __future__ import annotations

from assura import jobs
from tests.compare import duckdb_over, rows_of_duckdb, rows_of_spark

CUSTOMER = "CUST-0000000007"


def test_claim_type_narrows_only_claim_rows(spark, sf001):
    df = jobs.customer_event_lookup(spark, sf001, customer_id=CUSTOMER, claim_type="DEATH")
    sql = f"""
        SELECT 'policy' AS source, event_id, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
               policy_number, annual_premium AS amount FROM policy_history WHERE customer_id = '{CUSTOMER}'
        UNION ALL
        SELECT 'claim', event_id, event_type, event_timestamp AT TIME ZONE 'UTC', policy_number, claim_amount
        FROM claim_history WHERE customer_id = '{CUSTOMER}' AND claim_type = 'DEATH'
        UNION ALL
        SELECT 'premium', event_id, event_type, event_timestamp AT TIME ZONE 'UTC', policy_number, amount
        FROM premium_history WHERE customer_id = '{CUSTOMER}'"""
    assert rows_of_spark(df, df.columns) == rows_of_duckdb(duckdb_over(sf001), sql, df.columns)


def test_unfiltered_scan_returns_every_policy_row(spark, sf001):
    df = jobs.filtered_event_scan(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/policy_history.parquet").count()
    assert "ingested_at" not in df.columns
