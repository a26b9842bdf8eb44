"""Every history query against its oracle SQL, run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from assura import jobs
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans" / "sql"
UTC = dt.timezone.utc

# The lookups' oracle SQL fixes these parameters.
PARAMETERISED = {
    "filtered_event_scan": lambda s, r: jobs.filtered_event_scan(
        s, r, event_type="POLICY_ISSUED", channel="DIGITAL",
        start=dt.datetime(2024, 3, 1, tzinfo=UTC), end=dt.datetime(2024, 7, 1, tzinfo=UTC)),
    "lapse_risk_premium_scan": lambda s, r: jobs.lapse_risk_premium_scan(
        s, r, start=dt.datetime(2024, 4, 1, tzinfo=UTC), end=dt.datetime(2024, 10, 1, tzinfo=UTC)),
    "customer_event_lookup": lambda s, r: jobs.customer_event_lookup(s, r, customer_id="CUST-0000000007"),
}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _query(name):
    return PARAMETERISED.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle_sql(spark, sf001, odd_dir, folder_name, name):
    folder = sf001 if folder_name == "sf0.01" else odd_dir
    con = duckdb_over(folder)
    df = _query(name)(spark, folder)
    got = rows_of_spark(df, df.columns)
    want = rows_of_duckdb(con, (SQL_DIR / f"{name}.sql").read_text(), df.columns)
    assert got == want, diff(got, want)
