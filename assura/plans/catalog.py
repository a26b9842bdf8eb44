"""Named SQL views over the tables and reports, and the product dimension seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assura.plans import reports as R

REPORT_VIEWS = {
    "v_daily_new_policies": lambda t: R.daily_new_policies(t["policy_history"], t["product_catalog"]),
    "v_policy_status_snapshot": lambda t: R.policy_status_snapshot(t["policy_history"]),
    "v_monthly_claim_analysis": lambda t: R.monthly_claim_analysis(t["claim_history"]),
    "v_premium_collection_rate": lambda t: R.premium_collection_rate(t["premium_history"]),
    "v_customer_360": lambda t: R.customer_360(t["policy_history"], t["claim_history"], t["premium_history"]),
}
TABLE_NAMES = ("policy_history", "claim_history", "premium_history", "product_catalog")


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register the tables and the five reports as temporary views; returns the names.

    Views are lazy: a query on a view runs the report plan.  Register
    again after appending to a table, since a file-backed DataFrame keeps
    the file listing it was created with.
    """
    names = []
    for name in TABLE_NAMES:
        tables[name].createOrReplaceTempView(name)
        names.append(name)
    for name, build in REPORT_VIEWS.items():
        build(tables).createOrReplaceTempView(name)
        names.append(name)
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``view_name, row_count`` from ``select count(*)`` on each name, as one plan."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_reports(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write the five reports under ``root`` and register views over the written copies."""
    spark = tables["policy_history"].sparkSession
    paths = {}
    for name, build in REPORT_VIEWS.items():
        path = f"{root.rstrip('/')}/{name}"
        build(tables).write.mode("overwrite").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(name)
        paths[name] = path
    for name in TABLE_NAMES:
        tables[name].createOrReplaceTempView(name)
    return paths


PRODUCT_SEED_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])


def seed_products(product_catalog: DataFrame, seed: DataFrame) -> DataFrame:
    """The catalog plus seed rows with new codes; stored rows win, and the first seed row per code wins.

    ``seed`` carries a ``seq`` column giving the seed order.
    """
    first = (seed.groupBy("product_code")
             .agg(F.min(F.struct("seq", "product_name", "product_type", "is_active")).alias("_s"))
             .select("product_code", F.col("_s.product_name").alias("product_name"),
                     F.col("_s.product_type").alias("product_type"), F.col("_s.is_active").alias("is_active")))
    new = first.join(product_catalog.select("product_code"), "product_code", "left_anti")
    return product_catalog.select(*PRODUCT_SEED_SCHEMA.fieldNames()).unionByName(new)
