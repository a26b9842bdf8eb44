"""Spark session settings the engine relies on, and where jobs may write.

Reports bucket event times by UTC day and month, and JSON payloads that
repeat a key keep the last value, so every job calls :func:`configure`
on the session it is given.  Jobs that persist intermediate results or
outputs write below :func:`work_dir`, which is the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# SQL settings that change results, not just speed.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the result-defining SQL settings to ``spark`` and return it."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "assura",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster pass the master and sizing through ``spark-submit``
    instead; this helper is for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Capturing a Python call site for every Column call costs a JVM
        # round trip each; plans here are built from hundreds of columns.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_SQL_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop) a fresh temporary folder is created and registered.  On a
    cluster the setting is required: a machine-local folder would be lost
    with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) "
            "for jobs that persist intermediate results")
    root = tempfile.mkdtemp(prefix="assura-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")


# Settings for running the message classifier, a projection with a few
# hundred expressions.  Constraint propagation would infer constraints from
# every alias (planning time grows combinatorially with the number of
# aliased expressions); and generated methods above 8000 bytes are never
# JIT-compiled by HotSpot, so whole-stage codegen is switched off for these
# jobs: each operator gets its own generated code, split into small methods,
# instead of one fused method that would be compiled only to be discarded.
# Decoding costs far more CPU per byte than a typical projection, so the
# shuffle feeding it keeps spark.sql.shuffle.partitions partitions instead
# of being merged by size (which packs a whole batch into a few tasks).
WIDE_PROJECTION_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values afterwards."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def wide_projection_settings(spark: SparkSession):
    return sql_conf(spark, WIDE_PROJECTION_CONF)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage with a single computation (an RDD checkpoint
    would compute the frame twice) and survives executor loss: later
    stages read the shared files instead of recomputing.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    with wide_projection_settings(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
