"""The event store: history tables, dead letters and the message log as Parquet.

A table is an optional read-only base dataset (for example the initial
load) plus the parts this engine appends, one folder per batch name::

    <root>/<table>/batch=<name>/part-*.parquet

Appending a batch overwrites exactly that batch's folder, so finishing a
stopped batch converges to the same content instead of adding rows.  The
batch's log is written last and commits it; from then on its folders are
never written again.  Readers build a fresh DataFrame per call, so they see
parts appended after an earlier read.  Everything lives below ``root`` on a
shared file system; executors can be lost at any point and a rerun
rewrites the same files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assura.sources.tables import HISTORY_SCHEMAS

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("original_topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("stored", T.BooleanType()),
    T.StructField("event_id", T.StringType()),
])

DEAD_LETTER = "dead_letter"
MESSAGE_LOG = "message_log"
REPLAY_LOG = "replay_log"

SCHEMAS = dict(HISTORY_SCHEMAS, **{DEAD_LETTER: DEAD_LETTER_SCHEMA, MESSAGE_LOG: MESSAGE_LOG_SCHEMA, REPLAY_LOG: MESSAGE_LOG_SCHEMA})

#: Rows of the initial load have this origin.
START = "start"


@dataclass(frozen=True)
class Feed:
    """What a batch's messages are: ``work`` is the folder of its records, ``log`` the table that commits it."""
    work: str
    log: str


TOPICS = Feed("_batches", MESSAGE_LOG)
#: Dead letters under their original topic; their positions are those of the dead-letter topic.
DEAD_LETTERS = Feed("_replays", REPLAY_LOG)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


class EventStore:
    """Tables below ``root``; ``base`` maps table names to read-only initial datasets."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.schemas = dict(SCHEMAS, **(schemas or {}))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_dir(self, name: str, batch_id: str) -> str:
        return f"{self.table_dir(name)}/batch={batch_id}"

    def work_dir(self, batch_id: str, feed: Feed = TOPICS) -> str:
        return f"{self.root}/{feed.work}/batch={batch_id}"

    def is_committed(self, batch_id: str, feed: Feed = TOPICS) -> bool:
        return is_complete(self.spark, self.batch_dir(feed.log, batch_id))

    def committed_batches(self, feed: Feed = TOPICS) -> list[str]:
        return [n for n in self._names(self.table_dir(feed.log)) if self.is_committed(n, feed)]

    def _names(self, folder: str) -> list[str]:
        """Names of the batches that have a folder below ``folder``."""
        if not path_exists(self.spark, folder):
            return []
        path, fs = _hadoop_path(self.spark, folder)
        return [name.removeprefix("batch=") for name in (entry.getPath().getName() for entry in fs.listStatus(path)) if name.startswith("batch=")]

    def open_batches(self, feed: Feed = TOPICS) -> list[str]:
        """Batches that were classified but whose log, which is written last, is missing."""
        return [n for n in self._names(f"{self.root}/{feed.work}") if is_complete(self.spark, f"{self.work_dir(n, feed)}/classified") and not self.is_committed(n, feed)]

    def drop_work(self, batch_id: str, feed: Feed = TOPICS) -> None:
        """Remove the records of a batch that this run has made and committed."""
        path, fs = _hadoop_path(self.spark, self.work_dir(batch_id, feed))
        fs.delete(path, True)

    def parts(self, name: str) -> DataFrame:
        """Appended rows with the name of their ``batch``."""
        with_batch = T.StructType(list(self.schemas[name].fields) + [T.StructField("batch", T.StringType())])
        if not path_exists(self.spark, self.table_dir(name)):
            return self.spark.createDataFrame([], with_batch)
        return self.spark.read.schema(with_batch).parquet(self.table_dir(name))

    def appended(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        """Rows this engine appended to ``name`` (optionally without one batch)."""
        df = self.parts(name)
        if exclude_batch is not None:
            df = df.where(df["batch"] != str(exclude_batch))
        return df.drop("batch")

    def with_origin(self, name: str) -> DataFrame:
        """The table's rows with ``origin``: the run that added them, or ``start`` for the initial load."""
        run = F.regexp_replace("batch", "-[0-9a-f]{32}$", "")
        added = self.parts(name).withColumn("origin", run).drop("batch")
        return self._base(name).withColumn("origin", F.lit(START)).unionByName(added) if name in self.base else added

    def _base(self, name: str) -> DataFrame:
        base = self.spark.read.parquet(self.base[name])
        return base.select(*[base[f.name].cast(f.dataType).alias(f.name) for f in self.schemas[name].fields])

    def table(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        """Base rows plus appended rows, in the table's schema."""
        added = self.appended(name, exclude_batch)
        return self._base(name).unionByName(added) if name in self.base else added

    def batch(self, name: str, batch_id: str) -> DataFrame:
        path = self.batch_dir(name, batch_id)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def write_batch(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Write one batch of ``name``; rewriting the same batch replaces it."""
        schema = self.schemas[name]
        out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("overwrite").parquet(self.batch_dir(name, batch_id))
