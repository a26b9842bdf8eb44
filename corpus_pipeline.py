"""Prepare a training corpus: language ID, near-copies, benchmark passages, source mix, shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written and read again before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assura.llm import decontaminate, language_id, mixing, near_dedup, sharding
from assura.llm.staging import staged
from assura.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or whose language stays open."""
    model = language_id.train(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language_id.keep_identified(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80% alike)."""
    return near_dedup.drop_near_copies(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target weights."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus in random order to 24 shards; documents' columns, shard and slot."""
    return sharding.flat_shards(sharding.write_shards(docs, work_dir(spark, "corpus"), shards=24))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "stage")
    return docs
