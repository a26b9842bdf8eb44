"""Corpus jobs: each takes ``(spark, folder)``, reads ``<table>.parquet`` there and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assura.llm import (context_trees, decontaminate, exact_dedup, language_id, merkle, mixing, near_dedup, repeats, sharding, token_files, toxicity,
                        whitening)
from assura.llm.staging import fingerprint
from assura.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order to 24 shards of equal row counts and list where each went."""
    written = sharding.write_shards(table(spark, folder, "documents"), work_dir(spark, "shards"), shards=24)
    text = F.col("document.text")
    return written.select(
        "document.doc_id", sharding.record_size(text).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Index the digests of all documents and tell which document of each text stays."""
    path = work_dir(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)
    found = exact_dedup.deduplicate(table(spark, folder, "documents"), index, "documents")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of each document that repeat ten-word passages of benchmark items."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of 150% of all words over the sources and tell how many words each document gives."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("n") * F.col("size")).alias("taken"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word shingles are 85% alike, directly or through others."""
    groups = near_dedup.group_near_copies(table(spark, folder, "documents"), words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def fold(row_id: str, folds: int):
    """Fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every document with models fitted on three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(fold("doc_id", 4) != 2), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                       model.column(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that knows the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("text_hash")).join(labels, "doc_id", "left").where(fold("doc_id", 5) != 0)
    model = toxicity.train(known, hash_col="text_hash")
    return docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                       model.column(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 400 bytes that occurs more than once out of all documents."""
    cleaned = repeats.remove_repeats(table(spark, folder, "documents"), length=400)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and list where each document lies."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_index(spark, path).withColumnRenamed("id", "doc_id")


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against one root, and show that the proofs of changed documents fail.

    Documents whose id has a CRC-32 divisible by 7 are checked with one more character than they have.
    """
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col("n_chars") + 1 if f == "n_chars" else F.col(f) for f in fields]
    leaves = docs.select("doc_id", "lang", merkle.leaf_hash(*[F.col(f) for f in fields]).alias("leaf"),
                         F.when(fold("doc_id", 7) == 0, merkle.leaf_hash(*changed)).alias("changed"))
    proven = merkle.prove(leaves, ["doc_id"], group="lang")
    proof = F.col("proof")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(merkle.siblings(proof), "").cast("binary"), 256).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("changed", "leaf"), proof).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings, in steps of 1/64, and return each vector's first 32 components.

    Vectors with null, infinite or undefined entries are left out, and so are those with entries of 2 ** 40 or more.
    """
    vector = F.col("embedding")
    whole = table(spark, folder, "embeddings").where(vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2.0 ** 40, F.lit(False))))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whitening.whiten(whole.select(F.col("vec_id").alias("id"), steps.alias("x")), components=32).withColumnRenamed("id", "vec_id")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a byte model that learnt from six sevenths of them, and by word counts."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(fold("doc_id", 7) != 2, F.lit(True)).alias("learn"))
    found = context_trees.score_texts(docs, "learn", depth=5)
    return found.select(F.col("id").alias("doc_id"), F.coalesce(fold("id", 7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "n_bytes", "bits_per_byte")
