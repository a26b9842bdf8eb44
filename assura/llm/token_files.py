"""Documents as range-coded token ids in a fixed order, written and read by Spark tasks.

Each row of the stored table is a segment: a run of documents in id order with
their token counts, and the blocks that hold all their ids.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assura.llm import range_coder
from assura.llm.text_batches import text_slices

SEGMENT_IDS = 12 << 20
#: White space and what follows up to the next; byte-level vocabularies never join across its start.
RUN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A space with more white space behind it; at all other spaces a new word starts.
WIDE_SPACE = r" [\pZ\t-\r\x{85}]"
KNOWN_WORDS = 800_000
#: So many new words are given to the tokenizer as one text.
WORDS_A_TEXT = 256
BLOCK_TYPE = pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())])
BLOCKS = "array<struct<n:int,crc32:bigint,data:binary>>"


def tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class Encoder:
    """Encode texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer, self.end_id = tokenizer(definition), end_id
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # a space in byte-level vocabularies
        self.start()

    def start(self) -> None:
        """Know only the end of a document, as word 0."""
        self.known: dict[str | None, int] = {None: 0}
        self.ids, self.ends = np.array([self.end_id], np.uint32), np.array([0, 1])
        self.calls = np.zeros(1, np.int32)

    def forget(self) -> None:
        """Keep the words that came in more than one call since the last time; where these are most words, start anew."""
        again = self.calls > 1
        again[0] = True
        if 2 * again.sum() > KNOWN_WORDS:
            return self.start()
        self.ids, behind = self.ids_of(np.flatnonzero(again))
        self.known = dict(zip(compress(self.known, again.tolist()), range(len(behind))))
        self.ends, self.calls = np.concatenate([[0], behind]), np.zeros(len(behind), np.int32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """A number for each word; its ids are ``ids[ends[number]:ends[number + 1]]``."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            spaced = [w for w in new if w[:1] == " " and w[1:2].strip()]
            self.learn(spaced, WORDS_A_TEXT)
            if len(spaced) < len(new):
                self.learn([w for w in new if w not in self.known])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def learn(self, words: list[str], together: int = 1) -> None:
        """Encode new words, so many ``together`` as one text: then each must start with its only space, which shows where its ids start."""
        texts = ["".join(words[i:i + together]) for i in range(0, len(words), together)] if together > 1 else words
        found = [coded.ids for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        if together > 1:
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) != len(words):  # a special token took a space with it
                return self.learn(words)
            sizes = np.diff(starts, append=len(ids))
        else:
            sizes = np.array([*map(len, found)], np.int64)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.calls = np.concatenate([self.calls, np.zeros(len(words), np.int32)])

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words one after the other, and where those of each end."""
        sizes = (self.ends[1:] - self.ends[:-1])[numbers]
        behind = np.cumsum(sizes)
        return self.ids[np.arange(behind[-1]) + np.repeat(self.ends[numbers] - behind + sizes, sizes)], behind

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each with the end id, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        words = split.flatten().dictionary_encode()
        distinct = self.numbers([" " + w for w in words.dictionary.to_numpy(zero_copy_only=False)])
        self.calls[distinct] += 1
        numbers = distinct[words.indices.to_numpy()]
        numbers[starts] = self.numbers(words.take(pa.array(starts)).to_pylist())
        parts = np.split(numbers, ends[:-1])
        for i in np.flatnonzero(pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)):
            parts[i] = self.numbers(RUN.findall(texts[i].as_py()))
        ids, behind = self.ids_of(np.concatenate([x for part in parts for x in (part, [0])]))
        return ids, np.diff(behind[np.cumsum([len(part) + 1 for part in parts]) - 1], prepend=0)


@lru_cache(maxsize=1)
def encoder(definition: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return Encoder(definition, end_id)


def code_segments(definition: str, vocabulary: int, end_id: int):
    """Encode rows (id, text) in their order and yield them as segments of about SEGMENT_IDS ids."""
    def run(batches):
        encode, part = encoder(definition, end_id), TaskContext.get().partitionId()
        nth, held, documents, counts, coded = 0, 0, [], [], []

        def segment() -> pa.RecordBatch:
            names, sizes = pa.concat_arrays(documents), np.concatenate(counts)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "nth": pa.array([nth], pa.int32()), "documents": pa.ListArray.from_arrays([0, len(names)], names),
                "counts": pa.ListArray.from_arrays([0, len(sizes)], pa.array(sizes)),
                "blocks": pa.array([range_coder.encode(np.concatenate(coded), vocabulary)], pa.list_(BLOCK_TYPE))})

        for batch in batches:
            start = 0
            for texts in text_slices(batch["text"]):
                documents.append(batch["id"].slice(start, len(texts)))
                start += len(texts)
                ids, sizes = encode(texts)
                coded.append(ids)
                counts.append(sizes)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield segment()
                    nth, held, documents, counts, coded = nth + 1, 0, [], [], []
        if coded:
            yield segment()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all whole texts to ``path``, in id order, ``end_id`` after each document.

    ``tokenizer_file`` is a byte-level definition for the tokenizers library;
    the names of special tokens in a text become those tokens, as is the library's default.  A null text is empty; null
    ids come first, and rows that repeat an id follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    size = tokenizer(definition).get_vocab_size()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = ("id", F.xxhash64("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema[id_col].dataType.simpleString()
    (rows.mapInArrow(code_segments(definition, max(size, end_id + 1), end_id),
                     f"part int, nth int, documents array<{kind}>, counts array<bigint>, blocks {BLOCKS}")
     .withColumn("vocabulary", F.lit(max(size, end_id + 1))).write.parquet(path))


def read_segments(batches):
    """Decode segments and describe each document: place, ids in front of it in the segment, ids and their checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            part, nth, counts, blocks, vocabulary = (batch[c][row].as_py() for c in ("part", "nth", "counts", "blocks", "vocabulary"))
            ids = range_coder.decode(blocks, vocabulary)
            ends = np.cumsum(counts)
            pieces = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "id": batch["documents"][row].values, "part": np.full(len(ends), part, np.int32), "nth": np.full(len(ends), nth, np.int32),
                "before": ends - counts, "n_tokens": np.array(counts, np.int64), "ids_crc32": np.array([zlib.crc32(p.tobytes()) for p in pieces], np.int64)})


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: id, start (ids of all documents before), n_tokens (with the end id), ids_crc32."""
    segments = spark.read.parquet(path)
    kind = segments.schema["documents"].dataType.elementType.simpleString()
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("part", "nth", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).select(
        "part", "nth", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    found = segments.mapInArrow(read_segments, f"id {kind}, part int, nth int, before long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["part", "nth"]).select("id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
