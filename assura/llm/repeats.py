"""Remove every long byte string that occurs more than once in a corpus.

Anchors are chosen by content: in each string of ``length`` bytes, the block
of half that size with the smallest hash.  Equal strings choose the same
anchor, so only the surroundings of anchors that occur twice can repeat.
Equal surroundings are repeats as a whole.  Where one anchor has different
surroundings, their suffixes are sorted by a difference cover and the
prefixes of neighbours compared, in groups that share anchors.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.llm.minhash import mixed
from assura.llm.staging import fingerprint, staged
from assura.llm.suffixes import repeated_prefixes

BASE = 0x5851F42D4C957F2D
GROUP_BYTES = 1 << 20
#: Surroundings of one anchor that are sorted together; beyond, single strings are compared by hash.
MOST_SURROUNDINGS = 4000
ANCHORS = "struct<n_bytes:bigint,sha256:binary,anchors:array<struct<at:int,start:int,size:int,anchor:bigint,around:bigint>>>"


@lru_cache(maxsize=2)
def powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the base and of its inverse."""
    letters = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
    up, down = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, np.uint64(x))]))
                for x in (BASE, pow(BASE, -1, 1 << 64)))
    return letters, up, down


def string_hashes(data: np.ndarray):
    """A function (starts, size) that hashes strings of ``data`` in constant time each."""
    letters, up, down = powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * up[:len(data)])])
    return lambda starts, size: mixed((sums[starts + size] - sums[starts]) * down[starts])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def anchors(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Anchors of a text: at, start and size of the surroundings, hash of the anchor and of the surroundings."""
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 5
    block = length // 2
    hashed = string_hashes(data)
    blocks = hashed(np.arange(len(data) - block + 1), block)
    bits = np.uint64(len(blocks).bit_length())
    ordered = (blocks >> bits << bits) | np.arange(len(blocks), dtype=np.uint64)
    lowest = window_minima(ordered, length - block + 1)
    chosen = lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])]
    at = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.maximum(at - (length - block), 0)
    size = np.minimum(at + length, len(data)) - start
    around = mixed(hashed(start, size) + (at - start).astype(np.uint64) * np.uint64(2 * length) + size.astype(np.uint64))
    return [at, start, size, blocks[at].view(np.int64), around.view(np.int64)]


def mark(length: int):
    def marked(texts: pa.Array) -> pa.Array:
        found, sizes, digests = [[] for _ in range(5)], [], []
        counts = [0]
        for text in texts:
            raw = (text.as_py() or "").encode()
            columns = anchors(np.frombuffer(raw, np.uint8), length)
            for column, part in zip(found, columns):
                column.append(part)
            counts.append(len(columns[0]))
            sizes.append(len(raw))
            digests.append(hashlib.sha256(raw).digest())
        types = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])).cast(t) for c, t in zip(found, types)]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                         pa.StructArray.from_arrays(columns, ["at", "start", "size", "anchor", "around"]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["n_bytes", "sha256", "anchors"])
    return marked


def cut_out(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    """The bytes of each text at the given places."""
    return pa.array([[raw[a:a + n] for a, n in zip(at, size)] for text, at, size in zip(texts, starts.to_pylist(), sizes.to_pylist())
                     for raw in [(text.as_py() or "").encode()]], pa.list_(pa.binary()))


def repeated_spans(group: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of those surroundings in ``group`` that occur once but hold strings that occur elsewhere."""
    row, start, copies = (group[c].to_numpy() for c in ("row", "start", "copies"))
    sizes = pc.binary_length(group["bytes"]).to_numpy()
    text = np.frombuffer(b"".join(group["bytes"].to_pylist()), np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, string = repeated_prefixes(text, within + length <= sizes[owner], length)
    owner, place = owner[order], start[owner[order]] + within[order]
    # Surroundings of neighbouring anchors overlap: a string repeats when it starts at two places of the corpus.
    document = np.unique(row, return_inverse=True)[1][owner]
    where = document * (int(place.max(initial=0)) + 1) + place
    first = np.flatnonzero(np.concatenate([[True], string[1:] != string[:-1]])[:len(string)])
    repeated = (np.minimum.reduceat(where, first) != np.maximum.reduceat(where, first)) | (np.maximum.reduceat(copies[owner], first) > 1)
    hit = repeated[string - 1] & (copies[owner] == 1)
    low, high = np.full(len(sizes), np.iinfo(np.int64).max), np.full(len(sizes), -1)
    np.minimum.at(low, owner[hit], place[hit])
    np.maximum.at(high, owner[hit], place[hit] + length)
    some = high >= 0
    return pa.RecordBatch.from_pydict({"row": row[some], "start": low[some], "stop": high[some]})


def small_pieces(batches):
    """Cut batches so that one more piece adds little to a group; a batch can hold many times GROUP_BYTES."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["bytes"]).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // (GROUP_BYTES // 4), prepend=0, append=-1))
        for start, stop in zip([0, *cuts], [*cuts, len(ends)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def sort_groups(length: int):
    """Collect whole anchors, sorted by anchor, up to a bounded size and find their repeated spans."""
    def run(batches):
        waiting, held = [], 0
        for piece in small_pieces(batches):
            waiting.append(piece)
            held += piece["bytes"].nbytes
            if held >= GROUP_BYTES:
                table = pa.Table.from_batches(waiting).combine_chunks()
                whole = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
                if whole:
                    yield repeated_spans(table.slice(0, whole), length)
                waiting = pa.table(table.slice(whole)).to_batches()
                held = sum(b["bytes"].nbytes for b in waiting)
        if waiting:
            yield repeated_spans(pa.Table.from_batches(waiting).combine_chunks(), length)
    return run


def single_strings(length: int):
    """Hash each string of surroundings by itself."""
    def run(batches):
        for batch in batches:
            for row, start, copies, raw in zip(*(batch[c].to_pylist() for c in ("row", "start", "copies", "bytes"))):
                if len(raw) >= length:
                    at = np.arange(len(raw) - length + 1)
                    hashes = string_hashes(np.frombuffer(raw, np.uint8))(at, length).view(np.int64)
                    yield pa.RecordBatch.from_pydict({"string": hashes, "row": np.full(len(at), row), "start": at + start, "copies": np.full(len(at), copies)})
    return run


def crowded_spans(crowded: DataFrame, length: int) -> DataFrame:
    """Repeated spans around anchors with too many different surroundings to sort together."""
    strings = crowded.mapInArrow(single_strings(length), "string long, row long, start long, copies long").distinct()
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.max("copies").alias("most")).where("n > 1 or most > 1")
    return strings.where("copies = 1").join(repeated, "string", "left_semi").select("row", "start", (F.col("start") + length).alias("stop"))


def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut the union of spans out of each text: n_removed, n_spans and the remaining bytes."""
    removed, runs, kept = [], [], []
    for text, some in zip(texts, spans.to_pylist()):
        raw, end, parts, n = (text.as_py() or "").encode(), 0, [], 0
        for span in sorted((s["start"], s["stop"]) for s in some or ()):
            if span[0] > end or not n:
                parts.append(raw[end:span[0]])
                n += 1
            end = max(end, span[1])
        parts.append(raw[end:])
        kept.append(b"".join(parts))
        removed.append(len(raw) - len(kept[-1]))
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                      ["n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns one row per input row: id, text_hash, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the remaining UTF-8 bytes, which may cut
    a character in two.  Strings never cross documents; all copies go, the
    first too, and strings are judged on the input.  Null and empty texts
    have no bytes; equal rows repeat each other.
    """
    text = F.col(text_col)
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), fingerprint(text).alias("text_hash"),
                              F.arrow_udf(mark(length), ANCHORS)(text).alias("m")).select("row", "id", "text_hash", "m.*"), "anchors")
    places = rows.select("row", F.explode("anchors").alias("p")).select("row", "p.*")
    kinds = places.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "size")).alias("one"))
    kinds = staged(kinds.select("anchor", "around", "copies", "one.*"), "surroundings")
    whole = places.join(kinds.where("copies > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select(
        "row", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("size")).cast("long").alias("stop"))

    mixed_anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1")
    compared = kinds.join(mixed_anchors.select("anchor", "kinds"), "anchor")
    # Structs of null ids equal each other, so one shuffle serves both for dropping equal rows and for the joins.
    texts = docs.select(F.struct(F.col(id_col).alias("id")).alias("_key"), text.alias("_text"), fingerprint(text).alias("_hash")).dropDuplicates(["_key", "_hash"])
    wanted = (compared.groupBy("row").agg(F.collect_list(F.struct("anchor", "kinds", "copies", "start", "size")).alias("w"))
              .join(rows.select("row", "id", "text_hash"), "row"))
    cut = F.arrow_udf(cut_out, "array<binary>")
    same_text = (F.struct("id") == F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    surroundings = staged(wanted.join(texts, same_text)
                          .select("row", F.explode(F.arrays_zip("w", cut("_text", "w.start", "w.size").alias("bytes"))).alias("z"))
                          .select("row", "z.w.anchor", "z.w.kinds", "z.w.copies", F.col("z.w.start").cast("long").alias("start"), "z.bytes"), "compared")
    few = surroundings.where(F.col("kinds") <= MOST_SURROUNDINGS).repartition("anchor").sortWithinPartitions("anchor")
    partly = few.mapInArrow(sort_groups(length), "row long, start long, stop long").union(
        crowded_spans(surroundings.where(F.col("kinds") > MOST_SURROUNDINGS), length))

    spans = whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    marked = staged(rows.select("row", "id", "text_hash", "n_bytes").join(spans, "row", "left"), "repeated-spans")
    cleaned = F.arrow_udf(without, "struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    return (marked.join(texts, same_text)
            .select("id", "text_hash", "n_bytes", cleaned("_text", "spans").alias("c")).select("id", "text_hash", "n_bytes", "c.*"))
