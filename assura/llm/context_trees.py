"""Score texts by context-tree weighting over bytes, beside a plain word model.

Each byte is eight binary decisions, and each decision has a tree of contexts:
none, the byte before, the two before, and so on.  A node mixes its own
Krichevsky-Trofimov estimate with what its longer contexts say, by how well
either coded the training texts, so no context length has to be chosen.

Texts are worked on in blocks.  A block sends each distinct string of context
and byte once, with its count, and gets the probability back.  So no task holds
more than one block and the strings that share their last two context bytes,
and nothing that grows with the corpus is broadcast.  Words travel likewise, by
their 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assura.llm.repeats import string_hashes
from assura.llm.staging import staged
from assura.llm.text_batches import text_slices

BLOCK_BYTES = 32 << 20
SLICE_BYTES = 2 << 20
#: Strings are dealt by their two nearest context bytes, words by their highest bits, in numbers from WORDS on.
WORDS = 1 << 16
WORD_BITS = 10
#: Tasks that answer questions about the same strings; words are spread evenly by their hash.
SPREAD = 8
#: Stands before and after each text; it never occurs in UTF-8.
EDGE = 0xFF
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), EDGE])
#: Word that ends each text.
END = np.uint64(1)
NAMES = ["block", "id", "text", "bucket", "keys", "counts"]


# ---- strings and words of texts ------------------------------------------------

def framed(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each behind ``depth`` edges and before one, and the place behind each text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + depth + 1)
    inside = np.ones(int(ends[-1]), bool)
    inside[(ends - sizes - depth - 1)[:, None] + np.arange(depth)] = False
    inside[ends - 1] = False
    data = np.full(len(inside), EDGE, np.uint8)
    start = texts.offset
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[start:start + len(texts) + 1]
    if sizes.sum():
        data[inside] = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    return data, ends


def strings(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end of a text: context, nearest byte first, and the byte as one number; and rows' ends."""
    keys = np.zeros(len(data) - depth, np.int64)
    for back in range(1, depth + 1):
        keys = keys << 8 | data[depth - back:len(data) - back]
    keys = keys << 8 | data[depth:]
    if len(ends) > 1:
        kept = np.ones(len(keys), bool)
        kept[ends[:-1, None] - depth + np.arange(depth)] = False
        keys = keys[kept]
    return keys << 8 * (5 - depth), ends - depth * np.arange(1, len(ends) + 1)


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text's followed by END, and rows' ends."""
    change = np.diff(SPACE[data].astype(np.int8), prepend=1, append=1)
    starts, stops = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
    hashes = string_hashes(data)(starts, stops - starts) if len(starts) else np.zeros(0, np.uint64)
    counts = np.searchsorted(starts, ends)
    return np.insert(hashes, counts, END), counts + np.arange(1, len(ends) + 1)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs where ``learn`` is set."""
    coded = pa.array(keys).dictionary_encode()
    found = coded.dictionary.to_numpy()
    return found, np.bincount(coded.indices.to_numpy()[learn], minlength=len(found))


def dealt(keys: np.ndarray, buckets: np.ndarray, counts: np.ndarray, kind: type) -> list[dict]:
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])[:len(keys)])
    stops = np.append(first[1:], len(keys))
    keys = keys.astype(kind)
    return [{"bucket": int(buckets[a]), "keys": keys[a:b].tobytes(), "counts": counts[a:b].astype(np.int64).tobytes()} for a, b in zip(first, stops)]


def blocks(depth: int):
    """Give each text the number of its block, and follow each block by its questions.

    A question holds distinct strings or words of the block, with their counts in training texts.
    """
    def run(batches):
        made, held, found = 0, 0, ([], [])
        number = lambda: (TaskContext.get().partitionId() << 32) + made

        def asked():
            (keys, counts), (hashes, times) = (summed(*(np.concatenate(c) for c in zip(*kind))) for kind in found)
            rows = (dealt(keys & 0xFFFFFFFF, keys >> 32, counts, np.uint32)
                    + dealt(hashes, WORDS + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), times, np.uint64))
            bucket, keys, counts = (pa.array([r[c] for r in rows]) for c in ("bucket", "keys", "counts"))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number())), pa.nulls(len(rows), ids), pa.nulls(len(rows), pa.string()),
                                               bucket.cast(pa.int32()), keys, counts], NAMES)
        for batch in batches:
            ids, start = batch["id"].type, 0
            for part in text_slices(batch["text"], SLICE_BYTES):
                rows = batch.slice(start, len(part))
                start += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number())), rows["id"], part, pa.nulls(len(part), pa.int32()),
                                                  *[pa.nulls(len(part), pa.binary())] * 2], NAMES)
                data, ends = framed(part, depth)
                learn = pc.fill_null(rows["learn"], False).to_numpy(zero_copy_only=False)
                for kind, (keys, stops) in zip(found, (strings(data, ends, depth), words(data, ends))):
                    kind.append(counted(keys, np.repeat(learn, np.diff(stops, prepend=0))))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield asked()
                    made, held, found = made + 1, 0, ([], [])
        if held:
            yield asked()
    return run


# ---- weights -------------------------------------------------------------------

def numbers(bucket: int, keys: bytes) -> np.ndarray:
    return np.frombuffer(keys, np.uint32 if bucket < WORDS else np.uint64)


def merged(batches) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each bucket's keys over rows that are sorted by bucket."""
    bucket, parts, held, whole = None, [], 0, 0

    def joined():
        return summed(*(np.concatenate(c) for c in zip(*parts)))

    def row():
        keys, counts = joined()
        return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "keys": [keys.tobytes()], "counts": [counts.tobytes()]})
    for batch in batches:
        for b, keys, counts in zip(*(batch[c].to_pylist() for c in ("bucket", "keys", "counts"))):
            if b != bucket and parts:
                yield row()
                parts, held, whole = [], 0, 0
            bucket = b
            parts.append((numbers(b, keys), np.frombuffer(counts, np.int64)))
            held += len(parts[-1][0])
            if held > 2 * whole + (1 << 20):
                parts = [joined()]
                held = whole = len(parts[0][0])
    if parts:
        yield row()


SMALL = np.array([0.0, *(math.lgamma(k / 2) for k in range(1, 64))])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at halves of whole numbers above 0."""
    big = np.maximum(x, 16.0)
    series = (big - 0.5) * np.log(big) - big + 0.5 * math.log(2 * math.pi) + 1 / (12 * big) - 1 / (360 * big ** 3) + 1 / (1260 * big ** 5)
    return np.where(x < 32, SMALL[np.minimum(2 * x, 63).astype(np.int64)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def own_share(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against that of its longer contexts, from their log probabilities."""
    return 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))


def estimate(count: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (count + 0.5) / (n + 1)


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int):
    """Run up the trees of the strings that share two context bytes.

    Yields for each of the eight decisions: the nodes at those two bytes, with
    their counts of all and of ones and their weighted log probability; and
    each string's node there and the probability of its bit, as mixed so far.
    """
    levels = [(keys.astype(np.int64) >> 8 * (5 - depth), counts, None)]
    for _ in range(depth - 2):
        k, c, _ = levels[-1]
        shorter, up = np.unique(k >> 16 << 8 | k & 255, return_inverse=True)
        levels.append((shorter, np.bincount(up, c, len(shorter)), up))
    for decision in range(8):
        mixed, place, below = None, np.arange(len(keys)), None
        for k, c, up in levels:
            node = k >> 8 - decision
            new = np.concatenate([[True], node[1:] != node[:-1]])
            first, at, bit = np.flatnonzero(new), np.cumsum(new) - 1, k >> 7 - decision & 1
            n, ones = np.add.reduceat(c, first), np.add.reduceat(c * bit, first)
            own = log_estimate(n - ones, ones)
            chance = estimate(np.where(bit == 1, ones[at], (n - ones)[at]), n[at])
            if up is None:
                mixed, weighted = chance, own
            else:
                longer = np.bincount(at[up[below[1]]], below[0], len(first))
                weighted = np.logaddexp(own, longer) - math.log(2)
                place = up[place]
                share = own_share(own, longer)[at][place]
                mixed = share * chance[place] + (1 - share) * mixed
            below = weighted, first
        yield (1 << decision | node[first], n, ones, weighted), (1 << decision | node[place], bit[place], mixed)


def tree_tops(depth: int):
    """Nodes at two context bytes: the nearer byte, node, counts and weighted log probability."""
    def run(batches):
        for batch in batches:
            parts = [(np.full(len(nodes[0]), bucket >> 8), *nodes) for bucket, keys, counts in zip(*(batch[c].to_pylist() for c in ("bucket", "keys", "counts")))
                     for nodes, _ in weigh(numbers(bucket, keys), np.frombuffer(counts, np.int64), depth)]
            if parts:
                near, node, n, ones, weighted = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_pydict({"near": near, "node": node, "n": n.astype(np.int64), "ones": ones.astype(np.int64), "weighted": weighted})
    return run


def top_mixes(tops: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For one context byte and for none: by byte and node, the own share and the estimates of 0 and 1."""
    table = np.zeros((3, 256, 256))
    sums = tops.groupBy("near", "node").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")).toArrow()
    for k, name in enumerate(("n", "ones", "weighted")):
        table[k, sums["near"].to_numpy(), sums["node"].to_numpy()] = sums[name].to_numpy()
    mixes = []
    for _ in range(2):
        n, ones, longer = table
        own = log_estimate(n - ones, ones)
        mixes.append((own_share(own, longer), estimate(n - ones, n), estimate(ones, n)))
        table = np.stack([n, ones, np.logaddexp(own, longer) - math.log(2)]).sum(axis=1, keepdims=True)
    return mixes


def word_totals(batches) -> Iterator[pa.RecordBatch]:
    """Number of training words, and of distinct ones, by bucket."""
    for batch in batches:
        counts = [np.frombuffer(c, np.int64) for c in batch["counts"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"n": [int(c.sum()) for c in counts], "distinct": [int((c > 0).sum()) for c in counts]})


def answers(mixes, depth: int):
    """Log probability (base 10) of the byte of each string, and the count of each word."""
    def run(batches):
        for batch in batches:
            found = []
            for bucket, keys, counts in zip(*(batch[c].to_pylist() for c in ("bucket", "keys", "counts"))):
                values = np.frombuffer(counts, np.int64)
                if bucket < WORDS:
                    total = np.zeros(len(values))
                    for _, (node, bit, mixed) in weigh(numbers(bucket, keys), values, depth):
                        for share, zero, one in mixes:
                            near = bucket >> 8 if len(share) > 1 else 0
                            mixed = share[near, node] * np.where(bit == 1, one[near, node], zero[near, node]) + (1 - share[near, node]) * mixed
                        total += np.log10(mixed)
                    values = total.astype(np.float32)
                found.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch["bucket"], batch["keys"], pa.array(found, pa.binary())], ["bucket", "keys", "found"])
    return run


def looked_up(batches) -> Iterator[pa.RecordBatch]:
    """Answer each block's questions from the row of answers that comes before them."""
    known, values = None, None
    for batch in batches:
        asked = pc.is_null(batch["found"]).to_numpy(zero_copy_only=False)
        out = []
        for bucket, keys, found in zip(*(batch[c].to_pylist() for c in ("bucket", "keys", "found"))):
            keys = numbers(bucket, keys)
            if found is not None:
                known, values = keys, np.frombuffer(found, np.float32 if bucket < WORDS else np.int64)
            else:
                out.append(values[np.searchsorted(known, keys)].tobytes())
        kept = batch.select(["block", "bucket", "keys"]).filter(pa.array(asked))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(out, pa.binary())], ["block", "bucket", "keys", "found"])


# ---- scores --------------------------------------------------------------------

def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def scores(depth: int, n: int, distinct: int):
    """Score texts with the answers that come before them, sorted by bucket, in each block."""
    def run(batches):
        block, answered, tables = None, [], None
        for batch in batches:
            at = batch["block"].to_numpy()
            change = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]]))
            for start, stop in zip(change[:-1], change[1:]):
                rows = batch.slice(start, stop - start)
                if at[start] != block:
                    block, answered, tables = at[start], [], None
                is_text = pc.is_null(rows["bucket"])
                told, texts = rows.filter(pc.invert(is_text)), rows.filter(is_text)
                answered += zip(*(told[c].to_pylist() for c in ("bucket", "keys", "found")))
                if texts.num_rows:
                    tables = tables or collected(answered)
                    answered = []
                    yield from scored(texts, tables, depth, n + distinct + 1)
    return run


def collected(answered: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
    """A block's strings with their log probabilities and its words with their counts, each in order."""
    near = [(b, numbers(b, k), f) for b, k, f in answered]
    return [(np.concatenate([(b << 32) + k.astype(np.int64) for b, k, _ in near if b < WORDS]),
             np.concatenate([np.frombuffer(f, np.float32) for b, _, f in near if b < WORDS]).astype(float)),
            (np.concatenate([k for b, k, _ in near if b >= WORDS]), np.concatenate([np.frombuffer(f, np.int64) for b, _, f in near if b >= WORDS]))]


def scored(rows: pa.RecordBatch, tables, depth: int, words_and_one: int) -> Iterator[pa.RecordBatch]:
    start = 0
    for part in text_slices(rows["text"], SLICE_BYTES):
        data, ends = framed(part, depth)
        values = []
        for (known, value), (keys, stops) in zip(tables, (strings(data, ends, depth), words(data, ends))):
            coded = pa.array(keys).dictionary_encode()
            values += [value[np.searchsorted(known, coded.dictionary.to_numpy())][coded.indices.to_numpy()], stops]
        logs, ends, times, word_ends = values
        base = np.log10((times + 1) / words_and_one)
        columns = (np.diff(ends, prepend=0) - 1, row_sums(logs, ends), np.diff(word_ends, prepend=0), row_sums(times > 0, word_ends), row_sums(base, word_ends))
        yield pa.RecordBatch.from_arrays([rows["id"].slice(start, len(part)), *map(pa.array, columns)],
                                         ["id", "n_bytes", "score", "n_tokens", "n_known", "base_score"])
        start += len(part)


def score_texts(docs: DataFrame, learn: str, depth: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the texts of rows where ``learn`` is true and score all texts.

    Texts are taken with A-Z in lower case, as UTF-8 bytes with an end behind
    them; contexts reach back ``depth`` bytes, 2 to 5.  Returns for each row:
    id, n_bytes, score (log10 probability of the whole text with its end),
    bits_per_byte (code length by that score, the end counted as a byte),
    n_tokens (words and the end), n_known (those met in training),
    train_tokens, and base_score (log10 probability by word counts plus one).
    Null and empty texts consist of their end alone.  Repeated rows are scored
    one by one.  Without training texts every bit has probability 1/2.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(learn).alias("learn"))
    kind = rows.schema["id"].dataType.simpleString()
    made = staged(rows.mapInArrow(blocks(depth), f"block long, id {kind}, text string, bucket int, keys binary, counts binary"), "text-blocks")
    asked = made.where("bucket is not null").select("block", "bucket", "keys", "counts")
    sums = "bucket int, keys binary, counts binary"
    some = asked.repartition("bucket", F.pmod(F.hash("block"), F.lit(SPREAD))).sortWithinPartitions("bucket").select("bucket", "keys", "counts").mapInArrow(merged, sums)
    model = staged(some.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merged, sums), "string-counts")

    tops = model.where(F.col("bucket") < WORDS).mapInArrow(tree_tops(depth), "near long, node long, n long, ones long, weighted double")
    mixes = top_mixes(tops)
    known = staged(model.mapInArrow(answers(mixes, depth), "bucket int, keys binary, found binary"), "string-chances")
    totals = model.where(F.col("bucket") >= WORDS).mapInArrow(word_totals, "n long, distinct long").agg(F.sum("n"), F.sum("distinct")).first()
    n, distinct = (t or 0 for t in totals)

    last = F.when(F.col("bucket") < WORDS, SPREAD - 1).otherwise(0)
    spread = known.select(F.explode(F.sequence(F.lit(0), last)).alias("part"), F.lit(-1).cast("long").alias("block"), "bucket", "keys", "found")
    asking = asked.select(F.pmod(F.hash("block"), last + 1).alias("part"), "block", "bucket", "keys", F.lit(None).cast("binary").alias("found"))
    told = (spread.union(asking).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "block")
            .select("block", "bucket", "keys", "found").mapInArrow(looked_up, "block long, bucket int, keys binary, found binary"))
    texts = made.where("bucket is null").select("block", "bucket", "keys", F.lit(None).cast("binary").alias("found"), "id", "text")
    ready = told.select("*", F.lit(None).cast(kind).alias("id"), F.lit(None).cast("string").alias("text")).union(texts)
    found = ready.repartition("block").sortWithinPartitions("block", F.asc_nulls_last("bucket")).mapInArrow(
        scores(depth, n, distinct), f"id {kind}, n_bytes long, score double, n_tokens long, n_known long, base_score double")
    return found.select("id", "n_bytes", "score", (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
                         "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score")
