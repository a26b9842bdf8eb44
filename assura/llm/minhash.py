"""MinHash sketches of word shingles.

Words are hashed once per distinct word of a batch, shingles are mixed from
word hashes, and each of many universal hash functions keeps its minimum over
a document's distinct shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assura.llm.text_batches import distinct_words, text_slices

BANDS = 24
ROWS = 6
SEED = 20_011
CHUNK = 1 << 16


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, length: int):
    """Yield each text's set of distinct word shingles as a sorted array of 64-bit hashes.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than ``length`` has all of them as its one shingle; a text
    without words has none.
    """
    for part in text_slices(texts):
        words, at, ends = distinct_words(pc.ascii_split_whitespace(pc.ascii_lower(part)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))[at]
        runs = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
        for k in range(length if len(runs) else 0):
            runs = mixed(runs + hashes[k:k + len(runs)])
        start = 0
        for end in ends.tolist():
            n = end - start
            if n >= length:
                yield np.unique(runs[start:end - length + 1])
            elif n:
                whole = np.zeros(1, np.uint64)
                for k in range(start, end):
                    whole = mixed(whole + hashes[k:k + 1])
                yield mixed(whole + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            start = end


def hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    return (rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, count, dtype=np.uint32))


def minima(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over a non-empty set."""
    a, b = family
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(a[:, None] * low[None, i:i + CHUNK] + b[:, None]).min(axis=1) for i in range(0, len(low), CHUNK)]
    return np.minimum.reduce(parts)


def sketch(texts: pa.Array, length: int) -> pa.StructArray:
    """Per text: n (set size), digest (128 bits naming the set), bands (bucket keys), signature (a byte per minimum)."""
    family = hash_family(BANDS * ROWS)
    n, digests, bands, signatures = [], [], [], []
    for shingles in shingle_sets(texts, length):
        n.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        if len(shingles):
            smallest = minima(shingles, family)
            signatures.append((smallest & np.uint32(255)).astype(np.uint8).tobytes())
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in smallest.reshape(BANDS, ROWS).T:
                keys = mixed(keys + column)
            bands.append(keys.view(np.int64))
        else:
            signatures.append(b"")
            bands.append(np.zeros(0, np.int64))
    ends = np.cumsum([0, *map(len, bands)])
    keys = pa.array(np.concatenate([np.zeros(0, np.int64), *bands]))
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys),
         pa.array(signatures, pa.binary())], ["n", "digest", "bands", "signature"])


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal minima in signatures, corrected for bytes that agree by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def signature_bytes(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), -1)


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated similarity of pairs of signatures."""
    return pa.array(similarity(signature_bytes(left), signature_bytes(right)))
