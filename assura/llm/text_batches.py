"""Arrow helpers for functions that read whole texts batch by batch inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut ``texts`` into runs of about ``most_bytes``, so that memory follows bytes and not rows; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def distinct_words(words: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct non-empty words of a list array, the words of all rows as places in that list, and row ends."""
    flat = words.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    kept = np.concatenate(([0], np.cumsum(full)))
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), kept[ends]
