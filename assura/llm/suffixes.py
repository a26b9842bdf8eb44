"""Order all suffixes of a string by a difference cover, and find those that share a prefix.

Suffixes at places 1 and 2 modulo 3 are the sample.  Their first three
symbols are sorted and named; where names repeat, the string of names is
ordered the same way.  The remaining suffixes follow from one symbol and the
rank of the sample suffix behind it, and are merged in.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 15
#: Keys below this are named with a table, others by sorting.
TABLE = 1 << 25


def named(*columns: np.ndarray) -> np.ndarray:
    """Names 1, 2, ... of rows in sorted order; equal rows share a name."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        most = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // most:
            key = named(key)
        key = key * most + column
    if key.max(initial=0) < TABLE:
        present = np.zeros(int(key.max(initial=0)) + 1, bool)
        present[key] = True
        return np.cumsum(present, dtype=np.int32)[key].astype(np.int64)
    return np.unique(key, return_inverse=True)[1] + 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in their order; symbols are above 0."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    t = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    one, two, rest = (np.arange(k, n, 3) for k in (1, 2, 0))
    sample = np.concatenate([one, two])
    names = named(t[sample], t[sample + 1], t[sample + 2])
    if names.max() < len(sample):
        inner = suffix_order(np.concatenate([names[:len(one)] + 1, [1], names[len(one):] + 1]))
        inner = inner[inner != len(one)]
        order = sample[np.where(inner > len(one), inner - 1, inner)]
    else:
        order = sample[np.argsort(names, kind="stable")]
    rank = np.zeros(n + 4, np.int64)
    rank[order] = np.arange(1, len(order) + 1)

    width = len(order) + 1
    ones, twos = order[order % 3 == 1], order[order % 3 == 2]
    behind_one = lambda at: t[at] * width + rank[at + 1]
    rest = rest[np.argsort(behind_one(rest), kind="stable")]
    both = np.concatenate([rest, twos])
    behind_two = named(t[both], t[both + 1]) * width + rank[both + 2]
    before = np.searchsorted(behind_one(ones), behind_one(rest)) + np.searchsorted(behind_two[len(rest):], behind_two[:len(rest)])
    merged = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[place] = True
    merged[place], merged[~taken] = rest, order
    return merged


def repeated_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Number the ``starts`` so that two have one number when their next ``length`` bytes are equal.

    ``starts`` is a boolean array over the places of ``text``; each start has
    ``length`` bytes behind it.  Returns (places in suffix order, numbers).
    """
    order = suffix_order(text.astype(np.int64) + 1)
    order = order[starts[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), CHUNK):
        at = order[i - 1:i + CHUNK]
        rows = windows[at]
        new[i:i + CHUNK] = (rows[1:] != rows[:-1]).any(axis=1)
    return order, np.cumsum(new)
