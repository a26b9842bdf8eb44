"""Adaptive range coding of token ids by mixed predictions of order 0 to 2.

The ids of a block are dealt to lanes that are coded side by side and share one
model.  It guesses that the id follows which followed the same two ids last
time, or the same one; how much of the range each guess gets is learnt from how
often guesses with such records were right.  The rest of the range belongs to
the ids themselves, by how often they came unguessed before.  Each block starts
with a fresh model and has a checksum, so blocks can be read alone.  All
arithmetic is on integers, so every machine decodes alike.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1 << 22
LANES = 4096
#: Steps a lane has at least, where there are enough ids.
LEAST_STEPS = 256
PAIRS = 1 << 19
#: Parts of the range that are dealt to guesses, and to single ids.
GUESS_BITS, ID_BITS = 11, 20
WORD = np.uint64(32)
LEAST_WIDTH = np.uint64(1 << 32)
#: A guess's next record, by twice its record (0 to 15) and whether it was right.
RECORDS = np.array([[n >> 1, min(n + 1, 15)] for n in range(16)]).reshape(-1)


def shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Cumulative shares of the last axis, each at least 1, of a range of 2 ** bits."""
    n = counts.shape[-1]
    total = np.cumsum(counts, axis=-1)
    below = np.zeros((*counts.shape[:-1], n + 1), np.uint64)
    below[..., 1:] = total * ((1 << bits) - n) // total[..., -1:] + np.arange(1, n + 1)
    return below


class Model:
    """What the lanes of a block have learnt together from the ids so far."""

    def __init__(self, lanes: int, vocabulary: int):
        self.last = self.before = np.zeros(lanes, np.int64)
        #: The id seen last after one id or two, times 16, plus how well it did.
        self.after_one, self.after_two = np.zeros(vocabulary, np.int64), np.zeros(PAIRS, np.int64)
        #: By records of both guesses: how often order 2 was right, only order 1, or neither.
        self.outcomes = np.ones((512, 4), np.int64) * [1, 1, 1, 0]
        self.counts = np.ones(vocabulary, np.int64)
        self.results, self.unguessed, self.steps = [], [], 0
        self.weigh()
        self.count()

    def weigh(self) -> None:
        if self.results:
            self.outcomes += np.bincount(np.concatenate(self.results), minlength=2048).reshape(512, 4)
        self.results = []
        self.edges = shares(self.outcomes[:, :3], GUESS_BITS).reshape(-1)

    def count(self) -> None:
        if self.unguessed:
            self.counts += 8 * np.bincount(np.concatenate(self.unguessed), minlength=len(self.counts))
        self.unguessed = []
        self.below = shares(self.counts, ID_BITS)
        self.ids = np.repeat(np.arange(len(self.counts)), np.diff(self.below).astype(np.int64))

    def predict(self) -> np.ndarray:
        """Make two guesses for each lane; returns the row of their records."""
        self.pair = (self.last * 0x9E3779B1 + self.before * 0x85EBCA6B >> 12) & (PAIRS - 1)
        self.one, self.two = self.after_one[self.last], self.after_two[self.pair]
        self.guess_one, self.guess_two = self.one >> 4, self.two >> 4
        self.record = ((self.one & 15) << 5 | (self.two & 15) << 1 | (self.guess_one == self.guess_two)) << 2
        return self.record

    def learn(self, ids: np.ndarray, outcome: np.ndarray, unguessed: np.ndarray) -> None:
        for seen, at, found, guess in ((self.after_one, self.last, self.one, self.guess_one), (self.after_two, self.pair, self.two, self.guess_two)):
            seen[at] = ids << 4 | RECORDS[(found & 15) << 1 | (guess == ids)]
        self.results.append(self.record + outcome)
        self.unguessed.append(unguessed)
        self.last, self.before = ids, self.last
        self.steps += 1
        if self.steps % 16 == 0 or self.steps < 4:
            self.weigh()
        if self.steps % 128 == 0 or self.steps in (1, 4, 16, 48):
            self.count()


class Interval:
    """Low end and width of each lane's range; words of 32 bits leave at the top as they settle."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)

    def narrow(self, start: np.ndarray, stop: np.ndarray, bits: int, lanes=slice(None)) -> None:
        unit = self.width[lanes] >> np.uint64(bits)
        self.low[lanes] += unit * start
        self.width[lanes] = unit * (stop - start)

    def settle(self, shift) -> None:
        while len(lanes := np.flatnonzero(self.width < LEAST_WIDTH)):
            low, width = self.low[lanes], self.width[lanes]
            edge = low + width - np.uint64(1) >> WORD << WORD
            if (edge > low).any():  # the top word is still open: go on with the larger side
                left = np.where(edge > low, edge - low, width)
                low = np.where(width - left > left, edge, low)
                width = np.maximum(left, width - left)
            shift(lanes, low >> WORD)
            self.low[lanes], self.width[lanes] = low << WORD, width << WORD


def lanes_for(n: int) -> int:
    return min(LANES, max(1, n // LEAST_STEPS))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code the ids of a block; the words of all lanes stand in the order in which they are read."""
    lanes = lanes_for(len(ids))
    steps = -(-len(ids) // lanes)
    rows = np.zeros(lanes * steps, np.uint32)
    rows[:len(ids)] = ids
    model, interval, every = Model(lanes, vocabulary), Interval(lanes), np.arange(lanes)
    owners, words = [], []

    def shift(at: np.ndarray, word: np.ndarray) -> None:
        owners.append(at.astype(np.uint16))
        words.append(word.astype("<u4"))

    for now in np.ascontiguousarray(rows.reshape(lanes, steps).T):
        now = now.astype(np.int64)
        record = model.predict()
        outcome = np.where(model.guess_two == now, 0, 2 - (model.guess_one == now))
        interval.narrow(model.edges[record + outcome], model.edges[record + outcome + 1], GUESS_BITS)
        rest = np.flatnonzero(outcome == 2)
        interval.narrow(model.below[now[rest]], model.below[now[rest] + 1], ID_BITS, rest)
        interval.settle(shift)
        model.learn(now, outcome, now[rest])
    read = [every.astype(np.uint16)] * 2 + owners
    for _ in range(2):
        shift(every, interval.low >> WORD)
        interval.low <<= WORD
    ordered = np.empty(sum(map(len, words)), "<u4")
    ordered[np.argsort(np.concatenate(read), kind="stable")] = np.concatenate(words)[np.argsort(np.concatenate(owners), kind="stable")]
    return ordered.tobytes()


def decode_block(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    lanes = lanes_for(n)
    steps = -(-n // lanes)
    model, interval = Model(lanes, vocabulary), Interval(lanes)
    words = np.frombuffer(data, "<u4").astype(np.uint64)
    code = np.zeros(lanes, np.uint64)
    for first in words[:2 * lanes].reshape(2, lanes):
        code = code << WORD | first
    place = 2 * lanes

    def shift(at: np.ndarray, _: np.ndarray) -> None:
        nonlocal place
        code[at] = code[at] << WORD | words[place:place + len(at)]
        place += len(at)

    found = np.zeros((steps, lanes), "<u4")
    for step in range(steps):
        record = model.predict()
        aim, unit = code - interval.low, interval.width >> np.uint64(GUESS_BITS)
        outcome = (aim >= unit * model.edges[record + 1]).astype(np.int64) + (aim >= unit * model.edges[record + 2])
        interval.narrow(model.edges[record + outcome], model.edges[record + outcome + 1], GUESS_BITS)
        rest = np.flatnonzero(outcome == 2)
        single = model.ids[(code[rest] - interval.low[rest]) // (interval.width[rest] >> np.uint64(ID_BITS))]
        interval.narrow(model.below[single], model.below[single + 1], ID_BITS, rest)
        interval.settle(shift)
        now = np.where(outcome == 0, model.guess_two, model.guess_one)
        now[rest] = single
        found[step] = now
        model.learn(now, outcome, single)
    return found.T.reshape(-1)[:n]


def encode(ids: np.ndarray, vocabulary: int) -> list[dict]:
    """Code ids below ``vocabulary`` (at most half a million) as blocks: n (ids), crc32 (of the coded data), data."""
    parts = (ids[start:start + BLOCK] for start in range(0, len(ids), BLOCK))
    return [{"n": len(part), "crc32": zlib.crc32(data), "data": data} for part in parts for data in [encode_block(part, vocabulary)]]


def decode(blocks: list[dict], vocabulary: int) -> np.ndarray:
    """The ids of some blocks one after the other; a block whose checksum differs is an error."""
    found = [np.zeros(0, "<u4")]
    for block in blocks:
        if zlib.crc32(block["data"]) != block["crc32"]:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        found.append(decode_block(block["data"], block["n"], vocabulary))
    return np.concatenate(found)
