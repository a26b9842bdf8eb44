"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
computed by the forward algorithm; a text's is the product over its words.
Piece probabilities are fitted by expectation-maximisation on word counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assura.llm.staging import drawn_texts, fingerprint, staged
from assura.llm.text_batches import SLICE_BYTES, distinct_words, text_slices

START = "▁"
UNDETERMINED = "und"
#: After every so many letters of a word its sums are divided by the last one, which keeps them in range.
RUN = 60
#: Letters, and sums over pieces, that are held at a time.
CELLS = 1 << 20
NONE, UNKNOWN = 0, 1
#: Factor per letter that keeps products of piece probabilities near 1.
SCALE = 16.0
SMOOTHING = 0.1
PREDICTION = "struct<lang:string,score:double>"


def rolled(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Extend hashes of strings by one more letter each."""
    return (hashes + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Pieces as sorted hashes, and the length of the longest."""
    hashes: np.ndarray
    longest: int

    def __len__(self) -> int:
        return len(self.hashes)


def letter_pieces(model_file: str) -> Pieces:
    """All pieces made of letters in a SentencePiece vocabulary, lower-cased."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    names = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    fit = [p for p in names if p == START or p.removeprefix(START).isalpha()]
    hashes = np.unique([reduce(rolled, np.array([*map(ord, p)], np.uint64), np.zeros(1, np.uint64))[0] for p in fit])
    return Pieces(hashes, max(map(len, fit)))


def letter_runs(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}]+")


def lattices(words: list[str], pieces: Pieces, languages: int = 1):
    """Group words by length; yield their places, the marked length, and the pieces that start at each letter.

    These are (length, piece of each word or NONE).  Groups are of bounded size, but for single longer words.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if words else []:
        size = int(sizes[same[0]])
        most = max(1, CELLS // (size + pieces.longest * languages))
        for at in (same[i:i + most] for i in range(0, len(same), most)):
            letters = np.array([START + words[k] for k in at.tolist()]).view(np.uint32).reshape(len(at), size).T.astype(np.uint64)
            edges = [[] for _ in range(size)]
            hashes = np.zeros_like(letters)
            for length in range(1, min(pieces.longest, size) + 1):
                hashes = rolled(hashes[:size - length + 1], letters[length - 1:])
                place = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces) - 1)
                ids = np.where(pieces.hashes[place] == hashes, place + UNKNOWN + 1, UNKNOWN if length == 1 else NONE).astype(np.int32)
                for start in np.flatnonzero(ids.any(axis=1)).tolist():
                    edges[start].append((length, ids[start]))
            yield at, size, edges


def scaled(probabilities: np.ndarray, length: int) -> np.ndarray:
    return probabilities * SCALE ** length


def word_scores(words: list[str], pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    scores = np.zeros((len(words), probabilities.shape[1]))
    by_length = {n: scaled(probabilities, n) for n in range(1, pieces.longest + 1)}
    for at, size, edges in lattices(words, pieces, probabilities.shape[1]):
        # No piece reaches further than the longest, so the sums of later letters take the place of earlier ones.
        forward = np.zeros((pieces.longest + 1, len(at), probabilities.shape[1]))
        forward[0] = 1
        logs = np.zeros(forward.shape[1:])
        for start in range(size):
            here = forward[start % len(forward)]
            if start and start % RUN == 0:
                logs += np.log(here)
                forward /= here.copy()
            for length, ids in edges[start]:
                forward[(start + length) % len(forward)] += here * by_length[length][ids]
            here[:] = 0
        scores[at] = np.log(forward[size % len(forward)]) + logs - size * np.log(SCALE)
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in the words, each weighted by its count."""
    total = np.zeros(len(probabilities))
    by_length = {n: scaled(probabilities, n) for n in range(1, pieces.longest + 1)}
    for at, size, edges in lattices(words, pieces):
        forward, backward = (np.zeros((size + 1, len(at))) for _ in range(2))
        forward[0] = 1
        divisors = {}
        for start in range(size):
            if start and start % RUN == 0:
                divisors[start] = forward[start].copy()
                forward[start:start + pieces.longest] /= divisors[start]
            for length, ids in edges[start]:
                forward[start + length] += forward[start] * by_length[length][ids]
        backward[size] = counts[at] / forward[size]
        for start in reversed(range(size)):
            for length, ids in edges[start]:
                rest = by_length[length][ids] * backward[start + length]
                backward[start] += rest
                np.add.at(total, ids, forward[start] * rest)
            if start in divisors:
                backward[start:start + pieces.longest] /= divisors[start]
    return total


def count_words(batches):
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in text_slices(texts):
                words, at, _ = distinct_words(letter_runs(part))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words, pa.string()),
                                                  "n": np.bincount(at, minlength=len(words)).astype(np.int64)})


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in text_slices(texts, SLICE_BYTES // max(1, len(self.languages) // 4)):
            words, at, ends = distinct_words(letter_runs(part))
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            logs = np.zeros((len(ends), max(1, len(self.languages))))
            for k, of_words in enumerate(word_scores(words, self.pieces, self.probabilities).T):
                known = np.concatenate([[0.0], np.cumsum(of_words[at])])
                logs[:, k] = known[ends] - known[starts]
            best = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            some = (ends > starts) & bool(self.languages)
            langs += [self.languages[b] if s else UNDETERMINED for b, s in zip(best.tolist(), some.tolist())]
            scores.append(np.where(some, share, 0.0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    def column(self, text: Column) -> Column:
        """Struct of lang and score (its probability if all languages are equally likely) for a text column.

        Null texts and texts without a letter are ``und`` with score 0.
        """
        return F.arrow_udf(self.predict, PREDICTION)(text)


def train(labelled: DataFrame, model_file: str, most_documents: int = 1000, steps: int = 3, text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Fit piece probabilities for each language of ``labelled``.

    About ``most_documents`` whole texts of each language are read, copies of
    a text in proportion; rows without a language are left out.  Without any
    labelled row the model finds every text ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = letter_pieces(model_file)
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 2, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_documents / n))])
    words = staged(drawn_texts(rows.withColumn("text_hash", fingerprint(F.col("text"))), share[F.col("lang")], by=("lang",)).mapInArrow(count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    probabilities = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces))
    for _ in range(steps):
        probabilities[NONE] = 0
        now = probabilities

        def expect(batches):
            for batch in batches:
                for k, lang in enumerate(languages):
                    own = batch.filter(pc.equal(batch["lang"], lang))
                    if own.num_rows:
                        uses = expected_pieces(own["word"].to_pylist(), own["n"].to_numpy(), pieces, now[:, k])
                        at = np.flatnonzero(uses)
                        yield pa.RecordBatch.from_pydict({"lang": np.full(len(at), k), "piece": at, "uses": uses[at]})

        uses = words.mapInArrow(expect, "lang long, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toArrow()
        probabilities = np.full_like(now, SMOOTHING)
        probabilities[uses["piece"].to_numpy(), uses["lang"].to_numpy()] += uses["uses"].to_numpy()
        probabilities /= probabilities.sum(axis=0)
    probabilities[NONE] = 0
    return LanguageModel(languages, pieces, probabilities)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose language the model tells with at least ``least_score``, all columns kept."""
    rows = docs.select(F.struct("*").alias("_row"), model.column(F.col(text_col)).alias("_found"))
    return rows.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= least_score)).select("_row.*")
