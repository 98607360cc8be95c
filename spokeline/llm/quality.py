"""Text quality without hand-made labels.

Simple heuristics vote on every document: good, bad or no opinion.  They overlap
and err, each in its own way.  Expectation-maximisation estimates how accurate
each is from how they agree over the whole corpus, and from that how likely each
document is good given its votes.  A linear model over hashed word shapes learns
these likelihoods and scores every document, also where the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.words import Words, hash_windows, hash_words, mix, split_words, window_starts

#: For each measure: at or below the first bound a document is good, at or above the second it is bad.
HEURISTICS = {
    "symbols": (0.06, 0.12),  # characters that are no letter, digit, space or Latin-1 accent
    "capitals": (0.15, 0.45),  # capital letters among ASCII letters
    "digits": (0.05, 0.25),  # digits among characters
    "repeats": (0.03, 0.15),  # words equal to the one before
    "echoes": (0.08, 0.25),  # words that begin a run of three seen before in the text
    "odd words": (0.05, 0.15),  # words without any letter
    "marked words": (0.35, 0.6),  # words that end in no letter
    "long words": (0.02, 0.1),  # words of over 40 bytes
}
#: A bad vote needs this many words; fewer say too little.
ENOUGH = 8
#: A heuristic condemns at most this share of good documents.
FALSE_ALARMS = 0.01
FEATURES = 1 << 16
_KIND = np.zeros(256, dtype=np.uint8)  # 0 other, 1 capital, 2 small letter or part of one, 3 digit, 4 space
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58], _KIND[[32, 9, 10, 11, 12, 13]] = 1, 2, 2, 3, 4
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(words: Words, hashes: np.ndarray) -> np.ndarray:
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    return same


def _echoes(words: Words, hashes: np.ndarray) -> np.ndarray:
    at = window_starts(words, 3)
    out = np.zeros(len(hashes), dtype=bool)
    _, first = np.unique(mix(hash_windows(hashes, 3)[at] + words.owner[at].astype(np.uint64)), return_index=True)
    out[at] = True
    out[at[first]] = False
    return out


def measures(words: Words) -> np.ndarray:
    """One row per document, one column per heuristic; NaN for documents without words."""
    kind = _KIND[words.data]
    by_kind = [_per_row(kind == k, words.offsets) for k in range(4)]
    size = np.maximum(np.diff(words.offsets), 1)
    letters = np.concatenate([[0], np.cumsum((kind == 1) | (kind == 2))])
    n = np.maximum(words.counts, 1)
    hashes = hash_words(words)
    columns = [
        by_kind[0] / size,
        by_kind[1] / np.maximum(by_kind[1] + by_kind[2], 1),
        by_kind[3] / size,
        _per_row(_repeated(words, hashes), words.first) / n,
        _per_row(_echoes(words, hashes), words.first) / n,
        _per_row(letters[words.ends] == letters[words.starts], words.first) / n,
        _per_row(~np.isin(kind[words.ends - 1], (1, 2)), words.first) / n,
        _per_row(words.ends - words.starts > 40, words.first) / n,
    ]
    return np.where(words.counts[:, None] > 0, np.column_stack(columns), np.nan)


def votes(words: Words) -> list[str]:
    """A character for each heuristic: ``g`` good, ``b`` bad, ``-`` no opinion.  Texts without words are bad throughout."""
    found = measures(words)
    good, bad = np.array(list(HEURISTICS.values())).T
    marks = np.where(np.isnan(found) | (found >= bad), "b", np.where(found <= good, "g", "-"))
    marks[(marks == "b") & ((words.counts > 0) & (words.counts < ENOUGH))[:, None]] = "-"
    return ["".join(row) for row in marks.tolist()]


def estimate_goodness(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The likelihood that a document is good, for each pattern of votes, from how often each occurs.

    Heuristics count as independent given the truth.  The start is the share of
    good votes, so "good" keeps its meaning.
    """
    if not patterns:
        return {}
    keys, weight = list(patterns), np.array(list(patterns.values()), dtype=float)
    cast = np.array([["g-b".index(v) for v in k] for k in keys])
    opinion = np.maximum((cast != 1).sum(axis=1), 1)
    good = np.clip(((cast == 0).sum(axis=1) - 1.5 * (cast == 2).sum(axis=1)) / opinion, 0.02, 0.98)
    for _ in range(rounds):
        sides = []
        for share, most in ((weight * good, FALSE_ALARMS), (weight * (1 - good), 1.0)):
            chance = np.array([[share[cast[:, h] == v].sum() + 0.5 for v in range(3)] for h in range(cast.shape[1])])
            chance /= chance.sum(axis=1, keepdims=True)
            chance[:, 2] = np.minimum(chance[:, 2], most)
            sides.append(np.log(share.sum() + 0.5) + np.log(chance[np.arange(cast.shape[1]), cast]).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -50, 50)))
    return dict(zip(keys, good.tolist(), strict=True))


def hashed_features(words: Words) -> np.ndarray:
    """For each word a pair of features: its shape, and its shape with that of the word before."""
    shapes = hash_words(Words(_SHAPE[words.data], words.starts, words.ends, words.first, words.offsets))
    shapes = np.where(_repeated(words, hash_words(words)), np.uint64(1), shapes)
    before = np.roll(shapes, 1)
    before[words.first[:-1][words.counts > 0]] = 0
    pairs = mix(shapes + before * np.uint64(3))
    return np.column_stack([shapes % np.uint64(FEATURES), pairs % np.uint64(FEATURES)]).astype(np.int64)


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        """From 0 (bad) to 1 (good) for each document; 0 for texts without words."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[hashed_features(words)].sum(axis=1))]) if len(words.starts) else np.zeros(1)
        mean = (total[words.first[1:]] - total[words.first[:-1]]) / (words.counts + ENOUGH)
        return np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50))), 0.0)


def fit_scorer(rows: list[tuple[str, float]], rounds: int = 150, rate: float = 0.5) -> Scorer:
    """Logistic regression of the likelihoods on mean hashed features, by adaptive gradient steps."""
    words = split_words(pa.array([t for t, _ in rows], pa.string()))
    target, columns = np.array([y for _, y in rows]), hashed_features(words)
    cells, values = np.unique(words.owner[:, None] * FEATURES + columns, return_counts=True)
    row, column = cells // FEATURES, cells % FEATURES
    value = values / (words.counts + ENOUGH)[row]
    weights, bias = np.zeros(FEATURES), 0.0
    seen, seen_bias = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        miss = target - 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weights[column], len(rows)) + bias, -50, 50)))
        g = np.bincount(column, value * miss[row], FEATURES) / len(rows) - 1e-7 * weights
        seen += g * g
        seen_bias += miss.mean() ** 2
        weights += rate * g / np.sqrt(seen)
        bias += rate * miss.mean() / np.sqrt(seen_bias)
    return Scorer(weights, bias)


def score_quality(docs: DataFrame, sample: int = 4000, least: float = 0.5) -> DataFrame:
    """(doc_id, votes, likelihood, score, keep) of every row of ``docs`` (``doc_id``, ``text``).

    ``likelihood`` is what the votes alone say, ``score`` the model's judgement,
    ``keep`` whether that reaches ``least``.  Votes are counted over all
    documents; the model is fitted on about ``sample`` of them, picked by hash.
    Null texts and texts without words score 0.  Repeated rows come back as
    often as they came; other columns are ignored.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                yield pa.RecordBatch.from_arrays([pa.array(votes(split_words(batch.column("text").slice(at, 500))), pa.string())], names=["votes"])

    # at most three to the power of the number of heuristics
    patterns = {r["votes"]: r["count"] for r in texts.mapInArrow(vote, "votes string").groupBy("votes").count().collect()}
    likelihood = estimate_goodness(patterns)
    share = min(1.0, sample / max(1, sum(patterns.values())))
    picked = texts.where("text is not null").where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) < share * (1 << 30)).select("text").collect()
    rows = [r["text"] for r in picked]
    scorer = fit_scorer([(t, likelihood[v]) for t, v in zip(rows, votes(split_words(pa.array(rows, pa.string()))), strict=True)]) if rows else Scorer(np.zeros(FEATURES), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = split_words(part.column("text"))
                cast, scores = votes(words), scorer.score(words)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(cast, pa.string()), pa.array([likelihood[v] for v in cast]), pa.array(scores), pa.array(scores >= least)], names=["doc_id", "votes", "likelihood", "score", "keep"])

    return texts.mapInArrow(score, "doc_id long, votes string, likelihood double, score double, keep boolean")
