"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
most frequent first.  A text gets the same kind of list, and its distance to a
profile is the sum over its n-grams of how far each stands out of place there;
n-grams that the profile lacks count as fully out of place.  The nearest profile
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.words import release_memory

UNKNOWN = "und"
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as packed code points, and their counts.

    Case is ignored, and whatever is no letter separates words like a space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one separator after each word
    line = np.concatenate([[_SPACE], np.where(letter, points, _SPACE)[keep], [_SPACE]]).astype(np.uint64)
    pairs = line[:-1] << np.uint64(21) | line[1:]
    return np.unique(np.concatenate([line[line != _SPACE], pairs, pairs[:-1] << np.uint64(21) | line[2:]]), return_counts=True)


def _most_frequent(found: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; ties go by their code points."""
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Every language's ranks over the n-grams that any profile lists; ``size`` where one lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 (nothing in common) to 1 (the same order)."""
        own = _most_frequent(*grams(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        out_of_place = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))[:, None]), self.size).sum(axis=0)
        best = int(np.argmin(out_of_place))
        return self.languages[best], 1.0 - float(out_of_place[best]) / (self.size * len(own))


def learn_profiles(labelled: DataFrame, size: int = 300, documents: int = 3000) -> Profiles:
    """Profiles of all languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``documents`` whole texts of each language are read, picked by a hash
    of their id; a language with fewer is read in full.  Rows without text or
    language teach nothing.
    """
    known = labelled.where("text is not null and lang is not null").select(F.col("doc_id"), F.col("text").cast("string"), "lang")
    share = {r["lang"]: documents / r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not share:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64), size)
    limit = F.create_map(*[x for lang, part in share.items() for x in (F.lit(lang), F.lit(min(part, 1.0)))])
    picked = known.where((F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) / (1 << 20)) < limit[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, list] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                totals.setdefault(lang, []).append(grams(text))
            for lang, parts in totals.items():
                found, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([c for _, c in parts]), len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(sums)], names=["lang", "gram", "n"])

    totals = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= size).collect()
    languages = sorted({r["lang"] for r in top})
    every = np.unique(np.array([r["gram"] for r in top], dtype=np.int64).view(np.uint64))
    ranks = np.full((len(every), len(languages)), size, dtype=np.int64)
    for r in top:
        ranks[np.searchsorted(every, np.uint64(r["gram"])), languages.index(r["lang"])] = r["place"] - 1
    return Profiles(languages, every, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (``doc_id``, ``text``), from its whole text.

    Null texts and texts without letters are ``und`` with score 0, and so is
    everything if no profile was learned.  Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(work, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles, least: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose language is known, with a score above ``least``; all columns stay as they are."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(t) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([lang != UNKNOWN and score > least for lang, score in found], pa.bool_()))
        release_memory()

    return docs.mapInArrow(work, docs.schema)
