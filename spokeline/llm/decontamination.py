"""Documents that give away benchmark items, verbatim or reworded.

The search is latent semantic retrieval.  Texts are cut into overlapping
passages and weighted by TF-IDF; a randomised singular value decomposition of
the benchmark's passages gives a few latent directions, in which a passage of
any document is compared with all items at once by cosine.  An item's passages
start at each of its words, as it can stand anywhere in a document.  In a passage
that a short item shares with other text the cosine can drown, so any run of a few
words that an item has too makes a candidate as well.  A candidate counts as a leak if the longest common subsequence of words
covers enough of the item, and enough of its last part, where the answer stands.

Document frequencies count all documents.  The index holds benchmark data only
and is built for blocks of items, so its size does not depend on the corpus or
on the benchmark; every passage of every document is searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.words import Words, hash_windows, hash_words, release_memory, split_words, window_starts

#: Words from one passage's start to the next; a passage is two steps long.
STEP = 12
#: Words in a row that a document and an item must share to be compared, however far apart their passages are.
RUN = 4
#: Benchmark items searched for at once.
BLOCK = 5000
#: A term in more than this share of half-passages is common; a half-passage with fewer than FEW others keeps its common ones.
COMMON, FEW = 0.002, 3
#: The weight of a word that no item has: that of a term in one half-passage of a thousand.
UNKNOWN = np.log(1000)
_WORD = re.compile(r"\w+")


def common_length(one: list[str], other: list[str]) -> int:
    """The length of the longest common subsequence, by one bit for each word of ``one``."""
    where: dict[str, int] = {}
    for i, w in enumerate(one):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for w in other:
        hit = row & where.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(one) - row.bit_count()


@dataclass
class Passages:
    """Weighted terms of passages: term ``terms[i]`` belongs to half-passage ``half[i]``."""

    terms: np.ndarray
    half: np.ndarray
    halves: int
    owner: np.ndarray
    start: np.ndarray
    unknown: np.ndarray
    """Words of each half-passage that the vocabulary lacks."""


def _halves(words: Words, vocabulary: np.ndarray) -> Passages:
    """Cut each text into steps and look its words up in a sorted vocabulary; other words drop out."""
    per_text = -(-words.counts // STEP)
    first = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(len(words.starts)) - words.first[words.owner]
    half = first[words.owner] + place // STEP
    hashes = hash_words(words)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    owner = np.repeat(np.arange(len(per_text)), per_text)
    return Passages(at[known], half[known], int(first[-1]), owner, (np.arange(first[-1]) - first[owner]) * STEP, np.bincount(half[~known], minlength=int(first[-1])))


def _vectors(p: Passages, directions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The latent vector of each passage: a half and, in the same text, the one after it.

    Its length is the share of the passage's weight in words that some item has,
    so a cosine with an item falls with every foreign word.
    """
    out = np.zeros((p.halves + 1, directions.shape[1]), dtype=np.float32)
    # the i-th term of every half at once: no half occurs twice in one addition
    telling = weights[p.terms] > 0
    half, terms = p.half[telling], p.terms[telling]
    turn = np.arange(len(half)) - np.searchsorted(half, half)
    for i in range(STEP):
        out[half[turn == i]] += directions[terms[turn == i]]
    known, unknown = np.bincount(half, weights[terms] ** 2, p.halves + 1), np.append(p.unknown * UNKNOWN**2, 0.0)
    joined = np.flatnonzero(np.append(p.owner[1:] == p.owner[:-1], False)) if p.halves else np.zeros(0, int)
    for sums in (out, known, unknown):
        sums[joined] += sums[joined + 1]
    share = np.sqrt(known / np.maximum(known + unknown, 1e-9))
    return (out * (share / np.sqrt(np.maximum((out * out).sum(axis=1), 1e-12)))[:, None].astype(np.float32))[:-1]


@dataclass
class Index:
    """A block of benchmark items, ready to be compared with any text."""

    ids: list
    words: list[list[str]]
    vocabulary: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    items: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray]]
    """By length, the sorted hashes of the items' word runs and the item of each."""
    near: float
    share: float
    answer: float

    def _shared_runs(self, words: Words, passages: Passages) -> np.ndarray:
        """Item and half-passage, as one number, of each word run that a text shares with an item."""
        hashes, pairs = hash_words(words), [np.zeros(0, np.int64)]
        begins = np.searchsorted(passages.owner, np.arange(len(words.counts)))
        for length, (runs, items) in self.runs.items():
            at = window_starts(words, length)
            found = hash_windows(hashes, length)[at]
            low = np.searchsorted(runs, found)
            hit = np.flatnonzero(runs[np.minimum(low, len(runs) - 1)] == found)
            times = np.searchsorted(runs, found[hit], side="right") - low[hit]
            item = items[np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            row = words.owner[at[hit]]
            pairs.append(item * passages.halves + np.repeat(begins[row] + (at[hit] - words.first[row]) // STEP, times))
        return np.concatenate(pairs)

    def leaks(self, column: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item, share of the item found) for each item that a text gives away."""
        words = split_words(column, lower=True)
        passages = _halves(words, self.vocabulary)
        vectors, pairs = _vectors(passages, self.directions, self.weights), [self._shared_runs(words, passages)]
        together = max(1, (1 << 22) // len(self.vectors))
        for at in range(0, passages.halves, together):
            p, q = np.divmod(np.flatnonzero(vectors[at : at + together] @ self.vectors.T >= self.near), len(self.vectors))
            pairs.append(self.items[q] * passages.halves + at + p)
        candidates = {}
        for pair in np.unique(np.concatenate(pairs)).tolist():
            item, half = divmod(pair, passages.halves)
            candidates.setdefault((int(passages.owner[half]), item), []).append(int(passages.start[half]))
        out = []
        for (row, item), starts in candidates.items():
            wanted, size = self.words[item], len(self.words[item])
            best, reached = 0.0, -1
            for start in starts:
                if start <= reached:  # the last stretch held this passage too
                    continue
                reached = start + STEP
                a, b = words.first[row] + max(0, start - size), min(words.first[row + 1], words.first[row] + start + 2 * STEP + size) - 1
                found = _WORD.findall(words.data[words.starts[a] : words.ends[b]].tobytes().decode("utf-8", "replace"))
                share = common_length(wanted, found) / size
                if share > best and share >= self.share:
                    tail = wanted[-max(3, size // 4) :]
                    if common_length(tail, found) >= self.answer * len(tail):
                        best = share
                if best == 1.0:
                    break
            if best:
                out.append((row, item, best))
        return out


def _latent_directions(spark: SparkSession, texts: list[str], vocabulary: np.ndarray, weights: np.ndarray, rank: int, seed: int = 5) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, found by random projection.

    Spark's tasks multiply their share of the passages with the current basis;
    only sums as large as the basis come back.
    """
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(max(1, len(texts) // 1000))

    def times(basis: np.ndarray) -> np.ndarray:
        weighted = basis * weights[:, None]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for batch in batches:
                p = _halves(split_words(batch.column("text"), lower=True), vocabulary)
                sums = np.zeros((p.halves, basis.shape[1]))
                np.add.at(sums, p.half, weighted[p.terms])
                np.add.at(total, p.terms, sums[p.half])
            yield pa.RecordBatch.from_arrays([pa.array([(total * weights[:, None]).tobytes()], pa.binary())], names=["part"])

        return sum(np.frombuffer(r["part"]).reshape(basis.shape) for r in rows.mapInArrow(work, "part binary").toLocalIterator())

    basis = np.random.default_rng(seed).normal(size=(len(vocabulary), min(len(vocabulary), rank + 8)))
    for _ in range(3):
        basis, _ = np.linalg.qr(times(basis))
    values, turn = np.linalg.eigh(basis.T @ times(basis))
    return (basis @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def _item_vectors(words: Words, vocabulary: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The latent vector of each stretch of an item that can fill a document's passage, and the item of each."""
    sizes, length = words.counts, 2 * STEP
    # documents have a passage at every step: one of STEP starts in a row is hit, and those in the middle hold most of the item
    spare = np.maximum(0, STEP - 1 - (sizes - length))
    begin, count = -(spare // 2 + spare % 2), np.maximum(STEP, sizes - length + 1)
    owner = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
    cells = np.unique(np.stack([owner, np.maximum(start, 0), np.minimum(start + length, sizes[owner])]), axis=1)
    owner, a, b = cells[:, cells[2] > cells[1]]
    sums = np.zeros((len(words.starts) + 1, directions.shape[1]))
    np.cumsum(directions[np.searchsorted(vocabulary, hash_words(words))], axis=0, out=sums[1:], dtype=np.float64)
    vectors = sums[words.first[owner] + b] - sums[words.first[owner] + a]
    # a stretch shorter than a passage never fills one: measure it by what it can reach
    reach = np.sqrt(length / np.clip(b - a, STEP / 2, length))
    return (vectors * (reach / np.sqrt(np.maximum((vectors**2).sum(axis=1), 1e-12)))[:, None]).astype(np.float32), owner


def _item_runs(words: Words) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The runs of RUN words of all items; an item with fewer words is one run."""
    out, hashes, owner = {}, hash_words(words), words.owner
    for length in np.unique(np.minimum(words.counts[words.counts > 0], RUN)).tolist():
        at = window_starts(words, length)
        at = at[np.minimum(words.counts, RUN)[owner[at]] == length]
        runs = hash_windows(hashes, length)[at]
        order = np.argsort(runs, kind="stable")
        out[length] = runs[order], owner[at][order]
    return out


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many half-passages of all documents each term occurs, and how many there are."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                p = _halves(split_words(batch.column("text").slice(at, 500), lower=True), vocabulary)
                cells = np.unique(p.half * len(vocabulary) + p.terms)
                counts += np.bincount(cells % len(vocabulary), minlength=len(vocabulary))
                total += p.halves
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(term, -1)), pa.array(np.append(counts[term], total))], names=["term", "n"])

    out, total = np.zeros(len(vocabulary)), 0
    for r in docs.select(F.col("text").cast("string")).mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        if r["term"] < 0:
            total = r["n"]
        else:
            out[r["term"]] = r["n"]
    return out, total


def build_indexes(docs: DataFrame, benchmark: DataFrame, rank: int = 64, near: float = 0.7, share: float = 0.6, answer: float = 0.5) -> Iterator[Index]:
    """An index for each block of ``benchmark`` (``item_id``, ``text``); items without words are left out."""
    items = benchmark.selectExpr("item_id", "cast(text as string) text").where("text is not null")
    blocks = -(-items.count() // BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = sorted({(r["item_id"], r["text"]) for r in rows if _WORD.search(r["text"])}, key=str)
        if not rows:
            continue
        texts = [t for _, t in rows]
        split = split_words(pa.array(texts, pa.string()), lower=True)
        vocabulary = np.unique(hash_words(split))
        found, total = _frequencies(docs, vocabulary)
        # common words tell passages apart only where there is little else
        common = found > COMMON * total
        passages = _halves(split, vocabulary)
        telling = np.bincount(passages.half[~common[passages.terms]], minlength=passages.halves)
        needed = np.zeros(len(vocabulary), dtype=bool)
        needed[passages.terms[telling[passages.half] < FEW]] = True
        weights = np.where(common & ~needed, 0.0, np.log((1 + total) / (1 + found)) + 0.1)
        directions = _latent_directions(docs.sparkSession, texts, vocabulary, weights, rank) * weights[:, None].astype(np.float32)
        vectors, owner = _item_vectors(split, vocabulary, directions)
        lower = [_WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)) for t in texts]
        yield Index([i for i, _ in rows], lower, vocabulary, weights, directions, vectors, owner, _item_runs(split), near, share, answer)


def _slices(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    try:
        for batch in batches:
            for at in range(0, len(batch), size):
                yield batch.slice(at, size)
    finally:
        release_memory()


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """(doc_id, item_id, share) for each document of ``docs`` and benchmark item that it gives away.

    ``share`` is how much of the item's words the document holds in order.  Null
    and empty texts leak nothing, and null or empty items are not searched for.
    Repeated documents are all reported; other columns are ignored.  Settings:
    ``rank`` latent directions, ``near`` the cosine of a candidate, ``share`` and
    ``answer`` the least parts of an item and of its answer that make a leak.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    for index in build_indexes(docs, benchmark, **settings):

        def work(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                leaks = index.leaks(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([r for r, _, _ in leaks], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([index.ids[i] for _, i, _ in leaks], pa.int64()), pa.array([s for _, _, s in leaks], pa.float64())], names=["doc_id", "item_id", "share"])

        found = found.unionByName(texts.mapInArrow(work, "doc_id long, item_id long, share double"))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """``docs`` without the documents that give any benchmark item away; all columns stay as they are."""
    kept = docs
    for index in build_indexes(docs, benchmark, **settings):

        def work(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                clean = np.ones(len(batch), dtype=bool)
                clean[[r for r, _, _ in index.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(work, docs.schema)
    return kept
