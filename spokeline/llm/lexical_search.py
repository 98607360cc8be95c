"""The documents that best match a text by its words, ranked over the whole corpus.

A document's score sums, over the words of a query, the word's rarity times a
saturating share of its occurrences in the document, less in longer documents
(the BM25 formula in whole numbers, so that equal documents tie exactly).

One pass over the texts builds an inverted index of the words that the queries
hold, in blocks of documents, and counts what the scores need.  Then every block
is searched on its own and hands on its best documents for each query.  Within a
block the short lists of a query are added up word by word into accumulators,
which from then on count as a single list with a known greatest score.  That
list and the long ones are read side by side, document by document.  Lists
that together cannot lift a document into the best are not read: they
are only probed for documents that the others found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.shards import groups, packed
from spokeline.llm.words import Words, fold_words, hash_words, release_memory

#: A block of the index is closed once it holds so many documents, or so many entries.
BLOCK_DOCS, BLOCK_ENTRIES = 1 << 16, 1 << 22
#: The shortest lists of a query are summed up beforehand while they hold no more entries than this.
SHORT = 1 << 12
#: Documents read in one go before the score to beat is looked at again.
STRIDE = 1 << 13
#: Bytes of queries searched in one pass over the documents; more take further passes.
QUERY_BYTES = 1 << 26

#: Bytes of words as they are compared: A-Z as a-z, and a space for each byte that no word holds.
_FOLD = np.full(256, 0x20, dtype=np.uint8)
for _a, _b in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _FOLD[_a:_b] = np.arange(_a, _b)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B]

_INDEX = "ids binary, lengths binary, starts binary, docs binary, times binary, n_docs long, n_terms long, held array<int>"


def split_terms(column: pa.Array | pa.ChunkedArray) -> Words:
    """The terms of every row: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return fold_words(column, _FOLD)


def _entries(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``terms`` each text holds and how often, by text, and the number of all terms of each text."""
    words = split_terms(column)
    hashes = hash_words(words)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[place] == hashes
    pairs = np.sort(words.owner[known] * len(terms) + place[known])
    first, _ = groups(pairs)
    return pairs[first] % len(terms), pairs[first] // len(terms), np.diff(np.append(first, len(pairs))), words.counts


def _block(parts: list[tuple], terms: int) -> pa.RecordBatch:
    """An index block: documents by rising id, and for each term its documents and how often they hold it."""
    ids, lengths = (np.concatenate([p[i] for p in parts]) for i in (0, 4))
    begin = np.cumsum([0, *[len(p[0]) for p in parts]])
    term, times = (np.concatenate([p[i] for p in parts]) for i in (1, 3))
    doc = np.concatenate([p[2] + b for p, b in zip(parts, begin, strict=False)])
    rising = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), dtype=np.int64)
    rank[rising] = np.arange(len(ids))
    doc = rank[doc]
    order = np.argsort(term * len(ids) + doc)
    starts = np.searchsorted(term[order], np.arange(terms + 1))
    arrays = [ids[rising], lengths[rising].astype(np.int64), starts, doc[order].astype(np.int32), times[order].astype(np.int32)]
    columns = [pa.array([pa.compress(packed(a), "zstd", asbytes=True)], pa.binary()) for a in arrays]
    counts = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
    return pa.RecordBatch.from_arrays([*columns, *counts, pa.array([np.diff(starts).astype(np.int32)], pa.list_(pa.int32()))], names=[c.split()[0] for c in _INDEX.split(", ")])


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """An index of ``docs`` (``doc_id``, ``text``) in blocks, for the sorted hashes ``terms``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n, entries = [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                term, doc, times, lengths = _entries(rows.column("text"), terms)
                parts.append((rows.column("doc_id").to_numpy(), term, doc, times, lengths))
                n, entries = n + len(rows), entries + len(term)
                if n >= BLOCK_DOCS or entries >= BLOCK_ENTRIES:
                    yield _block(parts, len(terms))
                    parts, n, entries = [], 0, 0
        if parts:
            yield _block(parts, len(terms))
        release_memory()

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null").mapInArrow(work, _INDEX)


class Block:
    """An index block with the part of the score that each entry adds for one unit of its term's weight."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        ids, lengths, starts, docs, times = (
            np.frombuffer(_unpack(row[name]), dtype=kind) for name, kind in (("ids", np.int64), ("lengths", np.int64), ("starts", np.int64), ("docs", np.int32), ("times", np.int32))
        )
        self.ids, self.starts, self.docs = ids, starts, docs
        times = times.astype(np.int64)
        damping = 100 - 75 + (75 * lengths * n_docs) // max(n_terms, 1)
        self.parts = 1_000_000_000 * times // (1000 * times + 8 * damping[docs])
        # a list's greatest part bounds what the term can add to any document
        full = np.flatnonzero(np.diff(starts))
        self.most = np.zeros(len(starts) - 1, dtype=np.int64)
        if len(full):
            self.most[full] = np.maximum.reduceat(self.parts, starts[full])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.docs[own], self.parts[own]

    def best(self, query: list[tuple[int, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the best documents for a query of (term, weight); at least ``top`` if so many match."""
        sizes = self.starts[[t + 1 for t, _ in query]] - self.starts[[t for t, _ in query]]
        by_size = np.argsort(sizes, kind="stable")
        n_short = int(np.searchsorted(np.cumsum(sizes[by_size]), SHORT, side="right"))
        lists, beat = [], 1
        short = [query[i] for i in by_size[:n_short] if sizes[i]]
        if short:
            docs, sums = _add_up([(*self.postings(t), w) for t, w in short])
            lists.append((int(sums.max()), docs, sums, 1))
            if len(sums) >= top:  # no document ends below what these words alone give it
                beat = max(beat, int(np.partition(sums, -top)[-top]))
        for t, w in (query[i] for i in by_size[n_short:]):
            lists.append((int(self.most[t]) * w, *self.postings(t), w))
        lists.sort(key=lambda x: x[0])
        reach = np.cumsum([x[0] for x in lists])  # what a list and all weaker ones can add at most
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for low in range(0, len(self.ids), STRIDE):
            leading = int(np.searchsorted(reach, beat, side="left"))  # a document must be in one of these to count
            if leading == len(lists):
                break
            high = min(low + STRIDE, len(self.ids))
            sums = np.zeros(high - low, dtype=np.int64)
            for _, d, p, w in lists[leading:]:
                a, b = np.searchsorted(d, (low, high))
                sums[d[a:b] - low] += p[a:b] * w
            found = np.flatnonzero(sums)
            total = sums[found]
            for i in range(leading - 1, -1, -1):
                hopeful = total + reach[i] >= beat
                found, total = found[hopeful], total[hopeful]
                _, d, p, w = lists[i]
                at = np.minimum(np.searchsorted(d, found + low), len(d) - 1)
                total = total + np.where(d[at] == found + low, p[at] * w, 0)
            good = total >= beat
            docs, scores = np.concatenate([docs, found[good] + low]), np.concatenate([scores, total[good]])
            if len(scores) >= top:
                beat = max(beat, int(np.partition(scores, -top)[-top]))
                docs, scores = docs[scores >= beat], scores[scores >= beat]
        order = np.lexsort((docs, -scores))[:top]  # documents lie by rising id
        return self.ids[docs[order]], scores[order]


def _unpack(data: bytes) -> bytes:
    """What ``pa.compress`` packed; a zstd frame's own header tells the size of the content."""
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def _add_up(lists: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Several weighted lists summed into one, by rising document."""
    docs = np.concatenate([d for d, _, _ in lists])
    sums = np.concatenate([p * w for _, p, w in lists])
    order = np.argsort(docs, kind="stable")
    first, _ = groups(docs[order])
    return docs[order][first], np.add.reduceat(sums[order], first)


def _search(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The search for queries that every task can hold."""
    rows = queries.collect()
    words = split_terms(pa.array([r["text"] for r in rows], pa.string()))
    terms, place = np.unique(hash_words(words), return_inverse=True)
    wanted: dict[object, Counter] = defaultdict(Counter)  # texts with one id are one query
    for i, r in enumerate(rows):
        wanted[r["item_id"]].update(place[words.first[i] : words.first[i + 1]].tolist())
    spark = docs.sparkSession
    names = spark.createDataFrame([(i, k) for i, k in enumerate(wanted)], f"number int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    index = build_index(docs, terms if len(terms) else np.zeros(1, np.uint64)).checkpoint(eager=True)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = index.select(F.posexplode("held").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n"))
    weights = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in held.collect()}  # one row for each term of the queries
    plans = [[(t, weights[t] * n) for t, n in terms.items() if weights.get(t)] for terms in wanted.values()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block({c: batch.column(c)[i].as_buffer() for c in batch.schema.names}, n_docs, n_terms)
                found = [block.best(query, top) if query else (block.ids[:0], block.ids[:0]) for query in plans]
                numbers = np.repeat(np.arange(len(plans), dtype=np.int32), [len(ids) for ids, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(numbers), *[pa.array(np.concatenate([f[k] for f in found] or [block.ids[:0]])) for k in (0, 1)]], names=["number", "doc_id", "score"])
        release_memory()

    found = index.select("ids", "lengths", "starts", "docs", "times").mapInArrow(work, "number int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(names, "number").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` best documents for each query, or all that match if fewer.

    ``docs`` has (``doc_id``, ``text``), ``queries`` has (``item_id``, ``text``); other
    columns are ignored.  Only scores above 0 count, and equal ones go by rising
    doc_id.  Null and empty texts match nothing.  Each row of ``docs`` is a
    document of its own, repeated rows too; rows without an id are left out.
    A repeated row of ``queries`` counts once, and different texts under one
    item_id are one query.
    """
    queries = queries.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    passes = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    own = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_search(docs, queries.where(own == i), top) for i in range(passes)])
