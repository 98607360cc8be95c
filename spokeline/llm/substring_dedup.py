"""Removal of passages that an earlier document already holds, word for word.

A window is a run of ``window`` consecutive words.  Each word covered by a
window that also occurs in a document with a smaller id is removed, so every
passage stays once, where it first occurs.

Looking every window up in the corpus would cost more than moving the corpus,
and most windows occur once.  So a sparse index goes first.  Every document is
cut into non-overlapping *blocks* of half a window, and these anchors are
indexed; a window that occurs twice holds at least one whole block of the
earlier text.  All rolling runs of a block's length probe the index.  A hit is
then extended word by word: the windows around it are compared exactly (two
hashes of over 64 bits together) and adjoining repeated windows join into one
maximal repeat.  Windows are judged on the texts as they came, not on what is
left of them.
"""

from __future__ import annotations

from inspect import signature

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spokeline.llm.shards import PER_PARTITION, by_group, groups, into_shards, packed, partitions, received, sends
from spokeline.llm.words import Words, hash_windows, hash_words, release_memory, split_words, window_starts

_ANCHOR_HITS = "shard int, bucket int, keys binary"
_LAST = np.iinfo(np.int64).max


def _tidy(work):
    """The same work on groups, with the memory of its arrays given back after each."""

    def one(table: pa.Table) -> pa.Table:
        try:
            return work(table)
        finally:
            release_memory()

    def two(table: pa.Table, replies: pa.Table) -> pa.Table:
        try:
            return work(table, replies)
        finally:
            release_memory()

    return one if len(signature(work).parameters) == 1 else two


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; rows without one rank after all others."""
    return table.column("doc_id").fill_null(_LAST).to_numpy()


def _located(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The part of a key that its bucket sees, with the bucket's number above it."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (keys & np.uint64(0xFFFFFFFF))


def _replies(table: pa.Table) -> np.ndarray:
    """Sorted located keys that the buckets sent to one shard."""
    arrays = [(np.uint64(b) << np.uint64(32)) | k.astype(np.uint64) for b, k in zip(table.column("bucket").to_pylist(), received(table, "keys", np.uint32), strict=True)]
    return np.sort(np.concatenate(arrays)) if arrays else np.zeros(0, np.uint64)


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values lie in a sorted array."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _probe(block: int, buckets: int):
    """A shard's distinct rolling runs, marked if a block or if two of its documents hold them."""

    def work(table: pa.Table) -> pa.Table:
        words = split_words(table.column("text"))
        at = window_starts(words, block)
        keys = hash_windows(hash_words(words), block)[at]
        owner = words.owner[at]
        anchor = (at - words.first[owner]) % block == 0
        order = np.argsort(keys, kind="stable")
        first, group = groups(keys[order])
        owner = owner[order]
        flags = np.zeros(len(first), np.uint8)
        if len(first):
            last = np.append(first[1:], len(order)) - 1
            flags = np.logical_or.reduceat(anchor[order], first) + 2 * (owner[first] != owner[last]).astype(np.uint8)
        keys = keys[order][first]
        out = sends(table.column("shard")[0].as_py(), buckets, keys, flags=flags.astype(np.uint8))
        low = [packed((k & np.uint64(0xFFFFFFFF)).astype(np.uint32)) for k in received(out, "keys", np.uint64)]
        return out.set_column(out.schema.get_field_index("keys"), "keys", pa.array(low, pa.binary()))

    return work


def _match(table: pa.Table) -> pa.Table:
    """Runs of one bucket that are some document's block and occur in another document too."""
    keys, flags = received(table, "keys", np.uint32), received(table, "flags", np.uint8)
    sizes = [len(k) for k in keys]
    every, marks = np.concatenate(keys), np.concatenate(flags)
    order = np.argsort(every, kind="stable")
    first, group = groups(every[order])
    marks = np.bitwise_or.reduceat(marks[order], first)
    several = np.diff(np.append(first, len(order))) > 1
    hit = np.empty(len(every), dtype=bool)
    hit[order] = ((marks & 1 > 0) & (several | (marks & 2 > 0)))[group]
    found = [k[h] for k, h in zip(keys, np.split(hit, np.cumsum(sizes)[:-1]), strict=True)]
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "keys": pa.array([packed(k) for k in found], pa.binary())}).filter(pa.array([len(k) > 0 for k in found]))


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the hash that picks a window's bucket, and the hash that tells it apart there."""
    at = window_starts(words, window)
    return at, hash_windows(hash_words(words), window)[at], hash_windows(hash_words(words, 1), window, 1)[at]


def _extend(window: int, block: int, buckets: int):
    """The windows around a shard's hits, each with the smallest id that holds it there."""

    def work(table: pa.Table, hits: pa.Table) -> pa.Table:
        nothing = pa.table({"shard": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "firsts": pa.array([], pa.binary())})
        if not len(table) or not len(hits):
            return nothing
        words = split_words(table.column("text"))
        runs = window_starts(words, block)
        hit = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
        hit[runs[_member(_located(hash_windows(hash_words(words), block)[runs], buckets), _replies(hits))]] = 1
        before = np.concatenate([[0], np.cumsum(hit)])
        at, place, keys = _windows(words, window)
        near = before[at + window - block + 1] > before[at]
        place, keys, ids = place[near], keys[near], _ids(table)[words.owner[at[near]]]
        order = np.lexsort((ids, keys))
        first, _ = groups(keys[order])
        first = order[first]
        out = sends(table.column("shard")[0].as_py(), buckets, place[first], window=keys[first], firsts=ids[first])
        return out.drop_columns(["keys"]).rename_columns({"window": "keys"}).select(nothing.column_names)

    return work


def _earliest(table: pa.Table) -> pa.Table:
    """For each shard, the windows of one bucket that another shard holds in an earlier document."""
    keys, ids = received(table, "keys", np.uint64), received(table, "firsts", np.int64)
    every, firsts = np.concatenate(keys), np.concatenate(ids)
    order = np.argsort(every, kind="stable")
    first, group = groups(every[order])
    later = np.empty(len(every), dtype=bool)
    later[order] = firsts[order] > np.minimum.reduceat(firsts[order], first)[group]
    found = [k[x] for k, x in zip(keys, np.split(later, np.cumsum([len(k) for k in keys])[:-1]), strict=True)]
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "keys": pa.array([packed(k) for k in found], pa.binary())}).filter(pa.array([len(k) > 0 for k in found]))


def _cut(window: int):
    """A shard's documents without the words of repeated windows."""

    def work(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        words = split_words(table.column("text"))
        at, _, keys = _windows(words, window)
        ids = _ids(table)[words.owner[at]]
        known = received(elsewhere, "keys", np.uint64)
        repeated = _member(keys, np.sort(np.concatenate(known)) if known else np.zeros(0, np.uint64))
        order = np.argsort(keys, kind="stable")
        first, group = groups(keys[order])
        if len(first):
            repeated[order] |= ids[order] > np.minimum.reduceat(ids[order], first)[group]
        edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(edge, at[repeated], 1)
        np.add.at(edge, at[repeated] + window, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        texts = table.column("text").to_pylist()
        for d in np.flatnonzero(removed):
            a, b = words.first[d], words.first[d + 1]
            keep = np.concatenate([[False], ~gone[a:b], [False]])
            turns = np.flatnonzero(keep[1:] != keep[:-1])
            texts[d] = " ".join(words.data[words.starts[a + i] : words.ends[a + j - 1]].tobytes().decode() for i, j in zip(turns[::2], turns[1::2], strict=True))
        out = {"doc_id": table.column("doc_id"), "text": pa.array(texts, pa.string()), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        if "rest" in table.column_names:
            out["rest"] = table.column("rest")
        return pa.table(out)

    return work


def remove_repeated_passages(docs: DataFrame, window: int = 50, carry: bool = False) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every row, with repeated passages cut from the text.

    ``docs`` needs ``doc_id`` (integer) and ``text``; with ``carry``, a struct
    ``rest`` returns its other columns.  A text that loses nothing comes back
    unchanged; otherwise the parts left are joined by one space.  Null text
    has no words and stays null.  Rows that share an id never remove words
    from each other; rows without an id rank last and never from each other
    either.  A passage repeated within one document only is kept.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    # with blocks this long, every window holds a whole one wherever it starts
    block = (window + 1) // 2
    buckets = partitions(docs) * PER_PARTITION
    shards = into_shards(docs, carry)
    probes = by_group(shards, "shard", _tidy(_probe(block, buckets)), "shard int, bucket int, keys binary, flags binary")
    hits = by_group(probes, "bucket", _match, _ANCHOR_HITS)
    windows = shards.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(_tidy(_extend(window, block, buckets)), "shard int, bucket int, keys binary, firsts binary")
    earlier = by_group(windows, "bucket", _earliest, _ANCHOR_HITS)
    rest = [shards.schema["rest"]] if "rest" in shards.columns else []
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), *rest]
    return shards.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInArrow(_tidy(_cut(window)), T.StructType(fields))
