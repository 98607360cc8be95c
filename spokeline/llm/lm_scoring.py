"""How likely a text is, by a compressor's language model and by word counts.

The model predicts a text bit by bit, with A-Z as a-z.  For each of several
contexts, the last few bytes and the word so far, the training texts give the
odds of the next bit.  Logistic mixing adds the contexts' log odds, each times a
weight; the position in the byte picks the set of weights, and the weights learn
from every bit as the text is read.  Every stretch of a text starts from the same
weights, so a score depends on no other text's.  These weights are learned from all
training texts: each shard finds those that predict a fifth of its texts best from
the others, and the shards' answers are averaged, each by how much it tells.

Contexts are counted by key across the corpus, each with the bytes that follow
it, and every shard of texts gets the odds of its own contexts back.  So no
table has to hold the contexts of the whole corpus, and hardly any two of them
share a count: their keys have 48 bits.  Keys travel in rising order as the steps
between them, and odds as one byte each.

Beside it stands a plain baseline, the smoothed frequency of each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.shards import PER_PARTITION, by_group, deal, groups, into_shards, packed, partitions, received
from spokeline.llm.words import hash_words, mix, release_memory, running_hash, split_words

#: The contexts: the last two, three and four bytes, and the word so far.
CONTEXTS = 4
#: How fast the weights learn while a text is read.
RATE = 0.005
#: Bytes after which the weights start afresh; long texts are then no slower to read than many short ones.
STRETCH = 4096
#: The greatest log odds that a reply can hold; its steps are finest around even odds.
_MOST_ODDS = 22.0
_PAD = 4
#: Bytes of text in a shard.  They follow the texts and not the cluster, as the weights learned in a shard depend on its size.
SHARD = 5_000_000
#: The weight of every context before anything is learned.
EVEN = 0.3
#: Texts laid out at once: enough to share situations, few enough for the processor's cache.
TOGETHER = 100
_COUNTS = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("known", pa.int32()), ("words", pa.binary()), ("times", pa.binary()), ("size", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("tuning", pa.binary())])
_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[[0, 0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For well-mixed keys: a place of each distinct one, in rising order of key, and which of them each key is."""
    bits = np.uint64(len(keys).bit_length())
    # sorting plain numbers is many times faster than argsort, so each takes its place along in its low bits
    line = keys >> bits
    line <<= bits
    line |= np.arange(len(keys), dtype=np.uint64)
    line.sort()
    line &= (np.uint64(1) << bits) - np.uint64(1)
    order = line.view(np.int64)
    line = keys[order]
    if (line[1:] < line[:-1]).any():  # keys that differ in their low bits only
        order = np.argsort(keys, kind="stable")
        line = keys[order]
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(line[1:], line[:-1], out=new[1:])
    which = np.empty(len(keys), dtype=np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return order[new], which


def _rising(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, and the new place of each."""
    order = np.argsort(keys)
    rank = np.empty(len(keys), dtype=np.int32)
    rank[order] = np.arange(len(keys), dtype=np.int32)
    return keys[order], rank


@dataclass
class Reading:
    """Texts laid out for prediction.

    ``keys`` are the distinct pairs of a context and the byte after it, in rising
    order; each has 56 bits, the byte in the low eight.  ``pairs`` has those of each distinct situation, one for each
    context, and ``places[spans[d]:spans[d + 1]]`` are the situations of text d.
    """

    keys: np.ndarray
    pairs: np.ndarray
    places: np.ndarray
    spans: np.ndarray


def _situations(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct situations of some texts by hash and by keys, that of each byte, and the bytes of each text; a zero ends each text."""
    words = split_words(column, lower=True)
    sizes = np.diff(words.offsets)
    shift = np.arange(len(sizes)) * _PAD + _PAD  # zeros part the texts, so none sees another
    line = np.zeros(len(words.data) + (len(sizes) + 1) * _PAD, dtype=np.uint8)
    line[np.arange(len(words.data)) + np.repeat(shift, sizes)] = words.data
    wide = line.astype(np.uint64)
    four = np.zeros(len(line), dtype=np.uint64)  # the last four bytes, the latest in the low eight bits
    four[_PAD:] = np.ndarray(len(line) - _PAD, ">u4", line, strides=(1,))
    begins = np.maximum.accumulate(np.where(np.concatenate([[True], _ENDS_WORD[line[:-1]]]), np.arange(len(line)), 0))
    prefix = running_hash(line, begins)
    counted = sizes + 1
    spans = np.concatenate([[0], np.cumsum(counted)])
    seen = np.arange(spans[-1]) + np.repeat(words.offsets[:-1] + shift - spans[:-1], counted)
    hashes = mix((four * np.uint64(0xD1342543DE82EF95) + prefix * np.uint64(3) + wide * _SPREAD)[seen])
    first, places = _distinct(hashes)
    at = seen[first]
    contexts = (four[at] & np.uint64(0xFFFF), four[at] & np.uint64(0xFFFFFF), four[at], prefix[at])
    keys = np.stack([mix(c + np.uint64(i)) >> np.uint64(16) << np.uint64(8) | wide[at] for i, c in enumerate(contexts)], axis=1)
    return hashes[first], keys, places, counted


def lay_out(column: pa.Array | pa.ChunkedArray) -> Reading:
    """Find the distinct pairs of context and next byte in some texts, whose order does not depend on that of the texts."""
    parts = [_situations(column.slice(at, TOGETHER)) for at in range(0, len(column), TOGETHER)]
    hashes, keys, places, counted = zip(*parts, strict=True)
    first, same = _distinct(np.concatenate(hashes))
    keys = np.concatenate(keys)[first].reshape(-1)
    begin = np.cumsum([0, *map(len, hashes)])
    places = np.concatenate([same[b + p] for b, p in zip(begin, places, strict=False)])
    first, pairs = _distinct(keys * _SPREAD)
    keys, rank = _rising(keys[first])
    return Reading(keys, rank[pairs].reshape(-1, CONTEXTS), places, np.concatenate([[0], np.cumsum(np.concatenate(counted))]))


def _times(reading: Reading, chosen: np.ndarray) -> np.ndarray:
    """How often each situation occurs in the texts that ``chosen`` marks."""
    return np.bincount(reading.places, np.repeat(chosen, np.diff(reading.spans)), len(reading.pairs))


def _pair_counts(reading: Reading, times: np.ndarray) -> np.ndarray:
    """How often each key occurs, if the situations occur so many times."""
    return np.bincount(reading.pairs.reshape(-1), np.repeat(times, CONTEXTS), len(reading.keys)).astype(np.uint64)


def bit_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted distinct keys the log odds, at each bit of the byte, against the bit that it has."""
    odds = np.empty((len(keys), 8), dtype=np.float16)
    for left in range(8, -1, -1):  # bits of the byte still to come
        first, run = groups(keys >> np.uint64(left))
        same = np.add.reduceat(counts, first).astype(np.float64)
        if left < 8:
            odds[:, 7 - left] = np.log((before[first] - same + 0.3) / (same + 0.3)).astype(np.float16)[run]
        before = same[run]
    return odds


def _bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in rising keys; a bucket has a range of contexts with all bytes after them."""
    edges = [(b << 48) // buckets << 8 for b in range(buckets + 1)]
    return np.searchsorted(keys, np.array(edges, dtype=np.uint64))


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second ones and so on, so that what is alike lies together."""
    return pa.compress(packed(values.view(np.uint8).reshape(len(values), -1).T), "zstd", asbytes=True) if len(values) else b""


def _release(data: pa.Buffer, size: int, dtype) -> np.ndarray:
    if not size:
        return np.zeros(0, dtype)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8).reshape(width, size).T).view(dtype).reshape(-1)


def _context_counts(buckets: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """A shard's contexts for each bucket, with how often its training texts hold them."""
    bounds = _bounds(keys, buckets)
    parts = [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]
    return {"size": np.diff(bounds).tolist(), "keys": [_squeeze(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], "counts": [_squeeze(counts[p]) for p in parts]}


def _corpus_odds(table: pa.Table) -> list[bytes]:
    """Each shard's keys of one bucket answered with their odds in the whole corpus."""
    sizes = table.column("size").to_pylist()
    if not sum(sizes):
        return [b""] * len(sizes)
    keys = np.concatenate([np.cumsum(_release(k.as_buffer(), n, np.uint64)) for k, n in zip(table.column("keys"), sizes, strict=True)])
    held = np.concatenate([_release(c.as_buffer(), n, np.uint64) for c, n in zip(table.column("counts"), sizes, strict=True)])
    first, which = _distinct(keys * _SPREAD)
    distinct, rank = _rising(keys[first])
    which = rank[which]
    odds = _in_a_byte(bit_odds(distinct, np.bincount(which, held, len(distinct))))
    return [_squeeze(odds[w]) for w in np.split(which, np.cumsum(sizes)[:-1])]


def _in_a_byte(odds: np.ndarray) -> np.ndarray:
    return (np.sign(odds) * np.rint(127 * np.sqrt(np.minimum(np.abs(odds.astype(np.float32)) / _MOST_ODDS, 1))) + 127).astype(np.uint8)


_ODDS = (np.sign(np.arange(-127, 129)) * (np.arange(-127, 129) / 127) ** 2 * _MOST_ODDS).astype(np.float32)


def _answers(reading: Reading, buckets: int, replies: dict[int, pa.Buffer]) -> np.ndarray:
    """The odds of each key, put together from the replies of the buckets."""
    bounds = _bounds(reading.keys, buckets)
    odds = np.empty((len(reading.keys), 8), dtype=np.float32)
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        own, reply = slice(bounds[bucket], bounds[bucket + 1]), replies[bucket]
        size = own.stop - own.start
        odds[own] = _ODDS[np.frombuffer(pa.decompress(reply, size * 8, "zstd"), np.uint8).reshape(8, size).T]
    return odds


def fit_weights(pairs: np.ndarray, times: np.ndarray, odds: np.ndarray, rounds: int) -> np.ndarray:
    """The weights that predict some situations best, by Newton's method, and how much these tell about them.

    For each bit position there are the curvature, a square, and in a last column its product with the weights.
    """
    found, pairs = np.zeros((8, CONTEXTS, CONTEXTS + 1)), np.ascontiguousarray(pairs.T)
    for bit in range(8):
        against, weights = odds[:, bit].astype(np.float64)[pairs], np.full(CONTEXTS, EVEN)
        for _ in range(rounds):
            miss = 1 / (1 + np.exp(-np.clip(weights @ against, -30, 30)))
            missed = times * miss
            curve = (against * (missed * (1 - miss))) @ against.T
            weights -= np.linalg.solve(curve + np.eye(CONTEXTS), against @ missed + weights - EVEN)
            found[bit] = np.column_stack([curve, curve @ weights])
    return found


def starting_weights(found: list[np.ndarray]) -> np.ndarray:
    """For each context and bit position the mean of the weights that the shards found; few texts leave it near the even one."""
    total = sum(found, np.zeros((8, CONTEXTS, CONTEXTS + 1)))
    return np.stack([np.linalg.solve(t[:, :-1] + np.eye(CONTEXTS), t[:, -1] + EVEN) for t in total], axis=1).astype(np.float32)


def read_texts(reading: Reading, odds: np.ndarray, start: np.ndarray, rate: float = RATE, stretch: int = STRETCH) -> np.ndarray:
    """The log10 probability of each text; its weights learn from each byte before the next is read.

    A long text is read in stretches, and the weights start afresh in each.  All
    stretches are read side by side, the longest first, so that each step is one
    array operation.
    """
    sizes = np.diff(reading.spans)
    parts = -(-sizes // stretch)
    owner = np.repeat(np.arange(len(sizes)), parts)
    begin = reading.spans[owner] + stretch * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    sizes = np.minimum(reading.spans[owner + 1] - begin, stretch)
    order = np.argsort(-sizes, kind="stable")
    begin, reach = begin[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    weights, total = np.tile(start.reshape(-1), (len(sizes), 1)), np.zeros((len(sizes), 8))
    add = np.tile(np.eye(8, dtype=np.float32), (CONTEXTS, 1))  # sums over the contexts as a product of matrices, the fastest way for so few
    share = np.ascontiguousarray(add.T) * np.float32(rate)
    for step, n in enumerate(reach.tolist()):
        against = odds.take(reading.pairs.take(reading.places.take(begin[:n] + step), axis=0), axis=0).reshape(n, -1)
        own = weights[:n]
        chance = np.exp(np.minimum((against * own) @ add, 30))
        chance += 1
        total[:n] -= np.log(chance)
        against *= (1 - 1 / chance) @ share
        own -= against
    return np.bincount(owner[order], total.sum(axis=1), len(parts)) / np.log(10)


def _shard_counts(buckets: int, tuning: int):
    """A shard's distinct words, and its contexts with the next byte, with how often its training texts hold them; one row for each bucket.

    The first bucket also gets what the shard tells about the starting weights.
    """

    def work(table: pa.Table) -> pa.Table:
        words = split_words(table.column("text"), lower=True)
        learns = table.column("rest").combine_chunks().field("learns").to_numpy(zero_copy_only=False)
        keys = hash_words(words)
        first, where = _distinct(keys)
        keys = keys[first]
        times = np.bincount(where, learns[words.owner], len(keys)).astype(np.uint64)
        order, bounds = deal(keys, buckets)
        parts = [order[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        rows = {"shard": [table.column("shard")[0].as_py()] * buckets, "bucket": list(range(buckets)), "known": [len(p) for p in parts], "words": [_squeeze(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], "times": [_squeeze(times[p]) for p in parts]}
        del words, keys, where
        reading = lay_out(table.column("text"))
        guessed = learns & (mix(table.column("doc_id").fill_null(0).to_numpy().view(np.uint64) + _SPREAD) % np.uint64(5) == 0)
        known, times = _times(reading, learns & ~guessed), _times(reading, guessed)
        seen = np.flatnonzero(times)
        found = fit_weights(reading.pairs[seen], times[seen], bit_odds(reading.keys, _pair_counts(reading, known)), tuning)
        rows |= _context_counts(buckets, reading.keys, _pair_counts(reading, known + times)) | {"tuning": [packed(found)] + [None] * (buckets - 1)}
        release_memory()
        return pa.table(rows, schema=_COUNTS)

    return work


def _corpus_counts(table: pa.Table) -> tuple[list[bytes], int, int]:
    """Each shard's words of one bucket answered with their counts in the whole corpus, in the same order; and how many training words there are, and different ones."""
    sizes = table.column("known").to_pylist()
    keys, counts = ([_release(x.as_buffer(), n, np.uint64) for x, n in zip(table.column(c), sizes, strict=True)] for c in ("words", "times"))
    keys = [np.cumsum(k) for k in keys]
    every = np.concatenate(keys)
    if not len(every):
        return [b""] * len(keys), 0, 0
    order = np.argsort(every, kind="stable")
    first, group = groups(every[order])
    total = np.add.reduceat(np.concatenate(counts)[order], first)
    back = np.empty(len(every), dtype=np.uint64)
    back[order] = total[group]
    return [_squeeze(p) for p in np.split(back, np.cumsum(sizes)[:-1])], int(total.sum()), int(np.count_nonzero(total))


def _answer(table: pa.Table) -> pa.Table:
    """What the whole corpus knows of each shard's words and contexts of one bucket, and the starting weights from the first bucket."""
    table = table.sort_by("shard")  # sums then come out the same each time
    times, tokens, distinct = _corpus_counts(table)
    found = [f.reshape(8, CONTEXTS, CONTEXTS + 1) for f in received(table.filter(table.column("tuning").is_valid()), "tuning", np.float64)]
    n, start = len(table), packed(starting_weights(found)) if found else None
    return pa.table({
        "shard": table.column("shard"), "bucket": table.column("bucket"), "times": pa.array(times, pa.binary()), "odds": pa.array(_corpus_odds(table), pa.binary()),
        "tokens": pa.array([tokens] * n, pa.int64()), "distinct": pa.array([distinct] * n, pa.int64()), "start": pa.array([start] * n, pa.binary()),
    })


def score_texts(docs: DataFrame, training: Column, tuning: int = 4) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs`` (``doc_id``, ``text``).

    Both models learn from the rows where ``training`` holds.  ``score`` is the
    log10 probability of the text's bytes, A-Z taken as a-z, and its end; the
    weights with which every text starts are learned from all training texts in
    ``tuning`` steps, or even without any.  ``base_score`` sums
    log10((c + 0.5) / (N + 0.5 (V + 1))) over the words, likewise, and one end: c counts the token, N all and V the distinct tokens in training;
    ``n_known`` tokens occur there.  Null text counts as empty and has its end
    only.  Repeated rows come back as often as they came; other columns are
    ignored.
    """
    flagged = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learns"))
    buckets = partitions(docs) * PER_PARTITION
    ends, size = flagged.agg(F.count_if("learns"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    shards = into_shards(flagged, carry=True, shards=size // SHARD + 1)
    counts = by_group(shards, "shard", _shard_counts(buckets, tuning), "shard int, bucket int, known int, words binary, times binary, size int, keys binary, counts binary, tuning binary")
    answers = by_group(counts, "bucket", _answer, "shard int, bucket int, times binary, odds binary, tokens long, distinct long, start binary")

    def work(table: pa.Table, answers: pa.Table) -> pa.Table:
        times, replies = ({b: r.as_buffer() for b, r in zip(answers.column("bucket").to_pylist(), answers.column(c), strict=True)} for c in ("times", "odds"))
        tokens, distinct = (sum(answers.column(c).to_pylist()) + more for c, more in (("tokens", ends), ("distinct", ends > 0)))
        scale = np.log10(tokens + 0.5 * (distinct + 1))
        start = received(answers.filter(answers.column("start").is_valid()), "start", np.float32)[0].reshape(CONTEXTS, 8)
        words = split_words(table.column("text"), lower=True)
        keys = hash_words(words)
        first, where = _distinct(keys)
        keys = keys[first]
        order, bounds = deal(keys, buckets)
        known = np.zeros(len(keys))
        for bucket in np.flatnonzero(np.diff(bounds)).tolist():
            own = order[bounds[bucket] : bounds[bucket + 1]]
            known[own] = _release(times[bucket], len(own), np.uint64)
        count = known[where]
        sums = np.concatenate([[0.0], np.cumsum(np.log10(count + 0.5))])[words.first]
        seen = np.concatenate([[0], np.cumsum(count > 0)])[words.first]
        n = words.counts + 1
        reading = lay_out(table.column("text"))
        scores = read_texts(reading, _answers(reading, buckets, replies), start)
        release_memory()
        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": pa.array(n), "n_known": pa.array(np.diff(seen) + (ends > 0)), "train_tokens": pa.array(np.full(len(n), tokens, np.int64)),
            "base_score": pa.array(np.diff(sums) + np.log10(ends + 0.5) - n * scale), "score": pa.array(scores, pa.float64()),
        })

    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(work, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
