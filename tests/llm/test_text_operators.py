"""Operators on documents against brute force, on small texts made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from spokeline.llm import bpe, fingerprints, lm_scoring, simhash, substring_dedup

SCHEMA = "doc_id long, text string, shard string, bucket int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int = 3) -> list[tuple]:
    """Random sentences with shared passages, near copies, repeated rows, nulls and one very long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "Été", "Straße", "a"]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    shared = [text(60), text(75)]
    rows = []
    for i in range(40):
        parts = [text(rng.randint(0, 120))]
        if i % 4 == 0:
            parts += [rng.choice(shared), text(rng.randint(0, 30))]
        rows.append((3 * i, "\n".join(parts)))
    rows += [(200 + i, rows[1][1] + f" end{i}") for i in range(5)] + [(300, rows[2][1]), (301, None), (302, ""), (303, " \t\n"), (304, "one"), (305, text(30_000))]
    rows += [rows[8], rows[8], (None, rows[4][1])]
    return [(i, t, "x", 1) for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_cuts(rows, window):
    first = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    for i, text, *_ in rows:
        words, gone = WORD.findall(text or ""), set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < (math.inf if i is None else i):
                gone.update(range(s, s + window))
        yield i, len(words), len(gone), [w for n, w in enumerate(words) if n not in gone]


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_passages_are_cut_as_by_brute_force(docs, rows, window):
    found = substring_dedup.remove_repeated_passages(docs, window=window).collect()
    got = Counter((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in found)
    assert got == Counter((i, n, m, tuple(kept)) for i, n, m, kept in expected_cuts(rows, window))
    assert sum(r.n_removed for r in found) > 0


def test_other_columns_survive_cutting_with_clashing_names(docs):
    found = substring_dedup.remove_repeated_passages(docs, carry=True)
    assert found.select("rest.shard", "rest.bucket").distinct().collect() == [("x", 1)]


def simhash_by_definition(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_as_by_brute_force(docs, rows):
    prints = [simhash_by_definition(t) for _, t, *_ in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                parent[root(a)] = root(b)
    smallest = {}
    for n, (i, *_) in enumerate(rows):
        if i is not None:
            smallest[root(n)] = min(smallest.get(root(n), i), i)
    found = simhash.group_near_duplicates(docs).collect()
    got = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=str)
    assert got == sorted(((i, prints[n], smallest.get(root(n))) for n, (i, *_) in enumerate(rows)), key=str)


def test_crowded_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 10)
    # a chain of fingerprints, each three bits from the next, and strangers
    chain = [sum(1 << b for b in range(3 * n)) for n in range(20)]
    strangers = [0xAAAAAAAAAAAAAAAA, 0x5555555555555555]
    prints = spark.createDataFrame([(n + 5, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(chain + strangers)], "doc_id long, fingerprint long")
    found = {r.component_id for r in simhash.near_groups(prints).collect()}
    assert found == {5, 25, 26}


def test_one_document_of_each_group_stays_with_all_columns(docs):
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 300 not in ids and 6 in ids and len([i for i in ids if i is not None]) == len({i for i in ids if i is not None})


def test_encoding_equals_the_tokenizers_library(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(5)
    letters = "abcdefgh thein'sréüßñ1234 ,.!?<|> Σİ漢字😀\t\n_\x1c\x85-"
    odd = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(500)]
    odd += ["a <|endoftext|> b", "<|startoftext|>X", "I'LL don't ΑΣ ΑΣ.", "é a", "a" * 500]
    texts = spark.createDataFrame([(10_000 + n, t, "x", 1) for n, t in enumerate(odd)], SCHEMA)
    wanted = Counter()
    for i, text, *_ in rows + [tuple(r) for r in texts.collect()]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted[i, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.encode_and_decode(docs.unionByName(texts), bpe.read_vocabulary()).collect()
    assert Counter(map(tuple, found)) == wanted


def test_neighbours_and_edits_follow_document_order(docs, rows):
    ordered = sorted(((i, t or "") for i, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    wanted = Counter()
    for n, (i, text) in enumerate(ordered):
        changed = fingerprints.edited(text, ordered[(n + 1) % len(ordered)][1])
        wanted[i, len(text), hashlib.sha256(changed.encode()).hexdigest(), fingerprints.digest(text), fingerprints.digest(changed)] += 1
    found = fingerprints.compare_with_edits(docs).collect()
    assert Counter(tuple(r)[:5] for r in found) == wanted
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_word_baseline_is_exact_and_the_model_prefers_what_it_knows(docs, rows):
    training = F.col("doc_id") % 2 == 0
    found = lm_scoring.score_texts(docs, training).collect()

    def tokens(t):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]

    counts = Counter(w for i, t, *_ in rows if i is not None and i % 2 == 0 for w in tokens(t))
    n, v = counts.total(), len(counts)
    wanted = {i: (len(w), sum(counts[x] > 0 for x in w), n, sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w)) for i, t, *_ in rows for w in [tokens(t)]}
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == wanted[r.doc_id][:3]
        assert r.base_score == pytest.approx(wanted[r.doc_id][3])
        assert r.score < 0
    letters = {r.doc_id: r.score / r.n_tokens for r in found}
    assert letters[305] > -3.5  # 405 equally likely words take 2.6 each, their spaces little


def test_empty_tables_give_empty_results(nothing):
    assert substring_dedup.remove_repeated_passages(nothing).isEmpty()
    assert simhash.group_near_duplicates(nothing).isEmpty()
    assert simhash.keep_one_of_each(nothing).isEmpty()
    assert bpe.encode_and_decode(nothing, bpe.read_vocabulary()).isEmpty()
    assert fingerprints.compare_with_edits(nothing).isEmpty()
    assert lm_scoring.score_texts(nothing, F.lit(True)).isEmpty()


def test_every_context_has_counts_of_its_own_and_weights_learn_from_each_bit(spark):
    rng = random.Random(9)
    # made-up words, so many that their prefixes would crowd any small table
    long = " ".join("".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(60_000))
    texts = {0: long, 1: long[5000:5300] + " qrst", 2: "short"}
    counts = Counter()

    def contexts(text):
        data = b"\0" * 4 + text.encode() + b"\0"
        word = b""
        for i in range(4, len(data)):
            yield [(0, data[i - 2 : i]), (1, data[i - 3 : i]), (2, data[i - 4 : i]), (3, word)], data[i]
            word = b"" if data[i] in b"\0 " else word + data[i : i + 1]

    asked = {k for i in (1, 2) for keys, _ in contexts(texts[i]) for k in keys}
    for keys, byte in contexts(long):
        for key in asked.intersection(keys):
            for bits in range(9):
                counts[key, bits, byte >> (8 - bits)] += 1

    def score(text):
        weights, total = [[0.3] * 4 for _ in range(8)], 0.0
        for keys, byte in contexts(text):
            for bit in range(8):
                came = byte >> (7 - bit)
                against = [math.log((counts[k, bit + 1, came ^ 1] + 0.3) / (counts[k, bit + 1, came] + 0.3)) for k in keys]
                against = lm_scoring._ODDS[lm_scoring._in_a_byte(np.array(against))].tolist()  # as they are sent
                odds = math.exp(sum(w * a for w, a in zip(weights[bit], against, strict=True)))
                total -= math.log10(1 + odds)
                weights[bit] = [w - lm_scoring.RATE * a * odds / (1 + odds) for w, a in zip(weights[bit], against, strict=True)]
        return total

    found = lm_scoring.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.col("doc_id") == 0, tuning=0)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert [scores[i] for i in (1, 2)] == pytest.approx([score(texts[i]) for i in (1, 2)], rel=1e-3)


def test_starting_weights_are_learned_from_every_shard(spark, monkeypatch):
    seen = []
    rng = np.random.default_rng(4)
    pairs, odds = rng.integers(0, 50, (400, lm_scoring.CONTEXTS)), rng.normal(size=(50, 8))
    for part in (slice(0, 200), slice(200, 400)):
        seen.append(lm_scoring.fit_weights(pairs[part], np.full(200, 1000.0), odds, 8))
    whole = lm_scoring.starting_weights([lm_scoring.fit_weights(pairs, np.full(400, 1000.0), odds, 8)])
    assert lm_scoring.starting_weights(seen) == pytest.approx(whole, abs=0.1)
    assert lm_scoring.starting_weights([]) == pytest.approx(0.3)
    # texts of one long made-up word each are training texts like all others
    monkeypatch.setattr(lm_scoring, "SHARD", 20_000)
    long = ["".join(random.Random(i % 7).choices("abcdefgh", k=9_000)) for i in range(40)]
    texts = spark.createDataFrame([*enumerate(long), (100, long[0][:500])], "doc_id long, text string")
    even, learned = ({r.doc_id: r.score for r in lm_scoring.score_texts(texts, F.col("doc_id") < 100, tuning=n).collect()} for n in (0, 4))
    assert learned[100] > even[100]


def test_word_counts_travel_in_few_bytes():
    text = " ".join(f"w{i}" for i in range(20_000))
    texts = pa.table({"shard": pa.array([0], pa.int32()), "doc_id": [1], "text": [text], "rest": [{"learns": True}]})
    sent = lm_scoring._shard_counts(4, 0)(texts)
    assert sum(len(x) for c in ("words", "times") for x in sent.column(c).to_pylist()) < 9 * 20_000
    replies, tokens, distinct = lm_scoring._corpus_counts(sent)
    assert (tokens, distinct, len(replies)) == (20_000, 20_000, 4)


def test_contexts_of_all_shards_are_counted_together():
    first, second = np.array([5 << 8 | 97, 5 << 8 | 98, 7 << 40], dtype=np.uint64), np.array([5 << 8 | 98, 6 << 8], dtype=np.uint64)
    counts = np.array([7, 3, 1], dtype=np.uint64), np.array([2, 9], dtype=np.uint64)
    asked = pa.concat_tables([pa.table(lm_scoring._context_counts(1, k, c)) for k, c in zip((first, second), counts, strict=True)])
    every, total = np.unique(np.concatenate([first, second])), np.array([7, 5, 9, 1])
    wanted = lm_scoring._in_a_byte(lm_scoring.bit_odds(every, total))
    for reply, keys in zip(lm_scoring._corpus_odds(asked), (first, second), strict=True):
        found = np.frombuffer(pa.decompress(reply, len(keys) * 8, "zstd"), np.uint8).reshape(8, -1).T
        assert (found == wanted[np.searchsorted(every, keys)]).all()


def test_stretches_of_a_long_text_add_up():
    text = "one two three " * 50
    reading = lm_scoring.lay_out(pa.array([text, "x"]))
    odds = np.random.default_rng(1).normal(size=(len(reading.keys), 8)).astype(np.float32)
    start = np.full((lm_scoring.CONTEXTS, 8), 0.3, dtype=np.float32)
    whole, cut = (lm_scoring.read_texts(reading, odds, start, rate=0.0, stretch=s) for s in (10_000, 64))
    assert cut == pytest.approx(whole, rel=1e-5)


def test_texts_that_share_an_id_are_not_lost(spark):
    one, other = "the quick brown fox jumps over the lazy dog again", "completely different words about sailing boats and harbours"
    docs = spark.createDataFrame([(1, one, 5), (1, other, 5), (2, one, 5), (1, one, 5)], "doc_id long, text string, version int")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect())) == sorted([(1, one, 5), (1, other, 5)])
