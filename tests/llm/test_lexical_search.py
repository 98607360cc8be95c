"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def every_score(docs, queries, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(Counter)
    for item, text in dict.fromkeys(queries):
        if text is not None:
            wanted[item].update(terms(text))
    out = []
    for item, query in wanted.items():
        scored = []
        for i, c in counts:
            damping = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t, n in query.items() if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def search(spark, docs, queries, **kwargs):
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), **kwargs)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.fixture
def small_steps(monkeypatch):
    """Blocks, strides and short lists so small that every path is taken."""
    for name, value in {"BLOCK_DOCS": 1 << 20, "SHORT": 60, "STRIDE": 16}.items():
        monkeypatch.setattr(lexical_search, name, value)


def corpus(seed, n):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "ÜBER", "日本"]
    chance = 1 / np.arange(1, len(words) + 1)
    return [(int(i), ", ".join(rng.choice(words, rng.integers(1, 60), p=chance / chance.sum()))) for i in rng.permutation(n)]


def test_best_documents_equal_a_full_scan(spark):
    docs = corpus(1, 900)
    queries = [(q, t) for q, (_, t) in enumerate(corpus(2, 25))] + [(90, "W1 w1 w1 w299"), (91, "nowhere"), (92, None), (93, ""), (90, "w1 w2"), (91, "nowhere")]
    assert search(spark, docs, queries) == every_score(docs, queries)


def test_block_search_skips_nothing_that_counts(small_steps):
    """Many strides and few short lists: the bound must not drop any of the best."""
    import pyarrow as pa

    docs, queries = corpus(3, 700), corpus(4, 40)
    known = np.unique(lexical_search.hash_words(lexical_search.split_terms(pa.array([t for _, t in queries]))))
    term, doc, times, lengths = lexical_search._entries(pa.array([t for _, t in docs]), known)
    row = lexical_search._block([(np.array([i for i, _ in docs]), term, doc, times, lengths)], len(known)).to_pylist()[0]
    block = lexical_search.Block(row, len(docs), int(lengths.sum()))
    rng = np.random.default_rng(5)
    for _ in range(60):
        query = [(int(t), int(w)) for t, w in zip(rng.choice(len(known), 12, replace=False), rng.integers(1, 9000, 12), strict=True)]
        total = np.zeros(len(docs), dtype=np.int64)
        for t, w in query:
            d, p = block.postings(t)
            total[d] += p * w
        order = np.lexsort((np.arange(len(docs)), -total))[:10]
        order = order[total[order] > 0]
        ids, scores = block.best(query, 10)
        assert ids.tolist() == block.ids[order].tolist() and scores.tolist() == total[order].tolist()


def test_ties_repeats_and_odd_rows(spark):
    docs = [(5, "red bike"), (3, "RED bike"), (3, "red bike"), (None, "red"), (7, None), (8, ""), (9, "?!"), (10, "red " * 30_000), (11, "blue")]
    queries = [(1, "red"), (None, "blue bike")]
    assert search(spark, docs, queries) == every_score(docs, queries)
    assert search(spark, docs, queries, top=2) == every_score(docs, queries, 2)


def test_empty_tables_and_clashing_columns(spark):
    assert search(spark, [], [(1, "red")]) == []
    assert search(spark, [(1, "red")], []) == []
    docs = spark.createDataFrame([(1, "red", 2, 3), (2, "blue", 2, 3)], "doc_id long, text string, score int, rank int")
    queries = spark.createDataFrame([("a", "red", 4)], "item_id string, text string, doc_id int")
    assert [r[:3] for r in lexical_search.rank_documents(docs, queries).collect()] == [("a", 1, 1)]


def test_large_query_sets_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 500)
    docs, queries = corpus(6, 80), corpus(7, 12)
    assert search(spark, docs, queries) == every_score(docs, queries)
