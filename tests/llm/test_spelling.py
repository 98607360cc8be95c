"""Spelling variants against comparing every word with every other."""

import random

import pytest

from spokeline.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def variants(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def made_up_words(seed, n, letters="abcé", sizes=(1, 24)):
    """Words over few letters, so that many are near, with some misspelt and some very long."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(n)} | {"x" * 700, "x" * 701, "x" * 350 + "y" + "x" * 349}
    for w in sorted(words)[:]:
        at = rng.randrange(len(w) + 1)
        words.add(rng.choice([w[:at] + rng.choice(letters) + w[at:], w[:at] + w[at + 1 :], w[:at] + rng.choice(letters) + w[at + 1 :]]))
    return {w: rng.choice([5, 5, 6, 30, 30, 200, 5000]) for w in sorted(words) if w}


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_comparing_all_words(spark, seed):
    counts = made_up_words(seed, 350)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=lambda r: r[0]) == variants(counts)


def test_many_words_with_one_beginning_meet_only_when_near(spark):
    """A common half must not bring all words that share it together."""
    words = spark.createDataFrame([("commonbeginning" + "".join(chr(97 + (i // 26**k) % 26) for k in range(3)) + "andsomemore" * (i % 2),) for i in range(3000)], "word string")
    found = {tuple(r) for r in spelling.near_words(words).collect()}
    every = {r[0] for r in words.collect()}
    assert all(one_edit(a, b) for a, b in found)
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert len(found) == sum(w[:i] + c + w[i + 1 :] in every for w in every for i in range(15, 18) for c in letters if c != w[i])


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Garden, GARDEN gardén garden_garden " + "x" * 40), (1, "garden"), (2, None), (3, ""), (4, "abcdef " * 50_000), (None, "Ünlike×other ünlike")], "doc_id long, text string")
    found = spelling.find_words(docs)
    counted = spelling.count_words(found, min_count=1)
    assert dict(map(tuple, counted.collect())) == {"garden": 5, "gardén": 1, "x" * 40: 1, "abcdef": 50_000, "Ünlike×other": 1, "ünlike": 1}
    assert dict(map(tuple, spelling.count_words(found).collect())) == {"garden": 5, "abcdef": 50_000}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(empty).collect() == []
    alone = spark.createDataFrame([("lonely", 9, "x"), (None, 3, "y")], "word string, n long, form string")
    assert [tuple(r) for r in spelling.group_variants(alone).collect()] == [("lonely", None, "lonely", 9, 0, None)]
