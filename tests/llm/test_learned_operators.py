"""Operators that learn, on held-out rows made up here."""

import random

import pytest
from pyspark.sql import functions as F

from spokeline.llm import decontamination, language_id, main_text, quality, url_filter
from spokeline.llm.html_blocks import blocks
from spokeline.llm.page_layouts import compose

SYLLABLES = {"xx": ["ka", "to", "mi", "ru", "sho"], "yy": ["ing", "ther", "st", "ou", "ed"], "zz": ["ção", "lh", "em", "os", "que"]}


def sentence(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(n, sentence(rng, SYLLABLES[lang], rng.randint(5, 80)), lang) for n in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame([*rows, (900, None, "xx"), (901, "123 !?", None), (902, "", "yy"), rows[0]], "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(labelled):
    profiles = language_id.learn_profiles(labelled.where("doc_id % 4 != 2"))
    found = language_id.identify_languages(labelled, profiles)
    joined = found.join(labelled.select("doc_id", "lang").distinct(), "doc_id").where("doc_id < 900 and doc_id % 4 = 2")
    assert joined.where("lang = lang_pred").count() == joined.count() > 50
    assert {(r.lang_pred, r.score) for r in found.where("doc_id >= 900").collect()} == {("und", 0.0)}
    assert found.count() == labelled.count()
    kept = language_id.keep_identified(labelled, profiles)
    assert kept.columns == labelled.columns and kept.count() == labelled.count() - 3


def test_without_labels_no_language_is_known(labelled):
    profiles = language_id.learn_profiles(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(labelled, profiles).collect()} == {"und"}


RULES = [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/bad")]


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    rng = random.Random(4)
    urls = [f"http://s{rng.randint(1, 9)}.{rng.choice(['b.org', 'a.org', 'c.com', 'd.net'])}/{rng.choice(['x', 'bad', 'y'])}/{n}" for n in range(400)]
    urls += [None, "", "no host", "HTTP://A.ORG", "http://A.ORG/x/1?q=1#z", "http://xa.org/x/1", "x://a.org?/x/", "http://a.org/x/1"]
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls) and {r.verdict for r in found.values()} == {"allow", "block"}
    odd = [(found[n].host, found[n].path, found[n].rule) for n in range(400, 408)]
    assert odd == [("", "", None)] * 3 + [("a.org", "", None), ("a.org", "/x/1", "a.org/x/"), ("xa.org", "/x/1", "org/"), ("a.org", "", None), ("a.org", "/x/1", "a.org/x/")]
    for n, url in enumerate(urls[:400]):
        if "c.com/bad" in url:
            assert (found[n].rule, found[n].verdict) == ("com/bad", "block")
        if "d.net/" in url:
            assert found[n].rule is None
    assert url_filter.judge_urls(pages.limit(0), RULES).isEmpty()
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_blocks_decode_references_and_join_inline_tags():
    page = "<p>a<b>b</b> &amp;\n c<br>d<p>e<!-- <p>no --><script>if (a<b) x</script><a href='>'>f</a>&lt;<style>p{}"
    assert [b.text for b in blocks(page)] == ["ab & c d", "e", "f<"]
    assert blocks(None) == blocks("") == blocks("<p> </p>") == []


def test_main_text_of_held_out_layouts(spark):
    words = ["alpha", "beta", "gamma,", "delta.", "Epsilon"]
    model = main_text.train_field(compose(words, 300, seed=1))
    right = total = 0
    for page, labels in compose(words, 100, seed=2):
        found = blocks(page)
        assert len(found) == len(labels)
        right += sum(a == b for a, b in zip(model.decode(found), labels, strict=True))
        total += len(labels)
    assert right / total > 0.98
    page = '<nav><a href="/">Home</a></nav><article><h1>Title</h1><p>One &amp; two.<div class="comments"><p>I like it.</p></div></article><footer>&copy; x</footer>'
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {(r.page_id, r.text) for r in main_text.extract_main_text(pages, model).collect()} == {(1, "Title One & two."), (2, ""), (3, "")}
    assert main_text.extract_main_text(pages.limit(0), main_text.learn_field(pages.limit(0))).isEmpty()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for n in range(600):
        text = " ".join(sentence(rng, SYLLABLES["yy"], rng.randint(5, 15)) for _ in range(8))
        if n % 10 == 0:
            text = text.upper().replace(" ", "!! ")
        elif n % 10 == 1:
            text = text.replace(" ", "$$$ ")
        elif n % 10 == 2:
            text = " ".join(w for w in text.split()[:6] for _ in range(12))
        rows.append((n, text))
    found = quality.score_quality(spark.createDataFrame([*rows, (700, None), (701, "")], "doc_id long, text string"), sample=300)
    wrong = [r.doc_id for r in found.where("doc_id < 700").collect() if r.keep != (r.doc_id % 10 > 2)]
    assert len(wrong) < 12
    assert [r.keep for r in found.where("doc_id >= 700").collect()] == [False, False]
    assert quality.score_quality(found.select("doc_id", F.lit("").alias("text")).limit(0)).isEmpty()


def test_common_subsequence():
    assert decontamination.common_length("a b c d".split(), "x a c b d".split()) == 3
    assert decontamination.common_length("a a b".split(), "b a".split()) == 1


def test_verbatim_and_reworded_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)

    def text(n):
        return sentence(rng, SYLLABLES["yy"] + SYLLABLES["xx"], n)

    items = [(n, text(rng.randint(15, 45))) for n in range(40)]
    rows, leaks = [], set()
    for n in range(400):
        parts = [text(rng.randint(10, 60)), text(rng.randint(10, 60))]
        if n % 10 == 0:
            item, words = items[n // 10]
            if n % 20 == 0:
                words = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(words.split()))
            parts.insert(1, words)
            leaks.add((n, item))
        rows.append((n, " ".join(parts)))
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), rows[0]], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, " ")], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert set(found) == leaks and found.count((0, 0)) == 2
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - len(leaks) - 1
    assert decontamination.find_leaks(docs.limit(0), benchmark).isEmpty()
    assert decontamination.find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_short_items_of_common_words_are_found_wherever_they_stand(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices(SYLLABLES["yy"] + SYLLABLES["xx"], k=rng.randint(1, 3))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))  # some words are common, as in real text

    items = [(n, text(rng.randint(8, 25))) for n in range(500)]
    docs = [(d, " ".join(p for _, item in items[5 * d : 5 * d + 5] for p in (text(rng.randint(5, 40)), item)) + " " + text(20)) for d in range(100)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    whole = {(r.doc_id, r.item_id) for r in found.where("share = 1").collect()}
    assert not {(n // 5, n) for n in range(500)} - whole
