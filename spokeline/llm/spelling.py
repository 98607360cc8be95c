"""Spelling variants: rare words that are one letter away from a frequent one.

Counting words is one aggregation over all texts.  Comparing every word with
every other would not scale, so near words must first share a part.  One edit
changes only one half of a word.  So the shorter word of a pair is cut into two
chunks, and one of them stands unchanged in the longer word, at the same place or
shifted by one.  The longer word offers the parts it has at these places, and equal
parts at fitting places bring the two together.  What is left of
both words then differs by one edit itself, so it is cut again, until only a few
letters are left to compare.  Words with a common beginning or ending
therefore never meet merely because of it, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters left uncut: words that share all the others are compared with each other.
REST = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def find_words(docs: DataFrame, pattern: str = "[A-Za-zÀ-ÿ]+") -> DataFrame:
    """(doc_id, word) for each longest run of ``pattern`` in ``docs`` (``doc_id``, ``text``), with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(pattern), F.lit(0))).alias("word"))
    return runs.select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))


def count_words(found: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the words of at least ``min_length`` letters that ``found`` (``word``) holds at least ``min_count`` times."""
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _cut(side: DataFrame) -> DataFrame:
    """Cut what is left of each word once more; each chunk in turn joins the key, and the other is left.

    ``size`` is the length of the shorter word's rest, so both words of a pair
    are cut alike; the longer one's second chunk is read from its end, which is
    where a letter more has shifted it.
    """
    half, long = F.expr("size div 2"), F.col("size") > REST
    first = F.struct(F.xxhash64("key", F.lit(1), F.expr("left(rest, size div 2)")).alias("key"), F.expr("substr(rest, size div 2 + 1)").alias("rest"), (F.col("size") - half).cast("int").alias("size"))
    second = F.struct(F.xxhash64("key", F.lit(2), F.expr("right(rest, size - size div 2)")).alias("key"), F.expr("left(rest, length(rest) - (size - size div 2))").alias("rest"), half.cast("int").alias("size"))
    whole = F.struct(F.col("key"), F.col("rest"), F.col("size"))
    return side.select("word", F.explode(F.when(long, F.array(first, second)).otherwise(F.array(whole))).alias("part")).select("word", "part.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for each two of the distinct ``words`` (``word``) that differ by one letter put in, taken out or replaced; both ways round."""
    length = F.length("word")
    short = words.select("word", length.cast("long").alias("key"), F.col("word").alias("rest"), length.alias("size"))
    long = words.select("word", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0").select("word", F.col("size").cast("long").alias("key"), F.col("word").alias("rest"), "size")
    size = words.agg(F.max(length)).first()[0] or 0
    while size > REST:
        short, long, size = _cut(short), _cut(long), size - size // 2
    a, b = short.select("key", F.col("word").alias("word")), long.select("key", F.col("word").alias("near"))
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = a.join(b, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root) of each word that has a form, ``forms`` being (word, form).

    Every step leads to a word at least ``ratio`` times as frequent, which bounds
    the steps by the greatest count, and every round doubles the steps taken.
    """
    roots, reach = forms.select("word", F.col("form").alias("root")), 1
    while ratio**reach <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint(eager=True)
        reach *= 2
    return roots


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each of the distinct ``words`` (``word``, ``n``).

    ``form`` is the most frequent near word, the first in code-point order of
    several, if it occurs at least ``ratio`` (2 or more) times as often as the
    word; ``root`` is where forms lead in the end, the word itself if it has
    none.  ``n_near`` counts the near words.  Null words are left out; other
    columns are ignored.
    """
    words = words.select("word", "n").where("word is not null").checkpoint(eager=True)
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, -F.col("best.n")).alias("form_n")
    ).checkpoint(eager=True)
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form is not null"), most, ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
