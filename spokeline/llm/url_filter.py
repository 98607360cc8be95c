"""Allow or block URLs: a policy's rules first, a learned judgement for the rest.

The rules also label the URLs they cover.  Gradient-boosted trees learn from
these, over lexical features only: length, depth, digit share, entropy, number
of parameters, and how often labelled URLs with the same host suffix or first
path segment are blocked.  Everything runs as column expressions and MLlib.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "labels", "hyphens", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "head_blocked"]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    host = host.lower()
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


def apply_rules(parts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``ruling``: the longest rule that fits a row's ``host`` and ``path``, and its verdict."""
    rule = ruling = F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        rule, ruling = F.when(_fits(text), F.lit(text)).otherwise(rule), F.when(_fits(text), F.lit(verdict)).otherwise(ruling)
    return parts.withColumns({"rule": rule, "ruling": ruling})


def _lexical(parts: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    # how much shorter the URL gets without a character is how often it holds it
    share = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    return parts.withColumns({
        "length": F.length(url),
        "host_length": F.length("host"),
        "labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
        "depth": F.length("path") - F.length(F.translate("path", "/", "")),
        "digit_share": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / size,
        "entropy": F.aggregate(share, F.lit(0.0), lambda total, p: F.when(p > 0, total - p * F.log2(p)).otherwise(total)),
        "parameters": F.length(url) - F.length(F.translate(url, "=", "")),
        "suffix": F.substring_index("host", ".", -2),
        "head": F.element_at(F.split(F.concat("path", F.lit("//")), "/"), 2),
    })


def _blocked_share(labelled: DataFrame, key: str) -> DataFrame:
    """How often URLs with one value of ``key`` are blocked, drawn towards one half where few are known."""
    return labelled.groupBy(key).agg(((F.sum("label") + 1.0) / (F.count("*") + 2.0)).alias(f"{key}_blocked"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], sample: int = 20_000, trees: int = 10, depth: int = 4, seed: int = 7) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host with a
    path.  A rule covers its host and all subdomains where the path starts with
    its own; the longest wins.  The trees judge the rest (``rule`` is null).
    They are fitted on about ``sample`` labelled URLs, picked by hash; shares of
    blocked URLs count all of them.  Where the rules label no URL, or all alike,
    the only verdict known holds, else ``allow``.  A null URL has an empty host
    and path.  Repeated rows come back as often as they came; other columns are
    ignored.
    """
    parts = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = _lexical(apply_rules(parts, rules))
    labelled = known.where("ruling is not null").withColumn("label", (F.col("ruling") == "block").cast("double"))
    seen = labelled.groupBy("label").count().collect()
    result = [F.col("page_id"), F.col("host"), F.col("path"), F.col("rule")]
    if len(seen) < 2:
        only = "block" if seen and seen[0]["label"] else "allow"
        return known.select(*result, F.coalesce("ruling", F.lit(only)).alias("verdict"))
    suffixes, heads = _blocked_share(labelled, "suffix").checkpoint(eager=True), _blocked_share(labelled, "head").checkpoint(eager=True)

    def with_shares(urls: DataFrame) -> DataFrame:
        filled = urls.join(suffixes, "suffix", "left").join(heads, "head", "left").fillna(0.5, ["suffix_blocked", "head_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)

    picked = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / sum(r["count"] for r in seen))
    training = with_shares(labelled.where(picked)).select("features", "label").checkpoint(eager=True)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(training)
    judged = model.transform(with_shares(known))
    return judged.select(*result, F.coalesce("ruling", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
