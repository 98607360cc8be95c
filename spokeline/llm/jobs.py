"""The operators applied to whole tables: ``(spark, base)`` with ``<base>/<table>.parquet``.

Each job fixes the parameters of its operator and adds the digests by which two
runs over large texts can be compared without keeping the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import bpe, decontamination, fingerprints, language_id, lexical_search, lm_scoring, main_text, personal_data, quality, simhash, spelling, substring_dedup, url_filter

URL_POLICY = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Documents kept from learning: the CRC-32 of the id, as text, modulo ``folds`` picks them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """An allow or block verdict for every page's URL."""
    return url_filter.judge_urls(_table(spark, base, "pages"), URL_POLICY)


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base, "documents")
    out = held_out(4, 2)
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def score_document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under models of four fifths of them."""
    out = held_out(5, 1)
    scored = lm_scoring.score_texts(_table(spark, base, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that gives away a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def extract_page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, base, "pages")
    return main_text.extract_main_text(pages, main_text.learn_field(pages)).withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document, its edited form and how like its neighbours they are."""
    return fingerprints.compare_with_edits(_table(spark, base, "documents"))


def score_document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document and whether it is worth keeping."""
    return quality.score_quality(_table(spark, base, "documents"))


def remove_repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """For every document how many words an earlier one already has, and a digest of the rest."""
    left = substring_dedup.remove_repeated_passages(_table(spark, base, "documents"), window=50)
    line = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(line.cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.group_near_duplicates(_table(spark, base, "documents"), shingle=4, seed=42, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode_and_decode(_table(spark, base, "documents"), bpe.read_vocabulary())
    digest = {f"{new}_sha256": F.sha2(F.col(old).cast("binary"), 256) for new, old in (("ids", "ids"), ("decoded", "decoded"))}
    return coded.select("doc_id", "n_tokens", *[c.alias(n) for n, c in digest.items()])


def search_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that best match each benchmark item by its words."""
    return lexical_search.rank_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"), top=10)


def group_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the documents with the more frequent word that it may be a misspelling of."""
    return spelling.group_variants(spelling.count_words(spelling.find_words(_table(spark, base, "documents"))))


def _listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data: how much of strict form, and all of it with what contexts reveal."""
    found = personal_data.find_personal_data(_table(spark, base, "documents"))
    order = F.array(*map(F.lit, personal_data.KINDS))
    by_kind = F.transform(F.concat("strict", "learned"), lambda s: F.struct(F.array_position(order, s["kind"]).alias("nth"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    counts = [F.size(F.array_remove(F.transform("strict", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("strict").cast("binary"), 256).alias("base_sha256"), _listed(F.array_sort(by_kind)).alias("spans"))
