"""Personal data in texts: what has a fixed form, and what stands where such data stands.

Addresses, numbers and cards of a strict form are found by expressions.  They are
also the seeds from which contexts are learned: the words in front of
them.  Contexts and the identifiers that fill them make up a graph.  A context is
trusted as far as its fillers are known identifiers and as it is not also used
otherwise; an identifier of a looser form is trusted as far as a trusted context
introduces it, and then counts as known itself.  After some rounds,
loose identifiers behind a highly trusted context are reported too, such as a
local phone number after "call me on".

Three steps read or join whole tables: a scan that finds identifiers and
their contexts, a second scan that counts how often these contexts occur at all,
and joins over the graph, which holds one row for each context and identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.shards import groups
from spokeline.llm.words import Words, fold_words, hash_windows, hash_words, release_memory, text_buffer

KINDS = ("email", "ip", "card", "phone")
#: A context is the last one, two or three words before an identifier.
CONTEXT = 3
#: Bits of the table of contexts that the second scan looks up; a bound on its size, not on the contexts.
SLOTS = 1 << 22

_NAME = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms, which count only in a trusted context.
_LOOSE_HOST = re.compile(rb"(?:@| ?[\[({<] ?at ?[\])}>] ?)[A-Za-z0-9-]+(?:(?:\.| ?[\[({<] ?dot ?[\])}>] ?)[A-Za-z0-9-]+)*", re.IGNORECASE)
_LOOSE_IP = re.compile(rb"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])")
_LOOSE_NUMBER = re.compile(rb"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9])+(?![0-9A-Za-z])")

_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_FOUND = "doc_id long, found array<struct<kind:tinyint,start:int,end:int,known:boolean,filler:long,contexts:array<long>>>"


def _addresses(text: bytes, host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Names followed by what ``host`` matches; read from the sign on, as names may be long and signs are rare."""
    low = 0
    for m in host.finditer(text):
        start = low + len(text[low : m.start()].rstrip(_NAME))
        if start < m.start():
            yield start, m.end()
            low = m.end()
        else:
            low = m.start() + 1


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit of a card number checks the others."""
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: bytes) -> bytes:
    return text.translate(None, b" ()+.-")


def strict_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the identifiers of strict form, by byte; those of one kind do not overlap."""
    out = [(0, a, b) for a, b in _addresses(text, _HOST)] if b"@" in text else []
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or b"0") < 256 for p in (part.lstrip(b"0") for part in m.group().split(b"."))):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text) if b"+" in text else ():
        if 8 <= len(_digits(m.group())) <= 15:
            out.append((3, *m.span()))
    return out


def _loose_spans(text: bytes, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what could be an identifier but has no strict form; a number may be of two kinds."""
    found = [(0, a, b) for a, b in _addresses(text, _LOOSE_HOST)] + [(1, *m.span()) for m in _LOOSE_IP.finditer(text) if re.search(rb"[0-9A-Fa-f]", m.group())]
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_digits(m.group()))
        found += [(kind, *m.span()) for kind, low, high in ((2, 12, 19), (3, 7, 15)) if low <= n <= high]
    taken = sorted((a, b) for _, a, b in strict)
    ends = np.maximum.accumulate([b for _, b in taken]).tolist() if taken else []
    return [(k, a, b) for k, a, b in found if not (i := bisect_left(taken, (b,))) or ends[i - 1] <= a]


def _filler(kind: int, text: bytes) -> int:
    plain = _digits(text) if kind > 1 else text.lower()
    return xxhash.xxh64_intdigest(plain) - (1 << 63)


def _contexts(words: Words) -> list[np.ndarray]:
    """Hashes of all runs of one to ``CONTEXT`` words; result k - 1 has those of k words by their first."""
    hashes = hash_words(words)
    return [hash_windows(hashes, k).view(np.int64) for k in range(1, CONTEXT + 1)]


def _scan(column: pa.Array) -> list[list[dict]]:
    """The identifiers of each text, with the contexts before them."""
    data, offsets = text_buffer(column)
    out: list[list[dict]] = [[] for _ in range(len(column))]
    spans = {}
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        text = data[a:b].tobytes()
        strict = strict_spans(text)
        if found := [(*s, True) for s in strict] + [(*s, False) for s in _loose_spans(text, strict)]:
            spans[i] = text, found
    if not spans:
        return out
    words = fold_words(column.take(pa.array(list(spans), pa.int64())), _LETTERS)
    runs = _contexts(words)
    for d, (i, (text, found)) in enumerate(spans.items()):
        leads = None if text.isascii() else np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        first, begin = words.first[d], words.offsets[d]
        before = np.searchsorted(words.starts[first : words.first[d + 1]], [begin + a for _, a, _, _ in found])
        for (kind, a, b, known), n in zip(found, before.tolist(), strict=True):
            start, end = (a, b) if leads is None else (int(leads[a]), int(leads[b]))
            contexts = [int(runs[k - 1][first + n - k]) for k in range(1, min(n, CONTEXT) + 1)]
            out[i].append({"kind": kind, "start": start, "end": end, "known": known, "filler": _filler(kind, text[a:b]), "contexts": contexts})
    return out


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, found) of every row of ``docs``: strict and loose identifiers with what fills which contexts."""
    kind = pa.list_(pa.struct({"kind": pa.int8(), "start": pa.int32(), "end": pa.int32(), "known": pa.bool_(), "filler": pa.int64(), "contexts": pa.list_(pa.int64())}))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(_scan(rows.column("text")), kind)], names=["doc_id", "found"])
        release_memory()

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(work, _FOUND)


def count_uses(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, uses): how often each of ``contexts`` (``context``) occurs in all texts, whatever follows it.

    A table of bits tells the scan which runs of words may be asked for; the few
    others that share a bit fall away in the join.
    """
    slots = contexts.select(F.pmod("context", F.lit(SLOTS)).cast("int").alias("slot"))
    bits = slots.groupBy(F.expr("slot div 32").alias("at")).agg(F.expr("bit_or(shiftleft(1L, slot % 32))").alias("bits"))
    table = np.zeros(SLOTS // 32, dtype=np.uint32)
    for r in bits.collect():  # SLOTS / 32 rows at most
        table[r["at"]] = r["bits"]
    asked = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                words = fold_words(batch.column("text").slice(at, 1000), _LETTERS)
                last = np.repeat(words.first[1:], words.counts)
                seen = []
                for k, runs in enumerate(_contexts(words), 1):
                    inside = asked.value[runs & (SLOTS - 1)] & (np.arange(len(runs)) + k <= last[: len(runs)])
                    seen.append(runs[inside])
                line = np.sort(np.concatenate(seen))
                first, _ = groups(line)
                yield pa.RecordBatch.from_arrays([pa.array(line[first]), pa.array(np.diff(np.append(first, len(line))))], names=["context", "uses"])
        release_memory()

    counted = docs.selectExpr("cast(text as string) text").where("text is not null").mapInArrow(work, "context long, uses long")
    return counted.groupBy("context").agg(F.sum("uses").alias("uses")).join(contexts.select("context").distinct(), "context")


def trusted_fillers(links: DataFrame, uses: DataFrame, rounds: int, trust: float) -> DataFrame:
    """(kind, filler, trust) of the loose identifiers that a context of at least ``trust`` introduces.

    ``links`` has (kind, context, filler, known, times).  A context's trust is the
    summed trust of its fillers over their number, its other uses and one.
    """
    size = links.groupBy("kind", "context").agg(F.count(F.lit(1)).alias("fillers"), F.sum("times").alias("times"))
    weight = size.join(uses, "context").select("kind", "context", (F.col("fillers") + F.greatest(F.col("uses") - F.col("times"), F.lit(0)) + 1).alias("weight"))
    links = links.join(weight, ["kind", "context"]).checkpoint(eager=True)
    trusted = None
    for _ in range(rounds):
        own = F.when(F.col("known"), 1.0).otherwise(0.0 if trusted is None else F.coalesce("trust", F.lit(0.0)))
        scored = links if trusted is None else links.join(trusted, ["kind", "filler"], "left")
        contexts = scored.groupBy("kind", "context").agg((F.sum(own) / F.first("weight")).alias("trust")).where(F.col("trust") >= trust)
        trusted = links.where(~F.col("known")).join(contexts, ["kind", "context"]).groupBy("kind", "filler").agg(F.max("trust").alias("trust")).checkpoint(eager=True)
    return trusted


def _spans(found: Column) -> Column:
    """Spans with the names of their kinds, by kind and start."""
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["kind"], x["start"], x["end"])))
    return F.transform(ordered, lambda x: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).cast(_SPANS)


def find_personal_data(docs: DataFrame, support: int = 3, rounds: int = 3, trust: float = 0.7) -> DataFrame:
    """(doc_id, strict, learned) of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of (kind, start, end) by kind in the order of ``KINDS`` and by
    start; places count code points, and ``end`` is the first behind the span.
    ``strict`` has the identifiers of fixed form; ``learned`` those of looser form
    that a trusted context introduces, none of which overlaps a strict one.  A
    context needs ``support`` different fillers.  Null and empty texts hold
    nothing.  Repeated rows come back as often as they came; other columns are
    ignored.
    """
    found = find_identifiers(docs).checkpoint(eager=True).withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", F.explode("found").alias("f")).select("row", "f.*")
    links = each.select("kind", "filler", "known", F.explode("contexts").alias("context")).groupBy("kind", "context", "filler").agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("times")).checkpoint(eager=True)
    common = links.groupBy("kind", "context").agg(F.count(F.lit(1)).alias("fillers")).where(F.col("fillers") >= support).select("kind", "context")
    links = links.join(common, ["kind", "context"]).checkpoint(eager=True)
    trusted = trusted_fillers(links, count_uses(docs, links.select("context")), rounds, trust)
    # a number that could be of two kinds is of the more trusted one
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("trust", -F.col("kind")))
    learned = each.where(~F.col("known")).join(trusted, ["kind", "filler"]).groupBy("row", "start").agg(best.alias("span")).groupBy("row").agg(F.collect_list("span").alias("learned"))
    none = F.array().cast("array<struct<kind:tinyint,start:int,end:int>>")
    return found.join(learned, "row", "left").select("doc_id", _spans(F.filter("found", lambda x: x["known"])).alias("strict"), _spans(F.coalesce("learned", none)).alias("learned"))
