"""Digests of whole texts that stay alike when a text is edited.

Every byte of a text forms a triplet with the bytes 6 and 13 places on (the end
joins the beginning), and each triplet is hashed into one of 128 buckets.  The
digest states for each bucket in which quartile of all buckets its count lies,
and the text's length on a logarithmic scale.  Bytes that far apart come from
neighbouring words, so texts of one language differ, which bytes in a row would
not show as well.

Two digests differ by the sum of the steps between their quartiles, where
opposite ends count double, and by the steps between their lengths up to a
bound.  Unrelated texts reach ``UNRELATED``; likeness falls from 1 to 0 there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.shards import partitions

BUCKETS = 128
_SECOND, _THIRD = 6, 13
#: The mean difference of independent quartiles: steps 1, 2 and 3 (which counts 6) in 3, 2 and 1 of 8 pairs.
UNRELATED = BUCKETS * (3 * 1 + 2 * 2 + 1 * 6) / 8
_LENGTH_STEPS = 16
_STEP = np.array([0, 1, 2, 6])


def digest(text: str) -> str:
    """The digest in hexadecimal: one byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return "00" * (1 + BUCKETS // 4)
    line = np.resize(data, len(data) + _THIRD).astype(np.uint32)
    n = len(data)
    triplets = line[:n] | line[_SECOND : _SECOND + n] << np.uint32(8) | line[_THIRD:] << np.uint32(16)
    buckets = (triplets * np.uint32(0x9E3779B1) >> np.uint32(16)) * np.uint32(BUCKETS) >> np.uint32(16)
    counts = np.bincount(buckets, minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = np.searchsorted(edges, counts).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] | quartiles[:, 1] << 2 | quartiles[:, 2] << 4 | quartiles[:, 3] << 6
    return f"{min(255, int(8 * np.log2(1 + n))):02x}" + packed.astype(np.uint8).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """From 1 for equal digests to 0 for texts as different as unrelated ones."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (one, other))
    split = [(x[1:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8)) & 3 for x in (a, b)]
    steps = _STEP[np.abs(split[0].astype(int) - split[1])].sum()
    return max(0.0, 1.0 - (steps + min(abs(int(a[0]) - int(b[0])), _LENGTH_STEPS)) / (UNRELATED + _LENGTH_STEPS))


def edited(text: str, following: str) -> str:
    """A text whose last quarter is replaced by as many characters from another's beginning."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]


def _compared(doc_id: int | None, text: str, own: str, following: str, following_digest: str) -> tuple:
    changed = edited(text, following)
    after = own if changed == text else digest(changed)
    return doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), own, after, likeness(own, after), likeness(own, following_digest)


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _schema(*more: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in [*_RESULT.split(", "), *more])])


def _within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; the first and last text of the partition go along for the seams."""
    schema, part, before, first = _schema("part long", "head string", "tail string"), TaskContext.get().partitionId(), None, None
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc_id, text in zip(batch.column("doc_id")[at : at + 500].to_pylist(), batch.column("text")[at : at + 500].to_pylist(), strict=True):
                text = text or ""
                own = digest(text)
                if before is None:
                    first = text
                else:
                    rows.append((*_compared(*before, text, own), None, None, None))
                before = doc_id, text, own
            yield _columns(rows, schema)
    if before is not None:
        yield _columns([(before[0], *[None] * (len(_NAMES) - 1), part, first, before[1])], schema)


def _at_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _columns([_compared(i, t, digest(t), h, digest(h)) for i, t, h in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tail", "head")), strict=True)], _schema())


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``), its edited form and its neighbour.

    The edited form ends with the beginning of the next document by doc_id;
    after the last comes the first.  Returns one row for each input row:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited text and to the next one).  Null text
    counts as empty; rows without an id come first; rows with equal ids follow
    by text.  A single document is its own neighbour.  Other columns are ignored.

    The texts are sorted across the cluster once.  Only the last row of each
    partition needs a text from elsewhere, and meets it in a small join.
    """
    ranged = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    found = ranged.mapInArrow(_within_partition, _RESULT + ", part long, head string, tail string").checkpoint(eager=True)
    seams = found.where("part is not null")
    order = sorted(r["part"] for r in seams.select("part").collect())  # one number for each partition
    if not order:
        return found.select(_NAMES)
    after = docs.sparkSession.createDataFrame(list(zip(order, order[1:] + order[:1], strict=True)), "part long, following long")
    heads = seams.select(F.col("part").alias("following"), "head")
    joined = seams.select("doc_id", "part", "tail").join(after, "part").join(heads, "following").select("doc_id", "tail", "head")
    return found.where("part is null").select(_NAMES).unionByName(joined.mapInArrow(_at_seams, _RESULT))
