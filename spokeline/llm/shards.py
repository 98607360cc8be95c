"""Counting by key across a corpus, with the answers sent back to the texts.

Several operators ask the same kind of question of every text: how often does
each of its words, or word runs, occur in the whole corpus, and where first?
Sending a row for each occurrence would cost more than the texts themselves.
Here the documents are dealt into *shards*; each shard sums up its own keys and
sends one packed array to every *bucket* of the key space; a bucket combines
what the shards sent and answers each of them with a packed array.  However
often a key occurs, a shard sends it once, so a frequent word or a passage that
a third of all documents share weighs no more than the number of shards.

The number of shards follows ``spark.sql.shuffle.partitions``, the setting with
which a cluster sizes its partitions to its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shards and key buckets for each shuffle partition: enough for an even deal, few enough for full arrays.
PER_PARTITION = 2


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def into_shards(docs: DataFrame, carry: bool = False, shards: int | None = None) -> DataFrame:
    """(shard, doc_id, text), dealt by shard, of which there are ``shards`` or as many as the partitions suggest.

    With ``carry``, a struct ``rest`` holds the other columns, so that none of
    their names can clash with an operator's own.
    """
    n = partitions(docs)
    shard = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards or n * PER_PARTITION)).cast("int")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] if carry else []
    rest = [F.struct(*others).alias("rest")] if others else []
    return docs.select(shard.alias("shard"), F.col("doc_id").cast("long"), F.col("text").cast("string"), *rest).repartition(n, "shard")


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys bucket by bucket, and where each bucket begins in it."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint32 if buckets > 65535 else np.uint16), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def sends(shard: int, buckets: int, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row for each bucket that gets any of a shard's keys, with arrays in the same order."""
    order, bounds = deal(keys, buckets)
    full = np.flatnonzero(np.diff(bounds))
    columns = {"shard": pa.array(np.full(len(full), shard, np.int32)), "bucket": pa.array(full.astype(np.int32))}
    for name, array in {"keys": keys, **values}.items():
        array = array[order]
        columns[name] = pa.array([packed(array[bounds[b] : bounds[b + 1]]) for b in full], pa.binary())
    return pa.table(columns)


def received(table: pa.Table, column: str, dtype) -> list[np.ndarray]:
    """A packed column's arrays, one for each row."""
    return [np.frombuffer(x.as_buffer(), dtype=dtype) for x in table.column(column)]


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values: where each run of equal ones begins, and the run of each value."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def by_group(df: DataFrame, key: str, work: Callable[[pa.Table], Iterator[pa.Table] | pa.Table], schema: str) -> DataFrame:
    return df.groupBy(key).applyInArrow(work, schema)
